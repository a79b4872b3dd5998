"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tripcast.llm.phrases import TABLE_WORDS, count_pairs, mine_phrases
from tests.llm.conftest import DOCS

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_phrases(rows, top, least, percent=80):
    counts, words = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                for at in range(len(found) - size + 1):
                    counts[lang, tuple(found[at:at + size])] += 1
    out = []
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    covered = Counter()
    for (lang, phrase), a in frequent.items():
        for size in range(2, len(phrase)):
            for at in range(len(phrase) - size + 1):
                covered[lang, phrase[at:at + size]] = max(covered[lang, phrase[at:at + size]], a)
    for lang in words:
        best = []
        for (own, phrase), a in frequent.items():
            if own != lang or 100 * covered[lang, phrase] >= percent * a:
                continue
            cuts = [(2_000_000 * a // (counts[lang, phrase[:k]] + counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            best.append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def made_up_texts(count: int, seed: int) -> list[tuple]:
    """Texts invented for the test: frequent words, fixed sayings, odd blanks and ends."""
    draw = random.Random(seed)
    sayings = ["once upon a time", "Of The People by the people", "new  york", "a b a b a b", "état\tde droit", "x y; z w"]
    rows = []
    for i in range(count):
        words = [draw.choice(sayings) if draw.random() < 0.3 else draw.choice("the a of time people b É no".split())
                 for _ in range(draw.randrange(40))]
        text = "".join(word + draw.choice([" ", " ", " ", "  ", ". ", "\n"]) for word in words)
        rows.append((i, text, draw.choice(["en", "fr", None]), None, None))
    return rows + [(count, None, "en", None, None), (count + 1, "", "xx", None, None), rows[0]]


@pytest.mark.parametrize("top, least", [(5, 3), (12, 10), (2000, 5)])
def test_phrases_match_a_plain_count(spark, top, least):
    rows = made_up_texts(150, top)
    found = mine_phrases(spark.createDataFrame(rows, DOCS).repartition(3), top=top, least=least)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, top, least)


def test_documents_without_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert mine_phrases(spark.createDataFrame([(1, "one two three", None, None, None)], DOCS)).count() == 0


@pytest.mark.parametrize("buckets", [1, 5])
def test_counts_of_many_tasks_are_added_up_in_blocks(spark, buckets):
    texts = spark.createDataFrame([(1, "a b c"), (1, "a b d"), (2, "a b"), (1, "x a b")], "lang long, text string").repartition(4)
    everything = np.full(TABLE_WORDS, 2 ** 64 - 1, np.uint64)
    pairs = count_pairs(texts, everything, buckets, least=2)
    assert [(row.lang, len(row.phrase), row.n) for row in pairs.collect()] == [(1, 2, 3)]
    shuffled = pairs._jdf.queryExecution().analyzed().toString()
    assert "block" in shuffled  # rare phrases take no row of their own in the shuffle
