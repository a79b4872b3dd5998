"""Exact and near-duplicate detection against brute force, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from tripcast.llm import exact_dedup, near_dedup
from tripcast.llm.components import connected_components
from tripcast.llm.near_dedup import shingle_sets, sketch

ODD = [(1, None, "a"), (2, "", "a"), (3, "Two Words", None), (4, "two words", "b"), (5, "É x", "b"),
       (6, "é x", "b"), (7, "  ", "a"), (8, "word " * 20000, "a"), (9, "word " * 20000, "a")]


@pytest.mark.parametrize("key_bits", [64, 2])
def test_equal_texts_share_the_largest_id_however_weak_the_key(documents, key_bits):
    found = exact_dedup.exact_duplicates(documents(ODD), key_bits=key_bits, bucket_docs=1, max_depth=6).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {
        1: (2, 2), 2: (2, 2), 3: (4, 2), 4: (4, 2), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (9, 2), 9: (9, 2)}
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_directory_splits_until_buckets_fit(spark):
    keys = spark.range(64).selectExpr("shiftleft(id, 58) AS key", "1L AS n_docs")
    slots = exact_dedup.directory(keys, bucket_docs=4, start_depth=1, max_depth=6).collect()
    assert len(slots) == 64 and {r.depth for r in slots} == {4} and {r.owners for r in slots} == {1}


def test_text_with_many_copies_is_dealt_to_several_owners(spark, documents):
    keys = spark.range(64).selectExpr("shiftleft(id, 58) AS key", "if(id = 9, 41L, 1L) AS n_docs")
    slots = {r.slot: r for r in exact_dedup.directory(keys, bucket_docs=4, start_depth=1, max_depth=6).collect()}
    assert slots[9].owners == 11 and slots[9].depth == 6 and all(slots[i].owners == 1 for i in slots if i != 9)
    rows = [(i, "Copy" if i % 3 else f"text {i % 50}", "s") for i in range(400)]
    found = exact_dedup.exact_duplicates(documents(rows), bucket_docs=20, max_depth=8).collect()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(text, []).append(i)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {
        i: (max(groups[text]), len(groups[text])) for i, text, _ in rows}


def test_repeated_and_missing_ids_stay_apart(documents):
    docs = documents([(1, "a", "x"), (1, "a", "x"), (None, "b", "x"), (None, "c", "x")])
    assert sorted(r.text for r in exact_dedup.drop_exact_duplicates(docs).collect()) == ["a", "b", "c"]
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def brute_components(texts, words):
    sets = {}
    for i, text in texts:
        parts = (text or "").encode().lower().split()
        own = {tuple(parts[k:k + words]) for k in range(len(parts) - words + 1)}
        sets[i] = own or ({tuple(parts)} if parts else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in sets}, {i: len(own) for i, own in sets.items()}


def test_near_duplicates_match_brute_force(documents):
    draw = random.Random(4)
    base = [draw.choice("abcdefghijklmnopqrstuvwxyz") * draw.randint(1, 3) for _ in range(120)]
    rows = [(i, t, s) for i, t, s in ODD]
    for i in range(20, 60):  # edits of one text: some pairs are only linked through others
        words = list(base)
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(120)] = draw.choice(["X", "y", "Zz"])
        rows.append((i, " ".join(words), "s"))
    found = near_dedup.near_duplicates(documents(rows), words=4).collect()
    components, sizes = brute_components([(i, t) for i, t, _ in rows], 4)
    assert {r.doc_id: r.component_id for r in found} == components
    assert {r.doc_id: r.n_shingles for r in found} == sizes
    assert near_dedup.near_duplicates(documents([])).count() == 0


def test_sketches_are_full_and_agree_as_often_as_sets_are_similar():
    one, = shingle_sets([b"just one shingle"], 3)
    assert len(one) == 1 and sketch(one).max() < 2**64 - 1
    words = [str(i).encode() for i in range(1000)]
    a, b = shingle_sets([b" ".join(words[:800]), b" ".join(words[200:])], 1)
    assert abs((sketch(a, 2000) == sketch(b, 2000)).mean() - 0.6) < 0.05


def test_components_of_a_long_chain(spark):
    links = spark.range(40).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(90, 91)], "a long, b long"))
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_marks_keep_similar_pairs_and_rule_out_others(spark):
    words = [str(i).encode() for i in range(1400)]
    sets = shingle_sets([b" ".join(words[a:b]) for a, b in ((0, 900), (100, 1000), (300, 1200))], 1)
    rows = [(len(one), near_dedup.marks(sketch(one)).view("int64").tolist()) for one in sets]
    table = spark.createDataFrame([(*map(list, zip(rows[0], other)),) for other in rows[1:]], "n array<long>, m array<array<long>>")
    pairs = table.selectExpr("named_struct('n_shingles', n[0], 'marks', m[0]) AS one",
                             "named_struct('n_shingles', n[1], 'marks', m[1]) AS two")
    assert [r[0] for r in pairs.select(near_dedup.may_be_similar("one", "two", 200, 80)).collect()] == [True, False]


def test_groups_that_no_single_text_links_are_joined_across_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 7)
    words = [f"w{i}" for i in range(230)]
    rows = [(100 - i, " ".join(words[3 * i:3 * i + 100]), "s") for i in range(40)]  # each text overlaps the next ones
    draw = random.Random(5)
    draw.shuffle(rows)
    found = near_dedup.near_duplicates(documents(rows), words=4).collect()
    components, _ = brute_components([(i, t) for i, t, _ in rows], 4)
    assert {r.doc_id: r.component_id for r in found} == components
