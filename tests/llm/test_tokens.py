"""Encoding, packing, token files and mixing: exact round trips on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcast.llm import mixing, packing, token_files
from tripcast.llm.encoding import encoder, tokenizer_json

TEXTS = [None, "", " ", "a   b \n c", "It's 3 o'clock, İstanbul.", "\0 x", "long words " * 30000, "a", "a"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_equals_whole_encoding(name):
    draw, encode = random.Random(2), encoder(tokenizer_json(name))
    texts = ["".join(draw.choice([" ", "\n", "a", "B", "'s", "1", "é", ",", ".", "漢", "\t", "́", "\0"])
                     for _ in range(draw.randint(0, 25))) for _ in range(3000)]
    for text, fast, whole in zip(texts, encode.encode(texts), encode.encode_whole(texts)):
        assert np.array_equal(fast, whole), text


@pytest.mark.parametrize("texts", [["a b c"], ["a"], [""], ["1 2"], [" "], ["a b, c."]])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batches_with_one_kind_of_word(name, texts):
    encode = encoder(tokenizer_json(name))
    assert [ids.tolist() for ids in encode.encode(texts)] == [ids.tolist() for ids in encode.encode_whole(texts)]


def test_every_token_lies_in_one_piece(documents):
    docs = documents([(i, text, "s") for i, text in enumerate(TEXTS)])
    rows = packing.pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), pool_tokens=5000).collect()
    whole = encoder(tokenizer_json("byte_bpe_50k.json")).encode_whole([text or "" for text in TEXTS])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4")))
        sequences[r.sequence_id].append((r.offset, r.length, r.context))
    for i, ids in enumerate(whole):
        joined = np.concatenate([part for _, part in sorted(pieces[i], key=lambda piece: piece[0])])
        assert joined.tolist() == [*ids.tolist(), 0]
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _, _ in parts] == list(np.cumsum([0] + [n for _, n, _ in parts])[:-1])
        assert sum(n for _, n, _ in parts) <= parts[0][2] <= 1024


def test_token_files_return_what_was_written(documents, tmp_path):
    docs = documents([(i * 7, text, "s") for i, text in enumerate(TEXTS)])
    folder = str(tmp_path / "tokens")
    manifest = token_files.write_token_files(docs, folder, tokenizer_json("word_bpe_49k.json"), end_id=2)
    rows = sorted(token_files.read_token_files(manifest, folder).collect())
    whole = encoder(tokenizer_json("word_bpe_49k.json")).encode_whole([text or "" for text in TEXTS])
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [[*ids.tolist(), 2] for ids in whole]
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    some = token_files.read_token_files(manifest, folder, docs.filter("doc_id IN (28, 56)")).collect()
    assert sorted(some) == [r for r in rows if r.doc_id in (28, 56)]


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    draw = random.Random(6)
    votes = [(f"p{i:02}", float(draw.randint(0, 1000) ** 2)) for i in range(30)]
    quotients = sorted(((-v / (2 * k + 1), name, k) for name, v in votes for k in range(500) if v), key=lambda q: q)
    want = Counter(name for _, name, _ in quotients[:437])
    parties = spark.createDataFrame(votes, "name string, votes double")
    found = mixing.apportion(parties, "votes", mixing.F.lit(437), [], ["name"]).collect()
    assert {r.name: r.quota for r in found if r.quota} == dict(want)


def test_mix_meets_its_targets(documents):
    draw = random.Random(9)
    rows = [(i, "w " * draw.randint(0, 300), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]
    rows += [(1000, None, "d"), (1001, "one", "e")]
    found = mixing.mix_sources(documents(rows), shard_words=5000).collect()
    taken, targets, sizes = Counter(), {}, Counter()
    source = {i: s for i, _, s in rows}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size and r.copies in (0, 1, 2)
        taken[source[r.doc_id]] += r.taken
        sizes[source[r.doc_id]] += r.size
        targets[source[r.doc_id]] = r.target
    assert len(found) == len(rows) and sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] and abs(taken[s] - targets[s]) <= 64 for s in targets)
    assert mixing.mix_sources(documents([])).count() == 0


def test_folders_as_hadoop_names_them(monkeypatch):
    monkeypatch.setattr(token_files, "FileSystem", type("Store", (), {"from_uri": staticmethod(lambda uri: uri)}))
    assert token_files.file_system("s3a://bucket/work") == "s3://bucket/work"
    assert token_files.file_system("dbfs:/work") == "/dbfs/work"
    assert token_files.file_system("/work") == "/work"


def test_wordless_documents_are_split_over_shards(spark, documents, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_DOCS", 10)
    docs = documents([(i, "", "empty") for i in range(100)] + [(200 + i, "one two three", "s") for i in range(40)])
    written, materialise = {}, mixing.tables.materialise

    def watched(df, name):
        written[name] = materialise(df, name)
        return written[name]

    monkeypatch.setattr(mixing.tables, "materialise", watched)
    found = mixing.mix_sources(docs.withColumn("_copy", F.lit(1))).collect()
    assert {r.name: r.shards for r in written["source-quotas"].collect()} == {"=empty": 10, "=s": 4}
    assert len(found) == 140 and sum(r.taken for r in found if r.doc_id < 200) == 0
    assert mixing.mixed_documents(docs.withColumn("_copy", F.lit(1))).columns[-1] == "_copy"
