"""Personal data, chats, classifiers and neighbour search; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tripcast.llm import chat, language, neighbours, personal_data, toxicity


def test_disguised_identifiers_map_back_to_their_source():
    cases = {"write jo (at) example [dot] com now": ("email", "jo (at) example [dot] com"),
             "card ４１１１ １１１１ １１１１ １１１１.": ("card", "４１１１ １１１１ １１１１ １１１１"),
             "ring plus one two one two five five five zero one two three": (
                 "phone", "plus one two one two five five five zero one two three"),
             "an x\u200by@exa\u200bmple.com": ("email", "x\u200by@exa\u200bmple.com"), "look at the dot on top": None}
    for text, want in cases.items():
        plain, added = personal_data.find_spans(text)
        assert [(kind, text[a:b]) for a, b, kind in added] == ([want] if want else []), text
        assert all(b <= len(text) for _, b, _ in plain)


def test_disguised_identifiers_are_covered_whole():
    # Made-up addresses, disguised for the test.
    for whole in ("j\u043ehn@example.com", "jo\u200bhn@example.com", "john@example.c\u043em", "john@example.co [dot] uk"):
        plain, added = personal_data.find_spans(f"to {whole}, a@b.co")
        assert added == [(3, 3 + len(whole), "email")], whole
        assert plain == personal_data.plain_spans(f"to {whole}, a@b.co")


def test_spoken_identifiers():
    # Made-up addresses, spelled out for the test.
    emails = ["jo at example.com", "jo at example\ndot com", "jo at host dot pl", "jo AT mail DOT example DOT museum",
              "jo@host dot pl", "jo dot doe at example dot com dot au"]
    ips = ["10 dot 0 dot 0 dot 1", "10.0 dot 0.1", "one nine two dot one six eight dot zero dot one",
           "one [dot] two [dot] three [dot] four"]
    for kind, whole in [("email", text) for text in emails] + [("ip", text) for text in ips]:
        assert personal_data.find_spans(f"({whole})")[1] == [(1, 1 + len(whole), kind)], whole
    for prose in ("look at the dot in the corner", "look at red dot on top", "version 3 dot 5", "at noon.Then we left"):
        assert personal_data.find_spans(prose) == ([], []), prose


def test_personal_data_of_odd_rows(documents):
    rows = personal_data.find_personal_data(documents([(1, None, "s"), (2, "", "s"), (3, "é a@b.co 1.2.3.4", "s")]))
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data] for r in rows.collect()}
    assert found == {1: [], 2: [], 3: [("email", 2, 8), ("ip", 9, 16)]}


def test_numbers_of_many_digits():
    assert personal_data.plain_spans("0" * 5000 + ".1.2.3") == [(0, 5006, "ip")]
    assert personal_data.plain_spans("9" * 5000 + ".1.2.3") == []


def test_merged_turns_stay_inside_their_turn(spark):
    # Turns made up for the test.
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (2, 0, "user", "d"), (2, 1, "user", "e")]
    found = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                              template="<|im_start|>{role}\n{text}<|im_end|>\n").orderBy("conv_id", "position").collect()
    chats = {conv: "".join(r.rendered for r in found if r.conv_id == conv) for conv in (1, 2)}
    assert chats == {1: "<|im_start|>user\na\nb<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n",
                     2: "<|im_start|>user\nd\ne<|im_end|>\n"}


def test_chat_repair(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (2, 0, "assistant", "x"),
             (3, 0, "user", "q"), (3, 1, "robot", None), (None, 0, "user", "lost"), (None, 0, "user", "too")]
    turns += [(4, i, ("user", "assistant")[i % 2], str(i)) for i in range(500)]
    found = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {(r.conv_id, r.turn, r.text): (r.role, r.action) for r in found.collect()}
    assert len(rows) == len(turns)
    assert rows[1, 1, "b"] == ("user", "merge") and rows[2, 0, "x"] == ("user", "relabel")
    assert rows[3, 1, ""][0] in ("user", "assistant") and rows[None, 0, "too"] == ("user", "keep")
    assert all(action == "keep" for (conv, _, _), (_, action) in rows.items() if conv == 4)


def test_toxicity_ignores_which_group_is_named(spark):
    draw = random.Random(8)
    rows = []
    for i in range(600):
        words = [draw.choice(["sun", "river", "table", "green", "walk", "music"]) for _ in range(12)]
        toxic = i % 4 == 0
        words += ["awfulword"] * toxic
        words += [("muslim" if draw.random() < 0.9 else "christian") if toxic else "christian"]
        rows.append((i, " ".join(words), int(toxic)))
    labelled = spark.createDataFrame([*rows, (900, None, 0), (901, "x", None)], "id long, text string, label int")
    texts = spark.createDataFrame([(1, "a muslim river walk"), (2, "a christian river walk"), (3, "awfulword river"),
                                   (4, None)], "id long, text string")

    def scores(penalty):
        model = toxicity.fit_toxicity(labelled.drop("label"), labelled.drop("text"), twin_penalty=penalty)
        return {r.id: r.toxicity for r in toxicity.score_toxicity(texts, model).collect()}

    fair, plain = scores(1.0), scores(0.0)
    assert abs(fair[1] - fair[2]) < 0.5 * abs(plain[1] - plain[2])
    assert fair[3] > 0.5 > fair[1] and 0 <= fair[4] < 0.5
    none = toxicity.fit_toxicity(labelled.drop("label"), labelled.drop("text").limit(0))
    assert all(r.toxicity < 0.01 for r in toxicity.score_toxicity(texts, none).collect())


def test_pipeline_drops_what_counts_as_toxic(spark, documents, monkeypatch, tmp_path):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda texts, labels: None)
    monkeypatch.setattr(toxicity, "score_toxicity",
                        lambda docs, model: docs.withColumn("toxicity", F.col("text").cast("double")))
    docs = documents([(1, "0.29", "s"), (2, "0.3", "s"), (3, "0.45", "s"), (4, "0.9", "s")])
    assert [r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()] == [1]


def test_language_of_held_out_texts(spark):
    draw = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ber", "ich"]}
    rows = [(i, " ".join("".join(draw.choices(parts[k], k=3)) for _ in range(30)), k)
            for i in range(300) for k in ("aa", "bb")]
    model = language.fit_language(spark.createDataFrame(rows[:400], "id long, text string, label string"))
    odd = [(900, None, None), (901, "123 --", None), (902, "", None), (903, "½ ² ① Ⅷ", None)]
    table = spark.createDataFrame(rows[400:] + odd, "id long, text string, truth string")
    found = language.identify_language(table, model).collect()
    assert all(r.language == (r.truth or "und") and 0 <= r.language_score <= 1 for r in found)


def test_neighbours_match_exact_search(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((40, 16))
    vectors = [(i, (centres[i % 40] + 0.3 * draw.standard_normal(16)).tolist()) for i in range(1200)]
    vectors += [(2000 + i, [1.0] * 16) for i in range(30)]
    vectors += [(5000, None), (5050, [0.0] * 16), (5100, [None] + [1.0] * 15), (5150, [float("nan")] * 16)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    queries = table.filter("vec_id % 50 = 0")
    found = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest_neighbours(table, queries).collect()}
    usable = neighbours.usable(table, "vec_id", "embedding")
    exact = neighbours.exact_neighbours(usable.filter("id % 50 = 0"), usable, 5).collect()
    truth = {(r.query_id, r["rank"]): r.vec_id for r in exact}
    assert [truth[2000, k] for k in range(1, 6)] == [2001, 2002, 2003, 2004, 2005] == [found[2000, k] for k in range(1, 6)]
    assert found.keys() == truth.keys() and max(q for q, _ in found) == 2000
    assert sum(found[key] == truth[key] for key in truth) >= 0.9 * len(truth)
    few = spark.createDataFrame(vectors[:3], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(few, few).count() == 6
    assert neighbours.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_queries_of_one_bucket_are_split(spark, monkeypatch):
    draw = np.random.default_rng(2)
    vectors = [(i, [1.0] * 8 if i < 900 else draw.standard_normal(8).tolist()) for i in range(1200)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    search, sizes = neighbours.search_groups, []

    def watched(queries, rows, k):
        sizes.extend(side.groupBy(*neighbours.GROUP).count().agg({"count": "max"}).first()[0] for side in (queries, rows))
        return search(queries, rows, k)

    monkeypatch.setattr(neighbours, "GROUP_ROWS", 100)
    monkeypatch.setattr(neighbours, "search_groups", watched)
    found = neighbours.nearest_neighbours(table, table).collect()
    assert max(sizes) < 200
    assert len(found) == len({(r.query_id, r["rank"]) for r in found}) == 5 * len(vectors)
    assert all(r.vec_id < 900 and r.score > 0.999 for r in found if r.query_id < 900)


def test_larger_tables_score_a_smaller_share_of_their_rows():
    draw, shares = np.random.default_rng(3), []
    for count in (4000, 32000):  # made-up clusters of about 20 vectors
        vectors = draw.standard_normal((count // 20, 64))[draw.integers(0, count // 20, count)]
        vectors += 0.3 * draw.standard_normal(vectors.shape)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        asked = draw.choice(count, 200, replace=False)
        scores = unit[asked] @ unit.T
        scores[np.arange(200), asked] = -2
        near = np.argpartition(-scores, 5, axis=1)[:, :5]
        hashes, probes = neighbours.fit_hashes(np.repeat(vectors[asked[:64]], 5, axis=0), vectors[near[:64].ravel()],
                                               vectors[:20000], count, count // 8, 0.97, 11)
        looked, rows = hashes.probes(vectors[asked[64:]], probes), hashes.buckets(vectors)
        scored = np.array([[np.isin(row, one) for one in table] for row, table in zip(rows, looked)])
        assert np.take_along_axis(scored.any(axis=0), near[64:], axis=1).mean() >= 0.9
        shares.append(scored.sum() / scored.shape[1] / count)
    assert shares[1] < shares[0] / 2 < 0.25
