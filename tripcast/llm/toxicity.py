"""Toxicity scores from a counterfactually regularised classifier.

The classifier is a logistic regression over the distinct words of a text and their
beginnings (so inflected forms count). Labelled sentences that name a group are
repeated with the group swapped for another one, and every difference between the two
scores is penalised in training. So a text is not scored as toxic for naming a group.

Training uses at most ``train_docs`` labelled texts, drawn per label by a hash of the
id; each counts for the texts it stands for. Scoring reads every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import tables
from tripcast.llm.hashing import LETTERLESS, word_hashes
from tripcast.llm.linear import SparseRows, fit_softmax, softmax

FEATURES = 1 << 20
BEGINNINGS = (4, 5, 6)
SLICE_BYTES = 2_000_000
#: Texts with this score or more count as toxic.
TOXIC_FROM = 0.3
#: Groups whose members are swapped for one another.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "natives", "refugees"), ("disabled", "deaf", "blind"), ("old", "young"),
)


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words of ``texts``, and the text each belongs to."""
    hashes, first = word_hashes(b"\n".join(texts).lower(), LETTERLESS, BEGINNINGS)
    ends = np.cumsum([len(text) + 1 for text in texts])
    return (hashes >> np.uint64(44)).astype(np.int64), np.searchsorted(ends, first, side="right")


def distinct_features(text: bytes) -> np.ndarray:
    return np.unique(text_features([text])[0])


def swapped(text: str, groups: tuple[tuple[str, ...], ...]) -> str | None:
    """``text`` with each group name replaced by the next one of its kind; None without any."""
    following = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    found = re.subn(r"[a-z]+", lambda m: following.get(m[0], m[0]), text.lower())[0]
    return found if found != text.lower() else None


def draw_labelled(labelled: DataFrame, classes: list, counts: dict, most: int, order: Column) -> DataFrame:
    """About ``most`` rows of ``labelled``, as many of each ``label`` as there are, by a hash order."""
    share = most / max(1, len(classes))
    keep = F.lit(False)
    for label in classes:
        limit = int(min(1.0, share / counts[label]) * (2 ** 31 - 1))
        keep = keep | ((F.col("label") == F.lit(label)) & (F.pmod(order, F.lit(2 ** 31 - 1)) <= limit))
    return labelled.filter(keep)


class ToxicityModel:
    """Non-zero weights by feature number; texts are scored by their distinct features."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.features = np.flatnonzero(weights)
        self.weights = weights[self.features]
        self.bias = bias

    def scores(self, texts: list[bytes]) -> np.ndarray:
        features, owner = text_features(texts)
        table = np.zeros(FEATURES)
        table[self.features] = self.weights
        hits = np.flatnonzero(table[features])
        pairs = np.unique(owner[hits] * FEATURES + features[hits])
        total = np.bincount(pairs // FEATURES, table[pairs % FEATURES], len(texts)) + self.bias
        return softmax(np.stack([np.zeros(len(texts)), total], axis=1))[:, 1]


def fit_toxicity(texts: DataFrame, labels: DataFrame, train_docs: int = 8000, twin_penalty: float = 1.0,
                 groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Train on ``texts (id, text)`` that ``labels (id, label)`` marks with 0 or 1; other rows are left out.

    An id with both labels counts as 1. Without any label 1 every text gets the score 0; with
    no other label, the classifier follows that one.
    """
    labels = labels.filter("label IN (0, 1)").groupBy("id").agg(F.max("label").cast("int").alias("label"))
    labelled = tables.materialise(texts.select("id").join(labels, "id"), "labelled-ids")
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if not counts.get(1):
        return ToxicityModel(np.zeros(FEATURES), -20.0)
    # Drawn by id, so that only the texts of the sample are moved; train_docs bounds what is broadcast.
    drawn_ids = draw_labelled(labelled, [0, 1], {0: 1} | counts, train_docs, F.xxhash64("id")).distinct()
    sample = texts.select("id", "text").join(F.broadcast(drawn_ids), "id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            twins = [swapped(text, groups) for text in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([distinct_features(text.encode()) for text in texts], pa.list_(pa.int32())),
                pa.array([None if twin is None else distinct_features(twin.encode()) for twin in twins],
                         pa.list_(pa.int32()))], ["label", "features", "twin"])

    # Bounded by train_docs.
    drawn = (sample.orderBy(F.xxhash64("id"), "id").select("label", "text")
             .mapInArrow(features, "label int, features array<int>, twin array<int>").toArrow())
    labels = drawn["label"].to_numpy()
    rows = [np.asarray(row, np.int64) for row in drawn["features"].to_numpy()]
    altered = drawn["twin"].to_pylist()
    places = np.array([i for i, twin in enumerate(altered) if twin is not None], np.int64)
    stands_for = np.array([counts.get(k, 0) / max(1, (labels == k).sum()) for k in (0, 1)])
    importance = stands_for[labels] / stands_for[labels].mean()
    # Words of a single text or two teach nothing about others; the names of swapped groups do.
    twins = [np.asarray(altered[i], np.int64) for i in places]
    common = np.bincount(np.concatenate([*rows, np.zeros(0, np.int64)]), minlength=FEATURES) >= min(3, len(rows))
    for i, twin in zip(places, twins):
        common[np.setdiff1d(twin, rows[i])] = True
    used = np.flatnonzero(common)
    number = np.cumsum(common) - 1

    def numbered(found: list[np.ndarray]) -> SparseRows:
        return SparseRows([number[row[common[row]]] for row in found])

    trained, bias = fit_softmax(numbered(rows), labels, len(used), 2, importance, l1=8.0, l2=0.1,
                                twins=(places, numbered(twins)), twin_penalty=twin_penalty)
    weights = np.zeros(FEATURES)
    weights[used] = trained[:, 1] - trained[:, 0]
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with one more column, ``toxicity``, from 0 to 1 for every row.

    Null text counts as empty and gets the score of a text without any telling word.
    An input column ``toxicity`` is replaced; all others pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        values = [(text or "").encode() for text in texts]
        out, at = np.zeros(len(values)), 0
        while at < len(values):
            to, held = at, 0
            while to < len(values) and (to == at or held + len(values[to]) <= SLICE_BYTES):
                held += len(values[to])
                to += 1
            out[at:to] = shared.value.scores(values[at:to])
            at = to
        return pd.Series(out)

    return docs.withColumn("toxicity", toxicity(F.col(text_col)))


def fold(id_col: str, parts: int) -> Column:
    """A stable part of the table for each id: the CRC-32 of its text form, modulo ``parts``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of training."""
    docs = tables.read(spark, data_dir, "documents")
    labels = tables.read(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model = fit_toxicity(docs.filter(fold("doc_id", 4) != 2).select(F.col("doc_id").alias("id"), "text"), labels)
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
