"""Language identification with a sparse multinomial logistic regression.

Features are TF-IDF weighted character n-grams of one to three letters, hashed to
``FEATURES`` numbers. Document frequencies are counted over all training texts. The
regression is trained with follow-the-regularised-leader and elastic-net penalties on at
most ``train_docs`` texts, drawn evenly per language, and its probabilities are
calibrated with a temperature on texts kept out of that training.

The score of a text is linear in its n-grams, so prediction adds up one weight per
n-gram of the whole text and never builds a vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import tables
from tripcast.llm.linear import SparseRows, fit_softmax, fit_temperature, softmax
from tripcast.llm.toxicity import draw_labelled, fold

FEATURES = 1 << 15
GRAMS = 3
SCALE = 100.0
SLICE_CHARS = 1_000_000
#: Code points below 128 that are not lower-case letters count as a gap between words.
GAP = np.array([code if 97 <= code < 123 else 32 for code in range(128)], np.uint32)


def ngrams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature number at each character of the joined texts for each n-gram length, and each text's end."""
    codes = np.frombuffer("\n".join([*texts, ""]).lower().encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(text.lower()) + 1 for text in texts])
    codes = np.where(codes < 128, GAP[codes & np.uint32(127)], codes)
    grams, running = [], np.zeros(len(codes), np.uint32)
    for n in range(GRAMS):
        running = running * np.uint32(0x01000193) + np.concatenate((codes[n:], np.full(n, 32, np.uint32)))[:len(codes)]
        mixed = (running ^ (running >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
        grams.append((mixed >> np.uint32(17)).astype(np.int32))
    return grams, ends


def sliced(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of at most about ``SLICE_CHARS`` characters, with the place of the first."""
    at = 0
    while at < len(texts):
        to, held = at, 0
        while to < len(texts) and (to == at or held + len(texts[to]) <= SLICE_CHARS):
            held += len(texts[to])
            to += 1
        yield at, texts[at:to]
        at = to


def counted(texts: list[str]) -> Iterator[np.ndarray]:
    """Number of occurrences of every feature, text by text."""
    for _, part in sliced(texts):
        grams, ends = ngrams(part)
        for a, b in zip(np.concatenate(([0], ends[:-1])), ends):
            yield np.bincount(np.concatenate([gram[a:b] for gram in grams]), minlength=FEATURES)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all ``texts (text)`` each feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for counts in counted(batch.column(0).to_pylist()):
                held += counts > 0
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(held[found])], ["feature", "n"])

    sums = texts.mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(FEATURES)  # at most one row per feature arrives here
    out[sums["feature"].to_numpy()] = sums["n"].to_numpy()
    return out


class LanguageModel:
    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float) -> None:
        self.languages, self.temperature = languages, temperature
        self.weights, self.bias = weights.astype(np.float32), bias

    def probabilities(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.languages)))
        for at, part in sliced(texts):
            grams, ends = ngrams(part)
            starts = np.concatenate(([0], ends[:-1]))
            for k, column in enumerate(self.weights.T):
                sums = sum(np.add.reduceat(column[gram], starts, dtype=np.float64) for gram in grams)
                out[at:at + len(part), k] = sums / (GRAMS * (ends - starts))
        return softmax((out * SCALE + self.bias) / self.temperature)


def fit_language(labelled: DataFrame, train_docs: int = 3000) -> LanguageModel | None:
    """Train on ``labelled (id, text, label)``; rows without a text or label are left out.

    Returns None if nothing is left. Ties and rare languages need no care: each
    language gets an equal part of the sample, or all its texts.
    """
    labelled = labelled.filter("label IS NOT NULL AND text IS NOT NULL")
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    total = sum(counts.values())
    idf = np.log((1 + total) / (1 + document_frequencies(labelled.select("text")))) + 1
    sample = draw_labelled(labelled, languages, counts, train_docs, F.xxhash64("id"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [(np.flatnonzero(row), row) for row in counted(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([found for found, _ in counts], pa.list_(pa.int32())),
                pa.array([row[found] / row.sum() for found, row in counts], pa.list_(pa.float32()))],
                ["label", "features", "shares"])

    # Bounded by train_docs.
    drawn = (sample.orderBy(F.xxhash64("id"), "id").select("label", "text")
             .mapInArrow(features, "label string, features array<int>, shares array<float>").toArrow())
    labels = np.array([languages.index(label) for label in drawn["label"].to_pylist()], np.int64)
    found = [np.asarray(row, np.int64) for row in drawn["features"].to_numpy()]
    values = [SCALE * np.asarray(share) * idf[row] for row, share in zip(found, drawn["shares"].to_numpy())]
    rows = SparseRows(found, values)
    kept_back = np.arange(len(rows)) % 5 == 4
    train, test = np.flatnonzero(~kept_back), np.flatnonzero(kept_back)
    weights, bias = fit_softmax(rows.take(train), labels[train], FEATURES, len(languages),
                                np.ones(len(train)), l1=0.5, l2=0.1, rate=0.2)
    temperature = fit_temperature(rows.take(test).times(weights) + bias, labels[test]) if len(test) else 1.0
    return LanguageModel(languages, weights * idf[:, None], bias, temperature)


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language``, a trained language or ``und``, and ``language_score`` from 0 to 1.

    ``und`` with score 0 stands for null texts, texts without a letter and a missing
    model. Input columns of these names are replaced; all others pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        out = pd.DataFrame({"language": "und", "score": 0.0}, index=range(len(texts)))
        known = [i for i, text in enumerate(texts) if model and text and any(map(str.isalpha, text))]
        if known:
            found = model.probabilities([texts.iloc[i] for i in known])
            out.loc[known, "language"] = np.array(model.languages, object)[found.argmax(axis=1)]
            out.loc[known, "score"] = found.max(axis=1)
        return out

    found = docs.withColumn("language", identify(F.col(text_col)))
    return found.withColumn("language_score", F.col("language.score")).withColumn("language", F.col("language.language"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the ids is held out of training."""
    docs = tables.read(spark, data_dir, "documents")
    train = docs.filter(fold("doc_id", 3) != 1).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label"))
    found = identify_language(docs.select("doc_id", "text"), fit_language(train))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("language_score").alias("score"))
