"""Near-duplicate detection: fast similarity sketches, banding, exact verification.

A document is the set of its distinct word shingles. Its sketch has ``COORDINATES``
values. In round i every shingle is thrown into one hashed bin with the value
``i + fraction``; a bin keeps its smallest value. Sketching stops as soon as every bin
is filled, and in the second half of the rounds round ``t + b`` throws all shingles into
bin b, so each coordinate is certain to be filled. Two sketches agree in a
coordinate with the probability of the sets' similarity, with strong concentration.

Sketches are cut into bands; sets that share a band are candidates. With 40 bands of
5, a pair at similarity 0.8 is missed with probability 1e-7. Candidates are verified on
their full sets. Equal sets are one node from the start. A band's bucket first links
all its nodes to the smallest one; only nodes of a bucket that verification has not
joined by then are compared with each other, so a group of copies costs one link per
copy. Each such pair is judged once, in the first bucket that it shares, on longer sketches;
only pairs that those leave possible are formed. Large buckets are split over tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import tables
from tripcast.llm.components import connected_components
from tripcast.llm.hashing import GOLDEN, mix, word_hashes

COORDINATES, BAND_ROWS = 200, 5
#: Coordinates of the longer sketches, of which two bits each are kept.
MARKS = 2048
#: 64-bit words of marks that are compared first; most pairs need no more.
FIRST_WORDS = 8
#: Nodes of a bucket that one task compares with the others.
BLOCK_NODES = 500
SLICE_BYTES = 2_000_000


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, with A-Z lower-cased.

    A text with fewer words than a shingle is one shingle; without words it is empty.
    """
    hashes, first = word_hashes(b"\n".join(texts).lower())
    ends = np.cumsum([len(text) + 1 for text in texts])
    cuts = np.concatenate(([0], np.searchsorted(first, ends)))
    if len(hashes) >= words:
        chain = np.zeros(len(hashes) - words + 1, np.uint64)
        for k in range(words):
            chain = mix(chain + hashes[k:len(hashes) - words + 1 + k] + GOLDEN)
    out = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a >= words:
            own = np.sort(chain[a:b - words + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            short = np.full(min(1, b - a), b - a, np.uint64)
            for k in range(a, b):
                short = mix(short + hashes[k:k + 1] + GOLDEN)
            out.append(short)
    return out


def sketch(shingles: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """Fast similarity sketch of a non-empty set: ``size`` values, every one filled."""
    empty = np.uint64(2**64 - 1)
    bins = np.full(size, empty)
    at, step = 0, max(1, int(size * np.log(size) * 1.2 / len(shingles)))
    while at < size and (bins == empty).any():
        rounds = np.arange(at, min(size, at + step), dtype=np.uint64)
        draws = mix(shingles[None, :] + (rounds[:, None] + np.uint64(1)) * GOLDEN).ravel()
        places = ((draws >> np.uint64(40)) * np.uint64(size)) >> np.uint64(24)
        values = (np.repeat(rounds, len(shingles)) << np.uint64(40)) | (mix(draws) >> np.uint64(24))
        np.minimum.at(bins, places.astype(np.int64), values)
        at += step
    for place in np.flatnonzero(bins == empty):  # rounds size, size + 1, ...: one bin each
        turn = np.array([size + place + 1], np.uint64)
        values = mix(shingles + turn * GOLDEN) >> np.uint64(24)
        bins[place] = (np.uint64(size + int(place)) << np.uint64(40)) | values.min()
    return bins


def bands(bins: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates."""
    parts = bins[:len(bins) // rows * rows].reshape(-1, rows)
    keys = np.arange(len(parts), dtype=np.uint64)
    for column in parts.T:
        keys = mix(keys + column + GOLDEN)
    return keys


def marks(bins: np.ndarray) -> np.ndarray:
    """Two bits of each coordinate, enough to estimate a similarity: all first bits, then all second ones."""
    planes = np.zeros((2, -(-len(bins) // 64) * 64), np.uint64)
    planes[:, :len(bins)] = bins & np.uint64(1), (bins >> np.uint64(1)) & np.uint64(1)
    return (planes.reshape(-1, 64) << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def most_differing(coordinates: int, percent: int) -> float:
    """In how many of ``coordinates`` marks two sets of ``percent`` % similarity may differ.

    Marks agree in each coordinate with the chance ``s + (1 - s) / 4``; at five standard
    deviations below that, about one pair in a million of those just similar enough is lost.
    """
    chance = percent / 100 + (1 - percent / 100) / 4
    return coordinates * (1 - chance) + 5 * math.sqrt(coordinates * chance * (1 - chance))


def may_be_similar(one: str, two: str, coordinates: int, percent: int) -> Column:
    """False for pairs whose sizes or marks rule out ``percent`` % similarity."""
    words = -(-coordinates // 64)

    def differing(k: int | Column) -> Column:
        first, second = (F.col(f"{one}.marks")[at].bitwiseXOR(F.col(f"{two}.marks")[at]) for at in (k, k + words))
        return F.bit_count(first.bitwiseOR(second))

    few = min(words, FIRST_WORDS)
    start = sum((differing(k) for k in range(few)), F.lit(0))
    whole = F.aggregate(F.sequence(F.lit(0), F.lit(words - 1)), F.lit(0), lambda total, k: total + differing(k))
    sizes = F.col(f"{one}.n_shingles"), F.col(f"{two}.n_shingles")
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & (start <= most_differing(min(coordinates, 64 * few), percent))
            & (whole <= most_differing(coordinates, percent)))


def sliced(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of ``(id, text)`` batches, in slices of bounded size."""
    for batch in batches:
        texts = batch.column(1).cast(pa.binary()).fill_null(b"").to_pylist()
        at = 0
        while at < len(texts):
            to, held = at, 0
            while to < len(texts) and (to == at or held + len(texts[to]) <= SLICE_BYTES):
                held += len(texts[to])
                to += 1
            yield batch.column(0).slice(at, to - at), shingle_sets(texts[at:to], words)
            at = to


def sketches(docs: DataFrame, words: int, coordinates: int = COORDINATES, rows: int = BAND_ROWS) -> DataFrame:
    """Per document ``(id, n_shingles, digest, bands)``; ``digest`` identifies the whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in sliced(batches, words):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(one) for one in sets], pa.int64()),
                 pa.array([hashlib.blake2b(one.tobytes(), digest_size=16).digest() if len(one) else None
                           for one in sets], pa.binary()),
                 pa.array([bands(sketch(one, coordinates), rows).view(np.int64) if len(one) else None
                           for one in sets], pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_shingles long, digest binary, bands array<long>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document with words ``(id, shingles, marks)``: its full set, to verify candidates on, and its marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in sliced(batches, words):
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array([one.view(np.int64) for one in column], pa.list_(pa.int64()))
                        for column in (sets, [marks(sketch(one, MARKS)) for one in sets]))], ["id", "shingles", "marks"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, shingles array<long>, marks array<long>")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets share at least ``percent`` % of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return pairs.join(left, "a").join(right, "b").filter(100 * shared >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, coordinates: int = COORDINATES, rows: int = BAND_ROWS) -> DataFrame:
    """One row per document: ``(id, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest id that can be reached over links between documents
    whose shingle sets share at least ``percent`` % of their union. Null, empty and
    blank texts have no shingles and link to nothing. Ids must be integers that are
    unique and not null (see ``drop_near_duplicates`` for other tables); other columns
    of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    drawn = tables.materialise(sketches(texts, words, coordinates, rows), "sketches")
    nodes = drawn.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("node"))
    nodes = tables.materialise(nodes, "nodes")
    entries = (drawn.join(nodes, drawn["id"] == nodes["node"], "left_semi")
               .select("id", F.explode("bands").alias("band")))
    buckets = entries.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = tables.materialise(entries.join(buckets, "band"), "buckets")
    # The hint keeps one plan at every size: texts are moved once and never sorted.
    compared = members.select("id").distinct().hint("shuffle_hash")
    sets = tables.materialise(full_sets(texts.join(compared, "id", "left_semi"), words), "shingle-sets")
    hubs = members.filter("id > hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = tables.materialise(verified(hubs, sets, percent), "hub-links")
    joined = connected_components(links)
    # Members of one bucket that are still in different components are compared directly.
    placed = members.filter("n > 2").join(joined, "id", "left").select(
        "band", "id", "hub", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.ceil(F.count(F.lit(1)) / BLOCK_NODES).cast("int").alias("parts"))
    earlier = F.slice("bands", 1, F.array_position("bands", F.col("band")).cast("int") - 1)
    open_ = (placed.join(mixed.filter("low < high").select("band", "parts"), "band")
             .join(drawn.select("id", "n_shingles", "bands"), "id").join(sets.select("id", "marks"), "id")
             .withColumn("earlier", earlier).drop("bands"))
    open_ = tables.materialise(open_, "open-buckets")
    one = open_.withColumn("part", F.pmod(F.hash("id"), "parts")).alias("one")
    two = open_.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("two")
    rest = (one.join(two.hint("shuffle_hash"),
                     (F.col("one.band") == F.col("two.band")) & (F.col("one.part") == F.col("two.part"))
                     & (F.col("one.id") < F.col("two.id")) & (F.col("one.component") != F.col("two.component"))
                     & (F.col("one.id") != F.col("one.hub")) & may_be_similar("one", "two", MARKS, percent)
                     & ~F.arrays_overlap("one.earlier", "two.earlier"))
            .select(F.col("one.id").alias("a"), F.col("two.id").alias("b")))
    more = verified(rest, sets, percent)
    joined = connected_components(tables.materialise(links.unionByName(more), "links"))
    groups = nodes.join(joined, nodes["node"] == joined["id"], "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    out = drawn.select("id", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      (F.col("id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id."""
    keyed, key = tables.with_row_key(docs, id_col)
    kept = near_duplicates(keyed, key, text_col, **options).filter("kept").select(key)
    return keyed.join(kept, key, "left_semi").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table on shingles of four words."""
    return near_duplicates(tables.read(spark, data_dir, "documents"), words=4)
