"""Near-duplicate vectors by cosine, found with lattice hashing.

Each table of the index projects the unit vectors to eight dimensions and rounds them to
the nearest point of the E8 lattice. A vector lies in that cell and in the neighbouring
cell it is closest to; vectors that share a cell are compared by their exact cosine. How
many tables it takes to find pairs just at the limit is simulated first. Larger tables of
vectors hash with several lattices at once, so that cells stay small.

Equal vectors are one node from the start. A crowded cell is split into parts, and every
two parts meet in a group of bounded size. Tasks hand on numbers of links and one link per
vector to its group, never the pairs, so a thousand copies do not become a million rows.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import tables
from tripcast.llm.components import connected_components
from tripcast.llm.hashing import GOLDEN, mix
from tripcast.llm.neighbours import usable

#: Size of a unit of the lattice in standard deviations of a projection.
UNIT = 2.0
#: Chance to find a pair just at the limit.
RECALL = 0.98
#: Rows that one part of a crowded cell holds.
PART_ROWS = 1000
#: Rows from which on keys combine two lattices; one more for every hundredfold.
ONE_LATTICE_ROWS = 1_000_000


def shortest_steps() -> np.ndarray:
    """The 240 steps from a point of E8 to its nearest neighbours."""
    whole = [[a if k == i else b if k == j else 0 for k in range(8)]
             for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [signs for signs in itertools.product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0]
    return np.array(whole + halves)


STEPS = shortest_steps()


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of an even sum."""
    points = np.rint(x)
    off = x - points
    odd = np.flatnonzero(points.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    points[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return points


def lattice_points(x: np.ndarray) -> np.ndarray:
    """The points of E8 nearest to rows of eight numbers."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(vectors: np.ndarray, count: int, lattices: int, seed: int) -> np.ndarray:
    """Two keys per vector and table: of its cell and of the nearest cell beside it."""
    size = vectors.shape[1]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    draw = np.random.default_rng([seed, size])
    out = []
    for table in range(count):
        lines, shift = draw.standard_normal((size, 8 * lattices)) / UNIT, draw.uniform(0, 2, 8 * lattices)
        places = (unit @ lines + shift).reshape(-1, 8)
        points = lattice_points(places)
        gains = (places - points) @ STEPS.T
        best = gains.max(axis=1).reshape(-1, lattices).argmax(axis=1) + np.arange(len(unit)) * lattices
        beside = points.copy()
        beside[best] += STEPS[gains[best].argmax(axis=1)]
        for found in (points, beside):
            keys = np.full(len(unit), table * 4096 + size, np.uint64)
            for column in (2 * found).astype(np.int64).reshape(len(unit), -1).T:
                keys = mix(keys * np.uint64(3) + column.view(np.uint64) + GOLDEN)
            out.append(keys)
    return np.stack(out, axis=1)


def tables_needed(lattices: int, cosine: float, seed: int, size: int = 64, pairs: int = 4000) -> int:
    """Tables it takes to find pairs of this cosine with the chance ``RECALL``."""
    draw = np.random.default_rng(seed)
    one, other = draw.standard_normal((2, pairs, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other *= math.sqrt(max(0.0, 1 - cosine ** 2)) / np.linalg.norm(other, axis=1, keepdims=True)
    drawn = 8
    keys, near = (cells(x, drawn, lattices, seed).reshape(pairs, drawn, 2) for x in (one, cosine * one + other))
    hits = (keys[..., None] == near[:, :, None]).any(axis=(2, 3)).mean()
    return max(1, math.ceil(math.log(1 - RECALL) / math.log(min(0.999, max(1e-3, 1 - hits)))))


def hashed(vectors: DataFrame, count: int, lattices: int, seed: int) -> DataFrame:
    """``(id, digest, cells)``; equal vectors have one digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_numpy(zero_copy_only=False)
            sizes = np.array([len(row) for row in rows], np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                matrix = np.stack(rows[own]) + 0.0  # turns -0.0 into 0.0
                keys = cells(matrix, count, lattices, seed).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(own)),
                     pa.array([hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in matrix], pa.binary()),
                     pa.array(list(keys), pa.list_(pa.int64()))], ["id", "digest", "cells"])

    return vectors.mapInArrow(run, "id long, digest binary, cells array<long>")


def groups(labels: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """``labels`` lowered to the smallest one that can be reached over the links ``one - two``."""
    while True:
        low = np.minimum(labels[one], labels[two])
        if (low == labels[one]).all() and (low == labels[two]).all():
            return labels
        np.minimum.at(labels, one, low)
        np.minimum.at(labels, two, low)


def compared(entries: DataFrame, cosine: float) -> DataFrame:
    """Links within the groups ``(cell, low, high)``: ``(id, links, to)``.

    ``links`` counts the rows newly linked to ``id`` in this group. A pair that shares
    several cells counts in the smallest of them only. ``to`` is one row that ``id`` can reach.
    """

    def links(rows: pa.Table) -> pa.RecordBatch:
        ids, copies, part, low, high, cell = (rows[name].to_numpy() for name in ("id", "copies", "part", "low", "high", "cell"))
        own = rows["cells"].combine_chunks()
        own = own.flatten().to_numpy().reshape(len(ids), -1)
        vectors = rows["vector"].to_numpy()
        matrix = np.zeros((len(ids), max(map(len, vectors))))
        for i, vector in enumerate(vectors):
            matrix[i, :len(vector)] = vector
        lengths = np.sqrt((matrix ** 2).sum(axis=1))
        unit = matrix / lengths[:, None]
        group = np.cumsum((np.diff(cell, prepend=cell[0]) != 0) | (np.diff(low, prepend=low[0]) != 0)
                          | (np.diff(high, prepend=high[0]) != 0))
        one, two = np.nonzero(np.triu((unit @ unit.T >= cosine - 1e-9) & (group[:, None] == group), 1))
        across = (low[one] == high[one]) | (part[one] != part[two])
        one, two = one[across], two[across]
        exact = np.concatenate([(matrix[one[at:at + 50000]] * matrix[two[at:at + 50000]]).sum(axis=1)
                                for at in range(0, len(one), 50000)] or [np.zeros(0)])
        linked = exact / (lengths[one] * lengths[two]) >= cosine
        one, two = one[linked], two[linked]
        reach = groups(np.arange(len(ids)), one, two)
        for table in range(own.shape[1] // 2):
            for a, b in itertools.product((2 * table, 2 * table + 1), repeat=2):
                first = ~((own[one, a] == own[two, b]) & (own[one, a] < cell[one]))
                one, two = one[first], two[first]
        found = (np.bincount(one, copies[two], len(ids)) + np.bincount(two, copies[one], len(ids))).astype(np.int64)
        kept = np.flatnonzero((found > 0) | (reach != np.arange(len(ids))))
        return pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(found[kept]), pa.array(ids[reach[kept]])],
                                          ["id", "links", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            while held.num_rows > PART_ROWS:
                # Whole groups only: up to the last border within reach, or else the first one beyond.
                keys = np.stack([held[name].to_numpy() for name in ("cell", "low", "high")])
                borders = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
                if not len(borders):
                    break
                within = borders[borders <= PART_ROWS]
                end = int(within[-1] if len(within) else borders[0])
                yield links(held.slice(0, end))
                held = held.slice(end)
        if held is not None and held.num_rows:
            yield links(held)

    order = ["cell", "low", "high"]
    return (entries.repartition(*order).sortWithinPartitions(*order)
            .mapInArrow(run, "id long, links long, to long"))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           cosine: float = 0.9, seed: int = 23) -> DataFrame:
    """One row per vector: ``(id, n_links, component_id, kept)``.

    ``n_links`` counts the other vectors found at this ``cosine`` or above, and
    ``component_id`` is the smallest id that can be reached over such links. Vectors that
    are null, zero, or hold nulls or non-finite numbers link to nothing, and so do vectors of different
    lengths. Equal vectors are linked. Ids must be unique and not null; other columns are ignored.
    """
    kind = vectors.schema[vector_col].dataType
    ids = vectors.select(F.col(id_col).cast("long").alias("id"))
    rows = usable(vectors, id_col, vector_col).select(F.col("id").cast("long").alias("id"), F.col("vector").cast(kind).alias("vector"))
    size = rows.count()
    lattices = 1 + max(0, math.ceil(math.log(max(1, size) / ONE_LATTICE_ROWS, 100)))
    count = tables_needed(lattices, cosine, seed)
    drawn = tables.materialise(hashed(rows, count, lattices, seed), "vector-cells")
    nodes = tables.materialise(drawn.groupBy("digest").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")),
                               "vector-nodes")
    placed = drawn.select("id", "cells").join(nodes.select(F.col("node").alias("id"), "copies"), "id")
    cell = F.explode(F.array_distinct("cells")).alias("cell")
    shared = placed.select(cell).groupBy("cell").count().filter("count > 1")
    parts = shared.select("cell", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts"))
    entries = (placed.select("id", "copies", "cells", cell).join(parts, "cell")
               .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("id", "copies", "cells", "cell", "part", F.least("part", "other").alias("low"),
                       F.greatest("part", "other").alias("high")))
    found = tables.materialise(compared(entries.join(rows, "id"), cosine), "vector-links")
    joined = connected_components(found.filter("id != to").select(F.least("id", "to").alias("a"), F.greatest("id", "to").alias("b"))
                                  .distinct())
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups_ = (nodes.join(linked.withColumnRenamed("id", "node"), "node", "left")
               .join(joined.withColumnRenamed("id", "node"), "node", "left")
               .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component")))
    own = drawn.select("id", "digest").join(groups_, "digest").drop("digest")
    component = F.coalesce("component", "id")
    return ids.join(own, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"))


def vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate rows of the whole ``embeddings`` table."""
    return near_duplicate_vectors(tables.read(spark, data_dir, "embeddings"))
