"""Approximate nearest neighbours by cosine with multiprobe p-stable hashing.

Vectors are scaled to length one and hashed by a few Gaussian projections, cut into
cells, in several tables. A query looks into its own bucket of each table and then into
the buckets around it, in the order of how likely a near vector fell there, judged by
the query's distance to the cell borders. Candidates are ranked by their exact cosine.

The number of tables and projections and how many buckets to visit are measured, not
guessed: a fixed number of pilot queries is searched exactly over all rows first. Each
shape of ``SHAPES`` gets the smallest number of probes that finds ``recall`` of their
neighbours, and a sample of rows tells how many rows it would then score. The cheapest
shape is used: one coarse table while there are few rows, finer buckets as they grow in
number. All rows are indexed. The rows of a large bucket and the queries that look into it are both split, and
each part of the one meets each block of the other in a group of bounded size. Vectors
with many equal copies are represented by the few copies that can appear in an answer.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm import tables

#: Tables, projections per table, and the farthest cells to try on each line.
SHAPES = [(1, 2, 4), (1, 3, 3), (1, 5, 1), (2, 5, 1), (4, 5, 1), (4, 7, 1), (4, 9, 1)]
WIDTH = 1.0
#: A probe moves at most so many coordinates out of the query's own cell.
MOVED = 3
#: Moving a vector to a bucket takes about as long as scoring so many pairs.
MOVE_COST = 100
PILOTS, SAMPLE = 64, 20_000
GROUP_ROWS = 2000
GROUP = ["hashed", "bucket", "part", "block"]


def steps_around(projections: int, reach: int) -> np.ndarray:
    """Every way to leave a cell by up to ``reach`` cells in up to ``MOVED`` coordinates."""
    found = [np.zeros((1, projections), np.int64)]
    away = [step for step in range(-reach, reach + 1) if step]
    for count in range(1, min(MOVED, projections) + 1):
        moves = np.array(list(itertools.product(away, repeat=count)))
        for at in itertools.combinations(range(projections), count):
            steps = np.zeros((len(moves), projections), np.int64)
            steps[:, at] = moves
            found.append(steps)
    return np.concatenate(found)


class Hashes:
    """Bucket numbers of vectors, and of the places near a query."""

    def __init__(self, size: int, seed: int, tables: int, projections: int, reach: int) -> None:
        draw = np.random.default_rng(seed)
        self.lines = draw.standard_normal((tables, projections, size))
        self.shifts = draw.uniform(0, WIDTH, (tables, projections))
        self.factors = draw.integers(1, 2**62, projections) * 2 + 1
        self.reach, self.steps = reach, steps_around(projections, reach)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Position of each vector on each line, in cells: ``(tables, vectors, projections)``."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (np.einsum("tpd,nd->tnp", self.lines, unit) + self.shifts[:, None]) / WIDTH

    def number(self, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) * self.factors).sum(axis=-1)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        return self.number(np.floor(self.places(vectors)))

    def probes(self, vectors: np.ndarray, count: int | None = None) -> np.ndarray:
        """The first ``count`` buckets around each vector, likeliest first: ``(tables, vectors, count)``."""
        found = []
        for at in range(0, len(vectors), 256):
            places = self.places(vectors[at:at + 256])
            cells = np.floor(places)
            inside = places - cells
            gaps = np.stack([np.where(step < 0, inside - step - 1, np.where(step > 0, step - inside, 0.0))
                             for step in range(-self.reach, self.reach + 1)], axis=-1) ** 2
            cost = sum(gaps[:, :, k, self.steps[:, k] + self.reach] for k in range(self.steps.shape[1]))
            order = np.argsort(cost, axis=-1, kind="stable")[:, :, :count]
            # The number of a cell is linear in its coordinates.
            found.append(self.number(cells)[:, :, None] + self.number(self.steps)[order])
        return np.concatenate(found, axis=1)


def fit_hashes(asked: np.ndarray, near: np.ndarray, sample: np.ndarray, n_rows: int, n_queries: int,
               recall: float, seed: int) -> tuple[Hashes, int]:
    """The cheapest hashes and number of probes per table that find ``recall`` of the pairs ``asked``, ``near``.

    ``sample`` holds rows of the table; the cost is that of ``n_queries`` searches among ``n_rows`` rows.
    """
    best = None
    for shape in SHAPES:
        hashes = Hashes(asked.shape[1], seed, *shape)
        around = hashes.probes(asked)
        hits = around == hashes.buckets(near)[:, :, None]
        first = np.where(hits.any(axis=2), hits.argmax(axis=2), len(hashes.steps)).min(axis=0)
        probes = int(np.quantile(first, recall, method="higher")) + 1
        if probes > len(hashes.steps) and best:
            continue
        probes = min(probes, len(hashes.steps))
        scored = sum(np.isin(rows, looked).sum() for rows, table in zip(hashes.buckets(sample), around)
                     for looked in table[:, :probes]) / len(asked) / len(sample)
        cost = n_queries * n_rows * scored + MOVE_COST * shape[0] * (n_queries * probes + n_rows)
        if best is None or cost < best[0]:
            best = cost, hashes, probes
    return best[1:]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that can be compared: finite, complete and not zero."""
    value = F.col(vector_col).cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).alias("id"), value.alias("vector")).filter(
        F.col("id").isNotNull() & F.col(vector_col).isNotNull() & fine & F.exists(value, lambda x: x != 0))


def nearest_in_group(k: int):
    """Scores the queries of a group against its rows and keeps ``k`` for each query."""

    def search(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            ids, own = rows["id"].to_numpy(), queries["id"].to_numpy()
            matrix, asked = np.stack(rows["vector"].to_numpy()), np.stack(queries["vector"].to_numpy())
            lengths, sizes = np.sqrt((matrix ** 2).sum(axis=1)), np.sqrt((asked ** 2).sum(axis=1))
            for at in range(0, len(own), 512):
                rough = asked[at:at + 512] @ (matrix / lengths[:, None]).T / sizes[at:at + 512, None]
                least = -np.partition(-rough, min(k, len(ids) - 1), axis=1)[:, min(k, len(ids) - 1)]
                for i, (line, low) in enumerate(zip(rough, least), at):
                    near = np.flatnonzero(line >= low - 1e-9)
                    near = near[ids[near] != own[i]]
                    score = (matrix[near] * asked[i]).sum(axis=1) / (lengths[near] * sizes[i])
                    best = np.lexsort((ids[near], -score))[:k]
                    out.append((np.full(len(best), own[i]), ids[near][best], score[best]))
        columns = map(np.concatenate, zip(*out)) if out else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def search_groups(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    found = queries.groupBy(*GROUP).cogroup(rows.groupBy(*GROUP)).applyInPandas(
        nearest_in_group(k), "query_id long, vec_id long, score double")
    return ranked(found, k)


def piece(pieces: Column) -> Column:
    """The one of ``pieces`` that a row belongs to."""
    return F.pmod(F.xxhash64("id"), pieces).cast("int")


def every(pieces: Column) -> Column:
    """One copy of a row for each of ``pieces``."""
    return F.explode(F.sequence(F.lit(0), pieces - 1))


def exact_neighbours(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The true neighbours of ``queries`` among ``rows``, both ``(id, vector)``, block against block."""
    blocks = max(1, math.ceil(queries.count() / GROUP_ROWS))
    parts = max(1, math.ceil(rows.count() / GROUP_ROWS))

    def dealt(df: DataFrame, part: Column, block: Column) -> DataFrame:
        return (df.select("id", "vector", F.lit(0).alias("hashed"), F.lit(0).alias("bucket"))
                .withColumn("part", part).withColumn("block", block))

    asked = dealt(queries, every(F.lit(parts)), piece(F.lit(blocks)))
    held = dealt(rows, piece(F.lit(parts)), every(F.lit(blocks)))
    return search_groups(asked, held, k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = 0.97, seed: int = 11) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``, but not the row itself.

    Returns ``(query_id, rank, vec_id, score)`` with the exact cosine; ties go to smaller ids.
    Vectors that are null, zero, or hold nulls or non-finite numbers take no part. All
    others must have one length. Queries for which the buckets held fewer than ``k`` rows
    are searched exactly, so nobody gets fewer neighbours than there are.
    """
    same = Window.partitionBy("vector").orderBy("id")
    rows = (usable(vectors, id_col, vector_col).withColumn("copy", F.row_number().over(same))
            .filter(F.col("copy") <= k + 1).drop("copy"))
    rows = tables.materialise(rows, "vectors")
    asked = tables.materialise(usable(queries, id_col, vector_col), "queries")
    # Bounded by PILOTS: the pilot queries and their neighbours.
    pilots = asked.orderBy(F.xxhash64("id"), "id").limit(PILOTS)
    truth = (exact_neighbours(pilots, rows, k).join(asked.select(F.col("id").alias("query_id"), "vector"), "query_id")
             .join(rows.select(F.col("id").alias("vec_id"), F.col("vector").alias("near")), "vec_id")
             .select("vector", "near").toPandas())
    if truth.empty:
        return ranked(asked.limit(0).select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"),
                                            F.lit(0.0).alias("score")), k)
    n_rows = rows.count()
    # Bounded: about SAMPLE rows, whatever the size of the table.
    sample = rows.filter(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(math.ceil(n_rows / SAMPLE))) == 0).select("vector").toArrow()
    sample = np.stack(sample["vector"].to_numpy()) if len(sample) else np.stack(truth["near"].to_numpy())
    hashes, probes = fit_hashes(np.stack(truth["vector"].to_numpy()), np.stack(truth["near"].to_numpy()), sample,
                                n_rows, asked.count(), recall, seed)

    def hashed(of_query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    matrix = np.stack(batch.column(1).to_numpy(zero_copy_only=False))
                    found = hashes.probes(matrix, probes) if of_query else hashes.buckets(matrix)[:, :, None]
                    flat = found.transpose(1, 0, 2).reshape(len(matrix), -1)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(flat), pa.list_(pa.int64()))],
                                                     ["id", "vector", "buckets"])
        return run

    def placed(df: DataFrame, of_query: bool) -> DataFrame:
        """One row for each bucket that a vector is in or, as a query, looks into."""
        per_table = probes if of_query else 1
        found = df.mapInArrow(hashed(of_query), "id long, vector array<double>, buckets array<long>")
        found = tables.materialise(found, "query-buckets" if of_query else "vector-buckets")
        found = found.select("id", "vector", F.posexplode("buckets").alias("at", "bucket"))
        return found.withColumn("hashed", F.floor(F.col("at") / per_table).cast("int")).drop("at")

    def pieces(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("hashed", "bucket").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias(name))

    index, looking = placed(rows, False), placed(asked, True)
    # One small row per bucket; Spark chooses the join by their size, since finer buckets are many.
    sizes = tables.materialise(
        pieces(index, "parts").join(pieces(looking, "blocks"), ["hashed", "bucket"]), "bucket-sizes")
    held = (index.join(sizes, ["hashed", "bucket"]).withColumn("part", piece(F.col("parts")))
            .withColumn("block", every(F.col("blocks"))).drop("parts", "blocks"))
    looking = (looking.join(sizes, ["hashed", "bucket"]).withColumn("block", piece(F.col("blocks")))
               .withColumn("part", every(F.col("parts"))).drop("parts", "blocks"))
    found = tables.materialise(search_groups(looking, held, k), "neighbours")
    enough = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = asked.join(enough, "id", "left_anti")
    if not short.head(1):
        return found
    rest = exact_neighbours(short, rows, k)
    return found.join(enough.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth row of the ``embeddings`` table."""
    vectors = tables.read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))
