"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm import tables


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links (a, b)``; a component is its smallest id.

    Every pass merges each node into the neighbour that a random order of that pass puts
    first, and keeps only links between different nodes. The graph shrinks by a constant
    factor a pass, whatever its shape. Nothing but one flag per pass reaches the driver.
    At the end the passes are followed backwards, each over the nodes that it still had.
    """
    passes: list[DataFrame] = []
    while links.head(1):
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def rank(name: str):
            return F.struct(F.xxhash64(F.lit(len(passes)), name).alias("order"), F.col(name).alias("id"))

        moves = both.groupBy("a").agg(F.min(rank("b")).alias("first"))
        moves = tables.materialise(
            moves.select(F.col("a").alias("at"), F.least("first", rank("a"))["id"].alias("to")), "merge-moves")
        links = (links.join(moves.select(F.col("at").alias("a"), F.col("to").alias("to_a")), "a")
                 .join(moves.select(F.col("at").alias("b"), F.col("to").alias("to_b")), "b")
                 .filter("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                 .distinct())
        links = tables.materialise(links, "merge-links")
        passes.append(moves)
    if not passes:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    merged = passes.pop()
    while passes:
        later = merged.select(F.col("at").alias("to"), F.col("to").alias("end"))
        merged = passes.pop().join(later, "to", "left").select("at", F.coalesce("end", "to").alias("to"))
        merged = tables.materialise(merged, "merged")
    smallest = merged.groupBy("to").agg(F.min("at").alias("component"))
    return tables.materialise(merged.join(smallest, "to").select(F.col("at").alias("id"), "component"), "components")
