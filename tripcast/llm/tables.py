"""Shared steps of the corpus operators: reading, lineage cuts, row keys, text normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.session import ship_package, work_dir
from tripcast.sources.tables import table_path

ROW_KEY = "_row_key"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table as stored, with all its columns."""
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null becomes empty.

    For text without other letters ``lower`` does the same and is much faster.
    """
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def with_row_key(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that is unique and never null.

    That is ``id_col`` where it qualifies. Otherwise the rows are written once with
    a new key, so that rows with missing or repeated ids stay apart.
    """
    ids = docs.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    if not ids.filter(F.col("id").isNull() | (F.col("n") > 1)).head(1):
        return docs, id_col
    return materialise(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed"), ROW_KEY
