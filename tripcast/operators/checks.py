"""Data checks that stop a pipeline before it produces wrong features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class DataCheckError(RuntimeError):
    """Raised when a data check fails; no output of the job is written."""


def union_schema_report(spark: SparkSession, base: DataFrame, addition: DataFrame) -> DataFrame:
    """One row per column of ``addition``: does ``base`` have it, with the same type?

    Built from the two schemas on the driver (a handful of rows); names compare
    case-sensitively.
    """
    base_types = {f.name: f.dataType for f in base.schema.fields}
    rows = [(f.name, f.name in base_types, base_types.get(f.name) == f.dataType)
            for f in addition.schema.fields]
    schema = T.StructType([
        T.StructField("column_name", T.StringType(), False),
        T.StructField("in_train", T.BooleanType(), False),
        T.StructField("same_type", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def check_union_schema(base: DataFrame, addition: DataFrame) -> None:
    """Fail when ``addition`` brings a column ``base`` lacks or disagrees on a type."""
    base_types = {f.name: f.dataType for f in base.schema.fields}
    bad = [f.name for f in addition.schema.fields if base_types.get(f.name) != f.dataType]
    if bad:
        raise DataCheckError(f"scoring table brings new or retyped columns: {bad}")


def check_unique_key(df: DataFrame, key: str) -> None:
    """Fail when a key value occurs twice (one aggregation, no collect of keys)."""
    dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DataCheckError(f"{key} {dup[0][0]!r} occurs {dup[0][1]} times")


def row_count_report(users: DataFrame, enriched: DataFrame, key: str = "id") -> DataFrame:
    """One row: users, feature_rows, distinct_ids and ok (all three equal).

    The user count is a scalar subquery, so the two sides are never joined.
    """
    n_users = users.agg(F.count(F.lit(1))).scalar()
    out = enriched.agg(F.count(F.lit(1)).alias("feature_rows"),
                       F.count_distinct(F.col(key)).alias("distinct_ids"))
    out = out.select(n_users.alias("users"), "feature_rows", "distinct_ids")
    return out.withColumn("ok", (F.col("users") == F.col("feature_rows"))
                          & (F.col("users") == F.col("distinct_ids")))


def check_row_count(report: DataFrame) -> DataFrame:
    """Fail the run when the row-count report is not ok; return it otherwise."""
    row = report.first()
    if row is None or not row["ok"]:
        raise DataCheckError(f"enrichment changed the number of users: {row}")
    return report
