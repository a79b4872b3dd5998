"""How the users to score differ from the labelled ones, column by column.

Both tables are unpivoted to (column, value) and counted there, so any number of values
is compared without collecting them: map tasks combine equal values, and a value that
most rows share costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.sources import tables


def value_counts(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``(column_name, value, <name>)``: how many rows hold each value, null included."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return (rows.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(name)))


def drift_of(train: DataFrame, scoring: DataFrame, key: str = "id") -> DataFrame:
    """Null shares, share of unseen values and distance of the distributions of every common column.

    ``drift`` is the total variation distance, from 0 for equal distributions to 1 for columns without a common
    value. Shares of a table without rows are 0.
    """
    columns = [c for c in train.columns if c in scoring.columns and c != key]
    counts = value_counts(train, columns, "train").withColumn("scoring", F.lit(0).cast("long")).unionByName(
        value_counts(scoring, columns, "scoring").withColumn("train", F.lit(0).cast("long")))
    values = counts.groupBy("column_name", "value").agg(F.sum("train").alias("train"), F.sum("scoring").alias("scoring"))
    # Every row has one value per column, so a column's counts add up to the rows of its table.
    rows = values.groupBy("column_name").agg(F.greatest(F.sum("train"), F.lit(1)).alias("train_rows"),
                                             F.greatest(F.sum("scoring"), F.lit(1)).alias("scoring_rows"))
    train_share, scoring_share = F.col("train") / F.col("train_rows"), F.col("scoring") / F.col("scoring_rows")
    missing, unseen = F.col("value").isNull(), F.col("value").isNotNull() & (F.col("train") == 0)

    def total(share: Column, name: str) -> Column:
        return F.least(F.lit(1.0), F.coalesce(F.sum(share), F.lit(0.0))).alias(name)

    return values.join(rows, "column_name").groupBy("column_name").agg(
        total(F.when(missing, train_share), "train_null_share"), total(F.when(missing, scoring_share), "scoring_null_share"),
        (F.coalesce(F.sum(F.when(unseen, F.col("scoring"))), F.lit(0)) / F.max("scoring_rows")).alias("unseen_share"),
        total(F.abs(train_share - scoring_share) / 2, "drift")).select(
        "column_name", "train_null_share", "scoring_null_share", "unseen_share",
        F.greatest("drift", "unseen_share").alias("drift"))


def train_scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift between ``train_users`` and ``test_users``; columns near 1 cannot carry over to scoring."""
    return drift_of(tables.train_users(spark, data_dir), tables.test_users(spark, data_dir))


_USER_COLUMNS = [name for name in tables.TEST_USERS_SCHEMA.names if name != "id"]
TRAIN_SCORING_DRIFT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, (SELECT avg(({c} IS NULL)::INT) FROM train_users) AS train_null_share,
       (SELECT avg(({c} IS NULL)::INT) FROM test_users) AS scoring_null_share,
       (SELECT avg(({c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM train_users WHERE {c} IS NOT NULL))::INT)
        FROM test_users) AS unseen_share,
       (SELECT sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2
        FROM (SELECT {c} AS v, count(*) / (SELECT count(*) FROM train_users) AS share FROM train_users GROUP BY ALL) a
        FULL JOIN (SELECT {c} AS v, count(*) / (SELECT count(*) FROM test_users) AS share FROM test_users GROUP BY ALL) b
        ON a.v IS NOT DISTINCT FROM b.v) AS drift""" for c in _USER_COLUMNS)
