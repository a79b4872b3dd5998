"""Grouped aggregate expressions: moments, counts, distinct counts and any-flags.

Every function here returns a list of aggregate ``Column``s, so callers can fuse
many of them into a single ``groupBy(...).agg(...)``: one scan, one partial
(map-side) aggregation and one shuffle on the group key. All of them are
algebraic or bounded-state aggregates, so a group holding a third of all rows is
combined inside each map task before it is shuffled.

Moments follow the sample estimators: with ``n`` the non-null count,

* ``std``  – sample standard deviation, NULL when ``n < 2``;
* ``skew`` – NULL when ``n < 3``, 0 when std is 0, else ``g1 * sqrt(n(n-1)) / (n-2)``;
* ``kurt`` – NULL when ``n < 4``, 0 when std is 0, else
  ``((n+1) g2 + 6)(n-1) / ((n-2)(n-3))``;

where ``g1`` and ``g2`` are Spark's population skewness and excess kurtosis.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_skewness(x: Column) -> Column:
    """Bias-corrected sample skewness of ``x`` as an aggregate expression."""
    n = F.count(x).cast("double")
    std = F.stddev_samp(x)
    g1 = F.skewness(x)
    corrected = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(std == 0, F.lit(0.0))
            .otherwise(corrected))


def sample_kurtosis(x: Column) -> Column:
    """Bias-corrected sample excess kurtosis of ``x`` as an aggregate expression."""
    n = F.count(x).cast("double")
    std = F.stddev_samp(x)
    g2 = F.kurtosis(x)
    corrected = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(std == 0, F.lit(0.0))
            .otherwise(corrected))


def filled_sum(x: Column) -> Column:
    """Sum of non-null values, 0 when the group has none."""
    return F.coalesce(F.sum(x), F.lit(0.0))


def moments(x: Column, names: dict[str, str], with_count: str | None = None) -> list[Column]:
    """Sum, mean, sample std, skewness and kurtosis of ``x``.

    ``names`` maps any of ``sum, mean, std, skew, kurt`` to output names, in the
    order wanted; ``with_count`` names an optional non-null count column.
    """
    make = {
        "sum": lambda: filled_sum(x),
        "mean": lambda: F.avg(x),
        "std": lambda: F.stddev_samp(x),
        "skew": lambda: sample_skewness(x),
        "kurt": lambda: sample_kurtosis(x),
    }
    out = [F.count(x).alias(with_count)] if with_count else []
    out += [make[stat]().cast("double").alias(alias) for stat, alias in names.items()]
    return out


def non_null_counts(cols: list[str], suffix: str = "_totals") -> list[Column]:
    """``<col><suffix>``: number of rows where the column is not null."""
    return [F.count(F.col(c)).alias(f"{c}{suffix}") for c in cols]


def distinct_counts(cols: list[str], suffix: str = "_uniques") -> list[Column]:
    """``<col><suffix>``: exact number of distinct non-null values.

    Spark plans several exact distinct counts with one Expand and a two-level
    aggregation, so no per-group value set is ever held in memory.
    """
    return [F.count_distinct(F.col(c)).alias(f"{c}{suffix}") for c in cols]


def distinct_counts_by(df: DataFrame, key: str, cols: list[str], suffix: str = "_uniques") -> DataFrame:
    """Per key, exact distinct non-null counts of several columns, as a narrow plan.

    The columns are unpivoted to ``(key, column index, value)``, deduplicated
    (partially in each map task, then after a shuffle on the triple, which also
    spreads a hot key over many tasks) and counted per key. Rows stay three
    columns wide, unlike fusing distinct counts into a wide aggregation. Keys
    whose values are all null are absent; callers fill them with 0.
    """
    entries = [F.struct(F.lit(i).alias("k"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)]
    long = (df.select(F.col(key), F.explode(F.array(*entries)).alias("e"))
            .select(key, "e.k", "e.v").filter(F.col("v").isNotNull()).distinct())
    return long.groupBy(key).agg(
        *[F.count(F.when(F.col("k") == i, 1)).alias(f"{c}{suffix}") for i, c in enumerate(cols)])


def any_flags(flag_cols: list[Column], names: list[str]) -> list[Column]:
    """1 if any row of the group sets the flag, else 0."""
    return [F.coalesce(F.max(c), F.lit(0)).cast("int").alias(n) for c, n in zip(flag_cols, names)]
