"""Fitting category vocabularies that name one-hot columns.

All vocabularies of a table are fetched in one job (unpivot, distinct, collect). One
column per level is asked for here, so the levels have to reach the driver, which
plans the columns. Models encode their categories as sparse vectors instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_vocabularies(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values per column, in code-point (binary) order."""
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    if columns:
        pairs = (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
                 .unpivot([], columns, "column_name", "value").filter(F.col("value").isNotNull()).distinct())
        for row in pairs.collect():
            vocab[row["column_name"]].append(row["value"])
    return {c: sorted(values) for c, values in vocab.items()}
