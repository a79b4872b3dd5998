"""Reshaping: pivots into named columns, dimension flattening and one-hot encoding.

Pivots are written as conditional aggregates over a value list that the caller
fixes (or that is fitted once as a vocabulary), so the output schema is stable
and the pivot fuses into the same single aggregation as any other statistic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.operators.aggregates import filled_sum, sample_skewness


def pivot_stats(key: Column, x: Column, values: dict[str, str],
                stats: list[str], pattern: str = "{stat}_{name}") -> list[Column]:
    """Per pivot value, statistics of ``x`` over the rows whose key equals it.

    ``values`` maps output names to exact key values. ``stats`` picks from
    ``sum`` (0 when the value's rows are all null, NULL without rows), ``mean``,
    ``std`` (sample) and ``skew``. Columns come out grouped by statistic.
    """
    out = []
    for stat in stats:
        for name, value in values.items():
            hit = key == F.lit(value)
            picked = F.when(hit, x)
            if stat == "sum":
                agg = F.sum(F.when(hit, F.coalesce(x, F.lit(0.0))))
            elif stat == "mean":
                agg = F.avg(picked)
            elif stat == "std":
                agg = F.stddev_samp(picked)
            elif stat == "skew":
                agg = sample_skewness(picked)
            else:
                raise ValueError(f"unknown statistic {stat!r}")
            out.append(agg.cast("double").alias(pattern.format(stat=stat, name=name)))
    return out


def flatten_dimension(df: DataFrame, key: str, codes: list[str], attributes: list[str]) -> DataFrame:
    """Turn a keyed table into one row of ``<code>_<attribute>`` columns.

    Codes missing from the table give NULL cells; codes not listed are ignored;
    the key must be unique among listed codes (``first`` picks the only row).
    """
    aggs = []
    for code in codes:
        hit = F.col(key) == F.lit(code)
        for attr in attributes:
            aggs.append(F.first(F.when(hit, F.col(attr)), ignorenulls=True).alias(f"{code}_{attr}"))
    return df.filter(F.col(key).isin(codes)).groupBy().agg(*aggs)


def indicator_name(column: str, value: str) -> str:
    """Column name for the indicator of ``column == value``.

    Dots and backticks become ``_``: Spark reads a dot in a name as a struct
    field access, so a level such as ``Browser 2.0`` must not keep it.
    """
    return f"{column}_{value}".replace(".", "_").replace("`", "_")


def indicator_names(column: str, vocabulary: list[str], taken: set[str]) -> list[str]:
    """Names for a column's indicators, unique against ``taken`` (which is updated).

    A name that collides after cleaning gets the value's vocabulary position as
    a suffix, so names depend only on the vocabulary.
    """
    names = []
    for position, value in enumerate(vocabulary):
        name = indicator_name(column, value)
        if name in taken:
            name = f"{name}__{position}"
        if name in taken:
            raise ValueError(f"one-hot column name {name!r} collides")
        taken.add(name)
        names.append(name)
    return names


def one_hot_columns(column: str, vocabulary: list[str], names: list[str] | None = None) -> list[Column]:
    """0/1 indicator per vocabulary value; NULL and unseen values give all zeros."""
    c = F.col(column)
    names = names or [indicator_name(column, v) for v in vocabulary]
    return [F.coalesce(c == F.lit(v), F.lit(False)).cast("int").alias(n)
            for v, n in zip(vocabulary, names)]


def one_hot_encode(df: DataFrame, vocabularies: dict[str, list[str]]) -> DataFrame:
    """Replace each vocabulary column by its indicator columns; others pass through."""
    kept = [c for c in df.columns if c not in vocabularies]
    taken = set(kept)
    new = []
    for column, vocab in vocabularies.items():
        new.extend(one_hot_columns(column, vocab, indicator_names(column, vocab, taken)))
    return df.select(*[F.col(f"`{c}`") for c in kept], *new)
