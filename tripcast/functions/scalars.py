"""Numeric helpers: log scaling, its inverse and seeded hash fractions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log1p_safe(c: Column) -> Column:
    """``ln(1 + x)``; NULL at or below -1 instead of -inf or NaN."""
    return F.when(c > -1, F.log1p(c)).otherwise(F.lit(None).cast("double"))


def inverse_log1p(c: Column, as_written: bool = False) -> Column:
    """Undo ``log1p``: ``expm1`` by default, ``exp`` (one too high) when asked."""
    return F.exp(c) if as_written else F.expm1(c)


def hash_fraction(key: Column, seed: int | str) -> Column:
    """A repeatable number in [0, 1) from a key and a seed.

    The first eight hex digits of ``md5('<seed>:<key>')`` divided by 2^32. It does
    not depend on partitioning or row order, and adding keys moves no other key.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)
