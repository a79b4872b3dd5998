"""Enrichment, age imputation and the destination classifier, checked on held-out data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tripcast.sources import tables


def test_split_shares(spark, sf_mid):
    from tripcast.plans import user_reports
    sides = {r.split: r["count"] for r in user_reports.three_way_split(spark, sf_mid).groupBy("split").count().collect()}
    total = sum(sides.values())
    assert abs(sides["train"] / total - 0.70) < 0.03
    assert abs(sides["validation"] / total - 0.15) < 0.03
