"""Readers and sinks: headered CSV reads like Parquet, and the submission CSV round-trips."""

from __future__ import annotations

import os

import pytest
from tripcast.sources import tables
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def csv_dir(spark, sf_small, tmp_path_factory):
    """The small tables rewritten as headered CSV folders named ``<table>.csv``."""
    folder = str(tmp_path_factory.mktemp("csv"))
    for name in tables.SCHEMAS:
        (spark.read.parquet(tables.table_path(sf_small, name))
         .write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, f"{name}.csv")))
    return folder


@pytest.mark.parametrize("name", sorted(tables.SCHEMAS))
def test_csv_reads_like_parquet(spark, sf_small, csv_dir, name):
    from_csv = tables.read_table(spark, csv_dir, name, fmt="csv")
    from_parquet = tables.read_table(spark, sf_small, name)
    assert from_csv.schema == from_parquet.schema
    assert_same_rows(from_csv, from_parquet.toPandas(), rel=0.0)


def test_unknown_format_is_refused(spark, sf_small):
    with pytest.raises(ValueError):
        tables.read_table(spark, sf_small, "countries", fmt="json")
