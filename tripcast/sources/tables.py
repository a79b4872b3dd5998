"""Declared schemas and readers for the raw tables of the booking site.

Every reader applies a declared schema (no inference), so a file whose types
drift fails at read time instead of producing silently different features.
Floating NaN in measures is normalised to SQL NULL on read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.operators.checks import check_union_schema

_USER_FIELDS = [
    ("id", T.StringType()),
    ("date_account_created", T.StringType()),
    ("timestamp_first_active", T.LongType()),
    ("date_first_booking", T.StringType()),
    ("gender", T.StringType()),
    ("age", T.DoubleType()),
    ("signup_method", T.StringType()),
    ("signup_flow", T.IntegerType()),
    ("language", T.StringType()),
    ("affiliate_channel", T.StringType()),
    ("affiliate_provider", T.StringType()),
    ("first_affiliate_tracked", T.StringType()),
    ("signup_app", T.StringType()),
    ("first_device_type", T.StringType()),
    ("first_browser", T.StringType()),
]

TEST_USERS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _USER_FIELDS])
TRAIN_USERS_SCHEMA = T.StructType(
    TEST_USERS_SCHEMA.fields + [T.StructField("country_destination", T.StringType(), True)])

WEB_SESSIONS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("action", T.StringType(), True),
    T.StructField("action_type", T.StringType(), True),
    T.StructField("action_detail", T.StringType(), True),
    T.StructField("device_type", T.StringType(), True),
    T.StructField("secs_elapsed", T.DoubleType(), True),
])

TIMED_ACTIONS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("event_time", T.TimestampNTZType(), True),
    T.StructField("action", T.StringType(), True),
    T.StructField("action_type", T.StringType(), True),
    T.StructField("device_type", T.StringType(), True),
    T.StructField("load_date", T.DateType(), True),
])

COUNTRIES_SCHEMA = T.StructType([
    T.StructField("country_destination", T.StringType(), True),
    T.StructField("lat_destination", T.DoubleType(), True),
    T.StructField("lng_destination", T.DoubleType(), True),
    T.StructField("distance_km", T.DoubleType(), True),
    T.StructField("destination_km2", T.DoubleType(), True),
    T.StructField("destination_language", T.StringType(), True),
    T.StructField("language_levenshtein_distance", T.DoubleType(), True),
])

AGE_GENDER_BKTS_SCHEMA = T.StructType([
    T.StructField("age_bucket", T.StringType(), True),
    T.StructField("country_destination", T.StringType(), True),
    T.StructField("gender", T.StringType(), True),
    T.StructField("population_in_thousands", T.DoubleType(), True),
    T.StructField("year", T.IntegerType(), True),
])

SCHEMAS = {
    "train_users": TRAIN_USERS_SCHEMA,
    "test_users": TEST_USERS_SCHEMA,
    "web_sessions": WEB_SESSIONS_SCHEMA,
    "timed_actions": TIMED_ACTIONS_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
    "age_gender_bkts": AGE_GENDER_BKTS_SCHEMA,
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN with NULL in every double or float column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            cols.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType))
                        .otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a table inside a data folder: ``<base>/<name>.<fmt>``."""
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema from Parquet or headered CSV."""
    schema = SCHEMAS[name]
    path = table_path(base_dir, name, fmt)
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        df = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return nan_to_null(df)


def read_raw(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A table as stored, without the declared schema, to check what a file brings.

    CSV columns come back as text (no type inference), so only names compare.
    """
    path = table_path(base_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.option("header", True).csv(path)


def train_users(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "train_users", fmt)


def test_users(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "test_users", fmt)


def web_sessions(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "web_sessions", fmt)


def timed_actions(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "timed_actions", fmt)


def countries(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "countries", fmt)


def age_gender_bkts(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "age_gender_bkts", fmt)


def all_users(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Labelled and unlabelled users stacked by name, with an ``is_train`` flag.

    Scoring rows get a null ``country_destination``. Fails if the scoring table brings a
    column that the labelled one lacks, or another type.
    """
    check_union_schema(read_raw(spark, base_dir, "train_users", fmt), read_raw(spark, base_dir, "test_users", fmt))
    train = train_users(spark, base_dir, fmt).withColumn("is_train", F.lit(True))
    test = test_users(spark, base_dir, fmt).withColumn("is_train", F.lit(False))
    return train.unionByName(test, allowMissingColumns=True)


def input_state(spark: SparkSession, base_dir: str, names: tuple[str, ...], fmt: str = "parquet") -> tuple:
    """Row count and newest file time of each table; changes when a table does."""
    return tuple(tuple(spark.read.format(fmt).schema(SCHEMAS[name]).load(table_path(base_dir, name, fmt)).agg(
        F.count(F.lit(1)), F.max("_metadata.file_modification_time")).first()) for name in names)
