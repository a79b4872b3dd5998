"""Monitoring and exploration reports over the user tables.

Each report is a grouped aggregate over one scan of the user tables; shares
divide by a total computed in the same plan (a scalar subquery or a window over
already-aggregated groups, whose size is bounded by the number of labels).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions import age as age_rules
from tripcast.functions import dates
from tripcast.operators import checks
from tripcast.operators.checks import DataCheckError, union_schema_report
from tripcast.operators.reshape import one_hot_encode
from tripcast.operators.splits import AGE_SPLIT_SEED, DESTINATION_SPLIT_SEED, two_way_side, three_way_side
from tripcast.operators.vocabulary import fit_vocabularies
from tripcast.plans.users import filled_affiliate, normalised_gender
from tripcast.sources import tables

NO_BOOKING = "NDF"


def _booked() -> F.Column:
    return F.coalesce(F.col("country_destination") != F.lit(NO_BOOKING), F.lit(False))


def _share_within(df: DataFrame, group: str, count: str = "users") -> DataFrame:
    """Add ``share`` = count / group total, over already-aggregated rows."""
    return df.withColumn("share", F.col(count) / F.sum(count).over(Window.partitionBy(group)))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per destination label and each label's share of all labelled users."""
    train = tables.train_users(spark, data_dir)
    total = train.agg(F.count(F.lit(1))).scalar()
    return (train.groupBy("country_destination").agg(F.count(F.lit(1)).alias("users"))
            .withColumn("share", F.col("users") / total))


LABEL_DISTRIBUTION_SQL = """
SELECT country_destination, count(*) AS users, count(*) / (SELECT count(*) FROM train_users) AS share
FROM train_users GROUP BY country_destination
"""


def language_destination_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interface language, the distribution of destination labels."""
    counts = (tables.train_users(spark, data_dir)
              .groupBy("language", "country_destination").agg(F.count(F.lit(1)).alias("users")))
    return _share_within(counts, "language")


LANGUAGE_DESTINATION_SHARE_SQL = """
SELECT language, country_destination, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY language) AS share
FROM train_users GROUP BY language, country_destination
"""


def destination_share_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per marketing channel, the distribution of destination labels."""
    counts = (tables.train_users(spark, data_dir)
              .groupBy("affiliate_channel", "country_destination").agg(F.count(F.lit(1)).alias("users")))
    return _share_within(counts, "affiliate_channel")


DESTINATION_SHARE_BY_CHANNEL_SQL = """
SELECT affiliate_channel, country_destination, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY affiliate_channel) AS share
FROM train_users GROUP BY affiliate_channel, country_destination
"""


def booking_rate_by_signup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-creation month: labelled signups, how many booked, and the rate."""
    month = F.trunc(dates.parse_date("date_account_created"), "month")
    return (tables.train_users(spark, data_dir)
            .groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("users"), F.sum(_booked().cast("long")).alias("booked"))
            .withColumn("rate", F.col("booked") / F.col("users")))


BOOKING_RATE_BY_SIGNUP_MONTH_SQL = """
SELECT date_trunc('month', try_strptime(date_account_created, '%Y-%m-%d'))::DATE AS month,
       count(*) AS users, sum(CASE WHEN country_destination <> 'NDF' THEN 1 ELSE 0 END)::BIGINT AS booked,
       sum(CASE WHEN country_destination <> 'NDF' THEN 1 ELSE 0 END) / count(*) AS rate
FROM train_users GROUP BY 1
"""


def days_to_booking_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, the spread of days from account creation to first booking."""
    days = dates.day_difference(dates.parse_date("date_first_booking"),
                                dates.parse_date("date_account_created"))
    return (tables.train_users(spark, data_dir)
            .select("country_destination", days.alias("days"))
            .filter(F.col("days").isNotNull())
            .groupBy("country_destination")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.min("days").alias("min_days"), F.max("days").alias("max_days"),
                 F.avg("days").alias("avg_days"),
                 F.count(F.when(F.col("days") < 0, 1)).alias("negative_users"),
                 F.count(F.when(F.col("days") == 0, 1)).alias("same_day_users")))


DAYS_TO_BOOKING_BY_DESTINATION_SQL = """
WITH d AS (SELECT country_destination,
                  (try_strptime(date_first_booking, '%Y-%m-%d')::DATE
                   - try_strptime(date_account_created, '%Y-%m-%d')::DATE)::INT AS days FROM train_users)
SELECT country_destination, count(*) AS users, min(days) AS min_days, max(days) AS max_days,
       avg(days) AS avg_days, count(CASE WHEN days < 0 THEN 1 END) AS negative_users,
       count(CASE WHEN days = 0 THEN 1 END) AS same_day_users
FROM d WHERE days IS NOT NULL GROUP BY country_destination
"""


def _usable_age() -> F.Column:
    year = dates.calendar_year(dates.parse_date("date_account_created"))
    return age_rules.usable_age(F.col("age"), year)


def age_band_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled users by cleaned ten-year age band and destination label."""
    return (tables.train_users(spark, data_dir)
            .groupBy(age_rules.age_band(_usable_age()).alias("band"), "country_destination")
            .agg(F.count(F.lit(1)).alias("users")))


def _usable_age_sql(src: str) -> str:
    return f"""
(WITH u AS (SELECT *, year(try_strptime(date_account_created, '%Y-%m-%d')) AS y FROM {src}),
r1 AS (SELECT *, CASE WHEN age < 10 OR age > 2010 OR (age > 100 AND age < 120) THEN NULL ELSE age END AS a1 FROM u),
r2 AS (SELECT *, CASE WHEN a1 > 120 AND a1 < 998 THEN y - a1 - 1800 ELSE a1 END AS a2 FROM r1),
r3 AS (SELECT *, CASE WHEN a2 > 1000 AND a2 < 2010 THEN y - a2 ELSE a2 END AS a3 FROM r2)
SELECT *, CASE WHEN a3 >= 10 AND a3 <= 100 THEN a3::DOUBLE END AS age_clean FROM r3)"""


AGE_BAND_DESTINATION_SQL = f"""
SELECT CASE WHEN age_clean IS NULL THEN 'unknown' WHEN age_clean >= 90 THEN '90-100'
            ELSE CAST(CAST(floor(age_clean / 10) * 10 AS INT) AS VARCHAR) || '-'
                 || CAST(CAST(floor(age_clean / 10) * 10 + 9 AS INT) AS VARCHAR) END AS band,
       country_destination, count(*) AS users
FROM {_usable_age_sql('train_users')} GROUP BY 1, 2
"""


def signup_app_device_booking_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup app and device: labelled users, bookers and booking rate."""
    return (tables.train_users(spark, data_dir)
            .groupBy("signup_app", "first_device_type")
            .agg(F.count(F.lit(1)).alias("users"), F.sum(_booked().cast("long")).alias("booked"))
            .withColumn("rate", F.col("booked") / F.col("users")))


SIGNUP_APP_DEVICE_BOOKING_RATE_SQL = """
SELECT signup_app, first_device_type, count(*) AS users,
       sum(CASE WHEN country_destination <> 'NDF' THEN 1 ELSE 0 END)::BIGINT AS booked,
       sum(CASE WHEN country_destination <> 'NDF' THEN 1 ELSE 0 END) / count(*) AS rate
FROM train_users GROUP BY 1, 2
"""


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per lower-cased gender, by table and in total."""
    users = tables.all_users(spark, data_dir)
    return (users.groupBy(normalised_gender().alias("gender"))
            .agg(F.count(F.when(F.col("is_train"), 1)).alias("train_users"),
                 F.count(F.when(~F.col("is_train"), 1)).alias("test_users"),
                 F.count(F.lit(1)).alias("users")))


GENDER_COUNTS_SQL = """
WITH u AS (SELECT lower(gender) AS gender, 1 AS t FROM train_users
           UNION ALL SELECT lower(gender), 0 FROM test_users)
SELECT gender, sum(t)::BIGINT AS train_users, sum(1 - t)::BIGINT AS test_users, count(*) AS users
FROM u GROUP BY gender
"""


def age_repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per age-cleaning outcome, to monitor junk ages."""
    return (tables.all_users(spark, data_dir)
            .groupBy(age_rules.repair_outcome(F.col("age")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("users")))


AGE_REPAIR_SUMMARY_SQL = """
WITH u AS (SELECT age FROM train_users UNION ALL SELECT age FROM test_users)
SELECT CASE WHEN age IS NULL THEN 'missing' WHEN age < 10 THEN 'too_low' WHEN age > 2010 THEN 'too_high'
            WHEN age > 100 AND age < 120 THEN 'gap_100_120' WHEN age > 120 AND age < 998 THEN 'birth_year_offset'
            WHEN age > 1000 AND age < 2010 THEN 'birth_year' ELSE 'kept' END AS outcome,
       count(*) AS users
FROM u GROUP BY 1
"""


def signups_by_week_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account creations per ISO week and Monday-based weekday, years pooled."""
    created = dates.parse_date("date_account_created")
    return (tables.all_users(spark, data_dir)
            .select(dates.iso_week(created).alias("iso_week"),
                    dates.monday_weekday(created).alias("weekday"), "is_train")
            .filter(F.col("iso_week").isNotNull())
            .groupBy("iso_week", "weekday")
            .agg(F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("is_train"), 1)).alias("labelled")))


SIGNUPS_BY_WEEK_AND_WEEKDAY_SQL = """
WITH u AS (SELECT try_strptime(date_account_created, '%Y-%m-%d')::DATE AS c, 1 AS t FROM train_users
           UNION ALL SELECT try_strptime(date_account_created, '%Y-%m-%d')::DATE, 0 FROM test_users)
SELECT weekofyear(c)::INT AS iso_week, (isodow(c) - 1)::INT AS weekday, count(*) AS users,
       sum(t)::BIGINT AS labelled
FROM u WHERE c IS NOT NULL GROUP BY 1, 2
"""


def booking_before_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled users whose first booking precedes their account creation."""
    created = dates.parse_date("date_account_created")
    booking = dates.parse_date("date_first_booking")
    return (tables.train_users(spark, data_dir)
            .select("id", created.alias("date_account_created"), booking.alias("date_first_booking"))
            .filter(F.col("date_first_booking") < F.col("date_account_created"))
            .withColumn("days_before", F.datediff("date_account_created", "date_first_booking")))


BOOKING_BEFORE_ACCOUNT_SQL = """
WITH d AS (SELECT id, try_strptime(date_account_created, '%Y-%m-%d')::DATE AS c,
                  try_strptime(date_first_booking, '%Y-%m-%d')::DATE AS b FROM train_users)
SELECT id, c AS date_account_created, b AS date_first_booking, (c - b)::INT AS days_before
FROM d WHERE b < c
"""


def invalid_first_active_of(users: DataFrame) -> DataFrame:
    return (users.filter(~dates.packed_timestamp_valid("timestamp_first_active"))
            .select("id", "timestamp_first_active",
                    F.when(F.col("is_train"), "train").otherwise("test").alias("source")))


def quarantine_invalid_first_active(users: DataFrame, out_path: str) -> DataFrame:
    """Write users whose packed timestamp is not a valid date-time to ``out_path``."""
    bad = invalid_first_active_of(users)
    bad.write.mode("errorifexists").parquet(out_path)
    return bad.sparkSession.read.parquet(out_path)


def invalid_first_active(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Quarantine users whose first-activity timestamp does not decode; the rest is untouched."""
    from tripcast.session import work_dir
    out_path = out_path or work_dir(spark, "invalid_first_active")
    return quarantine_invalid_first_active(tables.all_users(spark, data_dir), out_path)


INVALID_FIRST_ACTIVE_SQL = """
WITH u AS (SELECT id, timestamp_first_active, 'train' AS source FROM train_users
           UNION ALL SELECT id, timestamp_first_active, 'test' FROM test_users)
SELECT id, timestamp_first_active, source FROM u
WHERE timestamp_first_active IS NULL OR length(CAST(timestamp_first_active AS VARCHAR)) <> 14
   OR NOT regexp_full_match(CAST(timestamp_first_active AS VARCHAR), '[0-9]{14}')
   OR try_strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') IS NULL
"""


def labelled_scoring_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with the training flag and, for labelled users, the label."""
    return tables.all_users(spark, data_dir).select(
        "id", "is_train", F.col("country_destination").alias("label"))


LABELLED_SCORING_SPLIT_SQL = """
SELECT id, true AS is_train, country_destination AS label FROM train_users
UNION ALL SELECT id, false, NULL FROM test_users
"""


def three_way_split(spark: SparkSession, data_dir: str, seed: int = DESTINATION_SPLIT_SEED) -> DataFrame:
    """Every labelled user in a seeded 70/15/15 train/validation/test split."""
    return tables.train_users(spark, data_dir).select("id", three_way_side(F.col("id"), seed).alias("split"))


def _hash_sql(seed: int) -> str:
    return f"(('0x' || substr(md5('{seed}:' || id), 1, 8))::BIGINT / 4294967296.0)"


THREE_WAY_SPLIT_SQL = f"""
SELECT id, CASE WHEN {_hash_sql(DESTINATION_SPLIT_SEED)} < 0.70 THEN 'train'
                WHEN {_hash_sql(DESTINATION_SPLIT_SEED)} < 0.85 THEN 'validation' ELSE 'test' END AS split
FROM train_users
"""


def holdout_split_age(spark: SparkSession, data_dir: str, seed: int = AGE_SPLIT_SEED) -> DataFrame:
    """Users with a usable cleaned age on the 'train' or 'holdout' side of a seeded 80/20 split."""
    return (tables.all_users(spark, data_dir)
            .filter(_usable_age().isNotNull())
            .select("id", two_way_side(F.col("id"), seed).alias("side")))


HOLDOUT_SPLIT_AGE_SQL = f"""
SELECT id, CASE WHEN {_hash_sql(AGE_SPLIT_SEED)} < 0.2 THEN 'holdout' ELSE 'train' END AS side
FROM {_usable_age_sql('(SELECT id, age, date_account_created FROM train_users UNION ALL SELECT id, age, date_account_created FROM test_users)')}
WHERE age_clean IS NOT NULL
"""

# Categorical user columns that name one-hot columns downstream.
CATEGORY_COLUMNS = ["affiliate_channel", "affiliate_provider", "first_affiliate_tracked", "first_browser",
                    "first_device_type", "gender", "language", "signup_app", "signup_method"]


def category_values(users: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Long form (column_name, value) of the normalised category columns."""
    normal = {"gender": normalised_gender(), "first_affiliate_tracked": filled_affiliate()}
    wide = users.select(*[normal.get(c, F.col(c)).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "value")


def category_vocabulary_of(users: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    counts = (category_values(users, columns).filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("users")))
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1
    return counts.select("column_name", "value", rank.cast("int").alias("position"), "users")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted vocabulary, with counts, of each categorical user column."""
    return category_vocabulary_of(tables.all_users(spark, data_dir))


def _vocab_sql() -> str:
    parts = []
    for c in CATEGORY_COLUMNS:
        expr = {"gender": "lower(gender)", "first_affiliate_tracked": "coalesce(first_affiliate_tracked, 'Unknown')"}
        parts.append(f"SELECT '{c}' AS column_name, {expr.get(c, c)} AS value FROM u")
    return " UNION ALL ".join(parts)


CATEGORY_VOCABULARY_SQL = f"""
WITH u AS (SELECT * EXCLUDE (country_destination) FROM train_users UNION ALL SELECT * FROM test_users),
v AS ({_vocab_sql()})
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1)::INT AS position,
       count(*) AS users
FROM v WHERE value IS NOT NULL GROUP BY column_name, value
"""


def one_hot_users_of(users: DataFrame, columns: list[str] = CATEGORY_COLUMNS,
                     vocabularies: dict[str, list[str]] | None = None) -> DataFrame:
    """``id`` and one 0/1 column ``<column>_<value>`` per level of each category.

    Categories are normalised as in the user features (gender lower-cased, a
    missing affiliate tracker is ``Unknown``). Vocabularies are fitted over
    the given rows unless passed in; a null or unseen value encodes as all zeros.
    """
    normal = {"gender": normalised_gender(), "first_affiliate_tracked": filled_affiliate()}
    wide = users.select("id", *[normal.get(c, F.col(c)).alias(c) for c in columns])
    if vocabularies is None:
        vocabularies = fit_vocabularies(wide, columns)
    return one_hot_encode(wide, {c: vocabularies[c] for c in columns})


def one_hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns for every category level of labelled and scoring users."""
    return one_hot_users_of(tables.all_users(spark, data_dir))


def check_union_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring-table column: present in the labelled table, with the same type?"""
    return union_schema_report(spark, tables.read_raw(spark, data_dir, "train_users"),
                               tables.read_raw(spark, data_dir, "test_users"))


def stack_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Labelled and scoring users in one table with ``is_train``; checks first.

    Fails when the scoring table brings a column the labelled one lacks (or a
    different type) and when an id occurs twice within or across the tables.
    """
    checks.check_union_schema(train, test)
    stacked = (train.withColumn("is_train", F.lit(True))
               .unionByName(test.withColumn("is_train", F.lit(False)), allowMissingColumns=True))
    dup = stacked.groupBy("id").count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DataCheckError(f"id {dup[0]['id']!r} occurs {dup[0]['count']} times")
    return stacked


def ingest_users_to(spark: SparkSession, data_dir: str, out_path: str, fmt: str = "parquet") -> DataFrame:
    """Read both user files with declared schemas, check them and write one users table."""
    train = tables.train_users(spark, data_dir, fmt)
    test = tables.test_users(spark, data_dir, fmt)
    raw_test = tables.read_raw(spark, data_dir, "test_users", fmt)
    checks.check_union_schema(tables.read_raw(spark, data_dir, "train_users", fmt), raw_test)
    stacked = stack_users(train, test)
    stacked.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unioned users table, written under the session's checkpoint folder."""
    from tripcast.session import work_dir
    return ingest_users_to(spark, data_dir, work_dir(spark, "users"))


INGEST_USERS_SQL = """
SELECT *, true AS is_train FROM train_users
UNION ALL SELECT *, NULL AS country_destination, false AS is_train FROM test_users
"""

CHECK_UNION_SCHEMA_SQL = """
WITH t AS (SELECT column_name, column_type FROM (DESCRIBE test_users)),
     r AS (SELECT column_name, column_type FROM (DESCRIBE train_users))
SELECT t.column_name, r.column_name IS NOT NULL AS in_train,
       coalesce(t.column_type = r.column_type, false) AS same_type
FROM t LEFT JOIN r ON t.column_name = r.column_name
"""


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Long-form profile of every column: rows, nulls, '-unknown-' values, distinct values.

    One aggregation over the table (exact distinct counts via Spark's Expand
    plan), then the single result row is unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(c == F.lit("-unknown-"), 1)).alias(f"{f.name}__unknowns"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{f.name}__unknowns"))
        aggs.append(F.count_distinct(c).alias(f"{f.name}__distinct"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.col(f"{f.name}__nulls").alias("nulls"),
                        F.col(f"{f.name}__unknowns").alias("unknowns"),
                        F.col(f"{f.name}__distinct").alias("distinct_values"))
               for f in df.schema.fields]
    return (wide.select(F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
            .select(F.lit(table_name).alias("table_name"), F.col("e.column_name").alias("column_name"),
                    "rows", "e.nulls", "e.unknowns", "e.distinct_values"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and placeholder values per column of both user tables and the session log."""
    parts = [profile_columns(tables.read_table(spark, data_dir, n), n)
             for n in ("train_users", "test_users", "web_sessions")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _null_profile_sql() -> str:
    parts = []
    for name in ("train_users", "test_users", "web_sessions"):
        for f in tables.SCHEMAS[name].fields:
            unk = (f"count(CASE WHEN {f.name} = '-unknown-' THEN 1 END)"
                   if isinstance(f.dataType, T.StringType) else "0::BIGINT")
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                         f"count(*) - count({f.name}) AS nulls, {unk} AS unknowns, "
                         f"count(DISTINCT {f.name}) AS distinct_values FROM {name}")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()
