"""Per-user derived columns: calendar parts, activity gaps, device flags, cleaned categories.

Everything here is a projection of the user tables: no shuffle, fused by
whole-stage codegen into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import age as age_rules
from tripcast.functions import dates
from tripcast.functions.devices import device_flags
from tripcast.functions.scalars import log1p_safe
from tripcast.sources import tables

UNKNOWN_CATEGORY = "Unknown"


def normalised_gender() -> F.Column:
    """Gender lower-cased only; no trimming, so 'female ' stays distinct."""
    return F.lower(F.col("gender"))


def filled_affiliate() -> F.Column:
    return F.coalesce(F.col("first_affiliate_tracked"), F.lit(UNKNOWN_CATEGORY))


def derive_user_features(users: DataFrame) -> DataFrame:
    """Add calendar, gap and ``U_`` device columns; normalise gender and affiliate.

    All input columns are kept (dates stay as text); derived dates parse
    leniently, so dirty values give NULL for their own row only.
    """
    created = dates.parse_date("date_account_created")
    booking = dates.parse_date("date_first_booking")
    first_active = dates.packed_timestamp_date("timestamp_first_active")
    with_dates = users.withColumns({
        "first_active": first_active,
        "__created": created,
        "__booking": booking,
    })
    derived = {
        "delta_active_account_created": log1p_safe(
            dates.day_difference(F.col("__created"), F.col("first_active")).cast("double")),
        "week_date_created": dates.iso_week(F.col("__created")),
        "day_date_created": dates.monday_weekday(F.col("__created")),
        "delta_active_first_booking": dates.day_difference(F.col("__booking"), F.col("__created")),
        "week_first_booking": dates.iso_week(F.col("__booking")),
        "day_first_booking": dates.monday_weekday(F.col("__booking")),
        "gender": normalised_gender(),
        "first_affiliate_tracked": filled_affiliate(),
    }
    out = with_dates.withColumns(derived)
    out = out.select("*", *device_flags(F.col("first_device_type"), "U_"))
    return out.drop("__created", "__booking")


USER_FEATURE_COLUMNS = [
    "id", "first_active", "delta_active_account_created", "week_date_created", "day_date_created",
    "delta_active_first_booking", "week_first_booking", "day_first_booking", "gender",
    "first_affiliate_tracked", "U_Desktop", "U_Phone", "U_Tablet", "U_Dev_Unknown", "U_iOS",
    "U_Windows", "U_Android", "U_Others",
]


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, activity-gap, device-flag and cleaned category columns per user."""
    return derive_user_features(tables.all_users(spark, data_dir)).select(*USER_FEATURE_COLUMNS)


def clean_age_of(users: DataFrame) -> DataFrame:
    year = dates.calendar_year(dates.parse_date("date_account_created"))
    return users.select("id", F.col("age").alias("age_raw"),
                        age_rules.clean_age(F.col("age"), year).alias("age_clean"))


def clean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal age repair rules, per user of both tables."""
    return clean_age_of(tables.all_users(spark, data_dir))


def first_active_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded first-activity date and its day gap to account creation."""
    users = tables.all_users(spark, data_dir)
    fa = dates.packed_timestamp_date("timestamp_first_active")
    return users.select(
        "id", "timestamp_first_active", fa.alias("first_active"),
        dates.day_difference(dates.parse_date("date_account_created"), fa).alias("days_to_account"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO week, Monday-based weekday and year of account creation and first booking."""
    users = tables.all_users(spark, data_dir)
    created = dates.parse_date("date_account_created")
    booking = dates.parse_date("date_first_booking")
    return users.select(
        "id",
        dates.iso_week(created).alias("week_date_created"),
        dates.monday_weekday(created).alias("day_date_created"),
        dates.calendar_year(created).alias("year_date_created"),
        dates.iso_week(booking).alias("week_first_booking"),
        dates.monday_weekday(booking).alias("day_first_booking"),
        dates.calendar_year(booking).alias("year_first_booking"))


def user_device_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight overlapping 0/1 device indicators from the signup device."""
    users = tables.all_users(spark, data_dir)
    return users.select("id", *device_flags(F.col("first_device_type"), "U_"))


USER_DEVICE_FLAGS_SQL = """
SELECT id,
       coalesce(regexp_matches(first_device_type, 'Desktop'), false)::INT AS U_Desktop,
       coalesce(regexp_matches(first_device_type, 'iPhone|SmartPhone|Phone'), false)::INT AS U_Phone,
       coalesce(regexp_matches(first_device_type, 'Tablet|iPad'), false)::INT AS U_Tablet,
       coalesce(regexp_matches(first_device_type, 'Unknown'), false)::INT AS U_Dev_Unknown,
       coalesce(regexp_matches(first_device_type, 'Mac|iPhone|iPad|iPod'), false)::INT AS U_iOS,
       coalesce(regexp_matches(first_device_type, 'Windows'), false)::INT AS U_Windows,
       coalesce(regexp_matches(first_device_type, 'Android'), false)::INT AS U_Android,
       coalesce(regexp_matches(first_device_type, 'Others'), false)::INT AS U_Others
FROM (SELECT id, first_device_type FROM train_users UNION ALL SELECT id, first_device_type FROM test_users)
"""

_ALL_USERS_SQL = """(SELECT id, date_account_created, timestamp_first_active, date_first_booking, age,
        first_device_type FROM train_users
      UNION ALL SELECT id, date_account_created, timestamp_first_active, date_first_booking, age,
        first_device_type FROM test_users)"""

DATE_PARTS_SQL = f"""
WITH u AS (SELECT id, try_strptime(date_account_created, '%Y-%m-%d')::DATE AS c,
                  try_strptime(date_first_booking, '%Y-%m-%d')::DATE AS b FROM {_ALL_USERS_SQL})
SELECT id, weekofyear(c)::INT AS week_date_created, (isodow(c) - 1)::INT AS day_date_created,
       year(c)::INT AS year_date_created, weekofyear(b)::INT AS week_first_booking,
       (isodow(b) - 1)::INT AS day_first_booking, year(b)::INT AS year_first_booking
FROM u
"""

FIRST_ACTIVE_DATE_SQL = f"""
WITH u AS (SELECT id, timestamp_first_active,
                  try_strptime(CAST(timestamp_first_active // 1000000 AS VARCHAR), '%Y%m%d')::DATE AS fa,
                  try_strptime(date_account_created, '%Y-%m-%d')::DATE AS c FROM {_ALL_USERS_SQL})
SELECT id, timestamp_first_active, fa AS first_active, (c - fa)::INT AS days_to_account FROM u
"""

CLEAN_AGE_SQL = f"""
WITH u AS (SELECT id, age, year(try_strptime(date_account_created, '%Y-%m-%d')) AS y FROM {_ALL_USERS_SQL}),
r1 AS (SELECT id, age, y, CASE WHEN age < 10 OR age > 2010 OR (age > 100 AND age < 120) THEN NULL
                             ELSE age END AS a FROM u),
r2 AS (SELECT id, age, y, CASE WHEN a > 120 AND a < 998 THEN y - a - 1800 ELSE a END AS a FROM r1)
SELECT id, age AS age_raw, CAST(CASE WHEN a > 1000 AND a < 2010 THEN y - a ELSE a END AS DOUBLE) AS age_clean
FROM r2
"""
