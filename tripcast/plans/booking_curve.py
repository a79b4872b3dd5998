"""When accounts book, per marketing channel, fair to accounts that had less time to do so.

A recent account without a booking is not a lost one. The curve therefore multiplies, day by
day, the share of the accounts still watched on that day that did not book on it (the
product-limit estimate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions import dates
from tripcast.sources import tables

CHANNEL = "affiliate_channel"


def booking_curve_of(users: DataFrame) -> DataFrame:
    """``(affiliate_channel, day, at_risk, bookings, booked_share)`` for the days on which somebody books.

    Users without a readable creation date, or with a first booking that is unreadable or before it, take no part.
    """
    created, booked = dates.parse_date("date_account_created"), dates.parse_date("date_first_booking")
    valid = users.select(CHANNEL, created.alias("created"), booked.alias("booked"), "date_first_booking").filter(
        F.col("created").isNotNull() & (F.col("date_first_booking").isNull() | (F.col("booked") >= F.col("created"))))
    end = valid.agg(F.max(F.greatest("created", "booked"))).first()[0]
    span = F.datediff(F.coalesce("booked", F.lit(end).cast("date")), "created")
    # One row per channel and day; the windows run over these few.
    days = valid.groupBy(CHANNEL, span.alias("day")).agg(F.count(F.lit(1)).alias("leaving"), F.count("booked").alias("bookings"))
    later = Window.partitionBy(CHANNEL).orderBy(F.desc("day"))
    staying = days.withColumn("at_risk", F.sum("leaving").over(later))
    so_far = Window.partitionBy(CHANNEL).orderBy("day")
    share = 1 - F.product(1 - F.col("bookings") / F.col("at_risk")).over(so_far)
    return staying.withColumn("booked_share", share).filter("bookings > 0").select(
        CHANNEL, "day", "at_risk", "bookings", "booked_share")


def booking_curve_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the labelled accounts of each channel that has booked by each day after sign-up."""
    return booking_curve_of(tables.train_users(spark, data_dir))


BOOKING_CURVE_BY_CHANNEL_SQL = """
WITH dated AS (SELECT affiliate_channel, date_first_booking, try_strptime(date_account_created, '%Y-%m-%d')::DATE AS created,
                      try_strptime(date_first_booking, '%Y-%m-%d')::DATE AS booked FROM train_users),
     valid AS (SELECT * FROM dated WHERE created IS NOT NULL AND (date_first_booking IS NULL OR booked >= created)),
     spans AS (SELECT affiliate_channel, booked,
                      coalesce(booked, (SELECT greatest(max(created), max(booked)) FROM valid)) - created AS span FROM valid),
     days AS (SELECT DISTINCT affiliate_channel, span AS day FROM spans WHERE booked IS NOT NULL),
     counts AS (SELECT d.affiliate_channel, day, count(*) AS at_risk, count(*) FILTER (span = day AND booked IS NOT NULL) AS bookings
                FROM days d JOIN spans s ON d.affiliate_channel = s.affiliate_channel AND span >= day GROUP BY ALL)
SELECT affiliate_channel, day::INT AS day, at_risk, bookings,
       1 - product(1 - bookings / at_risk) OVER (PARTITION BY affiliate_channel ORDER BY day) AS booked_share
FROM counts
"""
