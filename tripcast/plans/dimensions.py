"""Destination and population dimension features.

Both dimension tables are small and fixed in size; the features built from them
are attached to every user. Destination codes come from a parameter list, so
the wide schemas do not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.scalars import log1p_safe
from tripcast.operators.aggregates import filled_sum, sample_skewness
from tripcast.operators.columns import names_containing
from tripcast.operators.reshape import flatten_dimension, pivot_stats
from tripcast.plans.users import normalised_gender
from tripcast.sources import tables

# Destination codes that name per-country feature columns, in column order.
COUNTRY_CODES = ["US", "FR", "IT", "ES", "GB", "DE", "MX", "JP", "GR", "TH"]

LOG_SCALED_MARKERS = ["km", "distance"]
POPULATION_STATS = ["mean", "sum", "std", "skew"]


def country_features_of(countries: DataFrame, codes: list[str] = COUNTRY_CODES) -> DataFrame:
    """One row of ``<code>_<attribute>`` with distance and area columns log-scaled."""
    attrs = [c for c in countries.columns if c != "country_destination"]
    scaled = set(names_containing(countries.select(*attrs), LOG_SCALED_MARKERS))
    logged = countries.withColumns({c: log1p_safe(F.col(c)) for c in scaled})
    return flatten_dimension(logged, "country_destination", codes, attrs)


def country_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The destination attribute table as one wide row of per-country attributes."""
    return country_features_of(tables.countries(spark, data_dir))


def _country_sql() -> str:
    attrs = ["lat_destination", "lng_destination", "distance_km", "destination_km2",
             "destination_language", "language_levenshtein_distance"]
    logged = {"distance_km", "destination_km2", "language_levenshtein_distance"}
    parts = []
    for code in COUNTRY_CODES:
        for a in attrs:
            v = f"CASE WHEN {a} > -1 THEN ln(1 + {a}) END" if a in logged else a
            parts.append(f"max(CASE WHEN country_destination = '{code}' THEN {v} END) AS {code}_{a}")
    return "SELECT " + ",\n       ".join(parts) + "\nFROM countries"


COUNTRY_FEATURES_SQL = _country_sql()


def _log_population(bkts: DataFrame) -> DataFrame:
    return bkts.withColumn("log_population", log1p_safe(F.col("population_in_thousands")))


def population_moments_of(bkts: DataFrame) -> DataFrame:
    x = F.col("log_population")
    return (_log_population(bkts).groupBy("country_destination", "gender")
            .agg(F.count(x).alias("n_values"), filled_sum(x).alias("population_sum"),
                 F.avg(x).alias("population_mean"), F.stddev_samp(x).alias("population_std"),
                 sample_skewness(x).alias("population_skew")))


def population_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination and gender: count, sum, mean, std and skewness of log population."""
    return population_moments_of(tables.age_gender_bkts(spark, data_dir))


_LOGPOP = "CASE WHEN population_in_thousands > -1 THEN ln(1 + population_in_thousands) END"

POPULATION_MOMENTS_SQL = f"""
WITH p AS (SELECT country_destination, gender, {_LOGPOP} AS x FROM age_gender_bkts)
SELECT country_destination, gender, count(x) AS n_values, coalesce(sum(x), 0)::DOUBLE AS population_sum,
       avg(x) AS population_mean, stddev_samp(x) AS population_std,
       CASE WHEN count(x) < 3 THEN NULL WHEN stddev_samp(x) = 0 THEN 0.0 ELSE skewness(x) END AS population_skew
FROM p GROUP BY country_destination, gender
"""


def population_features_of(bkts: DataFrame, codes: list[str] = COUNTRY_CODES) -> DataFrame:
    """One row per gender with ``population_<stat>_<code>`` over log population."""
    aggs = pivot_stats(F.col("country_destination"), F.col("log_population"), {c: c for c in codes},
                       POPULATION_STATS, pattern="population_{stat}_{name}")
    return _log_population(bkts).filter(F.col("gender").isNotNull()).groupBy("gender").agg(*aggs)


def population_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gender pivot of log-population statistics per destination."""
    return population_features_of(tables.age_gender_bkts(spark, data_dir))


def _population_sql() -> str:
    parts = []
    for stat in POPULATION_STATS:
        for code in COUNTRY_CODES:
            x = f"CASE WHEN country_destination = '{code}' THEN x END"
            expr = {
                "mean": f"avg({x})",
                "sum": f"sum(CASE WHEN country_destination = '{code}' THEN coalesce(x, 0) END)::DOUBLE",
                "std": f"stddev_samp({x})",
                "skew": f"CASE WHEN count({x}) < 3 THEN NULL WHEN stddev_samp({x}) = 0 THEN 0.0 "
                        f"ELSE skewness({x}) END",
            }[stat]
            parts.append(f"{expr} AS population_{stat}_{code}")
    return (f"WITH p AS (SELECT gender, country_destination, {_LOGPOP} AS x FROM age_gender_bkts "
            f"WHERE gender IS NOT NULL)\nSELECT gender,\n       " + ",\n       ".join(parts)
            + "\nFROM p GROUP BY gender")


POPULATION_FEATURES_SQL = _population_sql()


def population_lookup_of(users: DataFrame, bkts: DataFrame, codes: list[str] = COUNTRY_CODES,
                         sentinel: float = -1.0) -> DataFrame:
    """Every user times every listed code, with the mean log population of their gender."""
    means = (_log_population(bkts).groupBy("gender", "country_destination")
             .agg(F.avg("log_population").alias("population_mean")))
    expanded = users.select("id", normalised_gender().alias("gender"),
                            F.explode(F.array(*[F.lit(c) for c in codes])).alias("country_destination"))
    joined = expanded.join(means, ["gender", "country_destination"], "left")
    return joined.select("id", "country_destination", "gender",
                         F.coalesce(F.col("population_mean"), F.lit(sentinel)).alias("population_mean"))


def population_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and destination, the mean log population of the user's gender (-1 if none)."""
    return population_lookup_of(tables.all_users(spark, data_dir), tables.age_gender_bkts(spark, data_dir))


POPULATION_LOOKUP_SQL = f"""
WITH u AS (SELECT id, lower(gender) AS gender FROM train_users UNION ALL SELECT id, lower(gender) FROM test_users),
c AS (SELECT unnest(['{"', '".join(COUNTRY_CODES)}']) AS country_destination),
m AS (SELECT gender, country_destination, avg({_LOGPOP}) AS population_mean
      FROM age_gender_bkts GROUP BY gender, country_destination)
SELECT u.id, c.country_destination, u.gender, coalesce(m.population_mean, -1)::DOUBLE AS population_mean
FROM u CROSS JOIN c LEFT JOIN m ON m.gender = u.gender AND m.country_destination = c.country_destination
"""


def gender_population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised user gender: users, and whether the population table covers it."""
    users = tables.all_users(spark, data_dir)
    covered = (tables.age_gender_bkts(spark, data_dir).select("gender").filter(F.col("gender").isNotNull())
               .distinct().withColumn("covered", F.lit(True)))
    counts = users.groupBy(normalised_gender().alias("gender")).agg(F.count(F.lit(1)).alias("users"))
    return (counts.join(covered, "gender", "left")
            .select("gender", "users", F.coalesce(F.col("covered"), F.lit(False)).alias("covered")))


GENDER_POPULATION_COVERAGE_SQL = """
WITH u AS (SELECT lower(gender) AS gender FROM train_users UNION ALL SELECT lower(gender) FROM test_users)
SELECT gender, count(*) AS users,
       coalesce(gender IN (SELECT gender FROM age_gender_bkts WHERE gender IS NOT NULL), false) AS covered
FROM u GROUP BY gender
"""


def population_by_age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw population per destination and age band over both genders."""
    return (tables.age_gender_bkts(spark, data_dir).groupBy("country_destination", "age_bucket")
            .agg(filled_sum(F.col("population_in_thousands")).alias("population_in_thousands"),
                 F.count_distinct(F.col("gender")).alias("genders")))


POPULATION_BY_AGE_BUCKET_SQL = """
SELECT country_destination, age_bucket, coalesce(sum(population_in_thousands), 0)::DOUBLE AS population_in_thousands,
       count(DISTINCT gender) AS genders
FROM age_gender_bkts GROUP BY country_destination, age_bucket
"""


def destination_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: labelled bookings, share of real destinations, distances."""
    train = tables.train_users(spark, data_dir)
    real = F.coalesce(~F.col("country_destination").isin("NDF", "other"), F.lit(False))
    booked_total = train.agg(F.count(F.when(real, 1))).scalar()
    bookings = train.groupBy("country_destination").agg(F.count(F.lit(1)).alias("bookings"))
    dims = tables.countries(spark, data_dir).select("country_destination", "distance_km",
                                                    "language_levenshtein_distance")
    joined = dims.join(bookings, "country_destination", "left")
    count = F.coalesce(F.col("bookings"), F.lit(0)).cast("long")
    share = F.when(booked_total > 0, count / booked_total)
    return joined.select("country_destination", count.alias("bookings"), share.alias("share"),
                         "distance_km", "language_levenshtein_distance")


DESTINATION_DISTANCE_PROFILE_SQL = """
WITH b AS (SELECT country_destination, count(*) AS bookings FROM train_users GROUP BY 1),
t AS (SELECT count(*) AS n FROM train_users WHERE country_destination NOT IN ('NDF', 'other'))
SELECT c.country_destination, coalesce(b.bookings, 0) AS bookings,
       CASE WHEN t.n > 0 THEN coalesce(b.bookings, 0) / t.n END AS share,
       c.distance_km, c.language_levenshtein_distance
FROM countries c LEFT JOIN b ON b.country_destination = c.country_destination, t
"""
