"""Age repair rules for self-reported ages that mix ages, birth years and junk.

The rules run in order on the running value, with ``y`` the account-creation
year. Bounds are strict, so 10..100, 120, 998..1000 and 2010 pass unchanged:

1. below 10, above 2010, or strictly between 100 and 120 becomes NULL;
2. strictly between 120 and 998 becomes ``y - age - 1800``;
3. strictly between 1000 and 2010 becomes ``y - age`` (a birth year).

``usable_age`` adds the final range check used before modelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_AGE = 10.0
MAX_AGE = 100.0

# Outcome labels, in the order the rules are tried on the stored age.
OUTCOMES = ["missing", "too_low", "too_high", "gap_100_120", "birth_year_offset", "birth_year", "kept"]


def null_out_of_range(age: Column) -> Column:
    """Rule 1: NULL for ages < 10, > 2010 or strictly within (100, 120)."""
    bad = (age < 10) | (age > 2010) | ((age > 100) & (age < 120))
    return F.when(bad, F.lit(None).cast("double")).otherwise(age)


def repair_birth_year(age: Column, year: Column) -> Column:
    """Rules 2 and 3 applied in sequence to the running value."""
    step2 = F.when((age > 120) & (age < 998), year - age - 1800).otherwise(age).cast("double")
    return F.when((step2 > 1000) & (step2 < 2010), year - step2).otherwise(step2).cast("double")


def clean_age(age: Column, year: Column) -> Column:
    """The literal repair: rule 1, then rules 2 and 3; no further range check."""
    return repair_birth_year(null_out_of_range(age.cast("double")), year)


def usable_age(age: Column, year: Column, low: float = MIN_AGE, high: float = MAX_AGE) -> Column:
    """Cleaned age restricted to ``low..high`` inclusive; NULL outside."""
    cleaned = clean_age(age, year)
    return F.when((cleaned >= low) & (cleaned <= high), cleaned).otherwise(F.lit(None).cast("double"))


def repair_outcome(age: Column) -> Column:
    """Name of the first rule that applies to a stored age (see ``OUTCOMES``)."""
    return (F.when(age.isNull(), "missing")
            .when(age < 10, "too_low")
            .when(age > 2010, "too_high")
            .when((age > 100) & (age < 120), "gap_100_120")
            .when((age > 120) & (age < 998), "birth_year_offset")
            .when((age > 1000) & (age < 2010), "birth_year")
            .otherwise("kept"))


def age_band(age: Column) -> Column:
    """Ten-year band of a cleaned age: '10-19' .. '80-89', '90-100', else 'unknown'."""
    decade = F.floor(age / 10).cast("int") * 10
    band = F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))
    return (F.when(age.isNull() | (age < 10) | (age > 100), "unknown")
            .when(age >= 90, "90-100")
            .otherwise(band))
