"""Calendar functions over text dates and packed first-activity timestamps.

All parsing is lenient in the sense that a malformed or impossible value
(``2013-02-31``, month 13) becomes NULL for that row only; the job never fails
on dirty dates, even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
PACKED_FORMAT = "yyyyMMddHHmmss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Text to DATE; NULL when the text does not form a real calendar date."""
    return F.try_to_date(_col(c), fmt)


def packed_timestamp_date(c: str | Column) -> Column:
    """Date of a packed ``yyyyMMddHHmmss`` number, from its first eight digits.

    The value is divided by 1,000,000 rounded down; an impossible date gives NULL.
    """
    day = F.floor(_col(c) / F.lit(1_000_000)).cast("long").cast("string")
    return F.try_to_date(day, "yyyyMMdd")


def packed_timestamp_valid(c: str | Column) -> Column:
    """True when a packed timestamp has 14 digits forming a real date and time."""
    text = _col(c).cast("string")
    parsed = F.try_to_timestamp(text, F.lit(PACKED_FORMAT))
    return (F.coalesce(F.length(text) == 14, F.lit(False))
            & F.coalesce(text.rlike("^[0-9]{14}$"), F.lit(False))
            & parsed.isNotNull())


def day_difference(end: str | Column, start: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(_col(end), _col(start))


def iso_week(d: str | Column) -> Column:
    """ISO-8601 week number, 1..53."""
    return F.weekofyear(_col(d))


def monday_weekday(d: str | Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(_col(d))


def calendar_year(d: str | Column) -> Column:
    return F.year(_col(d))
