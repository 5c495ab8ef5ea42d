"""Calendar columns computed in UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of ``spark.sql.session.timeZone``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """'YYYY-MM' text of the UTC date of a timestamp."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def week_monday(day: Column) -> Column:
    """Monday of the ISO week holding a date (dayofweek: 1 is Sunday, 2 is Monday)."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def parse_utc_minutes(text: Column) -> Column:
    """Parse 'MM/DD/YYYY HH:MM' as a UTC timestamp; null when the text is not such a time."""
    shaped = text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z")
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("MM/dd/yyyy HH:mm Z"))
    return F.when(shaped, parsed)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000)).cast("long")
