"""Calendar helpers on UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` says."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def week_start(day: Column) -> Column:
    """The Monday that starts the week of ``day`` (1970-01-01 was a Thursday)."""
    return F.date_sub(day, F.pmod(F.unix_date(day) + 3, F.lit(7)).cast("int"))
