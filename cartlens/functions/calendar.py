"""UTC calendar parts of a timestamp, independent of the session time zone.

The epoch microsecond count of a timestamp does not depend on any zone, so the
UTC day is its floor division by one day. A DATE then formats the same in
every session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, as DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The UTC calendar month of a timestamp, written yyyy-MM."""
    return F.substring(utc_day(ts).cast("string"), 1, 7)


def month_start(month: Column) -> Column:
    """First day of a yyyy-MM month label, as DATE."""
    return F.to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")
