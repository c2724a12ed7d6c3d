"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def trailing_year_start(as_of: str | dt.date) -> Column:
    """First day of the trailing year ending at ``as_of``: twelve months back, 29 February to the 28th."""
    return F.add_months(F.lit(as_date(as_of)), -12)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour containing a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def month_start(d: Column | str) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")
