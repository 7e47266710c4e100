"""Zone-free time helpers.

Log timestamps carry no zone (TIMESTAMP_NTZ).  Literals are built from text so
they never pass through the session or Python time zone, and report windows are
computed as constants on the driver so the filters reach the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_datetime(value: str | dt.date | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def date_lit(value: str | dt.date | dt.datetime) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def ts_lit(value: str | dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, built from text so no zone is applied."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def quarter_start(day: dt.date) -> dt.date:
    return dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)


def year_start(day: dt.date) -> dt.date:
    return dt.date(day.year, 1, 1)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clamping to the last day of the target month."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def previous_month_range(day: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month before ``day``'s month."""
    first_this = month_start(day)
    last_prev = first_this - dt.timedelta(days=1)
    return month_start(last_prev), last_prev


def days_in_month(day: dt.date) -> int:
    return calendar.monthrange(day.year, day.month)[1]


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts)


def epoch_seconds(ts: Column) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(1_000_000))


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def period_start(day: dt.date, grain: str) -> dt.date:
    """First day of the month, quarter or year containing ``day``."""
    if grain == "month":
        return month_start(day)
    if grain == "quarter":
        return quarter_start(day)
    if grain == "year":
        return year_start(day)
    raise ValueError(f"unknown grain {grain!r}")


def previous_period_start(day: dt.date, grain: str) -> dt.date:
    """First day of the whole period before the one containing ``day``."""
    return add_months(period_start(day, grain), -GRAIN_MONTHS[grain])
