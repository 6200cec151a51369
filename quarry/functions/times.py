"""Time parsing and calendar arithmetic that do not depend on the session time zone.

Inputs carry UTC times as text, epoch seconds or epoch milliseconds. Parsing
appends an explicit zone, and days and minute buckets are computed from epoch
seconds, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_TIME_FORMAT = "yyyy-MM-dd H:mm:ss"


def parse_utc(col: Column | str, fmt: str = SHOP_TIME_FORMAT) -> Column:
    """Parse text holding a UTC wall-clock time; NULL when it does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(fmt + " Z"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def epoch_ms_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(c / 86400000).cast("int"))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / seconds) * seconds)


def utc_text(ts: Column | str, fmt: str) -> Column:
    """Format an instant as UTC wall-clock text."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), fmt)


def shift_time(ts: Column | str, n: int | Column, unit: str) -> Column:
    """Add ``n`` seconds, minutes, hours, days, weeks or months; months clamp to the month's last day."""
    c = F.col(ts) if isinstance(ts, str) else ts
    k = F.lit(n) if isinstance(n, int) else n
    if unit == "months":
        return c + F.make_ym_interval(F.lit(0), k)
    if unit == "weeks":
        return c + F.make_dt_interval(days=k * 7)
    if unit == "days":
        return c + F.make_dt_interval(days=k)
    if unit == "hours":
        return c + F.make_dt_interval(hours=k)
    if unit == "minutes":
        return c + F.make_dt_interval(mins=k)
    if unit == "seconds":
        return c + F.make_dt_interval(secs=k)
    raise ValueError(f"unknown unit {unit}")
