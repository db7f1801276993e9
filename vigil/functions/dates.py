"""Date expressions used by staging, the calendar and the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yyyymmdd(c: Column) -> Column:
    """A date from text of exactly eight digits forming a valid yyyyMMdd date,
    else NULL (empty text, other formats and impossible dates included)."""
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def date_key(d: Column) -> Column:
    """The integer yyyyMMdd form of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def week_start(d: Column) -> Column:
    """The Sunday on or before a date (weeks run Sunday to Saturday)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def period_start(d: Column, grain: str) -> Column:
    """First day of the week (Sunday), month, quarter or year containing ``d``."""
    if grain == "week":
        return week_start(d)
    if grain in ("month", "quarter", "year"):
        return F.trunc(d, grain)
    raise ValueError(f"unknown grain {grain!r}")


def months_crossed(start: Column, end: Column) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end`` (negative
    when ``end`` is earlier): 31 January to 1 February is 1."""
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("int")


def wall_clock_text(ts: Column) -> Column:
    """A time without zone as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, built from its
    parts so that no session time zone is involved (``date_format`` would
    convert through the session zone and shift times in a daylight-saving gap)."""
    return F.format_string("%04d-%02d-%02d %02d:%02d:%09.6f", F.year(ts), F.month(ts), F.dayofmonth(ts),
                           F.hour(ts), F.minute(ts), F.date_part(F.lit("SECOND"), ts).cast("double"))


def wall_clock(value) -> Column:
    """A literal time without zone from a Python datetime (NULL for None).

    ``F.lit(datetime)`` makes a zoned timestamp, and comparing it with or
    casting it to a time without zone goes through the session time zone;
    parsing the text form does not."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")
