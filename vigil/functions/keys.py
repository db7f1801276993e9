"""Surrogate keys: lower-case hex MD5 of UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def md5_text(c: Column) -> Column:
    return F.md5(c.cast("binary"))


def md5_joined(*cols: Column, sep: str = "-") -> Column:
    """MD5 of the values joined by ``sep``; callers default NULLs first."""
    return F.md5(F.concat_ws(sep, *cols).cast("binary"))


def or_unknown(c: Column) -> Column:
    return F.coalesce(c, F.lit(UNKNOWN))
