"""Derived columns: text, date, array and type helpers applied to a table.

All are built-in Spark expressions, so they compile into the same generated
code as the rest of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def right(c: Column, n: int) -> Column:
    """The last ``n`` characters; '' for n = 0."""
    return F.lit("") if n == 0 else F.substring(c, -n, n)


def derive_text_columns(df: DataFrame, col: str, *, other: str, find: str, replace_with: str,
                        right_n: int, delimiter: str, part: int) -> DataFrame:
    """Concatenation, length, 1-based position (0 if absent), replacement, the
    rightmost characters, one delimited part (negative counts from the end) and
    an MD5 hash of ``col``."""
    c = F.col(col)
    return df.select("*",
                     F.concat(c, F.col(other)).alias(f"{col}_concat"),
                     F.length(c).alias(f"{col}_length"),
                     F.instr(c, find).alias(f"{col}_position"),
                     F.replace(c, F.lit(find), F.lit(replace_with)).alias(f"{col}_replaced"),
                     right(c, right_n).alias(f"{col}_right"),
                     F.split_part(c, F.lit(delimiter), F.lit(part)).alias(f"{col}_part"),
                     F.md5(c.cast("binary")).alias(f"{col}_hash"))


def boundaries_crossed(part: str, start: Column, end: Column) -> Column:
    """How many ``part`` boundaries lie between two dates or times (31 January
    to 1 February is one month): both sides are truncated before comparing."""
    if part == "day":
        return F.datediff(F.to_date(end), F.to_date(start))
    if part == "week":
        return (F.datediff(F.date_trunc("week", end).cast("date"), F.date_trunc("week", start).cast("date")) / 7).cast("int")
    if part == "month":
        return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")
    if part == "quarter":
        return ((F.year(end) - F.year(start)) * 4 + F.quarter(end) - F.quarter(start)).cast("int")
    if part == "year":
        return (F.year(end) - F.year(start)).cast("int")
    raise ValueError(f"unknown part {part!r}")


def derive_date_columns(df: DataFrame, col: str, *, other: str, part: str, amount: int,
                        source_zone: str) -> DataFrame:
    """A date from its parts, ``col`` plus ``amount`` of ``part``, boundaries
    crossed to ``other``, truncation, the last day of the period and the
    wall-clock time in ``source_zone`` converted to UTC."""
    c = F.col(col)
    added = {"day": F.date_add(c, amount), "week": F.date_add(c, 7 * amount),
             "month": F.add_months(c, amount), "quarter": F.add_months(c, 3 * amount),
             "year": F.add_months(c, 12 * amount)}[part]
    trunc = F.date_trunc(part, c).cast("date")
    last = {"day": c, "week": F.date_add(F.date_trunc("week", c).cast("date"), 6),
            "month": F.last_day(c), "quarter": F.date_sub(F.add_months(F.trunc(c, "quarter"), 3), 1),
            "year": F.date_sub(F.add_months(F.trunc(c, "year"), 12), 1)}[part]
    return df.select("*",
                     F.make_date(F.year(c), F.month(c), F.dayofmonth(c)).alias(f"{col}_made"),
                     added.alias(f"{col}_plus"),
                     boundaries_crossed(part, c, F.col(other)).alias(f"{col}_diff"),
                     trunc.alias(f"{col}_trunc"),
                     last.alias(f"{col}_last_day"),
                     F.convert_timezone(F.lit(source_zone), F.lit("UTC"), c.cast("timestamp_ntz")).alias(f"{col}_utc"))


def derive_array_columns(df: DataFrame, cols: list[str], append: Column) -> DataFrame:
    """An array of ``cols``, that array with ``append`` added, and the two concatenated."""
    arr = F.array(*[F.col(c) for c in cols])
    return df.select("*", arr.alias("constructed"), F.array_append(arr, append).alias("appended"),
                     F.concat(arr, F.array_append(arr, append)).alias("concatenated"))


def coerce_columns(df: DataFrame, types: dict[str, str], *, safe: bool = True) -> DataFrame:
    """Cast columns to ``types``: with ``safe`` a value that does not convert
    becomes NULL, otherwise the cast fails; booleans cast to text give
    'true' / 'false'."""
    def cast(c: str) -> Column:
        col = F.col(c)
        return (col.try_cast(types[c]) if safe else col.cast(types[c])).alias(c)
    return df.select(*[cast(c) if c in types else F.col(c) for c in df.columns])
