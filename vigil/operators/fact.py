"""The adverse-event fact: one row per report key, built in full or merged.

De-duplication keeps, per key, the row with the latest ``loaded_at`` and, among
those, the greatest raw text. It is written as a ``max`` over a struct whose
first fields are the ordering, so Spark combines rows of a key before the
shuffle. A report that fills a third of the input therefore costs one row per
map task in the exchange, never one task holding all its copies. Rows carry a
digest of their text; the texts themselves are only fetched for reports whose
latest load brought several texts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_key, wall_clock
from ..functions.keys import md5_text, or_unknown
from ..storage import materialize
from .dimensions import CALENDAR_START, device_key

FACT_COLUMNS = [
    "event_key", "date_key", "device_key", "manufacturer_key", "event_type_key",
    "patient_problems", "product_problems", "loaded_at",
]

FACT_SCHEMA = ("event_key string, date_key int, device_key string, manufacturer_key string, event_type_key string, "
               "patient_problems string, product_problems string, loaded_at timestamp_ntz")

# The staged columns that the fact is made from.
FACT_SOURCE_COLUMNS = ["mdr_report_key", "date_received", "brand_name", "product_code", "manufacturer_name", "event_type",
                       "patient_problems", "product_problems", "loaded_at"]

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str],
                   count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (compared left to
    right), with all other columns of that row. ``count_as`` adds the number of
    rows of the key."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    aggs = [F.max(F.struct(*order, *rest)).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("_w").getField(c).alias(c) for c in order + rest]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def _number(digest: str) -> Column:
    """The first 60 bits of a digest, in the same order as the digests but shorter to move."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def with_greatest_text(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """``rows`` with a report key, less those whose key came with a greater text
    at the same load time.

    ``rows`` is a stored table with ``text_digest``, the MD5 of each row's text;
    ``texts`` holds the texts as ``raw_data``. They are only read if some key has
    several texts at one load time, and only the texts of those keys are shuffled."""
    keyed = rows.filter(F.col("mdr_report_key").isNotNull())
    several = materialize(
        keyed.groupBy("mdr_report_key", "loaded_at").agg(F.min(_number("text_digest")).alias("low"), F.max(_number("text_digest")).alias("high"))
        .where("low < high").select(F.col("mdr_report_key").alias("_key"), F.col("loaded_at").alias("_load")), "several_texts")
    if several.isEmpty():
        return keyed
    same_load = (F.col("mdr_report_key") == F.col("_key")) & F.col("loaded_at").eqNullSafe(F.col("_load"))
    tied = materialize(keyed.join(several, same_load, "left_semi").select("mdr_report_key", "loaded_at", "text_digest").distinct(),
                       "tied_texts")
    fetched = (texts.select(F.md5("raw_data").alias("text_digest"), "raw_data")
               .join(tied.select("text_digest"), "text_digest", "left_semi")
               .groupBy("text_digest").agg(F.max("raw_data").alias("raw_data")))
    greatest = materialize(
        tied.join(fetched, "text_digest").groupBy(F.col("mdr_report_key").alias("_key"), F.col("loaded_at").alias("_load"))
        .agg(F.max_by("text_digest", "raw_data").alias("_digest")), "greatest_texts")
    return (keyed.join(greatest, same_load, "left")
            .filter(F.col("_digest").isNull() | (F.col("_digest") == F.col("text_digest"))).select(*keyed.columns))


def digested(staged: DataFrame) -> DataFrame:
    """Staged rows with a digest in place of their text."""
    return staged.withColumn("text_digest", F.md5("raw_data")).drop("raw_data")


def without_texts(staged: DataFrame) -> DataFrame:
    """Staged rows stored with a digest in place of their text."""
    return materialize(digested(staged), "staged_rows")


def latest_by_digest(rows: DataFrame) -> DataFrame:
    """The row of the latest load of each report key, with the greatest digest there.
    ``several`` tells whether that load brought texts with different digests: the greatest
    digest is then compared with the smallest, by their first 60 bits as a number."""
    rest = [c for c in rows.columns if c not in ("mdr_report_key", "loaded_at", "text_digest")]
    found = rows.where("mdr_report_key IS NOT NULL").groupBy("mdr_report_key").agg(
        F.max(F.struct("loaded_at", "text_digest", *rest)).alias("row"), F.max(F.struct("loaded_at", (-_number("text_digest")).alias("number"))).alias("least"))
    several = -F.col("least.number") != _number("row.text_digest")
    return found.select("mdr_report_key", "row.*", several.alias("several"))


def latest_reports(staged: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """The latest staged row per non-NULL report key (greatest text on ties), stored.

    ``staged`` carries ``raw_data`` next to the staging columns or, if it is given with
    ``texts``, a digest (see ``digested``). One aggregation finds all rows but those of
    reports whose latest load brought several texts; only these are looked at again."""
    if texts is None:
        staged, texts = digested(staged), staged
    latest = materialize(latest_by_digest(staged), "latest_reports")
    tied = latest.where("several").select("mdr_report_key")
    if tied.isEmpty():
        return latest.drop("several")
    again = with_greatest_text(materialize(staged.join(tied, "mdr_report_key", "left_semi"), "tied_reports"), texts)
    return latest.where("NOT several").drop("several").unionByName(latest_per_key(again, "mdr_report_key", ["loaded_at", "text_digest"]))


def calendar_date_key(d: Column, start: dt.date = CALENDAR_START, end: dt.date = DEFAULT_AS_OF) -> Column:
    """The yyyyMMdd key of ``d`` when the calendar covers it, else NULL."""
    return F.when(d.between(F.lit(start), F.lit(end)), date_key(d))


def fact_columns(start: dt.date = CALENDAR_START, end: dt.date = DEFAULT_AS_OF) -> list[Column]:
    """Fact columns from staged columns. Keys are computed from the names the
    dimensions are built from, so no dimension join is needed to find them."""
    return [
        F.col("mdr_report_key").alias("event_key"),
        calendar_date_key(F.col("date_received"), start, end).alias("date_key"),
        device_key(F.col("manufacturer_name"), F.col("brand_name"), F.col("product_code")).alias("device_key"),
        md5_text(or_unknown(F.col("manufacturer_name"))).alias("manufacturer_key"),
        md5_text(or_unknown(F.col("event_type"))).alias("event_type_key"),
        F.col("patient_problems"),
        F.col("product_problems"),
        F.col("loaded_at"),
    ]


def fact_from_staged(staged: DataFrame, start: dt.date = CALENDAR_START,
                     end: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The fact over staged rows (with ``raw_data``): de-duplicated, then keyed."""
    return latest_reports(staged).select(*fact_columns(start, end))


def fact_rows_without_dedup(staged: DataFrame, start: dt.date = CALENDAR_START,
                            end: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One fact row per staged row with a non-NULL key, nothing removed."""
    return staged.filter(F.col("mdr_report_key").isNotNull()).select(*fact_columns(start, end))


def high_water_mark(target: DataFrame, col: str = "loaded_at"):
    """The greatest ``col`` of the target, or None when the target is empty.

    One scalar reaches the driver; it then becomes a literal filter that Spark
    pushes into the scan of the source."""
    return target.agg(F.max(col).alias("m")).first()["m"]


def since(source: DataFrame, mark, col: str = "loaded_at") -> DataFrame:
    """Rows at or after the high-water mark (all rows when there is none).
    The bound is inclusive, so the latest load is merged again."""
    return source if mark is None else source.filter(F.col(col) >= wall_clock(mark))
