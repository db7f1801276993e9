"""Paged search API responses and the weekly windows searched.

A response page is ``{"meta": {"results": {"skip", "limit", "total"}},
"results": [report, ...]}``; failed calls carry ``{"error": ...}`` instead.
Pages are read with an explicit envelope schema; reports stay JSON text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.reports import parse_report

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("results", T.StructType([
            T.StructField("skip", T.LongType()),
            T.StructField("limit", T.LongType()),
            T.StructField("total", T.LongType()),
        ])),
    ])),
    T.StructField("results", T.ArrayType(T.StringType())),
])

PAGE_LIMIT = 1000


def parse_page(body: Column) -> Column:
    return F.from_json(body, ENVELOPE_SCHEMA, {"mode": "PERMISSIVE"})


def ymd(d: Column) -> Column:
    return F.date_format(d, "yyyyMMdd")


def file_key(folder: Column, code: Column, first: Column, last: Column) -> Column:
    """``{folder}/{code}_{first yyyyMMdd}_{last yyyyMMdd}.json``."""
    return F.concat(folder, F.lit("/"), code, F.lit("_"), ymd(first), F.lit("_"), ymd(last), F.lit(".json"))


def weekly_windows(product_codes: DataFrame, start: dt.date, end: dt.date, step_days: int = 7) -> DataFrame:
    """Windows from ``start`` every ``step_days`` days while before ``end``, for
    every product code, with the last day searched and the landing key."""
    last_start = start + dt.timedelta(days=((end - start).days - 1) // step_days * step_days)
    if end <= start:
        starts = F.array().cast("array<date>")
    else:
        starts = F.sequence(F.lit(start), F.lit(last_start), F.expr(f"INTERVAL {step_days} DAYS"))
    w = product_codes.select("product_code", "folder", F.explode(starts).alias("window_start"))
    last = F.date_add(F.col("window_start"), step_days - 1)
    return w.select("product_code", "window_start", last.alias("window_last"),
                    file_key(F.col("folder"), F.col("product_code"), F.col("window_start"), last).alias("file_key"))


def unwrap_pages(pages: DataFrame) -> DataFrame:
    """One row per element of the results of status-200 pages, with its
    0-based position, the page's total (0 if absent), the report key and text."""
    page = parse_page(F.col("body"))
    return (pages.filter(F.col("http_status") == 200)
            .select("product_code", "window_start", "page_skip", "fetched_at",
                    F.coalesce(page.getField("meta").getField("results").getField("total"), F.lit(0)).alias("total"),
                    F.posexplode(page.getField("results")).alias("position", "report"))
            .select("product_code", "window_start", "page_skip", "fetched_at",
                    F.col("position").cast("int"), F.col("total").cast("bigint"),
                    parse_report(F.col("report")).getField("mdr_report_key").alias("mdr_report_key"),
                    "report"))
