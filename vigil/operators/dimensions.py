"""Dimensions of the star schema, rebuilt in full from staging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_key
from ..functions.keys import md5_joined, md5_text, or_unknown

CALENDAR_START = dt.date(2020, 1, 1)


def severity_rank(event_type: Column) -> Column:
    """1 for anything containing 'death' (any case), 2 'injury', 3 'malfunction', else 4."""
    low = F.lower(event_type)
    return (F.when(low.contains("death"), 1).when(low.contains("injury"), 2)
            .when(low.contains("malfunction"), 3).otherwise(4)).cast("int")


def device_key(manufacturer: Column, brand: Column, code: Column) -> Column:
    """MD5 of manufacturer (NULL read as 'Unknown'), brand and product code joined by '-'."""
    return md5_joined(or_unknown(manufacturer), brand, code, sep="-")


DIMENSION_INPUTS = ["manufacturer_name", "brand_name", "product_code", "device_name", "generic_name",
                    "device_class", "event_type"]


def dimension_inputs(stg: DataFrame) -> DataFrame:
    """The distinct combinations of the staged columns the dimensions are built
    from. They are few (names repeat across millions of reports), so the three
    dimensions can share one pass over staging through this small set."""
    return stg.select(*DIMENSION_INPUTS).distinct()


def dim_devices(stg: DataFrame) -> DataFrame:
    """One row per (manufacturer, brand, product code) with the greatest device
    name, generic name and class of the group, each chosen independently.

    The distinct step first collapses the staged rows with a hash aggregate,
    so the string maxima run over a small input.
    """
    combos = stg.select(
        or_unknown(F.col("manufacturer_name")).alias("manufacturer_name"),
        "brand_name", "product_code", "device_name", "generic_name", "device_class",
    ).distinct()
    grouped = combos.groupBy("manufacturer_name", "brand_name", "product_code").agg(
        F.max("device_name").alias("device_name"),
        F.max("generic_name").alias("generic_name"),
        F.max("device_class").alias("device_class"),
    )
    return grouped.select(
        device_key(F.col("manufacturer_name"), F.col("brand_name"), F.col("product_code")).alias("device_key"),
        "manufacturer_name", "brand_name", "product_code", "device_name", "generic_name", "device_class",
    )


def dim_manufacturers(stg: DataFrame) -> DataFrame:
    """Distinct manufacturer names after defaulting NULL to 'Unknown'."""
    names = stg.select(or_unknown(F.col("manufacturer_name")).alias("manufacturer_name")).distinct()
    return names.select(md5_text(F.col("manufacturer_name")).alias("manufacturer_key"), "manufacturer_name")


def dim_event_types(stg: DataFrame) -> DataFrame:
    """Distinct event types after defaulting NULL to 'Unknown', with severity rank."""
    types = stg.select(or_unknown(F.col("event_type")).alias("event_type")).distinct()
    return types.select(md5_text(F.col("event_type")).alias("event_type_key"), "event_type",
                        severity_rank(F.col("event_type")).alias("severity_rank"))


def dim_dates(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date | None = None,
              days: int | None = None) -> DataFrame:
    """One row per day from ``start``: through ``end`` inclusive, or ``days`` days.

    Weekdays count from Sunday = 0; weeks are ISO weeks; names are full English names.
    """
    if (end is None) == (days is None):
        raise ValueError("give exactly one of end or days")
    n = days if days is not None else (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(n).select(d.alias("full_date")).select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        F.quarter("full_date").alias("quarter"),
        (F.dayofweek("full_date") - 1).alias("day_of_week"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter("full_date").cast("string")).alias("quarter_name"),
    )
