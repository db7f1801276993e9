"""Safety signals beyond plain counts: problems that a brand has more often than
others, how late reports arrive, what recent months will still gain, and every
device that a report names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import months_crossed, parse_yyyymmdd
from ..functions.keys import or_unknown
from ..functions.text import split_terms
from ..operators.dimensions import device_key
from ..operators.rules import load_all_name_rules, standardize_brand, standardize_manufacturer
from ..storage import materialize
from .context import Project

NOWCAST_START = dt.date(2024, 1, 1)
LONGEST_DELAY = 12


def event_date() -> Column:
    """The day of the event that a parsed report states (NULL when it is no valid date)."""
    return parse_yyyymmdd(F.col("r").getField("date_of_event")).alias("event_date")


def manufacturer_response_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from event to receipt per manufacturer: reports, those with both
    dates, and the mean, exact median and greatest lag. A lag is negative when
    the stated event lies after the receipt."""
    reports = Project(spark, folder).reports(extra=[event_date()])
    lag = F.date_diff("date_received", "event_date")
    return (reports.select(or_unknown(F.col("manufacturer_name")).alias("manufacturer_name"), lag.alias("lag"))
            .groupBy("manufacturer_name")
            .agg(F.count(F.lit(1)).alias("n_events"), F.count("lag").alias("n_dated"), F.avg("lag").alias("mean_days"),
                 F.median("lag").alias("median_days"), F.max("lag").alias("max_days")))


def brand_problem_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Proportional reporting ratio and chi-square of every brand and device problem.

    A ratio well above 1 means that the problem makes up a larger share of the
    brand's reports than of all others. Only reports with a problem term count.
    The counts per brand come from the same pass as those per brand and term:
    each report adds one row without a term."""
    terms = F.array_distinct(F.filter(split_terms(F.col("product_problems")), lambda t: t != ""))
    reports = Project(spark, folder).reports().select("brand_name", terms.alias("terms")).where(F.size("terms") > 0)
    counts = materialize(
        reports.select("brand_name", F.explode(F.array_append("terms", F.lit(None).cast("string"))).alias("problem_term"))
        .groupBy("brand_name", "problem_term").agg(F.count(F.lit(1)).alias("n_both")), "brand_problem_counts")
    brands = counts.where("problem_term IS NULL").select("brand_name", F.col("n_both").alias("n_brand"))
    pairs = counts.where("problem_term IS NOT NULL")
    per_term = pairs.groupBy("problem_term").agg(F.sum("n_both").alias("n_term"))
    total = F.lit(brands.agg(F.sum("n_brand")).first()[0]).cast("double")

    a = F.col("n_both").cast("double")
    b, c = F.col("n_brand") - a, F.col("n_term") - a
    d = total - a - b - c
    spread = (a + b) * (c + d) * (a + c) * (b + d)
    return pairs.join(brands, "brand_name").join(per_term, "problem_term").select(
        "brand_name", "problem_term", "n_both", "n_brand", "n_term",
        F.when(c != 0, (a / (a + b)) / (c / (c + d))).alias("prr"),
        F.when(spread != 0, total * (a * d - b * c) * (a * d - b * c) / spread).alias("chi_square"))


def event_month_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Events per product code and month, with an estimate of how many will have
    been reported in the end (chain ladder).

    Older months show by which factor the reports of a month grow from one month
    of delay to the next; a recent month is carried on by the factors of the
    delays that it has not reached. Delays over a year are left out."""
    p = Project(spark, folder)
    reports = p.reports(extra=[event_date()])
    delay = months_crossed(F.col("event_date"), F.col("date_received"))
    dated = reports.where(F.col("date_received").between(F.lit(p.calendar_start), F.lit(p.as_of))
                          & (F.col("event_date") >= F.lit(NOWCAST_START)) & (F.col("date_received") >= F.col("event_date")))
    counts = materialize(
        dated.select("product_code", F.trunc("event_date", "month").alias("event_month"), delay.alias("delay"))
        .where(F.col("delay") <= LONGEST_DELAY)
        .groupBy("product_code", "event_month", "delay").agg(F.count(F.lit(1)).alias("n")), "reporting_delays")
    latest = F.lit(counts.agg(F.max(F.add_months("event_month", F.col("delay")))).first()[0]).cast("date")
    age = months_crossed(F.col("event_month"), latest)  # delays that a month can have reached

    steps = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(LONGEST_DELAY - 1))).alias("step")).where(F.col("step") < age)
    so_far = F.sum(F.when(F.col("delay") <= F.col("step"), F.col("n")).otherwise(0))
    growth = steps.groupBy("product_code", "step").agg(
        F.when(so_far != 0, F.sum(F.when(F.col("delay") <= F.col("step") + 1, F.col("n")).otherwise(0)) / so_far)
        .otherwise(1.0).alias("factor"))
    months = counts.groupBy("product_code", "event_month").agg(F.sum("n").alias("n_reported")).withColumn("age", age)
    ahead = (months.select("product_code", "event_month", "age").join(growth, "product_code").where("step >= age")
             .groupBy("product_code", "event_month").agg(F.product("factor").alias("factor")))
    return months.join(ahead, ["product_code", "event_month"], "left").select(
        "product_code", "event_month", "n_reported",
        (F.col("n_reported") * F.coalesce("factor", F.lit(1.0))).alias("n_expected"))


def report_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Every device that a report names, by its place in the report's list, with
    standardized names. The fact keeps only the first; its key equals the
    ``device_key`` at place 1. Reports without a device list have no row."""
    p = Project(spark, folder)
    rules = load_all_name_rules(p.tables.name_rules)
    devices = (p.reports(extra=[F.col("r").getField("device").alias("devices")])
               .select(F.col("mdr_report_key").alias("event_key"), F.posexplode("devices").alias("place", "device"))
               .where(F.col("device").isNotNull()))
    maker = standardize_manufacturer(F.col("device.manufacturer_d_name"), rules.get("manufacturer", []))
    named = devices.select(
        "event_key", (F.col("place") + 1).alias("device_index"), or_unknown(maker).alias("manufacturer_name"),
        standardize_brand(F.col("device.brand_name"), rules.get("brand", [])).alias("brand_name"),
        or_unknown(F.col("device.device_report_product_code")).alias("product_code"))
    key = device_key(F.col("manufacturer_name"), F.col("brand_name"), F.col("product_code"))
    return named.select("event_key", "device_index", key.alias("device_key"), "manufacturer_name", "brand_name", "product_code")
