"""Dashboard aggregates over the star (fact rows with their dimension attributes).

Distinct counts are written as two aggregations: first by (group, value), then
by group. Each step combines rows before its shuffle, so a group holding a
third of all rows never sends its raw rows, or all its distinct values, to one
task at once in an unreduced form. Shares divide by a window total over the
already aggregated result, whose size is that of a dimension, not of the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import period_start, week_start
from ..functions.text import split_terms
from ..operators.problems import COHORTS

GRAINS = ("week", "month", "quarter", "year")


def rows_and_distinct(df: DataFrame, keys: list[str], value: str, *, rows_as: str = "n_rows",
                      distinct_as: str = "n_distinct") -> DataFrame:
    """Per group of ``keys``: the number of rows and of distinct non-NULL ``value``s."""
    per_value = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(*keys).agg(F.sum("_n").alias(rows_as), F.count(value).alias(distinct_as))


def count_distinct(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Per group of ``keys``: the number of distinct non-NULL ``value``s."""
    return (df.select(*keys, value).filter(F.col(value).isNotNull()).distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(alias)))


def share_of(n: Column, *partition: str) -> Column:
    """``n`` divided by its sum over ``partition`` (the whole result when empty)."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return (n / F.sum(n).over(w)).cast("double")


def cohort_col(event_type: Column) -> Column:
    """'death' or 'injury' for event types exactly 'Death' or 'Injury', else NULL."""
    expr = None
    for cohort, value in COHORTS.items():
        expr = F.when(event_type == value, cohort) if expr is None else expr.when(event_type == value, cohort)
    return expr


def _by_rank(rank: Column, r: int) -> Column:
    return F.sum(F.when(rank == r, 1).otherwise(0)).cast("bigint")


def overview_kpis(star: DataFrame) -> DataFrame:
    """Headline totals of the star in one aggregation."""
    return star.agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct(F.when(F.col("manufacturer_name") != "Unknown", F.col("manufacturer_name"))).alias("n_manufacturers"),
        F.countDistinct(F.when(F.col("brand_name") != "Unknown", F.col("brand_name"))).alias("n_brands"),
        F.countDistinct("device_key").alias("n_devices"),
        _by_rank(F.col("severity_rank"), 1).alias("n_deaths"),
        _by_rank(F.col("severity_rank"), 2).alias("n_injuries"),
        _by_rank(F.col("severity_rank"), 3).alias("n_malfunctions"),
        F.min("date_received").alias("first_date"),
        F.max("date_received").alias("last_date"),
    )


def event_trend(star: DataFrame, grains=GRAINS) -> DataFrame:
    """Events per period of each grain, from one scan of the star."""
    d = F.col("date_received")
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), period_start(d, g).alias("period_start"))
                        for g in grains])
    return (star.filter(F.col("date_key").isNotNull())
            .select(F.inline(periods))
            .groupBy("grain", "period_start").agg(F.count(F.lit(1)).alias("n_events")))


def weekly_counts(star: DataFrame, by: str) -> DataFrame:
    """Dated events per ``by`` and Sunday-start week; weeks without events have no row."""
    return (star.filter(F.col("date_key").isNotNull())
            .groupBy(by, week_start(F.col("date_received")).alias("week_start")).agg(F.count(F.lit(1)).alias("n_events")))


def week_bounds(counts: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last week of weekly counts (two scalars)."""
    row = counts.agg(F.min("week_start").alias("a"), F.max("week_start").alias("b")).first()
    return row["a"], row["b"]


def weekly_counts_filled(counts: DataFrame, by: str, first: dt.date, last: dt.date) -> DataFrame:
    """Weekly counts over the whole series ``first``..``last``, zero-filled.
    Each group with a dated event gets every week of the series: the zero rows
    are generated per group row and summed with the counts, so there is one
    aggregation and no join."""
    series = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))
    zeros = (counts.select(by).distinct()
             .select(by, F.explode(series).alias("week_start"), F.lit(0).cast("bigint").alias("n_events")))
    filled = counts.unionByName(zeros).groupBy(by, "week_start").agg(F.sum("n_events").alias("n_events"))
    index = (F.datediff(F.col("week_start"), F.lit(first)) / 7 + 1).cast("int")
    return filled.select(by, "week_start", index.alias("week_index"), F.col("n_events").cast("bigint"))


def severity_breakdown(star: DataFrame) -> DataFrame:
    """Events and share per event type and severity rank."""
    n = star.groupBy("event_type", "severity_rank").agg(F.count(F.lit(1)).alias("n_events"))
    return n.select("event_type", "severity_rank", "n_events", share_of(F.col("n_events")).alias("share"))


def manufacturer_comparison(star: DataFrame) -> DataFrame:
    """Events per manufacturer split by severity rank, as conditional sums (no pivot shuffle)."""
    r = F.col("severity_rank")
    return star.groupBy("manufacturer_name").agg(
        F.count(F.lit(1)).alias("n_events"),
        _by_rank(r, 1).alias("n_death"), _by_rank(r, 2).alias("n_injury"),
        _by_rank(r, 3).alias("n_malfunction"), _by_rank(r, 4).alias("n_other"))


def brand_distribution(star: DataFrame) -> DataFrame:
    """Death and injury events per brand with the share of the cohort."""
    n = (star.select(cohort_col(F.col("event_type")).alias("cohort"), "brand_name")
         .filter(F.col("cohort").isNotNull())
         .groupBy("cohort", "brand_name").agg(F.count(F.lit(1)).alias("n_events")))
    totals = n.groupBy("cohort").agg(F.sum("n_events").alias("total"))  # one row per cohort, of which there are two
    return n.join(F.broadcast(totals), "cohort").select(
        "cohort", "brand_name", "n_events", (F.col("n_events") / F.col("total")).cast("double").alias("share"))


def brand_severity_profile(star: DataFrame) -> DataFrame:
    """Events per brand and severity rank with the share of the brand."""
    n = star.groupBy("brand_name", "severity_rank").agg(F.count(F.lit(1)).alias("n_events"))
    return n.select("brand_name", "severity_rank", "n_events",
                    share_of(F.col("n_events"), "brand_name").alias("brand_share"))


def top_terms(terms: DataFrame, kind: str, k: int = 10) -> DataFrame:
    """Per cohort, the ``k`` non-empty terms of ``kind`` mentioned by most
    reports, ties by term. The row-number filter lets Spark keep only the top
    rows of each cohort in every task before the final sort."""
    n = count_distinct(terms.filter((F.col("kind") == kind) & (F.col("problem_term") != "")),
                       ["cohort", "problem_term"], "event_key", "n_events")
    w = Window.partitionBy("cohort").orderBy(F.col("n_events").desc(), F.col("problem_term").asc())
    return (n.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("cohort", F.col("rank").cast("int"), "problem_term", "n_events"))


def manufacturer_severity_trend(star: DataFrame) -> DataFrame:
    """Monthly events and deaths per manufacturer over dated events."""
    r = F.col("severity_rank")
    n = (star.filter(F.col("date_key").isNotNull())
         .groupBy("manufacturer_name", F.trunc(F.col("date_received"), "month").alias("month"))
         .agg(F.count(F.lit(1)).alias("n_events"), _by_rank(r, 1).alias("n_deaths")))
    return n.select("manufacturer_name", "month", "n_events", "n_deaths",
                    (F.col("n_deaths") / F.col("n_events")).cast("double").alias("death_share"))


def signal_spikes(counts: DataFrame, by: str, first: dt.date, *, lookback: int = 8, min_events: int = 10,
                  factor: float = 3.0) -> DataFrame:
    """Weeks whose count is at least ``min_events`` and more than ``factor``
    times the mean of the ``lookback`` weeks before, in a series that starts at
    ``first``. The window spans week numbers, so weeks without events count as
    zero without having a row."""
    weekly = counts.withColumn("week_index", (F.datediff(F.col("week_start"), F.lit(first)) / 7 + 1).cast("int"))
    w = Window.partitionBy(by).orderBy("week_index").rangeBetween(-lookback, -1)
    base = weekly.withColumn("baseline", F.coalesce(F.sum("n_events").over(w), F.lit(0)) / F.lit(float(lookback)))
    return (base.filter((F.col("week_index") > lookback) & (F.col("n_events") >= min_events)
                        & (F.col("n_events") > factor * F.col("baseline")))
            .select(by, "week_start", "n_events", "baseline"))


def problem_arrays(fact: DataFrame) -> DataFrame:
    """Problem terms of each fact row as arrays; NULL lists stay NULL."""
    p = split_terms(F.col("patient_problems"))
    q = split_terms(F.col("product_problems"))
    empty = F.array().cast("array<string>")
    both_null = F.col("patient_problems").isNull() & F.col("product_problems").isNull()
    all_terms = F.when(both_null, F.lit(None).cast("array<string>")).otherwise(
        F.concat(F.coalesce(p, empty), F.coalesce(q, empty)))
    return (fact.select("event_key", p.alias("patient_terms"), q.alias("product_terms"),
                        all_terms.alias("all_terms"))
            .withColumn("n_terms", F.when(F.col("all_terms").isNull(), 0)
                        .otherwise(F.size("all_terms")).cast("int")))


def brand_list(dim_devices: DataFrame, k: int = 5, sep: str = "; ") -> DataFrame:
    """Per manufacturer: the number of distinct brands and the ``k`` smallest,
    joined in binary order. Only the first ``k`` brands of a manufacturer are
    ever gathered in one place."""
    pairs = dim_devices.select("manufacturer_name", "brand_name").distinct()
    n = pairs.groupBy("manufacturer_name").agg(F.count(F.lit(1)).alias("n_brands"))
    w = Window.partitionBy("manufacturer_name").orderBy("brand_name")
    first = (pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
             .groupBy("manufacturer_name")
             .agg(F.array_join(F.array_sort(F.collect_list("brand_name")), sep).alias("brands")))
    return n.join(first, "manufacturer_name").select("manufacturer_name", "n_brands", "brands")


def key_collisions(dim_devices: DataFrame) -> DataFrame:
    """Dimension rows whose device key also belongs to another row."""
    w = Window.partitionBy("device_key")
    return (dim_devices.withColumn("n_sharing", F.count(F.lit(1)).over(w))
            .filter(F.col("n_sharing") > 1)
            .select("device_key", "manufacturer_name", "brand_name", "product_code", "n_sharing"))
