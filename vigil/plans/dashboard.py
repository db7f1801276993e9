"""Jobs behind the safety dashboard: totals, trends, breakdowns, problem
rankings and manufacturer comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as A
from ..operators import dimensions as dims
from ..operators.problems import classify_terms, primary_category, primary_pairs, problem_terms
from ..storage import materialize
from .context import Project

DRILLDOWN_CLASS = "3"
DRILLDOWN_GENERIC = "VALVE, HEART, REPLACEMENT, TISSUE"


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline totals: events, manufacturers, brands, devices, deaths, injuries, malfunctions and the date range."""
    return A.overview_kpis(Project(spark, folder).star())


def event_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Events per week (Sunday start), month, quarter and year of receipt."""
    return A.event_trend(Project(spark, folder).star())


def event_trend_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly events per product code over one continuous week series."""
    counts = materialize(A.weekly_counts(Project(spark, folder).star(), "product_code"), "weekly_events_by_code")
    first, last = A.week_bounds(counts)
    if first is None:
        return spark.createDataFrame([], "product_code string, week_start date, week_index int, n_events bigint")
    return A.weekly_counts_filled(counts, "product_code", first, last)


def severity_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Events and their share per reported event type, with its severity rank."""
    return A.severity_breakdown(Project(spark, folder).star())


def manufacturer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Events per manufacturer, split into deaths, injuries, malfunctions and others."""
    return A.manufacturer_comparison(Project(spark, folder).star())


def brand_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Death and injury events per brand, with the brand's share of its cohort."""
    return A.brand_distribution(Project(spark, folder).star())


def brand_severity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's events per severity rank and their share of the brand's events."""
    return A.brand_severity_profile(Project(spark, folder).star())


def top_product_problems(spark: SparkSession, folder: str) -> DataFrame:
    """The ten device problem terms mentioned by most reports, per cohort."""
    return A.top_terms(problem_terms(Project(spark, folder).fact()), "product")


def top_patient_problems(spark: SparkSession, folder: str) -> DataFrame:
    """The ten patient problem terms mentioned by most reports, per cohort."""
    return A.top_terms(problem_terms(Project(spark, folder).fact()), "patient")


def _primary_by_manufacturer(p: Project, kind: str) -> DataFrame:
    star = p.star().select("event_key", "event_type_key", "patient_problems", "product_problems",
                           "manufacturer_name")
    terms = problem_terms(star, carry=("manufacturer_name",)).filter(F.col("kind") == kind)
    cats = classify_terms(terms, p.rule_sets, with_code=True)
    return primary_category(cats, p.rule_sets, carry=("manufacturer_name",))


def failure_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per primary device failure mode and manufacturer, per cohort."""
    best = _primary_by_manufacturer(Project(spark, folder), "product")
    return (best.groupBy("cohort", "manufacturer_name", "problem_category")
            .agg(F.count(F.lit(1)).alias("n_events")))


def patient_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per primary patient outcome category and their share, per cohort."""
    p = Project(spark, folder)
    terms = problem_terms(p.fact()).filter(F.col("kind") == "patient")
    best = primary_category(classify_terms(terms, p.rule_sets, with_code=True), p.rule_sets)
    n = best.groupBy("cohort", "problem_category").agg(F.count(F.lit(1)).alias("n_events"))
    return n.select("cohort", "problem_category", "n_events", A.share_of(F.col("n_events"), "cohort").alias("share"))


def failure_outcome_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per pair of primary device failure mode and primary patient outcome, per cohort."""
    p = Project(spark, folder)
    cats = classify_terms(problem_terms(p.fact()), p.rule_sets, with_code=True)
    pairs = primary_pairs(cats, p.rule_sets)
    n = pairs.groupBy("cohort", "product_category", "patient_category").agg(F.count(F.lit(1)).alias("n_events"))
    return n.select("cohort", "product_category", "patient_category", "n_events",
                    A.share_of(F.col("n_events"), "cohort").alias("share"))


def drilldown(spark: SparkSession, folder: str, device_class: str = DRILLDOWN_CLASS,
              generic_name: str = DRILLDOWN_GENERIC) -> DataFrame:
    """The manufacturer comparison restricted to devices of one class and
    generic name (as recorded in the device dimension)."""
    p = Project(spark, folder)
    keys = (dims.dim_devices(p.stg())
            .filter((F.col("device_class") == device_class) & (F.col("generic_name") == generic_name))
            .select("device_key").distinct())
    return A.manufacturer_comparison(p.star().join(keys, "device_key", "left_semi"))


def manufacturer_brand_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per manufacturer: its number of brands and the first five in binary order."""
    return A.brand_list(dims.dim_devices(Project(spark, folder).stg()))


def manufacturer_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per manufacturer: staged rows and whether any death, unknown brand or lay-user report exists."""
    stg = Project(spark, folder).stg()
    maker = F.coalesce(F.col("manufacturer_name"), F.lit("Unknown"))
    rank = dims.severity_rank(F.coalesce(F.col("event_type"), F.lit("Unknown")))
    return stg.groupBy(maker.alias("manufacturer_name")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_or(rank == 1).alias("any_death"),
        F.bool_or(F.col("brand_name") == "Unknown").alias("any_unknown_brand"),
        F.coalesce(F.bool_or(F.col("device_operator") == "LAY USER/PATIENT"), F.lit(False)).alias("any_lay_user"))


def manufacturer_severity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly events, deaths and death share per manufacturer."""
    return A.manufacturer_severity_trend(Project(spark, folder).star())


def weekly_signal_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Manufacturer weeks with a sudden jump over the eight weeks before."""
    counts = materialize(A.weekly_counts(Project(spark, folder).star(), "manufacturer_name"), "weekly_events_by_manufacturer")
    first, _ = A.week_bounds(counts)
    if first is None:
        return spark.createDataFrame([], "manufacturer_name string, week_start date, n_events bigint, baseline double")
    return A.signal_spikes(counts, "manufacturer_name", first)


def report_problem_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's patient and device problem terms as arrays, and both combined."""
    return A.problem_arrays(Project(spark, folder).fact())


def device_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Device dimension rows whose key is shared with another name combination."""
    return A.key_collisions(dims.dim_devices(Project(spark, folder).stg()))
