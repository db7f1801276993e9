"""Coverage of the safety signals: how complete the staged reports are, which
event-type spellings fall outside the death and injury cohorts, and sudden
jumps per product code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as A
from ..operators.dimensions import severity_rank
from ..operators.quality import Check, quality_report, with_thresholds
from ..storage import materialize
from .context import Project


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0)).cast("double")


def report_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per product code: staged rows and the share of them lacking each field
    the dashboard depends on (key, receipt date, brand, manufacturer, event
    type, patient problems, device problems)."""
    stg = Project(spark, folder).stg()
    return stg.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _share(F.col("mdr_report_key").isNull()).alias("no_key"),
        _share(F.col("date_received").isNull()).alias("no_date"),
        _share(F.col("brand_name") == "Unknown").alias("unknown_brand"),
        _share(F.col("manufacturer_name").isNull()).alias("no_manufacturer"),
        _share(F.col("event_type").isNull()).alias("no_event_type"),
        _share(F.col("patient_problems").isNull()).alias("no_patient_problems"),
        _share(F.col("product_problems").isNull()).alias("no_product_problems"))


def event_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every reported event-type spelling among the fact's reports, its
    severity rank, the cohort it reaches (NULL when none) and its report count.
    Spellings such as 'death' or ' Injury' rank as deaths or injuries but fall
    outside the exact-match cohorts of the problem marts."""
    star = Project(spark, folder).star()
    return (star.groupBy("event_type").agg(F.count(F.lit(1)).alias("n_events"))
            .select("event_type", severity_rank(F.col("event_type")).alias("severity_rank"),
                    A.cohort_col(F.col("event_type")).alias("cohort"), "n_events"))


def weekly_signal_spikes_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Product-code weeks whose event count is at least 10 and more than three
    times the mean of the eight weeks before (weeks without events count 0)."""
    counts = materialize(A.weekly_counts(Project(spark, folder).star(), "product_code"), "weekly_events_by_code")
    first, _ = A.week_bounds(counts)
    if first is None:
        return spark.createDataFrame([], "product_code string, week_start date, n_events bigint, baseline double")
    return A.signal_spikes(counts, "product_code", first)


def problem_term_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly reports per product code, cohort and primary device failure
    mode, over dated death and injury reports: watches a failure mode grow
    after a design or process change."""
    from ..operators.problems import classify_terms, primary_category, problem_terms
    p = Project(spark, folder)
    star = p.star().filter(F.col("date_key").isNotNull()).select(
        "event_key", "event_type_key", "patient_problems", "product_problems", "product_code",
        F.trunc(F.col("date_received"), "month").alias("month"))
    terms = problem_terms(star, carry=("product_code", "month")).filter(F.col("kind") == "product")
    best = primary_category(classify_terms(terms, p.rule_sets, with_code=True), p.rule_sets,
                            carry=("product_code", "month"))
    return (best.groupBy("product_code", "month", "cohort", "problem_category")
            .agg(F.count(F.lit(1)).alias("n_events")))


REQUIRED = ["mdr_report_key", "date_received", "event_type", "manufacturer_name", "patient_problems", "product_problems"]


def staging_quality_thresholds(spark: SparkSession, folder: str, warn_if: str = "failures != 0",
                               error_if: str = "failures > 0.01 * n_rows",
                               limits: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Test the staged reports before a star schema is built on them: required
    columns, repeated report keys and unregistered product codes.

    A check warns and errs by ``warn_if`` and ``error_if``, unless ``limits``
    has a pair of its own under the check's name, such as ``not_null_event_type``."""
    p = Project(spark, folder)
    staged = materialize(p.stg().select(*REQUIRED, "product_code"), "tested_reports")
    checks = [Check("not_null", "staged", c) for c in REQUIRED] + [
        Check("unique", "staged", "mdr_report_key"), Check("relationships", "staged", "product_code", parent="codes")]
    report = (quality_report({"staged": staged, "codes": p.tables.product_codes}, checks)
              .withColumn("test_name", F.concat_ws("_", "kind", "column_name")))
    pairs = {f"{c.kind}_{c.column}": (warn_if, error_if) for c in checks} | (limits or {})
    return with_thresholds(report, staged.count(), pairs).select("test_name", "failures", "should_warn", "should_error", "status")
