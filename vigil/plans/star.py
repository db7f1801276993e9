"""Jobs of the transform: staging, dimensions, the fact and the problem marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dimensions as dims
from ..operators.fact import FACT_COLUMNS
from ..operators.problems import classify_terms, primary_category, problem_terms as split_problem_terms
from ..storage import run_folder, write_table
from .context import Project

TERM_COLUMNS = ["cohort", "kind", "event_key", "term_index", "problem_term"]


def stg_adverse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Staging, published as the temporary view ``stg_adverse_events``."""
    stg = Project(spark, folder).stg()
    stg.createOrReplaceTempView("stg_adverse_events")
    return stg


def dim_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The device dimension over staging: one row per manufacturer, brand and product code."""
    return dims.dim_devices(Project(spark, folder).stg())


def dim_manufacturers(spark: SparkSession, folder: str) -> DataFrame:
    """The manufacturer dimension over staging (NULL names become 'Unknown')."""
    return dims.dim_manufacturers(Project(spark, folder).stg())


def dim_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """The event-type dimension over staging, with severity ranks."""
    return dims.dim_event_types(Project(spark, folder).stg())


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar the fact's date keys refer to (2020-01-01 to the as-of day)."""
    p = Project(spark, folder)
    return dims.dim_dates(spark, p.calendar_start, end=p.as_of)


def publish_dimensions(p: Project, stg: DataFrame, root: str) -> dict[str, DataFrame]:
    """Rebuild the four dimensions in full and write them under ``root``.

    Staging is read once: its distinct dimension inputs are kept (a small
    set) and all three name dimensions are built from them."""
    inputs = dims.dimension_inputs(stg).persist()
    try:
        built = {
            "dim_dates": dims.dim_dates(p.spark, p.calendar_start, end=p.as_of),
            "dim_devices": dims.dim_devices(inputs),
            "dim_manufacturers": dims.dim_manufacturers(inputs),
            "dim_event_types": dims.dim_event_types(inputs),
        }
        return {name: write_table(df, name, path=f"{root}/{name}") for name, df in built.items()}
    finally:
        inputs.unpersist()


def fct_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact from scratch, write it and the four dimensions it refers to."""
    p = Project(spark, folder)
    root = run_folder(spark, "fct_full_build")
    rows = p.stored()
    publish_dimensions(p, rows, root)
    return write_table(p.fact(stored=rows), "fct_adverse_events", path=f"{root}/fct_adverse_events").select(*FACT_COLUMNS)


def _write_by_cohort_kind(df: DataFrame, name: str, root: str, columns: list[str]) -> DataFrame:
    """Write one table per (cohort, kind) as partitions of one dataset."""
    return write_table(df, name, path=f"{root}/{name}", partition_by=["cohort", "kind"]).select(*columns)


def _terms(p: Project, split_mode: str) -> DataFrame:
    fact = p.fact() if split_mode == "string" else p.fact_with_lists()
    return split_problem_terms(fact, split_mode=split_mode)


def problem_terms(spark: SparkSession, folder: str, split_mode: str = "string") -> DataFrame:
    """One row per problem term of death and injury reports, written per cohort
    and kind. ``split_mode="array"`` keeps terms that contain commas whole."""
    p = Project(spark, folder)
    terms = _terms(p, split_mode)
    return _write_by_cohort_kind(terms, "problems_exploded", run_folder(spark, "problem_terms"), TERM_COLUMNS)


def problem_term_categories(spark: SparkSession, folder: str, split_mode: str = "string") -> DataFrame:
    """Each split term with the category of the cohort's rule set, written per cohort and kind."""
    p = Project(spark, folder)
    cats = classify_terms(_terms(p, split_mode), p.rule_sets)
    return _write_by_cohort_kind(cats, "problems_category", run_folder(spark, "problem_term_categories"),
                                 TERM_COLUMNS + ["problem_category"])


def primary_problem_category(spark: SparkSession, folder: str, split_mode: str = "string") -> DataFrame:
    """The strongest category per report, cohort and kind, written per cohort and kind."""
    p = Project(spark, folder)
    cats = classify_terms(_terms(p, split_mode), p.rule_sets, with_code=True)
    best = primary_category(cats, p.rule_sets)
    return _write_by_cohort_kind(best, "problems_root_cause", run_folder(spark, "primary_problem_category"),
                                 ["cohort", "kind", "event_key", "problem_category"])


def primary_categories(p: Project) -> DataFrame:
    """Primary categories without writing them, for the reports built on them."""
    cats = classify_terms(split_problem_terms(p.fact()), p.rule_sets, with_code=True)
    return primary_category(cats, p.rule_sets)


def unmatched_problem_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that no rule matched, per cohort and kind, to guide rule maintenance."""
    p = Project(spark, folder)
    cats = classify_terms(split_problem_terms(p.fact()), p.rule_sets, with_rule=True)
    return (cats.filter(F.col("rule_id").isNull())
            .groupBy("cohort", "kind", "problem_term")
            .agg(F.count(F.lit(1)).alias("n_terms"), F.countDistinct("event_key").alias("n_events")))
