"""Versioned report history: every load of a report opens a version (timestamp
strategy) or only loads that change it do (check strategy), and reports that
vanish from the source can be closed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.fact import FACT_SOURCE_COLUMNS, fact_columns, latest_per_key, with_greatest_text
from ..operators.history import build_history, invalidate_missing
from ..storage import run_folder, write_table
from .context import RUN_TIME, Project
from .ingest import load_files

HISTORY_COLUMNS = ["date_key", "device_key", "manufacturer_key", "event_type_key",
                   "patient_problems", "product_problems"]
HISTORY_ORDER = ["scd_id", "event_key", *HISTORY_COLUMNS, "updated_at", "valid_from", "valid_to"]


def report_versions(p: Project, raw: DataFrame | None = None) -> DataFrame:
    """One fact-shaped row per report key and distinct load time (greatest raw text on ties)."""
    rows = with_greatest_text(p.stored(raw), p.tables.raw_reports if raw is None else raw)
    per_load = latest_per_key(rows.select(*FACT_SOURCE_COLUMNS, "text_digest"), ["mdr_report_key", "loaded_at"], ["text_digest"])
    return per_load.select(*fact_columns(p.calendar_start, p.as_of))


def report_history_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """History with a new version for every later load of a report."""
    p = Project(spark, folder)
    hist = build_history(report_versions(p), "event_key", "loaded_at", HISTORY_COLUMNS)
    return write_table(hist.select(*HISTORY_ORDER), "report_history",
                       path=f"{run_folder(spark, 'report_history_timestamp')}/history")


def report_history_check(spark: SparkSession, folder: str) -> DataFrame:
    """History with a new version only when a checked column changes."""
    p = Project(spark, folder)
    hist = build_history(report_versions(p), "event_key", "loaded_at", HISTORY_COLUMNS, check=HISTORY_COLUMNS)
    return hist.select(*HISTORY_ORDER)


def report_history_deletes(spark: SparkSession, folder: str, at: dt.datetime = RUN_TIME) -> DataFrame:
    """Close open versions of reports absent from the source after the landed
    files are reloaded; returns the rows this step changed."""
    p = Project(spark, folder)
    root = run_folder(spark, "report_history_deletes")
    hist = write_table(build_history(report_versions(p), "event_key", "loaded_at", HISTORY_COLUMNS)
                       .select(*HISTORY_ORDER), "report_history", path=f"{root}/v1")
    new_raw, _ = load_files(p.tables.raw_reports, p.tables.landing_files, at)
    keys = (p.stg(new_raw).filter(F.col("mdr_report_key").isNotNull())
            .select(F.col("mdr_report_key").alias("event_key")))
    updated = write_table(invalidate_missing(hist, keys, "event_key", at), "report_history", path=f"{root}/v2")
    changed = updated.join(hist.filter(F.col("valid_to").isNull()).select("event_key", "valid_from"),
                           ["event_key", "valid_from"], "left_semi")
    return changed.filter(F.col("valid_to").isNotNull()).select("scd_id", "event_key", "valid_from", "valid_to")
