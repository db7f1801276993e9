"""The report history as a stored table that each run advances.

The table is partitioned by the month in which versions were closed; open versions
form a partition of their own. A run reads the open versions and writes them again
together with the months that got newly closed ones. Older history is not touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.fact import FACT_SOURCE_COLUMNS, fact_columns
from ..operators.history import advance_open_versions, build_history
from ..partitions import create_table, replace_partitions
from ..storage import materialize
from .context import RUN_TIME, Project
from .history import HISTORY_COLUMNS, HISTORY_ORDER, report_versions
from .ingest import load_files
from .star_update import DATABASE

OPEN = 0


def _closed() -> Column:
    month = F.year("valid_to") * 100 + F.month("valid_to")
    return F.coalesce(month, F.lit(OPEN)).cast("int").alias("closed")


def store_history(history: DataFrame, table: str) -> None:
    """Begin the stored history ``table`` with ``history``."""
    history.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    create_table(history.select("*", _closed()), table, ["closed"], rebalance=False)


def advance_history(table: str, source: DataFrame, at: dt.datetime, *, check: list[str] | None = None, mark_deleted: bool = False) -> None:
    """Advance the stored history ``table`` by one run with ``source``, one row per
    ``event_key`` (see ``advance_open_versions``). Checked columns that the table lacks are
    added to it; then every report gets a new version, and earlier ones have NULL there."""
    spark = source.sparkSession
    stored = spark.table(table)
    missing = [c for c in check or [] if c not in stored.columns]
    if missing:
        types = {f.name: f.dataType.simpleString() for f in source.schema}
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'{c} {types[c]}' for c in missing)})")
        stored = spark.table(table)
    added = {"scd_id", "event_key", "updated_at", "valid_from", "valid_to", "is_deleted", "closed"}
    open_versions = stored.where(F.col("closed") == OPEN).drop("closed")
    months = spark.createDataFrame([(OPEN,), (at.year * 100 + at.month,)], "closed int")
    if not check:  # versions end when the next one was loaded; keys and times tell in which months
        times = open_versions.select(*[c for c in ("event_key", "valid_from", "valid_to", "is_deleted") if c in open_versions.columns])
        ends = advance_open_versions(times, source.select("event_key", "loaded_at"), "event_key", [], at, mark_deleted=mark_deleted)
        months = materialize(ends.select(_closed()).union(months).distinct(), "changed_months")
    rows = advance_open_versions(open_versions, source, "event_key", [c for c in stored.columns if c not in added], at,
                                 check=check, all_changed=bool(missing), mark_deleted=mark_deleted).select("*", _closed())
    earlier = stored.where(F.col("closed") != OPEN).join(F.broadcast(months), "closed", "left_semi")
    replace_partitions(earlier.unionByName(rows), table, ["closed"], months, rebalance=False)


def report_snapshot_run(spark: SparkSession, folder: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Store the history of ``raw_reports`` and advance it by the reports as they are after
    the landed files are loaded: later ones open new versions, missing ones are marked deleted."""
    p = Project(spark, folder)
    table = f"{DATABASE}.report_history"
    history = build_history(report_versions(p), "event_key", "loaded_at", HISTORY_COLUMNS)
    store_history(history.select(*HISTORY_ORDER, F.lit("False").alias("is_deleted")), table)
    raw, _ = load_files(p.tables.raw_reports, p.tables.landing_files, run_time)
    advance_history(table, materialize(p.fact(raw), "facts"), run_time, mark_deleted=True)
    return spark.table(table).select(*HISTORY_ORDER, "is_deleted")


def report_history_new_column(spark: SparkSession, folder: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Store the history of changes in ``raw_reports`` and go on with one more checked
    column, who reported. All reports get a version that shows it."""
    p = Project(spark, folder)
    table = f"{DATABASE}.report_changes"
    history = build_history(report_versions(p), "event_key", "loaded_at", HISTORY_COLUMNS, check=HISTORY_COLUMNS)
    store_history(history.select(*HISTORY_ORDER), table)
    source = p.reports(columns=[*FACT_SOURCE_COLUMNS, "health_professional"]).select(*fact_columns(p.calendar_start, p.as_of), "health_professional")
    advance_history(table, source, run_time, check=[*HISTORY_COLUMNS, "health_professional"])
    at = HISTORY_ORDER.index("updated_at")
    return spark.table(table).select(*HISTORY_ORDER[:at], "health_professional", *HISTORY_ORDER[at:])
