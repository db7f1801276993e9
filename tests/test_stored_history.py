"""The stored history after one and two runs, compared with a plain-Python version."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from vigil.plans.context import RUN_TIME, Project
from vigil.plans.history import HISTORY_COLUMNS, report_history_check, report_history_timestamp
from vigil.plans.ingest import load_files
from vigil.plans.stored_history import advance_history, report_history_new_column, report_snapshot_run

from .conftest import as_bag

RUN_TEXT = RUN_TIME.strftime("%Y-%m-%d %H:%M:%S.%f")


def digest(*parts):
    return hashlib.md5("|".join(parts).encode()).hexdigest()


def after_run(history, source, at):
    """The rows that the history should have after a run that marks deletions."""
    rows, open_keys = [], {}
    for r in history:
        new = source.get(r["event_key"])
        if r["valid_to"] is not None:
            rows.append(r)
            continue
        open_keys[r["event_key"]] = r
        if new is None and r["is_deleted"] == "False":
            rows += [r | {"valid_to": at}, r | {"valid_from": at, "updated_at": at, "is_deleted": "True",
                                                "scd_id": digest(r["scd_id"], at.strftime("%Y-%m-%d %H:%M:%S.%f"))}]
        elif new is not None and new["loaded_at"] > r["valid_from"]:
            rows.append(r | {"valid_to": new["loaded_at"]})
        else:
            rows.append(r)
    for key, new in source.items():
        if key not in open_keys or new["loaded_at"] > open_keys[key]["valid_from"]:
            t = new["loaded_at"]
            rows.append({c: new[c] for c in HISTORY_COLUMNS} | {
                "event_key": key, "scd_id": digest(key, t.strftime("%Y-%m-%d %H:%M:%S.%f")), "updated_at": t, "valid_from": t, "valid_to": None, "is_deleted": "False"})
    return rows


def as_rows(df):
    return [r.asDict() for r in df.collect()]


def bag(rows, columns):
    return as_bag(tuple(r[c] for c in columns) for r in rows)


def test_runs_advance_the_stored_history(spark, sf001):
    p = Project(spark, sf001)
    got = report_snapshot_run(spark, sf001)
    first = as_rows(report_history_timestamp(spark, sf001).withColumn("is_deleted", F.lit("False")))
    raw, _ = load_files(p.tables.raw_reports, p.tables.landing_files, RUN_TIME)
    source = p.fact(raw)
    want = after_run(first, {r["event_key"]: r for r in as_rows(source)}, RUN_TIME)
    assert bag(as_rows(got), got.columns) == bag(want, got.columns)
    assert {r["is_deleted"] for r in want} == {"True", "False"} and len(want) > len(first)

    table, later = "device_events.report_history", RUN_TIME + dt.timedelta(days=7)
    advance_history(table, source, later, mark_deleted=True)  # nothing new: marks stay as they are
    assert bag(as_rows(spark.table(table)), got.columns) == bag(want, got.columns)
    some = source.where("event_key < '5'").withColumn("loaded_at", F.lit("2026-01-05").cast("timestamp_ntz"))
    advance_history(table, some, later, mark_deleted=True)
    want = after_run(want, {r["event_key"]: r for r in as_rows(some)}, later)
    assert bag(as_rows(spark.newSession().table(table)), got.columns) == bag(want, got.columns)


def test_a_new_checked_column_opens_one_version_of_every_report(spark, sf001):
    p = Project(spark, sf001)
    got = report_history_new_column(spark, sf001)
    rows, before = as_rows(got), as_rows(report_history_check(spark, sf001))
    reporters = {r.mdr_report_key: r.health_professional for r in p.reports().collect()}
    facts = {r["event_key"]: r for r in as_rows(p.fact())}
    want = [r | {"health_professional": None, "valid_to": r["valid_to"] or RUN_TIME} for r in before]
    want += [f | {"health_professional": reporters[k], "scd_id": digest(k, RUN_TEXT), "updated_at": RUN_TIME, "valid_from": RUN_TIME, "valid_to": None}
             for k, f in facts.items()]
    assert bag(rows, got.columns) == bag(want, got.columns)

    source = p.reports().selectExpr("mdr_report_key event_key", "health_professional").join(p.fact(), "event_key")
    check, table = [*HISTORY_COLUMNS, "health_professional"], "device_events.report_changes"
    later = RUN_TIME + dt.timedelta(days=7)
    advance_history(table, source, later, check=check)
    assert bag(as_rows(spark.table(table)), got.columns) == bag(want, got.columns)
    one = min(facts)
    advance_history(table, source.withColumn("health_professional", F.when(F.col("event_key") == one, "changed").otherwise(F.col("health_professional"))), later, check=check)
    assert [r.event_key for r in spark.table(table).where(F.col("valid_from") == F.lit(later).cast("timestamp_ntz")).collect()] == [one]
