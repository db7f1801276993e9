"""End-to-end runs: one week's job, and a resumable backfill over many windows.

Every step of a run leaves a completion marker. Given a ``run_id`` (for
example the week being processed) a run keeps its tables under the
configured shared folder, and running again with the same id, also from a new
application after a crash, skips the finished steps and recomputes the rest
from the same inputs, so a rerun after a stop yields the same tables. Without
an id every call is a run of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import wall_clock
from ..operators.quality import quality_report
from ..sources.files import land_json
from ..sources.landing import checked_files, file_rows, latest_versions
from ..sources.raw_store import RawStore
from ..storage import exists, run_folder, stable_dir, touch
from .context import RUN_TIME, Project
from .ingest import STATUS_COLUMNS, landed_files, load_into_store, window_status
from .maintenance import publish_transform, quality_checks


VERSIONS = "file_key string, landed_at timestamp_ntz, body string, source string, part long"


def run_root(spark: SparkSession, job: str, run_id: str | None) -> str:
    """The folder of a run: under the stable shared folder for an explicit
    ``run_id``, else a fresh one, so the run reads its inputs as they are now."""
    return run_folder(spark, job) if run_id is None else f"{stable_dir(spark)}/runs/{job}/{run_id}"


def raw_loaded(spark: SparkSession, root: str) -> bool:
    """Whether the run in ``root`` has loaded its files into its raw table."""
    return exists(spark, f"{root}/raw_reports/files/_commits/1")


def step(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    """The table of step ``name``: read it if finished, else build, write and mark it."""
    path = f"{root}/{name}"
    if not exists(spark, f"{path}/_DONE"):
        build().write.mode("overwrite").parquet(f"{path}/data")
        touch(spark, f"{path}/_DONE")
    return spark.read.parquet(f"{path}/data")


def weekly_run(spark: SparkSession, folder: str, windows: list[dt.date] | None = None,
               run_time: dt.datetime = RUN_TIME, run_id: str | None = None) -> DataFrame:
    """Extract the API pages of the week's windows (all windows in the pages
    by default), land one file per window, load the files into the raw table,
    publish the star schema and marts, and run the 38 assertions.

    A failed window is reported and does not stop the others."""
    p = Project(spark, folder)
    pages = p.tables.api_pages
    if windows is not None:
        pages = pages.filter(F.col("window_start").isin(list(windows)))
    root = run_root(spark, "weekly_run", run_id)
    status = step(spark, root, "windows", lambda: window_status(pages, p.tables.product_codes))
    landing = step(spark, root, "landing", lambda: landed_files(status, run_time))
    store = RawStore(spark, f"{root}/raw_reports", p.tables.raw_reports)
    if not raw_loaded(spark, root):
        land_json(landing, f"{root}/landing_files")
        load_into_store(store, landing, run_time, 1, f"{root}/load_record")
    raw = store.table()
    if not exists(spark, f"{root}/published/_DONE"):
        tables, _ = publish_transform(p, raw, f"{root}/published/tables")
        quality_report(tables, quality_checks()).write.mode("overwrite").parquet(f"{root}/published/tests")
        touch(spark, f"{root}/published/_DONE")
    loaded = raw.groupBy(F.col("source_file").alias("file_key")).agg(F.count(F.lit(1)).alias("n_loaded"))
    return (status.select(*STATUS_COLUMNS).join(loaded, "file_key", "left")
            .select("file_key", "status", "n_expected",
                    F.when(F.col("status").isin("complete", "short"), F.coalesce(F.col("n_loaded"), F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint").alias("n_loaded")))


def _window_versions(p: Project, run_time: dt.datetime) -> DataFrame:
    """Every window to process, as a landed file version with its source.

    Landed files contribute their latest version; API windows their extracted
    file, landed at the run time. When both exist for one key the later
    version counts, so the outcome does not depend on processing order."""
    landing = p.tables.landing_files.select("file_key", "landed_at", "body", F.lit("landing").alias("source"))
    status = window_status(p.tables.api_pages, p.tables.product_codes)
    api = (landed_files(status, run_time).withColumn("source", F.lit("api")))
    failed = (status.filter(~F.col("status").isin("complete", "short"))
              .select("file_key", F.lit(None).cast("timestamp_ntz").alias("landed_at"),
                      F.lit(None).cast("string").alias("body"), F.lit("api").alias("source")))
    return landing.unionByName(api).unionByName(failed)


def backfill_run(spark: SparkSession, folder: str, run_time: dt.datetime = RUN_TIME,
                 chunk: int = 1000, run_id: str | None = None) -> DataFrame:
    """Reprocess every landed file and every API window, about ``chunk`` windows
    per committed step (one Spark job each, so a stop loses at most one step).
    Windows are grouped by a hash of their key and stored by group, so each step
    reads only its own files. A resumed run skips finished groups, failed and
    empty windows included. The star schema and marts are rebuilt once at the end."""
    p = Project(spark, folder)
    root = run_root(spark, "backfill_run", run_id)
    path = f"{root}/versions"
    if not exists(spark, f"{path}/_DONE"):
        found = _window_versions(p, run_time)
        groups = 1 + found.select("file_key").distinct().count() // chunk
        (found.withColumn("part", F.pmod(F.xxhash64("file_key"), F.lit(groups)))
         .write.mode("overwrite").partitionBy("part").parquet(f"{path}/data"))
        touch(spark, f"{path}/_DONE")
    versions = spark.read.schema(VERSIONS).parquet(f"{path}/data")
    parts = sorted(r.part for r in versions.select("part").distinct().collect())
    if not parts:
        return spark.createDataFrame([], "file_key string, source string, n_loaded bigint")
    for part in parts:
        sel = versions.filter(F.col("part") == part)
        latest = latest_versions(sel.filter(F.col("landed_at").isNotNull()).select("file_key", "landed_at", "body"))
        checked = checked_files(latest)
        rows = file_rows(checked, run_time).select(F.col("source_file").alias("file_key"), "raw_data", "loaded_at")
        markers = checked.select("file_key", "accepted")
        out = (rows.withColumn("accepted", F.lit(True))
               .unionByName(markers.select("file_key", F.lit(None).cast("string").alias("raw_data"),
                                           F.lit(None).cast("timestamp_ntz").alias("loaded_at"), "accepted")))
        step(spark, f"{root}/chunks", f"part={part}", lambda out=out: out)
    chunks = spark.read.parquet(*[f"{root}/chunks/part={part}/data" for part in parts])
    accepted = (chunks.filter(F.col("raw_data").isNull() & F.col("accepted")).select("file_key").distinct()
                .withColumn("landed_at", F.lit(None).cast("timestamp_ntz")))
    new_rows = chunks.filter(F.col("raw_data").isNotNull()).select(
        "raw_data", "loaded_at", F.col("file_key").alias("source_file"))
    store = RawStore(spark, f"{root}/raw_reports", p.tables.raw_reports)
    if not raw_loaded(spark, root):
        store.replace(1, new_rows, accepted)
    raw = store.table()
    if not exists(spark, f"{root}/published/_DONE"):
        publish_transform(p, raw, f"{root}/published/tables")
        touch(spark, f"{root}/published/_DONE")
    sources = versions.groupBy("file_key").agg(
        F.max(F.struct(F.coalesce("landed_at", wall_clock(dt.datetime(1, 1, 1))), "source"))
        .getField("source").alias("source"))
    loaded = raw.groupBy(F.col("source_file").alias("file_key")).agg(F.count(F.lit(1)).alias("n_loaded"))
    return (sources.join(loaded, "file_key", "left")
            .select("file_key", "source", F.coalesce(F.col("n_loaded"), F.lit(0)).cast("bigint").alias("n_loaded")))
