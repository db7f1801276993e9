"""Jobs that maintain the fact and check the published tables: incremental
merges of several strategies, clustering, replay logs, diffs and tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import wall_clock
from ..operators import merge as M
from ..operators.fact import FACT_COLUMNS, fact_columns, fact_rows_without_dedup, high_water_mark, since
from ..operators.generic import running_totals
from ..operators.problems import classify_terms, primary_category, problem_terms
from ..operators.quality import (Check, ContractError, contract_problems, freshness, quality_report, table_diff,
                                 write_with_contract)
from ..operators.raw import file_parts
from ..operators.staging import STAGING_COLUMNS
from ..sources.fact_store import FactStore
from ..storage import materialize, name_table, run_folder, write_table
from .context import BATCH_CUTOFF, RUN_TIME, Project
from .star import publish_dimensions

SLICE_START = dt.date(2024, 10, 1)
SLICE_END = dt.date(2024, 11, 1)


def _old(p: Project, cutoff: dt.datetime = BATCH_CUTOFF) -> DataFrame:
    return p.tables.raw_reports.filter(F.col("loaded_at") < wall_clock(cutoff))


def _new(p: Project, cutoff: dt.datetime = BATCH_CUTOFF) -> DataFrame:
    return p.tables.raw_reports.filter(F.col("loaded_at") >= wall_clock(cutoff))


def incremental_fact(p: Project, target: DataFrame | None, raw: DataFrame | None = None,
                     full_refresh: bool = False) -> DataFrame:
    """The fact after one incremental run: a first run or a full refresh
    builds everything; otherwise staged rows at or after the target's
    high-water mark are de-duplicated and upserted. An empty target loads all."""
    if target is None or full_refresh:
        return p.fact(raw)
    mark = high_water_mark(target)
    raw = p.tables.raw_reports if raw is None else raw
    batch = p.fact(since(raw, mark))
    return M.upsert(target, batch, "event_key")


def upsert_since_high_water(p: Project, store: FactStore, load: int, raw: DataFrame | None = None) -> DataFrame:
    """Merge into a stored fact the staged rows loaded at or after its latest
    load time; only the months the batch touches are rewritten."""
    raw = p.tables.raw_reports if raw is None else raw
    mark = high_water_mark(store.table())
    return store.upsert(load, p.fact(since(raw, mark)))


def fct_incremental_upsert(spark: SparkSession, folder: str, cutoff: dt.datetime = BATCH_CUTOFF) -> DataFrame:
    """Bring a fact built from the loads before ``cutoff`` up to date by merging
    only rows loaded at or after its latest load time."""
    p = Project(spark, folder)
    store = FactStore.create(p.fact(_old(p, cutoff)), f"{run_folder(spark, 'fct_incremental_upsert')}/fct")
    return upsert_since_high_water(p, store, 1).select(*FACT_COLUMNS)


def fact_merge_columns(spark: SparkSession, folder: str, cutoff: dt.datetime = BATCH_CUTOFF) -> DataFrame:
    """Merge the new loads into the old fact updating only the problem lists
    and load time of matched reports; new reports are inserted whole."""
    p = Project(spark, folder)
    return M.merge_columns(p.fact(_old(p, cutoff)), p.fact(_new(p, cutoff)), "event_key",
                           update=["patient_problems", "product_problems", "loaded_at"])


def fact_delete_insert(spark: SparkSession, folder: str, cutoff: dt.datetime = BATCH_CUTOFF) -> DataFrame:
    """Replace old fact rows whose key occurs in the new loads by every new staged row."""
    p = Project(spark, folder)
    batch = fact_rows_without_dedup(p.staged(_new(p, cutoff)), p.calendar_start, p.as_of)
    return M.delete_insert(p.fact(_old(p, cutoff)), batch, "event_key")


def fact_microbatch(spark: SparkSession, folder: str, start: dt.date = SLICE_START, end: dt.date = SLICE_END,
                    cutoff: dt.datetime = BATCH_CUTOFF) -> DataFrame:
    """Rebuild the event-time slice [start, end) of a stale fact from all raw rows."""
    p = Project(spark, folder)
    key = lambda d: d.year * 10000 + d.month * 100 + d.day
    return M.microbatch(p.fact(_old(p, cutoff)), p.fact(), F.col("date_key"), key(start), key(end))


def schema_evolution_merge(spark: SparkSession, folder: str, mode: str = "append_new_columns",
                           cutoff: dt.datetime = BATCH_CUTOFF) -> DataFrame:
    """Upsert a batch that lacks product_problems and brings health_professional;
    the new column is added to the stored table (or the merge fails in 'fail' mode)."""
    p = Project(spark, folder)
    target = p.fact(_old(p, cutoff))
    rep = p.reports(_new(p, cutoff))
    batch = rep.select(*fact_columns(p.calendar_start, p.as_of), "health_professional").drop("product_problems")
    t, b = M.evolve_schema(target, batch, mode)
    update = [c for c in batch.columns if c != "event_key"]
    merged = M.merge_columns(t, b, "event_key", update=update)
    return write_table(merged, "fct_adverse_events", path=f"{run_folder(spark, 'schema_evolution_merge')}/fct")


def clustered_fact_write(spark: SparkSession, folder: str, files: int | None = None) -> DataFrame:
    """Write the fact range-partitioned and sorted by (date_key, event_key), so
    each file covers its own key range and range scans skip most files. Unless
    ``files`` sets their number, there are up to as many as shuffle partitions,
    small ones merged."""
    p = Project(spark, folder)
    fact = p.fact()
    clustered = fact.repartitionByRange(*([files] if files else []), "date_key", "event_key").sortWithinPartitions("date_key", "event_key")
    return write_table(clustered, "fct_adverse_events", path=f"{run_folder(spark, 'clustered_fact_write')}/fct")


def incremental_replay_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each load changed when replayed in time order through the
    high-water upsert (the mark is inclusive, so step i re-reads load i-1).

    Computed in closed form rather than by running one merge per load: with
    K(t) the keys loaded at t, step i merges K(t[i-1]) | K(t[i]), inserts the
    keys first seen at t[i], and the fact then holds every key seen so far.
    """
    p = Project(spark, folder)
    keyloads = (p.staged(keep=()).filter(F.col("mdr_report_key").isNotNull())
                .select("mdr_report_key", "loaded_at").distinct())
    times = p.tables.raw_reports.select("loaded_at", F.lit(1).alias("i")).distinct()
    steps = materialize(running_totals(times, "loaded_at", ["i"]).select("loaded_at", F.col("total_i").alias("i")), "load_steps")
    kl = keyloads.join(steps, "loaded_at")
    w = Window.partitionBy("mdr_report_key").orderBy("i")
    per = kl.select("i", (F.lag("i").over(w) == F.col("i") - 1).alias("_both"),
                    F.lag("i").over(w).isNull().alias("_first"))
    by_step = per.groupBy("i").agg(
        F.count(F.lit(1)).alias("n_at"),
        F.sum(F.when(F.col("_both"), 1).otherwise(0)).alias("n_both"),
        F.sum(F.when(F.col("_first"), 1).otherwise(0)).alias("n_inserted"))
    log = materialize(steps.join(by_step, "i", "left").na.fill(0, ["n_at", "n_both", "n_inserted"]), "load_counts")
    previous = log.select((F.col("i") + 1).alias("i"), F.col("n_at").alias("n_prev"))
    log = (running_totals(log, "loaded_at", ["n_inserted"]).withColumnRenamed("total_n_inserted", "n_fact_rows")
           .join(previous, "i", "left").na.fill(0, ["n_prev"]))
    n_batch = F.col("n_at") + F.col("n_prev") - F.col("n_both")
    return log.select("loaded_at", n_batch.cast("bigint").alias("n_batch_keys"),
                      F.col("n_inserted").cast("bigint"),
                      (n_batch - F.col("n_inserted")).cast("bigint").alias("n_updated"),
                      F.col("n_fact_rows").cast("bigint"))


def incremental_vs_full_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Multiset difference between a fact that keeps every staged row and the de-duplicated fact."""
    p = Project(spark, folder)
    actual = fact_rows_without_dedup(p.staged(), p.calendar_start, p.as_of)
    return table_diff(actual, p.fact())


def quality_failures_store(spark: SparkSession, folder: str, cutoff: dt.datetime = BATCH_CUTOFF,
                           cap: int = 100) -> DataFrame:
    """Store up to ``cap`` fact rows loaded since ``cutoff`` that fail the
    not-null date check, with the number of all failing rows."""
    p = Project(spark, folder)
    failing = p.fact().filter((F.col("loaded_at") >= wall_clock(cutoff)) & F.col("date_key").isNull())
    failing = write_table(failing.select("event_key", "loaded_at"), "_work/failing")
    n = failing.count()
    sample = failing.limit(cap).withColumn("n_failures", F.lit(n).cast("bigint"))
    return write_table(sample, "not_null_fct_adverse_events_date_key",
                       path=f"{run_folder(spark, 'quality_failures_store')}/not_null_fct_adverse_events_date_key")


def report_set_compare(spark: SparkSession, folder: str, cutoff: dt.datetime = BATCH_CUTOFF) -> DataFrame:
    """Keys in both the old and the new loads, only the old, only the new,
    from one aggregation per key."""
    stg = Project(spark, folder).stg().filter(F.col("mdr_report_key").isNotNull())
    per_key = stg.groupBy("mdr_report_key").agg(
        F.bool_or(F.col("loaded_at") < wall_clock(cutoff)).alias("o"),
        F.bool_or(F.col("loaded_at") >= wall_clock(cutoff)).alias("n"))
    side = (F.when(F.col("o") & F.col("n"), "both").when(F.col("o"), "old_only").otherwise("new_only"))
    counts = per_key.groupBy(side.alias("set_name")).agg(F.count(F.lit(1)).alias("n_keys"))
    names = spark.createDataFrame([("both",), ("old_only",), ("new_only",)], "set_name string")
    return names.join(counts, "set_name", "left").select(
        "set_name", F.coalesce(F.col("n_keys"), F.lit(0)).cast("bigint").alias("n_keys"))


RAW_CONTRACT = {"raw_data": "variant", "loaded_at": "timestamp_ntz", "source_file": "string"}


def schema_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the raw table's columns and its declared contract;
    a write guarded by the contract is refused while any exist."""
    raw = Project(spark, folder).tables.raw_reports
    rows = contract_problems(raw.schema, RAW_CONTRACT)
    try:
        write_with_contract(raw, RAW_CONTRACT, f"{run_folder(spark, 'schema_contract_check')}/raw_reports")
    except ContractError:
        pass
    return spark.createDataFrame(rows, "column_name string, problem string, expected_type string, actual_type string")


def raw_freshness(spark: SparkSession, folder: str, as_of: dt.datetime = RUN_TIME,
                  warn_hours: int = 168, error_hours: int = 336) -> DataFrame:
    """How long ago each product code's reports were last loaded."""
    raw = Project(spark, folder).tables.raw_reports
    coded = raw.select(file_parts(F.col("source_file"))["product_code"].alias("product_code"), "loaded_at")
    return freshness(coded, "product_code", "loaded_at", as_of, warn_hours, error_hours)


def quality_checks() -> list[Check]:
    """The 38 assertions on the dimensions and the fact."""
    not_null = {
        "dim_dates": ["date_key", "full_date", "year", "month", "day", "quarter", "day_of_week",
                      "week_of_year", "day_name", "month_name", "quarter_name"],
        "dim_devices": ["device_key", "manufacturer_name", "brand_name", "product_code", "device_name",
                        "generic_name", "device_class"],
        "dim_event_types": ["event_type_key", "event_type", "severity_rank"],
        "dim_manufacturers": ["manufacturer_key", "manufacturer_name"],
        "fct_adverse_events": ["event_key", "date_key", "loaded_at"],
    }
    checks = [Check("not_null", t, c) for t, cs in not_null.items() for c in cs]
    checks += [Check("unique", t, c) for t, c in [
        ("dim_dates", "date_key"), ("dim_devices", "device_key"), ("dim_event_types", "event_type_key"),
        ("dim_manufacturers", "manufacturer_key"), ("dim_manufacturers", "manufacturer_name"),
        ("fct_adverse_events", "event_key")]]
    checks += [Check("accepted_values", "dim_dates", "quarter_name", ("Q1", "Q2", "Q3", "Q4")),
               Check("accepted_values", "dim_event_types", "severity_rank", (1, 2, 3, 4))]
    checks += [Check("relationships", "fct_adverse_events", c, parent=t) for c, t in [
        ("date_key", "dim_dates"), ("device_key", "dim_devices"), ("manufacturer_key", "dim_manufacturers"),
        ("event_type_key", "dim_event_types")]]
    return checks


def publish_star(p: Project, root: str) -> dict[str, DataFrame]:
    """Write the four dimensions and the fact under ``root``."""
    rows = p.stored()
    tables = publish_dimensions(p, rows, root)
    tables["fct_adverse_events"] = write_table(p.fact(stored=rows), "fct_adverse_events", path=f"{root}/fct_adverse_events")
    return tables


def run_quality_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dimensions and the fact, then run the 38 assertions on them.
    Failures are reported, not raised: publishing is never blocked."""
    p = Project(spark, folder)
    tables = publish_star(p, run_folder(spark, "run_quality_tests"))
    return quality_report(tables, quality_checks())


MART_KINDS = ("exploded", "category", "root_cause")


def publish_transform(p: Project, raw: DataFrame, root: str, existing_fact: str | None = None,
                      full_refresh: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """Publish staging, the four dimensions, the fact and the twelve problem
    marts of ``raw`` under ``root`` and name them in the catalog; returns the
    tables and their row counts.

    Staging and the dimensions are rebuilt in full; the fact is upserted into
    ``existing_fact`` (a stored fact) unless it is absent or a full refresh is
    asked for; the marts are rebuilt from the fact."""
    spark = p.spark
    rows = p.stored(raw)
    stg = write_table(rows.select(*STAGING_COLUMNS), "stg_adverse_events", path=f"{root}/stg_adverse_events")
    tables = publish_dimensions(p, stg, root)
    target = spark.read.parquet(existing_fact) if existing_fact else None
    if target is None or full_refresh:
        fact = p.fact(raw, rows)
    else:
        fact = M.upsert(target, p.fact(raw, since(rows, high_water_mark(target))), "event_key")
    tables["fct_adverse_events"] = write_table(fact, "fct_adverse_events", path=f"{root}/fct_adverse_events")
    tables["stg_adverse_events"] = stg
    terms = problem_terms(tables["fct_adverse_events"])
    cats = classify_terms(terms, p.rule_sets, with_code=True)
    marts = {
        "exploded": write_table(terms, "problems_exploded", path=f"{root}/problems_exploded",
                                partition_by=["cohort", "kind"]),
        "category": write_table(cats.drop("_code"), "problems_category", path=f"{root}/problems_category",
                                partition_by=["cohort", "kind"]),
        "root_cause": write_table(primary_category(cats, p.rule_sets), "problems_root_cause",
                                  path=f"{root}/problems_root_cause", partition_by=["cohort", "kind"]),
    }
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    names = []
    for kind_of_mart, df in marts.items():
        c = df.groupBy("cohort", "kind").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.concat_ws("_", "cohort", "kind", F.lit("problems"), F.lit(kind_of_mart)).alias("table_name"), "n_rows")
        counts = counts.unionByName(c)
        for cohort in ("death", "injury"):
            for kind in ("patient", "product"):
                names.append(f"{cohort}_{kind}_problems_{kind_of_mart}")
                name_table(df, names[-1], f"{root}/problems_{kind_of_mart}", f"cohort = '{cohort}' AND kind = '{kind}'")
    for name, df in tables.items():
        name_table(df, name, f"{root}/{name}")
    all_names = spark.createDataFrame([(n,) for n in list(tables) + names], "table_name string")
    counts = all_names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
    return tables, counts


def transform_star(spark: SparkSession, folder: str, existing_fact: str | None = None,
                   full_refresh: bool = False) -> DataFrame:
    """Run the whole transform and publish its 18 tables, returning their row counts."""
    p = Project(spark, folder)
    _, counts = publish_transform(p, p.tables.raw_reports, run_folder(spark, "transform_star"),
                                  existing_fact, full_refresh)
    return counts
