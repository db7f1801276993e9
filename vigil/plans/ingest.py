"""Jobs of the extract and load side: windows, API pages, landed files, the
raw table and its audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import months_crossed, parse_yyyymmdd, wall_clock
from ..operators.analytics import rows_and_distinct
from ..operators.fact import latest_per_key
from ..operators.raw import RAW_COLUMNS, file_parts, keyed_objects, replace_files, with_reason
from ..operators.rules import brand_rule_id, load_name_rules, standardize_brand, standardize_manufacturer
from ..sources.api import file_key, parse_page, unwrap_pages, weekly_windows
from ..sources.files import land_json
from ..sources.landing import checked_files, element_texts, file_rows, latest_versions
from ..sources.raw_store import RawStore
from ..sources.reports import any_device_code, first_device, parse_report, with_report
from ..storage import run_folder, write_table
from .context import RUN_TIME, Project

EXTRACT_START = dt.date(2025, 9, 28)
EXTRACT_END = dt.date(2025, 11, 9)
SEARCH_CODE = "ZAA"
SEARCH_FIRST = dt.date(2024, 3, 3)
SEARCH_LAST = dt.date(2024, 3, 30)
REPLACE_FIRST = dt.date(2025, 8, 3)
REPLACE_LAST = dt.date(2025, 8, 24)


def extract_windows(spark: SparkSession, folder: str, start: dt.date = EXTRACT_START,
                    end: dt.date = EXTRACT_END) -> DataFrame:
    """Weekly search windows and landing keys of every product code in [start, end)."""
    return weekly_windows(Project(spark, folder).tables.product_codes, start, end)


def report_search(spark: SparkSession, folder: str, code: str = SEARCH_CODE,
                  first: dt.date = SEARCH_FIRST, last: dt.date = SEARCH_LAST) -> DataFrame:
    """Raw reports with a device of ``code`` received between ``first`` and ``last``."""
    raw = with_report(Project(spark, folder).tables.raw_reports)
    received = parse_yyyymmdd(F.col("r").getField("date_received"))
    return (raw.filter(F.col("is_object") & any_device_code(F.col("r"), code)
                       & received.between(F.lit(first), F.lit(last)))
            .select(F.col("r").getField("mdr_report_key").alias("mdr_report_key"),
                    received.alias("date_received"), "source_file", "loaded_at"))


def page_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    """One row per report of every successful API page, with the page's paging figures."""
    return unwrap_pages(Project(spark, folder).tables.api_pages)


def source_file_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Folder, product code and window dates of every landing key in the raw table, with its rows."""
    raw = Project(spark, folder).tables.raw_reports
    n = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    p = file_parts(F.col("source_file"))
    return n.select("source_file", p["folder"].alias("folder"), p["file_name"].alias("file_name"),
                    p["product_code"].alias("product_code"), p["window_start"].alias("window_start"),
                    p["window_last"].alias("window_last"),
                    (F.datediff(p["window_last"], p["window_start"]) + 1).cast("int").alias("days"),
                    "n_rows")


def late_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and load: reports received outside the file's window, and how
    many days after the window the load happened."""
    raw = with_report(Project(spark, folder).tables.raw_reports).filter(F.col("is_object"))
    p = file_parts(F.col("source_file"))
    d = parse_yyyymmdd(F.col("r").getField("date_received"))
    rows = raw.select("source_file", "loaded_at", d.alias("d"), p["window_start"].alias("ws"),
                      p["window_last"].alias("wl"))
    agg = rows.groupBy("source_file", "loaded_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("d") < F.col("ws"), 1).otherwise(0)).cast("bigint").alias("n_before"),
        F.sum(F.when(F.col("d") > F.col("wl"), 1).otherwise(0)).cast("bigint").alias("n_after"),
        F.sum(F.when(F.col("d").isNull(), 1).otherwise(0)).cast("bigint").alias("n_no_date"),
        F.first("wl").alias("wl"))
    return agg.select("source_file", "loaded_at", "n_rows", "n_before", "n_after", "n_no_date",
                      F.datediff(F.to_date(F.col("loaded_at")), F.col("wl")).cast("int").alias("load_delay_days"))


def duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report keys found in two or more raw rows and how their copies differ.

    Rows are first reduced to distinct (key, file, load, text digest) combinations,
    so a key with very many identical copies is combined before the shuffle."""
    objs = keyed_objects(Project(spark, folder).tables.raw_reports).filter(F.col("mdr_report_key").isNotNull())
    combos = objs.groupBy("mdr_report_key", "source_file", "loaded_at", F.md5("raw_data").alias("digest")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = combos.groupBy("mdr_report_key").agg(
        F.sum("_n").alias("n_rows"),
        F.countDistinct("source_file").alias("n_files"),
        F.countDistinct("source_file", "loaded_at").alias("n_loads"),
        F.countDistinct("digest").alias("n_contents"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    return per_key.filter(F.col("n_rows") >= 2)


def latest_report_version(spark: SparkSession, folder: str) -> DataFrame:
    """The latest raw row per report key: the de-duplicated input of the fact."""
    objs = keyed_objects(Project(spark, folder).tables.raw_reports).filter(F.col("mdr_report_key").isNotNull())
    latest = latest_per_key(objs, "mdr_report_key", ["loaded_at", "raw_data"], count_as="n_rows")
    return latest.select("mdr_report_key", "raw_data", "loaded_at", "source_file", "n_rows")


def raw_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Count failing raw rows per file and reason; the failing rows are written
    to a quarantine table and valid rows are passed on."""
    rows = with_reason(Project(spark, folder).tables.raw_reports)
    root = run_folder(spark, "raw_quarantine")
    failed = write_table(rows.filter(F.col("reason").isNotNull()), "raw_quarantine", path=f"{root}/quarantine")
    write_table(rows.filter(F.col("reason").isNull()).select(*RAW_COLUMNS), "raw_valid", path=f"{root}/valid")
    return failed.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: reports in its latest version against rows already in the raw table."""
    t = Project(spark, folder).tables
    latest = latest_versions(t.landing_files)
    keys = latest.select(F.col("file_key").alias("source_file"))
    raw = with_report(t.raw_reports.join(keys, "source_file", "left_semi"))
    raw = raw.select("source_file", F.when(F.col("is_object"), F.col("r").getField("mdr_report_key"))
                     .alias("mdr_report_key"))
    in_raw = rows_and_distinct(raw, ["source_file"], "mdr_report_key", rows_as="n_raw_rows",
                               distinct_as="n_raw_reports")
    texts = element_texts(F.col("body"))
    files = latest.select("file_key", "landed_at", "n_versions",
                          F.when(texts.isNotNull(), F.size(texts)).cast("bigint").alias("n_in_file"),
                          texts.isNotNull().alias("_valid"))
    file_keys = (latest.select("file_key", F.explode(element_texts(F.col("body"))).alias("e"))
                 .select("file_key", parse_report(F.col("e")).getField("mdr_report_key").alias("k"))
                 .filter(F.col("k").isNotNull()).distinct())
    raw_keys = (raw.filter(F.col("mdr_report_key").isNotNull())
                .select(F.col("source_file").alias("file_key"), F.col("mdr_report_key").alias("k")).distinct())
    new = (file_keys.join(raw_keys, ["file_key", "k"], "left_anti")
           .groupBy("file_key").agg(F.count(F.lit(1)).alias("_new")))
    out = (files.join(in_raw.withColumnRenamed("source_file", "file_key"), "file_key", "left")
           .join(new, "file_key", "left"))
    return out.select(
        "file_key", "landed_at", F.col("n_versions").cast("int"), "n_in_file",
        F.coalesce(F.col("n_raw_rows"), F.lit(0)).cast("bigint").alias("n_raw_rows"),
        F.coalesce(F.col("n_raw_reports"), F.lit(0)).cast("bigint").alias("n_raw_reports"),
        F.when(F.col("_valid"), F.coalesce(F.col("_new"), F.lit(0))).cast("bigint").alias("n_new"))


# ---- extraction from API pages ----------------------------------------------

def window_status(pages: DataFrame, product_codes: DataFrame) -> DataFrame:
    """Per searched window: expected and received reports, pages kept and status.

    Only status-200 pages count, one per offset (its latest fetch). The
    reports of the kept pages, in page and position order, are carried as
    ``reports`` for landing."""
    windows = pages.select("product_code", "window_start", "window_end").distinct()
    ok = pages.filter(F.col("http_status") == 200)
    kept = latest_per_key(ok.select("product_code", "window_start", "page_skip", "fetched_at", "body"),
                          ["product_code", "window_start", "page_skip"], ["fetched_at"])
    page = parse_page(F.col("body"))
    kept = kept.select("product_code", "window_start", "page_skip",
                       page.getField("meta").getField("results").getField("total").alias("total"),
                       F.filter(page.getField("results"), lambda e: F.json_object_keys(e).isNotNull()).alias("objs"))
    per_window = kept.groupBy("product_code", "window_start").agg(
        F.count(F.lit(1)).cast("int").alias("n_pages"),
        F.sum(F.size("objs")).cast("bigint").alias("n_received"),
        F.max(F.when(F.col("page_skip") == 0, F.col("total"))).alias("total0"),
        F.array_sort(F.collect_list(F.struct("page_skip", "objs"))).alias("_pages"))
    replies = pages.groupBy("product_code", "window_start").agg(
        F.bool_or(F.col("http_status") == 200).alias("_any200"),
        F.bool_or(F.col("http_status") == 404).alias("_any404"))
    folder = product_codes.select("product_code", "folder")
    w = (windows.join(replies, ["product_code", "window_start"])
         .join(per_window, ["product_code", "window_start"], "left")
         .join(folder, "product_code", "left"))
    status = (F.when(~F.col("_any200") & F.col("_any404"), F.lit("empty"))
              .when(~F.col("_any200"), F.lit("failed"))
              .when(F.col("n_received") >= F.col("total0"), F.lit("complete"))
              .otherwise(F.lit("short")))
    expected = (F.when(~F.col("_any200") & F.col("_any404"), F.lit(0).cast("bigint"))
                .when(~F.col("_any200"), F.lit(None).cast("bigint"))
                .otherwise(F.col("total0")))
    reports = F.flatten(F.transform(F.col("_pages"), lambda p: p.getField("objs")))
    return (w.select(
        file_key(F.col("folder"), F.col("product_code"), F.col("window_start"),
                 F.date_sub(F.col("window_end"), 1)).alias("file_key"),
        "product_code", "window_start", expected.alias("n_expected"),
        F.coalesce(F.col("n_pages"), F.lit(0)).cast("int").alias("n_pages"),
        F.coalesce(F.col("n_received"), F.lit(0)).cast("bigint").alias("n_received"),
        F.when(F.col("_any200"), reports).alias("reports"),
        status.alias("status")))


def landed_files(status: DataFrame, landed_at) -> DataFrame:
    """One landing-file version per complete or short window: the JSON array of
    its received reports."""
    return (status.filter(F.col("status").isin("complete", "short"))
            .select("file_key", wall_clock(landed_at).alias("landed_at"),
                    F.concat(F.lit("["), F.array_join(F.col("reports"), ","), F.lit("]")).alias("body")))


STATUS_COLUMNS = ["file_key", "product_code", "window_start", "n_expected", "n_pages", "n_received", "status"]


def extract_weekly_reports(spark: SparkSession, folder: str, landed_at: dt.datetime = RUN_TIME) -> DataFrame:
    """Turn API pages into one landed file per complete or short window and
    report every window's status; failed and short windows are flagged."""
    t = Project(spark, folder).tables
    root = run_folder(spark, "extract_weekly_reports")
    status = write_table(window_status(t.api_pages, t.product_codes), "window_status", path=f"{root}/windows")
    land_json(landed_files(status, landed_at), f"{root}/landing_files")
    return write_table(status.select(*STATUS_COLUMNS), "extract_status", path=f"{root}/status")


# ---- loading landed files into the raw table --------------------------------

def load_files(raw: DataFrame, landing: DataFrame, run_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The raw table after loading the latest version of every landed file, and
    a per-file record (accepted or rejected with a reason, reports loaded)."""
    files = checked_files(latest_versions(landing))
    accepted = files.filter(F.col("accepted"))
    new_rows = file_rows(accepted, run_time)
    n_in_file = F.when(element_texts(F.col("body")).isNotNull(), F.size(element_texts(F.col("body")))).cast("bigint")
    record = files.select("file_key", "landed_at", "accepted", "reason", n_in_file.alias("n_in_file"),
                          F.when(F.col("accepted"), n_in_file).otherwise(F.lit(0)).cast("bigint").alias("n_loaded"))
    return replace_files(raw, new_rows, accepted), record


def load_into_store(store: RawStore, landing: DataFrame, run_time: dt.datetime, load: int,
                    record_path: str) -> DataFrame:
    """Load the latest version of every landed file into ``store`` as one
    load: accepted files replace their rows, rejected files (with a reason)
    change nothing. Writes a per-file record and returns the new raw table."""
    files = checked_files(latest_versions(landing))
    n_in_file = F.when(element_texts(F.col("body")).isNotNull(), F.size(element_texts(F.col("body")))).cast("bigint")
    record = files.select("file_key", "landed_at", "accepted", "reason", n_in_file.alias("n_in_file"),
                          F.when(F.col("accepted"), n_in_file).otherwise(F.lit(0)).cast("bigint").alias("n_loaded"))
    record.write.mode("overwrite").parquet(record_path)
    accepted = files.filter(F.col("accepted"))
    return store.replace(load, file_rows(accepted, run_time), accepted)


def load_landing_files(spark: SparkSession, folder: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Load landed files idempotently: each accepted file replaces its earlier
    raw rows as one unit; rejected files are quarantined and change nothing.
    Only the rows of the loaded files are written (see ``RawStore``)."""
    t = Project(spark, folder).tables
    root = run_folder(spark, "load_landing_files")
    store = RawStore(spark, f"{root}/raw_reports", t.raw_reports)
    new_raw = load_into_store(store, t.landing_files, run_time, 1, f"{root}/record")
    spark.read.parquet(f"{root}/record").filter(~F.col("accepted")).write.parquet(f"{root}/rejected")
    return new_raw


def raw_append(spark: SparkSession, folder: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Append every report of the latest landed files without removing rows:
    only the new rows are written, next to the untouched raw table."""
    t = Project(spark, folder).tables
    new_rows = file_rows(checked_files(latest_versions(t.landing_files)), run_time)
    added = write_table(new_rows, "raw_reports_appended", path=f"{run_folder(spark, 'raw_append')}/appended")
    return t.raw_reports.select(*RAW_COLUMNS).unionByName(added.select(*RAW_COLUMNS))


def raw_replace_window_range(spark: SparkSession, folder: str, first: dt.date = REPLACE_FIRST,
                             last: dt.date = REPLACE_LAST, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Replace all raw rows of files whose window starts in [first, last] by the
    landed versions of those files."""
    t = Project(spark, folder).tables

    def in_range(key):
        return F.coalesce(file_parts(key)["window_start"].between(F.lit(first), F.lit(last)), F.lit(False))

    files = checked_files(latest_versions(t.landing_files)).filter(in_range(F.col("file_key")) & F.col("accepted"))
    cleared = (t.raw_reports.filter(in_range(F.col("source_file")))
               .select(F.col("source_file").alias("file_key")).distinct()
               .withColumn("landed_at", F.lit(None).cast("timestamp_ntz")))
    replaced = files.select("file_key", "landed_at").unionByName(
        cleared.join(files.select("file_key"), "file_key", "left_anti"))
    store = RawStore(spark, f"{run_folder(spark, 'raw_replace_window_range')}/raw_reports", t.raw_reports)
    return store.replace(1, file_rows(files, run_time), replaced)


# ---- raw-level audits ---------------------------------------------------------

def _alias_rows(p: Project) -> DataFrame:
    objs = with_report(p.tables.raw_reports).filter(F.col("is_object"))
    dev = first_device(F.col("r"))
    return objs.select(F.col("r").getField("mdr_report_key").alias("mdr_report_key"),
                       dev.getField("manufacturer_d_name").alias("maker_raw"),
                       dev.getField("brand_name").alias("brand_raw"))


def manufacturer_alias_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw manufacturer spellings behind each standardized name, with counts."""
    p = Project(spark, folder)
    rules = load_name_rules(p.tables.name_rules, "manufacturer")
    rows = _alias_rows(p).select(
        F.coalesce(standardize_manufacturer(F.col("maker_raw"), rules), F.lit("Unknown")).alias("manufacturer_name"),
        F.col("maker_raw").alias("raw_value"), "mdr_report_key")
    return rows_and_distinct(rows, ["manufacturer_name", "raw_value"], "mdr_report_key",
                             distinct_as="n_reports")


def brand_alias_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw brand strings behind each standardized brand, the deciding rule and counts."""
    p = Project(spark, folder)
    rules = load_name_rules(p.tables.name_rules, "brand")
    rows = _alias_rows(p).select(
        standardize_brand(F.col("brand_raw"), rules).alias("brand_name"),
        F.col("brand_raw").alias("raw_value"),
        brand_rule_id(F.col("brand_raw"), rules).alias("rule_id"), "mdr_report_key")
    out = rows_and_distinct(rows, ["brand_name", "raw_value", "rule_id"], "mdr_report_key", distinct_as="n_reports")
    return out.select("brand_name", "raw_value", "rule_id", "n_rows", "n_reports")


def reporting_lag_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged report: delay from receipt to load and calendar helpers."""
    stg = Project(spark, folder).stg()
    d = F.col("date_received")
    load = F.to_date(F.col("loaded_at"))
    return (stg.filter(F.col("mdr_report_key").isNotNull() & d.isNotNull())
            .select("mdr_report_key", d.alias("date_received"), load.alias("load_date"),
                    F.datediff(load, d).cast("int").alias("lag_days"),
                    F.trunc(d, "month").alias("received_month"), F.last_day(d).alias("received_month_end"),
                    months_crossed(d, load).alias("lag_months")))


def raw_type_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Typed columns from raw report fields, NULL where a value does not convert."""
    objs = with_report(Project(spark, folder).tables.raw_reports).filter(F.col("is_object"))
    r = F.col("r")
    key = r.getField("mdr_report_key")
    hp = r.getField("health_professional")
    flag = F.when(hp == "Y", F.lit(True)).when(hp == "N", F.lit(False))
    return objs.select(
        key.alias("key_text"),
        F.when(key.rlike("^[0-9]+$"), key.try_cast("bigint")).alias("key_number"),
        r.getField("date_received").alias("date_text"),
        parse_yyyymmdd(r.getField("date_received")).alias("date_value"),
        flag.alias("hp_flag"), flag.cast("string").alias("hp_text"),
        F.when(r.getField("product_problems").isNotNull(), F.size(r.getField("product_problems")))
        .cast("int").alias("n_product_problems"))
