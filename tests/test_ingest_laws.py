"""Laws of the load and extract jobs on the project tables and on made-up pages."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from vigil.operators.fact import FACT_COLUMNS
from vigil.plans import estimates, extensions, ingest, maintenance, runs, star
from vigil.plans.context import Project
from vigil.plans.ingest import load_files, window_status

RUN = dt.datetime(2025, 12, 31)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_reloading_the_same_files_changes_nothing(spark, sf001):
    p = Project(spark, sf001)
    once, record = load_files(p.tables.raw_reports, p.tables.landing_files, RUN)
    twice, _ = load_files(once, p.tables.landing_files, RUN)
    assert bag(once) == bag(twice)
    rejected = {r.file_key: r.reason for r in record.filter(~F.col("accepted")).collect()}
    assert list(rejected.values()) == ["not_json_array"]
    empty = [r.file_key for r in record.filter(F.col("n_in_file") == 0).collect()]
    assert empty and once.filter(F.col("source_file").isin(empty)).count() == 0


def test_incremental_upsert_equals_full_build_and_is_idempotent(spark, sf001):
    full = bag(star.fct_full_build(spark, sf001))
    assert bag(maintenance.fct_incremental_upsert(spark, sf001)) == full
    p = Project(spark, sf001)
    again = maintenance.incremental_fact(p, maintenance.incremental_fact(p, p.fact()))
    assert bag(again) == full


def test_history_open_rows_equal_fact(spark, sf001):
    hist = __import__("vigil.plans.history", fromlist=["x"]).report_history_timestamp(spark, sf001)
    cols = [c for c in FACT_COLUMNS if c != "loaded_at"]
    assert bag(hist.filter(F.col("valid_to").isNull()).select(*cols)) == bag(Project(spark, sf001).fact().select(*cols))


def test_replay_log_ends_at_the_fact(spark, sf001):
    log = maintenance.incremental_replay_log(spark, sf001).orderBy("loaded_at").collect()
    assert log[-1].n_fact_rows == Project(spark, sf001).fact().count()
    assert all(r.n_inserted + r.n_updated == r.n_batch_keys for r in log)


def test_quality_tests_pass_on_published_tables(spark, sf001):
    rows = maintenance.run_quality_tests(spark, sf001).collect()
    assert len(rows) == 38
    failing = {r.test_name for r in rows if r.status == "fail"}
    assert failing <= {"not_null_fct_adverse_events_date_key"}


def test_transform_counts_match_the_jobs(spark, sf001):
    counts = {r.table_name: r.n_rows for r in maintenance.transform_star(spark, sf001).collect()}
    assert len(counts) == 18
    assert counts["fct_adverse_events"] == star.fct_full_build(spark, sf001).count()
    terms = star.problem_terms(spark, sf001).groupBy("cohort", "kind").count().collect()
    for r in terms:
        assert counts[f"{r.cohort}_{r.kind}_problems_exploded"] == r["count"]


def test_estimates_within_bounds(spark, sf001):
    stg = Project(spark, sf001).stg().filter(F.col("mdr_report_key").isNotNull())
    exact = {r[0]: r[1] for r in stg.groupBy(F.coalesce("manufacturer_name", F.lit("Unknown")))
             .agg(F.countDistinct("mdr_report_key")).collect()}
    approx = {r.manufacturer_name: r.n_reports for r in
              estimates.approx_distinct_reports_by_manufacturer(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)
    lags = ingest.reporting_lag_columns(spark, sf001)
    codes = Project(spark, sf001).stg().select("mdr_report_key", "date_received", "product_code")
    values = {}
    for r in lags.join(codes, ["mdr_report_key", "date_received"]).select("product_code", "lag_days").collect():
        values.setdefault(r.product_code, []).append(r.lag_days)
    for r in estimates.reporting_lag_quantiles(spark, sf001).collect():
        xs = values[r.product_code]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in xs) / len(xs) >= q - 0.01
            assert sum(x < v for x in xs) / len(xs) <= q + 0.01


def test_page_unwrap_and_window_status_on_made_up_pages(spark):
    # Made-up API responses: a 500 then a retry, a page fetched twice, a short window and a 404 window.
    def body(skip, total, keys):
        return json.dumps({"meta": {"results": {"skip": skip, "limit": 2, "total": total}},
                           "results": [{"mdr_report_key": k} for k in keys]})
    d0, d1 = dt.date(2025, 1, 5), dt.date(2025, 1, 12)
    rows = [
        ("AAA", d0, d1, 0, 500, dt.datetime(2025, 1, 12, 0, 1), '{"error": {"code": "SERVER_ERROR"}}'),
        ("AAA", d0, d1, 0, 200, dt.datetime(2025, 1, 12, 0, 2), body(0, 3, ["1", "2"])),
        ("AAA", d0, d1, 2, 200, dt.datetime(2025, 1, 12, 0, 3), body(2, 3, ["3"])),
        ("AAA", d0, d1, 2, 200, dt.datetime(2025, 1, 12, 0, 4), body(2, 3, ["3"])),
        ("BBB", d0, d1, 0, 200, dt.datetime(2025, 1, 12, 0, 5), body(0, 5, ["7", "8"])),
        ("CCC", d0, d1, 0, 404, dt.datetime(2025, 1, 12, 0, 6), '{"error": {"code": "NOT_FOUND"}}'),
        ("DDD", d0, d1, 0, 500, dt.datetime(2025, 1, 12, 0, 7), '{"error": {"code": "SERVER_ERROR"}}'),
    ]
    pages = spark.createDataFrame(rows, "product_code string, window_start date, window_end date, page_skip bigint, "
                                        "http_status int, fetched_at timestamp_ntz, body string")
    codes = spark.createDataFrame([(c, f"dir{c}", "2", "x") for c in "AAA BBB CCC DDD".split()],
                                  "product_code string, folder string, device_class string, device_name string")
    st = {r.product_code: (r.file_key, r.n_expected, r.n_pages, r.n_received, r.status)
          for r in window_status(pages, codes).collect()}
    assert st == {"AAA": ("dirAAA/AAA_20250105_20250111.json", 3, 2, 3, "complete"),
                  "BBB": ("dirBBB/BBB_20250105_20250111.json", 5, 1, 2, "short"),
                  "CCC": ("dirCCC/CCC_20250105_20250111.json", 0, 0, 0, "empty"),
                  "DDD": ("dirDDD/DDD_20250105_20250111.json", None, 0, 0, "failed")}
    landed = ingest.landed_files(window_status(pages, codes), RUN).collect()
    bodies = {r.file_key: [x["mdr_report_key"] for x in json.loads(r.body)] for r in landed}
    assert bodies == {"dirAAA/AAA_20250105_20250111.json": ["1", "2", "3"], "dirBBB/BBB_20250105_20250111.json": ["7", "8"]}
    from vigil.sources.api import unwrap_pages
    unwrapped = unwrap_pages(pages).collect()
    assert len(unwrapped) == 6 and {r.total for r in unwrapped} == {3, 5}


def test_weekly_run_loads_every_landed_window(spark, sf001):
    out = {r.file_key: r for r in runs.weekly_run(spark, sf001).collect()}
    status = {r.file_key: r for r in ingest.extract_weekly_reports(spark, sf001).collect()}
    assert out.keys() == status.keys()
    for k, r in out.items():
        assert r.status == status[k].status
        if r.status in ("complete", "short"):
            assert r.n_loaded == status[k].n_received
        else:
            assert r.n_loaded == 0


def test_backfill_is_order_independent_and_resumable(spark, sf001):
    a = bag(runs.backfill_run(spark, sf001, chunk=5))
    b = bag(runs.backfill_run(spark, sf001, chunk=64))
    assert a == b
    assert bag(runs.backfill_run(spark, sf001, chunk=5)) == a


def test_extensions(spark, sf001):
    rows = extensions.sql_function_apply(spark, sf001).filter(F.col("date_received").isNotNull()).limit(50).collect()
    for r in rows:
        assert r.week_key == (r.date_received - dt.timedelta(days=(r.date_received.isoweekday() % 7))).strftime("%Y%m%d")
    model = extensions.dataframe_model(spark, sf001)
    assert spark.catalog.tableExists("monthly_code_counts") and model.count() > 0


def test_raw_store_loads_equal_whole_table_replacement(spark, sf001):
    p = Project(spark, sf001)
    want, _ = load_files(p.tables.raw_reports, p.tables.landing_files, RUN)
    got = ingest.load_landing_files(spark, sf001)
    assert got.columns == ["raw_data", "loaded_at", "source_file"]
    assert bag(got) == bag(want)
    replaced = ingest.raw_replace_window_range(spark, sf001)
    assert replaced.columns == ["raw_data", "loaded_at", "source_file"]
    in_range = F.col("source_file").rlike(r"_202508(0[3-9]|1[0-9]|2[0-4])_")
    assert bag(replaced.filter(~in_range)) == bag(p.tables.raw_reports.filter(~in_range))


def test_fact_store_upserts_equal_full_build_and_rewrite_only_touched_months(spark, sf001, tmp_path):
    from vigil.sources.fact_store import FactStore
    p = Project(spark, sf001)
    raw = p.tables.raw_reports
    times = sorted(r.loaded_at for r in raw.select("loaded_at").distinct().collect())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3]]
    store = FactStore.create(p.fact(raw.filter(F.col("loaded_at") < cuts[0])), str(tmp_path / "fct"))
    for i, cut in enumerate(cuts + [None], start=1):
        part = raw.filter(F.col("loaded_at") >= cuts[i - 2]) if i > 1 else raw.filter(F.col("loaded_at") >= cuts[0])
        part = part if cut is None else part.filter(F.col("loaded_at") < cut)
        mark = store.table().agg(F.max("loaded_at")).first()[0]
        store.upsert(i, p.fact(part.filter(F.col("loaded_at") >= mark)))
    assert bag(store.table()) == bag(p.fact())
    months = store.registry().count()
    all_months = p.fact().select((F.coalesce((F.col("date_key") / 100).cast("int"), F.lit(-1)))).distinct().count()
    assert 0 < months <= all_months


def test_backfill_resumes_by_run_id_after_a_stop(spark, sf001, monkeypatch):
    import uuid

    import pytest

    from vigil.storage import list_names, stable_dir
    run_id = f"test-{uuid.uuid4().hex}"
    full = bag(runs.backfill_run(spark, sf001, chunk=64))
    root = f"{stable_dir(spark)}/runs/backfill_run/{run_id}"
    real_step, calls = runs.step, []

    def stopping_step(spark_, root_, name, build):
        if root_.endswith("/chunks"):
            calls.append(name)
            if len(calls) == 2:
                raise RuntimeError("stopped")
        return real_step(spark_, root_, name, build)

    monkeypatch.setattr(runs, "step", stopping_step)
    with pytest.raises(RuntimeError):
        runs.backfill_run(spark, sf001, chunk=5, run_id=run_id)
    monkeypatch.setattr(runs, "step", real_step)
    assert len(list_names(spark, f"{root}/chunks")) == 1
    resumed = bag(runs.backfill_run(spark, sf001, chunk=5, run_id=run_id))
    assert resumed == full
    n_chunks = len(list_names(spark, f"{root}/chunks"))
    assert bag(runs.backfill_run(spark, sf001, chunk=5, run_id=run_id)) == full
    assert len(list_names(spark, f"{root}/chunks")) == n_chunks


def test_one_primary_category_per_report(spark, sf001):
    best = star.primary_problem_category(spark, sf001)
    assert best.groupBy("cohort", "kind", "event_key").count().filter("count > 1").count() == 0
    terms = star.problem_terms(spark, sf001).select("cohort", "kind", "event_key").distinct()
    assert terms.count() == best.count()


def test_empty_tables_write_and_read_back(spark, tmp_path):
    from vigil.operators.fact import FACT_SCHEMA
    from vigil.sources.fact_store import FactStore
    from vigil.storage import write_table
    empty = spark.createDataFrame([], FACT_SCHEMA)
    assert write_table(empty, "empty_fact", partition_by=["date_key"]).columns == empty.columns
    store = FactStore.create(empty, str(tmp_path / "fct"))
    assert store.upsert(1, empty).count() == 0


def test_fact_store_merges_equal_whole_table_merges(spark, sf001, tmp_path):
    from vigil.operators import merge as M
    from vigil.sources.fact_store import FactStore
    p = Project(spark, sf001)
    cutoff = dt.datetime(2025, 1, 1)
    old = p.fact(p.tables.raw_reports.filter(F.col("loaded_at") < cutoff))
    new = p.fact(p.tables.raw_reports.filter(F.col("loaded_at") >= cutoff))
    rows = maintenance.fact_rows_without_dedup(p.staged(p.tables.raw_reports.filter(F.col("loaded_at") >= cutoff)))
    cases = [
        ("delete_insert", rows, lambda t, b: M.delete_insert(t, b, "event_key")),
        ("merge_columns", new, lambda t, b: M.merge_columns(t, b, "event_key",
                                                            update=["patient_problems", "product_problems", "loaded_at"])),
    ]
    for name, batch, fn in cases:
        store = FactStore.create(old, str(tmp_path / name))
        assert bag(store.merge(1, batch, fn)) == bag(fn(old, batch)), name
    store = FactStore.create(old, str(tmp_path / "slice"))
    got = store.replace_slice(1, p.fact(), 20241001, 20241101)
    assert bag(got) == bag(M.microbatch(old, p.fact(), F.col("date_key"), 20241001, 20241101))


def test_weekly_run_reads_changed_input(spark, sf001, tmp_path):
    import os
    import shutil
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(sf001):
        (folder / name).symlink_to(f"{sf001}/{name}")
    first = runs.weekly_run(spark, str(folder))
    before = bag(first)
    shutil.copy(f"{sf001}/api_pages.parquet", tmp_path / "pages.parquet")
    (folder / "api_pages.parquet").unlink()
    pages = spark.read.parquet(str(tmp_path / "pages.parquet"))
    code = pages.agg(F.min("product_code")).first()[0]
    pages.filter(F.col("product_code") == code).write.parquet(str(folder / "api_pages.parquet"))
    assert 0 < runs.weekly_run(spark, str(folder)).count() < sum(before.values())
    assert bag(first) == before
