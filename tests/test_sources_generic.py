"""Paged API source, landed JSON files, seeds, generic operators and derived
columns, on small made-up inputs."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from vigil.functions.columns import (boundaries_crossed, coerce_columns, derive_array_columns,
                                     derive_date_columns, derive_text_columns)
from vigil.operators import generic as G
from vigil.plans.ingest import window_status
from vigil.sources.files import  load_seed
from vigil.sources.paged import read_pages


def test_paged_source_walks_pages_per_window(spark):
    def fetch(code, start, end, skip, limit):
        # A made-up API: AAA has 2,500 reports, BBB none (404), CCC fails.
        if code == "BBB":
            return 404, json.dumps({"error": {"code": "NOT_FOUND"}})
        if code == "CCC":
            return 500, json.dumps({"error": {"code": "SERVER_ERROR"}})
        n = max(0, min(limit, 2500 - skip))
        return 200, json.dumps({"meta": {"results": {"skip": skip, "limit": limit, "total": 2500}},
                                "results": [{"mdr_report_key": str(skip + i)} for i in range(n)]})
    d0, d1 = dt.date(2025, 1, 5), dt.date(2025, 1, 12)
    windows = spark.createDataFrame([(c, d0, d1) for c in ("AAA", "BBB", "CCC")],
                                    "product_code string, window_start date, window_end date")
    pages = read_pages(spark, fetch, windows, pause_seconds=0.0)
    got = sorted((r.product_code, r.page_skip, r.http_status) for r in pages.collect())
    assert got == [("AAA", 0, 200), ("AAA", 1000, 200), ("AAA", 2000, 200), ("BBB", 0, 404), ("CCC", 0, 500)]
    codes = spark.createDataFrame([(c, "d", "2", "x") for c in ("AAA", "BBB", "CCC")],
                                  "product_code string, folder string, device_class string, device_name string")
    st = {r.product_code: (r.n_received, r.status) for r in window_status(pages, codes).collect()}
    assert st == {"AAA": (2500, "complete"), "BBB": (0, "empty"), "CCC": (0, "failed")}


def test_seed_types(spark, tmp_path):
    p = tmp_path / "codes.csv"
    p.write_text("product_code,device_class\nAAA,3\nBBB,2\n")
    seed = load_seed(spark, str(p), {"device_class": "string"})
    assert dict(seed.dtypes) == {"product_code": "string", "device_class": "string"}
    assert sorted(tuple(r) for r in seed.collect()) == [("AAA", "3"), ("BBB", "2")]


def test_date_spine(spark):
    got = [(r.date_value, r.n) for r in G.date_spine(spark, "month", dt.date(2024, 1, 31), dt.date(2024, 4, 30)).collect()]
    assert [n for _, n in got] == [1, 2, 3] and got[0][0] == dt.date(2024, 1, 31)
    assert G.date_spine(spark, "day", dt.date(2024, 1, 1), dt.date(2024, 1, 1)).count() == 0


def test_listagg_flags_preview_sets(spark):
    # Made-up rows with a NULL value and repeated values.
    df = spark.createDataFrame([("a", "z", 1), ("a", "y", 2), ("a", None, 3), ("b", "x", 1), ("a", "y", 4)],
                               "k string, v string, o int")
    got = {r.k: r.listagg for r in G.listagg(df, ["k"], "v", "; ", order_by="o").collect()}
    assert got == {"a": "z; y; y", "b": "x"}
    got = {r.k: r.listagg for r in G.listagg(df, ["k"], "v", ",", limit=2).collect()}
    assert got == {"a": "y,y", "b": "x"}
    flags = {r.k: (r.late, r.o) for r in G.group_flags(df.filter("k = 'b'"), ["k"], {"late": F.col("o") > 0}, ["o"]).collect()}
    assert flags == {"b": (True, 1)}
    assert [r.o for r in G.preview(df, 2, "o").collect()] == [1, 1]
    a = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert sorted(r.x for r in G.set_ops(a, b, "union_all").collect()) == [1, 2, 2, 2, 3]
    assert [r.x for r in G.set_ops(a, b, "intersect").collect()] == [2]
    assert [r.x for r in G.set_ops(a, b, "except").collect()] == [1]
    t = spark.createDataFrame([(1, "a")], "x int, y string")
    over = G.insert_overwrite(t, spark.createDataFrame([(5,)], "x long"), ["x"])
    assert [tuple(r) for r in over.collect()] == [(5, None)] and over.dtypes == t.dtypes


def test_derived_columns(spark):
    df = spark.createDataFrame([("a-b-c", "x", dt.date(2024, 1, 31), dt.date(2024, 2, 1))],
                               "s string, o string, d date, e date")
    t = derive_text_columns(df, "s", other="o", find="-", replace_with="+", right_n=0, delimiter="-", part=-1).first()
    assert (t.s_concat, t.s_length, t.s_position, t.s_replaced, t.s_right, t.s_part) == ("a-b-cx", 5, 2, "a+b+c", "", "c")
    d = derive_date_columns(df, "d", other="e", part="month", amount=1, source_zone="UTC").first()
    assert (d.d_made, d.d_plus, d.d_diff, d.d_trunc, d.d_last_day) == (
        dt.date(2024, 1, 31), dt.date(2024, 2, 29), 1, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    assert df.select(boundaries_crossed("year", F.col("d"), F.col("e"))).first()[0] == 0
    a = derive_array_columns(df, ["s", "o"], F.lit("z")).first()
    assert (a.constructed, a.appended, a.concatenated) == (["a-b-c", "x"], ["a-b-c", "x", "z"], ["a-b-c", "x", "a-b-c", "x", "z"])
    c = coerce_columns(spark.createDataFrame([("12", "x1", True)], "a string, b string, c boolean"),
                       {"a": "int", "b": "int", "c": "string"}).first()
    assert (c.a, c.b, c.c) == (12, None, "true")
    with pytest.raises(Exception):
        coerce_columns(spark.createDataFrame([("x1",)], "b string"), {"b": "int"}, safe=False).collect()


def test_publish(spark):
    df = spark.createDataFrame([(1,)], "x int")
    G.publish(df, "vigil_view_test")
    assert spark.table("vigil_view_test").count() == 1
    out = G.publish(df, "vigil_table_test", kind="table")
    assert out.count() == 1 and spark.table("vigil_table_test").count() == 1


def test_overfull_windows_are_searched_in_parts(spark):
    # A made-up API: code BIG has 9,000 reports on each of four days, DAY has 30,000 on one day, OK has two.
    def fetch(code, start, end, skip, limit):
        days = (end - start).days
        total = {"BIG": 9000 * days, "DAY": 30000 if start <= dt.date(2024, 1, 8) < end else 0, "OK": 2}[code]
        if total == 0:
            return 404, '{"error": "none"}'
        got = max(0, min(limit, total - skip))
        return 200, json.dumps({"meta": {"results": {"skip": skip, "limit": limit, "total": total}}, "results": [{}] * got})

    windows = spark.createDataFrame([(c, dt.date(2024, 1, 7), dt.date(2024, 1, 11)) for c in ("BIG", "DAY", "OK")],
                                    "product_code string, window_start date, window_end date")
    pages = read_pages(spark, fetch, windows, limit=9000, pause_seconds=0.0).collect()
    big = [json.loads(p.body) for p in pages if p.product_code == "BIG"]
    assert sum(len(b["results"]) for b in big) == 36000
    assert sorted(b["meta"]["results"]["skip"] for b in big) == [0, 9000, 18000, 27000]
    assert {b["meta"]["results"]["total"] for b in big} == {36000}
    assert [p.http_status for p in pages if p.product_code == "DAY"] == [413]
    assert [p.http_status for p in pages if p.product_code == "OK"] == [200]


def test_running_totals_over_months_and_years(spark):
    draw = random.Random(2)
    times = sorted(dt.datetime(2019, 12, 1) + dt.timedelta(minutes=m) for m in draw.sample(range(900_000), 300))
    rows = [(t, draw.choice([None, 0, 1, 5]), draw.randint(-3, 3)) for t in times]
    got = G.running_totals(spark.createDataFrame(rows, "t timestamp_ntz, a bigint, b bigint"), "t", ["a", "b"])
    assert sorted(tuple(r) for r in got.collect()) == [
        (*row, sum(a or 0 for _, a, _ in rows[:k]), sum(b for _, _, b in rows[:k])) for k, row in enumerate(rows, 1)]
    assert G.running_totals(got.select("t", "a").limit(0), "t", ["a"]).count() == 0
