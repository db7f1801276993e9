"""Merge strategies and history against brute-force versions on small made-up tables."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vigil.operators import merge as M
from vigil.operators.history import build_history, history_apply, history_initial, invalidate_missing, tombstones
from vigil.operators.quality import (Check, ContractError, contract_problems, enforce_contract, quality_report,
                                     table_diff)

SCHEMA = "k string, a string, b int"
# Made-up rows: a NULL key, a key present on both sides, values with NULLs.
TARGET = [("1", "x", 1), ("2", None, 2), ("3", "z", None), (None, "n", 0)]
BATCH = [("2", "y", 20), ("4", "w", 40), (None, "m", 9)]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def frames(spark):
    return spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(BATCH, SCHEMA)


def test_upsert_replaces_matches_and_inserts(frames):
    t, b = frames
    got = bag(M.upsert(t, b, "k"))
    want = Counter([("1", "x", 1), ("3", "z", None), (None, "n", 0), ("2", "y", 20), ("4", "w", 40), (None, "m", 9)])
    assert got == want
    keyed = b.filter(F.col("k").isNotNull())
    once = M.upsert(t, keyed, "k")
    assert bag(M.upsert(once, keyed, "k")) == bag(once)


def test_merge_columns_update_list_and_exclude_list(frames):
    t, b = frames
    got = bag(M.merge_columns(t, b, "k", update=["b"]))
    assert got == Counter([("1", "x", 1), ("2", None, 20), ("3", "z", None), (None, "n", 0), ("4", "w", 40), (None, "m", 9)])
    assert bag(M.merge_columns(t, b, "k", exclude=["a"])) == got
    with pytest.raises(ValueError):
        M.merge_columns(t, b, "k", update=["a"], exclude=["b"])


def test_merge_columns_null_safe_key(frames):
    t, b = frames
    got = bag(M.merge_columns(t, b, "k", null_safe=True))
    assert got == Counter([("1", "x", 1), ("2", "y", 20), ("3", "z", None), (None, "m", 9), ("4", "w", 40)])


def test_delete_insert_and_predicate(frames):
    t, b = frames
    assert bag(M.delete_insert(t, b, "k")) == Counter(
        [("1", "x", 1), ("3", "z", None), (None, "n", 0), ("2", "y", 20), ("4", "w", 40), (None, "m", 9)])
    kept = bag(M.delete_insert(t, b, "k", predicate=F.col("b") > 5))
    assert ("2", None, 2) in kept


def test_replace_where_and_microbatch(spark, frames):
    t, b = frames
    assert bag(M.replace_where(t, b, F.col("b") >= 1)) == Counter([(None, "n", 0), ("3", "z", None)] + BATCH)
    got = bag(M.microbatch(t, b, F.col("b"), 1, 21))
    assert got == Counter([("3", "z", None), (None, "n", 0), ("2", "y", 20), (None, "m", 9)])


def test_schema_evolution_modes(spark, frames):
    t, _ = frames
    b = spark.createDataFrame([("2", 7, "new")], "k string, b long, c string")
    t1, b1 = M.evolve_schema(t, b, "ignore")
    assert t1.columns == ["k", "a", "b"] and b1.columns == ["k", "a", "b"]
    t2, b2 = M.evolve_schema(t, b, "append_new_columns")
    assert t2.columns == ["k", "a", "b", "c"] and b2.first()["a"] is None
    t3, b3 = M.evolve_schema(t, b, "sync_all_columns")
    assert t3.columns == ["k", "b", "c"] and dict(t3.dtypes)["b"] == "bigint"
    with pytest.raises(ValueError):
        M.evolve_schema(t, b, "fail")


V = "k string, t timestamp_ntz, v string"
T0, T1, T2 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
# Made-up versions: key a changes, repeats a value, and changes back; key b appears later.
VERSIONS = [("a", T0, "x"), ("a", T1, "x"), ("a", T2, "y"), ("b", T1, None), ("b", T2, None)]


def test_history_incremental_equals_whole(spark):
    for check in (None, ["v"]):
        whole = build_history(spark.createDataFrame(VERSIONS, V), "k", "t", ["v"], check=check)
        hist = None
        for t in (T0, T1, T2):
            snap = spark.createDataFrame([r for r in VERSIONS if r[1] == t], V)
            hist = history_initial(snap, "k", "t", ["v"]) if hist is None else history_apply(hist, snap, "k", "t", ["v"], check=check)
        assert bag(hist.select(*whole.columns)) == bag(whole)


def test_history_check_skips_unchanged_rows(spark):
    h = build_history(spark.createDataFrame(VERSIONS, V), "k", "t", ["v"], check=["v"])
    assert sorted((r.k, r.valid_from, r.valid_to) for r in h.collect()) == [
        ("a", T0, T2), ("a", T2, None), ("b", T1, None)]


def test_hard_deletes(spark):
    h = build_history(spark.createDataFrame(VERSIONS, V), "k", "t", ["v"])
    src = spark.createDataFrame([("a",)], "k string")
    at = dt.datetime(2024, 2, 1)
    closed = invalidate_missing(h, src, "k", at)
    assert [r.valid_to for r in closed.filter("k = 'b' and valid_from = '2024-01-03'").collect()] == [at]
    assert closed.count() == h.count()
    marks = tombstones(h, src, "k", at).filter("is_deleted")
    assert [(r.k, r.valid_from, r.valid_to) for r in marks.collect()] == [("b", at, None)]
    once = tombstones(h, src, "k", at)
    twice = tombstones(once, src, "k", dt.datetime(2024, 3, 1))
    assert bag(twice) == bag(once)


def test_quality_checks_catch_planted_faults(spark):
    dim = spark.createDataFrame([(1, "Q1"), (1, "Q5"), (None, "Q2")], "date_key int, quarter_name string")
    fact = spark.createDataFrame([("e1", 1), ("e2", 9), ("e3", None)], "event_key string, date_key int")
    checks = [Check("not_null", "d", "date_key"), Check("unique", "d", "date_key"),
              Check("accepted_values", "d", "quarter_name", ("Q1", "Q2", "Q3", "Q4")),
              Check("relationships", "f", "date_key", parent="d"), Check("not_null", "f", "event_key")]
    got = {r.test_name: (r.failures, r.status) for r in quality_report({"d": dim, "f": fact}, checks).collect()}
    assert got == {"not_null_d_date_key": (1, "fail"), "unique_d_date_key": (1, "fail"),
                   "accepted_values_d_quarter_name": (1, "fail"), "relationships_f_date_key": (1, "fail"),
                   "not_null_f_event_key": (0, "pass")}


def test_contract_and_diff(spark, frames):
    t, b = frames
    assert contract_problems(t.schema, {"k": "string", "a": "string", "b": "int"}) == []
    assert enforce_contract(t, {"k": "string", "a": "string", "b": "int"}) is t
    with pytest.raises(ContractError):
        enforce_contract(t, {"k": "string", "b": "bigint", "z": "string"})
    probs = sorted(contract_problems(t.schema, {"k": "string", "b": "bigint", "z": "string"}))
    assert probs == [("a", "extra", None, "string"), ("b", "type", "bigint", "int"), ("z", "missing", "string", None)]
    actual = t.unionByName(t.limit(1))
    d = bag(table_diff(actual, t.union(b)))
    assert d == Counter([("actual_only", 1, "1", "x", 1)] + [("expected_only", 1, *r) for r in BATCH])


def test_merge_with_extra_predicate_and_stored_failures(spark, frames):
    from vigil.operators.quality import store_failures
    t, b = frames
    got = bag(M.merge_columns(t, b, "k", update=["a", "b"], predicates=[F.col("b.b") > F.col("t.b") * 100]))
    assert ("2", None, 2) in got and ("2", "y", 20) in got
    stored = store_failures(t, "not_null_k", where=F.col("k").isNull(), limit=5)
    assert bag(stored) == Counter([(None, "n", 0)])


def test_history_with_sentinel(spark):
    from vigil.operators.history import history_initial
    far = dt.datetime(9999, 12, 31)
    h = history_initial(spark.createDataFrame(VERSIONS[:1], V), "k", "t", ["v"], open_until=far)
    assert [r.valid_to for r in h.collect()] == [far]
