"""Groups of reports on the same event, compared with comparing all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from vigil.operators.similarity import linked_groups
from vigil.plans.context import Project
from vigil.plans.same_event import SAME, group_same_events, report_terms, same_event_reports
from vigil.plans.signals import event_date


def expected(rows):
    """{key: (group key, size)} by comparing every two reports of a day, maker and product code."""
    days, parent = {}, {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for key, day, maker, code, terms in rows:
        if day is not None and maker is not None and code is not None and terms:
            days.setdefault((day, maker, code), []).append((key, set(terms)))
    for reports in days.values():
        for i, (a, x) in enumerate(reports):
            for b, y in reports[:i]:
                if 2 * len(x & y) >= len(x | y):
                    low, high = sorted((root(a), root(b)))
                    parent[high] = low
    groups = {}
    for key in list(parent):
        groups.setdefault(root(key), []).append(key)
    return {k: (min(keys), len(keys)) for keys in groups.values() if len(keys) > 1 for k in keys}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_groups_equal_comparing_all_pairs(spark, request, scale):
    folder = request.getfixturevalue(scale)
    reports = Project(spark, folder).reports(extra=[event_date()])
    want = expected(reports.select("mdr_report_key", *SAME, report_terms()).collect())
    got = same_event_reports(spark, folder).collect()
    assert want and len(got) == len(want) and {r[0]: tuple(r[1:]) for r in got} == want


def test_a_crowded_day_is_compared_in_blocks(spark, monkeypatch):
    # Made-up reports: most share a day, a maker and a term.
    monkeypatch.setattr("vigil.operators.similarity.BLOCK_ROWS", 20)
    draw = random.Random(3)
    rows = [(f"r{i:04}", "2025-01-05" if i % 10 else None, "M" if i % 13 else None, "AAA",
             ["common"] + sorted(draw.sample([f"t{j}" for j in range(60)], draw.randint(0, 8)))) for i in range(700)]
    rows += [("x1", "2025-01-05", "M", "AAA", []), ("x2", "2025-01-05", "M", "AAA", None)]
    table = spark.createDataFrame(rows, "event_key string, event_date string, manufacturer_name string, product_code string, terms array<string>")
    got = group_same_events(table.withColumn("terms", F.array_sort("terms"))).collect()
    want = expected(rows)
    assert want and len(got) == len(want) and {r[0]: tuple(r[1:]) for r in got} == want


def test_long_chains_are_one_group(spark):
    links = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(120)] + [("x", "y")], "a string, b string")
    assert {tuple(r) for r in linked_groups(links).collect()} == {(f"{i:03}", "000") for i in range(121)} | {("x", "x"), ("y", "x")}
