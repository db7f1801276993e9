"""Counts kept over landed files equal a count of all current rows; all reports here are made up."""

import datetime as dt
import itertools
import json
from collections import Counter

from vigil.storage import run_folder
from vigil.streaming.corrections import CorrectedCounts


def report(key, maker, event="Death", date="20240105"):
    return {"mdr_report_key": key, "event_type": event, "date_received": date, "device": [{"manufacturer_d_name": maker}]}


RAW = [(report("1", "A"), 1, "f1"), (report("1", "B"), 2, "f2"), (report("2", "A", None, None), 1, "f1"), (report(None, "A"), 1, "f1"),
       (report("3", "A"), 1, "f3"), (report("3", "C"), 1, "f3"), (report("4", "A"), 1, "f4")]
LANDED = [("f2", 1, [report("5", "B")]), ("f1", 2, [report("1", "D", "Injury"), report("1", "C", "Injury")]), ("f1", 3, {"no": "list"}),
          ("f3", 1, [report("3", "Z")]), ("f3", 4, []), ("new", 5, [report("4", "A", date="20240301"), report("6", "E")]), ("new", 4, [report("7", "E")])]


def expected(landed):
    """Counts by keeping all rows in a list."""
    latest = {}
    for key, at, body in landed:
        if isinstance(body, list) and at > latest.get(key, (0,))[0]:
            latest[key] = at, body
    rows = [(r, (0, at)) for r, at, f in RAW if f not in latest] + [(r, (1, at)) for at, body in latest.values() for r in body]
    last = {}
    for r, at in rows:
        if r["mdr_report_key"]:
            month = r["date_received"] and dt.date(2024, int(r["date_received"][4:6]), 1)
            place = r["device"][0]["manufacturer_d_name"], r["event_type"] or "Unknown", month
            last[r["mdr_report_key"]] = max(last.get(r["mdr_report_key"], ((-1,),)), (at, place), key=lambda x: (x[0], [str(v or "") for p in x[1:] for v in p]))
    return Counter(place for _, place in last.values())


def test_counts_follow_corrections_in_any_order(spark):
    time = lambda n: dt.datetime(2024, 6, n)
    raw = spark.createDataFrame([(json.dumps(r), time(at), f) for r, at, f in RAW], "raw_data string, loaded_at timestamp_ntz, source_file string")
    rules = spark.createDataFrame([], "rule_id bigint, field string, rule_order int, match_kind string, pattern string, canonical string")
    orders = [LANDED, LANDED[::-1]]
    for order in orders:
        root = run_folder(spark, "corrections")
        counts = CorrectedCounts(raw, rules, root)
        current = lambda: Counter({tuple(r)[:3]: r.n_reports for r in counts.table().collect()})
        assert current() == expected([])
        for number, batch in enumerate(itertools.batched(order, 3)):
            rows = spark.createDataFrame([(k, time(at), json.dumps(body)) for k, at, body in batch], "file_key string, landed_at timestamp_ntz, body string")
            before = current()
            counts.apply(rows, number)
            assert current() == expected(order[:3 * number + 3])
            written = spark.read.parquet(f"{root}/counts/batch={number}")
            assert written.count() == sum(before[g] != current()[g] for g in before | current())
            if number == 1:  # the same batch again, as after a failure
                CorrectedCounts(raw, rules, root).apply(rows, number)
                assert current() == expected(order[:6])
