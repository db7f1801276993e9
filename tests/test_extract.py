"""Fetching windows with retries and landing them as files."""

import datetime as dt
import json
import os

import pytest

from vigil.plans.extract import fetch_window, fetch_windows, paged_api_extract
from vigil.sources.files import land_json, read_landed


def page(total, first, n):
    return 200, json.dumps({"meta": {"results": {"total": total}}, "results": [{"mdr_report_key": str(first + i)} for i in range(n)]})


# Made-up replies in the order they are given, with the outcome of the window.
CASES = {
    "two pages": ([page(3, 0, 2), page(4, 2, 1)], (1, 2, 3, 3, "complete")),
    "empty page ends": ([page(5, 0, 2), page(5, 2, 0)], (1, 2, 5, 2, "short")),
    "none": ([(404, "{}")], (1, 1, 0, 0, "empty")),
    "no total": ([(200, '{"results": []}')], (1, 1, 0, 0, "empty")),
    "starts afresh": ([page(3, 0, 2), (500, "{}"), page(2, 0, 2)], (2, 3, 2, 2, "complete")),
    "404 behind the first page": ([page(3, 0, 2), (404, "{}"), (200, '{"cut'), page(1, 0, 1)], (3, 4, 1, 1, "complete")),
    "gives up": ([(500, "{}")] * 9, (3, 3, None, None, "failed")),
}


@pytest.mark.parametrize("name", CASES)
def test_outcomes(name):
    replies, want = CASES[name]
    replies = iter(replies)
    got = fetch_window(lambda offset: next(replies), 0)
    assert (got.n_attempts, got.n_requests, got.n_expected, got.n_received, got.status) == want


def test_waits_grow(monkeypatch):
    waits = []
    monkeypatch.setattr("vigil.plans.extract.time.sleep", waits.append)

    def broken(offset):
        raise ConnectionError("made up")
    assert fetch_window(broken, 1.5).status == "failed" and waits == [1.5, 3.0]


def replayed(rows):
    """(attempts, requests, expected, received, status) of one window, by the rules in plain words."""
    queues = {}
    for r in sorted(rows, key=lambda r: r.fetched_at):
        queues.setdefault(r.page_skip, []).append(r)
    asked, requests = dict.fromkeys(queues, 0), 0
    for attempt in (1, 2, 3):
        offset, total = 0, None
        while True:
            requests += 1
            queue = queues.get(offset)
            reply = queue[min(asked[offset], len(queue) - 1)] if queue else None
            if queue:
                asked[offset] += 1
            status, body = (reply.http_status, json.loads(reply.body)) if reply else (200, {"results": []})
            if offset == 0 and (status == 404 or status == 200 and not body.get("meta", {}).get("results", {}).get("total")):
                return attempt, requests, 0, 0, "empty"
            if status != 200:
                break
            total = body["meta"]["results"]["total"] if total is None else total
            offset += len(body["results"])
            if not body["results"] or offset >= total:
                return attempt, requests, total, offset, "complete" if offset >= total else "short"
    return 3, requests, None, None, "failed"


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_stored_pages_give_one_file_per_window(spark, request, tmp_path, scale):
    folder = request.getfixturevalue(scale)
    windows = {}
    for r in spark.read.parquet(f"{folder}/api_pages.parquet").collect():
        windows.setdefault((r.product_code, r.window_start, r.window_end), []).append(r)
    folders = dict(spark.read.parquet(f"{folder}/product_codes.parquet").select("product_code", "folder").collect())
    want = {f"{folders[c]}/{c}_{a:%Y%m%d}_{b - dt.timedelta(days=1):%Y%m%d}.json": replayed(rows) for (c, a, b), rows in windows.items()}
    for _ in range(2):  # the second run replaces the files of the first
        got = {r[0]: tuple(r[1:]) for r in paged_api_extract(spark, folder, str(tmp_path), 0).collect()}
        assert got == want
        files = {os.path.relpath(os.path.join(d, f), tmp_path): os.path.join(d, f) for d, _, names in os.walk(tmp_path) for f in names if not f.startswith(".")}
        assert {key: len(json.load(open(path))) for key, path in files.items()} == {k: v[3] for k, v in want.items() if v[4] in ("complete", "short")}


def test_a_live_source_and_landed_keys(spark, tmp_path):
    windows = spark.createDataFrame([("d/A+B c_1.json", 2), ("d/C%20_1.json", 0)], "file_key string, size int")
    fetched = fetch_windows(windows, lambda w: lambda offset: page(w["size"], 0, w["size"]), 0)
    assert {r.file_key: (r.status, len(r.reports)) for r in fetched.collect()} == {"d/A+B c_1.json": ("complete", 2), "d/C%20_1.json": ("empty", 0)}
    land_json(windows.selectExpr("file_key", "'[]' body"), str(tmp_path))
    land_json(windows.limit(1).selectExpr("file_key", "'[{}]' body"), str(tmp_path))
    assert {tuple(r) for r in read_landed(spark, str(tmp_path)).collect()} == {("d/A+B c_1.json", "[{}]"), ("d/C%20_1.json", "[]")}
