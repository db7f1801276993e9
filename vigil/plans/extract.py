"""Fetching weekly reports from the paged search API, with retries.

Each window is one row, fetched by the task that holds it: page after page, and from
the start again when a reply fails. What answers the requests is given by the caller,
so the same job runs against the live API or against stored replies.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.api import file_key, parse_page
from ..sources.files import land_json
from ..storage import materialize, run_folder
from .context import Project

ATTEMPTS = 3
STATUS_COLUMNS = ["file_key", "n_attempts", "n_requests", "n_expected", "n_received", "status"]
Fetch = Callable[[int], tuple[int, str]]  # offset -> HTTP status and body


class RequestFailed(Exception):
    """A reply that ends an attempt."""


@dataclass
class Window:
    """What came of fetching one window."""
    n_attempts: int = 0
    n_requests: int = 0
    n_expected: int | None = None
    n_received: int | None = None
    status: str = "failed"
    pages: list[str] = field(default_factory=list)

    def request(self, fetch: Fetch, offset: int) -> tuple[int, str, dict]:
        self.n_requests += 1
        try:
            status, body = fetch(offset)
            page = json.loads(body) if status == 200 else {}
        except (OSError, ValueError) as error:  # no connection, or a reply that is cut off
            raise RequestFailed(str(error)) from error
        if status != 200 and (status, offset) != (404, 0):
            raise RequestFailed(f"status {status} at offset {offset}")
        return status, body, page if isinstance(page, dict) else {}

    def attempt(self, fetch: Fetch) -> None:
        """Request pages until all reports are there or a page brings none."""
        status, body, page = self.request(fetch, 0)
        total = ((page.get("meta") or {}).get("results") or {}).get("total")
        if status == 404 or not total:
            self.n_expected = self.n_received = 0
            self.status = "empty"
            return
        pages, received = [body], len(page.get("results") or [])
        last = received
        while last and received < total:
            _, body, page = self.request(fetch, received)
            last = len(page.get("results") or [])
            pages.append(body)
            received += last
        self.n_expected, self.n_received, self.pages = total, received, pages
        self.status = "complete" if received >= total else "short"


def fetch_window(fetch: Fetch, retry_seconds: float) -> Window:
    """Fetch a window in at most ATTEMPTS attempts. Each starts afresh, after a wait that doubles."""
    window = Window()
    while window.status == "failed" and window.n_attempts < ATTEMPTS:
        if window.n_attempts:
            time.sleep(retry_seconds * 2 ** (window.n_attempts - 1))
        window.n_attempts += 1
        try:
            window.attempt(fetch)
        except RequestFailed:
            continue
    return window


def fetch_windows(windows: DataFrame, open_window: Callable[[dict], Fetch], retry_seconds: float = 1.0) -> DataFrame:
    """Fetch each row of ``windows`` (with its ``file_key``) through the function that
    ``open_window`` returns for it. A window that fails doesn't stop the others.

    Returns ``file_key``, ``n_attempts`` and ``n_requests``, ``n_expected`` and
    ``n_received`` reports (both 0 if the window is empty, NULL if it failed), ``status``
    (complete, short, empty or failed) and the JSON text of each of the ``reports``.
    Columns are stored before they are returned, so nothing is fetched twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                window = fetch_window(open_window(row), retry_seconds)
                yield pa.RecordBatch.from_pylist([{"file_key": row["file_key"]} | vars(window)], schema=schema)

    schema = pa.schema([("file_key", pa.string()), ("n_attempts", pa.int32()), ("n_requests", pa.int32()), ("n_expected", pa.int64()),
                        ("n_received", pa.int64()), ("status", pa.string()), ("pages", pa.list_(pa.string()))])
    fetched = materialize(windows.mapInArrow(
        run, "file_key string, n_attempts int, n_requests int, n_expected long, n_received long, status string, pages array<string>"), "fetched_windows")
    reports = F.flatten(F.transform("pages", lambda body: F.coalesce(parse_page(body).getField("results"), F.array().cast("array<string>"))))
    return fetched.select(*STATUS_COLUMNS, reports.alias("reports"))


def stored_replies(window: dict) -> Fetch:
    """Answers requests from the window's ``replies``: each offset gives its replies in
    the order they came, then the last one again. Other offsets have no reports."""
    waiting: dict[int, list[dict]] = {}
    for reply in sorted(window["replies"], key=lambda r: r["fetched_at"], reverse=True):
        waiting.setdefault(reply["page_skip"], []).append(reply)

    def fetch(offset: int) -> tuple[int, str]:
        replies = waiting.get(offset)
        if not replies:
            return 200, '{"results": []}'
        reply = replies.pop() if len(replies) > 1 else replies[0]
        return reply["http_status"], reply["body"]
    return fetch


def paged_api_extract(spark: SparkSession, folder: str, landing: str | None = None, retry_seconds: float = 0.2) -> DataFrame:
    """Fetch every window of ``api_pages`` again, with the stored pages as the API, and
    write each complete or short one as a JSON file at its key below ``landing``."""
    t = Project(spark, folder).tables
    replies = F.collect_list(F.struct("page_skip", "fetched_at", "http_status", "body")).alias("replies")
    windows = (t.api_pages.groupBy("product_code", "window_start").agg(F.max("window_end").alias("window_end"), replies)
               .join(t.product_codes.select("product_code", "folder"), "product_code", "left"))
    key = file_key(F.col("folder"), F.col("product_code"), F.col("window_start"), F.date_sub("window_end", 1))
    fetched = fetch_windows(windows.select(key.alias("file_key"), "replies"), stored_replies, retry_seconds)
    body = F.concat(F.lit("["), F.array_join("reports", ","), F.lit("]"))
    land_json(fetched.where("status IN ('complete', 'short')").select("file_key", body.alias("body")),
              landing or f"{run_folder(spark, 'paged_api_extract')}/landing_files")
    return fetched.select(*STATUS_COLUMNS)
