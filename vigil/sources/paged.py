"""A Spark data source that reads a paged search API, one window per task.

Each partition is one (product code, window) search. Its task requests pages
by offset, advancing by the number of reports received, until the offset
reaches the reported total or a page comes back empty, and yields every
response as a row shaped like the ``api_pages`` table. A non-200 reply ends the
window (404 means no data). Windows are fetched in parallel by the executors;
within a window pages are serial, with a pause between requests to spare the
API. A window with more reports than offsets can reach is searched in halves, down
to single days, and comes out as one window; if a day alone has too many, only that
window fails. The ``fetch(code, start, end, skip, limit) -> (status, body)`` function is
injected, so tests and other transports plug in without network access.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGES_SCHEMA = ("product_code string, window_start date, window_end date, page_skip bigint, http_status int, "
                "fetched_at timestamp_ntz, body string")
# The API returns at most this many reports per page, and no offset beyond the ceiling.
PAGE_LIMIT = 1000
PAGING_CEILING = 26000
# Status of a window that cannot be paged because one day alone exceeds the ceiling.
TOO_MANY = 413

Fetch = Callable[[str, dt.date, dt.date, int, int], tuple[int, str]]


class _Window(InputPartition):
    def __init__(self, code: str, start: str, end: str):
        super().__init__((code, start, end))
        self.code, self.start, self.end = code, start, end


class _Reader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetch):
        self.windows = json.loads(options["windows"])
        self.limit = int(options.get("limit", PAGE_LIMIT))
        self.pause = float(options.get("pause_seconds", 0.1))
        self.fetch = fetch

    def partitions(self):
        return [_Window(w["product_code"], w["window_start"], w["window_end"]) for w in self.windows]

    def read(self, partition: _Window):
        start, end = dt.date.fromisoformat(partition.start), dt.date.fromisoformat(partition.end)
        row = lambda skip, status, body: (partition.code, start, end, skip, status, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body)
        waiting, read, total = [(start, end)], 0, None
        while waiting:
            first, last = waiting.pop()
            skip = 0
            while True:
                status, body = self.fetch(partition.code, first, last, skip, self.limit)
                if status == 404 and total is not None:  # an empty part of a window that has reports
                    break
                if status != 200:
                    yield row(read, status, body)
                    return
                page = json.loads(body)
                got = len(page.get("results") or [])
                here = int(((page.get("meta") or {}).get("results") or {}).get("total") or 0)
                if here > PAGING_CEILING:
                    total = here if total is None else total
                    if (last - first).days < 2:
                        yield row(read, TOO_MANY, json.dumps({"error": f"{here} reports on {first}"}))
                        return
                    middle = first + (last - first) // 2
                    waiting += [(middle, last), (first, middle)]
                    break
                if total is not None:  # pages of a part count as pages of the whole window
                    page["meta"]["results"] |= {"skip": read, "total": total}
                    body = json.dumps(page)
                yield row(read, status, body)
                skip, read = skip + got, read + got
                if got == 0 or skip >= here:
                    break
                time.sleep(self.pause)


def paged_source(fetch: Fetch) -> type[DataSource]:
    """A data source class bound to ``fetch``; register it with
    ``spark.dataSource.register`` and read with format ``paged_search``."""

    class PagedSearch(DataSource):
        @classmethod
        def name(cls):
            return "paged_search"

        def schema(self):
            return PAGES_SCHEMA

        def reader(self, schema):
            return _Reader(self.options, fetch)

    return PagedSearch


def read_pages(spark: SparkSession, fetch: Fetch, windows: DataFrame, *, limit: int = PAGE_LIMIT,
               pause_seconds: float = 0.1) -> DataFrame:
    """Fetch every window of ``windows`` (product_code, window_start, window_end)
    through the API; the window list is small (one row per code and week)."""
    spark.dataSource.register(paged_source(fetch))
    ws = [{"product_code": r.product_code, "window_start": r.window_start.isoformat(),
           "window_end": r.window_end.isoformat()} for r in windows.collect()]
    return (spark.read.format("paged_search").option("windows", json.dumps(ws))
            .option("limit", str(limit)).option("pause_seconds", str(pause_seconds)).load())
