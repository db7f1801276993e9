"""The raw table stored as a base table plus file-level replacements.

Reloading a landed file must replace all earlier rows of that file. Rewriting
the whole raw table for that would cost the size of the table on every load;
instead a load writes only the rows of the files it replaces (under
``rows/load=<id>``) and a new version of a small registry that names, for every
replaced file, the load holding its current rows. The raw table is the base
table without the replaced files plus the registered rows. A file accepted
with no reports clears its rows by its registry entry alone, and one whose latest
version was rejected has an entry without a load and keeps its base rows. Nothing is
ever deleted, and an unfinished load is invisible until its registry version
is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import commit_version, exists, latest_version

RAW_COLUMNS = ["raw_data", "loaded_at", "source_file"]


class RawStore:
    """A raw table under ``root`` over the read-only ``base`` table.

    ``columns`` (default: the raw columns) lets the same layout keep any table
    whose rows belong to landing files through ``source_file``, such as an
    the staged reports of each file."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame, columns: list[str] | None = None):
        self.columns = list(columns or RAW_COLUMNS)
        self.spark, self.root, self.base = spark, root, base.select(*self.columns)

    def registry(self, before: int | None = None) -> DataFrame | None:
        """(file_key, landed_at, load) of the latest version of every file, as of
        a load; ``load`` is NULL where that version was rejected."""
        return latest_version(self.spark, f"{self.root}/files", before)

    def table(self, before: int | None = None) -> DataFrame:
        files = self.registry(before)
        if files is None:
            return self.base
        files = files.filter(F.col("load").isNotNull())
        # One row per file: sent to all tasks, so that the rows of the table stay where they are.
        kept = (self.base.join(F.broadcast(files.select(F.col("file_key").alias("source_file"))), "source_file", "left_anti")
                .select(*self.columns))
        if not exists(self.spark, f"{self.root}/rows"):
            return kept
        loaded = (self.spark.read.parquet(f"{self.root}/rows")
                  .join(F.broadcast(files.select(F.col("file_key").alias("source_file"), "load")), ["source_file", "load"], "left_semi"))
        return kept.unionByName(loaded.select(*self.columns))

    def replace(self, load: int, rows: DataFrame, files: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
        """Replace every file of ``files`` (file_key, landed_at) by ``rows``
        (raw rows of those files) as load ``load``, and give the files of
        ``rejected`` their base rows back; returns the new table.
        Repeating a load rewrites the same folders with the same rows."""
        rows.select(*self.columns).write.mode("overwrite").parquet(f"{self.root}/rows/load={load}")
        entries = files.select("file_key", "landed_at", F.lit(load).cast("bigint").alias("load")).distinct()
        if rejected is not None:
            entries = entries.unionByName(rejected.select("file_key", "landed_at", F.lit(None).cast("bigint").alias("load")))
        before = self.registry(before=load)
        after = entries if before is None else (
            before.join(entries.select("file_key"), "file_key", "left_anti").unionByName(entries))
        commit_version(after, f"{self.root}/files", load)
        return self.table()
