"""The fact stored as a base table plus month-level replacements.

An incremental merge touches few months: those of the new rows and those
still holding older versions of the merged reports (a correction can move a
report to another month). ``FactStore`` writes the new contents of only
those months under ``rows/load=<id>`` and a new registry version naming, per
replaced month, the load that holds it. The fact is the base table without
the replaced months plus the registered rows. Month -1 holds reports without
a date key. Nothing is deleted, and an unfinished merge is invisible until its
registry version is committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..storage import commit_version, exists, latest_version, materialize

MONTH = "month_key"


def month_key(date_key: Column) -> Column:
    """yyyyMM of a yyyyMMdd key, -1 when the key is NULL."""
    return F.coalesce((date_key / 100).cast("int"), F.lit(-1))


class FactStore:
    """A fact under ``root``: ``base`` (partitioned by month) plus month
    replacements. Rows are rebalanced by month before the base is written, so a
    month gets few files, and a large month several."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str):
        self.spark, self.root = spark, root
        self.schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        self.columns = self.schema.fieldNames()

    @classmethod
    def create(cls, df: DataFrame, root: str) -> "FactStore":
        """Start a store from a full build, written partitioned by month."""
        df.withColumn(MONTH, month_key(F.col("date_key"))).hint("rebalance", MONTH).write.mode("overwrite") \
            .partitionBy(MONTH).parquet(f"{root}/base")
        return cls(df.sparkSession, root, df.schema)

    def _base(self) -> DataFrame:
        schema = T.StructType(self.schema.fields + [T.StructField(MONTH, T.IntegerType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/base")

    def registry(self, before: int | None = None) -> DataFrame | None:
        return latest_version(self.spark, f"{self.root}/months", before)

    def table(self, before: int | None = None, with_month: bool = False) -> DataFrame:
        months = self.registry(before)
        base = self._base()
        if months is not None:
            base = base.join(F.broadcast(months.select(MONTH)), MONTH, "left_anti")
            if exists(self.spark, f"{self.root}/rows"):
                loaded = self.spark.read.parquet(f"{self.root}/rows").join(F.broadcast(months), [MONTH, "load"], "left_semi")
                base = base.select(*self.columns, MONTH).unionByName(loaded.select(*self.columns, MONTH))
        cols = self.columns + ([MONTH] if with_month else [])
        return base.select(*cols)

    def upsert(self, load: int, batch: DataFrame, key: str = "event_key",
               replaced_keys: DataFrame | None = None) -> DataFrame:
        """Merge ``batch`` (one row per key) as load ``load``: matched keys take
        the batch row, new keys are inserted, nothing else changes. With
        ``replaced_keys`` every row of those keys is replaced by the batch's
        rows for them, so a key absent from the batch is removed."""
        target = self.table(before=load, with_month=True)
        batch = batch.select(*self.columns).withColumn(MONTH, month_key(F.col("date_key")))
        keys = batch.select(key) if replaced_keys is None else replaced_keys.select(key)
        moved = target.join(keys, key, "left_semi").select(MONTH)
        touched = materialize(batch.select(MONTH).unionByName(moved).distinct(), "touched_months")
        kept = target.join(F.broadcast(touched), MONTH, "left_semi").join(keys, key, "left_anti")
        return self.replace(load, kept.unionByName(batch), touched)

    def merge(self, load: int, batch: DataFrame, merge_fn, key: str = "event_key") -> DataFrame:
        """Apply any merge strategy ``merge_fn(target, batch)`` (such as
        ``merge.delete_insert`` or ``merge.merge_columns``) as load ``load``,
        rewriting only the months it can change: those of the batch rows and
        those holding rows of the batch's keys. The strategy sees the target
        restricted to those months, which is all it can touch."""
        target = self.table(before=load, with_month=True)
        months_of_batch = batch.select(month_key(F.col("date_key")).alias(MONTH))
        moved = target.join(batch.select(key).distinct(), key, "left_semi").select(MONTH)
        touched = months_of_batch.unionByName(moved).distinct()
        scope = target.join(touched, MONTH, "left_semi").select(*self.columns)
        merged = merge_fn(scope, batch.select(*self.columns))
        return self.replace(load, merged.withColumn(MONTH, month_key(F.col("date_key"))), touched)

    def replace_slice(self, load: int, source: DataFrame, first_key: int, end_key: int) -> DataFrame:
        """Replace the date-key slice [first_key, end_key) by the source rows in
        it; rows of the overlapping months outside the slice stay."""
        target = self.table(before=load, with_month=True)
        in_slice = (F.col("date_key") >= first_key) & (F.col("date_key") < end_key)
        months = self.spark.range(first_key // 100, (end_key - 1) // 100 + 1).select(F.col("id").cast("int").alias(MONTH))
        months = months.filter((F.col(MONTH) % 100 >= 1) & (F.col(MONTH) % 100 <= 12))
        kept = target.join(months, MONTH, "left_semi").filter(~F.coalesce(in_slice, F.lit(False)))
        added = source.select(*self.columns).filter(in_slice).withColumn(MONTH, month_key(F.col("date_key")))
        return self.replace(load, kept.unionByName(added), months)

    def replace(self, load: int, rows: DataFrame, months: DataFrame) -> DataFrame:
        """Make ``rows`` the whole content of ``months`` as load ``load``."""
        rows.select(*self.columns, MONTH).write.mode("overwrite").parquet(f"{self.root}/rows/load={load}")
        entries = months.select(MONTH).distinct().withColumn("load", F.lit(load).cast("bigint"))
        before = self.registry(before=load)
        after = entries if before is None else (
            before.join(entries.select(MONTH), MONTH, "left_anti").unionByName(entries))
        commit_version(after, f"{self.root}/months", load)
        return self.table()
