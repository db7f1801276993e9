"""General table operations: publishing, calendars, string aggregation,
group flags, previews and set operations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..storage import write_table

PARTS = ("day", "week", "month", "quarter", "year")


def publish(df: DataFrame, name: str, kind: str = "view") -> DataFrame:
    """Publish a result as a temporary view, or as a fully replaced table
    (a new version under the shared folder) that is also registered as a view."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        out = write_table(df, name)
        out.createOrReplaceTempView(name)
        return out
    raise ValueError(f"unknown kind {kind!r}")


def date_spine(spark: SparkSession, part: str, start: dt.date, end: dt.date) -> DataFrame:
    """Period starts from ``start`` every one ``part`` while before ``end``
    (end exclusive), with their 1-based index ``n``."""
    if part not in PARTS:
        raise ValueError(f"unknown part {part!r}")
    step = {"day": "1 DAY", "week": "7 DAYS", "month": "1 MONTH", "quarter": "3 MONTHS", "year": "1 YEAR"}[part]
    if end <= start:
        return spark.createDataFrame([], "date_value date, n int")
    seq = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {step}"))
    return (spark.range(1).select(F.posexplode(seq).alias("i", "date_value"))
            .filter(F.col("date_value") < F.lit(end))
            .select("date_value", (F.col("i") + 1).cast("int").alias("n")))


def listagg(df: DataFrame, keys: list[str], col: str, sep: str = ",", order_by: str | None = None,
            limit: int | None = None, alias: str = "listagg") -> DataFrame:
    """Per group: the values of ``col`` joined by ``sep`` in ``order_by`` order
    (default: the values themselves), optionally only the first ``limit``.
    With a limit each task keeps only its first values per group before the
    shuffle."""
    order = order_by or col
    rows = df.select(*keys, F.col(col).alias("_v"), F.col(order).alias("_o")).filter(F.col("_v").isNotNull())
    if limit is not None:
        w = Window.partitionBy(*keys).orderBy("_o", "_v")
        rows = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= limit)
    agg = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_o", "_v"))).alias("_a"))
    return agg.select(*keys, F.array_join(F.transform("_a", lambda s: s.getField("_v").cast("string")), sep).alias(alias))


def group_flags(df: DataFrame, keys: list[str], flags: dict[str, Column], any_values: list[str] = ()) -> DataFrame:
    """Per group: boolean ORs of ``flags`` and an arbitrary value of each
    column in ``any_values`` (meant for columns constant within a group)."""
    return df.groupBy(*keys).agg(*[F.bool_or(c).alias(n) for n, c in flags.items()],
                                 *[F.any_value(c).alias(c) for c in any_values])


def preview(df: DataFrame, n: int, *order: str) -> DataFrame:
    """The first ``n`` rows in ``order`` (each task keeps its own first ``n``)."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def set_ops(a: DataFrame, b: DataFrame, op: str) -> DataFrame:
    """``union_all`` keeps every row; ``intersect`` and ``except`` are distinct."""
    if op == "union_all":
        return a.unionByName(b)
    if op == "intersect":
        return a.intersect(b.select(*a.columns))
    if op == "except":
        return a.subtract(b.select(*a.columns))
    raise ValueError(f"unknown op {op!r}")


def insert_overwrite(target: DataFrame, batch: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The whole table replaced by the batch; with ``columns`` only those are
    filled and the other target columns are NULL."""
    cols = columns or target.columns
    types = dict(target.dtypes)
    return batch.select(*[F.col(c).cast(types[c]).alias(c) if c in cols else F.lit(None).cast(types[c]).alias(c)
                          for c in target.columns])


def running_totals(rows: DataFrame, time: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``total_<column>`` for each of ``columns`` (whole numbers): its sum over
    all rows up to this one in the order of ``time``, which is unique and not NULL.

    Sums run within each month, and one short list of the months' totals adds those
    before, so no task orders all rows."""
    totals = [f"total_{c}" for c in columns]
    rows = rows.withColumn("_month", F.trunc(time, "month"))
    in_month = Window.partitionBy("_month").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    months = rows.groupBy("_month").agg(*[F.sum(c).alias(c) for c in columns]).agg(
        F.collect_list(F.struct("_month", *columns)).alias("months"))
    before = lambda m, c: F.aggregate(F.filter("months", lambda o: o["_month"] < m["_month"]), F.lit(0).cast("bigint"),
                                      lambda total, o: total + F.coalesce(o[c], F.lit(0)))
    earlier = months.select(F.inline(F.transform("months", lambda m: F.struct(
        m["_month"].alias("_month"), *[before(m, c).alias(f"_before_{c}") for c in columns]))))
    return (rows.select("*", *[F.coalesce(F.sum(c).over(in_month), F.lit(0)).alias(t) for c, t in zip(columns, totals)]).join(earlier, "_month")
            .withColumns({t: F.col(t) + F.col(f"_before_{c}") for c, t in zip(columns, totals)})
            .drop("_month", *[f"_before_{c}" for c in columns]))
