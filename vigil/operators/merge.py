"""Incremental table maintenance: functions from (target, batch) to the new table.

Plain Parquet has no MERGE or DELETE, so each strategy states the new table
as a relational expression (anti join plus union, or a full outer join) and
the caller writes it as a new table version. Joins are on the merge key only;
Spark's adaptive execution picks a broadcast when the batch turns out small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import wall_clock


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def upsert(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Matched rows take every column of the batch, new keys are inserted,
    nothing is deleted. The batch must hold one row per key."""
    k = _keys(keys)
    kept = target.join(batch.select(*k).distinct(), k, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def merge_columns(target: DataFrame, batch: DataFrame, keys, *, update: list[str] | None = None,
                  exclude: list[str] | None = None, null_safe: bool = False,
                  predicates: list[Column] | None = None) -> DataFrame:
    """Merge updating only some columns of matched rows: ``update`` lists them,
    or ``exclude`` lists the columns to keep (not both). New keys are inserted
    whole; target rows without a match stay. ``null_safe`` matches a single
    key NULL to NULL. ``predicates`` are extra match conditions over the
    aliases ``t`` (target) and ``b`` (batch); a pair failing them is no match."""
    k = _keys(keys)
    if update is not None and exclude is not None:
        raise ValueError("give update or exclude, not both")
    cols = target.columns
    if update is None:
        update = [c for c in cols if c not in k and c not in (exclude or [])]
    t = target.alias("t").withColumn("_t", F.lit(True))
    b = batch.alias("b").withColumn("_b", F.lit(True))
    if null_safe:
        if len(k) != 1:
            raise ValueError("null-safe matching takes a single key")
        cond = F.col(f"t.{k[0]}").eqNullSafe(F.col(f"b.{k[0]}"))
    else:
        cond = None
        for c in k:
            e = F.col(f"t.{c}") == F.col(f"b.{c}")
            cond = e if cond is None else cond & e
    for extra in predicates or []:
        cond = cond & extra
    j = t.join(b, cond, "full_outer")
    matched = F.col("_t").isNotNull() & F.col("_b").isNotNull()
    only_b = F.col("_t").isNull()

    def pick(c: str) -> Column:
        if c in k:
            return F.coalesce(F.col(f"t.{c}"), F.col(f"b.{c}")).alias(c)
        if c in update:
            return F.when(matched | only_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
        return F.when(only_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c)

    if null_safe:
        key_col = F.when(only_b, F.col(f"b.{k[0]}")).otherwise(F.col(f"t.{k[0]}")).alias(k[0])
        return j.select(*[key_col if c == k[0] else pick(c) for c in cols])
    return j.select(*[pick(c) for c in cols])


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """All batch rows added to the target."""
    return target.unionByName(batch.select(*target.columns))


def delete_insert(target: DataFrame, batch: DataFrame, keys, predicate: Column | None = None) -> DataFrame:
    """Delete target rows whose key occurs in the batch (and that meet
    ``predicate``), then insert the whole batch, duplicates included."""
    k = _keys(keys)
    hit = target.join(batch.select(*k).distinct().withColumn("_hit", F.lit(True)), k, "left")
    drop = F.col("_hit").isNotNull()
    if predicate is not None:
        drop = drop & F.coalesce(predicate, F.lit(False))
    return hit.filter(~drop).select(*target.columns).unionByName(batch.select(*target.columns))


def replace_where(target: DataFrame, batch: DataFrame, predicate: Column) -> DataFrame:
    """Delete target rows matching ``predicate`` and insert the batch."""
    return target.filter(~F.coalesce(predicate, F.lit(False))).unionByName(batch.select(*target.columns))


def microbatch(target: DataFrame, source: DataFrame, time_col: Column, start, end) -> DataFrame:
    """Replace the event-time slice [start, end): target rows in it are removed
    and the source rows in it inserted. NULL times are in no slice."""
    def bound(v) -> Column:
        return wall_clock(v) if isinstance(v, dt.datetime) else F.lit(v)

    def in_slice(c: Column) -> Column:
        return (c >= bound(start)) & (c < bound(end))
    return replace_where(target, source.filter(in_slice(time_col)), in_slice(time_col))


SCHEMA_MODES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


def evolve_schema(target: DataFrame, batch: DataFrame, mode: str = "ignore") -> tuple[DataFrame, DataFrame]:
    """Bring target and batch to a common schema before a merge.

    ``ignore`` drops batch columns the target lacks; ``fail`` raises on any
    difference; ``append_new_columns`` adds the batch's new columns to the
    target (NULL there); ``sync_all_columns`` makes the target's columns those
    of the batch, adding, dropping and retyping. Target columns missing from
    the batch are NULL in the batch."""
    if mode not in SCHEMA_MODES:
        raise ValueError(f"unknown mode {mode!r}")
    tt = {f.name: f.dataType for f in target.schema.fields}
    bt = {f.name: f.dataType for f in batch.schema.fields}
    new = [c for c in batch.columns if c not in tt]
    gone = [c for c in target.columns if c not in bt]
    retyped = [c for c in batch.columns if c in tt and tt[c] != bt[c]]
    if mode == "fail" and (new or gone or retyped):
        raise ValueError(f"schema change: new {new}, missing {gone}, retyped {retyped}")
    if mode in ("ignore", "fail"):
        cols = target.columns
    elif mode == "append_new_columns":
        cols = target.columns + new
    else:
        cols = batch.columns
    types = {**tt, **({c: bt[c] for c in batch.columns} if mode == "sync_all_columns" else {c: bt[c] for c in new})}

    def shape(df: DataFrame, have: dict[str, T.DataType]) -> DataFrame:
        return df.select(*[(F.col(c).cast(types[c]) if have[c] != types[c] else F.col(c)).alias(c)
                           if c in have else F.lit(None).cast(types[c]).alias(c) for c in cols])

    return shape(target, tt), shape(batch, bt)
