"""Versioned history (type-2 slowly changing dimension) of a keyed table.

A version row carries ``valid_from``, ``valid_to`` (NULL while open),
``updated_at`` and ``scd_id``, the MD5 of key and ``valid_from``. A whole
history is built with one window per key over its loads, which are few per
key however large the table; an existing history is advanced by joining its
open rows to a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import wall_clock, wall_clock_text



def scd_id(key: Column, valid_from: Column) -> Column:
    """MD5 of the key and the version start written as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    return F.md5(F.concat(key, F.lit("|"), wall_clock_text(valid_from)).cast("binary"))


def _changed(cols: list[str], prev: str = "_prev") -> Column:
    cond = None
    for c in cols:
        e = ~F.col(c).eqNullSafe(F.col(f"{prev}_{c}"))
        cond = e if cond is None else cond | e
    return cond


def build_history(versions: DataFrame, key: str, time_col: str, columns: list[str],
                  check: list[str] | None = None) -> DataFrame:
    """History from all versions of every key (one row per key and time).

    With ``check`` a row opens a new version only if it is the key's first or
    differs from the previous row in a checked column (NULL equals NULL); a
    row equal to its predecessor also equals the open version, so comparing
    neighbours suffices."""
    w = Window.partitionBy(key).orderBy(time_col)
    rows = versions
    if check:
        prev = [F.lag(c).over(w).alias(f"_prev_{c}") for c in check]
        rows = (rows.select("*", *prev, F.lag(time_col).over(w).alias("_prev_t"))
                .filter(F.col("_prev_t").isNull() | _changed(check))
                .select(key, time_col, *columns))
    w2 = Window.partitionBy(key).orderBy(time_col)
    return rows.select(
        scd_id(F.col(key), F.col(time_col)).alias("scd_id"), key, *columns,
        F.col(time_col).alias("updated_at"), F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(w2).alias("valid_to"))


def history_initial(snapshot: DataFrame, key: str, time_col: str, columns: list[str],
                    open_until=None) -> DataFrame:
    """A new history: every snapshot row opens a version. Open versions end at
    NULL, or at the sentinel time ``open_until`` when given."""
    return snapshot.select(scd_id(F.col(key), F.col(time_col)).alias("scd_id"), key, *columns,
                           F.col(time_col).alias("updated_at"), F.col(time_col).alias("valid_from"),
                           wall_clock(open_until).alias("valid_to"))


def history_apply(history: DataFrame, snapshot: DataFrame, key: str, time_col: str, columns: list[str],
                  check: list[str] | None = None) -> DataFrame:
    """Advance a history by one snapshot (one row per key).

    Timestamp strategy: a snapshot row later than the open version closes it
    and opens a new one. Check strategy (``check`` given): additionally a
    checked column must differ. New keys open their first version."""
    open_rows = history.filter(F.col("valid_to").isNull())
    s = snapshot.select(key, time_col, *columns)
    j = open_rows.select(key, F.col("valid_from").alias("_of"), *[F.col(c).alias(f"_prev_{c}") for c in columns]) \
        .join(s, key, "right")
    newer = F.col("_of").isNull() | (F.col(time_col) > F.col("_of"))
    if check:
        newer = F.col("_of").isNull() | ((F.col(time_col) > F.col("_of")) & _changed(check))
    opening = j.filter(newer)
    closes = opening.filter(F.col("_of").isNotNull()).select(key, F.col("_of").alias("valid_from"),
                                                            F.col(time_col).alias("_close"))
    hist = history.join(closes, [key, "valid_from"], "left").select(
        *[c for c in history.columns if c != "valid_to"],
        F.coalesce(F.col("valid_to"), F.col("_close")).alias("valid_to"))
    added = history_initial(opening.select(key, time_col, *columns), key, time_col, columns)
    return hist.select(*history.columns).unionByName(added.select(*history.columns))


def advance_open_versions(open_versions: DataFrame, source: DataFrame, key: str, columns: list[str], at, *, time_col: str = "loaded_at",
                          check: list[str] | None = None, all_changed: bool = False, mark_deleted: bool = False) -> DataFrame:
    """What becomes of the open versions in one run at time ``at``: those that stay open,
    those closed now, and the versions added.

    ``source`` has one row per key. Without ``check`` a source row later than the open
    version (by ``time_col``) takes over from its own time on. With ``check`` one that differs in a
    checked column (NULL equal to NULL), or every one if ``all_changed``, takes over from ``at`` on.
    ``mark_deleted`` closes open versions without a source row and adds a copy with
    ``is_deleted`` 'True', once. One join, whatever the length of the history."""
    old, new, moment = F.col("_old"), F.col("_new"), wall_clock(at)
    both = (open_versions.select(F.col(key).alias("_key"), F.struct(*open_versions.columns).alias("_old"))
            .join(source.select(F.col(key).alias("_key"), F.struct(key, time_col, *columns).alias("_new")), "_key", "full"))
    if check:
        start, differs = moment, F.lit(all_changed)
        for c in check:
            differs = differs | ~old.getField(c).eqNullSafe(new.getField(c))
    else:
        start, differs = new.getField(time_col), new.getField(time_col) > old.getField("valid_from")
    taken_over = old.isNotNull() & new.isNotNull() & differs
    gone = old.isNotNull() & new.isNull() & (old.getField("is_deleted") == "False") if mark_deleted else F.lit(False)

    def row(base: Column, **values: Column) -> Column:
        return F.struct(*[(values[c] if c in values else base.getField(c)).alias(c) for c in open_versions.columns])

    opened = {"updated_at": start, "valid_from": start, "valid_to": wall_clock(None), "scd_id": scd_id(new.getField(key), start)}
    marked = {"updated_at": moment, "valid_from": moment, "valid_to": wall_clock(None), "scd_id": scd_id(old.getField("scd_id"), moment)}
    if "is_deleted" in open_versions.columns:
        opened["is_deleted"], marked["is_deleted"] = F.lit("False"), F.lit("True")
    rows = F.array(
        F.when(old.isNotNull(), row(old, valid_to=F.when(taken_over, start).when(gone, moment))),
        F.when(new.isNotNull() & (old.isNull() | taken_over), row(new, **opened)),
        F.when(gone, row(old, **marked)))
    return both.select(F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("_row")).select("_row.*")


def invalidate_missing(history: DataFrame, source_keys: DataFrame, key: str, at) -> DataFrame:
    """Close every open version whose key is absent from the source at ``at``."""
    gone = (history.filter(F.col("valid_to").isNull()).select(key, "valid_from")
            .join(source_keys.select(key).distinct(), key, "left_anti")
            .withColumn("_close", wall_clock(at)))
    return history.join(gone, [key, "valid_from"], "left").select(
        *[c for c in history.columns if c != "valid_to"],
        F.coalesce(F.col("valid_to"), F.col("_close")).alias("valid_to")).select(*history.columns)


def tombstones(history: DataFrame, source_keys: DataFrame, key: str, at) -> DataFrame:
    """The ``new_record`` variant: close missing keys and add a row marking the deletion.
    Keys already marked as deleted are left alone, so it can run on its own result."""
    marked = F.coalesce(F.col("is_deleted"), F.lit(False)) if "is_deleted" in history.columns else F.lit(False)
    flagged, history = history.withColumn("is_deleted", marked), history.drop("is_deleted")
    deleted = flagged.filter("is_deleted and valid_to is null").select(key)
    gone = (history.filter(F.col("valid_to").isNull())
            .join(source_keys.select(key).union(deleted).distinct(), key, "left_anti"))
    closed = invalidate_missing(flagged, source_keys.select(key).union(deleted), key, at)
    marks = gone.select(*[F.col(c) for c in history.columns if c not in ("scd_id", "valid_from", "valid_to", "updated_at")],
                        wall_clock(at).alias("valid_from"),
                        wall_clock(at).alias("updated_at"),
                        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    marks = marks.withColumn("scd_id", scd_id(F.col(key), F.col("valid_from"))).withColumn("is_deleted", F.lit(True))
    return closed.unionByName(marks.select(*closed.columns))
