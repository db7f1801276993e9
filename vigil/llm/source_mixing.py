"""Training mixes that meet a target number of words per source.

Sources share the words of the corpus by weight, up to a number of epochs each.
Every document is then taken as often as its source's target asks for, and each
copy gets a training position: the source's weight varies over training by a
linear schedule, its integral is the demand for the source's words, and a copy
stands where that demand reaches the words taken before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.sources.tables import read_table
from vigil.storage import materialize

MOST_EPOCHS = 3
SLOTS = 4096


def source_targets(sources: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    All sizes together are shared by weight; a share above ``most_epochs`` times
    the source's size stops there and the excess is shared again. In order of
    (limit / weight), the sources that stop come first, so one running sum finds
    the level at which the others meet."""
    cap = (F.col("source_size") * most_epochs).cast("double")
    whole, before = Window.partitionBy(), Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    levels = sources.withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight")).withColumn("level", level)
    meets = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(whole)["level"]
    return (levels.withColumn("target", F.coalesce(F.least("cap", meets * F.col("weight")), F.col("cap")))
            .drop("cap", "full_at", "level"))


def demand_time(share, tilt):
    """When, between 0 and 1, a source has given ``share`` of its words if its
    weight runs from ``1 - tilt`` to ``1 + tilt`` times its mean."""
    start = 1 - tilt
    return F.when(F.abs(tilt) < 1e-9, share).otherwise((F.sqrt(start * start + 4 * tilt * share) - start) / (2 * tilt))


def mix_sources(docs: DataFrame, weights: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Decide how much of each document a training mix takes, and when.

    ``docs`` needs ``doc_id`` (unique, not null), ``source`` and ``text``; other
    columns are ignored. ``weights`` has one row per source (null is a source of
    its own): ``source``, ``weight`` (positive) and ``tilt`` (from -1, early in
    training, to 1, late). Returns per document: ``doc_id``, ``size`` (words; 0
    for null), ``source_size``, ``target`` (words to take from its source),
    ``taken`` (words taken, repeats counted) and ``positions``, the time between
    0 and 1 of each copy. The last copy at a source's target is cut to meet it;
    rows come in order of their first position. Reruns give the same mix. An
    empty table gives an empty result."""
    sizes = materialize(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("draw")).withColumn("slot", F.shiftrightunsigned("draw", 64 - SLOTS.bit_length() + 1)), "document_sizes")
    slots = materialize(sizes.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "slot_sizes")
    sources = (slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")).alias("s")
               .join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", "weight", "tilt"))
    by_slot = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = materialize(
        slots.withColumn("before_slot", F.coalesce(F.sum("slot_size").over(by_slot), F.lit(0))).alias("o")
        .join(source_targets(sources, most_epochs).alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
        .select("o.source", "o.slot", "before_slot", "source_size", "target", "tilt"), "slots")

    in_slot = Window.partitionBy("source", "slot").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    to_take = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(to_take / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    placed = (sizes.withColumn("in_slot", F.coalesce(F.sum("size").over(in_slot), F.lit(0))).alias("d")
              .join(slots.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.slot") == F.col("o.slot")))
              .select("doc_id", "size", "source_size", "target", "tilt", (F.col("before_slot") + F.col("in_slot")).alias("before"),
                      epochs.alias("epochs"), to_take.alias("to_take"))
              .withColumn("part", F.greatest(F.lit(0), F.least("size", F.col("to_take") - F.col("epochs") * F.col("source_size") - F.col("before")))))
    copies = F.col("epochs") + F.when(F.col("part") > 0, 1).otherwise(0)
    position = lambda k: demand_time((k * F.col("source_size") + F.col("before")) / F.col("to_take"), F.col("tilt"))
    positions = F.when((copies > 0) & (F.col("size") > 0), F.transform(F.sequence(F.lit(0).cast("long"), copies - 1), lambda k: F.abs(position(k))))
    return (placed.select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"),
                          F.coalesce(positions, F.array().cast("array<double>")).alias("positions"))
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))


def training_rows(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix in training order: one row per copy, with all
    columns of ``docs`` and ``position``.

    Documents stay whole: the copy that meets its source's target is there if the
    mix takes at least half of its words. ``docs`` needs ``doc_id`` (unique, not
    null) and no ``position`` of its own, which would be replaced. Documents
    without words, null texts included, have no copies. Other columns may hold
    anything. An empty table gives an empty result."""
    copies = mix.where("size > 0").select(
        "doc_id", F.expr("slice(positions, 1, cast((2 * taken + size) div (2 * size) as int))").alias("positions"))
    columns = [c for c in docs.columns if c.lower() != "position"]
    rows = docs.select("doc_id", F.struct(*columns).alias("document")).join(copies, "doc_id")
    return (rows.select("document", F.explode("positions").alias("position")).select("document.*", "position")
            .orderBy("position", "doc_id"))


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources in order of code points, null
    last. Light sources come early in training and heavy ones late."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return (docs.select("source").distinct().withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
            .withColumn("tilt", (F.col("weight") - 2) * 0.5))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all ``documents`` by rotating source weights."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, rotating_weights(docs))
