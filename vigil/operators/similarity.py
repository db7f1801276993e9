"""Joining rows whose sets of terms are alike, and grouping rows through links.

Sets that share at least half of their terms have a term in common among the rarest
half of each, so only rows that meet there are compared (prefix filtering). Where very
many rows meet at one term they are cut into blocks, and each two blocks meet in a
cell of their own, so the comparisons of a crowded term are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import materialize

BLOCK_ROWS = 1000


def rarest_half(rows: DataFrame, terms: str) -> DataFrame:
    """``rows`` with ``meeting``: the terms of the array column ``terms`` that a set sharing
    at least half of the terms must share one of. Rare terms come first, so few rows meet."""
    counts = materialize(rows.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count("*").alias("n")), "term_counts")
    ordered = (rows.select("id", F.explode(terms).alias("term")).join(counts, "term")
               .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "term"))).alias("o")))
    half = F.floor(F.size("o") / 2).cast("int") + 1
    return rows.join(ordered.select("id", F.slice("o.term", F.lit(1), half).alias("meeting")), "id")


def _cells(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Repeat rows so that any two with equal ``keys`` meet in exactly one ``cell`` of bounded size."""
    crowded = materialize(rows.groupBy(*keys).count().where(F.col("count") > BLOCK_ROWS)
                          .select(*keys, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")), "crowded_terms")
    blocks = F.coalesce("blocks", F.lit(1))
    return (rows.join(crowded, keys, "left")
            .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("cell", F.struct(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))
            .drop("blocks", "other"))


def half_alike(rows: DataFrame, within: list[str], terms: str = "terms") -> DataFrame:
    """The pairs (``id``, ``other_id``; the smaller first) of rows with equal ``within`` columns
    that share at least half of the different terms that either has.

    ``rows`` needs a unique ``id`` and, in ``terms``, an array without repeats or NULLs. Rows
    without terms and those with a NULL in ``within`` are in no pair."""
    keys = [*within, "term"]
    sets = rows.where(F.size(terms) > 0).select("id", *within, F.col(terms).alias("terms"))
    meeting = materialize(rarest_half(sets, "terms").select("id", "terms", *within, F.explode("meeting").alias("term")), "meeting_terms")
    laid = materialize(_cells(meeting, keys), "meeting_rows")
    left = laid.select(*keys, "cell", "id", "terms", "block")
    right = laid.select(*keys, "cell", F.col("id").alias("other_id"), F.col("terms").alias("other_terms"), F.col("block").alias("other_block"))
    shared = F.size(F.array_intersect("terms", "other_terms"))
    once = (F.col("block") != F.col("other_block")) | (F.col("cell.a") == F.col("cell.b"))
    return (left.join(right, [*keys, "cell"])
            .where((F.col("id") < F.col("other_id")) & once & (3 * shared >= F.size("terms") + F.size("other_terms")))
            .select("id", "other_id").distinct())


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``first_id``, the smallest id it reaches, for every id in ``links`` (two columns
    of ids). Labels spread along links and jump ahead to the label's own label, so long
    chains need few steps; every step is stored."""
    a, b = links.columns
    both = materialize(links.union(links.select(b, a)).toDF("id", "near"), "links")
    labels = materialize(both.groupBy("id").agg(F.min("near").alias("near")).select("id", F.least("id", "near").alias("first_id")), "labels")
    while True:
        reached = both.join(labels.select(F.col("id").alias("near"), "first_id"), "near").groupBy("id").agg(F.min("first_id").alias("reached"))
        spread = materialize(labels.join(reached, "id").select("id", F.least("first_id", "reached").alias("next"), "first_id"), "spread_labels")
        ahead = spread.select(F.col("id").alias("next"), F.col("next").alias("further"))
        moved = materialize(spread.join(ahead, "next").select("id", F.col("further").alias("first_id"), (F.col("further") != F.col("first_id")).alias("moved")), "labels")
        if moved.where("moved").isEmpty():
            return moved.select("id", "first_id")
        labels = moved.select("id", "first_id")
