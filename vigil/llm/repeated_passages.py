"""Passages that occur in several documents, found by hashing lines and sentences.

Texts are cut at line breaks and sentence ends. Units that are equal after
lower-casing and collapsing white space share a digest; the occurrence that comes
first by document rank and position is kept, and later ones are marked. Marked
units that follow each other form a passage, together with the words around them
that also stand around the kept copy: a repeated passage often starts and ends
inside a sentence. It is removed if it is long enough to be more than a common phrase.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.sources.tables import read_table
from vigil.storage import materialize

UNIT = re.compile(r"[^\S\n]*+(?:([^.!?\s])[^.!?\n]*+[.!?]*+|[.!?\n]++|\Z)")  # without a group: what stands between units
WORD = re.compile(r"\S+")
LEAST_WORDS = 25


def units_of(text: str) -> Iterator[re.Match]:
    """The lines and sentences of a text that hold more than blanks and marks."""
    return (m for m in UNIT.finditer(text) if m[1])


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every unit of every text: its number, position in code points, words and digest."""
    names = ["rank", "doc_id", "unit", "start", "end", "words", "digest"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    for batch in batches:
        columns: list[list] = [[] for _ in names]
        for rank, doc_id, text in zip(*(batch[c].to_pylist() for c in ("rank", "doc_id", "text"))):
            for number, found in enumerate(units_of(text or "")):
                words = found[0].split()
                row = rank, doc_id, number, found.start(), found.end(), len(words), xxhash.xxh3_128_digest(" ".join(words).lower())
                for column, value in zip(columns, row):
                    column.append(value)
            if len(columns[0]) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
                columns = [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the unit before each wanted start of a unit, or after each wanted end."""
    names = ["doc_id", "place", "after", "border"]
    types = [pa.int64(), pa.int32(), pa.bool_(), pa.string()]
    for batch in batches:
        rows = []
        for doc_id, text, places in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "places"))):
            starts, ends = zip(*(m.span() for m in units_of(text)))
            for place, after in ((p["place"], p["after"]) for p in places):
                at = bisect_left(ends, place) + 1 if after else bisect_left(starts, place) - 1
                if 0 <= at < len(starts):
                    rows.append((doc_id, place, after, text[place:ends[at]] if after else text[starts[at]:place]))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)], names)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words next to a passage equal those next to its kept copy, and how many
    characters they take. A single word may be equal by chance, so it takes none."""
    for batch in batches:
        words, sizes = [], []
        for after, own, kept in zip(*(batch[c].to_pylist() for c in ("after", "border", "kept_border"))):
            found, others = list(WORD.finditer(own)), kept.lower().split()
            if not after:
                found, others = found[::-1], others[::-1]
            same = [m for m, _ in takewhile(lambda pair: pair[0][0].lower() == pair[1], zip(found, others))]
            words.append(len(same))
            sizes.append((same[-1].end() if after else len(own) - same[-1].start()) if len(same) > 1 else 0)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["run"], batch["after"], pa.array(words, pa.int32()), pa.array(sizes, pa.int32())],
                                         ["doc_id", "run", "after", "words", "size"])


def _shared_borders(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """For each run, the words and characters that it shares with its kept copy ``before`` and ``after`` it."""
    sides = materialize(runs.select("doc_id", "run", F.explode(F.array(
        F.struct(F.lit(False).alias("after"), F.col("start").alias("place"), F.col("first.kept_doc_id"), F.col("first.kept_start").alias("kept_place")),
        F.struct(F.lit(True).alias("after"), F.col("end").alias("place"), F.col("last.kept_doc_id"), F.col("last.kept_end").alias("kept_place")),
    )).alias("side")).select("doc_id", "run", "side.*"), "passage_sides")
    places = (sides.select("doc_id", "place", "after").unionAll(sides.select("kept_doc_id", "kept_place", "after")).distinct()
              .groupBy("doc_id").agg(F.collect_list(F.struct("place", "after")).alias("places")))
    borders = materialize(docs.select("doc_id", "text").join(places, "doc_id")
                          .mapInArrow(_borders, "doc_id long, place int, after boolean, border string"), "passage_borders")
    kept = borders.select(F.col("doc_id").alias("kept_doc_id"), F.col("place").alias("kept_place"), "after", F.col("border").alias("kept_border"))
    shared = (sides.join(kept, ["kept_doc_id", "kept_place", "after"]).join(borders, ["doc_id", "place", "after"])
              .select("doc_id", "run", "after", "border", "kept_border")
              .mapInArrow(_shared, "doc_id long, run int, after boolean, words int, size int").where("words > 0"))
    return shared.groupBy("doc_id", "run").agg(
        F.sum("words").alias("equal_words"), F.sum(F.when(F.col("size") > 0, F.col("words")).otherwise(0)).alias("more_words"),
        F.sum(F.when(~F.col("after"), F.col("size")).otherwise(0)).cast("int").alias("before"),
        F.sum(F.when(F.col("after"), F.col("size")).otherwise(0)).cast("int").alias("after"))


def repeated_passages(docs: DataFrame, rank: str = "doc_id", least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of at least ``least_words`` words that occurred before, in a document
    of lower ``rank`` (an integer column, nulls last) or earlier in the same text.
    A passage has at least one whole line or sentence, and may start and end inside others;
    a single equal word on a side counts for its length but is not part of it.

    ``docs`` needs ``doc_id`` (unique, not null), ``text`` and the rank column;
    other columns are ignored. Returns one row per passage to remove: ``doc_id``,
    ``start`` and ``end`` (code points in the original text, end exclusive),
    ``n_words``, and ``kept_doc_id``, the document that keeps the passage's first
    whole unit. Two passages may share words between them. Null, empty and blank texts have no units. An empty table gives an
    empty result."""
    ranked = docs.select(F.coalesce(F.col(rank), F.lit(2**63 - 1)).cast("long").alias("rank"), "doc_id", "text")
    units = ranked.mapInArrow(_units, "rank long, doc_id long, unit int, start int, end int, words int, digest binary")
    repeated = materialize(
        units.groupBy("digest").agg(F.min(F.struct("rank", "doc_id", "unit", "start", "end")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.unit").alias("kept_unit"),
                                F.col("first.start").alias("kept_start"), F.col("first.end").alias("kept_end")),
        "repeated_units")
    later = units.join(repeated, "digest").where("doc_id != kept_doc_id or unit != kept_unit")
    in_text = Window.partitionBy("doc_id").orderBy("unit")
    kept = F.struct("unit", "kept_doc_id", "kept_start", "kept_end")
    runs = materialize(
        later.withColumn("run", F.col("unit") - F.row_number().over(in_text)).groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"), F.min(kept).alias("first"), F.max(kept).alias("last")),
        "repeated_runs")
    more = lambda column: F.coalesce(column, F.lit(0))
    return (runs.join(_shared_borders(docs, runs), ["doc_id", "run"], "left")
            .where(F.col("n_words") + more("equal_words") >= least_words)
            .select("doc_id", (F.col("start") - more("before")).alias("start"), (F.col("end") + more("after")).alias("end"),
                    (F.col("n_words") + more("more_words")).alias("n_words"), F.col("first.kept_doc_id").alias("kept_doc_id")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            parts, at = [], 0
            for span in sorted(spans or [], key=lambda s: s["start"]):
                parts.append(text[at:span["start"]])
                at = max(at, span["end"])
            texts.append("".join([*parts, text[at:]]) if parts else text)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all documents, with the given passages cut out."""
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(_cut, "doc_id long, text string")


def passages_to_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all ``documents``; the lowest doc_id keeps its copy."""
    return repeated_passages(read_table(spark, folder, "documents"))
