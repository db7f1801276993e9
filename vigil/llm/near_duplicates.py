"""Near-duplicate documents by MinHash bands and odd sketches.

Every document becomes the set of its word shingles. Documents with equal sets
form a class and go on as one row. MinHash bands bring similar classes into
common buckets. There, odd sketches (parity bitmaps of the MinHash samples,
whose XOR counts the samples that differ) estimate similarities, and a spanning
tree of the most similar classes of each bucket is checked on the full sets, so a
group of n close copies costs about n checks. The trees also join everything that
might be similar into families. Where a family is left with several components,
their members are compared in full, in bounded cells that return no pairs but
only which components meet. No link between components is lost. See Mitzenmacher, Pagh and Pham, "Efficient estimation for high
similarities using odd sketches" (2014).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.components import components
from vigil.llm.groups import cells, complete_groups, fixed_bytes
from vigil.llm.words import mix, shingle_sets, text_slices
from vigil.sources.tables import read_table
from vigil.storage import materialize

BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 256
BUCKET_ROWS = 4096
FAMILY_ROWS = 512
COLUMNS = 4096
_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_SALTS = mix(np.arange(1001, 1001 + SAMPLES, dtype=np.uint64))[:, None]


def _signatures(width: int):
    """Set size, set digest, band keys and odd sketch of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                values, first = shingle_sets(part["text"], width)
                sizes, full = np.diff(first), np.flatnonzero(np.diff(first))
                mins = np.zeros((SAMPLES, len(full)), np.uint64)
                digests = np.zeros((len(sizes), 2), np.uint64)
                if len(full):
                    starts = first[full]
                    for k, factor in enumerate(_FACTORS):
                        mins[k] = np.minimum.reduceat(values * factor, starts)
                    for k in range(2):
                        digests[full, k] = np.add.reduceat(mix(values ^ _SALTS[k]), starts)
                samples = mix(mins ^ _SALTS)
                keys = np.zeros((len(full), BANDS), np.uint64)
                for band in range(BANDS):
                    keys[:, band] = mix(samples[band * ROWS:(band + 1) * ROWS].sum(axis=0) + np.uint64(band))
                bits = (samples >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)).astype(np.int64)
                odd = np.bincount((bits + np.arange(len(full)) * SKETCH_BITS).ravel(), minlength=len(full) * SKETCH_BITS) & 1
                sketches = np.packbits(odd.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)
                place = np.full(len(sizes), -1)
                place[full] = np.arange(len(full))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(sizes, pa.int64()), pa.array([d.tobytes() for d in digests], pa.binary()),
                    pa.array([None if p < 0 else keys[p].view(np.int64) for p in place], pa.list_(pa.int64())),
                    pa.array([None if p < 0 else sketches[p].tobytes() for p in place], pa.binary()),
                ], ["doc_id", "n_shingles", "digest", "bands", "sketch"])
    return run


def most_differing_bits(similarity: float, deviations: float = 4.0) -> float:
    """The XOR count that two sets of at least this similarity stay below but
    for a chance of about 1 in 30,000 (``deviations`` standard deviations)."""
    spread = np.sqrt(similarity * (1 - similarity) / SAMPLES)
    differing = 2 * SAMPLES * min(1.0, 1 - similarity + deviations * spread)
    expected = SKETCH_BITS * (1 - (1 - 2 / SKETCH_BITS) ** differing) / 2
    return float(expected + deviations * np.sqrt(SKETCH_BITS) / 4)


def _tree(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (from, to, differing bits) of a tree over all rows that joins each
    to its most similar ones (Prim's algorithm)."""
    n = len(sketches)
    near, by = np.full(n, SKETCH_BITS + 1), np.zeros(n, np.int64)
    out, left, at = np.zeros((3, n - 1), np.int64), np.ones(n, bool), 0
    for step in range(n - 1):
        left[at] = False
        bits = np.bitwise_count(sketches ^ sketches[at]).sum(axis=1)
        closer = left & (bits < near)
        near[closer], by[closer] = bits[closer], at
        at = int(np.argmin(np.where(left, near, SKETCH_BITS + 2)))
        out[:, step] = by[at], at, near[at]
    return out[0], out[1], out[2]


def _trees(most_bits: float):
    """Pairs to check: a tree of the most similar classes of each cell of a
    bucket, without the links that are surely not similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in complete_groups(batches, ["band", "cell"]):
            ids, sketches = table["id"].to_numpy(), fixed_bytes(table["sketch"], SKETCH_BITS // 64, np.uint64)
            rows = np.diff(starts)
            two = starts[:-1][rows == 2]
            found = [(two, two + 1, np.bitwise_count(sketches[two] ^ sketches[two + 1]).sum(axis=1))]
            for a, b in zip(starts[:-1][rows > 2].tolist(), starts[1:][rows > 2].tolist()):
                left, right, bits = _tree(sketches[a:b])
                found.append((left + a, right + a, bits))
            left, right, bits = (np.concatenate(x) for x in zip(*found))
            left, right = ids[left[bits <= most_bits]], ids[right[bits <= most_bits]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right))], ["a", "b"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                values, first = shingle_sets(part["text"], width)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(
                    [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())], ["id", "members"])
    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch["members_a"], batch["members_b"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                good.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
    return run


def _shared(members: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common."""
    owner = np.repeat(np.arange(len(members)), [len(m) for m in members])
    values, column, times = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
    common = np.flatnonzero(times > 1)
    place = np.full(len(values), -1)
    place[common] = np.arange(len(common))
    column, shared = place[column], np.zeros((len(members), len(members)), np.float32)
    for first in range(0, len(common), COLUMNS):
        here = (column >= first) & (column < first + COLUMNS)
        has = np.zeros((len(members), min(COLUMNS, len(common) - first)), np.float32)
        has[owner[here], column[here] - first] = 1
        shared += has @ has.T
    return shared


def _meetings(percent: int):
    """Within each cell of a family, links that join components which meet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in complete_groups(batches, ["family", "cell"]):
            found = [(np.empty(0, np.int64),) * 2]
            components = table["component"].to_numpy()
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                own = components[a:b]
                if (own == own[0]).all():
                    continue
                members = [np.frombuffer(m.as_buffer(), np.uint64) for m in table["members"].slice(a, b - a)]
                size, shared = np.array([len(m) for m in members]), _shared(members).astype(np.int64)
                linked = (100 * shared >= percent * (size + size[:, None] - shared)) & (own != own[:, None])
                reached, (_, which) = own, np.unique(own, return_inverse=True)
                while linked.any():  # until every component knows the smallest one it reaches
                    further = np.minimum(reached, np.where(linked, reached, np.iinfo(np.int64).max).min(axis=1))
                    least = np.full(which.max() + 1, np.iinfo(np.int64).max)
                    np.minimum.at(least, which, further)
                    if (least[which] == reached).all():
                        break
                    reached = least[which]
                found.append((own[reached != own], reached[reached != own]))
            left, right = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])
    return run


def _family_cells(families: DataFrame) -> DataFrame:
    """Members of families with several components, laid out so that each two of
    different components share a cell of at most about ``2 * FAMILY_ROWS`` rows.

    The largest component of a family need not be compared with itself: its
    blocks meet only those of the other members."""
    sizes = families.groupBy("family", "component").count()
    largest = sizes.groupBy("family").agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("all")).where("all > main.count")
    blocks = lambda rows: F.ceil(rows / FAMILY_ROWS).cast("int")
    open_families = materialize(largest.select(
        "family", F.col("main.component").alias("main"), blocks(F.col("all") - F.col("main.count")).alias("others"),
        blocks(F.col("main.count")).alias("mains")), "open_families")
    is_main, draw = F.col("component") == F.col("main"), F.xxhash64("id")
    return (families.join(open_families, "family")
            .withColumn("block", F.when(is_main, F.col("others") + F.pmod(draw, F.col("mains"))).otherwise(F.pmod(draw, F.col("others"))))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(is_main, 0).otherwise(F.col("mains")))))
            .select("id", "family", "component",
                    (F.least("block", "other") * (F.col("others") + F.col("mains")) + F.greatest("block", "other")).alias("cell")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by a Jaccard
    similarity of at least ``percent`` / 100 between their sets of ``width``-word shingles.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id``
    (smallest doc_id of the group) and ``kept`` (whether this document is it).
    A text with fewer than ``width`` words has one shingle of all its words. A
    null text or one without words has an empty set and stays alone. An empty
    table gives an empty result."""
    docs = docs.select("doc_id", "text")
    seen = materialize(docs.mapInArrow(
        _signatures(width), "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"), "signatures")
    classes = materialize(
        seen.where("n_shingles > 0").groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
             F.first("sketch").alias("sketch")), "shingle_classes")
    buckets = classes.select("id", "n_shingles", "sketch", F.explode("bands").alias("band"))
    pairs = materialize(cells(buckets, ["band"], "id", BUCKET_ROWS).mapInArrow(
        _trees(most_differing_bits(percent / 100)), "a long, b long").distinct(), "candidate_pairs")
    ids = materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "candidate_ids")
    sets = materialize(docs.join(ids, "doc_id", "left_semi").mapInArrow(_sets(width), "id long, members binary"), "shingle_sets")
    links = materialize(pairs.join(sets.toDF("a", "members_a"), "a").join(sets.toDF("b", "members_b"), "b")
                        .mapInArrow(_similar(percent), "a long, b long"), "links")
    joined = components(links)

    families = ids.join(components(pairs).alias("f"), F.col("f.id") == F.col("doc_id"), "left").join(
        joined.alias("c"), F.col("c.id") == F.col("doc_id"), "left").select(
        F.col("doc_id").alias("id"), F.coalesce("f.component", "doc_id").alias("family"), F.coalesce("c.component", "doc_id").alias("component"))
    meetings = materialize(
        _family_cells(materialize(families, "families")).join(sets, "id").repartition("family", "cell").sortWithinPartitions("family", "cell")
        .mapInArrow(_meetings(percent), "a long, b long").distinct(), "meetings")
    joined = components(links.union(meetings)) if not meetings.isEmpty() else joined

    groups = (classes.select("digest", "id").join(joined, "id", "left")
              .select("digest", F.coalesce("component", "id").alias("component_id")))
    return (seen.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` on three-word shingles at a similarity of 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)
