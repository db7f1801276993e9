"""Hard negatives: vectors of another label that score almost as high as a positive.

Every vector is rotated at random and kept as one bit per component, the signs,
together with its alignment: the cosine between the vector and its signs. For a
query, the inner product with the signs comes from population counts. What the signs
leave of the vector is orthogonal to them, so by Cauchy-Schwarz its part of the score
has a firm limit. Each pair thus gets an interval that holds its score (after Gao and
Long, 2024), and only pairs whose interval reaches the wanted scores are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.vector_cells import first_of_each, matrix, ranked, search_cells, whole_vectors
from vigil.sources.tables import read_table
from vigil.storage import materialize

QUERY_BITS = 6
PAIRS_AT_ONCE = 1 << 20
VALUES_AT_ONCE = 1 << 21
ROUNDING = 1e-9


def rotated(vectors: np.ndarray) -> np.ndarray:
    """The rows after a rotation that depends only on their length."""
    size = vectors.shape[1]
    turn, _ = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return vectors.astype(np.float64) @ turn


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-max(bits.shape[-1], 1) // 64) * 64), bool)
    padded[..., :bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


def signs(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The one-bit code of each row, its length and its alignment with the code."""
    turned = rotated(vectors)
    lengths = np.linalg.norm(turned, axis=1)
    alignment = np.abs(turned).sum(axis=1) / np.maximum(lengths * np.sqrt(max(vectors.shape[1], 1)), 1e-300)
    return _packed(turned > 0), lengths, np.minimum(alignment, 1)


def score_intervals(queries: np.ndarray, codes: np.ndarray, lengths: np.ndarray, alignment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper limits of the inner product of each query with each coded vector."""
    turned, size = rotated(queries), max(queries.shape[1], 1)
    low = turned.min(axis=1, initial=0)
    step = np.maximum((turned.max(axis=1, initial=0) - low) / ((1 << QUERY_BITS) - 1), 1e-300)
    levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
    off = np.linalg.norm(turned - low[:, None] - step[:, None] * levels, axis=1)[:, None]
    ones = np.zeros((len(queries), len(codes)))
    for bit in range(QUERY_BITS):
        plane = _packed(levels >> bit & 1 == 1)
        for word in range(codes.shape[1]):
            ones += np.bitwise_count(plane[:, word, None] & codes[:, word]) * float(1 << bit)
    positive = np.bitwise_count(codes).sum(axis=1).astype(np.int64)
    along = (2 * step[:, None] * ones + low[:, None] * (2 * positive - size) - (step * levels.sum(axis=1))[:, None]) / np.sqrt(size)
    length = np.linalg.norm(turned, axis=1)[:, None]
    across = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(along) - off, 0)**2, 0))
    spread = lengths * (alignment * off + np.sqrt(np.maximum(1 - alignment**2, 0)) * across + ROUNDING * length) + ROUNDING
    middle = lengths * alignment * along
    return middle - spread, middle + spread


def pair_scores(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The inner product of row i of ``left`` with row j of ``right``, for each pair."""
    step = max(VALUES_AT_ONCE // max(left.shape[1], 1), 1)
    parts = [np.einsum("ij,ij->i", left[i[a:a + step]], right[j[a:a + step]]) for a in range(0, len(i), step)]
    return np.concatenate([np.empty(0, np.int64), *parts])


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["size"].to_numpy()
        codes, lengths, alignment = [b""] * len(sizes), np.zeros(len(sizes)), np.zeros(len(sizes))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            packed, lengths[at], alignment[at] = signs(matrix(batch["vector"].take(pa.array(at))))
            for i, code in zip(at, packed):
                codes[i] = code.tobytes()
        yield (batch.append_column("code", pa.array(codes, pa.binary())).append_column("length", pa.array(lengths))
               .append_column("alignment", pa.array(alignment)))


def _blocks(anchors: pa.Table, shard: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Some anchors at a time, their vectors, and the limits of their scores with the shard."""
    codes, lengths, alignment = matrix(shard["code"], np.uint64), shard["length"].to_numpy(), shard["alignment"].to_numpy()
    step = max(PAIRS_AT_ONCE // shard.num_rows, 1)
    for start in range(0, anchors.num_rows, step):
        part = anchors.slice(start, step)
        vectors = matrix(part["vector"])
        yield part, vectors, *score_intervals(vectors, codes, lengths, alignment)


def _kth_highest(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest value of each row, as a column; -inf where a row is shorter."""
    return np.partition(values, -k, axis=1)[:, -k, None] if values.shape[1] >= k else np.full((len(values), 1), -np.inf)


def _positives(k: int):
    """The k best other vectors of each anchor in a shard of its label."""
    def run(anchors: pa.Table, shard: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        if anchors.num_rows and shard.num_rows:
            vectors, ids = matrix(shard["vector"]), shard["vec_id"].to_numpy()
            for part, asking, low, high in _blocks(anchors, shard):
                anchor_ids = part["vec_id"].to_numpy()
                other = anchor_ids[:, None] != ids
                i, j = np.nonzero(other & (high >= _kth_highest(np.where(other, low, -np.inf), k)))
                scores = pair_scores(asking, vectors, i, j)
                kept = first_of_each(i, scores, ids[j], k)
                found.append((anchor_ids[i[kept]], ids[j[kept]], scores[kept]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))
    return run


def _negatives(k: int, percent: int):
    """For each anchor and positive, the k best vectors of a shard that have another label
    and a score of at least ``percent`` of the positive's and not above it."""
    def run(anchors: pa.Table, shard: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 5]
        if anchors.num_rows and shard.num_rows:
            vectors, ids = matrix(shard["vector"]), shard["vec_id"].to_numpy()
            labels = np.array(shard["label"].to_pylist())
            for part, asking, low, high in _blocks(anchors, shard):
                anchor_ids = part["vec_id"].to_numpy()
                different = np.array(part["label"].to_pylist())[:, None] != labels
                positives = part["positives"].to_pylist()
                for turn in range(max(map(len, positives))):
                    rows = np.array([r for r, p in enumerate(positives) if len(p) > turn])
                    score, positive_ids = (np.array([positives[r][turn][c] for r in rows]) for c in ("positive_score", "positive_id"))
                    least = -(-percent * score // 100)
                    lowest, highest, usable = low[rows], high[rows], different[rows]
                    certain = usable & (lowest >= least[:, None]) & (highest <= score[:, None])
                    enough = np.maximum(_kth_highest(np.where(certain, lowest, -np.inf), k), least[:, None])
                    i, j = np.nonzero(usable & (highest >= enough) & (lowest <= score[:, None]))
                    scores = pair_scores(asking[rows], vectors, i, j)
                    fits = (scores >= least[i]) & (scores <= score[i])
                    i, j, scores = i[fits], j[fits], scores[fits]
                    kept = first_of_each(i, scores, ids[j], k)
                    i, j = i[kept], j[kept]
                    found.append((anchor_ids[rows[i]], positive_ids[i], score[i], ids[j], scores[kept]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"),
                                 map(np.concatenate, zip(*found)))))
    return run


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """Find vectors of another label that an anchor scores nearly as high as a positive.

    ``vectors`` needs ``vec_id``, ``embedding`` (array of numbers) and ``label``; other
    columns are ignored. ``anchors`` is the condition that makes a row an anchor. A
    component x counts as floor(``scale`` * x); a row's score is its inner product with
    the anchor, a whole number that must fit 64 bits. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. For each of them come
    the ``negatives`` highest scores, with their ``rank`` from 1, among rows of other
    labels that reach ``percent`` per cent of the positive's score and don't exceed it.
    Equal scores are ordered by vec_id, and where there are fewer rows, all are returned.
    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows without vec_id or label, and vectors that are null or hold null or non-finite
    components, take no part; only vectors of equal length are compared. Of rows that
    share a vec_id, one counts. An empty table gives an empty result."""
    named = vectors.where("label IS NOT NULL").select("vec_id", "embedding", F.col("label").cast("string").alias("label"), anchors.alias("anchor"))
    coded = materialize(whole_vectors(named, scale, "label", "anchor").mapInArrow(
        _coded, "vec_id long, size int, label string, anchor boolean, vector binary, code binary, length double, alignment double"), "coded_vectors")
    asking = materialize(coded.where("anchor").select("vec_id", "size", "label", "vector"), "anchors")
    shards = coded.drop("anchor")

    asked, answering, cell = search_cells(asking, shards, ["size", "label"])
    found = (asked.groupBy(*cell).cogroup(answering.groupBy(*cell))
             .applyInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long"))
    best = (ranked(found, ["anchor_id"], "positive_id", "positive_score", positives)
            .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))

    asked, answering, cell = search_cells(materialize(asking.join(best, "vec_id"), "anchors_with_positives"), shards, ["size"])
    found = (asked.groupBy(*cell).cogroup(answering.groupBy(*cell)).applyInArrow(_negatives(negatives, percent), (
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")))
    return (ranked(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector of ``embeddings``. Every seventh vector
    first moves on to the next of the ten labels, so that close vectors differ in label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
