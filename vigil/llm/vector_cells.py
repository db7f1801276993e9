"""Vectors of whole numbers, and queries laid out beside the vectors they are compared with.

Queries and candidates are both cut into blocks of bounded size. Each block of
queries meets each block of candidates in one cell, and a cell is one group of a
cogrouped DataFrame: no task holds more than two blocks, and Spark shuffles and
repeats cells like any other rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.storage import materialize

BLOCK_VALUES = 1 << 20
LARGEST = float(1 << 62)
EXACT = float(1 << 53)


def usable_vectors(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and components of each vector that is not null and holds finite numbers only."""
    for i, values in enumerate(vectors):
        if values.is_valid and not values.values.null_count:
            numbers = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(numbers).all():
                yield i, numbers


def whole_numbers(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces ``embedding`` by ``size`` and ``vector``, the bytes of floor(scale * x) for each
    component x, and leaves out vectors that are null or hold null or non-finite components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, codes = [], [], []
            for i, numbers in usable_vectors(batch["embedding"]):
                rows.append(i)
                sizes.append(len(numbers))
                codes.append(np.clip(np.floor(scale * numbers), -LARGEST, LARGEST).astype(np.int64).tobytes())
            kept = batch.drop_columns(["embedding"]).take(pa.array(rows, pa.int64()))
            yield (kept.append_column("size", pa.array(sizes, pa.int32()))
                   .append_column("vector", pa.array(codes, pa.binary())))
    return run


def whole_vectors(rows: DataFrame, scale: int, *others: str) -> DataFrame:
    """``vec_id``, ``size``, ``vector`` and ``others`` of the rows with a vec_id and a usable
    ``embedding``. Of rows that share a vec_id, the one with the smallest values stays."""
    named = rows.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), *others, "embedding")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in named.schema[:-1])
    return (named.mapInArrow(whole_numbers(scale), f"{columns}, size int, vector binary")
            .groupBy("vec_id").agg(F.min(F.struct("size", *others, "vector")).alias("row")).select("vec_id", "row.*"))


def matrix(column: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """A binary column of equally long values as a matrix, one row per value."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype).reshape(len(values), -1)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two matrices of whole numbers, without rounding."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    bound = np.abs(left).max().astype(float) * np.abs(right).max() * left.shape[1]
    if bound < EXACT:  # then floating-point sums are exact, and much faster
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def search_cells(queries: DataFrame, candidates: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    """Repeat queries and candidates so that those with equal ``keys`` (``size`` among
    them) meet in cells. Returns both and the columns that name a cell.

    Both need ``vec_id``. A block takes BLOCK_VALUES components, however many rows share the keys."""
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.ceil(F.count("*") * F.greatest("size", F.lit(1)) / BLOCK_VALUES).cast("int").alias(name))

    counts = materialize(blocks(queries, "query_blocks").join(blocks(candidates, "shards"), keys), "blocks")  # stored, so its size is known

    def laid(rows: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        return (rows.join(counts, keys)
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)))
                .drop("query_blocks", "shards"))

    return (laid(queries, "query_block", "query_blocks", "shard", "shards"),
            laid(candidates, "shard", "shards", "query_block", "query_blocks"), [*keys, "query_block", "shard"])


def first_of_each(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest ``scores`` of each group, ties to the smaller id, in order."""
    order = np.lexsort((ids, -scores, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def ranked(rows: DataFrame, keys: list[str], vec_id: str, score: str, k: int) -> DataFrame:
    """The k highest scores of each key with their ``rank`` from 1, ties to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), vec_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
