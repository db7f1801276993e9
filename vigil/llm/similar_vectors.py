"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it when their inner product exceeds a
threshold, that is, when the vector lies in the cap around the direction. Close
vectors pass mostly the same filters. The directions form a random product code:
each joins one codeword for the first half of the dimensions with one for the
second, so the filters that a vector passes are decoded from two short sorted
lists instead of being tried one by one (Becker, Ducas, Gama and Laarhoven, 2016).
Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.components import components
from vigil.llm.groups import cells, complete_groups
from vigil.sources.tables import read_table
from vigil.storage import materialize

FILTERS_PER_VECTOR = 20
ROWS_PER_FILTER = 256
LEAST_CODEWORDS = 24
CELL_ROWS = 1024


def _comparable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors that can link with others, as bytes, with a digest of label and vector."""
    for batch in batches:
        rows = []
        for vec_id, label, values in zip(*(batch[c] for c in ("vec_id", "label", "embedding"))):
            if not label.is_valid or not values.is_valid or values.values.null_count or not len(values.values):
                continue
            vector = values.values.to_numpy().astype(np.float64)
            if np.isfinite(vector).all() and vector.any():
                peak = np.abs(vector).max()
                raw = (vector if 1e-100 < peak < 1e100 else vector / peak).tobytes()
                rows.append((vec_id.as_py(), len(vector), raw, xxhash.xxh3_128_digest(f"{label.as_py()}:".encode() + raw), str(label.as_py())))
        columns = list(zip(*rows)) or [[]] * 5
        types = pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.string()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["vec_id", "size", "vector", "digest", "label"])


def _codewords(size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit directions for both halves of ``size`` dimensions."""
    draw, half = np.random.default_rng(size * 1_000_003 + count), (size + 1) // 2
    both = draw.normal(size=(count, half)), draw.normal(size=(count, max(size - half, 1)))
    return tuple(c / np.linalg.norm(c, axis=1, keepdims=True) for c in both)


def passed_filters(vectors: np.ndarray, count: int) -> list[np.ndarray]:
    """For each row, the filters whose cap it lies in, out of ``count`` ** 2.

    The threshold lets random vectors pass FILTERS_PER_VECTOR filters on
    average. A vector that passes fewer than half as many takes its best ones."""
    size, least = vectors.shape[1], FILTERS_PER_VECTOR // 2
    half = (size + 1) // 2
    threshold = NormalDist().inv_cdf(1 - FILTERS_PER_VECTOR / count**2) * np.sqrt(2 / size)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    first, second = _codewords(size, count)
    rest = unit[:, half:] if size > 1 else np.zeros((len(unit), 1))
    left, right = unit[:, :half] @ first.T, rest @ second.T
    order_l, order_r = np.argsort(-left, axis=1), np.argsort(-right, axis=1)
    left, right = np.take_along_axis(left, order_l, 1), np.take_along_axis(right, order_r, 1)
    out = []
    for a, b, codes_a, codes_b in zip(left, right, order_l, order_r):
        best = np.sort((a[:least, None] + b[None, :least]).ravel())[-least]
        bound = min(threshold, best)
        a, b = a[a + b[0] >= bound], b[b + a[0] >= bound]  # the rest of either list passes with no codeword of the other
        i, j = np.nonzero(a[:, None] + b[None, :] >= bound)
        out.append(np.sort(codes_a[i] * count + codes_b[j]))
    return out


def _filters(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            filters: list = [None] * batch.num_rows
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                vectors = np.frombuffer(b"".join(batch["vector"].take(pa.array(at)).to_pylist())).reshape(-1, size)
                for i, passed in zip(at, passed_filters(vectors, count)):
                    filters[i] = passed
            yield batch.append_column("filters", pa.array(filters, pa.list_(pa.int64())))
    return run


def _links(least_cosine: float):
    """Per vector and cell: how many vectors it links with that no earlier
    shared filter has counted, and the smallest id that its links reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in complete_groups(batches, ["group", "filter", "cell"]):
            found: list[tuple[np.ndarray, ...]] = []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if b - a < 2:
                    continue
                cell = table.slice(a, b - a)
                vectors = np.frombuffer(b"".join(cell["vector"].to_pylist())).reshape(b - a, -1)
                norms = np.linalg.norm(vectors, axis=1)
                linked = (vectors @ vectors.T) / norms / norms[:, None] >= least_cosine
                np.fill_diagonal(linked, False)
                rows = np.flatnonzero(linked.any(axis=1))
                if not len(rows):
                    continue
                linked, cell = linked[np.ix_(rows, rows)], cell.take(pa.array(rows))
                ids, copies, block = (cell[c].to_numpy() for c in ("id", "copies", "block"))
                reached = ids
                while True:
                    further = np.minimum(reached, np.where(linked, reached, np.iinfo(np.int64).max).min(axis=1))
                    if (further == reached).all():
                        break
                    reached = further
                counted = linked if cell["diagonal"][0].as_py() else linked & (block != block[:, None])
                filters = cell["filters"].combine_chunks()
                owner = np.repeat(np.arange(len(ids)), np.diff(filters.offsets.to_numpy()))
                codes = filters.flatten().to_numpy()
                earlier = codes < cell["filter"][0].as_py()
                if earlier.any():
                    codes, column = np.unique(codes[earlier], return_inverse=True)
                    passed = np.zeros((len(ids), len(codes)), np.float32)
                    passed[owner[earlier], column] = 1
                    counted = counted & (passed @ passed.T == 0)
                found.append((ids, counted @ copies, reached))
            ids, links, reached = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, links, reached)], ["id", "links", "reached"])
    return run


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Group vectors of equal label that are linked by a cosine of at least ``least_cosine``.

    ``vectors`` needs ``vec_id`` (unique, not null), ``embedding`` (array of
    numbers) and ``label``; other columns are ignored. Vectors that are null,
    empty, zero or hold null or non-finite components, and those without a
    label, link with nothing; only vectors of equal length are compared. Returns
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable) and ``kept`` (whether it is this one). Equal
    vectors are compared once and counted as often as they occur. An empty table
    gives an empty result."""
    usable = materialize(vectors.select("vec_id", "embedding", "label").mapInArrow(
        _comparable, "vec_id long, size long, vector binary, digest binary, label string"), "vectors")
    classes = materialize(
        usable.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("size").alias("size"),
                                     F.first("vector").alias("vector"), F.first("label").alias("label")), "vector_classes")
    count = max(LEAST_CODEWORDS, int(np.sqrt(classes.count() * FILTERS_PER_VECTOR / ROWS_PER_FILTER)) + 1)
    passed = (classes.mapInArrow(_filters(count), "digest binary, id long, copies long, size long, vector binary, label string, filters array<long>")
              .select("id", "copies", "vector", "filters", F.xxhash64("label", "size").alias("group"), F.explode("filters").alias("filter")))
    found = materialize(cells(passed, ["group", "filter"], "id", CELL_ROWS).mapInArrow(
        _links(least_cosine), "id long, links long, reached long"), "vector_links")
    joined = components(found.select("id", "reached"))
    groups = (classes.select("digest", "id", "copies")
              .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(joined, "id", "left")
              .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    found = usable.select("vec_id", "digest").join(groups, "digest").drop("digest")
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` at a cosine of 0.98."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
