"""Exact search for the highest inner products, by branch and bound over ball trees.

The vectors are dealt into shards, and each shard is arranged as a tree of balls:
every ball encloses the vectors below it. No vector in a ball with centre c and
radius r has an inner product with q above q.c + r|q|. A query visits the leaves of
a shard from the highest bound down and stops at the first one below its k-th best
score so far. That score is shared: some shards are searched first, and the others
start from what was found there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.vector_cells import first_of_each, inner_products, matrix, ranked, search_cells, whole_vectors
from vigil.sources.tables import read_table
from vigil.storage import materialize

LEAF_ROWS = 128
QUERIES_AT_ONCE = 1024
FIRST_SHARDS = 8  # one shard in so many is searched before the others
ROUNDING = 1e-9
NO_SCORE = -(1 << 63)


class BallTree:
    """Nested balls around the rows of ``vectors``. ``leaves`` holds the row numbers of each leaf."""

    def __init__(self, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        self.leaves: list[np.ndarray] = []
        self.leaf_nodes: list[int] = []
        self.parents: list[int] = []
        centres, radii = [], []
        waiting = [(np.arange(len(points)), 0)]
        while waiting:
            rows, parent = waiting.pop()
            node, inside = len(centres), points[rows]
            centres.append(inside.mean(axis=0))
            distances = np.linalg.norm(inside - centres[-1], axis=1)
            radii.append(distances.max())
            self.parents.append(parent)
            if len(rows) <= LEAF_ROWS:
                self.leaves.append(rows)
                self.leaf_nodes.append(node)
                continue
            far = inside[distances.argmax()]
            opposite = inside[np.linalg.norm(inside - far, axis=1).argmax()]
            order = np.argsort(inside @ (opposite - far), kind="stable")
            half = len(rows) // 2
            waiting += [(rows[order[:half]], node), (rows[order[half:]], node)]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and leaf, a number that no inner product in the leaf exceeds."""
        queries = queries.astype(np.float64)
        lengths = np.linalg.norm(queries, axis=1)[:, None]
        reach = lengths * self.radii
        bounds = queries @ self.centres.T + reach
        bounds += ROUNDING * (reach + lengths * np.linalg.norm(self.centres, axis=1)) + ROUNDING
        for node, parent in enumerate(self.parents):  # parents come before their children
            np.minimum(bounds[:, node], bounds[:, parent], out=bounds[:, node])
        return bounds[:, self.leaf_nodes]


def search_tree(tree: BallTree, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row of ``vectors`` and score of the k best rows of each query, its own id
    left out. Rows below the query's ``least`` score may be missing."""
    bounds = tree.bounds(queries)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    least = least.copy()
    best = tuple(np.empty(0, np.int64) for _ in range(3))
    for turn in range(len(tree.leaves)):
        leaf = visits[:, turn]
        active = np.flatnonzero(bounds[np.arange(len(queries)), leaf] >= least)
        if not len(active):
            break
        found = [best]
        for number in np.unique(leaf[active]):
            asking, rows = active[leaf[active] == number], tree.leaves[number]
            other = query_ids[asking, None] != ids[rows]
            scores = np.where(other, inner_products(queries[asking], vectors[rows]), NO_SCORE)
            enough = least[asking]
            if len(rows) > k:
                enough = np.maximum(enough, np.partition(scores, -k, axis=1)[:, -k])
            q, r = np.nonzero(other & (scores >= enough[:, None]))
            found.append((asking[q], rows[r], scores[q, r]))
        query, row, score = (np.concatenate(x) for x in zip(*found))
        kept = first_of_each(query, score, ids[row], k)
        best = query, row, score = query[kept], row[kept], score[kept]
        full = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
        last = np.searchsorted(query, full, "right") - 1
        least[full] = np.maximum(least[full], score[last])
    return best


def _search(k: int):
    def run(queries: pa.Table, shard: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(3)]
        if queries.num_rows and shard.num_rows:
            vectors, ids = matrix(shard["vector"]), shard["vec_id"].to_numpy()
            tree = BallTree(vectors)
            for start in range(0, queries.num_rows, QUERIES_AT_ONCE):
                part = queries.slice(start, QUERIES_AT_ONCE)
                query_ids = part["vec_id"].to_numpy()
                query, row, score = search_tree(tree, vectors, ids, matrix(part["vector"]), query_ids, part["least"].to_numpy(), k)
                for column, values in zip(columns, (query_ids[query], ids[row], score)):
                    column.append(values)
        return pa.table({name: np.concatenate(c) for name, c in zip(("query_id", "vec_id", "score"), columns)})
    return run


def highest_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product with each query.

    Both need ``vec_id`` and ``embedding`` (array of numbers); other columns are ignored. A component x counts as floor(``scale`` * x), so scores are whole
    numbers without rounding; they must fit 64 bits. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, equal scores by ascending vec_id, and all rows
    where there are fewer than ``k``. A query doesn't find rows of its own vec_id.
    Rows without vec_id and vectors that are null or hold null or non-finite components
    take no part; only vectors of equal length are compared. Of rows that share a vec_id,
    one counts. An empty table gives an empty result."""
    asked, searched = (materialize(whole_vectors(rows, scale), name) for rows, name in ((queries, "queries"), (vectors, "searched_vectors")))
    asking, shards, cell = search_cells(asked, searched, ["size"])

    def found(asking: DataFrame, shards: DataFrame) -> DataFrame:
        return (asking.groupBy(*cell).cogroup(shards.groupBy(*cell))
                .applyInArrow(_search(k), "query_id long, vec_id long, score long"))

    early = F.col("shard") % FIRST_SHARDS == 0
    first = materialize(ranked(found(asking.where(early).withColumn("least", F.lit(NO_SCORE)), shards.where(early)),
                               ["query_id"], "vec_id", "score", k), "first_found")
    least = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    others = asking.where(~early).join(least, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(NO_SCORE)))
    rest = found(others, shards.where(~early))
    return (ranked(first.drop("rank").unionByName(rest), ["query_id"], "vec_id", "score", k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector of ``embeddings`` with all others."""
    vectors = read_table(spark, folder, "embeddings")
    return highest_inner_products(vectors.where(F.col("vec_id") % 100 == 0), vectors)
