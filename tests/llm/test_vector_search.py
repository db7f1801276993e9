"""Exact vector search and hard negatives, compared with scoring all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vigil.llm.hard_negatives import embedding_negatives, hard_negatives, score_intervals, signs
from vigil.llm.nearest_vectors import highest_inner_products, nearest_embeddings

SCHEMA = "vec_id long, embedding array<double>, label int"


def usable(rows, scale):
    """vec_id -> (whole-number components, label) of vectors with finite components only."""
    out = {}
    for r in rows:
        if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding):
            out[r.vec_id] = ([int(np.floor(scale * float(x))) for x in r.embedding], r.label)
    return out


def all_scores(vectors):
    ids = np.array(sorted(vectors))
    codes = np.array([vectors[i][0] for i in ids.tolist()])
    return ids, codes @ codes.T


def expected_neighbours(vectors, queries, k):
    ids, scores = all_scores(vectors)
    out = set()
    for row in np.flatnonzero([queries(i) for i in ids.tolist()]):
        order = [j for j in np.lexsort((ids, -scores[row])) if j != row][:k]
        out |= {(int(ids[row]), rank + 1, int(ids[j]), int(scores[row, j])) for rank, j in enumerate(order)}
    return out


def expected_negatives(vectors, anchors):
    ids, scores = all_scores(vectors)
    labels = np.array([vectors[i][1] for i in ids.tolist()])
    out = set()
    for row in np.flatnonzero([anchors(i) for i in ids.tolist()]):
        order = np.lexsort((ids, -scores[row]))
        for p in [j for j in order if j != row and labels[j] == labels[row]][:5]:
            s = scores[row, p]
            fit = [j for j in order if labels[j] != labels[row] and 80 * s <= 100 * scores[row, j] <= 100 * s][:5]
            out |= {(int(ids[row]), int(ids[p]), n + 1, int(ids[j]), int(s), int(scores[row, j])) for n, j in enumerate(fit)}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_neighbours_of_embeddings_equal_all_pairs(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").collect()
    got = [tuple(r) for r in nearest_embeddings(spark, data_dir(scale)).collect()]
    want = expected_neighbours(usable(rows, 1024), lambda i: i % 100 == 0, 10)
    assert want and len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_negatives_of_embeddings_equal_all_pairs(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").where("label IS NOT NULL").collect()
    vectors = {i: (v, (label + 1) % 10 if i % 7 == 0 else label) for i, (v, label) in usable(rows, 256).items()}
    got = [tuple(r) for r in embedding_negatives(spark, data_dir(scale)).collect()]
    want = expected_negatives(vectors, lambda i: i % 100 == 0)
    assert want and len(got) == len(want) and set(got) == want


@pytest.fixture
def clusters(spark, monkeypatch):
    """Made-up vectors in tight groups with copies, over many small blocks."""
    monkeypatch.setattr("vigil.llm.vector_cells.BLOCK_VALUES", 2000)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 10))
    rows = [(i, (centres[i % 12] + draw.normal(scale=0.05 * (i % 3), size=10)).tolist(), i % 5 if i % 11 else None) for i in range(1500)]
    rows += [(5000 + i, [0.5] * 10, 1) for i in range(300)]
    rows += [(9000, None, 1), (9001, [None] * 10, 1), (9002, [float("nan")] * 10, 1), (9003, [], 1), (9004, [], 2), (9005, [1.0], 1), (None, [1.0] * 10, 1)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit("x")).withColumn("size", F.lit("x")).repartition(5)


def test_neighbours_over_many_shards_with_copies_and_odd_rows(clusters):
    rows = [r for r in clusters.collect() if r.vec_id is not None]
    got = [tuple(r) for r in highest_inner_products(clusters.where("vec_id % 50 = 0 OR vec_id > 8999"), clusters, 7).collect()]
    want = expected_neighbours({i: v for i, v in usable(rows, 1024).items() if len(v[0]) == 10}, lambda i: i % 50 == 0, 7)
    want |= {(9003, 1, 9004, 0), (9004, 1, 9003, 0)}
    assert len(got) == len(want) and set(got) == want


def test_negatives_over_many_shards_with_copies_and_odd_rows(clusters):
    rows = [r for r in clusters.collect() if r.vec_id is not None and r.label is not None]
    got = [tuple(r) for r in hard_negatives(clusters, F.col("vec_id") % 50 == 0).collect()]
    want = expected_negatives({i: v for i, v in usable(rows, 256).items() if len(v[0]) == 10}, lambda i: i % 50 == 0)
    assert len(got) == len(want) and set(got) == want


def test_repeated_rows_count_once(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (2, [1.0, 0.1], 1), (3, [0.9, 0.0], 2)], SCHEMA)
    assert [tuple(r) for r in highest_inner_products(rows.where("vec_id = 1"), rows, 5, 10).collect()] == [(1, 1, 2, 100), (1, 2, 3, 90)]
    assert [tuple(r) for r in hard_negatives(rows, F.col("vec_id") == 1, scale=10).collect()] == [(1, 2, 1, 3, 100, 90)]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert highest_inner_products(none, none).count() == 0
    assert hard_negatives(none, F.col("vec_id") == 1).count() == 0


@pytest.mark.parametrize("size", [1, 3, 64, 100])
def test_intervals_hold_every_score(size):
    draw = np.random.default_rng(size)
    vectors = np.concatenate([draw.integers(-300, 300, (200, size)), np.zeros((1, size), int), np.full((1, size), 7), draw.integers(-1, 2, (50, size))])
    low, high = score_intervals(vectors, *signs(vectors))
    scores = vectors @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    if size == 64:
        lengths = np.linalg.norm(vectors, axis=1)
        assert ((high - low)[:200, :200] < 1.5 * np.outer(lengths, lengths)[:200, :200]).all()
