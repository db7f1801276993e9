"""Ranked search, compared with scoring every document for every item."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vigil.llm.ranked_search import documents_for_items, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return Counter(TERM.findall((text or "").translate(UPPER)))


def expected(docs, items, k):
    counted = {d: c for d, text in docs if d is not None and (c := terms_of(text))}
    n_docs, n_terms = len(counted), sum(sum(c.values()) for c in counted.values())
    df = Counter(t for c in counted.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for d, c in counted.items():
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(r * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, r in terms_of(text).items() if t in c)
            if score > 0:
                scores.append((-score, d))
        out |= {(item, rank + 1, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_item_equals_scoring_all_documents(spark, scale):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/{t}.parquet").select(i, "text").collect()]
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = [tuple(r) for r in documents_for_items(spark, data_dir(scale)).collect()]
    want = expected(docs, items, 20)
    assert want and len(got) == len(want) and set(got) == want


def test_many_blocks_and_bundles_with_ties_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr("vigil.llm.ranked_search.BLOCK_DOCS", 40)
    monkeypatch.setattr("vigil.llm.ranked_search.BUNDLE_ITEMS", 3)
    words = ["the", "The", "of", "Ünï", "ünï", "x9", "_", "--", "naïve", "日本語", "rare1", "rare2"]
    docs = [(i, " ".join(words[(i * j + j * j) % (len(words) if i % 9 == 0 else 9)] for j in range(i % 17))) for i in range(600)]
    docs += [(1000 + i, "the same text, of copies") for i in range(300)]
    docs += [(2000, None), (2001, ""), (2002, "... !"), (2003, "the " * 300000 + "unique"), (None, "the of rare1")]
    items = [(i, f"{words[i]} of the {words[-1 - i]} {words[i]} same") for i in range(8)] + [(90, None), (91, ""), (92, "nowhere found"), (93, "unique unique")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("terms", F.lit(1)).withColumn("block", F.lit("x")).repartition(7)
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("owner", F.lit("x"))
    got = [tuple(r) for r in ranked_search(rows, asked, 5).collect()]
    want = expected(docs, items, 5)
    assert len(got) == len(want) and set(got) == want


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranked_search(docs, items).collect()] == [(1, 1, 1)]
