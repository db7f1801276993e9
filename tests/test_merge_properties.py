"""Merge strategies against plain-Python versions on generated tables."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.operators import merge as M

keys = st.sampled_from(["a", "b", "c", "d", None])
rows = st.lists(st.tuples(keys, st.integers(-3, 3)), max_size=8)


def frame(spark, data):
    return spark.createDataFrame(data, "k string, v int")


@settings(max_examples=15, deadline=None)
@given(rows, rows)
def test_delete_insert_and_append_match_python(spark, target, batch):
    batch_keys = {k for k, _ in batch if k is not None}
    want = Counter([r for r in target if r[0] is None or r[0] not in batch_keys] + batch)
    got = Counter(tuple(r) for r in M.delete_insert(frame(spark, target), frame(spark, batch), "k").collect())
    assert got == want
    assert Counter(tuple(r) for r in M.append(frame(spark, target), frame(spark, batch)).collect()) == \
        Counter(target + batch)


@settings(max_examples=15, deadline=None)
@given(rows, st.dictionaries(st.sampled_from(["a", "b", "c", "e"]), st.integers(-3, 3), max_size=4))
def test_upsert_matches_python(spark, target, updates):
    batch = list(updates.items())
    want = Counter([r for r in target if r[0] is None or r[0] not in updates] + batch)
    got = Counter(tuple(r) for r in M.upsert(frame(spark, target), frame(spark, batch), "k").collect())
    assert got == want
