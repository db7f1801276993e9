"""Connected components of a table of links.

Each task first joins the links of its own partition into stars around their
smallest id; the stars of different tasks are then merged by alternating
"large star" and "small star" steps (Kiveris et al., 2014), which need few
rounds and never gather a component in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.storage import materialize

STARS = "id long, component long"
#: Links that a task joins at first, held in its memory (some 50 MB).
TASK_LINKS = 200_000


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one partition as links from each id to the smallest one it reaches."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    ids = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([root(x) for x in ids], pa.int64())], ["id", "component"])


def _merged(stars: DataFrame) -> DataFrame:
    """One large-star and one small-star step; every link leads from an id to a smaller one."""
    both = stars.union(stars.select("component", "id"))
    least = both.groupBy("id").agg(F.min("component").alias("least"))
    large = (both.where("component > id").join(least, "id")
             .select(F.col("component").alias("id"), F.least("id", "least").alias("component")).distinct())
    least = large.groupBy("id").agg(F.min("component").alias("least"))
    small = large.join(least, "id")
    return (small.select("id", F.col("least").alias("component"))
            .union(small.where("component > least").select("component", "least")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) of every linked id
    that is not itself the smallest of its component.

    ``links`` is a stored table of two columns of ids, never null; direction,
    repeats and links of an id to itself do not matter. Without links the result
    is empty. Few links spread over many files are read by few tasks, as every
    further task adds stars to merge."""
    tasks = 1 + links.count() // TASK_LINKS
    stars = materialize(links.coalesce(tasks).mapInArrow(_stars, STARS), "components")
    while True:
        several = stars.groupBy("id").count().where("count > 1").select("id")
        chained = stars.select("id").join(stars.select(F.col("component").alias("id")), "id", "left_semi")
        if several.union(chained).isEmpty():
            return stars
        stars = materialize(_merged(stars).mapInArrow(_stars, STARS), "components")
