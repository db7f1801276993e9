"""Groups of rows that share a key, compared inside tasks in bounded pieces.

``cells`` sends every pair of rows with equal keys to some common cell of at
most about ``2 * most`` rows, however many rows the key has; ``complete_groups``
then hands the cells of a task to numpy, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.storage import materialize


def cells(rows: DataFrame, keys: list[str], row_id: str, most: int) -> DataFrame:
    """``rows`` laid out by key and ``cell``, sorted by both within each task.

    A key with more than ``most`` rows is cut into blocks by a hash of ``row_id``, with one cell for
    each two blocks and each block alone (there ``diagonal`` is true), so no task
    gets all its rows. ``block`` tells the rows of two blocks apart.
    The table of crowded keys is stored first: Spark then knows its size and
    broadcasts it only if it is small.
    """
    crowded = materialize(
        rows.groupBy(*keys).count().where(F.col("count") > most)
        .select(*keys, F.ceil(F.col("count") / most).cast("int").alias("blocks")), "crowded_keys")
    laid = rows.join(crowded, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (laid.withColumn("block", block).withColumn("other", other)
            .withColumn("cell", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
            .withColumn("diagonal", F.col("block") == F.col("other")).drop("blocks", "other")
            .repartition(*keys, "cell").sortWithinPartitions(*keys, "cell"))


def complete_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, with the row at which each group starts (and the
    number of rows at the end), from batches sorted by ``keys``."""
    kept: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([kept, table]).combine_chunks() if kept is not None else table
        if not table.num_rows:
            continue
        new = np.zeros(table.num_rows, bool)
        new[0] = True
        for key in keys:
            values = table[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(new)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
        kept = table.slice(starts[-1])
    if kept is not None and kept.num_rows:
        yield kept, np.array([0, kept.num_rows])


def fixed_bytes(column: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    """A binary column of equally long values as a matrix, one row per value."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)
