"""Ranked search of long queries over documents, with terms split among owners.

Postings are divided by term among a few owners, the rarest terms first. Items travel
through the owners in bundles: with each item goes a sparse list of the documents found
so far and their scores, and each owner adds what its terms contribute. Bundles meet
the postings in blocks of documents, so a frequent term never sits in one place. A
document leaves the list once the terms still to come can't lift it into the item's
best; as the frequent terms come last, few documents are carried that far.

Scores are sums of whole numbers, so they don't depend on the order of addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.vector_cells import ranked
from vigil.llm.words import text_bytes, text_slices, word_hashes
from vigil.sources.tables import read_table
from vigil.storage import materialize

OWNER_SHARES = (1 / 64, 1 / 8)  # terms in at most this share of documents go to the first and second owner, others to the last
BLOCK_DOCS = 8192
BUNDLE_ITEMS = 256
MASK_BITS = 20
IN_TERM = np.zeros(256, bool)  # digits, letters and everything beyond ASCII
IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
SPACED = np.where(IN_TERM, np.arange(256), 32).astype(np.uint8)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and the index of each text's first term (with the total at the end)."""
    data, at = text_bytes(texts)
    spaced = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at.tobytes()), pa.py_buffer(SPACED[data].tobytes())])
    return word_hashes(spaced)


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - MASK_BITS)).astype(np.int64)


def _term_counts(mask: np.ndarray):
    """Per text: its number of terms, and its different terms with their counts. Terms
    whose bit is not set in ``mask`` are counted but not listed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                hashes, first = term_hashes(part["text"])
                sizes, listed = np.diff(first), mask[_bit(hashes)]
                owner = np.repeat(np.arange(len(sizes)), sizes)[listed]
                hashes = hashes[listed]
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                starts = np.flatnonzero(new)
                offsets = pa.array(np.searchsorted(owner[starts], np.arange(len(sizes) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    part["id"], pa.array(sizes), pa.ListArray.from_arrays(offsets, pa.array(hashes[starts].view(np.int64))),
                    pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.append(starts, len(hashes)))))], ["id", "n", "terms", "counts"])
    return run


def term_counts(rows: DataFrame, row_id: str, mask: np.ndarray, name: str) -> DataFrame:
    """``id``, ``n`` (terms with repeats), ``terms`` and ``counts`` of the rows that have a term."""
    named = rows.where(F.col(row_id).isNotNull()).select(F.col(row_id).cast("long").alias("id"), "text")
    return materialize(named.mapInArrow(_term_counts(mask), "id long, n long, terms array<long>, counts array<long>").where("n > 0"), name)


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in a row, and where each list starts (and the last ends)."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)


def _owner_stage(owner: int, k: int):
    """Adds what the terms of ``owner`` contribute to the lists of a bundle's items, in one block of documents."""
    def run(items: pa.Table, postings: pa.Table) -> pa.Table:
        term, doc, part = (postings[c].to_numpy() for c in ("term", "doc_id", "part"))
        order = np.argsort(term, kind="stable")
        term, doc, part = term[order], doc[order], part[order]
        (terms, first), (owners, _), (weights, _), (limits, _) = (_lists(items[c]) for c in ("terms", "owners", "weights", "limits"))
        (carried, carried_first), (carried_scores, _) = _lists(items["docs"]), _lists(items["scores"])
        docs = np.unique(np.concatenate([doc, carried])).astype(np.int64)
        place, carried_place = np.searchsorted(docs, doc), np.searchsorted(docs, carried)
        starts, ends = np.searchsorted(term, terms, "left"), np.searchsorted(term, terms, "right")
        kept_docs, kept_scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for item in range(items.num_rows):
            scores = np.zeros(len(docs), np.int64)
            old = slice(carried_first[item], carried_first[item + 1])
            scores[carried_place[old]] = carried_scores[old]
            own = np.arange(first[item], first[item + 1])
            for t in own[owners[own] == owner]:
                np.add.at(scores, place[starts[t]:ends[t]], weights[t] * part[starts[t]:ends[t]])
            to_come = limits[own[owners[own] > owner]].sum()
            kept = np.flatnonzero(scores)
            if len(kept) > k:
                kept = kept[scores[kept] + to_come >= np.partition(scores[kept], -k)[-k]]
            kept_docs.append(docs[kept])
            kept_scores.append(scores[kept])
        offsets = pa.array(np.cumsum([len(d) for d in kept_docs]).astype(np.int32))
        for name, values in (("docs", kept_docs), ("scores", kept_scores)):
            items = items.set_column(items.column_names.index(name), name, pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values))))
        return items
    return run


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored. Terms are runs of digits, ASCII letters (A-Z lower-cased) and
    characters beyond ASCII, in the whole text. N documents have terms, L together; of
    them df hold a given term. Its weight is floor(1000 ln((2N + 2) / (2df + 1))). A
    document with n terms, tf of them the given one, gets for it
    weight * (10**9 tf div (1000 tf + 12 m)), where m is 75 + 25nN div L; the score sums
    this over the item's terms, repeats included. Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``, equal scores by ascending doc_id, for scores above 0.

    Null texts and those without terms match nothing, and rows without an id take no
    part. Rows that share an item_id form one item; the scores of rows that share a
    doc_id add up. Empty tables give an empty result."""
    everything = np.ones(1 << MASK_BITS, bool)
    wanted = (term_counts(items, "item_id", everything, "item_terms")
              .select(F.col("id").alias("item_id"), F.explode(F.arrays_zip("terms", "counts")).alias("t"))
              .groupBy("item_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("repeats")))
    mask = np.zeros(1 << MASK_BITS, bool)
    mask[wanted.select(F.shiftrightunsigned("term", 64 - MASK_BITS).cast("int").alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    counted = term_counts(docs, "doc_id", mask, "document_terms")
    total = counted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()

    block = F.pmod(F.xxhash64("id"), F.lit(1 + total.docs // BLOCK_DOCS)).cast("int")
    length = F.expr(f"75 + (25 * n * {total.docs}L) div {total.terms}L")
    postings = (counted.select(block.alias("block"), F.col("id").alias("doc_id"), length.alias("m"), F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                .select("block", "doc_id", F.col("t.terms").alias("term"), F.expr("(1000000000L * t.counts) div (1000 * t.counts + 12 * m)").alias("part")))
    weight = F.floor(1000 * F.log((2.0 * total.docs + 2) / (2 * F.col("df") + 1)))
    shares = F.col("df") / max(total.docs, 1)
    terms = materialize(
        postings.join(wanted.select("term").distinct(), "term").groupBy("term").agg(F.count("*").alias("df"), F.max("part").alias("most"))
        .select("term", "most", weight.alias("weight"), sum((shares > share).cast("int") for share in OWNER_SHARES).alias("owner")), "search_terms")

    nothing = F.array().cast("array<long>")
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(1 + wanted.select("item_id").distinct().count() // BUNDLE_ITEMS)).cast("int")
    bundled = materialize(wanted.join(terms, "term").withColumn("bundle", bundle), "bundled_terms")
    carried = (bundled.groupBy("bundle", "item_id")
               .agg(F.collect_list(F.struct("term", "owner", (F.col("weight") * F.col("repeats")).alias("weight"), "most")).alias("t"))
               .select("bundle", F.explode(F.sequence(F.lit(0), F.lit(total.docs // BLOCK_DOCS))).alias("block"), "item_id",
                       F.col("t.term").alias("terms"), F.col("t.owner").alias("owners"), F.col("t.weight").alias("weights"),
                       F.transform("t", lambda t: t.weight * t.most).alias("limits"), nothing.alias("docs"), nothing.alias("scores")))
    schema = carried.schema
    for owner in range(len(OWNER_SHARES) + 1):
        asking = bundled.where(F.col("owner") == owner).select("term", F.col("bundle").alias("asking")).distinct()
        owned = postings.join(asking, "term").select(F.col("asking").alias("bundle"), F.col("block").alias("block"), "term", "doc_id", "part")
        carried = (carried.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInArrow(_owner_stage(owner, k), schema))
    found = carried.select("item_id", F.explode(F.arrays_zip("docs", "scores")).alias("d")).select("item_id", F.col("d.docs").alias("doc_id"), F.col("d.scores").alias("score"))
    return ranked(found, ["item_id"], "doc_id", "score", k).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty ``documents`` that match each ``benchmark`` item best."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
