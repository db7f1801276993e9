"""Log-likelihood of documents under a byte model learnt from the corpus.

The model is prediction by partial matching: byte contexts of up to ORDER bytes
with, for each, the counts of the bytes that followed. A byte is predicted from the
longest context known; if it never followed there, the model pays an escape (method
C: as many chances as there are different followers) and goes on to the next shorter
context, in which the bytes already ruled out are left out of account.

Every context seen LEAST_SEEN times is known, so the model grows with the corpus. It
is never held in one place: the runs of ORDER + 1 bytes that occur in the texts are
laid out by the bytes nearest to the predicted one, so that each task holds whole
branches of contexts and scores the runs in them. Tasks then look up frequent runs in
memory, and the others are joined. A smoothed word-frequency score comes along as a
baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.words import LOWER, text_bytes, text_slices, word_hashes
from vigil.sources.tables import read_table
from vigil.storage import materialize

ORDER = 6
LEAST_SEEN = 2
FREQUENT_SHARE = 1e-6
SLOT_BITS = 23
RUNS_IN_MEMORY = 3 << 20  # the others are looked up by a join
SLICE = 1 << 20  # bytes of text a task works on at once
HELD_OUT = 1 << 56  # marks runs of texts that are not learnt from
END = 255  # never a byte of UTF-8; stands before and after each text
TEXT_END_WORD = 1
MERGE_ROWS = 2 << 20


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in lower case, each between END marks, and the place of the mark after each."""
    data, at = text_bytes(texts)
    buffer = np.full(len(data) + len(at), END, np.uint8)
    marks = at + np.arange(len(at))
    keep = np.ones(len(buffer), bool)
    keep[marks] = False
    buffer[keep] = LOWER[data]
    return buffer, marks[1:]


def _merged(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values)
    values, counts = values[order], counts[order]
    del order
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)
    return values[starts], np.add.reduceat(counts, starts) if len(values) else counts


def _counted(values_of):
    """Counts of the values that ``values_of`` finds in rows with texts, summed within each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty(0, np.uint64), np.empty(0, np.int64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                waiting.append(np.unique(values_of(part), return_counts=True))
                if sum(len(v) for v, _ in waiting) > MERGE_ROWS:
                    kept, waiting = _merged(*(np.concatenate(x) for x in zip(kept, *waiting))), []
                    if len(kept[0]) > MERGE_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(kept[0].view(np.int64)), pa.array(kept[1])], ["value", "n"])
                        kept = np.empty(0, np.uint64), np.empty(0, np.int64)
        values, counts = _merged(*(np.concatenate(x) for x in zip(kept, *waiting)))
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["value", "n"])
    return run


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and text end: itself in the lowest byte and above it the ORDER
    bytes before it, nearest highest, with zeros beyond the start of the text. Also
    the place after each text's last run."""
    buffer, ends = _symbols(texts)
    codes = buffer[1:].astype(np.uint64)
    inside = np.ones(len(codes), bool)
    for k in range(1, ORDER + 1):
        before = np.full(len(codes), END, np.uint8)
        before[k - 1:] = buffer[:len(codes) - k + 1]
        codes |= np.where(inside, before, 0).astype(np.uint64) << np.uint64(8 * (ORDER + 1 - k))
        inside &= before != END
    return codes, ends


def _marked_runs(rows: pa.RecordBatch) -> np.ndarray:
    codes, ends = _runs(rows["text"])
    held_out = rows["held_out"].to_numpy(zero_copy_only=False).astype(np.uint64) * np.uint64(HELD_OUT)
    return codes | np.repeat(held_out, np.diff(ends, prepend=0))


def _short_runs(rows: pa.RecordBatch) -> np.ndarray:
    """Each byte and text end with the two bytes before it, nearest highest."""
    codes, _ = _runs(rows["text"])
    return codes >> np.uint64(8 * (ORDER - 1)) << np.uint64(8) | codes & np.uint64(255)


def _tokens(rows: pa.RecordBatch) -> np.ndarray:
    return np.concatenate([word_hashes(rows["text"])[0], np.full(rows.num_rows, TEXT_END_WORD, np.uint64)])


class ShortContexts:
    """Contexts of two bytes: the row of each in ``followers`` (counts of the bytes
    that followed) and in ``missed`` (log10-probabilities of bytes known not to have
    followed). The first 256 rows stand for contexts never seen, by their last byte."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        known = np.unique(codes >> 8)
        last = np.concatenate([np.arange(256), known >> 8])
        self.row = np.arange(1 << 16) >> 8
        self.row[known] = 256 + np.arange(len(known))
        two = np.zeros((len(last), 256))
        np.add.at(two, (self.row[codes >> 8], codes & 255), counts)
        one = np.zeros((256, 256))
        np.add.at(one, last, two)
        none = one.sum(axis=0, keepdims=True)
        one[one.sum(axis=1) < LEAST_SEEN] = 0
        two[two.sum(axis=1) < LEAST_SEEN] = 0
        self.followers = two
        missed = np.full((1, 256), -np.log10(max(256 - np.count_nonzero(none), 1)))
        missed = self._missed(one, none, missed, np.zeros(256, int))
        self.missed = self._missed(two, one, missed, last)

    @staticmethod
    def _missed(longer: np.ndarray, shorter: np.ndarray, missed: np.ndarray, parent: np.ndarray) -> np.ndarray:
        left = np.where(longer > 0, 0, shorter[parent])
        new = np.count_nonzero(left, axis=1)[:, None]
        chances = np.maximum(left.sum(axis=1)[:, None] + new, 1)
        return np.where(left > 0, np.log10(np.maximum(left, 1) / chances), np.log10(np.where(new > 0, new / chances, 1)) + missed[parent])


def run_scores(runs: np.ndarray, seen: np.ndarray, short: ShortContexts) -> np.ndarray:
    """The log10-probability of the last byte of each run after the others.

    ``runs`` are distinct and in order, with how often each was ``seen`` in training;
    for each three bytes nearest to the predicted one, all runs or none must be given."""
    scores, unsettled = np.zeros(len(runs)), np.ones(len(runs), bool)
    byte = (runs & np.uint64(255)).astype(np.int64)
    ruled_out = None
    for length in range(ORDER, 1, -1):
        if length > 2:
            context = runs >> np.uint64(8 * (ORDER + 1 - length))
            node = np.cumsum(np.concatenate([[0], context[1:] != context[:-1]]))
            _, first, same = np.unique(node << 8 | byte, return_index=True, return_inverse=True)
            total = np.bincount(node, seen)[node]
            total[total < LEAST_SEEN] = 0
            count = np.where(total > 0, np.bincount(same, seen)[same], 0)
            new = np.bincount(node[first], count[first] > 0)[node]
        else:
            row = short.row[(runs >> np.uint64(8 * (ORDER - 1))).astype(np.int64)]
            count, total = short.followers[row, byte], short.followers.sum(axis=1)[row]
            new = np.count_nonzero(short.followers, axis=1)[row]
        if ruled_out is not None:  # what followed the next longer context
            longer_node, firsts = ruled_out
            total = total - np.bincount(longer_node[firsts], count[firsts], longer_node[-1] + 1)[longer_node]
            new = new - np.bincount(longer_node[firsts], minlength=longer_node[-1] + 1)[longer_node]
        chances = np.maximum(total + new, 1)
        here = unsettled & (count > 0)
        scores[here] += np.log10(count[here] / chances[here])
        unsettled &= count == 0
        escaped = unsettled & (new > 0)
        scores[escaped] += np.log10(new[escaped] / chances[escaped])
        if length > 2:
            ruled_out = node, first[count[first] > 0]
    scores[unsettled] += short.missed[row, byte][unsettled]
    return scores


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns of ordered runs, cut only where the three bytes nearest to the predicted one change."""
    waiting: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = tuple(c.to_numpy() for c in batch.columns)
        branch = columns[0] >> 8 * (ORDER - 2)
        cut = int(np.searchsorted(branch, branch[-1]))
        if waiting and (cut or waiting[-1][0][-1] >> 8 * (ORDER - 2) != branch[0]):
            yield tuple(np.concatenate(c) for c in zip(*waiting, tuple(c[:cut] for c in columns)))
            waiting = []
        elif cut:
            yield tuple(c[:cut] for c in columns)
        waiting.append(tuple(c[cut:] for c in columns))
    if waiting:
        yield tuple(np.concatenate(c) for c in zip(*waiting))


def byte_run_scores(docs: DataFrame) -> DataFrame:
    """``value``, ``uses`` and ``score`` of every run of bytes in ``text``, learnt from
    the rows not ``held_out``. What reaches the driver are counts of three bytes."""
    training = docs.where(~F.col("held_out"))
    table = (training.select("text").mapInArrow(_counted(_short_runs), "value long, n long")
             .groupBy("value").agg(F.sum("n").alias("n")).toArrow())
    short = ShortContexts(table["value"].to_numpy(), table["n"].to_numpy())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for value, seen, uses in _branches(batches):
            scores = run_scores(value.view(np.uint64), seen, short)
            yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(uses), pa.array(scores)], ["value", "uses", "score"])

    value = F.col("value").bitwiseAND(HELD_OUT - 1)
    runs = (docs.select("text", "held_out").mapInArrow(_counted(_marked_runs), "value long, n long")
            .select(F.shiftright(value, 8 * (ORDER - 2)).alias("branch"), value.alias("value"), F.when(F.col("value") < HELD_OUT, F.col("n")).otherwise(0).alias("seen"), "n")
            .repartition("branch").groupBy("branch", "value").agg(F.sum("seen").alias("seen"), F.sum("n").alias("uses"))
            .sortWithinPartitions("value").select("value", "seen", "uses"))
    return materialize(runs.mapInArrow(scored, "value long, uses long, score double"), "byte_run_scores")


def _slots(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _scored(runs: np.ndarray, run_logs: np.ndarray, frequent: np.ndarray, frequent_counts: np.ndarray):
    """What frequent runs and words give to the scores of each text, its number of
    words, and its other runs and words. ``runs`` come with the most frequent last."""
    logs = np.log10(frequent_counts + 1.0)

    def split(known: np.ndarray, scores: np.ndarray, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        sums = np.concatenate([[0], np.cumsum(np.where(known, scores, 0.0))])
        before = np.concatenate([[0], np.cumsum(known)])
        return np.diff(before[first]), np.diff(sums[first]), pa.ListArray.from_arrays(
            pa.array((first - before[first]).astype(np.int32)), pa.array(values[~known].view(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "held_out", "n_tokens", "n_frequent", "frequent_score", "run_score", "rare", "rare_runs"]
        known_runs, known_logs = np.append(runs, np.uint64(2**64 - 1)), np.append(run_logs, 0.0)
        place = np.full(1 << SLOT_BITS, len(runs), np.int32)
        place[_slots(runs)] = np.arange(len(runs))  # of runs that share a slot, the most frequent stays
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                words, first = word_hashes(part["text"])
                at = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
                known = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
                n_frequent, frequent_score, rare = split(known, logs[at] if len(frequent) else np.zeros(len(words)), words, first)
                codes, ends = _runs(part["text"])
                at = place[_slots(codes)]
                _, run_score, rare_runs = split(known_runs[at] == codes, known_logs[at], codes, np.concatenate([[0], ends]))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["held_out"], pa.array(np.diff(first) + 1), pa.array(n_frequent),
                    pa.array(frequent_score), pa.array(run_score), rare, rare_runs], names)
    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """Score all texts by a byte model and a word baseline learnt from those not held out.

    ``docs`` needs ``doc_id`` (unique, not null), ``text`` and ``held_out``
    (boolean); other columns are ignored. Returns ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one text end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (sum of log10((c + 1) / (N + V + 1)) over
    tokens, with c the token's count, N all and V distinct tokens in training) and
    ``score``, the model's log10-probability of the lower-cased text and its end.
    Null texts count as empty. With nothing to learn from, every byte is as
    likely as any other. An empty table gives an empty result."""
    docs = docs.select("doc_id", "text", "held_out")
    training = docs.where(~F.col("held_out"))
    words = materialize(training.select("text").mapInArrow(_counted(_tokens), "value long, n long")
                        .groupBy("value").agg(F.sum("n").alias("n")), "word_counts")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    # At most 1 / FREQUENT_SHARE words can be so frequent; the others are looked up by a join.
    often = F.col("n") > FREQUENT_SHARE * totals.tokens
    frequent = words.where(often & (F.col("value") != TEXT_END_WORD)).toArrow()
    hashes, counts = frequent["value"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(hashes)
    ends = words.where(F.col("value") == TEXT_END_WORD).select("n").first()

    runs = byte_run_scores(docs)
    # Runs are told apart by the number of binary digits of their uses: as many of the highest as fit in memory.
    sizes = runs.groupBy(F.length(F.bin("uses")).alias("digits")).count().orderBy(F.desc("digits")).collect()
    digits = [r.digits for r, together in zip(sizes, accumulate(r["count"] for r in sizes)) if together <= RUNS_IN_MEMORY]
    known = runs.where(F.length(F.bin("uses")) >= min(digits, default=65)).select("value", "score", "uses").toArrow()
    rising = np.argsort(known["uses"].to_numpy(), kind="stable")
    run_values, run_logs = known["value"].to_numpy().view(np.uint64)[rising], known["score"].to_numpy()[rising]

    scored = materialize(docs.mapInArrow(_scored(run_values, run_logs, hashes[order], counts[order]), (
        "doc_id long, held_out boolean, n_tokens long, n_frequent long, frequent_score double, run_score double, rare array<long>, rare_runs array<long>")), "scored_texts")
    rare_words = (scored.select("doc_id", F.explode("rare").alias("value")).join(words.where(~often), "value")
                  .select("doc_id", F.lit(1).alias("word"), F.log10(F.col("n") + 1).alias("word_score"), F.lit(0.0).alias("run_score")))
    rare_runs = (scored.select("doc_id", F.explode("rare_runs").alias("value")).join(runs.select("value", "score"), "value")
                 .select("doc_id", F.lit(0).alias("word"), F.lit(0.0).alias("word_score"), F.col("score").alias("run_score")))
    rare = rare_words.unionAll(rare_runs).groupBy("doc_id").agg(
        F.sum("word").alias("n_rare"), F.sum("word_score").alias("rare_score"), F.sum("run_score").alias("rare_run_score"))
    space = float(np.log10(totals.tokens + totals.distinct + 1))
    end_score = float(np.log10((ends.n if ends else 0) + 1))
    return scored.drop("rare", "rare_runs").join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + (1 if ends else 0)).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) + end_score - F.col("n_tokens") * space).alias("base_score"),
        (F.col("run_score") + F.coalesce("rare_run_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``; about one in seven, by a checksum of its id, is held out from training."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2))
