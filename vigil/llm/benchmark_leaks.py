"""Benchmark items that documents contain, whole or with a few edits.

An item with an error budget of k edits is split into k + 1 pieces. However k
edits fall, one piece stays intact, so every leak shows as an exact hit of a
piece. Hits of all pieces are found in one pass over each text, and the stretch
around a hit is verified with the bit-parallel edit distance of Myers (1999).
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.tables import read_table
from vigil.storage import materialize

EDIT_SHARE = 0.05
BLOCK_CHARS = 4 << 20
SPACES = re.compile(r"[\t\n\x0b\f\r]")


def plain(text: str) -> str:
    """Lower case, with every white space a space, and as long as before."""
    lower = text.lower()
    return SPACES.sub(" ", lower if len(lower) == len(text) else "".join(c.lower()[0] for c in text))


class Pattern:
    """A text to find with up to ``budget`` edits."""

    def __init__(self, text: str, budget: int):
        self.size, self.budget = len(text), budget
        self.places, self.reverse = defaultdict(int), defaultdict(int)
        for i, c in enumerate(text):
            self.places[c] |= 1 << i
            self.reverse[c] |= 1 << len(text) - 1 - i
        cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
        self.pieces = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]

    def matches(self, text: str, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """Start, end and edits of the matches within ``text[start:stop]``, leftmost first.
        Of those that end close together, the best is given. A pattern too short for
        edits matches whole words only."""
        found = None
        state = fresh = (1 << self.size) - 1, 0, self.size
        at, back = start, min(self.budget, self.size - self.budget - 1)
        while at < stop or found:
            if found and (at == stop or at - found[0] >= 2 * self.budget):
                end = found[0]
                begin, edits = self._begin(text, start, end)
                if self.budget or not (text[begin - 1:begin + 1].isalnum() and begin or text[end - 1:end + 1].isalnum() and end < len(text)):
                    yield begin, end, edits
                found, state, at = None, fresh, end - back
                continue
            state = self._step(self.places.get(text[at], 0), *state)
            at += 1
            if state[2] <= self.budget and (found is None or state[2] < found[1]):
                found = at, state[2]

    def _begin(self, text: str, start: int, end: int) -> tuple[int, int]:
        """Where the best match that ends at ``end`` begins, and its edits."""
        state, best, begin = ((1 << self.size) - 1, 0, self.size), self.size, end
        for at in range(end - 1, max(start, end - self.size - self.budget) - 1, -1):
            state = self._step(self.reverse.get(text[at], 0), *state, 1)
            if state[2] < best:
                best, begin = state[2], at
        return begin, best

    def _step(self, equal: int, up: int, down: int, distance: int, whole: int = 0) -> tuple[int, int, int]:
        """One more character of text, which stands at the places ``equal`` of the pattern:
        where the column of distances rises and falls, and the distance of the whole pattern
        to the best stretch that ends here, or with ``whole`` 1 to all text so far."""
        full, top = (1 << self.size) - 1, 1 << self.size - 1
        level = equal | down
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(across | up), up & across
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 | whole, less << 1
        return (less | ~(level | more)) & full, more & level & full, distance


def _joined(windows: list[list[int]]) -> list[list[int]]:
    """Windows in order, those that overlap as one."""
    joined: list[list[int]] = []
    for start, stop in sorted(windows):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], stop)
        else:
            joined.append([start, stop])
    return joined


def _leaks(items: list[tuple[int, str]], share: float):
    """Leaks of a block of items, found with one automaton per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [Pattern(text, int(share * len(text))) for _, text in items]
        owners = defaultdict(list)
        for number, pattern in enumerate(patterns):
            for offset, piece in pattern.pieces:
                owners[piece].append((number, offset))
        pieces = ahocorasick.Automaton()
        for piece, places in owners.items():
            pieces.add_word(piece, (len(piece), places))
        pieces.make_automaton()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text, windows = plain(text or ""), defaultdict(list)
                for last, (size, places) in pieces.iter(text):
                    for number, offset in places:
                        at, pattern, near = last + 1 - size - offset, patterns[number], windows[number]
                        start, stop = at - pattern.budget, at + pattern.size + 2 * pattern.budget
                        if near and near[-1][0] <= stop and start <= near[-1][1]:
                            near[-1][:] = min(start, near[-1][0]), max(stop, near[-1][1])
                        else:
                            near.append([start, stop])
                for number, near in windows.items():
                    for start, stop in _joined(near):
                        rows += ((doc_id, items[number][0], *found) for found in patterns[number].matches(text, max(start, 0), min(stop, len(text))))
            columns = zip(*sorted(set(rows))) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "start", "end", "edits"])
    return run


def benchmark_leaks(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Every occurrence of a benchmark item in a document with at most
    ``edit_share`` of the item's length in edits; case and kind of white space
    do not matter.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id``, ``item_id``,
    ``start`` and ``end`` (code points, end exclusive) and ``edits``. Items too short
    for a single edit are found as whole words only. Null and
    blank texts contain nothing, and null and blank items occur nowhere. Equal
    items are all reported. Empty tables give an empty result.

    Items are matched in blocks of about BLOCK_CHARS characters, one pass over
    the documents for each, so a task's automaton stays small for any benchmark."""
    items = items.where(F.trim(F.regexp_replace("text", r"\s", " ")) != "").select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    items = materialize(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "benchmark_blocks")
    docs, found = docs.select("doc_id", "text"), None
    for block in range(blocks):
        chosen = [(r.item_id, plain(r.text).strip()) for r in items.where(F.col("block") == block).collect()]
        leaks = docs.mapInArrow(_leaks(chosen, edit_share), "doc_id long, item_id long, start long, end long, edits long") if chosen else None
        found = leaks if found is None else found if leaks is None else found.union(leaks)
    return found if found is not None else docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start long, end long, edits long")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of all ``benchmark`` items in all ``documents``."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
