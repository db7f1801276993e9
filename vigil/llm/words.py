"""Words, shingles and their 64-bit hashes for whole Arrow text columns.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return, with A-Z lower-cased. Texts are
hashed as one byte buffer in numpy, so a task spends no Python step per word.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
HASHED_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.ones(256, bool)
IN_WORD[[32, *range(9, 14)]] = False
_CODES = mix(LOWER.astype(np.uint64) + np.uint64(1))


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts take at most ``most`` bytes together
    (a longer text makes a run of its own)."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        limit = most + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the last ends)."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2**64."""
    if not _powers:
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(HASHED_BYTES, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:size], _powers["down"][:size]


def _long_word_sum(data: np.ndarray) -> int:
    """The sum that ``_word_sums`` takes over a word, for one longer than HASHED_BYTES."""
    total = 0
    for start in range(0, len(data), HASHED_BYTES):
        part = data[start:start + HASHED_BYTES]
        total += int((_CODES[part] * _powers_up_to(len(part))[0]).sum()) * pow(_MULTIPLIER, start, 1 << 64)
    return total % (1 << 64)


def _word_sums(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each word, the sum of its bytes' codes times rising powers of the multiplier.
    Words are taken in runs of at most HASHED_BYTES, so memory doesn't grow with the text."""
    sums, word = np.empty(len(first), np.uint64), 0
    while word < len(first):
        start = first[word]
        stop = int(np.searchsorted(last, start + HASHED_BYTES))
        if stop == word:
            sums[word] = _long_word_sum(data[start:last[word] + 1])
            word += 1
            continue
        begins, ends = first[word:stop] - start, last[word:stop] - start
        up, down = _powers_up_to(int(ends[-1]) + 1)
        terms = _CODES[data[start:start + len(up)]] * up
        running = np.cumsum(terms)
        sums[word:stop] = (running[ends] - running[begins] + terms[begins]) * down[begins]
        word = stop
    return sums


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word
    (with the total at the end)."""
    data, at = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    inside = IN_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    return mix(_word_sums(data, first, last)), np.searchsorted(first, at)


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words; a text with fewer words has one
    shingle of all of them, a text without words none."""
    counts = np.diff(first)
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        runs = runs * np.uint64(_MULTIPLIER) + words[k:k + len(runs)]
    text_end = np.repeat(first[1:], counts)[:len(runs)]
    runs = mix(runs[np.arange(len(runs)) + width <= text_end])
    short = np.flatnonzero((counts > 0) & (counts < width))
    out_first = np.concatenate([[0], np.cumsum(np.where(counts >= width, counts - width + 1, counts > 0))]).astype(np.int64)
    out = np.empty(out_first[-1], np.uint64)
    whole = np.zeros(len(out), bool)
    whole[out_first[short]] = True
    out[~whole] = runs
    for i in short:
        value = counts[i:i + 1].astype(np.uint64)
        for w in words[first[i]:first[i + 1]]:
            value = mix(value * np.uint64(_MULTIPLIER) + w)
        out[out_first[i]] = value[0]
    return out, out_first


def distinct_sorted(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values in order without repeats."""
    values = values.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    before = np.concatenate([[0], np.cumsum(new)])
    return values[new], before[first]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of shingle hashes of each text, sorted."""
    return distinct_sorted(*shingles(*word_hashes(texts), width))
