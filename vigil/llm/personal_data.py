"""Personal data and credentials in texts.

E-mail and IP addresses, payment cards and international phone numbers have
exact formats and are always found by them. For what has no fixed format
(disguised addresses, local phone numbers, passwords, keys), generous generators
propose overlapping spans, and boosted trees judge each by its format and
context. The trees learn from made-up values planted in stretches of the given
documents; examples held back set the threshold of each kind of span so that
nearly all it selects is personal.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.boosting import BoostedTrees
from vigil.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
CONTEXTS = 500
EXAMPLES = 4000
PRECISION = 0.99
JUDGED = 200

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

NUMBER_GROUPS = re.compile(r"\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,6}){1,5}")
DISGUISED = re.compile(r"[\w.+-]{1,64} ?[\[(](?:at|AT)[\])] ?[\w-]{1,64}(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[\w-]{1,64})+")
ASSIGNED = re.compile(r"(?i:passw(?:or)?d|passwd|secret|token|key)\s{0,3}[=:]\s{0,3}[\"']?([^\s\"']{6,200}[!#-&(-~]*+)")
CODE = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_/+-")
CODE_REST = re.compile(r"[A-Za-z0-9_/+-]*+")
CUES = re.compile(r"(?i:passw|secret|token|key|auth|login)[^\n]{0,12}$"), re.compile(r"(?i:tel|phone|call|fax|mobil|contact)[^\n]{0,12}$")


def luhn(digits: str) -> bool:
    """Whether a number passes the check of payment cards."""
    return (sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind of the values with exact formats, leftmost first for
    each kind. A stretch that has the form but fails its check is passed over."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end(), 0))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if DIGIT.search(text):
        found += [(*m.span(), 1) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
                found.append((*m.span(), 2))
        found += [(*m.span(), 3) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Overlapping spans that might be personal, as start, end and kind."""
    if "at" in text and ("[" in text or "(" in text):
        yield from ((*m.span(), 0) for m in DISGUISED.finditer(text))
    if "=" in text or ":" in text:
        yield from ((*m.span(1), 4) for m in ASSIGNED.finditer(text))
    end = code_end = 0
    while digit := DIGIT.search(text, end):
        start = digit.start()
        while start > end and text[start - 1] in CODE:
            start -= 1
        if digit.start() >= code_end:
            code_end = CODE_REST.match(text, digit.start()).end()
        if code_end - start >= 8:
            yield start, code_end, 4
        end = digit.end()
        if groups := NUMBER_GROUPS.match(text, digit.start() - (text[digit.start() - 1:digit.start()] == "(")):
            yield (*groups.span(), 3)
            end = groups.end()
        while end < len(text) and text[end].isalnum():
            end += 1


def span_features(text: str, start: int, end: int) -> list[float]:
    """Format and context of a span; a long one is judged by its first JUDGED characters."""
    value, before, after = text[start:min(end, start + JUDGED)], text[max(0, start - 24):start], text[end:end + 1]
    size, digits = len(value), sum(c.isdigit() for c in value)
    kinds = ["d" if c.isdigit() else "l" if c.isalpha() else "o" for c in value]
    return [size, digits, digits / size, sum(c.isupper() for c in value) / size, sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
            len(set(value)) / size, kinds.count("o"), float(all(c in "0123456789abcdefABCDEF" for c in value)), value.count("-") + value.count(" "),
            value.count(".") + value.count("/"), float(before.rstrip(" \"'")[-1:] in ("=", ":")), float(bool(CUES[0].search(before))),
            float(bool(CUES[1].search(before))), float(before[-1:].isalnum() or after.isalnum()), float(before[-1:] in "$€£#" and before != ""), float(after == "%")]


def _made_up(draw: random.Random) -> tuple[str, int | None]:
    """An invented value for training, with its kind, or None if it is harmless."""
    some = lambda letters, n: "".join(draw.choices(letters, k=n))
    digits, hexes, letters = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    upper = letters.upper() + digits
    sign, word = draw.choice(["=", ": ", " = "]), draw.choice(["password", "token", "secret", "api_key", "passwd"])
    mark = draw.choice(["", '"'])
    return draw.choice([
        lambda: (f"{word}{sign}{mark}{some(draw.choice([hexes, letters + digits, upper]), draw.randint(8, 40))}{mark}", 4),
        lambda: (some(letters, 4).upper() + some(upper, 16), 4),
        lambda: (some(letters + upper, draw.randint(28, 40)), 4),
        lambda: (f"{some(letters, 6)} (at) {some(letters, 7)}{draw.choice(['.', ' (dot) '])}com", 0),
        lambda: (f"{some(letters, 6)}[at]{some(letters, 7)}{draw.choice(['.', '[dot]'])}org", 0),
        lambda: (f"({some(digits, 3)}) {some(digits, 3)}-{some(digits, 4)}", 3),
        lambda: ("tel " + draw.choice(["-", " ", "."]).join(some(digits, n) for n in (3, 3, 4)), 3),
        lambda: (f"{draw.randint(1900, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}", None),
        lambda: (f"{draw.randint(1900, 1999)}-{draw.randint(2000, 2030)}", None),
        lambda: (f"{draw.randint(0, 99)}.{draw.randint(0, 99)}.{draw.randint(0, 99)}", None),
        lambda: (f"${draw.randint(10, 999)} {some(digits, 3)}.{some(digits, 2)}", None),
        lambda: (some(digits, draw.randint(1, 12)), None),
        lambda: (f"{some(letters, draw.randint(3, 12))}{some(digits, draw.randint(1, 3))}", None),
        lambda: (f"{some(letters, 5)}-{some(digits, 2)}-{some(letters, 6)}/{some(letters, 7)}", None),
        lambda: (f"key: {some(letters, draw.randint(6, 12))}", None),
        lambda: (f"{some(digits, 2)} {some(digits, 3)} {some(letters, 6)}", None),
    ])()


def _joined(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that spans cover together, in order."""
    starts, ends = [], []
    for a, b, _ in sorted(spans):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


class Detector:
    """Finds personal data in texts; trained on stretches of text as context."""

    def __init__(self, contexts: list[str]):
        draw, rows, answers, kinds = random.Random(5), [], [], []
        for _ in range(EXAMPLES):
            before, after = (draw.choice(contexts or [""]) for _ in range(2))
            value, kind = _made_up(draw)
            text, start = f"{before} {value} {after}", len(before) + 1
            for a, b, proposed in candidates(text):
                if a < start + len(value) and b > start:
                    rows.append(span_features(text, a, b))
                    kinds.append(proposed)
                    answers.append(float(proposed == kind and a >= start - 1 and b <= start + len(value)))
        features, answers, kinds = np.array(rows), np.array(answers), np.array(kinds)
        held = np.arange(len(rows)) % 3 == 0
        self.trees = BoostedTrees(features[~held], answers[~held])
        chance, self.least = self.trees.chance(features[held]), {}
        for kind in set(kinds):
            own = kinds[held] == kind
            order = np.argsort(-chance[own])
            right = np.cumsum(answers[held][own][order]) / np.arange(1, own.sum() + 1)
            enough = np.flatnonzero(right >= PRECISION)
            self.least[int(kind)] = max(0.5, float(chance[own][order][enough[-1]])) if len(enough) else 1.1

    def find(self, text: str) -> list[tuple[int, int, int, bool]]:
        """Start, end and kind of all personal spans, and whether the format is
        exact, by start and kind. Of overlapping proposals, the likeliest stays; of
        likely secrets that end together, the longest."""
        fixed = fixed_formats(text)
        spans = [(*span, True) for span in fixed]
        if proposed := sorted(set(candidates(text))):
            chance = self.trees.chance(np.array([span_features(text, a, b) for a, b, _ in proposed]))
            likely = [c >= self.least.get(kind, 1.1) for c, (_, _, kind) in zip(chance, proposed)]
            longest: dict[int, int] = {}
            for (a, b, kind), good in zip(proposed, likely):
                if good and kind == 4:
                    longest.setdefault(b, a)
            starts, ends = _joined(fixed)
            for i in np.argsort(-chance, kind="stable"):
                own, b, kind = proposed[i]
                for a in (longest[b], own) if likely[i] and kind == 4 else (own,) if likely[i] else ():
                    at = bisect_right(ends, a)
                    if at == len(starts) or starts[at] >= b:
                        starts.insert(at, a)
                        ends.insert(at, b)
                        spans.append((a, b, kind, False))
                        break
        return sorted(spans, key=lambda s: (s[0], s[2], s[1]))


def train_detector(docs: DataFrame) -> Detector:
    """Train on short stretches of at most CONTEXTS documents: by a hash of doc_id, each
    document falls into one of as many slots, and one of each slot is drawn."""
    at = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - 60, F.lit(1))).cast("int") + 1
    rows = docs.where("length(text) > 0").select(F.substring("text", at, F.lit(60)).alias("near"), F.xxhash64("doc_id").alias("draw"))
    drawn = rows.groupBy(F.pmod("draw", F.lit(CONTEXTS)).alias("slot")).agg(F.min(F.struct("draw", "near")).alias("first"))
    return Detector([r.near for r in drawn.select("slot", "first.near").orderBy("slot").collect()])


SPANS = "array<struct<start:long,end:long,kind:string,exact:boolean>>"


def _found(detector: Detector):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("exact", pa.bool_())]))
        for batch in batches:
            spans = [[{"start": a, "end": b, "kind": KINDS[k], "exact": exact} for a, b, k, exact in detector.find(text or "")]
                     for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])
    return run


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: start and end (code points, end
    exclusive), kind (one of KINDS) and whether it has an exact format.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have no spans. An empty table gives an empty result."""
    return docs.select("doc_id", "text").mapInArrow(_found(train_detector(docs)), f"doc_id long, spans {SPANS}")


def _redacted(detector: Detector):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text in batch["text"].to_pylist():
                parts, at = [], 0
                for a, b, kind, _ in detector.find(text or ""):
                    if b > at:
                        parts += [text[at:max(a, at)], f"[{KINDS[kind]}]" if a >= at else ""]
                        at = b
                texts.append("".join([*parts, text[at:]]) if parts else text)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
    return run


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with each personal span of ``text``
    replaced by its kind in brackets; null texts stay null."""
    return docs.mapInArrow(_redacted(train_detector(docs)), docs.schema)


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``: counts of the exact kinds, a checksum of
    their places, and the places of all spans."""
    exact = F.filter("spans", lambda s: s["exact"])
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["exact"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *[count(kind) for kind in KINDS[:4]], F.sha2(places(exact), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
