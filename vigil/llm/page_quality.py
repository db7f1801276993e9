"""Document quality from two views that teach each other (co-training).

One classifier reads the words of a text, the other its page metadata: source,
language, length and layout. Both start from the labelled documents. In each
round, either hands the unlabelled documents it is sure of to the other as
further examples (Blum and Mitchell, 1998). Labelled documents that neither has
seen then calibrate how the two scores combine. Quality and toxicity are learnt
separately, since metadata says much about one and little about the other.

Every round scores all unlabelled documents. The classifiers are fitted on at most
LABELLED labelled documents and about LESSONS of those that the other view is sure of.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.words import distinct_sorted, mix, text_bytes, text_slices, word_hashes
from vigil.sources.tables import read_table
from vigil.storage import materialize

LABELLED = 12_000
LESSONS = 6_000
ROUNDS = 2
SURE = 0.98
WORD_SLOTS = 1 << 18
FACT_SLOTS = 1 << 12
FEATURES = "doc_id long, words array<int>, facts array<int>"

_KINDS = np.zeros(256, np.int64)  # of bytes: 1 capitals, 2 digits, 3 marks, 4 line ends
_KINDS[65:91], _KINDS[48:58], _KINDS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]], _KINDS[10] = 1, 2, 3, 4


def _facts(part: pa.RecordBatch) -> np.ndarray:
    """Metadata of each document as slots of a table: one for each fact and value."""
    data, at = text_bytes(part["text"])
    size = np.diff(at)
    counts = [np.diff(np.concatenate([[0], np.cumsum(_KINDS[data] == k)])[at]) for k in (1, 2, 3, 4)]
    share = [np.ceil(np.sqrt(c / np.maximum(size, 1)) * 20) for c in counts[:3]]
    line = np.log2(1 + size / (1 + counts[3]))
    names = [np.array([xxhash.xxh3_64_intdigest(str(v)) for v in part[c].to_pylist()], np.uint64) for c in ("source", "lang")]
    values = [*names, *(np.floor(v).astype(np.uint64) for v in (np.log2(1 + size), line, *share))]
    return np.stack([mix(mix(v) + np.uint64(k)) % np.uint64(FACT_SLOTS) for k, v in enumerate(values)], axis=1).astype(np.int32)


def _view_parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for part in text_slices(batch, "text"):
        hashes, first = word_hashes(part["text"])
        yield part, *distinct_sorted((hashes % np.uint64(WORD_SLOTS)).astype(np.int32), first), _facts(part)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, words, first, facts in _view_parts(batch):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(words)),
                                              pa.array(list(facts), pa.list_(pa.int32()))], ["doc_id", "words", "facts"])


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _chance_of(z: float) -> float:
    return 1 / (1 + exp(-max(min(z, 30.0), -30.0)))


class View:
    """Logistic regression on which slots a document has. Slots count by how far
    their share of good documents is from chance, so rare words weigh little."""

    def __init__(self, slots: int):
        self.weights, self.bias = np.zeros(slots), 0.0

    def fit(self, rows: list[np.ndarray], good: np.ndarray, passes: int = 4) -> None:
        """Stochastic gradient descent, starting afresh; ``good`` holds 0 or 1 for each row."""
        slots, share = len(self.weights), good.mean()
        has, sizes = np.concatenate(rows), np.array([len(r) for r in rows])
        seen = np.bincount(has, minlength=slots)
        lean = (np.bincount(has, np.repeat(good, sizes), slots) - share * seen) / np.sqrt(share * (1 - share) * seen + 1)
        lean /= np.sqrt((lean[has] ** 2).mean()) if len(has) and lean.any() else 1
        weights, self.bias = np.zeros(slots), float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
        draw = np.random.default_rng(7)
        for turn in range(passes):
            rate = 0.5 / (1 + turn)
            for i in draw.permutation(len(rows)):
                row = rows[i]
                values = lean[row] / np.sqrt(len(row) + 1)
                miss = good[i] - _chance_of(float(weights[row] @ values) + self.bias)
                weights[row] += rate * miss * values
                self.bias += 0.02 * rate * miss
        self.weights = weights * lean

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[r].sum() / np.sqrt(len(r) + 1) for r in rows]) + self.bias


Rows = tuple[list[np.ndarray], list[np.ndarray]]  # the word slots and the facts of some documents


class CoTrained:
    """Two views of one yes-or-no question and how their scores combine."""

    def __init__(self, answers: np.ndarray, default: float):
        """``answers`` holds 1, 0 or NaN for each labelled row. A quarter of the rows is
        kept for calibration. Without both answers among these and the others, nothing
        is learnt and the result is always the more frequent answer (``default``
        without labels)."""
        self.views, self.answers = (View(WORD_SLOTS), View(FACT_SLOTS)), answers
        labelled = np.flatnonzero(~np.isnan(answers))
        drawn = np.random.default_rng(3).permutation(labelled)
        self.held, self.known = drawn[:len(drawn) // 4], np.sort(drawn[len(drawn) // 4:])
        share = answers[labelled].mean() if len(labelled) else default
        self.combine = np.array([0.0, 0.0, 1.0 if share >= 0.5 else -1.0])
        self.learns = min(len(set(answers[self.known])), len(set(answers[self.held]))) == 2

    def fit(self, rows: Rows, lessons: list[tuple[list[np.ndarray], np.ndarray]]) -> None:
        """Learn both views from the known rows and from what each was taught by the other."""
        for view, data, (more, answers) in zip(self.views, rows, lessons):
            view.fit([data[i] for i in self.known] + more, np.concatenate([self.answers[self.known], answers]))

    def calibrate(self, rows: Rows) -> None:
        both = np.stack([*(v.scores([data[i] for i in self.held]) for v, data in zip(self.views, rows)), np.ones(len(self.held))], axis=1)
        self.combine = np.array([0.5, 0.5, 0.0])
        for _ in range(30):  # Newton's method with a small penalty
            p = _chance(both @ self.combine)
            slope = both.T @ (self.answers[self.held] - p) - 0.1 * self.combine
            self.combine += np.linalg.solve((both * (p * (1 - p))[:, None]).T @ both + 0.1 * np.eye(3), slope)

    def scores(self, words: np.ndarray, first: np.ndarray, facts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What either view makes of documents whose word slots stand in a row."""
        text, page = self.views
        sums = np.concatenate([[0], np.cumsum(text.weights[words])])[first]
        return np.diff(sums) / np.sqrt(np.diff(first) + 1) + text.bias, page.weights[facts].sum(axis=1) / np.sqrt(facts.shape[1] + 1) + page.bias

    def chance(self, *features: np.ndarray) -> np.ndarray:
        """The calibrated chance of yes, from both views."""
        text, page = self.scores(*features)
        return _chance(self.combine[0] * text + self.combine[1] * page + self.combine[2])


def _sure(models: dict[str, CoTrained]):
    """For each document and question, what the words teach the facts and the facts teach the words: yes, no or nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, *features in _view_parts(batch):
                columns = {"doc_id": part["doc_id"]}
                for question, model in models.items():
                    for pupil, scores in zip(("facts", "words"), model.scores(*features)):
                        chance = _chance(scores)
                        columns[f"{question}_{pupil}"] = pa.array(chance > 0.5, mask=np.maximum(chance, 1 - chance) < SURE)
                yield pa.RecordBatch.from_pydict(columns)
    return run


def _lessons(docs: DataFrame, labels: DataFrame, models: dict[str, CoTrained]) -> dict[str, list[tuple[list[np.ndarray], np.ndarray]]]:
    """Per question, further examples for the words and for the facts: of all documents
    without a label that the other view is sure of, about LESSONS drawn by a hash of doc_id."""
    names = [f"{question}_{pupil}" for question in models for pupil in ("words", "facts")]
    known = labels.select("doc_id", *[F.col(q).alias(f"known_{q}") for q in models])
    answers = docs.mapInArrow(_sure(models), "doc_id long, " + ", ".join(f"{q}_{p} boolean" for q in models for p in ("facts", "words")))
    sure = materialize(answers.where(F.coalesce(*names).isNotNull()).join(known, "doc_id", "left").select(
        "doc_id", *[F.when(F.col(f"known_{n.rsplit('_', 1)[0]}").isNull(), F.col(n)).alias(n) for n in names]), "sure_documents")
    counts = sure.agg(*[F.count(n).alias(n) for n in names]).first()
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5
    drawn = sure.select("doc_id", *[F.when(place * counts[n] < LESSONS, F.col(n)).alias(n) for n in names]).where(F.coalesce(*names).isNotNull())
    drawn = materialize(drawn, "lessons")
    table = docs.join(drawn.select("doc_id"), "doc_id", "left_semi").mapInArrow(_features, FEATURES).join(drawn, "doc_id").toArrow().sort_by("doc_id")
    lessons = {}
    for question in models:
        lessons[question] = []
        for pupil in ("words", "facts"):
            own = table.filter(table[f"{question}_{pupil}"].is_valid())
            lessons[question].append(([r.values.to_numpy() for r in own[pupil]], np.array(own[f"{question}_{pupil}"].to_pylist(), float)))
    return lessons


def train(docs: DataFrame, labels: DataFrame) -> tuple[CoTrained, CoTrained]:
    """Fit the quality and the toxicity model, starting from labelled documents drawn by a hash of doc_id."""
    docs = docs.select("doc_id", "text", "source", "lang")
    labels = labels.where("doc_id is not null and (quality is not null or toxic is not null)").groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    chosen = labels.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    sample = materialize(chosen, "training_sample")
    texts = docs.join(sample.select("doc_id"), "doc_id", "left_semi")
    table = texts.mapInArrow(_features, FEATURES).join(sample, "doc_id").toArrow().sort_by("doc_id")
    rows = tuple([r.values.to_numpy() for r in table[c]] for c in ("words", "facts"))
    quality, toxic = (CoTrained(np.array(table[c].to_pylist(), float), default) for c, default in (("quality", 1.0), ("toxic", 0.0)))
    learning = {name: model for name, model in (("quality", quality), ("toxic", toxic)) if model.learns}
    nothing = [([], np.empty(0))] * 2
    for turn in range(ROUNDS + 1 if learning else 0):
        lessons = _lessons(docs, labels, learning) if turn else {}
        for name, model in learning.items():
            model.fit(rows, lessons.get(name, nothing))
    for model in learning.values():
        model.calibrate(rows)
    return quality, toxic


def _judged(quality: CoTrained, toxic: CoTrained):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, *features in _view_parts(batch):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(quality.chance(*features)), pa.array(toxic.chance(*features))], ["doc_id", "quality", "toxicity"])
    return run


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents and decide which to keep.

    ``docs`` needs ``doc_id`` (unique, not null), ``text``, ``source`` and
    ``lang``; ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0, 1 or null).
    Other columns are ignored. Returns ``doc_id``, ``quality`` (chance of being
    good), ``toxicity`` (chance of being toxic) and ``kept`` (good and not
    toxic). Nulls in other columns are values of their own; a null text counts as
    empty. Without labels of both kinds, all documents get the more frequent
    answer, or are kept if there are none. An empty table gives an empty result."""
    quality, toxic = train(docs, labels)
    return (docs.select("doc_id", "text", "source", "lang")
            .mapInArrow(_judged(quality, toxic), "doc_id long, quality double, toxicity double")
            .withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxicity") < 0.5)))


def _good(quality: CoTrained, toxic: CoTrained):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, *features in _view_parts(batch):
                yield part.filter(pa.array((quality.chance(*features) >= 0.5) & (toxic.chance(*features) < 0.5)))
    return run


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that ``judge_documents`` would keep."""
    return docs.mapInArrow(_good(*train(docs, labels)), docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all ``documents`` by models learnt from ``labels``."""
    return judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
