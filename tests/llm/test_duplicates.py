"""Near-duplicate operators against brute force, on texts and vectors made up here."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from vigil.llm.components import components
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.repeated_passages import repeated_passages, units_of, without_passages
from vigil.llm.similar_vectors import similar_vectors


def groups(ids, linked):
    """Smallest id reachable from each id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def some_texts():
    draw = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(60, 120))
        for _ in range(draw.randint(1, 12)):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    return [*texts, texts[0].upper(), texts[0].replace(" ", "\n\t"), "one two", "One  two", "one", "", " \n", None, "é x y z"]


def test_near_duplicates_equal_brute_force(spark):
    texts = some_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    for width, percent in ((3, 85), (5, 80)):
        sets = []
        for t in texts:
            w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
            sets.append({tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
        linked = [(a, b) for b in range(len(sets)) for a in range(b)
                  if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
        least = groups(range(len(sets)), linked)
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(rows, width, percent).collect()}
        assert got == {i: (len(s), least[i], least[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates(rows.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select((F.col("id") + 1).alias("a"), F.col("id").alias("b")).repartition(7)
    assert {(r.id, r.component) for r in components(links).collect()} == {(i, 0) for i in range(1, 301)}


def test_similar_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = []
    for group in range(30):
        centre = draw.normal(size=16)
        rows += [((centre + draw.normal(size=16) * 0.12).tolist(), group % 3) for _ in range(8)]
    rows += [rows[0], rows[0], (None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] * 16, 1), (rows[0][0], None), ([], 1), ([1.0], 1), ([2.0], 1),
             ([1e-200, 2e-200], 1), ([2e-200, 4e-200], 1), ([3e200, 6e200], 1)]
    table = spark.createDataFrame([(i, v, g) for i, (v, g) in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    unit = lambda x: x / abs(x).max() / np.linalg.norm(x / abs(x).max())
    cosine = lambda x, y: unit(x) @ unit(y)
    usable = {i: np.array(v) for i, (v, g) in enumerate(rows) if v and g is not None and None not in v and np.isfinite(v).all() and any(v)}
    linked = [(a, b) for b in usable for a in usable
              if a < b and rows[a][1] == rows[b][1] and len(usable[a]) == len(usable[b]) and cosine(usable[a], usable[b]) >= 0.98]
    least = groups(range(len(rows)), linked)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(table).collect()}
    assert got == {i: (sum(i in pair for pair in linked), least[i], least[i] == i) for i in range(len(rows))}
    assert similar_vectors(table.limit(0)).count() == 0


def test_repeated_passages_are_cut_from_later_documents(spark):
    passage = " ".join(f"Sentence {k} says a thing or two about topic {k}." for k in range(6))
    texts = {1: f"Own start. {passage}", 2: f"Another start.\n{passage.upper()}\nIts end.", 3: f"{passage} {passage}", 4: "Own start. Clean.", 5: None, 6: ""}
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, start long")
    found = repeated_passages(docs)
    assert {(r.doc_id, texts[r.doc_id][r.start:r.end].strip().lower(), r.kept_doc_id) for r in found.collect()} == {
        (2, passage.lower(), 1), (3, f"{passage} {passage}".lower(), 1)}
    left = {r.doc_id: r.text for r in without_passages(docs, found).collect()}
    assert left[2].split() == ["Another", "start.", "Its", "end."] and not left[3].strip()
    assert {i: left[i] for i in (1, 4, 5, 6)} == {i: texts[i] for i in (1, 4, 5, 6)}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_units_of_a_text_with_long_runs_of_blanks():
    text = "One. " + " " * 1_000_000 + "\n" + " \n" * 500_000 + " two ... ! three"
    assert [m[0].strip() for m in units_of(text)] == ["One.", "two ...", "three"]


def test_passages_that_start_and_end_inside_sentences(spark):
    words = [f"w{k}" for k in range(60)]
    passage = " ".join(words[:20]) + ". " + " ".join(words[20:30]) + ". " + " ".join(words[30:50])
    texts = {1: f"Here we see {passage} and more.", 2: f"But there {passage.upper()} or less. The end.", 3: f"{' '.join(words[20:30])}. Other words"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeated_passages(docs)
    assert [(r.doc_id, r.n_words, r.kept_doc_id, texts[r.doc_id][r.start:r.end]) for r in found.collect()] == [(2, 50, 1, passage.upper())]
    left = {r.doc_id: r.text for r in without_passages(docs, found).collect()}
    assert left == {**texts, 2: "But there  or less. The end."}
