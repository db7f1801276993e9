"""Operators on texts and pages; all texts, addresses and credentials are made up for the tests."""

import math
import random
import re
from collections import Counter

import zstandard
from pyspark.sql import functions as F

from vigil.llm import text_likelihood
from vigil.llm.archives import read_archives, write_archives
from vigil.llm.benchmark_leaks import Pattern, benchmark_leaks
from vigil.llm.page_quality import good_documents, judge_documents
from vigil.llm.personal_data import Detector, find_personal_data, fixed_formats, redact_personal_data
from vigil.llm.source_mixing import mix_sources, rotating_weights, training_rows
from vigil.llm.text_likelihood import score_documents
from vigil.llm.url_reputation import admit_pages


def test_archives_round_trip(spark, tmp_path):
    pages = {1: ("http://a.example/ü x", "<p>one</p>"), 2: (None, None), 3: ("http://b.example/\r\nX: y", ""), 4: ("u", "<p>one</p>"), 5: ("u", "é\r\n\r\n" * 200_000)}
    rows = spark.createDataFrame([(i, u, h) for i, (u, h) in pages.items()], "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    write_archives(rows, folder)
    got = {r.record_id: r for r in read_archives(spark, folder).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 4, 2: 3, 3: None, 4: None, 5: None}
    assert all(r.payload_bytes == len((pages[i][1] or "").encode()) for i, r in got.items())
    assert all(bytes(r.payload).decode() == pages[i][1] for i, r in got.items() if r.record_type == "response")
    assert [r.record_id for r in read_archives(spark, folder, {4}).collect()] == [4]
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(f.read_bytes(), read_across_frames=True).read() for f in (tmp_path / "archive").glob("part-*"))
    assert plain.count(b"WARC/1.1\r\n") == 5
    write_archives(rows.limit(0), str(tmp_path / "none"))


def test_leaks_within_the_error_budget(spark):
    draw = random.Random(2)
    item = "".join(draw.choices("abcdefgh ", k=100)).strip()
    edited = item[:20] + "X" + item[21:50] + item[52:80] + "Y" + item[80:]
    broken = "".join(c if k % 7 else "Z" for k, c in enumerate(item))
    docs = {1: f"so {item.upper()} it is", 2: f"{edited}", 3: broken, 4: None, 5: "", 6: item.replace(" ", "\n") + item}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.edits) for r in benchmark_leaks(rows, items).collect())
    assert got == [(1, 7, 0), (2, 7, 4), (6, 7, 0), (6, 7, 0)]
    assert benchmark_leaks(rows, items.limit(0)).count() == benchmark_leaks(rows.limit(0), items).count() == 0


def edit_distances(item, text, skip_cost):
    """After each character of ``text``, the distance of ``item`` to what was read, with a cost for each one skipped before it."""
    column, out = list(range(len(item) + 1)), []
    for c in text:
        last, column = column, [column[0] + skip_cost]
        for k, own in enumerate(item, 1):
            column.append(min(last[k] + 1, column[-1] + 1, last[k - 1] + (own != c)))
        out.append(column[-1])
    return out


def test_leaks_equal_plain_edit_distances():
    draw = random.Random(3)
    for _ in range(300):
        item, budget = "".join(draw.choices("ab-", k=draw.randint(8, 14))), draw.randint(1, 2)
        text = "".join(draw.choices("ab-", k=30)) + item[:4] + draw.choice("abc") + item[5:]
        least = edit_distances(item, text, 0)
        found = list(Pattern(item, budget).matches(text, 0, len(text)))
        assert found and min(edits for _, _, edits in found) == min(least)
        assert all(edit_distances(item, text[start:end], 1)[-1] == edits <= budget for start, end, edits in found)
        assert all(any(abs(end - 1 - at) <= len(item) for _, end, _ in found) for at, edits in enumerate(least) if edits <= budget)


def test_short_items_are_whole_words_and_long_runs_end_soon(spark):
    items = spark.createDataFrame([(1, "a"), (2, "a"), (3, "what is this? " + "-" * 60)], "item_id long, text string")
    texts = {1: "He said yes to all.", 2: "A, b", 3: "-" * 300_000, 4: "so what is this? " + "-" * 300_000}
    docs = spark.createDataFrame([(*row, "x") for row in texts.items()], "doc_id long, text string, item_id string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()) == [(2, 1), (2, 2), (4, 3)]


def test_quality_is_learnt_from_labels(spark):
    draw = random.Random(1)
    texts, labels = [], []
    for i in range(900):
        good, toxic = i % 4 != 0, i % 5 == 0
        words = draw.choices([f"w{k}" for k in range(300)], k=60)
        words = words if good else [w.upper() + "!!" for w in words]
        texts.append((i, " ".join(words + ["grumblefoot"] * toxic), "s1", None, toxic))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame([*texts, (900, None, None, None, None)], "doc_id long, text string, source string, lang string, toxic boolean")
    known = spark.createDataFrame([*labels[:600], (5000, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in judge_documents(docs, known).collect()}
    right = sum(kept[i] == (q == 1 and t == 0) for i, q, t in labels[600:])
    assert right >= 0.95 * 300
    assert {r.doc_id for r in good_documents(docs, known).collect()} == {i for i, k in kept.items() if k}
    assert judge_documents(docs, known.limit(0)).where("kept").count() == 901
    assert judge_documents(docs.limit(0), known).count() == 0


def test_url_rules_and_reputation(spark):
    urls = ["http://X.example.net/en/a", "http://example.net/fr/", "https://a.org/fr/b?x", "http://example.com/de/", "notnet/", None, "http://net?q#/",
            *[f"http://bad.test/{k}" for k in range(40)], *[f"http://good{k}.test/" for k in range(40)]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(k, 7 <= k < 45) for k in range(7, 80)], "page_id long, bad boolean")
    got = {r.page_id: r for r in admit_pages(pages, outcomes).collect()}
    assert [(got[k].rule, got[k].verdict) for k in range(4)] == [("example.net/en/", "allow"), ("net/", "block"), ("org/fr/", "allow"), ("example.com/de/", "block")]
    assert (got[4].host, got[5].host, got[6].host, got[6].path, got[6].rule) == ("", "", "net", "", None)
    assert {got[k].verdict for k in range(7, 47)} == {"block"} and {got[k].verdict for k in range(47, 87)} == {"allow"}
    assert admit_pages(pages, outcomes.limit(0)).count() == len(urls) and admit_pages(pages.limit(0), outcomes).count() == 0


def test_exact_formats_equal_plain_patterns():
    draw = random.Random(1)
    for _ in range(5000):
        text = "".join(draw.choice("aB1234567890..@@-+ ()_%é4") for _ in range(draw.randint(0, 45)))
        mail = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(a, b) for a, b, k in fixed_formats(text) if k == 0] == mail and [(a, b) for a, b, k in fixed_formats(text) if k == 1] == ip


def test_personal_data_is_found_and_redacted(spark):
    texts = {1: "write to ann.b@mail.example now", 2: 'then token = "9f8a7c6e5d4b3a2f1e0d9c8b7a6f5e4d3c2b1a09" ok', 3: "version 2.0.1 of 2021", 4: None, 5: ""}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, spans string")
    got = {r.doc_id: [(s.kind, s.exact) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got == {1: [("email", True)], 2: [("secret", False)], 3: [], 4: [], 5: []}
    left = {r.doc_id: r.text for r in redact_personal_data(docs).collect()}
    assert left == {**texts, 1: "write to [email] now", 2: 'then token = "[secret]" ok'}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_long_secrets_are_redacted_to_their_end():
    draw = random.Random(8)
    detector = Detector(["we went to the market and bought some bread for the evening"])
    for letters in ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"):
        for size in (60, 500, 5000):
            key = "".join(draw.choices(letters, k=size))  # made up for this test
            for before in ("then token = ", 'then token="', "it was "):
                text = f'{before}{key}" and so on'
                assert [(a, b) for a, b, _, _ in detector.find(text)] == [(len(before), len(before) + size)], (before, size)


def test_many_phone_numbers_and_other_columns():
    detector = Detector(["we went to the market and bought some bread for the evening"])
    text = "call (212) 555-0147 or " * 20_000  # a made-up number
    assert sum(kind == 3 for _, _, kind, _ in detector.find(text)) == 20_000


def test_mix_keeps_whole_texts_and_all_columns(spark):
    rows = [(i, "ab"[i % 2], f"one\ntwo  {i}", i, None, "x", 7) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int, words string, copy string, taken int")
    mixed = training_rows(docs, mix_sources(docs, rotating_weights(docs)))
    assert mixed.columns == [*docs.columns, "position"]
    assert {tuple(r)[:-1] for r in mixed.collect()} <= set(rows)


def test_mix_meets_targets(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None, "tiny" if i % 50 == 0 else "a"]), " ".join(["w"] * draw.randint(0, 40))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, "a", None), (601, "empty", "")], "doc_id long, source string, text string")
    got = mix_sources(docs, rotating_weights(docs)).join(docs, "doc_id").toPandas()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by.taken - by.target) <= 1).all() and (by.target <= 3 * by["size"] + 1e-6).all()
    assert (got.taken <= 3 * got["size"]).all() and abs(by.target.sum() - by["size"].sum()) < 1e-6
    ordered = training_rows(docs, mix_sources(docs, rotating_weights(docs))).toPandas()
    assert ordered.position.is_monotonic_increasing and ordered.position.between(0, 1).all()
    whole = Counter(dict(zip(got.doc_id, (2 * got.taken + got["size"]) // (2 * got["size"]).clip(lower=1))))
    assert Counter(ordered.doc_id) == +whole and set(ordered.text) <= {text for _, _, text in rows}
    assert mix_sources(docs.limit(0), rotating_weights(docs)).count() == 0


def test_likelihoods(spark):
    draw = random.Random(9)
    texts = [" ".join(draw.choices(["The", "cat", "sat", "on", "mats", "é"], k=draw.randint(1, 30))) for _ in range(60)] + [None, "", "zebra"]
    docs = spark.createDataFrame([(i, t, i % 3 == 0) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    tokens = [(t or "").lower().split() + [None] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    everything = sum(seen.values())
    for r in score_documents(docs).collect():
        want = sum(math.log10((seen[w] + 1) / (everything + len(seen) + 1)) for w in tokens[r.doc_id])
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.train_tokens == everything
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(seen[w] > 0 for w in tokens[r.doc_id]))
    unseen = spark.createDataFrame([(100, "the cat sat", True), (101, "qxz vwk jjj", True)], docs.schema)
    score = {r.doc_id: r.score for r in score_documents(docs.unionAll(unseen)).collect()}
    assert score[100] > score[101]
    assert score_documents(docs.withColumn("held_out", F.lit(True))).where("score < 0").count() == len(texts)
    assert score_documents(docs.limit(0)).count() == 0


def next_bytes(seen, before):
    """Chances of all bytes after ``before``, by plain prediction by partial matching."""
    chances, left, ruled_out = [0.0] * 256, 1.0, set()
    for length in range(text_likelihood.ORDER, -1, -1):
        followers = seen.get(before[-length:] if length else b"", {}) if length <= len(before) else {}
        if length and sum(followers.values()) < text_likelihood.LEAST_SEEN:
            continue
        new = {b: n for b, n in followers.items() if b not in ruled_out}
        for b, n in new.items():
            chances[b] = left * n / (sum(new.values()) + len(new))
        left *= len(new) / (sum(new.values()) + len(new)) if new else 1
        ruled_out |= set(new)
    return [left / (256 - len(ruled_out)) if b not in ruled_out else c for b, c in enumerate(chances)]


def test_rare_contexts_count_in_a_large_corpus(spark, monkeypatch):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["tin", "ten", "net", "é"], k=6000)) for _ in range(12)]
    texts += ["a quartz xylophone", "my quartz xylophone", "no\0 quartz", "the quartz xylophone", "xyz quartz\0", "", "n\0t"]
    held_out = {len(texts) - k for k in range(1, 5)}
    seen = {}
    for text in (t for i, t in enumerate(texts) if i not in held_out):
        marked = b"\xff" + text.encode() + b"\xff"
        for at in range(1, len(marked)):
            for length in range(min(at, text_likelihood.ORDER) + 1):
                seen.setdefault(marked[at - length:at], Counter())[marked[at]] += 1
    docs = spark.createDataFrame([(i, t, i in held_out) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    for in_memory in (text_likelihood.RUNS_IN_MEMORY, 20):  # the second leaves most runs to the join
        monkeypatch.setattr(text_likelihood, "RUNS_IN_MEMORY", in_memory)
        got = {r.doc_id: r.score for r in score_documents(docs).collect()}
        for i, text in list(enumerate(texts))[12:]:
            marked = b"\xff" + text.encode() + b"\xff"
            chances = [next_bytes(seen, marked[:at]) for at in range(1, len(marked))]
            assert all(math.isclose(sum(c), 1) for c in chances)
            assert math.isclose(got[i], sum(math.log10(c[b]) for c, b in zip(chances, marked[1:])), rel_tol=1e-6)
