"""Benchmark passages in documents, against a plain search over all windows."""

from __future__ import annotations

import random
import re

from staylens.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        p = plain_words(passage)
        n = min(13, len(p))
        for i in range(len(p) - n + 1) if p else ():
            for j in range(len(words) - n + 1):
                if words[j:j + n] == p[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def made_up_tables():
    """Random words with passages of the items mixed in; a few odd rows."""
    rng = random.Random(3)
    vocabulary = ["a", "Bé", "c3", "d", "É", " x", "f"]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(str(i), line(rng.choice([1, 2, 5, 12, 13, 14, 40]) if i > 3 else 30)) for i in range(12)]
    items += [("20", ""), ("21", None), ("22", "--"), ("3", items[3][1])]
    texts = [line(60) + "," + rng.choice(items[:12])[1].upper() + ". " + line(9) for _ in range(40)]
    return items, texts + ["", None, "-- !", texts[0], texts[0]]


def test_matches_plain_search(spark):
    items, texts = made_up_tables()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    expected = {i: plain_search(t, items) for i, t in enumerate(texts)}
    for block_bytes in (4 << 20, 60):  # one pass and many
        rows = D.find_benchmark_passages(docs, bench, block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected


def test_long_text_in_pieces(monkeypatch):
    items, texts = made_up_tables()
    monkeypatch.setattr(D, "_PIECE_BYTES", 50)
    matchers = D.build_matchers([(i, t or "") for i, t in items])
    for text in texts:
        found = D.search(text, matchers)
        assert (found["n_words"], sum(s["end"] - s["start"] for s in found["spans"]), found["items"]) == plain_search(text, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in D.find_benchmark_passages(docs, bench).collect()] == [(2, 0)]
    assert D.find_benchmark_passages(docs.limit(0), bench).collect() == []
