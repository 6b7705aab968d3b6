"""Spelling variants against all pairs of words, and words from odd texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from staylens.llm import spelling as S


def one_edit_words(a, letters):
    """All results of a single edit."""
    cut = {a[:i] + a[i + 1 :] for i in range(len(a))}
    added = {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    replaced = {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    return (cut | added | replaced) - {a}


def expected_variants(texts, min_count=3):
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= min_count}
    letters = set("".join(n))
    near = {w: [v for v in one_edit_words(w, letters) if v in n] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def found_variants(rows):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abé×", k=rng.randint(4, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(300)], k=400)) for _ in range(12)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert found_variants(S.spelling_variants(docs).collect()) == expected_variants(texts)


def test_small_buckets_find_the_same_pairs(spark):
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("abcdefg", k=rng.randint(5, 7))) for _ in range(1500)})
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    expected = {(a, b) for a in words for b in words if S.differ_by_one_edit(a, b)}
    found = [(r.word, r.near) for r in S.near_words(table, bucket_rows=50).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_one_edit():
    rng = random.Random(1)
    words = ["".join(rng.choices("ab", k=rng.randint(0, 5))) for _ in range(60)]
    assert all(S.differ_by_one_edit(a, b) == (b in one_edit_words(a, "ab")) for a in words for b in words)


def test_odd_texts(spark):
    # Made-up texts: a chain of forms, letters whose lower case differs between rules, and a very long word.
    texts = [None, "", "Straße " * 3, "STRAßE ÉTOILE Étoile étoile " * 3, "Kelvin kelvin " * 3, "z" * 1000 + " ", "colour " * 20]
    texts += ["color " * 9, "colr0 colors " * 4, "z" * 1000, "z" * 1000, "a\U0001f600bcdef " * 3]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = found_variants(S.spelling_variants(docs).collect())
    assert found == expected_variants(texts)
    assert found["colors"][:2] == ("color", "colour")
    assert S.spelling_variants(docs.limit(0)).collect() == []
    long = spark.createDataFrame([("z" * 1_000_000,)] * 3, "text string")
    assert [(len(r.word), r.n, r.n_near) for r in S.spelling_variants(long).collect()] == [(1_000_000, 3, 0)]


def test_documents(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    texts = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").collect()]
    assert found_variants(S.document_spellings(spark, folder).collect()) == expected_variants(texts)
