"""Held-out accuracy of the compression classifier, and its odd rows."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from staylens.llm import language as L


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = L.document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    right = sum(r.lang == r.lang_pred for r in rows)
    assert len(rows) > 200 and right / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.rejected for r in rows) < 0.02 * len(rows)


def test_odd_rows(spark):
    # Invented words: one language of many a and b, one of many x and y.
    labelled = [("ab abba bab aba " * 9, "a"), ("xy yxxy xyx yy " * 9, "x"), (None, "a"), ("zz", None)]
    model = L.train_dictionaries(spark.createDataFrame(labelled, "text string, lang string"))
    assert set(model) == {"a", "x"}
    texts = [("abba bab aba",), ("YXXY, xyx yy",), (None,), ("",), ("12 ½ --",), ("xyx yxxy " * 50_000,), ("abba bab aba",)]
    docs = spark.createDataFrame([(t, 1) for (t,) in texts], "text string, score int")
    rows = L.identify_languages(docs, model).collect()
    assert [r.lang_pred for r in rows] == ["a", "x", "und", "und", "und", "x", "a"]
    assert [r.rejected for r in rows] == [False, False, True, True, True, False, False]


def test_each_script_gets_its_share(spark):
    # Invented words of one language, a tenth of its texts in Cyrillic letters.
    rng = random.Random(1)
    words = lambda letters: " ".join("".join(rng.choices(letters, k=6)) for _ in range(70))
    labelled = [(words("абвгдежз" if i % 10 == 0 else "abcdefgh"), "a") for i in range(900)]
    kept = L.train_dictionaries(spark.createDataFrame(labelled, "text string, lang string"))["a"]
    assert len(kept) == L.DICTIONARY_BYTES
    assert 0.05 < sum(b >= 128 for b in kept) / len(kept) < 0.35  # Cyrillic letters take two bytes


def test_nothing_learned(spark):
    docs = spark.createDataFrame([("one",)], "text string")
    assert L.train_dictionaries(docs.withColumn("lang", docs.text).limit(0)) == {}
    assert [(r.lang_pred, r.rejected) for r in L.identify_languages(docs, {}).collect()] == [("und", True)]


def test_a_filter_does_not_repeat_the_work(spark, capsys):
    docs = spark.createDataFrame([("some words",)], "text string")
    found = L.identify_languages(docs, {"de": b"einige worte", "en": b"some words"})
    found.where(~F.col("rejected")).select("text", "lang_pred").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
