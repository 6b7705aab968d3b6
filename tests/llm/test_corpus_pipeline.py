"""The corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from staylens.llm import byte_bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = {
    "en": "the house stands near an old river where people walk every morning before work and children play with their friends".split(),
    "de": "das haus steht an einem alten fluss wo leute jeden morgen vor der arbeit gehen und kinder mit ihren freunden spielen".split(),
}


def _text(rng: random.Random, lang: str, n: int = 60) -> str:
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def _run(spark, folder, docs, benchmark=()):
    rows = [(i, text, lang, "web", len(text or "")) for i, text, lang in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}


def _decoded(row) -> str:
    return byte_bpe.encoding(byte_bpe.default_ranks()).decode(np.frombuffer(row.token_ids, "<u4").tolist())


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(5)
    clean = {i: (_text(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 10)}
    passage = _text(rng, "en", 30)
    docs = [(i, text, lang) for i, (text, lang) in clean.items()]
    docs += [
        (100, clean[0][0], "en"),  # an exact copy
        (101, clean[1][0] + " heute", "de"),  # a near copy
        (102, f"{_text(rng, 'en', 20)} {passage}", "en"),  # a benchmark passage
        (103, f"{_text(rng, 'en')} write to jo.doe@example.org {_text(rng, 'en', 5)}", "en"),  # a made-up address
        (104, _text(rng, "de"), None),  # no label
        (105, None, "en"), (106, "", "en"), (107, "12 34 !", None),  # no language
    ]
    found = _run(spark, scratch, docs, [(1, passage), (2, None)])
    assert set(found) == {*clean, 103, 104}
    assert found[104].lang == "de"
    assert all(_decoded(found[i]) == text for i, (text, _) in clean.items())
    assert "jo.doe" not in _decoded(found[103])


def test_unlabelled_documents_stay(spark, scratch):
    rng = random.Random(6)
    docs = [(i, _text(rng, "en"), None) for i in range(4)]
    assert set(_run(spark, scratch, docs)) == {0, 1, 2, 3}


@pytest.mark.parametrize("benchmark", [[], [(1, "any words")]])
def test_empty_documents(spark, scratch, benchmark):
    assert _run(spark, scratch, [], benchmark) == {}
