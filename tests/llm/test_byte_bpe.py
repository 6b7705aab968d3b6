"""Token ids against the tokenizer library on whole texts, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from staylens.llm import byte_bpe as B


@pytest.fixture(scope="module")
def ranks():
    return B.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], B.RANKS_FILE))


def made_up_texts():
    """Random mixtures of what the split pattern treats apart, and odd rows."""
    rng = random.Random(5)
    parts = ["word", " word", "'ll", "'l", "'", " ", "\n", "  ", "\t", "\x1c", "\x85", "12", " 3", "é", "漢字", "🙂", "--", "<|endoftext|>", " "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([3, 80, 400]))) for _ in range(60)]
    return texts + [None, "", " ", "x" * 900, " " * 700, "a " * 500, texts[0], texts[1]]


@pytest.mark.parametrize("chunk,overlap", [(1 << 16, 1 << 10), (40, 15)])
def test_ids_equal_the_library(spark, ranks, chunk, overlap):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, text_key string")
    rows = B.encode_texts(docs, ranks, chunk, overlap).select("doc_id", "token_ids", B.decoder(ranks)("token_ids").alias("back")).collect()
    bpe = B.encoding(ranks)
    got = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in rows}
    assert len(rows) == len(texts)
    assert got == {i: bpe.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(bytes(r.back).decode() == (texts[r.doc_id] or "") for r in rows)


def test_long_texts_are_really_cut(spark, ranks):
    texts = spark.createDataFrame([("k", "some words, " * 100)], "text_key string, text string")
    assert len(B.text_cuts(texts, 100, 30).first().cuts) == 11


def test_very_long_white_space(spark, ranks):
    texts = ["it's" + " " * 2_000_000 + "so 12", "\n" * 150_000 + "a b", "a" + " " * 150_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = B.encode_texts(docs, ranks).select("doc_id", "token_ids", B.decoder(ranks)("token_ids").alias("back")).collect()
    assert {r.doc_id: bytes(r.back).decode() for r in rows} == dict(enumerate(texts))
    bpe = B.encoding(ranks)
    for r in rows:
        if r.doc_id:  # short enough for the library
            assert np.frombuffer(r.token_ids, "<u4").tolist() == bpe.encode_ordinary(texts[r.doc_id])


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert B.round_trip(docs, ranks).collect() == []
