"""The automaton against plain greedy cutting."""

from __future__ import annotations

import base64
import random

from staylens.llm.piece_counts import PieceCounter, count_pieces


def plain_count(word, pieces):
    n = 0
    while word:
        length = max((k for k in range(1, len(word) + 1) if word[:k] in pieces), default=0)
        if not length:
            return None
        word, n = word[length:], n + 1
    return n


def test_counts_equal_greedy_cuts():
    rng = random.Random(6)
    for _ in range(300):
        make = lambda most: bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, most)))
        pieces = {make(7) for _ in range(rng.randrange(1, 14))}
        counter = PieceCounter(pieces)
        for word in [b"", *(make(16) for _ in range(40))]:
            assert counter.count(word) == plain_count(word, pieces), (word, pieces)


def test_documents(spark):
    vocabulary = b"\n".join(base64.b64encode(p) + b" 0" for p in (b" a", b"b", b"ab", b" "))
    texts = ["ab  abab\na", None, "", " \t", "x b", "ab " * 100_000, "ab  abab\na"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    rows = {r.doc_id: (r.n_words, r.n_pieces, r.n_unknown) for r in count_pieces(docs, vocabulary).collect()}
    assert rows == {0: (3, 6, 0), 1: (0, 0, 0), 2: (0, 0, 0), 3: (0, 0, 0), 4: (2, 3, 1), 5: (100_000, 200_000, 0), 6: (3, 6, 0)}
    assert count_pieces(docs.limit(0), vocabulary).collect() == []
