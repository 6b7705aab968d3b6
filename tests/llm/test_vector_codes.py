"""Codes, errors and codebooks against a plain search over all entries."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from staylens.llm import vector_codes as C


def plain_codes(rows, entries=256, rounds=4):
    """The same codebooks by comparing every part with every entry."""
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in sorted(rows)]
    matrix = np.array([v for _, v in whole], object)
    width = matrix.shape[1] // 4
    codes, errors, books = [], 0, []
    for part in range(4):
        cut = matrix[:, part * width : (part + 1) * width]
        book = [list(r) for r in cut[:entries]]
        for last in [False] * rounds + [True]:
            far = np.array([[int(((r - np.array(e, object)) ** 2).sum()) for e in book] for r in cut])
            nearest = far.argmin(axis=1)
            if not last:
                for e in set(nearest):
                    mine = cut[nearest == e]
                    book[e] = [int(s) // len(mine) for s in mine.sum(axis=0)]
        codes.append(nearest)
        errors = errors + far.min(axis=1)
        books.append(book)
    return {i: ("".join(f"{c[k]:02x}" for c in codes), int(errors[k])) for k, (i, _) in enumerate(whole)}, books


def test_codes_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), rng.normal(size=8).round(2).tolist()) for i in rng.permutation(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("code", F.lit("old"))
    coded, books = C.compress_vectors(table)
    expected, plain = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert [b.tolist() for b in books] == plain


def test_search_finds_nearest_entry_and_lower_number_of_ties():
    rng = np.random.default_rng(5)
    for width, spread in ((1, 5), (2, 4), (3, 50), (6, 3)):
        entries, parts = rng.integers(-spread, spread, (40, width)), rng.integers(-spread, spread, (300, width))
        nearest, distance = C.Codebook(entries).nearest(parts)
        far = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (nearest == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_odd_vectors(spark):
    odd = [(1, None), (2, [None, 1.0, 1.0, 1.0]), (3, [float("nan")] * 4), (4, [float("-inf")] * 4), (5, [1.0]), (6, [1e30, 0.0, 0.0, 0.0])]
    good = [(7, [0.0, 0.0, 0.0, 0.0]), (8, [-0.0001, 1.0, 2.0, 3.0]), (8, [-0.0001, 1.0, 2.0, 3.0]), (None, [5.0, 1.0, 2.0, 3.0])]
    table = spark.createDataFrame(odd + good, "vec_id long, embedding array<double>")
    coded, books = C.compress_vectors(table)
    assert sorted(((r.vec_id or 0, r.code, r.error, r.embedding[0]) for r in coded.collect())) == [
        (0, "03010101", 0, 5120), (7, "00000000", 0, 0), (8, "01010101", 0, -1), (8, "01010101", 0, -1)
    ]
    for empty in (table.limit(0), table.where("vec_id = 1")):
        coded, books = C.compress_vectors(empty)
        assert coded.collect() == [] and books == [] and "code" in coded.columns


def test_label_errors(spark, data_dir):
    rows = C.embedding_codes(spark, os.path.join(data_dir, "odd")).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect()}
    sums = {}
    for r in rows:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    assert None in sums and all(r.label_error == sums[labels[r.vec_id]] for r in rows)
    assert len({r.codebooks_sha256 for r in rows}) == 1
