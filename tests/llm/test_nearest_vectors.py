"""Recall against brute force, exact scores, ties and odd vectors."""

from __future__ import annotations

import os

import numpy as np

from staylens.llm import nearest_vectors as V
from pyspark.sql import functions as F


def brute_force(rows, queries, k=10):
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    found = {}
    for q in queries:
        distances = np.sqrt(((matrix - matrix[ids == q][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distances)) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), float(distances[i])) for i in order]
    return found


def test_recall_on_embeddings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    truth = brute_force(table, [r.vec_id for r in table if r.vec_id % 100 == 0])
    got = {}
    for r in V.embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(truth) and all(len(v) == 10 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in truth[q]}) for q in truth)
    assert hits >= 0.9 * 10 * len(truth)


def test_a_vector_is_not_its_own_neighbour(spark):
    # Vectors so far apart that some are alone in their leaf: the nearest other one is in another leaf.
    rows = [(i, [10.0**i, 1.0]) for i in range(4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = V.nearest_neighbours(table, F.lit(True), k=1, recall=1.0).collect()
    assert {r.query_id: [(r.vec_id, r.score)] for r in found} == brute_force(rows, range(4), 1)


def test_small_tables_give_all_neighbours(spark):
    rng = np.random.default_rng(9)
    for n in (2, 11, 49):
        rows = [(i, rng.normal(size=3).round(1).tolist()) for i in range(n)]
        found = V.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0).collect()
        counts = {q: sum(r.query_id == q for r in found) for q in range(0, n, 5)}
        assert set(counts.values()) == {min(10, n - 1)}


def test_odd_vectors(spark):
    good = [(i, [float(i % 5), 1.0]) for i in range(40)] + [(100, [7.0, 7.0])]
    odd = [(50, None), (51, [0.0, 0.0]), (52, [None, 1.0]), (53, [float("nan"), 1.0]), (54, [float("inf"), 1.0]), (55, []), (56, [1.0])]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    rows = V.nearest_neighbours(table, F.col("vec_id").isin(0, 5, 39, 50, 51, 100), recall=1.0).orderBy("query_id", "rank").collect()
    got = {}
    for r in rows:
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == brute_force(good, [0, 5, 39, 100])
    assert V.nearest_neighbours(table.limit(0), F.lit(True)).collect() == []
    assert V.nearest_neighbours(table.where("vec_id = 100"), F.lit(True)).collect() == []
