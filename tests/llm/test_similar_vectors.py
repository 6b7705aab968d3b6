"""Links and components of similar vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from staylens.llm import similar_vectors as S


def all_pairs(rows, cosine=0.98):
    """vec_id: (links, component) by comparing all vectors of a label."""
    ids, labels = np.array([r[0] for r in rows]), np.array([str(r[2]) for r in rows])
    matrix = np.array([r[1] for r in rows], float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    near = (matrix @ matrix.T >= cosine) & (labels[:, None] == labels)
    component = ids.copy()
    while True:
        lower = np.where(near, component, ids.max() + 1).min(axis=1)
        if (lower == component).all():
            return {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), component)}
        component = lower


def families(rng, n, size, width=16, spread=0.03):
    """Vectors of which some families are near each other, others single."""
    centres = rng.normal(size=(n, width))
    rows = np.concatenate([centres] + [centres[i] + rng.normal(size=(size, width)) * spread * rng.random() * 5 for i in range(6)])
    return rows[rng.permutation(len(rows))]


@pytest.mark.parametrize("limits", [{}, {"CLUSTER_VECTORS": 60, "REGION_VECTORS": 250}])
def test_links_equal_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(S, name, value)
    rng = np.random.default_rng(1)
    vectors = families(rng, 500, 60)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in S.near_duplicate_vectors(table).collect()}
    truth = all_pairs(rows)
    assert set(got) == set(truth)
    links = sum(n for n, _ in truth.values())
    assert links > 1000 and all(got[i][0] <= truth[i][0] for i in truth)
    assert sum(n for n, _ in got.values()) >= 0.99 * links
    assert np.mean([got[i] == truth[i] for i in truth]) >= 0.98


def test_a_full_beam_finds_everything():
    rng = np.random.default_rng(2)
    vectors = S._unit(list(families(rng, 100, 20)))
    graph = S.Graph(vectors, S.pruned_neighbours(vectors), np.zeros(1, np.int64))
    q, v = graph.within(np.arange(len(vectors)), 0.98, len(vectors))
    near = vectors @ vectors.T >= 0.98
    np.fill_diagonal(near, False)
    assert set(zip(q.tolist(), v.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_odd_vectors(spark):
    good = [(3, [1.0, 0.0], 1), (1, [2.0, 0.0], 1), (5, [2.0, 0.0], 1), (6, [0.0, 1.0], 1), (7, [1.0, 0.001], 2)]
    odd = [(10, None, 1), (11, [0.0, 0.0], 1), (12, [None, 1.0], 1), (13, [float("nan"), 1.0], 1), (14, [1.0], 1), (15, [1.0, 0.0], None)]
    table = spark.createDataFrame(good + odd + [(None, [1.0, 0.0], 1)], "vec_id long, embedding array<double>, label int")
    rows = S.near_duplicate_vectors(table).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows}
    assert len(rows) == 12
    assert got == {
        **{i: (2, 1, i == 1) for i in (1, 3, 5)},
        **{i: (0, i, True) for i in (6, 7, 10, 11, 12, 13, 14, 15, None)},
    }
    assert S.near_duplicate_vectors(table.limit(0)).collect() == []
    assert len(S.near_duplicate_vectors(table.where("vec_id = 10")).collect()) == 1
