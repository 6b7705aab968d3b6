"""Near-duplicate vectors of a label, found through a flat graph.

Vectors are dealt to overlapping clusters. Within each, every vector is linked
to others by robust pruning: a neighbour is left out if one that is already
kept lies much nearer to it. The lists of a vector from all its clusters are
joined to one graph, which a search enters at the clusters' medoids. It goes on
to the nearest vectors, then to all within reach of the wanted similarity.
What it finds is verified with exact cosines, and a sample of the vectors is
compared with all others to audit how many links were found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.components import connected_components
from staylens.llm.nearest_vectors import is_searchable
from staylens.llm.tables import read_table
from staylens.session import saved_table

SIMILARITY = 0.98
# Share of the links of the audited vectors that must be found.
RECALL = 0.99
AUDITED = 500
# Vectors of a cluster, in which lists are built, and of a region, which is searched at once.
CLUSTER_VECTORS = 1000
REGION_VECTORS = 20_000
# Bounds of the sample that clusters are fitted to, and of their number.
SAMPLE_VECTORS = 50_000
MOST_CLUSTERS = 4096
# A neighbour is left out if a kept one is nearer to it by this factor.
PRUNE = 1.2
DEGREE = 32
# Vectors up to so many times the wanted distance are gone through on the way to others.
REACH = 1.3
ROWS = 512
PAIRS = 65_536


def _unit(vectors: pd.Series | list) -> np.ndarray:
    matrix = np.array(list(vectors), np.float64)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # so that squares stay finite
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between unit vectors."""
    return 2 - 2 * a @ b.T


def _centres(sample: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """Cluster centres on the unit sphere."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), k, replace=False)]
    for _ in range(8 if k > 1 else 1):
        nearest = np.concatenate([(sample[i : i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(sample), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def pruned_neighbours(vectors: np.ndarray, degree: int = DEGREE) -> list[np.ndarray]:
    """For each unit vector its neighbours, by robust pruning of all the others.

    A vector is also a neighbour of the one nearest to it, so that a search can reach it.
    """
    found: list[np.ndarray] = []
    for top in range(0, len(vectors), ROWS):
        rows = np.arange(top, min(top + ROWS, len(vectors)))
        far = _squares(vectors[rows], vectors)
        left = far.copy()
        left[np.arange(len(rows)), rows] = np.inf
        kept = np.full((len(rows), degree), -1)
        for k in range(degree):
            nearest = left.argmin(axis=1)
            some = np.isfinite(left[np.arange(len(rows)), nearest])
            if not some.any():
                break
            kept[some, k] = nearest[some]
            left[PRUNE**2 * _squares(vectors[nearest], vectors) <= far] = np.inf
            left[np.arange(len(rows)), nearest] = np.inf
        found += [k[k >= 0] for k in kept]
    listing: list[list[int]] = [[] for _ in found]
    for vector, neighbours in enumerate(found):
        if len(neighbours) and vector not in found[neighbours[0]]:
            listing[neighbours[0]].append(vector)
    return [np.concatenate([a, np.array(b, np.int64)]) for a, b in zip(found, listing, strict=True)]


class Graph:
    """Unit vectors with a padded table of neighbours, searched for many of them at a time."""

    def __init__(self, vectors: np.ndarray, neighbours: list[np.ndarray], medoids: np.ndarray):
        self.vectors = vectors
        self.medoids = medoids
        lengths = np.array([len(n) for n in neighbours])
        rows = np.repeat(np.arange(len(lengths)), lengths)
        self.neighbours = np.full((len(vectors), max(1, lengths.max())), -1)
        self.neighbours[rows, np.arange(len(rows)) - np.repeat(lengths.cumsum() - lengths, lengths)] = np.concatenate(neighbours)

    def within(self, queries: np.ndarray, cosine: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``queries``, other vector) of at least the given cosine, as far as the graph leads to them.

        A beam as wide as the graph compares all vectors.
        """
        n, reach, asked = len(self.vectors), REACH**2 * (2 - 2 * cosine), self.vectors[queries]
        starts = self.medoids if beam < n else np.arange(n)
        seen = np.zeros((len(queries), n), bool)
        seen[:, starts] = True
        far = _squares(asked, self.vectors[starts])
        rows, columns = np.nonzero(far <= reach)
        fronts = [(rows, starts[columns], far[rows, columns])]
        # The nearest vectors met so far, with their distances, and whether their neighbours are still to be seen.
        best = np.zeros((len(queries), beam), np.int64), np.full((len(queries), beam), np.inf), np.zeros((len(queries), beam), bool)
        self._keep_nearest(best, np.arange(len(queries)), np.broadcast_to(starts, far.shape), far)
        while beam < n and len(rows := np.flatnonzero(best[2].any(axis=1))):
            place = np.where(best[2][rows], best[1][rows], np.inf).argmin(axis=1)
            best[2][rows, place] = False
            ids = self.neighbours[best[0][rows, place]]
            fresh = (ids >= 0) & ~seen[rows[:, None], ids]
            row, column = np.nonzero(fresh)
            seen[rows[row], ids[row, column]] = True
            far = np.full(ids.shape, np.inf)
            far[row, column] = self._distances(asked, rows[row], ids[row, column])
            row, column = np.nonzero(far <= reach)
            fronts.append((rows[row], ids[row, column], far[row, column]))
            self._keep_nearest(best, rows, ids, far)
        # From the surroundings reached, spread to the neighbours of all vectors within reach, until there are no more.
        found = []
        while fronts:
            q, v, far = fronts.pop()
            if len(q) > PAIRS:
                fronts.append((q[PAIRS:], v[PAIRS:], far[PAIRS:]))
                q, v, far = q[:PAIRS], v[:PAIRS], far[:PAIRS]
            linked = (1 - far / 2 >= cosine) & (v != queries[q])
            found.append((q[linked], v[linked]))
            ids = self.neighbours[v]
            row, column = np.nonzero((ids >= 0) & ~seen[q[:, None], ids])
            q, v = np.divmod(np.unique(q[row] * n + ids[row, column]), n)
            seen[q, v] = True
            far = self._distances(asked, q, v)
            near = far <= reach
            if near.any():
                fronts.append((q[near], v[near], far[near]))
        return np.concatenate([q for q, _ in found]), np.concatenate([v for _, v in found])

    def _distances(self, asked: np.ndarray, q: np.ndarray, v: np.ndarray) -> np.ndarray:
        parts = [slice(i, i + PAIRS) for i in range(0, len(q), PAIRS)]
        return np.concatenate([np.zeros(0), *(2 - 2 * np.einsum("ij,ij->i", asked[q[p]], self.vectors[v[p]]) for p in parts)])

    @staticmethod
    def _keep_nearest(best: tuple[np.ndarray, ...], rows: np.ndarray, ids: np.ndarray, far: np.ndarray) -> None:
        joined = [np.concatenate([old[rows], new], axis=1) for old, new in zip(best, (ids, far, np.isfinite(far)), strict=True)]
        order = np.argsort(joined[1], axis=1, kind="stable")[:, : best[0].shape[1]]
        for old, new in zip(best, joined, strict=True):
            old[rows] = np.take_along_axis(new, order, axis=1)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking a[i] with b[i]: the smallest place that each one is linked to."""
    while len(a):
        x, y = labels[a], labels[b]
        target = np.arange(len(labels))
        np.minimum.at(target, np.maximum(x, y), np.minimum(x, y))
        while (target[target] != target).any():
            target = target[target]
        labels = target[labels]
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
    return labels


def _region_links(cosine: float, beam: int, region: pd.DataFrame) -> pd.DataFrame:
    """For each vector of a region: the weight of its links there, and the smallest id that they lead to.

    The weight of a pair that shares several regions counts in the first of them only.
    """
    region = region.sort_values("point")
    points, own = region.point.to_numpy(), region.region.iloc[0]
    lengths = region.neighbours.map(len).to_numpy()
    listed = np.concatenate(region.neighbours.to_list())
    places = np.minimum(np.searchsorted(points, listed), len(points) - 1)
    here = points[places] == listed
    ends = np.concatenate([[0], here.cumsum()])[lengths.cumsum()]
    medoids = np.flatnonzero(region.medoid)
    graph = Graph(_unit(region.embedding), np.split(places[here], ends[:-1]), medoids if len(medoids) else np.zeros(1, np.int64))
    regions = [frozenset(r) for r in region.regions]
    single = np.array([len(r) == 1 for r in regions])
    copies, weight, labels = region.copies.to_numpy(), np.zeros(len(points), np.int64), np.arange(len(points))
    for top in range(0, len(points), ROWS):
        q, b = graph.within(np.arange(top, min(top + ROWS, len(points))), cosine, beam)
        a = q + top
        labels = _merge(labels, a, b)
        counted = single[a] | single[b]
        for i in np.flatnonzero(~counted):
            counted[i] = min(regions[a[i]] & regions[b[i]]) == own
        np.add.at(weight, a[counted], copies[b[counted]])
    return pd.DataFrame({"point": points, "weight": weight, "lowest": points[labels]})


def _found_links(points: DataFrame, count: int, cosine: float, overlap: int, beam: int) -> DataFrame:
    """(point, weight, lowest) for each region that a point lies in."""
    rows = points.sample(min(1.0, SAMPLE_VECTORS / max(1, count)), seed=1).limit(2 * SAMPLE_VECTORS).select("embedding").collect()
    sample = _unit([r.embedding for r in rows] or [[1.0]])
    centres = _centres(sample, min(MOST_CLUSTERS, len(sample), 1 + count // CLUSTER_VECTORS))
    areas = _centres(centres, min(len(centres), 1 + count // REGION_VECTORS))
    area_of = (centres @ areas.T).argmax(axis=1)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = np.argsort(-(_unit(batch.embedding) @ centres.T), axis=1, kind="stable")[:, : 2 * overlap]
                yield batch.assign(clusters=near[:, :overlap].tolist(), regions=[sorted(set(r)) for r in area_of[near].tolist()])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema)
    points = saved_table(points.mapInPandas(dealt, f"{schema}, clusters array<int>, regions array<int>"), "clustered-vectors")

    def build(cluster: pd.DataFrame) -> pd.DataFrame:
        vectors, ids = _unit(cluster.embedding), cluster.point.to_numpy()
        medoid = (vectors @ vectors.mean(axis=0)).argmax()
        lists = [ids[n] for n in pruned_neighbours(vectors)]
        return pd.DataFrame({"point": ids, "neighbours": lists, "medoid": np.arange(len(ids)) == medoid})

    clustered = points.select("label", "point", "embedding", F.explode("clusters").alias("cluster"))
    lists = clustered.groupBy("label", "cluster").applyInPandas(build, "point bigint, neighbours array<bigint>, medoid boolean")
    union = F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    graph = lists.groupBy("point").agg(union, F.max("medoid").alias("medoid"))
    searched = points.drop("clusters").join(graph, "point").withColumn("region", F.explode("regions"))
    search = searched.groupBy("label", "region")
    return search.applyInPandas(lambda region: _region_links(cosine, beam, region), "point bigint, weight bigint, lowest bigint")


def _audited_recall(points: DataFrame, links: DataFrame, cosine: float) -> float:
    """The share found of the links of some vectors, which are compared with all others."""
    sample = points.orderBy(F.xxhash64("point")).limit(AUDITED).collect()
    if not sample:
        return 1.0
    ids, labels, asked = np.array([r.point for r in sample]), np.array([r.label for r in sample]), _unit([r.embedding for r in sample])

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = (_unit(batch.embedding) @ asked.T >= cosine) & (batch.label.to_numpy()[:, None] == labels)
                near &= batch.point.to_numpy()[:, None] != ids
                yield pd.DataFrame({"point": ids, "exact": batch.copies.to_numpy() @ near})

    truth = points.mapInPandas(exact, "point bigint, exact bigint").groupBy("point").agg(F.sum("exact").alias("exact"))
    found = links.groupBy("point").agg(F.sum("weight").alias("found")).join(F.broadcast(truth), "point")  # AUDITED rows
    share = found.agg(F.sum(F.least("found", "exact")) / F.nullif(F.sum("exact"), F.lit(0))).first()[0]
    return 1.0 if share is None else share


def near_duplicate_vectors(vectors: DataFrame, cosine: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept): one row for each row of ``vectors``.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Rows
    are linked if they have the same label and at least the given cosine. A
    component is a set of rows linked directly or through others, named by its
    smallest id, whose row is kept. Rows without label or id, and vectors that
    ``is_searchable`` excludes or of another length than most, link with nothing
    and are kept. Equal vectors are searched once; rows that repeat an id count
    as further vectors.
    """
    vectors = vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding")
    usable = is_searchable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    common = vectors.where(usable).groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable &= F.size("embedding") == (common["length"] if common else -1)
    same = vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
    points = saved_table(same.select("label", "point", "embedding", "copies"), "distinct-vectors")
    count = points.count()
    overlap, beam = 2, 16
    while True:
        links = saved_table(_found_links(points, count, cosine, overlap, beam), "vector-links")
        if beam > count or _audited_recall(points, links, cosine) >= recall:
            break
        overlap, beam = 2 * overlap, 4 * beam
    linked = links.groupBy("point").agg(F.sum("weight").alias("weight"))
    parts = connected_components(links.select(F.col("point").alias("a"), F.col("lowest").alias("b")))
    found = points.select("label", "embedding", "point", "copies").join(linked, "point", "left")
    found = found.join(parts.withColumnRenamed("node", "point"), "point", "left").select(
        "label", "embedding", (F.coalesce("weight", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "point").alias("component_id")
    )
    out = vectors.where(usable).join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return out.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among the vectors of the table ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
