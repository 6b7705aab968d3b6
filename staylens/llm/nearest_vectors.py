"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted to a bounded sample of the vectors, and every vector is put
into one of its leaves. A search follows the tree from a priority queue, always
on to the nearest cluster seen so far, and so lists the leaves from the most to
the least promising. How many of them it visits is calibrated against exact
neighbours of some queries: it widens until the wanted share of them is found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.tables import read_table
from staylens.session import saved_table

NEIGHBOURS = 10
RECALL = 0.97
# Bounds of what the tree is fitted to and calibrated with.
SAMPLE_VECTORS = 50_000
SAMPLE_QUERIES = 200
BRANCHES = 8
MOST_LEAVES = 4096
# A leaf with more vectors is searched in several parts.
PART_VECTORS = 20_000
QUERY_STEP = 100


class Tree:
    """Clusters of clusters; ``centres[node]`` are those of its ``children[node]``, and ``leaf[node]`` numbers nodes without any."""

    def __init__(self, vectors: np.ndarray, leaves: int, seed: int = 0):
        self.centres: list[np.ndarray | None] = []
        self.children: list[list[int]] = []
        self.leaf: list[int] = []
        self.n_leaves = 0
        self._rng = np.random.default_rng(seed)
        self._grow(vectors, leaves)

    def _grow(self, vectors: np.ndarray, leaves: int) -> int:
        node = len(self.leaf)
        self.centres.append(None)
        self.children.append([])
        self.leaf.append(-1)
        k = min(BRANCHES, leaves, len(vectors))
        if k > 1:
            centres = vectors[self._rng.choice(len(vectors), k, replace=False)]
            for _ in range(10):
                nearest = _squares(vectors, centres).argmin(axis=1)
                centres = np.stack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
            nearest = _squares(vectors, centres).argmin(axis=1)
            used = np.unique(nearest)
            if len(used) > 1:
                self.centres[node] = centres[used]
                self.children[node] = [self._grow(vectors[nearest == i], round(leaves * (nearest == i).mean())) for i in used]
                return node
        self.leaf[node] = self.n_leaves
        self.n_leaves += 1
        return node

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root on, that of the nearest centre."""
        found = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if self.centres[node] is None:
                found[rows] = self.leaf[node]
            elif len(rows):
                nearest = _squares(vectors[rows], self.centres[node]).argmin(axis=1)
                todo += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return found

    def best_first(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves, each time from the nearest cluster in the queue."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.centres[node] is None:
                yield self.leaf[node]
            else:
                for distance, child in zip(_squares(vector[None], self.centres[node])[0], self.children[node], strict=True):
                    heapq.heappush(queue, (float(distance), child))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two matrices, as precise as clustering needs."""
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def _matrix(vectors: pd.Series | list) -> np.ndarray:
    return np.array(list(vectors), np.float64)


def nearest_rows(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, float]]:
    """The k nearest of the given vectors with their exact distances; ties go to smaller ids."""
    distances = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    if len(ids) > k:
        near = np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
        ids, distances = ids[near], distances[near]
    order = np.lexsort((ids, distances))[:k]
    return [(int(ids[i]), float(distances[i])) for i in order]


def is_searchable(vector: Column) -> Column:
    """Whether a vector isn't null or zero and holds neither null nor non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _calibrated_visits(tree: Tree, queries: DataFrame, rows: DataFrame, k: int, recall: float) -> int:
    """How many leaves a search must visit to find the wanted share of the exact neighbours of some queries."""
    sample = queries.orderBy(F.xxhash64("query_id")).limit(SAMPLE_QUERIES).collect()
    ids, vectors = [r.query_id for r in sample], _matrix(r.embedding for r in sample)

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix, vec_ids, leaves = _matrix(batch.embedding), batch.vec_id.to_numpy(), dict(zip(batch.vec_id, batch.leaf, strict=True))
                found = [(q, v, s, leaves[v]) for q, vector in zip(ids, vectors, strict=True) for v, s in nearest_rows(vector, vec_ids, matrix, k + 1)]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score", "leaf"])

    truth: dict[int, list[int]] = {}
    found = rows.mapInPandas(exact, "query_id bigint, vec_id bigint, score double, leaf bigint")
    for row in _top(found.where("vec_id <> query_id"), k).collect():
        truth.setdefault(row.query_id, []).append(row.leaf)
    needed = []
    for query, vector in zip(ids, vectors, strict=True):
        place = {leaf: i + 1 for i, leaf in enumerate(tree.best_first(vector))}
        needed += [place[leaf] for leaf in truth.get(query, [])]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows found for each query, by Euclidean distance.

    ``vectors`` has vec_id and embedding; ``is_query`` selects the queries among
    them. Vectors that ``is_searchable`` excludes, and those of another length
    than most, take no part. Of equal vectors, only the k + 1 smallest ids can be
    among the nearest, and equal queries are searched once; so a vector that is
    very frequent costs no more than others. Ties go to smaller ids. Other
    columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(is_searchable(F.col("embedding")))
    length = vectors.agg(F.mode(F.size("embedding"))).first()[0]
    vectors = vectors.where(F.size("embedding") == F.lit(length))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = vectors.select("vec_id", "embedding").distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    rows = saved_table(rows.drop("copy"), "vectors")
    count = rows.count()
    sample = rows.sample(min(1.0, SAMPLE_VECTORS / max(1, count)), seed=1).limit(2 * SAMPLE_VECTORS).select("embedding").collect()
    tree = Tree(_matrix(r.embedding for r in sample) if sample else np.zeros((1, length or 1)), min(MOST_LEAVES, int(count**0.5) + 1))

    def leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=tree.leaves_of(_matrix(batch.embedding)) if len(batch) else [])

    rows = saved_table(rows.mapInPandas(leaves, "vec_id bigint, embedding array<double>, leaf bigint"), "leaves")
    asked = vectors.where("is_query").select(F.col("vec_id").alias("asked_id"), "embedding")
    queries = saved_table(asked.groupBy("embedding").agg(F.min("asked_id").alias("query_id")), "queries")
    visits = _calibrated_visits(tree, queries, rows, k, recall)
    sizes = {r.leaf: r["count"] for r in rows.groupBy("leaf").count().collect()}  # at most MOST_LEAVES rows

    def visited_leaves(vector: np.ndarray) -> list[int]:
        """As many leaves as calibrated, and more until they hold k rows besides the query's own."""
        found, held = [], 0
        for leaf in tree.best_first(vector):
            if len(found) >= visits and held > k:
                break
            found.append(leaf)
            held += sizes.get(leaf, 0)
        return found

    def visited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [visited_leaves(v) for v in _matrix(batch.embedding)]
            yield batch.assign(leaf=found)[["query_id", "embedding", "leaf"]]

    parts = rows.groupBy("leaf").agg(F.ceil(F.count("*") / PART_VECTORS).alias("parts"))  # at most MOST_LEAVES rows
    visiting = queries.mapInPandas(visited, "query_id bigint, embedding array<double>, leaf array<bigint>")
    visiting = visiting.withColumn("leaf", F.explode("leaf")).join(F.broadcast(parts), "leaf").withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    visiting = saved_table(visiting.drop("parts"), "visits")
    stored = rows.join(F.broadcast(parts), "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(held):
            ids, matrix = held.vec_id.to_numpy(), _matrix(held.embedding)
            for query, vector in zip(asking.query_id, _matrix(asking.embedding), strict=True):
                found += [(query, i, s) for i, s in nearest_rows(vector, ids, matrix, k + 1)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = visiting.groupBy("leaf", "part").cogroup(stored.groupBy("leaf", "part")).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    nearest = _top(found, k + 1).groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    answers = asked.join(queries.join(nearest, "query_id"), "embedding")
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("asked_id")), 1, k)
    return answers.select("asked_id", F.posexplode(others)).select(
        F.col("asked_id").alias("query_id"), (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = read_table(spark, folder, "embeddings").withColumn("embedding", F.col("embedding").cast("array<double>"))
    return nearest_neighbours(vectors, F.col("vec_id") % QUERY_STEP == 0)
