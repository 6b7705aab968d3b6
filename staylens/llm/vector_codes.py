"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are scaled to integers, so that codes, errors and codebooks come out
the same however the rows are dealt to tasks. The nearest entry is found by
Orchard's search: every entry keeps a list of all others, sorted by distance;
a search goes along the list of the best entry so far, jumps to the list of a
better one as soon as it meets it, and stops where the triangle inequality
rules out all that follow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.tables import read_table
from staylens.session import saved_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# List entries that are looked at together.
STEP = 8


class Codebook:
    """The entries for one part of the vectors, each with its sorted list of the others."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = np.stack([((entries - e) ** 2).sum(axis=1) for e in entries])
        self.near = gaps.argsort(axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.near, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row, ties to the lower number, and its squared distance."""
        n, k = len(parts), len(self.entries)
        best = np.zeros(n, np.int64)
        distance = ((parts - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        place = np.zeros(n, np.int64)
        going = np.arange(n)
        while len(going):
            # An entry beyond twice the current distance from the best one is farther from the row than that one.
            inside = place[going] < k
            inside[inside] = self.gaps[best[going[inside]], place[going[inside]]] <= 4 * distance[going[inside]]
            going = going[inside]
            columns = np.minimum(place[going, None] + np.arange(STEP), k - 1)
            place[going] += STEP
            listed = self.near[best[going, None], columns]
            row, column = np.nonzero(~visited[going[:, None], listed])
            found, entry = going[row], listed[row, column]
            visited[found, entry] = True
            far = ((parts[found] - self.entries[entry]) ** 2).sum(axis=1)
            order = np.lexsort((entry, far, found))
            first = order[np.unique(found[order], return_index=True)[1]]
            found, entry, far = found[first], entry[first], far[first]
            better = (far < distance[found]) | ((far == distance[found]) & (entry < best[found]))
            found = found[better]
            best[found], distance[found], place[found] = entry[better], far[better], 0
        return best, distance


def _cuts(length: int) -> list[slice]:
    ends = [length * i // PARTS for i in range(PARTS + 1)]
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def _matrix(vectors: pd.Series, length: int) -> np.ndarray:
    return np.array(vectors.to_list(), np.int64).reshape(len(vectors), length)


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """The rows with a usable vector, in which every component x is now the integer floor(1024 * x).

    Vectors that are null or hold null or non-finite components drop. So do
    those of another length than most (ties: the shorter), and those with
    components so large that squared distances would leave 64 bits.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("embedding").isNotNull() & F.coalesce(is_finite, F.lit(False)))
    common = whole.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common["length"] if common else 0
    largest = 2**30 / max(1, length) ** 0.5
    scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    fits = (F.size("embedding") == length) & F.forall(scaled, lambda x: F.abs(x) < largest)
    return whole.where(fits).withColumn("embedding", F.transform(scaled, lambda x: F.floor(x).cast("bigint")))


def train_codebooks(scaled: DataFrame, rounds: int = ROUNDS, entries: int = ENTRIES) -> list[np.ndarray]:
    """One codebook for each part, from all rows of ``scaled_vectors``.

    It starts from the vectors with the smallest ids. In every round each part
    goes to its nearest entry, and entries become the mean of their parts,
    rounded down. Entries that no part is nearest to stay.
    """
    first = scaled.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    if not first:
        return []
    start = np.array([r.embedding for r in first], np.int64).reshape(len(first), -1)
    length = start.shape[1]
    cuts = _cuts(length)
    books = [start[:, cut].copy() for cut in cuts]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        searched = [Codebook(b) for b in books]
        counts = [np.zeros(len(b), np.int64) for b in books]
        totals = [np.zeros_like(b) for b in books]
        for batch in batches:
            matrix = _matrix(batch.embedding, length)
            for book, cut, count, total in zip(searched, cuts, counts, totals, strict=True):
                nearest, _ = book.nearest(matrix[:, cut])
                np.add.at(count, nearest, 1)
                np.add.at(total, nearest, matrix[:, cut])
        for part, (count, total) in enumerate(zip(counts, totals, strict=True)):
            entry, place = np.nonzero(np.repeat(count[:, None] > 0, total.shape[1], axis=1))
            yield pd.DataFrame({"part": part, "entry": entry, "place": place, "total": total[entry, place], "count": count[entry]})

    for _ in range(rounds):
        found = scaled.select("embedding").mapInPandas(sums, "part int, entry int, place int, total bigint, count bigint")
        # At most one row for each component of the codebooks.
        means = found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
        for r in means.collect():
            books[r.part][r.entry, r.place] = r.total // r["count"]
    return books


def vector_code(embedding: Column, books: list[np.ndarray]) -> Column:
    """The code of a scaled vector, two hex digits for each part, and its error: the squared distance to the entries."""
    length = sum(b.shape[1] for b in books)

    @F.pandas_udf("code string, error bigint")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        searched = [Codebook(b) for b in books]
        for batch in batches:
            matrix = _matrix(batch, length)
            nearest = [book.nearest(matrix[:, cut]) for book, cut in zip(searched, _cuts(length), strict=True)]
            codes = np.stack([n for n, _ in nearest], axis=1).astype(np.uint8)
            yield pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": sum(d for _, d in nearest)})

    return encode(embedding)


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """The usable rows with their scaled vector, code and error, and the codebooks that decode them.

    ``vectors`` has vec_id and embedding. Other columns stay, except that
    ``code`` and ``error`` are replaced. See ``scaled_vectors`` for the rows
    that drop; repeated rows count as often as they occur. Without any usable
    row, both results are empty.
    """
    scaled = saved_table(scaled_vectors(vectors), "scaled-vectors")
    books = train_codebooks(scaled)
    if not books:
        return scaled.withColumns({"code": F.lit("").cast("string"), "error": F.lit(0).cast("bigint")}), books
    name = "_" * (1 + max(map(len, scaled.columns)))  # a name that no column has
    coded = scaled.withColumn(name, vector_code(F.col("embedding"), books))
    return coded.withColumns({"code": F.col(name)["code"], "error": F.col(name)["error"]}).drop(name), books


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, comma-joined, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of the table ``embeddings``, with the summed error of each label."""
    coded, books = compress_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = saved_table(coded.select("vec_id", "label", "code", "error"), "vector-codes")
    # Written first, so that its size is known when the join is planned.
    totals = saved_table(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
