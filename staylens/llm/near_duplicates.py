"""Finds documents that share most of their runs of five words, by a chosen-path similarity join.

Each different text becomes a set of shingles and a sketch of sampled ones. In
each run, all texts start in one bucket. A bucket is split by what its texts
have at one or two sampled places of the sketch, so that texts stay together as
often as they are similar; buckets that are still large are split again. Small
buckets are searched by comparing all their sketches. The runs are repeated until
a pair at the threshold is missed with a chance below ``MISSED``.

The pairs found this way only say which texts may belong together. Within each
such family, all pairs are then compared by their whole shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.components import connected_components
from staylens.llm.decontamination import words_of
from staylens.llm.tables import read_table
from staylens.session import saved_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MISSED = 1e-3
SKETCH = 128
# Texts whose sketches agree in fewer places than this are not taken for a family: over four standard deviations below SIMILARITY.
SKETCH_SIMILARITY = 0.64
SMALL_BUCKET = 200
LEVELS = 3
BLOCK = 500
# So many texts with a family, of a few bytes each, are sent to all tasks; more are joined by a shuffle.
BROADCAST_TEXTS = 2_000_000


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS = (_mixed(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)[:, None]
_OFFSETS = _mixed(np.arange(1001, SKETCH + 1001, dtype=np.uint64)).astype(np.uint32)[:, None]
_BASE = 0x9E3779B97F4A7C55
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    """The first powers of _BASE and of its inverse modulo 2^64; kept for the next text."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(2 * n, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers


def shingles(text: str | None) -> np.ndarray:
    """The set of a text's runs of five words, as sorted 32-bit hashes; fewer words are one run.

    The hash of a run is a difference of running sums over the bytes of the text, for all runs at once.
    """
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint32)
    data = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _powers_up_to(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[:len(data)])])
    ends = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    starts, ends = starts[:n], ends[-n:]
    return np.unique((_mixed((sums[ends] - sums[starts]) * down[starts]) >> np.uint64(32)).astype(np.uint32))


def sketch(found: np.ndarray) -> np.ndarray:
    """The smallest value of each of SKETCH hash functions over a set: two sets agree in a place as often as they are similar."""
    parts = [((found[i:i + 4096] ^ _OFFSETS) * _FACTORS).min(axis=1) for i in range(0, len(found), 4096)]
    return np.min(parts, axis=0)


def runs_needed(similarity: float = SIMILARITY, missed: float = MISSED) -> int:
    """How many runs find a pair of this similarity, after all levels of splitting, with a chance of 1 - missed."""
    together = 1.0
    for _ in range(LEVELS):
        one = similarity * together
        together = 0.75 * one + 0.25 * (1 - (1 - one) ** 2)
    return math.ceil(math.log(missed) / math.log(1 - together))


def _sketches(texts: Column) -> Column:
    @F.arrow_udf("binary")
    def made(batch: pa.Array) -> pa.Array:
        return pa.array([sketch(s).tobytes() if len(s := shingles(t.as_py())) else None for t in batch], pa.binary())

    return made(texts)


def _split(members: DataFrame) -> DataFrame:
    """(path, node) of the buckets below each path of (path, node, sketch): one sampled place, or two for a quarter of the paths."""
    place = lambda n: F.pmod(F.xxhash64("path", F.lit(n)), F.lit(SKETCH)).cast("int")
    two = F.pmod(F.xxhash64("path", F.lit(0)), F.lit(4)) == 0
    places = members.select("path", "node", "sketch", F.explode(F.when(two, F.array(place(1), place(2))).otherwise(F.array(place(1)))).alias("place"))
    value = F.expr("substring(sketch, place * 4 + 1, 4)")
    return places.select(F.xxhash64("path", "place", value).alias("path"), "node")


def components_within(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links: the first member that each is connected to."""
    labels = np.arange(len(linked))
    while True:
        lower = np.minimum(labels, np.where(linked, labels, len(labels)).min(axis=1, initial=len(labels)))
        lower = lower[lower]
        if np.array_equal(lower, labels):
            return labels
        labels = lower


def _links_in_bucket(members: Column) -> Column:
    """From each member of a bucket to the first one that it is connected to by similar sketches."""

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def links(buckets: pa.Array) -> pa.Array:
        rows = []
        for bucket in buckets.to_pylist():
            nodes = [m["node"] for m in bucket]
            values = np.frombuffer(b"".join(m["sketch"] for m in bucket), np.uint32).reshape(-1, SKETCH)
            agree = np.stack([(values == v).sum(axis=1) for v in values])
            first = components_within(agree >= SKETCH_SIMILARITY * SKETCH)
            rows.append([{"a": nodes[i], "b": nodes[f]} for i, f in enumerate(first) if i != f])
        return pa.array(rows, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return links(members)


def candidate_links(sketches: DataFrame, runs: int) -> DataFrame:
    """Links (a, b) that connect all texts (node, sketch) that may be similar."""
    found, members = [], sketches.select(F.explode(F.expr(f"sequence(1L, {runs}L)")).alias("path"), "node", "sketch")
    for level in range(LEVELS):
        split = saved_table(_split(members), "buckets")
        sizes = split.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        split = saved_table(split.join(sizes, "path"), "buckets")
        small = split.where(F.col("size") <= SMALL_BUCKET).join(sketches, "node")
        bucket = small.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("node", "sketch"))).alias("members"))
        found.append(saved_table(bucket.select(F.inline(_links_in_bucket(F.col("members")))).distinct(), "similar-sketches"))
        large = split.where(F.col("size") > SMALL_BUCKET)
        members = large.join(sketches, "node").select("path", "node", "sketch")
    # What is large after so many splits is alike: it is one family, whose pairs are compared in blocks.
    first = large.groupBy("path").agg(F.min("node").alias("b"))
    found.append(large.join(first, "path").select(F.col("node").alias("a"), "b").where("a <> b").distinct())
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")  # elements of a single set come last and are left out
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    columns, n_shared = place[columns], int((counts > 1).sum())
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, n_shared, 4096):
        inside = (columns >= start) & (columns < min(start + 4096, n_shared))
        matrix = np.zeros((len(sets), min(4096, n_shared - start)), np.float32)
        matrix[owners[inside], columns[inside] - start] = 1
        shared += matrix @ matrix.T
    np.fill_diagonal(shared, [len(s) for s in sets])
    return shared


def _links_in_family(members: Column) -> Column:
    """For the texts of a family, or of two of its blocks: the copies each is linked to, and the first text it is connected to."""

    @F.arrow_udf("array<struct<node: bigint, n_links: bigint, first: bigint>>")
    def links(families: pa.Array) -> pa.Array:
        rows = []
        for family in families:
            family = family.as_py()
            nodes, copies = [m["node"] for m in family], np.array([m["copies"] for m in family])
            shared = shared_counts([np.frombuffer(m["shingles"], np.uint32) for m in family])
            sizes = shared.diagonal()
            linked = shared >= SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-3
            np.fill_diagonal(linked, False)
            first = components_within(linked)
            # Two blocks are compared with each other here, and each with itself elsewhere.
            blocks = np.array([m["block"] for m in family])
            counted = linked & (blocks[:, None] != blocks) if len(set(blocks)) > 1 else linked
            rows.append([{"node": n, "n_links": int(copies[c].sum()), "first": nodes[f]} for n, c, f in zip(nodes, counted, first, strict=True)])
        return pa.array(rows, pa.list_(pa.struct([("node", pa.int64()), ("n_links", pa.int64()), ("first", pa.int64())])))

    return links(members)


def _shingles(texts: Column) -> Column:
    @F.arrow_udf("binary")
    def made(batch: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py()).tobytes() for t in batch], pa.binary())

    return made(texts)


def _with_text_key(docs: DataFrame) -> DataFrame:
    """Adds ``_text_key``, which is null for texts without words."""
    has_words = F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")
    return docs.withColumn("_text_key", F.when(has_words, F.md5("text")))


def _text_classes(docs: DataFrame) -> DataFrame:
    """(text_key, class_id, n_links, n_copies, _is_first) of each different text with words; ``_is_first`` holds for one text of each class."""
    docs = docs.select("doc_id", "text", F.col("_text_key").alias("text_key"))
    texts = docs.where("text_key is not null").select("doc_id", "text_key", _sketches(F.col("text")).alias("sketch"))
    texts = texts.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch"))
    texts = saved_table(texts.withColumn("node", F.monotonically_increasing_id()), "texts")

    families = saved_table(connected_components(candidate_links(texts.select("node", "sketch"), runs_needed())), "families")
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = saved_table(
        texts.drop("sketch").join(families, "node").join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")), "family-members"
    )
    wanted = members.select(F.col("text_key").alias("wanted_key"), F.col("doc_id").alias("wanted_id"))
    if wanted.count() <= BROADCAST_TEXTS:
        wanted = F.broadcast(wanted)
    is_wanted = (F.col("text_key") == F.col("wanted_key")) & F.col("doc_id").eqNullSafe(F.col("wanted_id"))
    sets = docs.join(wanted, is_wanted, "left_semi").select("text_key", _shingles(F.col("text")).alias("shingles"))
    sets = sets.groupBy("text_key").agg(F.first("shingles").alias("shingles")).join(members, "text_key")
    pairs = sets.select("*", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other")).groupBy(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    compared = pairs.agg(F.array_sort(F.collect_list(F.struct("node", "copies", "block", "shingles"))).alias("members"))
    compared = saved_table(compared.select(F.inline(_links_in_family(F.col("members")))), "compared")

    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("first").alias("b")))
    links = compared.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    found = texts.drop("sketch").join(classes, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"))
    return found.join(first, "component").select(
        "text_key",
        F.col("first.doc_id").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("copies").alias("n_copies"),
        (F.col("first.node") == F.col("node")).alias("_is_first"),
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Adds ``class_id``, ``n_links``, ``n_copies`` and ``is_first`` to documents with a ``doc_id`` and a ``text``.

    Two documents are linked if their sets of shingles have a Jaccard similarity
    of at least SIMILARITY. ``n_links`` counts the other documents that one is
    linked to, ``n_copies`` those with exactly its text, itself included.
    ``class_id`` is the smallest id among all that links connect it with, null if
    none has an id, and ``is_first`` holds for the document with that id; if it
    is repeated, for all its repetitions. Texts without words are linked to nothing and are
    their own class. Columns of these names are replaced, all others stay.
    """
    docs = _with_text_key(docs)
    found = _text_classes(docs).select(F.col("text_key").alias("_found_key"), F.struct("class_id", "n_links", "n_copies", "_is_first").alias("_found"))
    none = F.col("_text_key").isNull()
    result = F.struct(
        F.when(none, F.col("doc_id")).otherwise(F.col("_found.class_id")).alias("class_id"),
        F.coalesce("_found.n_links", F.lit(0)).alias("n_links"),
        F.coalesce("_found.n_copies", F.lit(1)).alias("n_copies"),
        (none | (F.col("_found._is_first") & F.col("doc_id").eqNullSafe(F.col("_found.class_id")))).alias("is_first"),
    )
    found = docs.join(found, F.col("_text_key") == F.col("_found_key"), "left").withColumn("_class", result)
    found = found.withColumns({c: F.col(f"_class.{c}") for c in ("class_id", "n_links", "n_copies", "is_first")})
    return found.drop("_class", "_text_key", "_found_key", "_found")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, with the columns it came with.

    Whole documents are shuffled once, by text and id: the merge join leaves
    them where repetitions of a document can be dropped.
    """
    keyed = _with_text_key(docs)
    row_key = lambda text_key, doc_id: F.concat_ws(":", text_key, F.col(doc_id).cast("string")).alias("_row_key")
    first = _text_classes(keyed).where("_is_first").select(row_key("text_key", "class_id"))
    with_words = keyed.where("_text_key is not null").select("*", row_key("_text_key", "doc_id"))
    kept = with_words.join(first.hint("merge"), "_row_key", "left_semi").dropDuplicates(["_row_key"])
    return kept.select(docs.columns).unionByName(keyed.where("_text_key is null").select(docs.columns))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, and its number of links."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id", "n_links")
