"""Spelling variants: groups frequent words that differ by a single letter.

A single edit changes few letter counts, so two words can only be near if the
squared distance between their letter counts is at most two. These distances
come from products of count matrices, block by block. A block holds words of
one length and the next. It is split further by half of their letters, as an
edit in one half of a word leaves the other as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.tables import read_table
from staylens.session import saved_table

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 5
MIN_COUNT = 3
# A word is a variant of a near one that is at least so many times as frequent.
RATIO = 2
# Rows of an average bucket of blocks, and how many of them are compared with the others at a time.
BUCKET_ROWS = 2000
ROWS = 1000


def word_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of at least five letters in ``text`` and how often they occur, if often enough.

    Only A to Z are lower-cased. Null and empty texts have no words; copies of
    a text count each time.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{MIN_LETTERS},}}"), F.lit(0))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # The plain function is faster, and the same for words without accented letters.
    lowered = F.when(F.octet_length("run") == F.length("run"), F.lower("run")).otherwise(F.translate("run", upper, lower))
    counted = docs.select(F.explode(runs).alias("run")).groupBy(lowered.alias("word")).agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def _letter_counts(words: pd.Series) -> np.ndarray:
    """How often each of the 256 characters of Latin-1 occurs in each word."""
    text = [w.encode("latin-1") for w in words]
    rows = np.repeat(np.arange(len(text)), [len(t) for t in text])
    places = rows * 256 + np.frombuffer(b"".join(text), np.uint8)
    return np.bincount(places, minlength=len(text) * 256).reshape(len(text), 256)


def differ_by_one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes one word the other."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(a) == len(b)) :] == long[same + 1 :]


def _halves(words: DataFrame, buckets: int) -> DataFrame:
    """Each word by its first and its last letters: once for words of its length and longer ones, once for shorter ones.

    ``base`` is the length of the shorter word of a pair; its first half has ``base`` div 2 letters.
    """
    length = F.length("word")
    bases = words.withColumn("base", F.explode(F.array(length, length - 1))).withColumn("first", (F.col("base") / 2).cast("int"))
    first = F.substring("word", F.lit(1), F.col("first"))
    last = F.substring("word", length - F.col("base") + F.col("first") + 1, length)
    sides = bases.select("word", "n", "base", F.posexplode(F.array(first, last)).alias("side", "half"))
    block = F.xxhash64("base", "side", "half")
    return sides.select("word", "n", (F.length("word") == F.col("base")).alias("short"), (F.col("side") == 0).alias("first"), block.alias("block")).withColumn(
        "bucket", F.pmod("block", F.lit(buckets))
    )


def _near_pairs(bucket: pd.DataFrame) -> pd.DataFrame:
    """Near words of a bucket, in both directions; pairs that share both halves count by the first one."""
    bucket = bucket.sort_values("short", ascending=False, kind="stable")
    words, n, blocks, first = bucket.word.to_list(), bucket.n.to_numpy(), bucket.block.to_numpy(), bucket["first"].to_numpy()
    counts = _letter_counts(bucket.word)
    counts = counts[:, counts.any(axis=0)]
    squares = (counts**2).sum(axis=1)
    # Small numbers are exact in single precision.
    kind = np.float32 if squares.max() < 2**20 else np.float64
    ones = np.ones(len(words))
    left, right = np.column_stack([-2 * counts, squares, ones]).astype(kind), np.column_stack([counts, ones, squares]).astype(kind).T
    short, found = int(bucket.short.sum()), []
    for top in range(0, short, ROWS):
        for start in range(top, len(words), 8 * ROWS):
            near = left[top : min(top + ROWS, short)] @ right[:, start : start + 8 * ROWS] <= 2
            a, b = np.nonzero(near)
            a, b = a + top, b + start
            same = (a < b) & (blocks[a] == blocks[b])
            for i, j in zip(a[same].tolist(), b[same].tolist(), strict=True):
                half = len(words[i]) // 2
                if differ_by_one_edit(words[i], words[j]) and (first[i] or words[i][:half] != words[j][:half]):
                    found += [(words[i], words[j], n[j]), (words[j], words[i], n[i])]
    return pd.DataFrame(found, columns=["word", "near", "near_n"])


def near_words(words: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(word, near, near_n): all pairs of words that one edit turns into each other, in both directions.

    ``words`` has distinct words and their n. Blocks are small, so several of
    them share a bucket, which is one task's unit of work.
    """
    buckets = 1 + 4 * words.count() // bucket_rows
    return _halves(words, buckets).groupBy("bucket").applyInPandas(_near_pairs, "word string, near string, near_n bigint")


def spelling_variants(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Each frequent word with its form, the much more frequent word that it is a variant of, and the root of the forms.

    The form is the most frequent near word (ties: the first in code-point
    order), if it occurs at least twice as often; otherwise it is null. The root
    is the end of the chain of forms, or the word itself. ``n_near`` counts near
    words. ``docs`` needs only ``text``; see ``word_counts`` for odd texts.
    """
    words = saved_table(word_counts(docs, min_count), "words")
    nearest = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), nearest)
    found = words.join(near, "word", "left")
    is_form = -F.col("best.less") >= RATIO * F.col("n")
    found = found.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    found = saved_table(found.withColumn("root", F.coalesce("form", "word")), "forms")
    # Every round follows twice as many forms; as n doubles with each of them, chains are short.
    while True:
        onward = found.where("form is not null").select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = found.join(onward, "root", "left").withColumn("root", F.coalesce("next", "root"))
        if not longer.where("next is not null").limit(1).count():
            return found.select("word", "form", "root", "n", "n_near", "form_n")
        found = saved_table(longer.select(found.columns), "forms")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of the table ``documents``."""
    return spelling_variants(read_table(spark, folder, "documents"))
