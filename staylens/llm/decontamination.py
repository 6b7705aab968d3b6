"""Finds benchmark passages in documents with a word-level Wu-Manber search.

Every run of ``WINDOW`` consecutive words of a benchmark item is a pattern; an
item with fewer words is one pattern of its own. A table of shifts over pairs
of words lets the search skip positions where no pattern can end. Where one
can, the pair selects the patterns that end in it, and a direct comparison
confirms the occurrence.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.tables import read_table

WINDOW = 13
# A document is contaminated if at least one word in so many lies in a benchmark passage.
CONTAMINATED_ONE_IN = 20

# Lower-cases A-Z, keeps digits, letters and all bytes of non-ASCII characters, and blanks the rest.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_PIECE_BYTES = 1 << 20

_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])
_SPANS_DDL = "array<struct<start: bigint, end: bigint>>"
_FOUND_DDL = f"n_words bigint, spans {_SPANS_DDL}, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased; none if it is null."""
    return (text or "").encode().translate(_FOLD).split()


def word_pieces(text: str, keep: int) -> Iterator[tuple[int, list[bytes]]]:
    """The words of a text in pieces of bounded size, each with the number of its first word.

    A piece starts with the last ``keep`` words of the one before, so that no
    passage of up to ``keep + 1`` words is cut.
    """
    folded = text.encode().translate(_FOLD)
    at, first, tail = 0, 0, []
    while at < len(folded):
        end = folded.find(b" ", at + _PIECE_BYTES)
        end = len(folded) if end < 0 else end
        words = tail + folded[at:end].split()
        yield first, words
        tail = words[max(0, len(words) - keep):]
        first += len(words) - len(tail)
        at = end


class WordMatcher:
    """Wu-Manber tables for all runs of ``length`` words of some passages (item, words joined by spaces).

    ``shifts`` tells by the hash of two words how far the search may skip.
    Words that collide there share the smaller shift, so no pattern is missed.
    Patterns are places in the text of all passages, in buckets by the hash of
    their last two words, and sorted there by the hash of all their words.
    """

    def __init__(self, passages: list[tuple[str, bytes]], length: int):
        self.length = length
        self.items = [item for item, _ in passages]
        self.text = b" ".join(text for _, text in passages)
        words = np.fromiter((hash(word) for _, text in passages for word in text.split()), np.int64)
        owners = np.repeat(np.arange(len(passages), dtype=np.uint32), [text.count(b" ") + 1 for _, text in passages])
        first = np.flatnonzero(owners[:len(owners) - length + 1] == owners[length - 1:])
        self.mask = (2 << len(first).bit_length()) - 1
        block = min(2, length)
        slots = (words if block == 1 else words[:-1] >> 1 ^ words[1:]) & self.mask
        shifts = np.full(self.mask + 1, length - block + 1, np.uint8)
        for end in range(block, length + 1):  # the smallest shift is written last
            shifts[slots[first + end - block]] = length - end
        self.shifts = shifts.tobytes()

        slots = slots[first + length - block]
        ends = np.append(np.flatnonzero(np.frombuffer(self.text, np.uint8) == 32), len(self.text)).astype(np.uint32)
        starts = np.append(0, ends[:-1] + 1).astype(np.uint32)[first]
        hashes = np.fromiter((hash(self.text[s:e]) for s, e in zip(starts, ends[first + length - 1], strict=True)), np.int64, len(first))
        order = np.lexsort((hashes, slots))
        self.buckets = memoryview(np.cumsum(np.bincount(slots + 1, minlength=self.mask + 2), dtype=np.uint32))
        self.hashes, self.starts, self.owners = (memoryview(a[order]) for a in (hashes, starts, owners[first]))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The start and the items of every occurrence."""
        length, shifts, mask = self.length, self.shifts, self.mask
        end, n = length, len(words)
        while end <= n:
            slot = hash(words[end - 1]) if length == 1 else hash(words[end - 2]) >> 1 ^ hash(words[end - 1])
            shift = shifts[slot & mask]
            if shift:
                end += shift
                continue
            items = self._items_of(b" ".join(words[end - length:end]), slot & mask)
            if items:
                yield end - length, items
            end += 1

    def _items_of(self, window: bytes, slot: int) -> set[str]:
        """The items that have exactly these words, among the patterns of a bucket."""
        items, wanted, high = set(), hash(window), self.buckets[slot + 1]
        at = bisect_left(self.hashes, wanted, self.buckets[slot], high)
        while at < high and self.hashes[at] == wanted:
            start = self.starts[at]
            if self.text.startswith(window, start) and self.text[start + len(window):start + len(window) + 1] in (b" ", b""):
                items.add(self.items[self.owners[at]])
            at += 1
        return items


def build_matchers(items: list[tuple[str, str]]) -> list[WordMatcher]:
    """One matcher for each length of pattern that the items have."""
    passages: dict[int, list[tuple[str, bytes]]] = {}
    for item, text in items:
        words = words_of(text)
        if words:
            passages.setdefault(min(WINDOW, len(words)), []).append((item, b" ".join(words)))
    return [WordMatcher(p, length) for length, p in sorted(passages.items())]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps that cover the same words."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def search(text: str | None, matchers: list[WordMatcher]) -> dict:
    """The number of words, the word spans inside benchmark passages and the items these are from."""
    spans, items, n_words = [], set(), 0
    for first, words in word_pieces(text or "", WINDOW - 1):
        n_words = first + len(words)
        for matcher in matchers:
            for start, found in matcher.find(words):
                spans.append((first + start, first + start + matcher.length))
                items |= found
    return {"n_words": n_words, "spans": [{"start": s, "end": e} for s, e in merge_spans(spans)], "items": sorted(items)}


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in lists of bounded size; at least one list."""
    block, size = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        if row[1]:
            block.append((row[0], row[1]))
            size += len(row[1])
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def _scanner(items: list[tuple[str, str]]) -> Callable[..., Column]:
    """A Spark function of a text that searches it for the items."""

    @F.arrow_udf(_FOUND_DDL)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matchers = build_matchers(items)
        for texts in batches:
            yield pa.array([search(t.as_py(), matchers) for t in texts], _FOUND)

    return scan


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = 4 << 20) -> DataFrame:
    """Adds ``n_words``, ``n_hit``, ``spans`` and ``items`` to documents with a ``text`` column.

    ``spans`` are the word ranges inside any occurrence of a benchmark passage,
    ``n_hit`` the words in them, ``items`` the ids of the items found. Columns
    of these names are replaced, all others stay. A null or wordless text has
    no words and no hits; a null or wordless item is never found; an item
    without an id is found under the empty id; repeated rows each get their own result.

    Tasks get at most ``block_bytes`` of benchmark text at a time. A larger
    benchmark is searched in several passes over each document, within one job
    and without a shuffle.
    """
    found = None
    for items in _blocks(benchmark, block_bytes):
        column = "_passages" if found is None else f"_passages_{len(found)}"
        docs = docs.withColumn(column, _scanner(items)("text"))
        found = [*(found or []), column]
    if len(found) == 1:
        spans, items = F.col(f"{found[0]}.spans"), F.col(f"{found[0]}.items")
    else:
        spans = F.udf(_merged, _SPANS_DDL, useArrow=True)(F.concat(*(F.col(f"{c}.spans") for c in found)))
        items = F.array_sort(F.array_distinct(F.concat(*(F.col(f"{c}.items") for c in found))))
    return (
        docs.withColumns({"n_words": F.col(f"{found[0]}.n_words"), "spans": spans, "items": items})
        .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))
        .drop(*found)
    )


def _merged(spans: list) -> list[tuple[int, int]]:
    return merge_spans([tuple(s) for s in spans])


def is_contaminated() -> Column:
    """Whether a document found by ``find_benchmark_passages`` is contaminated."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_ONE_IN >= F.col("n_words"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it is benchmark text, from how many items, and whether that is too much."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_benchmark_passages(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
