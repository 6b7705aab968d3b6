"""Counts the word pieces of texts in linear time, without building them.

A word is cut greedily: the longest piece of the vocabulary at its start, then
the longest at the rest, and so on. The vocabulary is a trie. Where the next
byte of a word leaves the trie, a failure link leads to the node that is
reached after cutting off the pieces that are then certain; the link holds how
many these are. So every byte is read once.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
_REMEMBERED_WORDS = 300_000


class PieceCounter:
    """Greedy longest-match automaton over a vocabulary of byte strings."""

    def __init__(self, pieces: set[bytes]):
        self.children: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    ends.append(False)
                node = self.children[node][byte]
            ends[node] = node != 0
        self.links: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                queue.append(node)
                if ends[node]:
                    self.links[node], self.popped[node] = 0, 1
                    continue
                link, popped = self.links[parent], self.popped[parent]
                while link is not None and byte not in self.children[link]:
                    popped += self.popped[link]
                    link = self.links[link]
                if link is not None:
                    self.links[node], self.popped[node] = self.children[link][byte], popped

    def count(self, word: bytes) -> int | None:
        """The number of pieces; None if the greedy cut meets a rest that starts with no piece."""
        children, links, popped = self.children, self.links, self.popped
        node = pieces = 0
        for byte in word:
            while byte not in children[node]:
                if links[node] is None:
                    return None
                pieces += popped[node]
                node = links[node]
            node = children[node][byte]
        while node:
            if links[node] is None:
                return None
            pieces += popped[node]
            node = links[node]
        return pieces


@lru_cache(maxsize=1)
def piece_counter(vocabulary: bytes) -> PieceCounter:
    """The automaton for the content of a rank file; built once in each Python process."""
    return PieceCounter({base64.b64decode(line.split()[0]) for line in vocabulary.splitlines() if line})


def count_pieces(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Adds ``n_words``, ``n_pieces`` and ``n_unknown`` to documents with a ``text`` column.

    Words are what ASCII white space separates. A word is counted with a space
    before it, as pieces that start words have one in the vocabulary. A word
    that can't be cut counts as one piece and as unknown. A null or blank text
    has no words. Columns of these names are replaced, all others stay.
    """

    @F.arrow_udf("n_words bigint, n_pieces bigint, n_unknown bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter, known, rows = piece_counter(vocabulary), {}, []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            pieces = unknown = 0
            for word in words:
                n = known.get(word)
                if n is None:
                    if len(known) >= _REMEMBERED_WORDS:
                        known.clear()
                    n = known[word] = counter.count(b" " + word) or -1
                if n < 0:
                    unknown += 1
                    n = 1
                pieces += n
            rows.append((len(words), pieces, unknown))
        columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_pieces", "n_unknown"])

    counted = docs.withColumn("_counted", count("text"))
    return counted.withColumns({c: F.col(f"_counted.{c}") for c in ("n_words", "n_pieces", "n_unknown")}).drop("_counted")


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The length of every document in words and in word pieces of the vocabulary in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        vocabulary = f.read()
    return count_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
