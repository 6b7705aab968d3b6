"""Byte-level BPE encoding of texts to token ids, and decoding back to bytes.

A long text is cut into overlapping chunks, which tasks split into pre-tokens
in parallel. Where the boundaries found by two neighbouring chunks meet again,
the text can be cut without changing a token; the resulting pieces are encoded
in parallel and joined. Token ids are held as little-endian unsigned 32-bit
integers in one binary value.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The longest alternative that looks ahead without a repetition: an apostrophe and two letters.
_LOOKAHEAD = 3
_PRE_TOKEN = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

_LONG_SPACE = regex.compile(r"\p{White_Space}{100000}")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; built once in each Python process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def token_ids(bpe: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, without special tokens.

    The tokenizer can't split texts with very long white space by itself, so
    these are split here and each pre-token is encoded alone.
    """
    if _LONG_SPACE.search(text):
        whole = _undivided(bpe)
        return [i for match in _PRE_TOKEN.finditer(text) for i in whole.encode_ordinary(match[0])]
    return bpe.encode_ordinary(text)


@lru_cache(maxsize=1)
def _undivided(bpe: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same tokenizer for single pre-tokens; only made where a text needs it."""
    ranks = {bpe.decode_single_token_bytes(i): i for i in range(bpe.n_vocab)}
    return tiktoken.Encoding("undivided", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def read_ranks(path: str) -> bytes:
    """The content of a rank file on the machine that starts the job; the file is bounded by its vocabulary."""
    with open(path, "rb") as f:
        return f.read()


def encoder(ranks: bytes) -> Callable[..., Column]:
    """A Spark function from a text to its token ids; a null text has none."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = encoding(ranks)
        return pa.array([np.array(token_ids(bpe, t.as_py() or ""), "<u4").tobytes() for t in texts], pa.binary())

    return encode


def decoder(ranks: bytes) -> Callable[..., Column]:
    """A Spark function from token ids to the bytes they stand for."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = encoding(ranks)
        return pa.array([bpe.decode_bytes(np.frombuffer(i.as_py() or b"", "<u4").tolist()) for i in ids], pa.binary())

    return decode


def boundaries(text: str) -> Iterator[int]:
    """Where pre-tokens of a chunk start, as far as text after the chunk can't change it.

    The first is 0. Others count only after a character that isn't white space,
    since a piece that ends in white space may be split differently by itself.
    """
    yield 0
    for match in _PRE_TOKEN.finditer(text):
        end = match.end()
        if end <= len(text) - _LOOKAHEAD and not text[end - 1].isspace():
            yield end


def _meeting_points(chunk_chars: int) -> Callable[..., Column]:
    """A Spark function from a chunk to the boundaries in its first overlap and in the one with the next chunk."""

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def meet(texts: pa.Array, overlaps: pa.Array) -> pa.Array:
        rows = []
        for text, overlap in zip(texts.to_pylist(), overlaps.to_pylist(), strict=True):
            found = list(boundaries(text))
            rows.append({
                "head": [b for b in found if b < overlap],
                "tail": [b - chunk_chars for b in found if b >= chunk_chars],
            })
        return pa.array(rows, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    return meet


@lru_cache(maxsize=1)
def _join_pieces() -> Callable[..., Column]:
    @F.arrow_udf("binary")
    def join(pieces: pa.Array) -> pa.Array:
        return pa.array([b"".join(p["ids"] for p in row) for row in pieces.to_pylist()], pa.binary())

    return join


def text_cuts(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """For rows of (text_key, text), where each text can be cut: (text_key, cuts), ascending, without start and end.

    Two neighbouring chunks whose boundaries don't meet within the overlap stay in one piece.
    """
    chunks = texts.select(
        "text_key", "text", F.explode(F.expr(f"sequence(0, (length(text) - 1) div {chunk_chars})")).alias("no")
    ).select("text_key", "no", F.expr(f"substring(text, no * {chunk_chars} + 1, {chunk_chars + overlap_chars})").alias("chunk"))
    met = chunks.repartition("text_key", "no").select(
        "text_key", "no", _meeting_points(chunk_chars)("chunk", F.lit(overlap_chars)).alias("at")
    )
    before = F.lag("at.tail").over(Window.partitionBy("text_key").orderBy("no"))
    cut = F.array_min(F.array_intersect("at.head", before)) + F.col("no") * chunk_chars
    return met.select("text_key", cut.alias("cut")).groupBy("text_key").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))


def _encode_long(docs: DataFrame, ranks: bytes, chunk_chars: int, overlap_chars: int) -> DataFrame:
    docs = docs.withColumn("text_key", F.md5("text"))
    texts = docs.select("text_key", "text").dropDuplicates(["text_key"])
    ends = F.concat(F.array(F.lit(0)), "cuts", F.array(F.length("text")))
    pieces = (
        texts.join(text_cuts(texts, chunk_chars, overlap_chars), "text_key")
        .select("text_key", "text", F.posexplode(F.arrays_zip(ends.alias("start"), F.slice(ends, 2, F.size(ends)).alias("end"))))
        .where("col.end is not null")
        .select("text_key", "pos", F.expr("substring(text, col.start + 1, col.end - col.start)").alias("piece"))
        .repartition("text_key", "pos")
        .select("text_key", F.struct("pos", encoder(ranks)("piece").alias("ids")).alias("piece"))
    )
    ids = pieces.groupBy("text_key").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    return docs.join(ids.select("text_key", _join_pieces()("pieces").alias("token_ids")), "text_key").drop("text_key")


def encode_texts(docs: DataFrame, ranks: bytes, chunk_chars: int = 1 << 16, overlap_chars: int = 1 << 10) -> DataFrame:
    """Adds ``token_ids`` to documents with a ``text`` column: the ids of the whole text, without special tokens.

    Texts of up to ``chunk_chars`` characters are encoded where they are read;
    longer ones are cut and spread over tasks. A null or empty text has no ids.
    Repeated rows each keep their own. Columns named ``token_ids`` or
    ``text_key`` are replaced, all others stay.
    """
    docs = docs.drop("token_ids", "text_key")
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = docs.where(~is_long).withColumn("token_ids", encoder(ranks)("text"))
    return short.unionByName(_encode_long(docs.where(is_long), ranks, chunk_chars, overlap_chars))


def default_ranks() -> bytes:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many tokens it has, and digests of its ids and of the bytes they decode to."""
    return round_trip(read_table(spark, folder, "documents").select("doc_id", "text"), default_ranks())


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encodes each text and decodes its ids: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return encode_texts(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decoder(ranks)("token_ids"), 256).alias("decoded_sha256"),
    )
