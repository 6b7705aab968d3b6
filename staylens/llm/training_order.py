"""Writes token sequences in a shuffled training order, as flat files of equal records.

Documents become one stream of token ids, cut into sequences of equal length.
A keyed Feistel network permutes the numbers of all sequences; where it leads
outside their range, it is applied again until it doesn't. So each sequence has
its own slot, found without a shuffle or a table of random numbers, and the
same key always gives the same order. Shard k holds the slots from k times
``SHARD_SEQUENCES`` on. Its records have one length, so that a reader can go on
from any slot by its offset alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from staylens.llm.byte_bpe import default_ranks, encoding, token_ids
from staylens.llm.tables import read_table
from staylens.session import saved_table, shared_folder

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192
# Ids above those of the vocabulary: after each document, and after the last document of a task.
END_OF_TEXT, PADDING = 50_256, 50_257
# Each token takes two bytes; a line feed ends each record.
RECORD_BYTES = 2 * SEQUENCE_TOKENS + 1

_FEISTEL_ROUNDS = 4


def _feistel(values: np.ndarray, key: int, half_bits: int) -> np.ndarray:
    """A permutation of the numbers of twice ``half_bits`` bits."""
    mask = np.uint64((1 << half_bits) - 1)
    left, right = values >> np.uint64(half_bits), values & mask
    for i in range(_FEISTEL_ROUNDS):
        mixed = right + np.uint64((key * 0x9E3779B97F4A7C15 + i * 0xD1B54A32D192ED03) % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & mask)
    return left << np.uint64(half_bits) | right


def slots_of(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slot of each of the given numbers below ``count``: a permutation of all of them."""
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    slots = _feistel(numbers.astype(np.uint64), key, half_bits)
    while (outside := slots >= count).any():
        slots[outside] = _feistel(slots[outside], key, half_bits)
    return slots.astype(np.int64)


def _slot(count: int, key: int) -> Callable[..., Column]:
    @F.arrow_udf("bigint")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(slots_of(numbers.to_numpy(zero_copy_only=False), count, key))

    return slot


def pack_sequences(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(part, place, tokens): the tokens of all texts in sequences of equal length, numbered within each task's part."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, place = encoding(ranks), TaskContext.get().partitionId(), 0
        rest = np.empty(0, "<u2")

        def batch(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal place
            rows = [row.tobytes() for row in tokens.reshape(-1, SEQUENCE_TOKENS)]
            places = range(place, place := place + len(rows))
            return pa.RecordBatch.from_arrays([pa.array([part] * len(rows), pa.int32()), pa.array(places, pa.int64()), pa.array(rows, pa.binary())], ["part", "place", "tokens"])

        for texts in batches:
            for text in texts.column(0):
                rest = np.concatenate([rest, np.array([*token_ids(bpe, text.as_py() or ""), END_OF_TEXT], "<u2")])
                if len(rest) >= 64 * SEQUENCE_TOKENS:
                    whole = len(rest) // SEQUENCE_TOKENS * SEQUENCE_TOKENS
                    yield batch(rest[:whole])
                    rest = rest[whole:]
        if len(rest):
            yield batch(np.pad(rest, (0, -len(rest) % SEQUENCE_TOKENS), constant_values=PADDING))

    return docs.select("text").mapInArrow(pack, "part int, place bigint, tokens binary")


def training_slots(sequences: DataFrame, key: int) -> DataFrame:
    """Adds the ``slot`` of each sequence in training order, and its ``shard``."""
    parts = sequences.groupBy("part").count()  # one row for each task that packed sequences
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = saved_table(parts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "sequence-parts")
    count = parts.agg(F.sum("count")).first()[0] or 0
    numbered = sequences.join(F.broadcast(parts.drop("count")), "part")
    return numbered.withColumn("slot", _slot(count, key)(F.col("before") + F.col("place"))).withColumn(
        "shard", F.floor(F.col("slot") / SHARD_SEQUENCES)
    ).drop("before")


@F.arrow_udf(BinaryType())
def _packed(records: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(write_checksum=False).compress
    return pa.array([pack(r.as_py()) for r in records], pa.binary())


@F.arrow_udf(BinaryType())
def _unpacked(records: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(r.as_py()) for r in records], pa.binary())


def write_shards(slotted: DataFrame, path: str) -> None:
    """Writes the records of each shard, in the order of their slots, to one file in ``path``/shard=<number>.

    Each task gets the range of slots of one shard. Records are compressed while they move, as the shuffle's own codec saves little on token ids.
    """
    shards = (slotted.agg(F.max("shard")).first()[0] or 0) + 1
    (
        slotted.select("shard", "slot", _packed("tokens").alias("packed"))
        .repartitionById(shards, F.col("shard").cast("int"))
        .select("shard", "slot", _unpacked("packed").cast("string").alias("record"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", "record")
        .write.partitionBy("shard").option("lineSep", "\n").text(path)
    )


def materialise(docs: DataFrame, ranks: bytes, path: str, key: int = 1) -> DataFrame:
    """Writes the tokens of all texts to ``path`` in training order; returns where each sequence went.

    The result has slot, shard, offset (of the record in its file), n_tokens
    (without padding) and ids_sha256. A null or empty text gives just the end
    of a document; an empty table gives no sequences and no files. Only the
    column ``text`` is read, so that others can have any name.
    """
    slotted = training_slots(saved_table(pack_sequences(docs, ranks), "sequences"), key)
    write_shards(slotted, path)

    @F.arrow_udf("bigint")
    def n_tokens(records: pa.Array) -> pa.Array:
        return pa.array([int((np.frombuffer(r.as_py(), "<u2") != PADDING).sum()) for r in records], pa.int64())

    return slotted.select(
        "slot", "shard", (F.col("slot") % SHARD_SEQUENCES * RECORD_BYTES).alias("offset"), n_tokens("tokens").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
    )


def documents_in_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as training shards to the shared folder and lists the sequences by slot."""
    return materialise(read_table(spark, folder, "documents"), default_ranks(), shared_folder(spark, "training-shards"))
