"""The permutation, and a round trip through the written shards."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from staylens.llm import training_order as T
from staylens.llm.byte_bpe import RANKS_FILE, encoding, read_ranks


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000, 4097])
def test_slots_are_a_permutation(count):
    slots = T.slots_of(np.arange(count), count, 5)
    assert sorted(slots) == list(range(count))
    if count > 100:
        assert not np.array_equal(slots, T.slots_of(np.arange(count), count, 6))


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(T, "SHARD_SEQUENCES", 7)
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    texts = [f"text {i}\n" * (i * 7 % 900) for i in range(150)] + [None, "", "text 5\n"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, slot int").repartition(3)
    rows = T.materialise(docs, ranks, f"{tmp_path}/shards").collect()
    by_slot = {r.slot: r for r in rows}
    assert sorted(by_slot) == list(range(len(rows))) and len(rows) > 20
    writers = [f.name.split("-")[1] for f in (tmp_path / "shards").glob("shard=*/part-*")]
    assert len(set(writers)) == len(writers) == len({r.shard for r in rows})  # a task for each shard
    records = {}
    for shard in {r.shard for r in rows}:
        found = spark.sparkContext.binaryRecords(f"{tmp_path}/shards/shard={shard}", T.RECORD_BYTES).collect()
        records |= {shard * 7 + i: bytes(record) for i, record in enumerate(found)}
    assert sorted(records) == sorted(by_slot)
    for slot, record in records.items():
        assert record.endswith(b"\n") and hashlib.sha256(record[:-1]).hexdigest() == by_slot[slot].ids_sha256
        assert by_slot[slot].offset == slot % 7 * T.RECORD_BYTES
    tokens = sum(r.n_tokens for r in rows)
    assert tokens == sum(len(encoding(ranks).encode_ordinary(t or "")) + 1 for t in texts)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "text string")
    assert T.materialise(docs, b"YQ== 0", f"{tmp_path}/none").collect() == []
