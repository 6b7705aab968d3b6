"""Shard sizes, slots and how many links between documents are cut."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from staylens.llm import sharding as S


def check(rows, shards, sizes):
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(size[i] - sum(sizes) / shards) <= max(sizes) for i in range(shards))


def test_linked_rows_stay_together(spark):
    # Pairs, a group that takes a third of all bytes, and rows without links.
    data = [(f"g{i // 2}", 10 + i % 7, "x") for i in range(2400)] + [("hot", 15, "x")] * 1600 + [(None, 12, "x")] * 800
    rows = S.balanced_shards(spark.createDataFrame(data, "group_id string, size long, slot string"), 8).collect()
    assert len(rows) == len(data)
    check(rows, 8, [d[1] for d in data])
    where = defaultdict(set)
    for r in rows:
        where[r.group_id].add(r.shard)
    assert sum(len(where[f"g{i}"]) > 1 for i in range(1200)) < 100  # by chance it would be about 1050


def test_large_groups_take_few_shards(spark):
    # In shards of 1000 rows: groups of 2.6, 0.7, 0.4 and 0.2 shards, and rows without links.
    groups = {"a": 2600, "b": 700, "c": 700, "d": 400, "e": 200, "f": 60}
    data = [(g, 10) for g, n in groups.items() for _ in range(n)] + [(None, 10)] * (8000 - sum(groups.values()))
    rows = S.balanced_shards(spark.createDataFrame(data, "group_id string, size long"), 8).collect()
    assert len(rows) == len(data)
    check(rows, 8, [d[1] for d in data])
    where = defaultdict(set)
    for r in rows:
        where[r.group_id].add(r.shard)
    assert {g: len(where[g]) for g in "abcde"} == {"a": 3, "b": 1, "c": 1, "d": 1, "e": 1}
    assert len(where["f"]) <= 2


def test_one_group_fills_all_shards(spark):
    data = [("a", 10 + i % 7) for i in range(3000)]
    rows = S.balanced_shards(spark.createDataFrame(data, "group_id string, size long"), 8).collect()
    assert len(rows) == len(data)
    check(rows, 8, [d[1] for d in data])


def test_documents(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = S.document_shards(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    check(rows, S.SHARDS, [r["size"] for r in rows])


def test_empty_table(spark):
    assert S.balanced_shards(spark.createDataFrame([], "group_id string, size long")).collect() == []
