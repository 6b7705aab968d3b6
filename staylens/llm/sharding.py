"""Puts documents into shards of near equal size, linked documents together.

Groups that take much of a shard are placed first: in one shard if they fit,
else in as few as hold them. All other documents are placed by balanced label
propagation. They start in shards drawn by a hash, by the room left there. In each
round, linked documents want to join the shard that holds most of their group;
as many may move from one shard to another as come the other way, and some
more, until all groups are together. At the end these documents are laid in a
row, shard by shard and group by group, which is cut into parts that fill up the
shards evenly. Each cut divides one group at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.tables import read_table
from staylens.session import saved_table

SHARDS = 40
ROW_BYTES = 16
# By how much of its size a shard may grow in the first round; twice as much in each further one.
GROWTH = 0.04
# Documents are laid in a row in so many blocks for each shard, which tasks sort apart from each other.
BLOCKS = 64
# Groups that take more than this share of a shard are placed before all others.
LARGE = 1 / 8


def _fraction(*columns: str | Column) -> Column:
    """A number from 0 to 1, drawn by a hash."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def _interval(value: Column, lengths: list[float]) -> Column:
    """The number of the interval that holds a value, of intervals of these lengths from 0 on."""
    ends = [sum(lengths[:i + 1]) for i in range(len(lengths) - 1)]
    return F.size(F.filter(F.array(*map(F.lit, ends)).cast("array<double>"), lambda end: end <= value))


def place_groups(groups: dict[int, dict[int, int]], shards: int, shard_size: float) -> tuple[list[tuple[int, int, int]], list[float]]:
    """(group, block, shard) for groups given as the sizes of their blocks, and the room left in each shard.

    A group goes into the fullest shard that holds all of it, or else evenly into
    the emptiest ones, as few as hold it. Blocks that no longer fit there are left out.
    """
    room, places = [shard_size] * shards, []
    for group, blocks in sorted(groups.items(), key=lambda g: (-sum(g[1].values()), g[0])):
        size = sum(blocks.values())
        by_room = sorted(range(shards), key=lambda i: (-room[i], i))
        chosen = [i for i in by_room if room[i] >= size][-1:]
        while not chosen or (sum(room[i] for i in chosen) < size and len(chosen) < shards):
            chosen.append(by_room[len(chosen)])
        for block, part in sorted(blocks.items(), key=lambda b: (-b[1], b[0])):
            shard = max(chosen, key=room.__getitem__)
            if part <= room[shard]:
                room[shard] -= part
                places.append((group, block, shard))
    return places, room


def propagate_labels(units: DataFrame, room: float) -> DataFrame:
    """For units (group_id, start, size) that lie in shard ``start``: (group_id, start, shard), one shard for each group.

    A unit is all documents of a group that start in the same shard. In a round,
    as much moves from one shard to another as comes back, and ``room`` more, which
    doubles each time, so that the rounds end. A group moves only to the shard that
    holds most of it, so that shard stays the same in all rounds. Tables of
    pairs of shards have at most shards squared rows and are sent to all tasks.
    """
    wanted = units.groupBy("group_id").agg(F.max_by("start", F.struct("size", F.xxhash64("group_id", "start"))).alias("target"))
    units = saved_table(units.join(wanted, "group_id").withColumn("shard", F.col("start")), "shard-labels")
    for number in count():
        demand = units.where("shard <> target").groupBy("shard", "target").agg(F.sum("size").alias("asked"))
        demand = saved_table(demand, "shard-moves")
        if demand.isEmpty():
            return units.select("group_id", "start", "shard")
        back = demand.select(F.col("shard").alias("target"), F.col("target").alias("shard"), F.col("asked").alias("returned"))
        allowed = (F.coalesce("returned", F.lit(0)) + room * 2**number) / F.greatest("asked", F.lit(1))
        quota = demand.join(F.broadcast(back), ["shard", "target"], "left").select("shard", "target", allowed.alias("allowed"))
        moved = F.coalesce(_fraction("group_id", "start", F.lit(number)) < F.col("allowed"), F.lit(False))
        units = saved_table(
            units.join(F.broadcast(quota), ["shard", "target"], "left")
            .select("group_id", "start", "size", "target", F.when(moved, F.col("target")).otherwise(F.col("shard")).alias("shard")),
            "shard-labels",
        )


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Adds ``shard`` and ``slot`` to rows with a ``group_id`` and a ``size``.

    The sizes of two shards differ by no more than two of the largest rows.
    Slots number the rows of a shard from 0 without gaps. Rows with the same
    group id are linked; a null id links to nothing. Repeated rows each get a
    slot. An empty table stays empty. Columns named ``shard``, ``slot`` or
    beginning with ``_`` are replaced.
    """
    rows = saved_table(docs.withColumn("_row", F.monotonically_increasing_id()), "shard-rows")
    shard_size = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    groups = rows.where("group_id is not null").groupBy("group_id").agg(F.sum("size").alias("all"), F.count("*").alias("n"))
    large = groups.where((F.col("n") > 1) & (F.col("all") > LARGE * shard_size)).select(  # fewer than shards / LARGE rows
        "group_id", F.row_number().over(Window.orderBy("group_id")).alias("_large"), F.ceil(F.col("all") * BLOCKS / shard_size).alias("_blocks")
    ) if shard_size else groups.limit(0).select("group_id", F.lit(0).alias("_large"), F.lit(1).alias("_blocks"))
    rows = rows.join(F.broadcast(saved_table(large, "large-groups")), "group_id", "left")
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("_row"), F.col("_blocks"))).drop("_blocks")
    blocks: dict[int, dict[int, int]] = {}
    for r in rows.where("_large is not null").groupBy("_large", "_block").agg(F.sum("size").alias("bytes")).collect():
        blocks.setdefault(r._large, {})[r._block] = r.bytes
    places, room = place_groups(blocks, shards, shard_size)

    is_large = F.col("_large").isNotNull()
    start = _interval(_fraction("_row") * sum(room), room)
    rows = rows.withColumn("_start", F.when(is_large, -1 - F.col("_block")).otherwise(start).cast("int"))
    units = rows.where(~is_large & F.col("group_id").isNotNull()).groupBy("group_id", F.col("_start").alias("start")).agg(F.sum("size").alias("size"))
    labels = propagate_labels(units, max(1.0, GROWTH * shard_size / shards))
    labels = labels.select("group_id", F.col("start").alias("_start"), F.col("shard").alias("_label"))
    block = F.pmod(F.when(F.col("group_id").isNull(), F.xxhash64("_row")).otherwise(F.xxhash64("group_id")), F.lit(BLOCKS))
    placed = saved_table(
        rows.join(labels, ["group_id", "_start"], "left").withColumns({
            "_label": F.when(is_large, -F.col("_large")).otherwise(F.coalesce("_label", "_start")),
            "_block": F.when(is_large, F.col("_block")).otherwise(block),
        }).drop("_start", "_large"),
        "shard-places",
    )
    fixed = docs.sparkSession.createDataFrame([(-g, b, i) for g, b, i in places], "_label int, _block bigint, _fixed int")
    before = Window.orderBy("_label", "_block").rowsBetween(Window.unboundedPreceding, -1)  # over some shards * BLOCKS rows
    totals = placed.groupBy("_label", "_block").agg(F.sum("size").alias("bytes")).join(F.broadcast(fixed), ["_label", "_block"], "left")
    totals = totals.select(
        "_label", "_block", "_fixed", F.coalesce(F.sum(F.when(F.col("_fixed").isNull(), F.col("bytes"))).over(before), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy("_label", "_block").orderBy("group_id", "_row")
    middle = F.col("_before") + F.col("_upto") - F.col("size") / 2
    cut = saved_table(
        placed.withColumns({"_upto": F.sum("size").over(inside), "_place": F.row_number().over(inside)})
        .join(F.broadcast(totals), ["_label", "_block"])
        .withColumn("shard", F.coalesce("_fixed", _interval(middle, room))),
        "shard-cuts",
    )
    earlier = Window.partitionBy("shard").orderBy("_label", "_block").rowsBetween(Window.unboundedPreceding, -1)
    pieces = cut.groupBy("shard", "_label", "_block").agg(F.count("*").alias("n"), F.min("_place").alias("first"))
    pieces = pieces.select("shard", "_label", "_block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("_shift"))
    hidden = [c for c in cut.columns if c.startswith("_")]
    return cut.join(F.broadcast(pieces), ["shard", "_label", "_block"]).withColumn("slot", F.col("_place") + F.col("_shift")).drop(*hidden, "_shift")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot in it for every document; equal texts are linked, and shards get near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5("text").alias("group_id"),
    )
    return balanced_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
