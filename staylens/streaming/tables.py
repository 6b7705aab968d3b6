"""Small table conventions shared by the streaming jobs.

Streaming sinks here are plain Parquet folders made restart-safe by writing
each micro-batch into its own sub-folder, ``_batch=<id>``, in overwrite mode:
a batch replayed after a failure replaces its own earlier attempt, and Spark's
checkpointed offsets guarantee every batch is committed once.

* A *changelog* holds, per batch, the current value of every key the batch
  changed (the rows of an update-mode aggregate). The table's state is the
  row of each key from its latest batch.
* A *versioned* table holds one complete copy per batch; the state is the
  highest committed version.
* A *bucketed* table is dealt into buckets by a hash of its key. A batch writes
  a new version of the buckets it touches, all in one job, and leaves the
  others alone. ``versions`` says for every batch which one wrote each bucket
  last, so a batch reads neither other buckets nor older versions.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from staylens.session import path_exists

BATCH_COL = "_batch"
BUCKET_COL = "_bucket"
BUCKETS = 64


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows into its own sub-folder, replacing an earlier attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(batch_path(path, batch_id))


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """State of a changelog: each key's row from the latest batch that changed it."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COL]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """State of a versioned table: the rows of its highest committed version."""
    df = spark.read.parquet(path)
    top = df.select(F.max(BATCH_COL)).scalar()
    return df.where(F.col(BATCH_COL) == top).drop(BATCH_COL)


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    """The bucket of a row; rows with a null key share one."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(BUCKET_COL)


def touched_buckets(rows: DataFrame) -> set[int]:
    """The buckets that occur in rows with a bucket column."""
    return {r[0] for r in rows.select(BUCKET_COL).distinct().collect()}


def _state(versions: DataFrame) -> tuple[StructType, dict[int, int]]:
    row = versions.first()
    return StructType.fromJson(json.loads(row["columns"])), row["versions"]


def _read_buckets(spark: SparkSession, path: str, columns: StructType, versions: dict[int, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], columns)
    by_batch: dict[int, list[int]] = {}
    for bucket, batch_id in versions.items():
        by_batch.setdefault(batch_id, []).append(bucket)
    rows = f"{path.rstrip('/')}/rows"
    schema = StructType([*columns, StructField(BUCKET_COL, IntegerType()), StructField(BATCH_COL, LongType())])
    found = spark.read.schema(schema).option("basePath", rows).parquet(*(batch_path(rows, b) for b in sorted(by_batch)))
    current = reduce(or_, ((F.col(BATCH_COL) == b) & F.col(BUCKET_COL).isin(buckets) for b, buckets in by_batch.items()))
    return found.where(current).select(*columns.fieldNames())


def current_buckets(spark: SparkSession, path: str) -> DataFrame:
    """State of a bucketed table: the latest version of every bucket."""
    return _read_buckets(spark, path, *_state(latest_version(spark, f"{path.rstrip('/')}/versions")))


def buckets_before(spark: SparkSession, path: str, batch_id: int, buckets: Collection[int]) -> DataFrame | None:
    """Some buckets of a bucketed table as the batch before ``batch_id`` left them; None if there was none."""
    before = batch_path(f"{path.rstrip('/')}/versions", batch_id - 1)
    if not path_exists(spark, before):
        return None
    columns, versions = _state(spark.read.parquet(before))
    return _read_buckets(spark, path, columns, {k: v for k, v in versions.items() if k in buckets})


def write_buckets(df: DataFrame, path: str, batch_id: int, buckets: Collection[int], partition_by: tuple[str, ...] = ()) -> None:
    """Replace ``buckets`` by the rows of ``df``, which has a bucket column; a bucket without rows is emptied.

    Every batch of a stream has to call this, even if it touches no bucket.
    """
    base = path.rstrip("/")
    keys = (BUCKET_COL, *partition_by)
    write_batch(df.hint("rebalance", *map(F.col, keys)), f"{base}/rows", batch_id, partition_by=keys)
    before = batch_path(f"{base}/versions", batch_id - 1)
    versions = _state(df.sparkSession.read.parquet(before))[1] if path_exists(df.sparkSession, before) else {}
    state = [(df.drop(BUCKET_COL).schema.json(), {**versions, **dict.fromkeys(buckets, batch_id)})]
    write_batch(df.sparkSession.createDataFrame(state, "columns string, versions map<int, bigint>").coalesce(1), f"{base}/versions", batch_id)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
