"""Search sessions of guests, kept current as bookings arrive.

The sink holds two tables. ``rows`` has a digest of every row that counted, by
month of its search, so that exact repeats count once. ``sessions`` is a
changelog: every batch writes the sessions that it began or extended, and marks
those that became part of an earlier one as removed. It is partitioned by the
month in which a session ends. So a batch reads only months that its searches
can reach, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.dates import search_time
from staylens.session import path_exists
from staylens.streaming.tables import BATCH_COL, latest_per_key, write_batch

# Longest break within a session.
BREAK_SECONDS = 30 * 60
_KEY = ["user_id", "session_start"]
_ROWS = "user_id bigint, date_time string, place int, digest binary, month string, _batch bigint"
_SESSIONS = "user_id bigint, session_start string, session_end string, searches bigint, places array<int>, removed boolean, month string, _batch bigint"


def _seconds(text: str) -> Column:
    return F.unix_seconds(search_time(text))


def _joined(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Parts of sessions joined wherever the break between them is short enough, within equal ``keys``.

    Times are texts, which sort like the times they stand for; ``first`` and ``last`` are the same in seconds.
    """
    in_order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("first") > reached + BREAK_SECONDS), 1).otherwise(0)
    numbered = parts.withColumn("_begins", begins).withColumn("_no", F.sum("_begins").over(in_order))
    return numbered.groupBy(*keys, "_no").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("searches").alias("searches"),
        F.array_distinct(F.concat(F.collect_set("place"), F.flatten(F.collect_list("places")))).alias("places"),
        F.flatten(F.collect_list("before")).alias("before"),
        F.max("is_new").alias("is_new"),
    ).drop("_no").withColumn("place", F.lit(None).cast("int"))


def search_sessions(parts: DataFrame) -> DataFrame:
    """Sessions from single searches and known sessions.

    Each day of a guest is joined by itself first. So a very busy guest is spread
    over many tasks, and the last step orders a few rows for each day.
    """
    days = _joined(parts.withColumn("_day", F.floor(F.col("first") / 86400)), ["user_id", "_day"])
    return _joined(days.drop("_day"), ["user_id"])


def _digest(rows: DataFrame) -> Column:
    """A digest of all columns. Texts come with their length, so that different rows never read the same."""
    texts = [F.concat(F.length(c), F.lit(":"), c) if t == "string" else F.col(c).cast("string") for c, t in rows.dtypes]
    return F.unhex(F.md5(F.concat_ws(",", *[F.coalesce(t, F.lit("")) for t in texts])))


def _new_rows(batch: DataFrame, sink: str, batch_id: int) -> DataFrame:
    """The rows of a batch that no earlier one had, each once, saved in ``sink/rows``."""
    spark, path = batch.sparkSession, f"{sink}/rows"
    timed = batch.where(search_time().isNotNull())
    rows = timed.select("user_id", "date_time", F.col("srch_destination_id").alias("place"), _digest(batch).alias("digest"))
    rows = rows.distinct().withColumn("month", F.substring("date_time", 1, 7))
    if path_exists(spark, path):
        # Months are few: the calendar bounds them.
        months = [r.month for r in timed.select(F.substring("date_time", 1, 7).alias("month")).distinct().collect()]
        seen = spark.read.schema(_ROWS).parquet(path).where((F.col(BATCH_COL) < batch_id) & F.col("month").isin(months))
        rows = rows.join(seen.select("digest"), "digest", "left_anti")
    write_batch(rows.select("user_id", "date_time", "place", "digest", "month"), path, batch_id, partition_by=("month",))
    return spark.read.schema(_ROWS).parquet(path).where(F.col(BATCH_COL) == batch_id)


def _single_searches(rows: DataFrame) -> DataFrame:
    """Each search as a part of a session."""
    time = _seconds("date_time")
    return rows.select(
        "user_id",
        F.col("date_time").alias("session_start"),
        F.col("date_time").alias("session_end"),
        time.alias("first"),
        time.alias("last"),
        F.lit(1).cast("bigint").alias("searches"),
        "place",
        F.lit(None).cast("array<int>").alias("places"),
        F.lit(None).cast("array<struct<session_start:string,session_end:string>>").alias("before"),
        F.lit(True).alias("is_new"),
    )


def _known_sessions(spark: SparkSession, sink: str, batch_id: int, rows: DataFrame) -> DataFrame | None:
    """Sessions of earlier batches that a new row may belong to; None if there can't be any."""
    times = rows.agg(F.min(_seconds("date_time")).alias("first"), F.max(_seconds("date_time")).alias("last")).first()
    if times["first"] is None or not path_exists(spark, f"{sink}/sessions"):
        return None
    earliest = F.date_format(F.timestamp_seconds(F.lit(times["first"] - BREAK_SECONDS - 86400)), "yyyy-MM")
    changes = spark.read.schema(_SESSIONS).parquet(f"{sink}/sessions")
    reachable = changes.where((F.col(BATCH_COL) < batch_id) & (F.col("month") >= earliest)).drop("month")
    guests = rows.select("user_id").distinct()
    known = latest_per_key(reachable.join(guests, "user_id", "left_semi"), _KEY).where(~F.col("removed"))
    known = known.withColumns({"first": _seconds("session_start"), "last": _seconds("session_end")})
    near = (F.col("last") >= times["first"] - BREAK_SECONDS) & (F.col("first") <= times["last"] + BREAK_SECONDS)
    before = F.array(F.struct("session_start", "session_end"))
    return known.where(near).drop("removed").withColumns({"place": F.lit(None).cast("int"), "before": before, "is_new": F.lit(False)})


def start_search_sessions(bookings_stream: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep the sessions in ``sink`` current; :func:`current_sessions` reads them.

    Exact repeats of a row count once. Rows count however late they arrive;
    those without a readable search time drop.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = _new_rows(batch, sink, batch_id)
        parts = _single_searches(rows)
        known = _known_sessions(batch.sparkSession, sink, batch_id, rows)
        touched = search_sessions(parts if known is None else parts.unionByName(known)).where("is_new")
        columns = ("session_start", "session_end", "searches", "places", "removed")
        now = F.struct("session_start", "session_end", "searches", "places", F.lit(False).alias("removed"))
        # A known session that isn't the start of the one it is now part of ends here.
        parted = F.filter("before", lambda s: s["session_start"] != F.col("session_start"))
        nothing = (F.lit(0).cast("bigint"), F.array().cast("array<int>"), F.lit(True))
        gone = F.transform(parted, lambda s: F.struct(*[v.alias(c) for v, c in zip((s["session_start"], s["session_end"], *nothing), columns)]))
        changes = touched.select("user_id", F.inline(F.concat(F.array(now), gone)))
        write_batch(changes.withColumn("month", F.substring("session_end", 1, 7)), f"{sink}/sessions", batch_id, partition_by=("month",))

    return bookings_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update).trigger(**trigger).start()


def current_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """(user_id, session_start, session_end, searches, destinations): the sessions as they stand."""
    if not path_exists(spark, f"{sink}/sessions"):
        return spark.createDataFrame([], "user_id long, session_start string, session_end string, searches long, destinations long")
    latest = latest_per_key(spark.read.schema(_SESSIONS).parquet(f"{sink}/sessions").drop("month"), _KEY).where(~F.col("removed"))
    return latest.select(*_KEY, "session_end", "searches", F.size("places").cast("bigint").alias("destinations"))
