"""Continuous forms of the jobs, on Structured Streaming.

Each ``start_*`` function takes a streaming DataFrame (from
``read_bookings_stream`` or ``read_topic_stream``), a sink folder and a
checkpoint folder, and returns the running query. Checkpoints record the
committed source offsets and operator state, so a restarted query resumes
where it stopped; sinks are written so that a replayed batch replaces its own
earlier attempt (see :mod:`staylens.streaming.tables`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from staylens.functions import stays as S
from staylens.functions.dates import year_label
from staylens.operators.bookings import repaired_bookings
from staylens.operators.gaps import IDLE_LOWER, IDLE_UPPER, exclude_invalid_hotels, find_invalid_hotels, idle_days
from staylens.operators.hotels import enrich_with_hotels, hotel_registry
from staylens.schemas import HOTEL_DETAIL_COLUMNS
from staylens.session import path_exists
from staylens.sources.messages import decode_hotel_messages, decode_weather_messages, hotels_by_id
from staylens.streaming.tables import (
    BATCH_COL,
    BUCKET_COL,
    BUCKETS,
    bucket_of,
    buckets_before,
    touched_buckets,
    write_batch,
    write_buckets,
)

# How late, in event time, a row may arrive and still count.
# A row exactly as late as the watermark is dropped, so the 60 days that count need one more.
SEARCH_LATENESS = "61 days"
# Reading dates may trail message time by 60 days; one more day covers the
# reading day itself.
WEATHER_LATENESS = "61 days"


def _start(stream: DataFrame, checkpoint: str, trigger: dict, sink: Callable | None = None, **kw) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    for k, v in kw.items():
        writer = getattr(writer, k)(v) if not isinstance(v, tuple) else getattr(writer, k)(*v)
    return writer.trigger(**trigger).start()


# --- message topics -------------------------------------------------------------


def start_hotel_topic_decode(topic_stream: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append every hotel message, decoded, to a Parquet message table.

    The file sink commits each batch through its own log, so every message
    lands exactly once across stops and restarts.
    """
    decoded = decode_hotel_messages(topic_stream, keep=("partition", "offset", "timestamp"))
    return (
        decoded.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def weather_daily_cells(topic_stream: DataFrame, lateness: str = WEATHER_LATENESS) -> DataFrame:
    """Update-mode aggregate of daily cell weather from decoded weather messages.

    Event time is the reading date (the message time when the date does not
    parse). Identical payloads count once: de-duplication keys on the payload
    and its event time, so its state is dropped once the watermark passes.
    """
    msgs = decode_weather_messages(topic_stream, keep=("value", "timestamp"))
    ev = msgs.where(F.col("geohash").isNotNull() & F.col("weather_date").isNotNull()).withColumn(
        "event_time", F.coalesce(F.try_to_timestamp("weather_date", F.lit("yyyy-MM-dd")), F.col("timestamp"))
    )
    deduped = ev.withWatermark("event_time", lateness).dropDuplicates(["value", "event_time"])
    return deduped.groupBy("geohash", "weather_date").agg(
        F.count("temp_c").alias("readings"), F.avg("temp_c").alias("temp_c"), F.avg("temp_f").alias("temp_f")
    )


def start_weather_daily_cells(topic_stream: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep daily per-cell weather current as messages arrive, late ones included."""
    agg = weather_daily_cells(topic_stream)
    return _start(agg, checkpoint, trigger, lambda df, bid: write_batch(df, sink, bid), outputMode="update")


def start_hotel_registry(topic_stream: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Upsert hotel messages into a bucketed hotel table keyed by hotel id.

    Each batch merges its latest message per id with the buckets that these
    ids are in. Merging keeps the greatest (timestamp, partition, offset), so
    re-applying messages changes nothing. ``current_buckets`` reads the table.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = hotel_registry(batch, keep_position=True).persist()
        touched = touched_buckets(fresh.select(bucket_of("hotel_id")))
        previous = buckets_before(batch.sparkSession, sink, batch_id, touched)
        both = fresh if previous is None else previous.unionByName(fresh)
        order = F.struct("updated_at", "partition", "offset")
        merged = both.groupBy("hotel_id").agg(
            F.max_by(F.struct(*HOTEL_DETAIL_COLUMNS, "updated_at", "partition", "offset"), order).alias("m")
        ).select("hotel_id", "m.*", bucket_of("hotel_id"))
        write_buckets(merged, sink, batch_id, touched)
        fresh.unpersist()

    return _start(topic_stream, checkpoint, trigger, merge)


# --- booking stream ---------------------------------------------------------------


def daily_search_counts(bookings_stream: DataFrame, lateness: str = SEARCH_LATENESS) -> DataFrame:
    """Update-mode counts of searches per hotel and search day.

    Event time is ``date_time``, read as wall-clock time in UTC so that days
    do not depend on the session time zone; rows that do not parse or lack a
    hotel drop. Exact repeated rows count once (de-duplicated within the
    watermark).
    """
    parsed = F.try_to_timestamp(F.concat(F.col("date_time"), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    ev = bookings_stream.withColumn("event_time", parsed).where(
        F.col("event_time").isNotNull() & F.col("hotel_id").isNotNull()
    )
    deduped = ev.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark()
    counts = deduped.groupBy("hotel_id", F.window("event_time", "1 day").alias("day")).agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(F.col("children") > 0).alias("children_searches")
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("day.start")) / 86400).cast("int"))
    return counts.select("hotel_id", day.alias("search_date"), "searches", "children_searches")


def start_daily_search_counts(bookings_stream: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep per-hotel daily search counts current, counting rows up to 60 days late."""
    agg = daily_search_counts(bookings_stream)
    return _start(agg, checkpoint, trigger, lambda df, bid: write_batch(df, sink, bid), outputMode="update")


def start_booking_dedup(bookings_stream: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append booking rows to ``sink``, dropping re-delivered ids.

    For each non-NULL booking id the first row in arrival order (file, then
    place within the file, whatever its format) is kept; later rows with that
    id, in this batch or any earlier one, drop. Rows with a NULL id all pass. The ids seen
    so far are the ids already in the sink, read back per batch, so a restart
    needs no other state.
    """
    ordered = bookings_stream.select(
        "*",
        F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )
    columns = [c for c in bookings_stream.columns]

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A task reads its part of a file in order, so these ids order the rows of one part.
        with_id = batch.withColumn("_row", F.monotonically_increasing_id()).where(F.col("booking_id").isNotNull())
        first = Window.partitionBy("booking_id").orderBy("_file_time", "_file", "_block", "_row")
        # Dealt out first: otherwise whole parts of files are sorted before the shuffle.
        firsts = with_id.repartition("booking_id").withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
        if path_exists(spark, sink):
            seen = spark.read.parquet(sink).where(F.col(BATCH_COL) < batch_id).select("booking_id")
            firsts = firsts.join(seen, "booking_id", "left_anti")
        out = firsts.select(*columns).unionByName(batch.where(F.col("booking_id").isNull()).select(*columns))
        write_batch(out, sink, batch_id)

    return _start(ordered, checkpoint, trigger, keep_first)


def start_invalid_hotels(
    bookings_stream: DataFrame, sink: str, checkpoint: str, trigger: dict, lower: int = IDLE_LOWER, upper: int = IDLE_UPPER
) -> StreamingQuery:
    """Keep the invalid-hotel table current as bookings arrive, in any order.

    ``sink/groups`` has the number of rows of each hotel and check-in date,
    ``sink/invalid`` the invalid hotels; both are bucketed by hotel. Each batch
    adds its rows to the groups of the buckets it touches and decides anew on
    the hotels in them. A late booking can split a gap either way.
    """
    groups_path = f"{sink.rstrip('/')}/groups"
    invalid_path = f"{sink.rstrip('/')}/invalid"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = repaired_bookings(batch).groupBy("hotel_id", "check_in").agg(F.count(F.lit(1)).alias("rows")).persist()
        touched = touched_buckets(counts.select(bucket_of("hotel_id")))
        previous = buckets_before(spark, groups_path, batch_id, touched)
        every = counts if previous is None else previous.unionByName(counts)
        groups = every.groupBy("hotel_id", "check_in").agg(F.sum("rows").alias("rows")).withColumn(BUCKET_COL, bucket_of("hotel_id"))
        write_buckets(groups, groups_path, batch_id, touched)
        counts.unpersist()
        # Re-expand each group to two rows at most: enough to keep its date and
        # whether it holds a same-day repeat (gap 0).
        rows = buckets_before(spark, groups_path, batch_id + 1, touched).select(
            "hotel_id", "check_in", F.explode(F.sequence(F.lit(1), F.least(F.col("rows"), F.lit(2)))).alias("_k")
        ).drop("_k")
        invalid = find_invalid_hotels(rows, lower, upper).withColumn(BUCKET_COL, bucket_of("hotel_id"))
        write_buckets(invalid, invalid_path, batch_id, touched)

    return _start(bookings_stream, checkpoint, trigger, update)


# What the stay report needs of a booking.
_STAY_COLUMNS = ("booking_id", "hotel_id", "check_in", "check_out", "children")


def stay_counts(bookings: DataFrame) -> DataFrame:
    """Counts of report-eligible bookings per (hotel, stay class, children flag).

    Eligible rows have a booking id, a hotel and one night or more. There are
    at most ten counts for each hotel, whatever the booking volume.
    """
    rows = repaired_bookings(bookings).where(
        F.col("booking_id").isNotNull() & F.col("hotel_id").isNotNull() & (S.nights() >= 1)
    )
    return rows.groupBy(
        "hotel_id",
        S.stay_type(S.nights()).alias("stay_type"),
        S.with_children("children").alias("with_children"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def start_stay_report(
    bookings_stream: DataFrame,
    hotel_stream: DataFrame,
    weather_stream: DataFrame,
    report: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    trigger: dict,
) -> StreamingQuery:
    """Keep the stay report current as bookings, hotel messages and weather readings arrive.

    One query reads the three streams, so that whatever arrives leads to the
    next version of ``sink/report``. Each batch adds its stay-class counts, its
    decoded messages and its readings to tables of their own; ``report`` makes
    the report from all counts, hotels and readings so far. Bookings themselves
    are never read again.
    """
    streams = {"booking": bookings_stream.select(*_STAY_COLUMNS), "message": hotel_stream, "reading": weather_stream}
    rows = None
    for name, stream in streams.items():
        side = stream.select(F.struct("*").alias(name))
        rows = side if rows is None else rows.unionByName(side, allowMissingColumns=True)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        bookings, messages, readings = (batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in streams)
        tables = []
        for name, new in (("counts", stay_counts(bookings)), ("hotels", hotels_by_id(messages)), ("readings", readings)):
            path = f"{sink.rstrip('/')}/{name}"
            write_batch(new, path, batch_id)
            tables.append(batch.sparkSession.read.parquet(path).where(F.col(BATCH_COL) <= batch_id).drop(BATCH_COL))
        batch.unpersist()
        counts, hotels, weather = tables
        counts = counts.groupBy("hotel_id", "stay_type", "with_children").agg(F.sum("rows").alias("rows"))
        write_batch(report(counts, hotels, weather), f"{sink.rstrip('/')}/report", batch_id)

    return _start(rows, checkpoint, trigger, update)


def start_booking_cleanup_incremental(
    bookings_stream: DataFrame,
    hotels_source: Callable[[SparkSession], DataFrame],
    sink: str,
    checkpoint: str,
    trigger: dict,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Keep the clean booking table current as booking files arrive.

    Every batch of repaired bookings is staged under ``sink/staged`` by hotel
    bucket. The clean rows of the buckets the batch touches are then recomputed
    from all staged rows of these buckets (gaps, invalid hotels, hotel details,
    year), in one job, and replace them in the bucketed table ``sink/clean``,
    which is partitioned by year inside each bucket. A hotel that turns invalid
    thus has its earlier rows withdrawn. ``hotels_source`` reads the hotel
    messages as they stand.
    """
    staged_path = f"{sink.rstrip('/')}/staged"
    clean_path = f"{sink.rstrip('/')}/clean"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = repaired_bookings(batch).withColumn(BUCKET_COL, bucket_of("hotel_id", buckets))
        write_batch(staged, staged_path, batch_id, partition_by=(BUCKET_COL,))
        every = spark.read.schema(StructType([*staged.schema, StructField(BATCH_COL, LongType())])).parquet(staged_path)
        touched = touched_buckets(every.where(F.col(BATCH_COL) == batch_id))
        rows = every.where((F.col(BATCH_COL) <= batch_id) & F.col(BUCKET_COL).isin(touched)).drop(BATCH_COL, BUCKET_COL)
        # Invalid hotels are left out of the details, so that their rows drop in the join with them. As the only join
        # by hotel it can split a busy one, which a second join on the same shuffle would prevent.
        valid = exclude_invalid_hotels(hotels_by_id(hotels_source(spark)), find_invalid_hotels(rows))
        clean = enrich_with_hotels(idle_days(rows), valid)
        clean = clean.withColumn("year", year_label("check_in", clean.schema["check_in"].dataType))
        write_buckets(clean.withColumn(BUCKET_COL, bucket_of("hotel_id", buckets)), clean_path, batch_id, touched, partition_by=("year",))

    return _start(bookings_stream, checkpoint, trigger, update)
