"""Bookings with the temperature on arrival, while bookings and weather messages both keep arriving.

Both streams run in one query, which drops repeats within the lateness allowed
and hands each batch over with rows of both sides, which are saved in ``rows``.
Streams plan without adaptive execution and in as many partitions as their
state has, so the session that started the stream does the joins: it takes more
partitions and splits those of busy hotels. The sink holds three more tables:
``bookings`` with the cell and date of each arrival, ``weather`` with sums for
each cell and date, and ``arrivals``, a changelog with a row for each booking
whose weather is known. A new booking meets the weather so far; new weather
meets the bookings so far. Tables are partitioned by month of arrival, so that
a batch reads only the months that it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from staylens.functions.dates import search_time
from staylens.operators.bookings import repaired_bookings
from staylens.session import path_exists
from staylens.sources.messages import decode_weather_messages
from staylens.streaming.tables import BATCH_COL, batch_path, write_batch

# How late rows may arrive and still count: 60 days, and one more as the watermark itself is too late.
# A reading's day adds another one to messages about it.
SEARCH_LATENESS = "61 days"
WEATHER_LATENESS = "62 days"
_CELL = ["geohash", "date"]


def _booking_rows(bookings_stream: DataFrame) -> DataFrame:
    """Distinct bookings with a check-in, as (booking_id, hotel_id, date) with the date as text.

    Rows without a readable search time count as very old: they must come first to count at all.
    """
    timed = bookings_stream.withColumn("_event_time", F.coalesce(search_time(), F.timestamp_seconds(F.lit(0))))
    distinct = timed.withWatermark("_event_time", SEARCH_LATENESS).dropDuplicatesWithinWatermark(bookings_stream.columns)
    dated = repaired_bookings(distinct).where(F.col("check_in").isNotNull() & F.col("hotel_id").isNotNull())
    return dated.select("booking_id", "hotel_id", "check_in", F.date_format("check_in", "yyyy-MM-dd").alias("date"))


def _weather_rows(topic_stream: DataFrame) -> DataFrame:
    """Distinct weather messages, as (geohash, date, temp_c)."""
    messages = decode_weather_messages(topic_stream, keep=("value", "timestamp"))
    known = messages.where(F.col("geohash").isNotNull() & F.col("weather_date").isNotNull() & F.col("temp_c").isNotNull())
    timed = known.withColumn("_event_time", F.coalesce(F.try_to_timestamp("weather_date", F.lit("yyyy-MM-dd")), F.col("timestamp")))
    distinct = timed.withWatermark("_event_time", WEATHER_LATENESS).dropDuplicates(["value", "_event_time"])
    return distinct.select("geohash", F.col("weather_date").alias("date"), "temp_c")


def _written(table: DataFrame, path: str, batch_id: int, months: list[str]) -> DataFrame:
    """The rows of all batches up to this one for some months, with the columns of ``table``."""
    # The columns are named, as a batch without any row leaves no file to read them from.
    schema = StructType([*table.schema.fields, StructField(BATCH_COL, LongType())])
    rows = table.sparkSession.read.schema(schema).parquet(path)
    return rows.where((F.col(BATCH_COL) <= batch_id) & F.col("month").isin(months))


def start_arrival_weather(
    bookings_stream: DataFrame, weather_stream: DataFrame, registry: DataFrame, sink: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Keep the arrivals in ``sink`` current; :func:`current_arrivals` reads them.

    ``registry`` gives the cell of each hotel as it stands when a booking arrives; its session does the joins.
    """
    both = _booking_rows(bookings_stream).unionByName(_weather_rows(weather_stream), allowMissingColumns=True)
    # Hotels and weather are kept in hash tables, which spares sorting the bookings.
    cells = registry.select("hotel_id", "geohash").where(F.col("geohash").isNotNull()).hint("shuffle_hash")

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{sink}/rows", batch_id)
        rows = registry.sparkSession.read.schema(batch.schema).parquet(batch_path(f"{sink}/rows", batch_id))
        month = F.substring("date", 1, 7).alias("month")
        bookings = rows.where(F.col("check_in").isNotNull()).drop("geohash", "temp_c").join(cells, "hotel_id")
        bookings = bookings.select("booking_id", "hotel_id", "check_in", *_CELL, F.monotonically_increasing_id().alias("row"), month)
        weather = rows.where(F.col("temp_c").isNotNull()).groupBy(*_CELL, month).agg(F.sum("temp_c").alias("total"), F.count(F.lit(1)).alias("readings"))
        for table, name in ((bookings, "bookings"), (weather, "weather")):
            write_batch(table.hint("rebalance", "month"), f"{sink}/{name}", batch_id, partition_by=("month",))
        # Months are few: the calendar bounds them.
        months = [r.month for r in rows.select(month).distinct().collect()]
        booked = _written(bookings, f"{sink}/bookings", batch_id, months)
        known = _written(weather, f"{sink}/weather", batch_id, months)
        changed = known.where(F.col(BATCH_COL) == batch_id).select(*_CELL, F.lit(True).alias("changed")).distinct()
        means = known.groupBy(*_CELL).agg((F.sum("total") / F.sum("readings")).alias("temp_c")).join(changed, _CELL, "left")
        # Of earlier bookings, only those with new weather change.
        found = booked.join(means.hint("shuffle_hash"), _CELL).where((F.col(BATCH_COL) == batch_id) | F.col("changed"))
        found = found.select(F.col(BATCH_COL).alias("arrived"), "row", "booking_id", "hotel_id", "check_in", "geohash", "temp_c")
        write_batch(found, f"{sink}/arrivals", batch_id)

    return both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update).trigger(**trigger).start()


def current_arrivals(spark: SparkSession, sink: str) -> DataFrame:
    """(booking_id, hotel_id, check_in, geohash, temp_c): every booking whose weather on arrival is known."""
    if not path_exists(spark, f"{sink}/arrivals"):
        return spark.createDataFrame([], "booking_id long, hotel_id long, check_in date, geohash string, temp_c double")
    # Only the temperature of a booking changes; picking it alone needs no sorting.
    columns = ["booking_id", "hotel_id", "check_in", "geohash"]
    latest = spark.read.parquet(f"{sink}/arrivals").groupBy("arrived", "row", *columns).agg(F.max_by("temp_c", BATCH_COL).alias("temp_c"))
    return latest.select(*columns, "temp_c")
