"""Named streaming queries over a folder of input tables.

Each function streams a table of the folder through its continuous job with
an available-now trigger (every row present is processed, then the query
stops), using a sink and checkpoint under the shared checkpoint folder, and
returns the sink's final state. Running the same job again on new files
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.hotels import hotel_registry
from staylens.plans import stays, tables as T
from staylens.session import shared_folder
from staylens.sources.readers import read_bookings_stream, read_topic_stream, read_weather_stream, table_path
from staylens.streaming import arrivals, jobs, sessions
from staylens.streaming.tables import BATCH_COL, current_buckets, latest_per_key, latest_version, run_to_end

AVAILABLE_NOW = {"availableNow": True}


def _bookings(spark: SparkSession, folder: str) -> DataFrame:
    return read_bookings_stream(spark, table_path(folder, "bookings") + "*")


def _topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_topic_stream(spark, dump_path=table_path(folder, name) + "*")


def _run(spark: SparkSession, name: str, start, stream: DataFrame, *args, stateful: bool = False) -> str:
    """Run a job to the end on a new checkpoint and return its sink folder.

    The new checkpoint of a ``stateful`` job fixes the number of state
    partitions from ``spark.sql.shuffle.partitions``; it is set to the cluster's
    default parallelism while the query starts, then restored. Other jobs keep
    the session's number, so that their partitions don't grow with the tables.
    """
    base = shared_folder(spark, name)
    if not stateful:
        run_to_end(start(stream, *args, f"{base}/out", f"{base}/checkpoint", AVAILABLE_NOW))
        return f"{base}/out"
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(spark.sparkContext.defaultParallelism, 1)))
    try:
        query = start(stream, *args, f"{base}/out", f"{base}/checkpoint", AVAILABLE_NOW)
    finally:
        spark.conf.set(key, before)
    run_to_end(query)
    return f"{base}/out"


def hotel_topic_stream_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every hotel message decoded into the message table, once."""
    out = _run(spark, "hotel-messages", jobs.start_hotel_topic_decode, _topic(spark, folder, "hotel_topic"))
    return spark.read.parquet(out)


def weather_topic_daily_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-cell weather means maintained from the weather topic."""
    out = _run(spark, "weather-cells", jobs.start_weather_daily_cells, _topic(spark, folder, "weather_topic"), stateful=True)
    return latest_per_key(spark.read.parquet(out), ["geohash", "weather_date"])


def hotel_registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current hotel table upserted from the hotel topic."""
    out = _run(spark, "hotel-registry", jobs.start_hotel_registry, _topic(spark, folder, "hotel_topic"))
    return current_buckets(spark, out).drop("partition", "offset")


def daily_search_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per hotel and search day from the booking stream."""
    out = _run(spark, "search-counts", jobs.start_daily_search_counts, _bookings(spark, folder), stateful=True)
    return latest_per_key(spark.read.parquet(out), ["hotel_id", "search_date"])


def booking_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The booking stream with re-delivered ids dropped."""
    out = _run(spark, "booking-dedup", jobs.start_booking_dedup, _bookings(spark, folder))
    return spark.read.parquet(out).drop(BATCH_COL)


def invalid_hotels_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The invalid-hotel table kept current from the booking stream."""
    out = _run(spark, "invalid-hotels", jobs.start_invalid_hotels, _bookings(spark, folder))
    return current_buckets(spark, f"{out}/invalid")


def booking_cleanup_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The clean booking table kept current from the booking stream."""
    out = _run(
        spark, "clean-incremental", jobs.start_booking_cleanup_incremental, _bookings(spark, folder),
        lambda s: T.hotel_topic(s, folder),
    )
    return current_buckets(spark, f"{out}/clean")


def stay_statistics_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The stay report kept current from the booking, hotel and weather streams."""
    readings = read_weather_stream(spark, table_path(folder, "weather_readings") + "*")
    hotels = _topic(spark, folder, "hotel_topic")
    out = _run(spark, "stay-report", jobs.start_stay_report, _bookings(spark, folder), hotels, readings, stays.report_from_counts)
    return latest_version(spark, f"{out}/report")


def guest_search_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each guest's searches grouped into sessions from the booking stream."""
    out = _run(spark, "search-sessions", sessions.start_search_sessions, _bookings(spark, folder))
    return sessions.current_sessions(spark, out)


def arrival_weather_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each booking with the temperature on arrival, from the booking and weather streams."""
    registry = hotel_registry(T.hotel_topic(spark, folder))
    out = _run(spark, "arrival-weather", arrivals.start_arrival_weather, _bookings(spark, folder), _topic(spark, folder, "weather_topic"), registry, stateful=True)
    return arrivals.current_arrivals(spark, out)
