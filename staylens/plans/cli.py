"""Command-line runner: ``python -m staylens JOB [options]``.

Jobs
----
``booking_cleanup``
    Reads bookings and the hotel topic, writes the clean bookings as Parquet
    partitioned by year to ``--output``, and the invalid-hotel report and the
    counts by hotel name and city as CSV next to it.
``stay_statistics``
    Reads bookings, the hotel topic and weather files and writes the stay
    report as headerless CSV to ``--output`` (``--match stay_dates`` takes each
    booking's temperature from the nights it stayed).
``booking_cleanup_incremental`` / ``invalid_hotels_stream`` / ``booking_dedup_stream``
    Run the continuous forms over a folder of arriving booking files, with
    ``--checkpoint``; ``--once`` processes what is there and stops.
``stay_statistics_incremental``
    Keeps the stay report current in the same way; hotel messages and weather
    files are read as they stand whenever bookings arrive.

Hotel messages come from Kafka (``--kafka-servers`` and ``--hotel-topic``) or
from a Parquet dump of the topic (``--hotel-dump``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from staylens.schemas import RAW_BOOKING_SCHEMA
from staylens.session import build_session
from staylens.sources.messages import hotels_by_id
from staylens.sources.readers import (
    read_bookings,
    read_bookings_stream,
    read_topic,
    read_topic_stream,
    read_weather,
    read_weather_stream,
)
from staylens.sources.sinks import write_report_csv

BATCH_JOBS = ("booking_cleanup", "stay_statistics")
STREAM_JOBS = ("booking_cleanup_incremental", "invalid_hotels_stream", "booking_dedup_stream", "stay_statistics_incremental")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="staylens", description="Hotel-stay analytics jobs on Spark.")
    p.add_argument("job", choices=BATCH_JOBS + STREAM_JOBS)
    p.add_argument("--bookings", required=True, help="booking files (a folder for streaming jobs)")
    p.add_argument("--bookings-format", default="parquet", choices=("parquet", "avro"))
    p.add_argument("--hotel-dump", help="Parquet dump of the hotel topic")
    p.add_argument("--kafka-servers", help="Kafka bootstrap servers")
    p.add_argument("--hotel-topic", default="hotels")
    p.add_argument("--weather", help="weather reading files (stay reports)")
    p.add_argument("--match", default="cell", choices=("cell", "stay_dates"))
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", help="checkpoint folder (streaming jobs)")
    p.add_argument("--once", action="store_true", help="streaming jobs: process what is there, then stop")
    return p


def _hotel_topic(spark: SparkSession, args, read=read_topic):
    if args.kafka_servers:
        return read(spark, topic=args.hotel_topic, bootstrap_servers=args.kafka_servers)
    return read(spark, dump_path=args.hotel_dump)


def run(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or build_session(f"staylens-{args.job}")
    if args.job == "booking_cleanup":
        from staylens.plans.cleanup import run_booking_cleanup

        bookings = read_bookings(spark, args.bookings, args.bookings_format, RAW_BOOKING_SCHEMA)
        out = run_booking_cleanup(spark, bookings, hotels_by_id(_hotel_topic(spark, args)), args.output)
        for name, report in (("invalid_hotels", out.invalid_report), ("by_hotel", out.by_hotel), ("by_city", out.by_city)):
            write_report_csv(report, f"{args.output.rstrip('/')}_reports/{name}")
    elif args.job == "stay_statistics":
        from staylens.plans.stays import run_stay_statistics

        bookings = read_bookings(spark, args.bookings, args.bookings_format)
        run_stay_statistics(
            spark, bookings, hotels_by_id(_hotel_topic(spark, args)), read_weather(spark, args.weather), args.output,
            args.match,
        )
    else:
        from staylens.streaming import jobs

        stream = read_bookings_stream(spark, args.bookings, args.bookings_format)
        trigger = {"availableNow": True} if args.once else {"processingTime": "1 minute"}
        if args.job == "booking_cleanup_incremental":
            q = jobs.start_booking_cleanup_incremental(
                stream, lambda s: _hotel_topic(s, args), args.output, args.checkpoint, trigger
            )
        elif args.job == "stay_statistics_incremental":
            from staylens.plans.stays import report_from_counts

            q = jobs.start_stay_report(
                stream, _hotel_topic(spark, args, read_topic_stream), read_weather_stream(spark, args.weather), report_from_counts,
                args.output, args.checkpoint, trigger,
            )
        elif args.job == "invalid_hotels_stream":
            q = jobs.start_invalid_hotels(stream, args.output, args.checkpoint, trigger)
        else:
            q = jobs.start_booking_dedup(stream, args.output, args.checkpoint, trigger)
        q.awaitTermination()
