"""Loading the raw inputs from a folder of Parquet tables.

A table folder holds ``bookings.parquet`` (the booking export),
``hotel_topic.parquet`` and ``weather_topic.parquet`` (dumps of the two
message topics) and ``weather_readings.parquet`` (the weather files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.messages import hotels_by_id
from staylens.sources.readers import read_bookings, read_topic, read_weather, table_path


def bookings(spark: SparkSession, folder: str) -> DataFrame:
    return read_bookings(spark, table_path(folder, "bookings"))


def hotel_topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, dump_path=table_path(folder, "hotel_topic"))


def weather_topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, dump_path=table_path(folder, "weather_topic"))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_weather(spark, table_path(folder, "weather_readings"))


def hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded hotel messages with integer ids."""
    return hotels_by_id(hotel_topic(spark, folder))
