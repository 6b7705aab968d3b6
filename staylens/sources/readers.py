"""Readers for the three raw inputs: booking files, message logs and weather files.

Every reader returns a lazy DataFrame with the library's column names, so
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.geohash import geohash
from staylens.schemas import (
    BOOKING_RENAMES,
    RAW_BOOKING_SCHEMA,
    RAW_WEATHER_SCHEMA,
    TOPIC_SCHEMA,
    WEATHER_RENAMES,
)

# Data source class of Spark's Avro reader. The short name ``avro`` is only
# registered when the module is on the classpath as a package; the class name
# always resolves when the jar is present.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables (``name.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def rename_bookings(df: DataFrame) -> DataFrame:
    """Apply the booking renames; columns without a rename keep their names and places."""
    return df.withColumnsRenamed({k: v for k, v in BOOKING_RENAMES.items() if k in df.columns})


def read_bookings(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read booking files by the schema they carry and rename the key columns.

    ``fmt`` is ``parquet`` or ``avro`` (row-oriented export files; their
    embedded writer schema is used). Pass ``schema`` to read with a fixed one.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "avro":
        df = reader.format(AVRO_FORMAT).load(path)
    else:
        df = reader.format(fmt).load(path)
    return rename_bookings(df)


def read_topic(
    spark: SparkSession,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    dump_path: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read a message topic once as a bounded table, earliest to latest offset.

    With ``bootstrap_servers`` the Kafka source reads every partition from its
    earliest to its latest offset. With ``dump_path`` a Parquet dump of the
    topic (the log reader's seven columns) is read instead.
    """
    if bootstrap_servers:
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
        )
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if dump_path is None:
        raise ValueError("give bootstrap_servers and topic, or dump_path")
    df = spark.read.parquet(dump_path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields])


def read_topic_stream(
    spark: SparkSession,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    dump_path: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Streaming form of :func:`read_topic`; a dump folder is read as a file stream."""
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if dump_path is None:
        raise ValueError("give bootstrap_servers and topic, or dump_path")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(dump_path)


def read_bookings_stream(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Booking files as a stream of arriving files, with the fixed export schema."""
    reader = spark.readStream.schema(RAW_BOOKING_SCHEMA)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.format(AVRO_FORMAT if fmt == "avro" else fmt).load(path)
    return rename_bookings(df)


def read_weather(spark: SparkSession, path: str, precision: int = 4) -> DataFrame:
    """Read weather reading files, merging file schemas by column name, and add the geohash.

    A column that some files lack reads NULL there; one that no file has is
    added as NULL of its usual type.
    """
    raw = spark.read.option("mergeSchema", "true").parquet(path)
    present = set(raw.columns)
    cols = []
    for f in RAW_WEATHER_SCHEMA.fields:
        c = F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)
        cols.append(c.alias(WEATHER_RENAMES.get(f.name, f.name)))
    df = raw.select(cols)
    return df.withColumn("geohash", geohash("lat", "lng", precision))


def read_weather_stream(spark: SparkSession, path: str, precision: int = 4) -> DataFrame:
    """Weather reading files as a stream of arriving files, with the columns of :func:`read_weather`."""
    raw = spark.readStream.schema(RAW_WEATHER_SCHEMA).parquet(path)
    return raw.withColumnsRenamed(WEATHER_RENAMES).withColumn("geohash", geohash("lat", "lng", precision))
