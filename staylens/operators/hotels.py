"""Hotel operators: attaching hotel details, the registry and hotel checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import search_time
from staylens.functions.geohash import geohash
from staylens.functions.messages import is_json_object, payload_text
from staylens.schemas import HOTEL_DETAIL_COLUMNS
from staylens.sources.messages import INTEGER_ID_PATTERN, decode_hotel_messages, hotels_by_id


def enrich_with_hotels(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Inner join of bookings to hotel messages on the integer hotel id.

    ``hotels`` is :func:`hotels_by_id` output. A hotel published twice doubles
    its bookings; bookings without a matching message drop. Each task keeps its
    share of the hotels in a hash table and lets the bookings pass by, so that
    a busy hotel's bookings are never held or sorted in memory.
    """
    details = hotels.select("hotel_id", *HOTEL_DETAIL_COLUMNS).hint("shuffle_hash")
    return bookings.join(details, "hotel_id", "inner").select(*bookings.columns, *HOTEL_DETAIL_COLUMNS)


def invalid_hotel_report(invalid: DataFrame, hotels: DataFrame) -> DataFrame:
    """Flagged hotels with name, country, city and geohash from every matching message."""
    return invalid.join(hotels, "hotel_id", "inner").select(
        "hotel_id", "hotel_name", "country", "city", "geohash", "max_idle_days"
    )


def hotel_registry(topic: DataFrame, keep_position: bool = False) -> DataFrame:
    """Current hotel table: per integer hotel id, the latest message.

    Latest means greatest timestamp, then partition, then offset. ``max_by``
    runs as a partial aggregate, so repeated ids merge before the shuffle and
    re-applying messages changes nothing. ``keep_position`` keeps the message's
    partition and offset, by which tables of several runs can be merged.
    """
    position = ("partition", "offset") if keep_position else ()
    hotels = hotels_by_id(topic, keep=("timestamp", "partition", "offset"))
    order = F.struct("timestamp", "partition", "offset")
    latest = F.max_by(F.struct(*HOTEL_DETAIL_COLUMNS, F.col("timestamp").alias("updated_at"), *position), order)
    return hotels.groupBy("hotel_id").agg(latest.alias("m")).select("hotel_id", "m.*")


def hotel_history(topic: DataFrame) -> DataFrame:
    """Every version of each hotel's description and the time it was valid.

    A message starts a version if it describes the hotel otherwise than the
    one before it. Repetitions within a day are dropped first, so that a hotel
    that is published over and over is spread over one task per day; what is
    left for each hotel is one row per day and its changes.
    """
    position = ("timestamp", "partition", "offset")
    messages = hotels_by_id(topic, keep=position).withColumn("_described", F.struct(*HOTEL_DETAIL_COLUMNS))
    messages = messages.withColumn("_day", F.to_date("timestamp"))
    for keys in (("hotel_id", "_day"), ("hotel_id",)):
        in_order = Window.partitionBy(*keys).orderBy(*position)
        messages = messages.withColumn("_before", F.lag("_described").over(in_order))
        messages = messages.where(~F.col("_described").eqNullSafe(F.col("_before")))
    return messages.select(
        "hotel_id",
        F.row_number().over(in_order).alias("version"),
        *HOTEL_DETAIL_COLUMNS,
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(in_order).alias("valid_to"),
    )


def bookings_as_described(repaired: DataFrame, history: DataFrame) -> DataFrame:
    """Each booking with the version of its hotel's description that was valid when the guest searched.

    ``history`` is :func:`hotel_history` output. Searches before the first
    version, or at an unreadable time, get the first one. Versions of a hotel
    don't overlap, so a booking meets exactly one. Bookings of a hotel stay
    spread as they are if the history is small enough to be sent to them;
    otherwise a hot hotel is split by the skew-join rule.
    """
    searched = F.coalesce(search_time(), F.lit("0001-01-01").cast("timestamp"))
    versions = history.select(F.col("hotel_id").alias("_hotel"), "version", *HOTEL_DETAIL_COLUMNS, "valid_from", "valid_to")
    begun = (F.col("version") == 1) | (F.col("valid_from") <= F.col("_searched"))
    valid = begun & (F.col("valid_to").isNull() | (F.col("_searched") < F.col("valid_to")))
    found = repaired.withColumn("_searched", searched).join(versions, (F.col("hotel_id") == F.col("_hotel")) & valid)
    return found.select(*repaired.columns, "version", *HOTEL_DETAIL_COLUMNS)


def shared_hotel_names(registry: DataFrame) -> DataFrame:
    """Names held by two or more hotel ids, with the count of ids and of (country, city) pairs."""
    place = F.when(F.col("country").isNotNull() & F.col("city").isNotNull(), F.struct("country", "city"))
    return (
        registry.where(F.col("hotel_name").isNotNull())
        .groupBy("hotel_name")
        .agg(F.count_distinct("hotel_id").alias("hotels"), F.count_distinct(place).alias("cities"))
        .where(F.col("hotels") >= 2)
    )


def _decimal(c: str):
    """Text read as a decimal number (DOUBLE); NULL when it is not one."""
    t = F.col(c)
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), t.try_cast("double"))


def geohash_consistency(topic: DataFrame, precision: int = 4) -> DataFrame:
    """Compare each hotel message's stated geohash with the cell of its coordinates."""
    hotels = hotels_by_id(topic, keep=("partition", "offset"))
    computed = geohash(_decimal("latitude"), _decimal("longitude"), precision)
    out = hotels.select("partition", "offset", "hotel_id", "geohash", computed.alias("computed"))
    status = (
        F.when(F.col("computed").isNull(), "no_coordinates")
        .when(F.col("geohash").isNull(), "missing")
        .when(F.col("geohash") == F.col("computed"), "match")
        .when(F.lower("geohash") == F.lower("computed"), "case")
        .otherwise("mismatch")
    )
    return out.withColumn("status", status)


def orphan_bookings(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Booking counts per hotel id that no message describes (NULL id one group)."""
    ids = hotels.select("hotel_id").distinct()
    counted = bookings.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("bookings"))
    return counted.join(ids, counted["hotel_id"] == ids["hotel_id"], "left_anti")


def hotel_message_quarantine(topic: DataFrame) -> DataFrame:
    """Hotel messages that cannot match a booking, with the first reason that applies."""
    decoded = decode_hotel_messages(topic, keep=("partition", "offset", "timestamp", "value"))
    parsed_ok = F.coalesce(is_json_object(payload_text("value")), F.lit(False))
    reason = (
        F.when(~parsed_ok, "malformed")
        .when(F.col("hotel_id").isNull(), "no_id")
        .when(~F.col("hotel_id").rlike(INTEGER_ID_PATTERN), "bad_id")
    )
    return decoded.select(
        "partition",
        "offset",
        "timestamp",
        reason.alias("reason"),
        F.col("value").cast("string").alias("payload"),
    ).where(F.col("reason").isNotNull())
