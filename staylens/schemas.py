"""Input schemas and the column names used throughout the library.

Raw names are renamed once, at the source: a booking's ``id`` becomes
``booking_id`` so that dropping a hotel's ``Id`` can never touch it, and every
later step uses one spelling.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Stored booking export columns, in file order.
RAW_BOOKING_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("date_time", StringType()),
        StructField("site_name", IntegerType()),
        StructField("posa_continent", IntegerType()),
        StructField("user_location_country", IntegerType()),
        StructField("user_location_region", IntegerType()),
        StructField("user_location_city", IntegerType()),
        StructField("orig_destination_distance", DoubleType()),
        StructField("user_id", LongType()),
        StructField("is_mobile", IntegerType()),
        StructField("is_package", IntegerType()),
        StructField("channel", IntegerType()),
        StructField("srch_ci", StringType()),
        StructField("srch_co", StringType()),
        StructField("srch_adults_cnt", IntegerType()),
        StructField("srch_children_cnt", IntegerType()),
        StructField("srch_rm_cnt", IntegerType()),
        StructField("srch_destination_id", IntegerType()),
        StructField("srch_destination_type_id", IntegerType()),
        StructField("hotel_id", LongType()),
    ]
)

# Booking renames applied at read time; other columns keep their names.
BOOKING_RENAMES = {
    "id": "booking_id",
    "srch_ci": "check_in",
    "srch_co": "check_out",
    "srch_children_cnt": "children",
}

# Columns of a message-log record, as a log reader returns them.
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Hotel message members and the names they get, in payload order.
HOTEL_FIELDS = {
    "Id": "hotel_id",
    "Name": "hotel_name",
    "Country": "country",
    "City": "city",
    "Address": "address",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Geohash": "geohash",
}

# Hotel columns attached to bookings (everything but the id).
HOTEL_DETAIL_COLUMNS = [c for c in HOTEL_FIELDS.values() if c != "hotel_id"]

# Weather message members: text members and numeric members, with their names.
WEATHER_TEXT_FIELDS = {"geohash": "geohash", "wthr_date": "weather_date", "year": "year", "month": "month", "day": "day"}
WEATHER_NUMBER_FIELDS = {"lng": "lng", "lat": "lat", "avg_tmpr_f": "temp_f", "avg_tmpr_c": "temp_c"}
WEATHER_MESSAGE_COLUMNS = ["geohash", "lng", "lat", "temp_f", "temp_c", "weather_date", "year", "month", "day"]

# Stored weather reading columns and their types.
RAW_WEATHER_SCHEMA = StructType(
    [
        StructField("lng", DoubleType()),
        StructField("lat", DoubleType()),
        StructField("avg_tmpr_f", DoubleType()),
        StructField("avg_tmpr_c", DoubleType()),
        StructField("wthr_date", StringType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField("day", StringType()),
    ]
)
WEATHER_RENAMES = {"avg_tmpr_f": "temp_f", "avg_tmpr_c": "temp_c", "wthr_date": "weather_date"}
