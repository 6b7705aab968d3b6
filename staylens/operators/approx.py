"""Estimates built on Spark's mergeable sketches.

``hll_sketch_agg`` (HyperLogLog, sparse for small groups) and ``percentile_approx``
(Greenwald-Khanna summaries) run as partial aggregates: each task keeps a
small sketch per group and only sketches are shuffled, so a group holding a
third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a full sketch's size; 14 gives a relative standard error below 1%.
DISTINCT_LOG_SIZE = 14
# Accuracy of quantile summaries: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10000
# Heavy hitters: a hotel must appear above this share of all nights.
TOP_SHARE = 0.005
# And a cut between ``TOP_SHARE`` and the share below which none may appear.
TOP_CUT = 0.0045


def distinct_guests_by_hotel(bookings: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Per hotel: booking rows and an estimate of distinct users."""
    return (
        bookings.where(F.col("hotel_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("hotel_id")
        .agg(F.count(F.lit(1)).alias("bookings"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)).alias("guests"))
    )


def nights_quantiles_by_city(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (country, city): rows with one night or more, and the median and 90th percentile of nights."""
    q = F.percentile_approx("nights", [0.5, 0.9], accuracy)
    return (
        rows.where(F.col("nights") >= 1)
        .groupBy("country", "city")
        .agg(F.count(F.lit(1)).alias("bookings"), q.alias("_q"))
        .select(
            "country",
            "city",
            "bookings",
            F.col("_q")[0].cast("int").alias("median_nights"),
            F.col("_q")[1].cast("int").alias("p90_nights"),
        )
    )


def cell_temperature_quantiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per cell: readings and the 10th, 50th and 90th percentile of temperatures."""
    q = F.percentile_approx("temp_c", [0.1, 0.5, 0.9], accuracy)
    return (
        readings.where(F.col("geohash").isNotNull() & F.col("temp_c").isNotNull())
        .groupBy("geohash")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "geohash",
            "readings",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def top_hotels_by_nights(repaired: DataFrame, cut: float = TOP_CUT) -> DataFrame:
    """Hotels whose booked nights exceed ``cut`` of all nights, with their night totals.

    Totals per hotel are a partial aggregate (one row per hotel per task),
    and the grand total is a scalar subquery evaluated once.
    """
    n = F.datediff("check_out", "check_in")
    per_hotel = (
        repaired.where(F.col("hotel_id").isNotNull() & (n >= 1))
        .groupBy("hotel_id")
        .agg(F.sum(n).cast("long").alias("nights"))
    )
    total = per_hotel.select(F.sum("nights")).scalar()
    return per_hotel.where(F.col("nights") > total * F.lit(cut))
