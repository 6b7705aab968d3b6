"""Trips: a guest's stays that overlap or follow each other directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import stays as S
from staylens.session import saved_table

# Longer stays count as erroneous dates.
LONGEST_STAY = 30


def guest_trips(repaired: DataFrame) -> DataFrame:
    """Per guest and trip: its dates, stays, hotels and nights booked more than once.

    Two stays belong together when they share a night or one begins on the
    day the other ends, directly or through others. Whether a stay begins a
    trip depends only on its guest's check-in dates and the latest check-out
    for each, so rows are first reduced to those; the calendar bounds what one
    task orders for a guest, however many bookings the guest has.
    """
    stays = saved_table(
        repaired.where(S.nights().between(1, LONGEST_STAY))
        .groupBy("user_id", "check_in", "check_out", "hotel_id")
        .agg(F.count(F.lit(1)).alias("rows")),
        "guest-stays",
    )
    by_date = Window.partitionBy("user_id").orderBy("check_in")
    earlier = F.max("until").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(earlier.isNull() | (F.col("check_in") > earlier), F.col("check_in"))
    starts = (
        stays.groupBy("user_id", "check_in").agg(F.max("check_out").alias("until"))
        .withColumn("begins", begins)
        .select("user_id", "check_in", F.max("begins").over(by_date).alias("trip_start"))
    )
    placed = stays.join(starts, ["user_id", "check_in"], "inner")
    trip = ["user_id", "trip_start"]
    trips = (
        placed.groupBy(*trip, "hotel_id").agg(F.max("check_out").alias("trip_end"), F.sum("rows").alias("stays"))
        .groupBy(*trip)
        .agg(F.max("trip_end").alias("trip_end"), F.sum("stays").alias("stays"), F.count("hotel_id").alias("hotels"))
    )
    nights = F.explode(F.sequence("check_in", F.date_sub("check_out", 1), F.expr("INTERVAL 1 DAY")))
    double = (
        placed.select(*trip, "rows", nights.alias("night"))
        .groupBy(*trip, "night").agg(F.sum("rows").alias("booked")).where(F.col("booked") >= 2)
        .groupBy(*trip).agg(F.count(F.lit(1)).alias("double_nights"))
    )
    return trips.join(double, trip, "left").select(
        *trip, "trip_end", "stays", "hotels", F.coalesce("double_nights", F.lit(0)).alias("double_nights")
    )
