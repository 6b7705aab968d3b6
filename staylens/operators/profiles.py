"""Booking profiles: repeated ids and nightly occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import stays as S


def duplicate_ids(bookings: DataFrame) -> DataFrame:
    """Non-NULL booking ids on two or more rows, their copy count and whether all copies are equal.

    Repeated ids are found first with a hash aggregate of ids alone; only
    their rows are then compared. Copies are equal exactly when the smallest
    and largest whole row, as structs, are equal (NULL fields compare equal).
    Both steps are partial aggregates, so no group is ever collected.
    """
    with_id = bookings.where(F.col("booking_id").isNotNull())
    repeated = (
        with_id.groupBy("booking_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )
    rows = with_id.join(repeated.select("booking_id"), "booking_id", "left_semi")
    row = F.struct(*[F.col(c) for c in bookings.columns])
    compared = rows.groupBy("booking_id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return repeated.join(compared, "booking_id", "inner").select(
        "booking_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def night_occupancy(repaired: DataFrame) -> DataFrame:
    """Occupied nights and guests per (hotel_id, night_date).

    A stay only adds its guests on check-in and takes them away on check-out.
    Running totals over a hotel's dates then give every night in between, so
    stays are never expanded into nights; a hotel has one row per calendar
    date at most.
    """
    guests = (F.coalesce(F.col("srch_adults_cnt"), F.lit(0)) + F.coalesce(F.col("children"), F.lit(0))).cast("long")
    one = F.lit(1).cast("long")
    comes = F.struct(F.col("check_in").alias("date"), one.alias("nights"), guests.alias("guests"))
    goes = F.struct(F.col("check_out").alias("date"), (-one).alias("nights"), (-guests).alias("guests"))
    stays = repaired.where(F.col("hotel_id").isNotNull() & (S.nights() >= 1))
    changes = stays.select("hotel_id", F.inline(F.array(comes, goes))).groupBy("hotel_id", "date")
    in_order = Window.partitionBy("hotel_id").orderBy("date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = changes.agg(F.sum("nights").alias("nights"), F.sum("guests").alias("guests")).select(
        "hotel_id",
        "date",
        F.lead("date").over(in_order).alias("next"),
        F.sum("nights").over(so_far).alias("nights"),
        F.sum("guests").over(so_far).alias("guests"),
    )
    nights = F.explode(F.sequence("date", F.date_sub("next", 1), F.expr("INTERVAL 1 DAY"))).alias("night_date")
    return spans.where(F.col("nights") > 0).select("hotel_id", nights, "nights", "guests")
