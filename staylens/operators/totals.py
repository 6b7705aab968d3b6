"""Totals of stays: by place and month, by time before check-in, and by guests who return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import stays as S
from staylens.functions.dates import search_date
from staylens.operators.trips import LONGEST_STAY

# What each level of the stay totals is split by.
LEVELS = {
    "all": (),
    "country": ("country",),
    "city": ("country", "city"),
    "month": ("month",),
    "country_month": ("country", "month"),
    "city_month": ("country", "city", "month"),
}
DAYS_AHEAD = (0, 7, 14, 30, 60, 90, 180)


def valid_stays(repaired: DataFrame) -> DataFrame:
    """Bookings of 1 to 30 nights, with their nights and the first day of their check-in month."""
    rows = repaired.withColumn("nights", S.nights()).where(F.col("nights").between(1, LONGEST_STAY))
    return rows.withColumn("month", F.trunc("check_in", "month"))


def stay_totals(repaired: DataFrame, registry: DataFrame) -> DataFrame:
    """Stays, nights and different guests by country, city and month, with all subtotals.

    ``level`` tells a total from a group whose country or city is unknown. The
    stays of a guest are added up per hotel and month first, so that neither the
    join nor the six levels repeat single bookings.
    """
    by_guest = valid_stays(repaired).groupBy("hotel_id", "month", "user_id").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("nights").alias("nights")
    )
    rows = by_guest.join(registry.select("hotel_id", "country", "city"), "hotel_id")
    columns = ("country", "city", "month")
    level = None
    for name, split in LEVELS.items():
        # Bit by bit, grouping_id tells which columns a row isn't split by.
        bits = int("".join("0" if c in split else "1" for c in columns), 2)
        found = F.col("_grouping") == bits
        level = F.when(found, name) if level is None else level.when(found, name)
    sets = [[F.col(c) for c in split] for split in LEVELS.values()]
    totals = rows.groupingSets(sets, *columns).agg(
        F.grouping_id().alias("_grouping"),
        F.sum("stays").alias("stays"),
        F.sum("nights").alias("nights"),
        F.count_distinct("user_id").alias("guests"),
    )
    return totals.select(level.alias("level"), *columns, "stays", "nights", "guests")


def booking_pace(repaired: DataFrame, registry: DataFrame, days_ahead: tuple[int, ...] = DAYS_AHEAD) -> DataFrame:
    """Per country and check-in month, how many of its stays were booked each number of days ahead."""
    lead = F.datediff("check_in", search_date())
    counts = [F.count_if(lead >= d).alias(f"ahead_{d}") for d in days_ahead]
    by_hotel = valid_stays(repaired).groupBy("hotel_id", "month").agg(F.count(F.lit(1)).alias("stays"), *counts)
    sums = [F.sum(c).alias(c) for c in ("stays", *(f"ahead_{d}" for d in days_ahead))]
    months = by_hotel.join(registry.select("hotel_id", "country"), "hotel_id").groupBy("country", "month").agg(*sums)
    paces = F.array(*[F.struct(F.lit(d).alias("days_ahead"), F.col(f"ahead_{d}").alias("booked")) for d in days_ahead])
    return months.select("country", "month", "stays", F.inline(paces)).select(
        "country", "month", "days_ahead", "booked", "stays", (F.col("booked") / F.col("stays")).alias("share")
    )


def guest_retention(repaired: DataFrame) -> DataFrame:
    """Per month of a first stay, how many of its guests stay again in each later month.

    Months in which none of them does have a row too, if anyone stays then.
    """
    visits = valid_stays(repaired).select("user_id", "month").distinct()
    first = visits.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    counts = visits.join(first, "user_id").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("guests"))
    cohorts = counts.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(F.struct("month", "guests"))).alias("seen"))
    # One row for each cohort is left, and the calendar bounds their number.
    months = F.array_distinct(F.flatten(F.collect_list(F.map_keys("seen")).over(Window.partitionBy())))
    later = cohorts.withColumn("months", months).select(
        "cohort_month", "seen", F.explode(F.filter("months", lambda m: m >= F.col("cohort_month"))).alias("month")
    )
    size, guests = F.col("seen")[F.col("cohort_month")], F.coalesce(F.try_element_at("seen", F.col("month")), F.lit(0))
    return later.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_later"),
        size.alias("cohort_size"),
        guests.alias("guests"),
        (guests / size).alias("share"),
    )
