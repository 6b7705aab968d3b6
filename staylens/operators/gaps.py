"""Check-in gaps per hotel and the hotels they flag as invalid.

A hotel's bookings are ordered by check-in (NULL first), then booking id
(NULL first). The gap of a row is the days since the previous row's check-in.

One hotel may hold a large share of all bookings, so nothing here sorts a
whole hotel in one task. Within a hotel, only the first row of each check-in
date has a gap to another date; every later row of the same date has gap 0.
So the work splits in two:

* per (hotel, check-in date) groups, built with a partial aggregate, know the
  hotel's previous distinct check-in date. A hotel has at most one group per
  calendar day, so this window is small whatever the hotel's size;
* rows are shuffled by (hotel, check-in date) and numbered within that group.

Invalid hotels need only the groups: their gaps are the distances between
consecutive dates, plus 0 wherever a date holds two or more rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Gap band of a suspicious hotel: strictly above the lower and strictly below
# the upper bound, i.e. 3 to 29 days.
IDLE_LOWER = 2
IDLE_UPPER = 30

# Explicit group keys, so NULL hotel ids and NULL dates form groups of their own
# and the join and the window share one hash partitioning.
_KEYS = ["_hotel_key", "_hotel_null", "_ci_key", "_ci_null"]
# Over how many keys the undated rows of a hotel are spread.
UNDATED_KEYS = 1 << 20


def _with_group_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_hotel_key": F.coalesce(F.col("hotel_id"), F.lit(0).cast("long")),
            "_hotel_null": F.col("hotel_id").isNull(),
            "_ci_key": F.coalesce(F.col("check_in"), F.lit("1970-01-01").cast("date")),
            "_ci_null": F.col("check_in").isNull(),
        }
    )


def check_in_groups(repaired: DataFrame) -> DataFrame:
    """One row per (hotel, check-in date): row count and the hotel's previous distinct date.

    ``prev_date`` is NULL for the NULL-date group and for a hotel's first date.
    """
    keyed = _with_group_keys(repaired.select("hotel_id", "check_in"))
    groups = keyed.groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
    ).withColumns(
        {"hotel_id": F.when(~F.col("_hotel_null"), F.col("_hotel_key")), "check_in": F.when(~F.col("_ci_null"), F.col("_ci_key"))}
    )
    by_hotel = Window.partitionBy("_hotel_key", "_hotel_null").orderBy(F.col("check_in").asc_nulls_first())
    return groups.withColumn("prev_date", F.lag("check_in").over(by_hotel))


def idle_days(repaired: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Add ``prev_check_in`` and ``idle_days`` to every booking row.

    Rows keep their columns and multiplicity. Repeated rows are adjacent and
    the later one gets 0. ``groups`` may pass in :func:`check_in_groups` of
    the same rows, so a plan that also needs them computes them once.
    """
    cols = repaired.columns
    groups = groups if groups is not None else check_in_groups(repaired)
    # Rows without a check-in have no gap. They get keys that match no group, so that no task holds all of a hotel's.
    keys = [*_KEYS, "_spread"]
    dated = groups.where(~F.col("_ci_null")).select(*_KEYS, F.lit(-1).cast("long").alias("_spread"), "prev_date")
    spread = F.when(F.col("check_in").isNull(), F.pmod(F.xxhash64(*cols), F.lit(UNDATED_KEYS))).otherwise(F.lit(-1))
    keyed = _with_group_keys(repaired).withColumn("_spread", spread.cast("long")).join(dated, keys, "left")
    tie_break = [F.col(c).asc_nulls_first() for c in cols if c not in ("booking_id", "hotel_id", "check_in")]
    in_group = Window.partitionBy(*keys).orderBy(F.col("booking_id").asc_nulls_first(), *tie_break)
    first = F.row_number().over(in_group) == 1
    prev = F.when(first, F.col("prev_date")).otherwise(F.col("check_in"))
    out = keyed.withColumn("prev_check_in", prev)
    return out.select(*cols, "prev_check_in", F.datediff("check_in", "prev_check_in").alias("idle_days"))


def filter_idle_band(with_gaps: DataFrame, lower: int = IDLE_LOWER, upper: int = IDLE_UPPER) -> DataFrame:
    """Rows whose ``idle_days`` lies strictly between ``lower`` and ``upper``; NULL drops."""
    return with_gaps.where((F.col("idle_days") > lower) & (F.col("idle_days") < upper))


def group_gaps(groups: DataFrame) -> DataFrame:
    """Every distinct gap a hotel has, from its check-in groups.

    A group's first row has the gap to the previous date; a group of two or
    more rows also holds gap 0.
    """
    to_prev = groups.select("_hotel_key", "_hotel_null", "hotel_id", F.datediff("check_in", "prev_date").alias("gap"))
    same_day = groups.where(F.col("check_in").isNotNull() & (F.col("rows") > 1)).select(
        "_hotel_key", "_hotel_null", "hotel_id", F.lit(0).alias("gap")
    )
    return to_prev.where(F.col("gap").isNotNull()).unionByName(same_day)


def find_invalid_hotels(
    repaired: DataFrame, lower: int = IDLE_LOWER, upper: int = IDLE_UPPER, groups: DataFrame | None = None
) -> DataFrame:
    """Hotels with at least one gap strictly inside the band, and their largest such gap.

    Works on the check-in groups only; the booking rows are read once and
    reduced by a partial aggregate before any shuffle. NULL hotel ids form one
    group of their own.
    """
    gaps = group_gaps(groups if groups is not None else check_in_groups(repaired))
    band = gaps.where((F.col("gap") > lower) & (F.col("gap") < upper))
    return band.groupBy("_hotel_key", "_hotel_null").agg(
        F.first("hotel_id").alias("hotel_id"), F.max("gap").alias("max_idle_days")
    ).select("hotel_id", "max_idle_days")


def exclude_invalid_hotels(rows: DataFrame, invalid: DataFrame) -> DataFrame:
    """Drop every row of a flagged hotel; rows with a NULL hotel id always stay."""
    flagged = invalid.select("hotel_id").where(F.col("hotel_id").isNotNull())
    return rows.join(flagged, rows["hotel_id"] == flagged["hotel_id"], "left_anti")


def hotel_gap_profile(repaired: DataFrame, lower: int = IDLE_LOWER, upper: int = IDLE_UPPER) -> DataFrame:
    """Per hotel: rows, dated rows, gaps, gaps in the band, largest gap and the invalid flag.

    Counted from the check-in groups: a dated group of n rows holds n - 1
    zero gaps plus, when the hotel has an earlier date, one gap to it.
    """
    groups = check_in_groups(repaired.where(F.col("hotel_id").isNotNull()))
    dated = F.col("check_in").isNotNull()
    gap = F.datediff("check_in", "prev_date")
    zeros = F.when(dated, F.col("rows") - 1).otherwise(F.lit(0))
    has_gap = gap.isNotNull()
    zero_in_band = lower < 0 < upper

    def in_band(c):
        return (c > lower) & (c < upper)

    band = F.when(has_gap & in_band(gap), 1).otherwise(0) + (zeros if zero_in_band else F.lit(0))
    largest = F.greatest(gap, F.when(zeros > 0, F.lit(0)))
    return (
        groups.groupBy("hotel_id")
        .agg(
            F.sum("rows").alias("bookings"),
            F.sum(F.when(dated, F.col("rows")).otherwise(0)).cast("long").alias("dated"),
            F.sum(zeros + F.when(has_gap, 1).otherwise(0)).cast("long").alias("gaps"),
            F.sum(band).cast("long").alias("band_gaps"),
            F.max(largest).alias("max_gap"),
        )
        .withColumn("invalid", F.col("band_gaps") > 0)
    )
