"""The booking cleanup job.

Bookings get repaired dates and check-in gaps; every booking of a hotel with a
suspicious gap is removed; the rest get hotel details and a year label and
are written as Parquet partitioned by year. The job also reports the flagged
hotels and counts clean bookings per hotel name and per city.

Plan notes
----------
* Gaps are computed per (hotel, check-in date) group (see
  :mod:`staylens.operators.gaps`), so the busiest hotel is spread over one
  task per date instead of one task.
* Invalid hotels come from the date groups alone: a partial aggregate of two
  columns, far smaller than the bookings.
* The counts are aggregated per hotel id before the hotel details are joined,
  so they never need the row-level gap window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import year_label
from staylens.functions.stays import nights, stay_type
from staylens.operators.bookings import repaired_bookings
from staylens.operators.gaps import (
    IDLE_LOWER,
    IDLE_UPPER,
    check_in_groups,
    exclude_invalid_hotels,
    find_invalid_hotels,
    idle_days,
)
from staylens.operators.hotels import enrich_with_hotels, invalid_hotel_report
from staylens.session import checkpoint_dir
from staylens.sources.sinks import read_by_year, write_by_year


def clean_bookings(
    bookings: DataFrame,
    hotels: DataFrame,
    lower: int = IDLE_LOWER,
    upper: int = IDLE_UPPER,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Clean bookings: repaired dates and gaps, invalid hotels removed, hotel details and year added.

    ``bookings`` carries the library's column names (see ``read_bookings``);
    ``hotels`` is decoded hotel messages with integer ids (``hotels_by_id``).
    ``groups`` may pass in already materialised ``check_in_groups`` of the
    repaired bookings.
    """
    repaired = repaired_bookings(bookings)
    groups = groups if groups is not None else check_in_groups(repaired)
    invalid = find_invalid_hotels(repaired, lower, upper, groups=groups)
    kept = exclude_invalid_hotels(idle_days(repaired, groups=groups), invalid)
    enriched = enrich_with_hotels(kept, hotels)
    return enriched.withColumn("year", year_label("check_in", enriched.schema["check_in"].dataType))


def _clean_counts_by_hotel(bookings: DataFrame, lower: int, upper: int, extra: dict | None = None) -> DataFrame:
    """Clean booking rows per hotel id before hotel details are attached.

    ``extra`` maps further group-key names to expressions over the repaired rows.
    """
    repaired = repaired_bookings(bookings)
    invalid = find_invalid_hotels(repaired, lower, upper)
    keys = [F.col("hotel_id")] + [c.alias(n) for n, c in (extra or {}).items()]
    counted = repaired.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return exclude_invalid_hotels(counted, invalid)


def clean_counts_by(bookings: DataFrame, hotels: DataFrame, key: str, lower: int = IDLE_LOWER, upper: int = IDLE_UPPER) -> DataFrame:
    """Clean booking rows per hotel detail ``key`` (such as hotel_name or city).

    Equal to counting the clean table by ``key``: each booking row counts once
    per matching hotel message.
    """
    per_hotel = _clean_counts_by_hotel(bookings, lower, upper)
    joined = per_hotel.join(hotels.select("hotel_id", key), "hotel_id", "inner")
    return joined.groupBy(key).agg(F.sum("rows").cast("long").alias("count"))


def clean_counts_by_year(bookings: DataFrame, hotels: DataFrame, lower: int = IDLE_LOWER, upper: int = IDLE_UPPER) -> DataFrame:
    """Clean booking rows per year label."""
    year = year_label(F.col("check_in"), repaired_bookings(bookings).schema["check_in"].dataType)
    per_hotel = _clean_counts_by_hotel(bookings, lower, upper, {"year": year})
    joined = per_hotel.join(hotels.select("hotel_id"), "hotel_id", "inner")
    return joined.groupBy("year").agg(F.sum("rows").cast("long").alias("count"))


def clean_stay_types(bookings: DataFrame, hotels: DataFrame, lower: int = IDLE_LOWER, upper: int = IDLE_UPPER) -> DataFrame:
    """Clean booking rows per hotel message and stay class: (country, city, stay_type, rows)."""
    per_hotel = _clean_counts_by_hotel(bookings, lower, upper, {"stay_type": stay_type(nights())})
    return per_hotel.join(hotels.select("hotel_id", "country", "city"), "hotel_id", "inner").drop("hotel_id")


def cleanup_losses(bookings: DataFrame, hotels: DataFrame, lower: int = IDLE_LOWER, upper: int = IDLE_UPPER) -> DataFrame:
    """Booking rows per check-in year label and cleanup outcome.

    ``outcome`` is ``kept`` (the row reaches the clean table), ``invalid_hotel``
    (its hotel has a suspicious gap), ``no_hotel`` (no hotel message with its
    id, NULL id included) or ``invalid_and_no_hotel``. Each booking row counts
    once, however many messages describe its hotel. Rows are reduced to
    counts per (hotel, year) before the small invalid and known-hotel sets are
    joined.
    """
    repaired = repaired_bookings(bookings)
    year = year_label(F.col("check_in"), repaired.schema["check_in"].dataType)
    counted = repaired.groupBy("hotel_id", year.alias("year")).agg(F.count(F.lit(1)).alias("rows"))
    invalid = find_invalid_hotels(repaired, lower, upper).where(F.col("hotel_id").isNotNull()).select(
        "hotel_id", F.lit(True).alias("_invalid")
    )
    known = hotels.select("hotel_id").distinct().withColumn("_known", F.lit(True))
    flagged = counted.join(invalid, "hotel_id", "left").join(known, "hotel_id", "left")
    bad, unknown = F.col("_invalid").isNotNull(), F.col("_known").isNull()
    outcome = (
        F.when(bad & unknown, "invalid_and_no_hotel")
        .when(bad, "invalid_hotel")
        .when(unknown, "no_hotel")
        .otherwise("kept")
    )
    return flagged.groupBy("year", outcome.alias("outcome")).agg(F.sum("rows").cast("long").alias("bookings"))


@dataclass
class CleanupOutputs:
    """What a cleanup run delivers: the written clean table and its reports."""

    clean: DataFrame
    invalid_report: DataFrame
    by_hotel: DataFrame
    by_city: DataFrame


def run_booking_cleanup(
    spark: SparkSession,
    bookings: DataFrame,
    hotels: DataFrame,
    output_path: str,
    lower: int = IDLE_LOWER,
    upper: int = IDLE_UPPER,
) -> CleanupOutputs:
    """Run the cleanup: write the clean table by year, then report from what was written.

    The (hotel, check-in date) groups, one row per hotel and day, are
    checkpointed to the shared checkpoint folder once; gaps, the clean table
    and the invalid-hotel report all read them. The written table cuts the
    lineage for the counts, which read its few needed columns back.
    """
    checkpoint_dir(spark)
    groups = check_in_groups(repaired_bookings(bookings)).checkpoint()
    clean = clean_bookings(bookings, hotels, lower, upper, groups=groups)
    write_by_year(clean, output_path)
    written = read_by_year(spark, output_path, clean.schema)
    invalid = find_invalid_hotels(repaired_bookings(bookings), lower, upper, groups=groups)
    report = invalid_hotel_report(invalid, hotels)
    by_hotel = written.groupBy("hotel_name").agg(F.count(F.lit(1)).alias("count"))
    by_city = written.groupBy("city").agg(F.count(F.lit(1)).alias("count"))
    return CleanupOutputs(written, report, by_hotel, by_city)
