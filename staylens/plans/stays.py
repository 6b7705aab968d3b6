"""The stay-statistics job.

Per hotel name, warm-weather stays are counted by length class and the most
popular class (or tied classes) is reported; the report is written as
headerless CSV.

Plan notes
----------
The report only needs, per booking row, its hotel, stay class, children flag
and cell temperature. Bookings are therefore reduced by a partial aggregate to
one row per (hotel id, stay class, children flag) *before* any join: the
busiest hotel becomes a handful of rows on the map side, and the hotel and
weather joins touch thousands of rows instead of billions. The per-cell
temperature table is bounded by the 32**4 precision-4 cells and is broadcast.

With ``match="stay_dates"`` a booking's temperature comes only from the
nights it stayed. Bookings are then reduced to distinct
(hotel, check-in, check-out, children flag) rows, and each of these meets the
weather of its cell once for every month it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import stays as S
from staylens.operators.bookings import repaired_bookings
from staylens.operators.reports import stay_report_columns, stay_type_summary
from staylens.operators.weather import cell_mean_temperature, daily_cell_weather, is_warm, night_sums
from staylens.sources.sinks import write_report_csv

MATCH_MODES = ("cell", "stay_dates")


def _stay_rows(bookings: DataFrame) -> DataFrame:
    """Repaired bookings that can be in the report: known id and hotel, one night or more."""
    rep = repaired_bookings(bookings).select("booking_id", "hotel_id", "check_in", "check_out", "children")
    return (
        rep.where(F.col("booking_id").isNotNull() & F.col("hotel_id").isNotNull())
        .withColumn("nights", S.nights())
        .where(F.col("nights") >= 1)
    )


def warm_stay_counts(bookings: DataFrame, hotels: DataFrame, readings: DataFrame, match: str = "cell") -> DataFrame:
    """Warm stay rows as (hotel_name, stay_type, with_children, rows) multiplicities.

    Counting these rows equals counting the warm booking rows one by one.
    """
    if match not in MATCH_MODES:
        raise ValueError(f"match must be one of {MATCH_MODES}")
    stays = _stay_rows(bookings)
    daily = daily_cell_weather(readings)
    hotel_cells = hotels.select("hotel_id", "hotel_name", "geohash")
    if match == "cell":
        pre = stays.groupBy(
            "hotel_id",
            S.stay_type("nights").alias("stay_type"),
            S.with_children("children").alias("with_children"),
        ).agg(F.count(F.lit(1)).alias("rows"))
        return warm_counts_from_hotel_counts(pre, hotels, readings)
    pre = stays.groupBy(
        "hotel_id", "check_in", "check_out", S.with_children("children").alias("with_children")
    ).agg(F.count(F.lit(1)).alias("rows"))
    located = pre.join(hotel_cells, "hotel_id", "inner").where(F.col("geohash").isNotNull())
    # Equal stays in one cell have the same mean, so hotels and messages that share a name can be counted together.
    found = night_sums(located, daily).groupBy("hotel_name", "geohash", "check_in", "check_out", "with_children").agg(
        F.sum(F.when(F.col("part") == 0, F.col("rows"))).alias("rows"),
        F.try_divide(F.sum("sum_c"), F.sum("days_c")).alias("temp_c"),
    )
    warm = found.where(is_warm("temp_c"))
    return warm.select(
        "hotel_name",
        S.stay_type(S.nights()).alias("stay_type"),
        "with_children",
        "rows",
    )


def warm_counts_from_hotel_counts(counts: DataFrame, hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """Attach names and keep warm cells for (hotel_id, stay_type, with_children, rows) counts."""
    daily = daily_cell_weather(readings)
    warm_cells = F.broadcast(cell_mean_temperature(daily).where(is_warm("temp_c")).select("geohash"))
    hotel_cells = hotels.select("hotel_id", "hotel_name", "geohash")
    return counts.join(hotel_cells, "hotel_id", "inner").join(warm_cells, "geohash", "inner").select(
        "hotel_name", "stay_type", "with_children", "rows"
    )


def report_from_counts(counts: DataFrame, hotels: DataFrame, readings: DataFrame) -> DataFrame:
    """The stay report (cell temperatures) from per-hotel stay-class counts."""
    return stay_report_columns(stay_type_summary(warm_counts_from_hotel_counts(counts, hotels, readings), weight="rows"))


def stay_summary(bookings: DataFrame, hotels: DataFrame, readings: DataFrame, match: str = "cell") -> DataFrame:
    """Per hotel name: stay counts by class, children flag and most popular class(es)."""
    return stay_type_summary(warm_stay_counts(bookings, hotels, readings, match), weight="rows")


def stay_report(bookings: DataFrame, hotels: DataFrame, readings: DataFrame, match: str = "cell") -> DataFrame:
    """The stay report with its eight final columns."""
    return stay_report_columns(stay_summary(bookings, hotels, readings, match))


def run_stay_statistics(
    spark: SparkSession,
    bookings: DataFrame,
    hotels: DataFrame,
    readings: DataFrame,
    output_path: str,
    match: str = "cell",
) -> DataFrame:
    """Write the stay report as headerless CSV to ``output_path`` and return the report frame."""
    report = stay_report(bookings, hotels, readings, match)
    write_report_csv(report, output_path)
    return report
