"""Row-level booking operators: date repair, labels, night expansion.

All are narrow transformations (no shuffle) built from Catalyst expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import stays as S
from staylens.functions.dates import invalid_date_text, parse_date_text, year_label


def parse_stay_dates(bookings: DataFrame) -> DataFrame:
    """Turn check-in and check-out text into DATEs in place; invalid text gives NULL."""
    return bookings.withColumns(
        {"check_in": parse_date_text("check_in"), "check_out": parse_date_text("check_out")}
    )


def repair_date_order(parsed: DataFrame) -> DataFrame:
    """Swap the dates where check-out is earlier than check-in and flag those rows.

    ``dates_swapped`` is true on swapped rows and NULL elsewhere, never false;
    a NULL date means no swap. One projection: every expression reads the
    input values, so no temporary column is needed.
    """
    swapped = F.when(F.col("check_out") < F.col("check_in"), F.lit(True))
    return parsed.withColumns(
        {
            "check_in": F.when(swapped, F.col("check_out")).otherwise(F.col("check_in")),
            "check_out": F.when(swapped, F.col("check_in")).otherwise(F.col("check_out")),
            "dates_swapped": swapped,
        }
    )


def repaired_bookings(bookings: DataFrame) -> DataFrame:
    """Parse and repair booking dates (the common start of every job)."""
    return repair_date_order(parse_stay_dates(bookings))


def label_year(df: DataFrame, source: str = "check_in", out: str = "year") -> DataFrame:
    """Add the year of ``source`` as four-digit text, or ``Unknown``.

    Text is parsed as a stay date first; date and timestamp columns are used
    as they are.
    """
    return df.withColumn(out, year_label(source, df.schema[source].dataType))


def add_nights(df: DataFrame) -> DataFrame:
    """Add ``nights``: check-out minus check-in in days, NULL if either is NULL."""
    return df.withColumn("nights", S.nights())


def night_offsets(repaired: DataFrame) -> DataFrame:
    """Per booking: nights and the list 0 .. nights-1 (empty for NULL or non-positive)."""
    return repaired.select("booking_id", S.nights().alias("nights"), S.night_offsets(S.nights()).alias("offsets"))


def expand_stay_nights(df: DataFrame) -> DataFrame:
    """One row per night stayed: ``stay_date`` runs from check-in up to, not including, check-out.

    Rows with NULL or non-positive nights give none. ``sequence`` over dates
    generates the nights in the JVM; no Python worker is involved.
    """
    n = S.nights()
    with_n = df.withColumn("nights", n)
    dates = F.when(
        F.col("nights") > 0,
        F.sequence(F.col("check_in"), F.date_sub(F.col("check_out"), 1), F.expr("INTERVAL 1 DAY")),
    )
    return with_n.select("*", F.explode(dates).alias("stay_date"))


def classify_stays(df: DataFrame) -> DataFrame:
    """Add ``nights`` and ``stay_type`` from the stay bands."""
    return df.withColumn("nights", S.nights()).withColumn("stay_type", S.stay_type("nights"))


def flag_children(df: DataFrame) -> DataFrame:
    """Add ``with_children``: child count above 0; NULL counts as none. Never NULL."""
    return df.withColumn("with_children", S.with_children("children"))


def booking_date_quarantine(bookings: DataFrame) -> DataFrame:
    """Rows whose check-in or check-out text is present but not a valid date, with the reason."""
    bad_in = invalid_date_text("check_in")
    bad_out = invalid_date_text("check_out")
    reason = (
        F.when(bad_in & bad_out, F.lit("bad_both"))
        .when(bad_in, F.lit("bad_check_in"))
        .when(bad_out, F.lit("bad_check_out"))
    )
    return (
        bookings.select(
            "booking_id",
            F.col("check_in").alias("srch_ci"),
            F.col("check_out").alias("srch_co"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
