"""Stay-type reports per hotel name, and booking counts.

The summary takes one aggregate per name: a conditional count for each stay
type and an any-children flag. The most popular types are the labels whose
count equals the largest of the five, exploded so ties give one row each. This
replaces a count, two windows, a pivot and a join with a single partial
aggregate, so a name held by many hotels never collects in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.stays import STAY_TYPES

# Report columns, in the order the stay report lists them, and the summary
# column each one comes from.
REPORT_COLUMNS = (
    ("name", "hotel_name"),
    ("with_children", "with_children"),
    ("erroneous_data_cnt", "erroneous_data"),
    ("short_stay_cnt", "short_stay"),
    ("standard_stay_cnt", "standard_stay"),
    ("standard_extended_stay_cnt", "standard_extended_stay"),
    ("long_stay_cnt", "long_stay"),
    ("most_popular_stay_type", "most_popular_stay_type"),
)


def count_stay_types(stays: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per (hotel_name, stay_type) and whether any had children; NULL name is a group.

    ``weight`` names a column of row multiplicities when rows were
    pre-aggregated.
    """
    n = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return stays.groupBy("hotel_name", "stay_type").agg(
        n.alias("count"), F.bool_or("with_children").alias("with_children")
    )


def hotel_has_children(counts: DataFrame) -> DataFrame:
    """Each (name, type) row with the name-wide any-children flag.

    The per-name flag is a small aggregate joined back, not a window, so a
    name's rows never need to sit in one sorted partition.
    """
    flags = counts.groupBy(F.col("hotel_name").alias("_name")).agg(F.bool_or("with_children").alias("_any"))
    joined = counts.join(flags, F.col("hotel_name").eqNullSafe(F.col("_name")), "inner")
    return joined.select("hotel_name", "stay_type", "count", F.col("_any").alias("with_children"))


def most_popular_stay_types(counts: DataFrame) -> DataFrame:
    """Per name, every stay type whose count equals the name's largest; ties keep all."""
    top = counts.groupBy(F.col("hotel_name").alias("_name")).agg(F.max("count").alias("_top"))
    joined = counts.join(top, F.col("hotel_name").eqNullSafe(F.col("_name")), "inner")
    return joined.where(F.col("count") == F.col("_top")).select("hotel_name", "stay_type", "count")


def pivot_stay_types(counts: DataFrame) -> DataFrame:
    """One row per name with a count column per stay type (0 when absent) and the children flag."""
    cols = [F.sum(F.when(F.col("stay_type") == t, F.col("count")).otherwise(0)).cast("long").alias(t) for t in STAY_TYPES]
    agg = counts.groupBy("hotel_name").agg(F.bool_or("with_children").alias("with_children"), *cols)
    return agg.select("hotel_name", "with_children", *STAY_TYPES)


def winning_types(pivoted: DataFrame) -> DataFrame:
    """Explode each name's most popular stay types from its pivoted counts."""
    top = F.greatest(*[F.col(t) for t in STAY_TYPES])
    labels = F.filter(
        F.array(*[F.when(F.col(t) == top, F.lit(t)) for t in STAY_TYPES]), lambda x: x.isNotNull()
    )
    return pivoted.select("*", F.explode(labels).alias("most_popular_stay_type"))


def stay_type_summary(stays: DataFrame, weight: str | None = None) -> DataFrame:
    """Per non-NULL hotel name: counts by stay type, children flag, most popular type(s).

    ``stays`` has hotel_name, stay_type and with_children (and optionally a
    multiplicity column ``weight``).
    """
    n = F.col(weight) if weight else F.lit(1)
    counts = [F.sum(F.when(F.col("stay_type") == t, n).otherwise(0)).cast("long").alias(t) for t in STAY_TYPES]
    pivoted = (
        stays.where(F.col("hotel_name").isNotNull())
        .groupBy("hotel_name")
        .agg(F.bool_or("with_children").alias("with_children"), *counts)
    )
    return winning_types(pivoted)


def stay_report_columns(summary: DataFrame) -> DataFrame:
    """The eight report columns, renamed and ordered."""
    return summary.select(*[F.col(src).alias(dst) for dst, src in REPORT_COLUMNS])


def city_stay_type_mix(counted: DataFrame) -> DataFrame:
    """Stay classes per (country, city): count and share of the city's rows; ``rows`` holds how many a row stands for."""
    per = counted.groupBy("country", "city", "stay_type").agg(F.sum("rows").cast("long").alias("count"))
    totals = per.groupBy(F.col("country").alias("_country"), F.col("city").alias("_city")).agg(
        F.sum("count").alias("_total")
    )
    cond = F.col("country").eqNullSafe(F.col("_country")) & F.col("city").eqNullSafe(F.col("_city"))
    joined = per.join(totals, cond, "inner")
    return joined.select("country", "city", "stay_type", "count", (F.col("count") / F.col("_total")).alias("share"))


def warm_bookings_by_city(rows: DataFrame) -> DataFrame:
    """Warm bookings and their mean temperature per (country, city)."""
    return rows.groupBy("country", "city").agg(F.count(F.lit(1)).alias("bookings"), F.avg("temp_c").alias("temp_c"))
