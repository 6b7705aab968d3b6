"""Weather for hotels whose own cell has none: wider prefixes and neighbouring rings.

Both work on per-cell tables, which precision-4 geohashes bound to 32**4 rows,
so the lookups are broadcast joins; hotels are reduced to their distinct
cells before any neighbourhood is generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.geohash import cell_code, cell_xy, geohash_of_xy, grid_bits, is_geohash
from staylens.operators.weather import cell_mean_temperature
from staylens.session import saved_table

# Fewest daily rows a prefix region needs before its mean is used.
MIN_REGION_DAYS = 30
# Widest ring of neighbouring cells searched.
MAX_RING = 10


def _geohash_hotels(registry: DataFrame, precision: int) -> DataFrame:
    return registry.where(is_geohash("geohash", precision)).select("hotel_id", "geohash")


def prefix_fallback(
    registry: DataFrame, daily: DataFrame, min_days: int = MIN_REGION_DAYS, precision: int = 4
) -> DataFrame:
    """Per hotel, the longest geohash prefix whose region has at least ``min_days`` daily rows.

    Region statistics are rolled up from per-cell sums, so each daily row is
    read once; hotels look up their prefixes in the broadcast result.
    """
    cells = (
        daily.where(F.col("geohash").isNotNull() & F.col("temp_c").isNotNull())
        .groupBy("geohash")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("temp_c").alias("sum_c"))
    )
    lengths = F.explode(F.sequence(F.lit(1), F.lit(precision)))
    regions = (
        cells.select("geohash", "days", "sum_c", lengths.alias("precision"))
        .groupBy("precision", F.expr("substring(geohash, 1, precision)").alias("prefix"))
        .agg(F.sum("days").alias("days"), F.sum("sum_c").alias("sum_c"))
    )
    usable = F.broadcast(regions.where(F.col("days") >= min_days))
    hotels = _geohash_hotels(registry, precision)
    probes = hotels.select(
        "hotel_id", "geohash", F.explode(F.sequence(F.lit(1), F.lit(precision))).alias("precision")
    ).withColumn("prefix", F.expr("substring(geohash, 1, precision)"))
    hits = probes.join(usable, ["precision", "prefix"], "inner")
    best = hits.groupBy("hotel_id", "geohash").agg(
        F.max_by(F.struct("precision", "days", "sum_c"), F.col("precision")).alias("b")
    )
    return hotels.join(best.drop("geohash"), "hotel_id", "left").select(
        "hotel_id",
        "geohash",
        F.col("b.precision").cast("int").alias("precision"),
        F.col("b.days").cast("long").alias("days"),
        (F.col("b.sum_c") / F.col("b.days")).alias("temp_c"),
    )


def nearest_ring_fill(registry: DataFrame, daily: DataFrame, max_ring: int = MAX_RING, precision: int = 4) -> DataFrame:
    """Hotels whose cell has no temperature get the mean of the nearest ring of cells with one.

    Ring k holds the cells at Chebyshev distance k on the grid, without
    wrapping around the globe. Each distinct hotel cell generates its
    ``(2 * max_ring + 1) ** 2`` neighbours once.
    """
    temps = cell_mean_temperature(daily).where(F.col("temp_c").isNotNull()).select("geohash", "temp_c")
    hotels = _geohash_hotels(registry, precision)
    lacking = hotels.join(F.broadcast(temps.select("geohash")), "geohash", "left_anti")
    lng_bits, lat_bits = grid_bits(precision)
    x, y = cell_xy(cell_code("geohash", precision), precision)
    cells = lacking.select("geohash").distinct().select("geohash", x.alias("x"), y.alias("y"))
    steps = F.sequence(F.lit(-max_ring), F.lit(max_ring))
    around = (
        cells.select("geohash", "x", "y", F.explode(steps).alias("dx"))
        .select("*", F.explode(steps).alias("dy"))
        .withColumn("ring", F.greatest(F.abs("dx"), F.abs("dy")))
        .withColumn("nx", F.col("x") + F.col("dx"))
        .withColumn("ny", F.col("y") + F.col("dy"))
        .where(
            (F.col("ring") >= 1)
            & (F.col("nx") >= 0)
            & (F.col("nx") < (1 << lng_bits))
            & (F.col("ny") >= 0)
            & (F.col("ny") < (1 << lat_bits))
        )
        .withColumn("neighbour", geohash_of_xy(F.col("nx"), F.col("ny"), precision))
    )
    found = around.join(
        F.broadcast(temps.withColumnRenamed("geohash", "neighbour")), "neighbour", "inner"
    )
    per_ring = found.groupBy("geohash", "ring").agg(F.count(F.lit(1)).alias("cells"), F.avg("temp_c").alias("temp_c"))
    nearest = per_ring.groupBy("geohash").agg(
        F.min_by(F.struct("ring", "cells", "temp_c"), F.col("ring")).alias("n")
    )
    return lacking.join(nearest, "geohash", "left").select(
        "hotel_id",
        "geohash",
        F.col("n.ring").cast("int").alias("ring"),
        F.col("n.cells").cast("long").alias("cells"),
        F.col("n.temp_c").alias("temp_c"),
    )


# The eight grid steps to a cell's neighbours.
NEIGHBOUR_STEPS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]


def _neighbours(cells: DataFrame, precision: int) -> DataFrame:
    """(geohash, neighbour) for each of the adjacent cells of each cell, without wrapping around the globe."""
    lng_bits, lat_bits = grid_bits(precision)
    x, y = cell_xy(cell_code("geohash", precision), precision)
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOUR_STEPS])
    return (
        cells.select("geohash", x.alias("x"), y.alias("y"))
        .select("geohash", "x", "y", F.explode(steps).alias("s"))
        .select("geohash", (F.col("x") + F.col("s.dx")).alias("nx"), (F.col("y") + F.col("s.dy")).alias("ny"))
        .where((F.col("nx") >= 0) & (F.col("nx") < (1 << lng_bits)) & (F.col("ny") >= 0) & (F.col("ny") < (1 << lat_bits)))
        .select("geohash", geohash_of_xy(F.col("nx"), F.col("ny"), precision).alias("neighbour"))
    )


def fill_daily_gaps(daily: DataFrame, precision: int = 4) -> DataFrame:
    """Daily temperatures of all cells with or next to a station, missing days filled.

    The days run from the first to the last reading of any cell. A day without
    its own mean takes, in this order: the mean of the eight adjacent cells on
    that date, the cell's own mean for that calendar month, or the adjacent
    cells' mean for that month. ``source`` says which applied: ``observed``,
    ``neighbours``, ``season`` or ``neighbours_season``. Days that none of them
    fills are left out. Neighbours are found once per cell, not per reading.
    """
    date = F.try_to_date("weather_date", "yyyy-MM-dd")
    own = daily.where(is_geohash("geohash", precision) & F.col("temp_c").isNotNull() & date.isNotNull())
    own = saved_table(own.select("geohash", date.alias("d"), "temp_c"), "cell-days")
    near = saved_table(_neighbours(own.select("geohash").distinct(), precision), "cell-neighbours")
    nothing = F.lit(None).cast("double")
    lent = own.join(near, "geohash", "inner").select(F.col("neighbour").alias("geohash"), "d", nothing.alias("own_c"), F.col("temp_c").alias("near_c"))
    known = own.select("geohash", "d", F.col("temp_c").alias("own_c"), nothing.alias("near_c")).unionByName(lent)
    means = (F.avg("own_c").alias("own_c"), F.avg("near_c").alias("near_c"))
    known = saved_table(known.groupBy("geohash", "d").agg(*means), "known-cell-days")
    season = known.groupBy("geohash", F.month("d").alias("m")).agg(
        F.avg("own_c").alias("season_c"), F.avg("near_c").alias("near_season_c")
    )
    span = own.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    all_days = F.sequence(F.lit(span.lo).cast("date"), F.lit(span.hi).cast("date"), F.expr("INTERVAL 1 DAY"))
    # Each cell and month is met once, then spread over the days of that month.
    calendar = season.select("*", F.explode(F.filter(all_days, lambda d: F.month(d) == F.col("m"))).alias("d"))
    choices = {"own_c": "observed", "near_c": "neighbours", "season_c": "season", "near_season_c": "neighbours_season"}
    filled = calendar.join(known, ["geohash", "d"], "left")
    return filled.select(
        "geohash",
        F.date_format("d", "yyyy-MM-dd").alias("weather_date"),
        F.coalesce(*choices).alias("temp_c"),
        F.coalesce(*[F.when(F.col(c).isNotNull(), name) for c, name in choices.items()]).alias("source"),
    )
