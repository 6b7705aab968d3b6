"""Weather operators: daily cell means and stay temperatures.

A precision-4 geohash has 32**4 = 1,048,576 possible cells, so any table
keyed by cell alone is bounded by that many rows whatever the data size. Such
tables are broadcast; tables keyed by (cell, date) grow with the data and are
joined with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import stays as S

# Warm stays have a mean above this temperature in Celsius, compared after
# rounding to ``WARM_DECIMALS`` places so floating-point noise cannot decide.
WARM_ABOVE_C = 0.0
WARM_DECIMALS = 6

# Most cells a per-cell table can hold at precision 4 (32 ** 4).
MAX_CELLS = 32 ** 4


def daily_cell_weather(readings: DataFrame) -> DataFrame:
    """Mean temperatures per (geohash, weather_date); NULL geohash forms its own groups.

    Means skip NULL readings and count repeated readings each time; year,
    month and day are the smallest in the group.
    """
    return readings.groupBy("geohash", "weather_date").agg(
        F.avg("temp_f").alias("temp_f"),
        F.avg("temp_c").alias("temp_c"),
        F.min("year").alias("year"),
        F.min("month").alias("month"),
        F.min("day").alias("day"),
    )


def cell_temperature_sums(daily: DataFrame) -> DataFrame:
    """Per cell: sums and counts of its non-NULL daily means (at most one row per cell)."""
    return (
        daily.where(F.col("geohash").isNotNull())
        .groupBy("geohash")
        .agg(
            F.count("temp_c").alias("days"),
            F.sum("temp_c").alias("sum_c"),
            F.sum("temp_f").alias("sum_f"),
            F.count("temp_f").alias("days_f"),
            F.avg("temp_c").alias("temp_c"),
            F.avg("temp_f").alias("temp_f"),
        )
    )


def cell_mean_temperature(daily: DataFrame) -> DataFrame:
    """Per cell: days with a daily mean and the unweighted mean of those daily means."""
    return cell_temperature_sums(daily).select("geohash", "days", "temp_c", "temp_f")


def join_cell_weather(enriched: DataFrame, daily: DataFrame) -> DataFrame:
    """Every night of every booking paired with every daily row of its cell, dates ignored.

    This is the literal many-to-many form (nights times cell days rows). It
    exists to define :func:`mean_stay_temperature`, which gets the same means
    without building it.
    """
    from staylens.operators.bookings import expand_stay_nights

    nights = expand_stay_nights(enriched)
    weather = daily.select(
        F.col("geohash").alias("_cell"), "weather_date", "temp_f", "temp_c"
    )
    joined = nights.join(weather, nights["geohash"] == weather["_cell"], "left")
    return joined.drop("_cell")


def _stays(enriched: DataFrame) -> DataFrame:
    """Enriched rows that can carry a stay temperature: known id, one night or more."""
    return enriched.where(F.col("booking_id").isNotNull()).withColumn("nights", S.nights()).where(
        F.col("nights") >= 1
    )


def mean_stay_temperature(enriched: DataFrame, daily: DataFrame) -> DataFrame:
    """Per booking: nights and the mean of its cell's daily means over all recorded days.

    Repeating each daily mean once per night leaves their average unchanged,
    so nights are never expanded: each booking meets one per-cell row. The
    per-cell table has at most ``MAX_CELLS`` rows and is broadcast. Copies of
    a booking in different cells are weighted like the literal night-by-day
    pairing, ``sum(nights * sum) / sum(nights * days)``.
    """
    cells = F.broadcast(cell_temperature_sums(daily))
    stays = _stays(enriched).select("booking_id", "nights", "geohash")
    joined = stays.join(cells, "geohash", "left")
    agg = joined.groupBy("booking_id").agg(
        F.min("nights").alias("nights"),
        F.min("geohash").alias("_g_lo"),
        F.max("geohash").alias("_g_hi"),
        F.count(F.lit(1)).alias("_copies"),
        F.count("geohash").alias("_with_cell"),
        F.min("temp_c").alias("_one_c"),
        F.min("temp_f").alias("_one_f"),
        F.sum(F.col("nights") * F.col("sum_c")).alias("_wsum_c"),
        F.sum(F.col("nights") * F.col("days")).alias("_wn_c"),
        F.sum(F.col("nights") * F.col("sum_f")).alias("_wsum_f"),
        F.sum(F.col("nights") * F.col("days_f")).alias("_wn_f"),
    )
    one_cell = (F.col("_g_lo") == F.col("_g_hi")) & (F.col("_with_cell") == F.col("_copies"))
    temp_c = F.when(one_cell, F.col("_one_c")).otherwise(F.try_divide(F.col("_wsum_c"), F.col("_wn_c")))
    temp_f = F.when(one_cell, F.col("_one_f")).otherwise(F.try_divide(F.col("_wsum_f"), F.col("_wn_f")))
    return agg.select("booking_id", "nights", temp_c.alias("temp_c"), temp_f.alias("temp_f"))


def date_text(d) -> F.Column:
    return F.date_format(d, "yyyy-MM-dd")


def monthly_cell_weather(daily: DataFrame) -> DataFrame:
    """One row per cell and month: ``days``, its daily means with their dates, at most 31.

    They are in order of date, so that sums over them are the same in every run.
    """
    date = F.try_to_date("weather_date", "yyyy-MM-dd")
    known = daily.where(F.col("geohash").isNotNull() & (date_text(date) == F.col("weather_date")))
    days = F.array_sort(F.collect_list(F.struct(date.alias("date"), "temp_c", "temp_f"))).alias("days")
    return known.groupBy("geohash", F.trunc(date, "month").alias("month")).agg(days)


def night_sums(stays: DataFrame, daily: DataFrame) -> DataFrame:
    """Sums and counts of the daily means of each stay's cell over its nights, by month.

    ``stays`` has geohash, check_in and check_out. Each row comes once for every
    month it touches, numbered from 0 by ``part``, with sum_c, days_c, sum_f and
    days_f; a mean is the sum of the sums over the sum of the counts. Nights never
    become rows of their own, so hardly more rows are shuffled than there are stays.
    Months count only inside the span of dates that have weather at all, so a
    mistyped year of check-out does not generate centuries of them. A stay outside
    that span comes once, with NULL as its ``part``.
    """
    date = F.try_to_date("weather_date", "yyyy-MM-dd")
    span = daily.where(F.col("geohash").isNotNull()).select(F.struct(F.min(date).alias("lo"), F.max(date).alias("hi"))).scalar()
    first = F.greatest(F.col("check_in"), span["lo"])
    last = F.least(F.date_sub(F.col("check_out"), 1), span["hi"])
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    parts = stays.select("*", F.posexplode_outer(F.when(span["lo"].isNotNull() & (first <= last), months)).alias("part", "month"))
    stayed = F.filter("days", lambda d: (d["date"] >= F.col("check_in")) & (d["date"] < F.col("check_out")))
    found = parts.join(monthly_cell_weather(daily), ["geohash", "month"], "left").withColumn("_nights", stayed)
    sums = {}
    for unit in ("c", "f"):
        temps = F.filter(F.col(f"_nights.temp_{unit}"), lambda t: t.isNotNull())
        sums[f"sum_{unit}"] = F.aggregate(temps, F.lit(0.0), lambda total, t: total + t)
        sums[f"days_{unit}"] = F.when(F.col("_nights").isNotNull(), F.size(temps))
    return found.select(*stays.columns, "part", *[c.alias(name) for name, c in sums.items()])


def mean_stay_temperature_by_dates(enriched: DataFrame, daily: DataFrame) -> DataFrame:
    """Per booking: nights and the mean of its cell's daily means over the nights it stayed.

    Copies of one booking count once (distinct intervals per id). They meet in one
    shuffle by id, which serves both the distinct intervals and their sums.
    """
    stays = _stays(enriched).select("booking_id", "nights", "geohash", "check_in", "check_out")
    found = night_sums(stays, daily).repartition("booking_id")
    sums = ("sum_c", "days_c", "sum_f", "days_f")
    distinct = found.groupBy("booking_id", "geohash", "check_in", "check_out", "part").agg(
        F.min("nights").alias("nights"), *[F.min(c).alias(c) for c in sums]
    )
    agg = distinct.groupBy("booking_id").agg(F.min("nights").alias("nights"), *[F.sum(c).alias(c) for c in sums])
    return agg.select(
        "booking_id",
        "nights",
        F.try_divide("sum_c", "days_c").alias("temp_c"),
        F.try_divide("sum_f", "days_f").alias("temp_f"),
    )


def is_warm(temp_c="temp_c", above: float = WARM_ABOVE_C, decimals: int = WARM_DECIMALS):
    c = F.col(temp_c) if isinstance(temp_c, str) else temp_c
    return F.round(c, decimals) > F.lit(above)


def filter_warm_stays(temps: DataFrame, above: float = WARM_ABOVE_C, decimals: int = WARM_DECIMALS) -> DataFrame:
    """Bookings whose mean temperature, rounded, is above ``above``; 0 and NULL drop."""
    return temps.where(is_warm("temp_c", above, decimals))


def attach_stay_temperature(warm: DataFrame, enriched: DataFrame) -> DataFrame:
    """Enriched rows of warm bookings with nights and temperatures added; NULL ids never match."""
    return enriched.join(warm, "booking_id", "inner").select(*enriched.columns, "nights", "temp_c", "temp_f")


def hotels_without_weather(registry: DataFrame, daily: DataFrame, bookings: DataFrame) -> DataFrame:
    """Registry hotels whose cell has no daily mean, with their booking counts."""
    with_weather = daily.where(F.col("geohash").isNotNull() & F.col("temp_c").isNotNull()).select("geohash").distinct()
    cells = F.broadcast(with_weather.withColumn("_has", F.lit(True)))
    lacking = registry.join(cells, "geohash", "left").where(F.col("_has").isNull())
    counts = bookings.where(F.col("hotel_id").isNotNull()).groupBy("hotel_id").agg(F.count(F.lit(1)).alias("bookings"))
    return lacking.join(counts, "hotel_id", "left").select(
        "hotel_id", "hotel_name", "geohash", F.coalesce("bookings", F.lit(0)).alias("bookings")
    )


def weather_source_reconciliation(daily: DataFrame, messages: DataFrame) -> DataFrame:
    """Daily cell means from the weather files against those from the weather topic.

    ``messages`` is decoded weather messages with the raw payload in
    ``value``; identical payloads count once.
    """
    files = daily.where(F.col("geohash").isNotNull() & F.col("temp_c").isNotNull()).select(
        "geohash", "weather_date", F.col("temp_c").alias("file_temp_c")
    )
    topic = (
        messages.dropDuplicates(["value"])
        .where(F.col("geohash").isNotNull() & F.col("weather_date").isNotNull() & F.col("temp_c").isNotNull())
        .groupBy("geohash", "weather_date")
        .agg(F.avg("temp_c").alias("topic_temp_c"))
    )
    both = files.join(topic, ["geohash", "weather_date"], "full")
    status = (
        F.when(F.col("file_temp_c").isNotNull() & F.col("topic_temp_c").isNotNull(), "both")
        .when(F.col("file_temp_c").isNotNull(), "file_only")
        .otherwise("topic_only")
    )
    return both.select("geohash", "weather_date", "file_temp_c", "topic_temp_c", status.alias("status"))
