"""Demand: how check-ins go with the weather, when they shift for good, and how many to expect."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import search_date
from staylens.session import saved_table

# Fewest dates with a temperature that a city needs.
MIN_DAYS = 30
# The months searched for shifts in demand, the shortest stretch between two shifts, and what a shift must save.
FIRST_MONTH = dt.date(2015, 1, 1)
MONTHS = 36
SHORTEST_STRETCH = 3
SHIFT_COST = 15.0
# The weeks to forecast, and the weeks before them that give a country's present level.
FORECAST_FROM = dt.date(2017, 10, 2)
WEEKS = 13


def weather_demand_correlation(
    repaired: DataFrame, registry: DataFrame, daily: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Per city: days with a temperature, check-ins on them, and the correlation of the two.

    A city's temperature is the mean over the cells its hotels lie in. Dates
    without check-ins count as 0. Bookings are counted per hotel and date
    before they meet the hotels. The correlation is NULL if either side never
    changes.
    """
    city = ["country", "city"]
    hotels = registry.where(F.col("country").isNotNull() & F.col("city").isNotNull())
    date = F.when(F.col("weather_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("weather_date", "yyyy-MM-dd"))
    weather = daily.where(F.col("temp_c").isNotNull()).select("geohash", date.alias("date"), "temp_c")
    temps = (
        hotels.select(*city, "geohash").distinct()
        .join(weather.where(F.col("date").isNotNull()), "geohash", "inner")
        .groupBy(*city, "date").agg(F.avg("temp_c").alias("temp_c"))
    )
    check_ins = (
        repaired.groupBy("hotel_id", F.col("check_in").alias("date")).agg(F.count(F.lit(1)).alias("rows"))
        .join(hotels.select("hotel_id", *city), "hotel_id", "inner")
        .groupBy(*city, "date").agg(F.sum("rows").alias("rows"))
    )
    days = temps.join(check_ins, [*city, "date"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    changes = (F.min("temp_c") < F.max("temp_c")) & (F.min("rows") < F.max("rows"))
    spread = F.stddev_pop("temp_c") * F.stddev_pop("rows")
    return (
        days.groupBy(*city)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("rows").alias("check_ins"),
            F.when(changes, F.try_divide(F.covar_pop("temp_c", "rows"), spread)).alias("correlation"),
        )
        .where(F.col("days") >= min_days)
    )


def _cheapest_starts(levels: np.ndarray, shortest: int, cost: float) -> list[list[int]]:
    """For each row of monthly levels, the first months of its stretches in the cheapest division.

    A stretch costs its squared differences from its mean, and each one after
    the first ``cost`` more. The best division up to a month is that up to the
    start of its last stretch and this stretch, for all rows at once.
    """
    rows, months = levels.shape
    sums = np.concatenate([np.zeros((rows, 1)), levels.cumsum(axis=1)], axis=1)
    squares = np.concatenate([np.zeros((rows, 1)), (levels**2).cumsum(axis=1)], axis=1)
    best = np.full((rows, months + 1), np.inf)
    best[:, 0] = -cost
    start = np.zeros((rows, months + 1), int)
    for end in range(shortest, months + 1):
        begins = np.arange(end - shortest + 1)
        spread = squares[:, [end]] - squares[:, begins] - (sums[:, [end]] - sums[:, begins]) ** 2 / (end - begins)
        total = best[:, begins] + spread + cost
        start[:, end] = total.argmin(axis=1)
        best[:, end] = total.min(axis=1)
    found = []
    for row in start:
        starts, end = [], months
        while end > 0:
            end = int(row[end])
            starts.append(end)
        found.append(starts[::-1])
    return found


def hotel_demand_shifts(
    repaired: DataFrame, first_month: dt.date = FIRST_MONTH, months: int = MONTHS, shortest: int = SHORTEST_STRETCH, cost: float = SHIFT_COST
) -> DataFrame:
    """The months in which a hotel's monthly check-ins changed to another level and stayed there.

    ``before`` and ``after`` are the mean monthly check-ins of the stretches on
    either side. Levels are compared by the square root of the check-ins, whose
    chance variation is the same for small and large hotels. Bookings are
    counted per hotel and month before anything else; a hotel then is one row.
    """
    if months < shortest:
        raise ValueError("fewer months than the shortest stretch has")
    month = F.months_between(F.trunc("check_in", "month"), F.lit(first_month)).cast("int")
    counts = repaired.where(F.col("hotel_id").isNotNull()).groupBy("hotel_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where(F.col("month").between(0, months - 1))
    hotels = counts.groupBy("hotel_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("seen"))
    series = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda m: F.coalesce(F.try_element_at("seen", m), F.lit(0)))

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            demand = np.array(batch.demand.to_list(), float).reshape(len(batch), months)
            found = []
            for hotel, row, starts in zip(batch.hotel_id, demand, _cheapest_starts(2 * np.sqrt(demand + 0.375), shortest, cost), strict=True):
                means = [row[a:b].mean() for a, b in zip(starts, [*starts[1:], months])]
                found += [(hotel, at, *pair) for at, *pair in zip(starts[1:], means, means[1:])]
            yield pd.DataFrame(found, columns=["hotel_id", "month", "before", "after"])

    found = hotels.select("hotel_id", series.alias("demand")).mapInPandas(shifts, "hotel_id bigint, month int, before double, after double")
    return found.select("hotel_id", F.add_months(F.lit(first_month), F.col("month")).alias("shift_month"), "before", "after")


def demand_forecast(repaired: DataFrame, registry: DataFrame, first_week: dt.date = FORECAST_FROM, weeks: int = WEEKS) -> DataFrame:
    """Expected check-ins per country and week, from the searches made before ``first_week``, a Monday.

    What is already booked for a week counts as it is. To this comes what is
    usually booked later than so many weeks ahead: that share of the country's
    present weekly level, raised or lowered by the season. The level comes from
    the last ``weeks`` weeks, the share from all countries together, and the
    season from how the same weeks of the year before compared with those
    before them.
    """
    week = F.date_trunc("week", "check_in").cast("date")
    known = repaired.where((F.col("date_time") < str(first_week)) & F.col("check_in").isNotNull())
    # Whole weeks between the search and the week of the check-in: as early it was known.
    ahead = F.least(F.floor((F.datediff(week, search_date()) - 1) / 7), F.lit(weeks))
    counts = known.groupBy("hotel_id", week.alias("week"), F.greatest(ahead, F.lit(-1)).alias("ahead")).agg(F.count(F.lit(1)).alias("n"))
    countries = registry.where(F.col("country").isNotNull()).select("hotel_id", "country")
    counts = counts.join(countries, "hotel_id").groupBy("country", "week", "ahead").agg(F.sum("n").alias("n"))
    counts = saved_table(counts, "weekly-demand")

    # One row for each week and time ahead: small enough for any machine.
    overall = counts.groupBy("week", "ahead").agg(F.sum("n").alias("n")).toPandas()
    offset = np.array([(w - first_week).days // 7 for w in overall.week], int)
    n, early = overall.n.to_numpy(float), overall.ahead.fillna(-1).to_numpy(int)

    def total(start: int, end: int) -> float:
        return n[(offset >= start) & (offset < end)].sum()

    past = (offset < 0) & (offset >= -52)
    later = [1 - n[past & (early >= k)].sum() / max(1.0, n[past].sum()) for k in range(weeks)]
    # Five weeks around each, as single weeks vary by chance.
    before = total(-52 - weeks, -52) / weeks
    season = [total(k - 54, k - 49) / 5 / before if before else 1.0 for k in range(weeks)]

    recent = F.sum(F.when(F.datediff(F.lit(first_week), "week").between(1, 7 * weeks), F.col("n")).otherwise(0)) / weeks
    booked = [F.sum(F.when(F.datediff("week", F.lit(first_week)) == 7 * k, F.col("n")).otherwise(0)) for k in range(weeks)]
    expected = [
        F.struct(F.lit(first_week + dt.timedelta(7 * k)).alias("week_start"), (b + recent * float(later[k] * season[k])).alias("check_ins"))
        for k, b in enumerate(booked)
    ]
    return counts.groupBy("country").agg(F.array(*expected).alias("expected")).select("country", F.inline("expected"))
