"""Demand shifts against all divisions, and the accuracy and independence of the forecast."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators import demand as D
from staylens.operators.bookings import repaired_bookings
from staylens.operators.hotels import hotel_registry
from staylens.plans import tables as T


def cheapest_cost(levels, shortest, cost):
    """The cost of the best division, by trying every length for the last stretch."""

    @cache
    def best(end):
        options = [best(start) + cost + np.var(levels[start:end]) * (end - start) for start in range(end - shortest + 1) if start == 0 or start >= shortest]
        return min(options, default=np.inf) if end else -cost

    return best(len(levels))


def test_divisions_are_the_cheapest():
    rng = np.random.default_rng(8)
    levels = rng.normal(size=(40, 14)) * 3 + rng.integers(0, 2, (40, 2)).repeat(7, axis=1) * 6
    for row, starts in zip(levels, D._cheapest_starts(levels, 3, 9.0), strict=True):
        ends = [*starts[1:], len(row)]
        assert starts[0] == 0 and all(b - a >= 3 for a, b in zip(starts, ends))
        got = sum(np.var(row[a:b]) * (b - a) for a, b in zip(starts, ends)) + 9.0 * (len(starts) - 1)
        assert got == pytest.approx(cheapest_cost(tuple(row), 3, 9.0))


def test_made_up_shifts_are_found(spark):
    # Made-up hotels: one grows in April 2016, one stays as it is, one closes in 2017.
    def monthly(hotel, month):
        return {1: 40 if month >= 15 else 4, 2: 20, 3: 30 if month < 24 else 0}[hotel]

    rows = [(h, dt.date(2015 + m // 12, m % 12 + 1, 1 + i % 28)) for h in (1, 2, 3) for m in range(36) for i in range(monthly(h, m))]
    rows += [(2, dt.date(2014, 12, 31)), (2, dt.date(2104, 1, 1)), (2, None), (None, dt.date(2016, 1, 1))] * 50
    found = D.hotel_demand_shifts(spark.createDataFrame(rows, "hotel_id long, check_in date")).collect()
    assert sorted(tuple(r) for r in found) == [(1, dt.date(2016, 4, 1), 4.0, 40.0), (3, dt.date(2017, 1, 1), 30.0, 0.0)]


@pytest.fixture(scope="module")
def demand(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    return repaired_bookings(T.bookings(spark, folder).distinct()), hotel_registry(T.hotel_topic(spark, folder)).cache()


def test_forecast_beats_last_year(demand):
    rows, registry = demand
    weekly = rows.join(registry, "hotel_id").groupBy("country", F.date_trunc("week", "check_in").cast("date").alias("week")).count()
    true = Counter({(r.country, r.week): r["count"] for r in weekly.collect()})
    forecast = D.demand_forecast(rows, registry).collect()
    assert len(forecast) == 13 * len({r.country for r in forecast}) and all(r.check_ins >= 0 for r in forecast)
    error = sum(abs(r.check_ins - true[r.country, r.week_start]) for r in forecast)
    last_year = sum(abs(true[r.country, r.week_start - dt.timedelta(364)] - true[r.country, r.week_start]) for r in forecast)
    assert error <= 0.75 * last_year


def test_later_searches_dont_change_the_forecast(demand):
    rows, registry = demand
    first = str(D.FORECAST_FROM)
    assert rows.where(F.col("date_time") >= first).count() > 1000
    assert sorted(D.demand_forecast(rows.where(F.col("date_time") < first), registry).collect()) == sorted(D.demand_forecast(rows, registry).collect())


def test_forecast_of_few_or_no_bookings(spark, demand):
    rows, registry = demand
    assert D.demand_forecast(rows.limit(0), registry).collect() == []
    one = rows.where("hotel_id is not null and check_in is not null and date_time < '2015-06-01'").limit(1)
    assert {r.check_ins for r in D.demand_forecast(one, registry).collect()} <= {0.0}
