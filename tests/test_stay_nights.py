"""Temperatures over the nights of a stay, which may touch several months."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from staylens.operators.weather import mean_stay_temperature_by_dates
from staylens.plans import queries as Q


def test_months_and_copies_weigh_by_their_nights(spark):
    days = [dt.date(2016, 1, 30) + dt.timedelta(days=i) for i in range(35)]
    weather = [("u1", str(d), float(i), None) for i, d in enumerate(days) if i != 3]
    weather += [("u1", "2016-2-1", 500.0, None), ("u1", None, 500.0, None), (None, "2016-01-31", 500.0, None)]
    daily = spark.createDataFrame(weather, "geohash string, weather_date string, temp_c double, temp_f double")
    rows = [
        (1, "u1", days[0], days[5]),  # two months; one night without weather
        (2, "u1", days[1], days[34]),  # three months
        (3, "u1", days[0], days[2]), (3, "u1", days[0], days[2]), (3, "u1", days[4], days[5]),
        (4, "u1", days[33], dt.date(3016, 1, 1)),
        (5, "u1", dt.date(2017, 1, 1), dt.date(2017, 1, 2)),
        (6, None, days[0], days[5]),
    ]
    stays = spark.createDataFrame(rows, "booking_id long, geohash string, check_in date, check_out date")
    got = {r.booking_id: (r.nights, r.temp_c, r.temp_f) for r in mean_stay_temperature_by_dates(stays, daily).collect()}
    assert got == {
        1: (5, 7 / 4, None),
        2: (33, (sum(range(1, 34)) - 3) / 32, None),
        3: (1, 5 / 3, None),
        4: ((dt.date(3016, 1, 1) - days[33]).days, 33.5, None),
        5: (1, None, None),
        6: (5, None, None),
    }


def test_without_any_weather(spark):
    daily = spark.createDataFrame([], "geohash string, weather_date string, temp_c double, temp_f double")
    stay = spark.range(1).select(
        F.lit(1).alias("booking_id"), F.lit("u1").alias("geohash"), F.lit(dt.date(2016, 1, 1)).alias("check_in"), F.lit(dt.date(9016, 1, 1)).alias("check_out")
    )
    assert [r.temp_c for r in mean_stay_temperature_by_dates(stay, daily).collect()] == [None]


def steps(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_bookings_meet_weather_by_month(spark, data_dir):
    text = steps(Q.mean_stay_temperature_by_dates(spark, os.path.join(data_dir, "sf0.001")))
    assert "interval '1' month" in text and "interval '1' day" not in text


def test_stay_report_meets_weather_by_month(spark, data_dir):
    text = steps(Q.stay_statistics_by_dates(spark, os.path.join(data_dir, "sf0.001")))
    assert "interval '1' month" in text and "interval '1' day" not in text
