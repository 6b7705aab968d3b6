"""A 14-booking fixture that pins the edge cases of both jobs.

Hotels, weather and bookings are made up for the test. Expected values were
worked out by hand from the stated semantics.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from staylens.functions.geohash import geohash
from staylens.operators import weather as W
from staylens.operators.bookings import repaired_bookings
from staylens.operators.gaps import find_invalid_hotels, idle_days
from staylens.plans import cleanup, stays
from staylens.sources.messages import hotels_by_id

HOTELS = [
    ("1", "Alpha", "North", "57.64911", "10.40744", "u4pr"),
    ("2", "Alpha", "West", "42.6", "-5.6", "ezs4"),
    ("3", "Beta", "North", "57.64911", "10.40744", "u4pr"),
    ("4", "Gamma", "Zero", "0", "0", "s000"),
    ("5", "Delta", "South", "-33.8688", "151.2093", "r3gx"),
    ("x", "Bad", "Zero", "0", "0", "s000"),
]

WEATHER = [
    (57.64911, 10.40744, "2020-01-01", 10.0),
    (57.64911, 10.40744, "2020-01-01", 20.0),
    (57.64911, 10.40744, "2020-01-02", -25.0),
    (57.64911, 10.40744, "2020-01-03", 40.0),
    (42.6, -5.6, "2020-01-01", 5.0),
    (-33.8688, 151.2093, "2020-01-01", 0.0),
]

BOOKINGS = [
    (1, 1, "2020-01-01", "2020-01-02", 0),
    (2, 1, "2020-01-03", "2020-01-01", 0),
    (3, 2, "2020-01-01", "2020-01-08", 1),
    (4, 2, "2020-01-03", "2020-01-17", None),
    (5, 2, "2020-02-02", "2020-03-04", 0),
    (6, 3, "2020-01-01", "2020-01-31", 0),
    (7, 3, "2020-01-04", "2020-01-04", 3),
    (8, 3, "2020-02-02", "2020-02-08", 0),
    (9, 3, "2020-06-01", "2020-06-14", 0),
    (10, 3, "2020-09-01", "2020-09-03", 0),
    (11, 4, "2020-02-30", "2020-01-02", 0),
    (12, 4, "2020-01-01", "2020-01-02", 0),
    (13, 5, "2020-01-01", "2020-01-02", 0),
    (14, 99, "2020-01-01", "2020-01-02", 0),
]


@pytest.fixture(scope="module")
def inputs(spark):
    keys = ["Id", "Name", "City", "Latitude", "Longitude", "Geohash"]
    msgs = [
        (bytearray(json.dumps({**dict(zip(keys, h)), "Country": "C", "Address": "A"}).encode()), 0, i)
        for i, h in enumerate(HOTELS)
    ]
    topic = spark.createDataFrame(msgs, "value binary, partition int, offset long").withColumn(
        "timestamp", F.lit(dt.datetime(2020, 1, 1))
    )
    readings = spark.createDataFrame(
        [(lat, lng, c * 1.8 + 32, c, d, d[:4], d[5:7], d[8:]) for lat, lng, d, c in WEATHER],
        "lat double, lng double, temp_f double, temp_c double, weather_date string, year string, month string, day string",
    ).withColumn("geohash", geohash("lat", "lng"))
    bookings = spark.createDataFrame(
        [(b, "2019-12-01 00:00:00", h, ci, co, c) for b, h, ci, co, c in BOOKINGS],
        "booking_id long, date_time string, hotel_id long, check_in string, check_out string, children int",
    )
    return bookings, hotels_by_id(topic), readings


def test_gaps(inputs):
    bookings, _, _ = inputs
    got = {r.booking_id: r.idle_days for r in idle_days(repaired_bookings(bookings)).collect()}
    assert got == {1: None, 2: 0, 3: None, 4: 2, 5: 30, 6: None, 7: 3, 8: 29, 9: 120, 10: 92,
                   11: None, 12: None, 13: None, 14: None}
    invalid = find_invalid_hotels(repaired_bookings(bookings)).collect()
    assert [(r.hotel_id, r.max_idle_days) for r in invalid] == [(3, 29)]


def test_cleanup(inputs):
    bookings, hotels, _ = inputs
    clean = cleanup.clean_bookings(bookings, hotels)
    assert sorted(r.booking_id for r in clean.collect()) == [1, 2, 3, 4, 5, 11, 12, 13]
    years = {r.booking_id: r.year for r in clean.collect()}
    assert years[11] == "Unknown" and years[1] == "2020"
    by_name = {r.hotel_name: r["count"] for r in cleanup.clean_counts_by(bookings, hotels, "hotel_name").collect()}
    assert by_name == {"Alpha": 5, "Gamma": 2, "Delta": 1}
    by_city = {r.city: r["count"] for r in cleanup.clean_counts_by(bookings, hotels, "city").collect()}
    assert by_city == {"West": 3, "North": 2, "Zero": 2, "South": 1}


def test_stay_temperatures(inputs):
    bookings, hotels, readings = inputs
    from staylens.operators.hotels import enrich_with_hotels

    enriched = enrich_with_hotels(repaired_bookings(bookings), hotels)
    daily = W.daily_cell_weather(readings)
    cell = {r.booking_id: r.temp_c for r in W.mean_stay_temperature(enriched, daily).collect()}
    assert cell[1] == pytest.approx(10) and cell[3] == pytest.approx(5) and cell[13] == 0
    assert 7 not in cell and 11 not in cell
    by_dates = {r.booking_id: r.temp_c for r in W.mean_stay_temperature_by_dates(enriched, daily).collect()}
    assert by_dates[1] == pytest.approx(15) and by_dates[2] == pytest.approx(-5) and by_dates[6] == pytest.approx(10)
    assert by_dates[4] is None


def _report(df):
    return sorted(tuple(r) for r in df.collect())


def test_stay_report_cell(inputs):
    bookings, hotels, readings = inputs
    got = _report(stays.stay_report(bookings, hotels, readings))
    alpha = [("Alpha", True, 1, 1, 1, 1, 1, t) for t in
             ["erroneous_data", "long_stay", "short_stay", "standard_extended_stay", "standard_stay"]]
    assert got == sorted(alpha + [("Beta", False, 0, 0, 2, 1, 1, "standard_stay")])


def test_stay_report_by_dates(inputs):
    bookings, hotels, readings = inputs
    got = _report(stays.stay_report(bookings, hotels, readings, match="stay_dates"))
    assert got == sorted([
        ("Alpha", True, 0, 1, 0, 1, 0, "short_stay"),
        ("Alpha", True, 0, 1, 0, 1, 0, "standard_extended_stay"),
        ("Beta", False, 0, 0, 0, 0, 1, "long_stay"),
    ])
