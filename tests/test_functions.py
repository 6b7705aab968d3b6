"""Column expressions: dates, geohash cells, night offsets and JSON payloads."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.functions.dates import parse_date_text
from staylens.functions.geohash import GEOHASH_ALPHABET, cell_code, cell_xy, geohash, geohash_of_xy
from staylens.functions.stays import night_offsets, stay_type
from staylens.sources.messages import decode_hotel_messages, decode_weather_messages


def bisect_geohash(lat: float, lng: float, precision: int = 4) -> str:
    """Textbook geohash by interval halving, longitude first."""
    lat_lo, lat_hi, lng_lo, lng_hi = -90.0, 90.0, -180.0, 180.0
    bits, even = [], True
    while len(bits) < 5 * precision:
        if even:
            mid = (lng_lo + lng_hi) / 2
            bits.append(1 if lng >= mid else 0)
            lng_lo, lng_hi = (mid, lng_hi) if lng >= mid else (lng_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
        even = not even
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, len(bits), 5))


def test_date_text(spark):
    cases = {
        "2016-05-04": dt.date(2016, 5, 4), "2016-5-4": dt.date(2016, 5, 4), "2107-01-01": dt.date(2107, 1, 1),
        "2015-02-30": None, "2016-13-05": None, "": None, "n/a": None, "2016/05/04": None,
        "2016-05-04 10:00": None, "20160504": None, " 2016-05-04": None, "2016-05-04\n": None, "2016-05-04x": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.d for r in df.select("s", parse_date_text("s").alias("d")).collect()}
    assert got == {**cases, None: None}


def test_geohash_vectors(spark):
    pts = [(57.64911, 10.40744, "u4pr"), (-90.0, -180.0, "0000"), (89.999, 179.999, "zzzz"),
           (0.0, 0.0, "s000"), (None, 1.0, None), (float("nan"), 1.0, None), (90.0, 0.0, None), (0.0, 180.0, None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pts], "lat double, lng double")
    got = [r.g for r in df.select(geohash("lat", "lng").alias("g")).collect()]
    assert got == [g for _, _, g in pts]


def formula_geohash(lat: float, lng: float) -> str:
    """The grid-index definition evaluated with Python floats."""
    x = math.floor((lng + 180.0) / 360.0 * 1024.0)
    y = math.floor((lat + 90.0) / 180.0 * 1024.0)
    code = 0
    for i in range(10):
        code |= ((x >> i) & 1) << (2 * i + 1) | ((y >> i) & 1) << (2 * i)
    return "".join(GEOHASH_ALPHABET[(code >> (15 - 5 * k)) & 31] for k in range(4))


def near_edge(lat: float, lng: float) -> bool:
    fx = (lng + 180.0) / 360.0 * 1024.0
    fy = (lat + 90.0) / 180.0 * 1024.0
    return min(abs(fx - round(fx)), abs(fy - round(fy))) < 1e-6


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.floats(-90, 89.9999), st.floats(-180, 179.9999)), min_size=1, max_size=200))
def test_geohash_matches_definition(spark, pts):
    df = spark.createDataFrame(pts, "lat double, lng double")
    got = [r.g for r in df.select(geohash("lat", "lng").alias("g")).collect()]
    assert got == [formula_geohash(a, b) for a, b in pts]
    assert all(g == bisect_geohash(a, b) for g, (a, b) in zip(got, pts) if not near_edge(a, b))


def test_geohash_decode_round_trip(spark):
    df = spark.createDataFrame([("u4pr",), ("0000",), ("zzzz",), ("ezs4",)], "g string")
    x, y = cell_xy(cell_code("g"))
    back = df.select("g", geohash_of_xy(x, y).alias("b")).collect()
    assert all(r.g == r.b for r in back)


def test_night_offsets_and_types(spark):
    df = spark.createDataFrame([(3,), (1,), (0,), (-2,), (None,), (31,)], "n int")
    rows = df.select("n", night_offsets("n").alias("o"), stay_type("n").alias("t")).collect()
    got = {r.n: (r.o, r.t) for r in rows}
    assert got[3] == ([0, 1, 2], "standard_stay") and got[1] == ([0], "short_stay")
    assert got[0] == ([], "erroneous_data") and got[-2] == ([], "erroneous_data")
    assert got[None] == ([], "erroneous_data") and got[31][1] == "erroneous_data"


def test_hotel_payloads(spark):
    # Payloads are made up for the test: numbers, escapes, truncation, a non-object.
    payloads = [
        '{"Id": "7", "Name": "Caf\\u00e9 \\"One\\"", "Latitude": 23.0110, "Longitude": -1e3, "Geohash": null}',
        '{"Id": " 8", "Name": "  Spaced\\t", "City": "Zürich"}',
        '{"Id": "9", "Name": "Cut',
        '[1, 2]',
        '{"id": "10", "Name": "lower-case key"}',
    ]
    df = spark.createDataFrame([(bytearray(p.encode()),) for p in payloads], "value binary")
    rows = decode_hotel_messages(df).collect()
    assert rows[0].hotel_id == "7" and rows[0].hotel_name == 'Café "One"'
    assert rows[0].latitude == "23.0110" and rows[0].longitude == "-1e3" and rows[0].geohash is None
    assert rows[1].hotel_id == " 8" and rows[1].hotel_name == "  Spaced\t" and rows[1].city == "Zürich"
    assert all(v is None for v in rows[2]) and all(v is None for v in rows[3])
    assert rows[4].hotel_id is None and rows[4].hotel_name == "lower-case key"


def test_weather_payloads(spark):
    # Payloads are made up for the test.
    payloads = [
        json.dumps({"geohash": "9kns", "lat": 23.3, "lng": 1, "avg_tmpr_c": "-2.2", "avg_tmpr_f": 28.0,
                    "wthr_date": "2015-01-01", "year": "2015", "month": "01", "day": "01"}),
        '{"geohash": "9kns", "avg_tmpr_c": "NaN", "lat": null',
    ]
    df = spark.createDataFrame([(bytearray(p.encode()),) for p in payloads], "value binary")
    rows = decode_weather_messages(df).collect()
    assert rows[0].temp_c is None and rows[0].temp_f == 28.0 and rows[0].lng == 1.0 and rows[0].geohash == "9kns"
    assert all(v is None for v in rows[1])
    assert not any(isinstance(v, float) and math.isnan(v) for v in rows[0])
