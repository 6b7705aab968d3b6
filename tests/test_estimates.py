"""Estimates against exact answers, and the literal night-by-day pairing against the shortcut."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from staylens.plans import queries as Q


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_guests_within_bound(spark, folder):
    est = Q.approx_distinct_guests_by_hotel(spark, folder)
    b = spark.read.parquet(f"{folder}/bookings.parquet").where(F.col("hotel_id").isNotNull() & F.col("user_id").isNotNull())
    exact = b.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("d"))
    rows = est.join(exact, "hotel_id", "full").collect()
    assert all(r.bookings == r.n for r in rows)
    assert all(abs(r.guests - r.d) <= max(0.05 * r.d, 2) for r in rows)


def _rank_ok(values: list, got, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    slack = max(0.01 * n, 1)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= slack for r in ranks)


def test_nights_quantiles(spark, folder):
    est = {(r.country, r.city): r for r in Q.approx_nights_quantiles_by_city(spark, folder).collect()}
    clean = Q.booking_cleanup(spark, folder).select("country", "city", F.datediff("check_out", "check_in").alias("n"))
    groups = {}
    for r in clean.where(F.col("n") >= 1).collect():
        groups.setdefault((r.country, r.city), []).append(r.n)
    assert set(groups) == set(est)
    for k, vals in groups.items():
        assert est[k].bookings == len(vals)
        assert _rank_ok(vals, est[k].median_nights, 0.5) and _rank_ok(vals, est[k].p90_nights, 0.9)


def test_cell_temperature_quantiles(spark, folder):
    est = {r.geohash: r for r in Q.approx_cell_temperature_quantiles(spark, folder).collect()}
    groups = {}
    for r in Q.read_weather_merged(spark, folder).where(F.col("geohash").isNotNull() & F.col("temp_c").isNotNull()).collect():
        groups.setdefault(r.geohash, []).append(r.temp_c)
    assert set(groups) == set(est)
    for k, vals in groups.items():
        assert est[k].readings == len(vals)
        assert all(_rank_ok(vals, getattr(est[k], c), q) for c, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)))


def test_top_hotels(spark, folder):
    got = {r.hotel_id: r.nights for r in Q.approx_top_hotels_by_nights(spark, folder).collect()}
    rep = Q.repair_date_order(spark, folder).select("hotel_id", F.datediff("check_out", "check_in").alias("n"))
    exact = {
        r.hotel_id: r.s
        for r in rep.where(F.col("hotel_id").isNotNull() & (F.col("n") >= 1)).groupBy("hotel_id").agg(F.sum("n").alias("s")).collect()
    }
    total = sum(exact.values())
    assert all(h in got for h, s in exact.items() if s > 0.005 * total)
    assert all(exact[h] > 0.004 * total and abs(n - exact[h]) <= 0.001 * total for h, n in got.items())


def test_literal_pairing_equals_shortcut(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    literal = (
        Q.join_cell_weather(spark, small)
        .where(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.min("nights").alias("nights"), F.avg("temp_c").alias("c"), F.avg("temp_f").alias("f"))
    )
    short = {r.booking_id: r for r in Q.mean_stay_temperature(spark, small).collect()}
    rows = literal.collect()
    assert len(rows) == len(short)
    for r in rows:
        s = short[r.booking_id]
        assert r.nights == s.nights
        for a, b in ((r.c, s.temp_c), (r.f, s.temp_f)):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
