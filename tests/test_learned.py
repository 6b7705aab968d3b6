"""Learned and filled views: held-out accuracy, robust scores, brute-force gap filling."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from staylens.ml.stays import predict_stay_length, score_hotels
from staylens.operators import bookings as B
from staylens.operators.spatial import fill_daily_gaps
from staylens.plans import tables as T


def test_prediction_learns_from_features(spark, data_dir):
    """On made-up bookings whose channel decides the length of stay, held-out rows are predicted right."""
    repaired = B.repaired_bookings(T.bookings(spark, os.path.join(data_dir, "sf0.001")))
    dated = repaired.where("booking_id is not null and check_in is not null")
    channel = F.pmod(F.xxhash64("booking_id", F.lit("channel")), F.lit(3)).cast("int")
    nights = F.element_at(F.array(F.lit(1), F.lit(4), F.lit(10)), F.col("channel") + 1)
    made_up = dated.withColumn("channel", channel).withColumn("check_out", F.date_add("check_in", nights))
    rows = predict_stay_length(made_up).select("stay_type", "predicted_stay_type").collect()
    assert len(rows) > 100
    assert sum(r.stay_type == r.predicted_stay_type for r in rows) > 0.95 * len(rows)


def test_hotel_scores(spark):
    # Made-up bookings: three ordinary hotels and one with a burst of volume and long gaps.
    rows = []
    for h in (1, 2, 3):
        rows += [(h, f"2016-01-{d:02d}") for d in range(1, 29, 3)]
    rows += [(9, "2016-01-01")] * 200 + [(9, "2016-06-01"), (9, "2017-06-01")]
    df = spark.createDataFrame(rows, "hotel_id long, s string").select(
        "hotel_id", F.to_date("s").alias("check_in"), F.to_date("s").alias("check_out")
    )
    scores = {r.hotel_id: r.score for r in score_hotels(df).collect()}
    assert set(scores) == {1, 2, 3, 9}
    assert scores[9] > max(scores[h] for h in (1, 2, 3))


def test_fill_daily_gaps_brute_force(spark):
    # Made-up daily means: cell u4pr misses 2020-01-02, which its neighbour u4pq has; u4pr misses
    # 2020-01-03 everywhere, so its January mean fills it.
    daily = spark.createDataFrame(
        [("u4pr", "2020-01-01", 10.0), ("u4pr", "2020-01-04", 20.0), ("u4pq", "2020-01-02", 4.0), ("zzzz", "2020-01-02", 99.0)],
        "geohash string, weather_date string, temp_c double",
    )
    got = {(r.geohash, r.weather_date): (r.temp_c, r.source) for r in fill_daily_gaps(daily).collect()}
    assert got[("u4pr", "2020-01-01")] == (10.0, "observed")
    assert got[("u4pr", "2020-01-02")] == (4.0, "neighbours")
    assert got[("u4pr", "2020-01-03")] == (15.0, "season")
    assert got[("u4pr", "2020-01-04")] == (20.0, "observed")
    assert got[("u4pq", "2020-01-02")] == (4.0, "observed")
    assert len([k for k in got if k[0] == "u4pr"]) == 4
    # u4pp has no station; it lies next to both u4pq and u4pr.
    assert got[("u4pp", "2020-01-01")] == (10.0, "neighbours")
    assert got[("u4pp", "2020-01-03")][1] == "neighbours_season"


def test_fill_daily_gaps_without_readings(spark):
    assert fill_daily_gaps(spark.createDataFrame([], "geohash string, weather_date string, temp_c double")).count() == 0
