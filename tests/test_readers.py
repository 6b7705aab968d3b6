"""Readers of files that differ in their columns."""

from __future__ import annotations

from staylens.sources.readers import read_weather


def test_weather_files_with_differing_columns(spark, tmp_path):
    """Columns are matched by name: order doesn't matter, a missing one reads NULL, an unknown one is left out."""
    spark.createDataFrame(
        [(10.40744, 57.64911, 50.0, 10.0, "2020-01-01")], "lng double, lat double, avg_tmpr_f double, avg_tmpr_c double, wthr_date string"
    ).write.parquet(f"{tmp_path}/weather/part=1")
    spark.createDataFrame(
        [("2020-01-02", 12.5, 57.64911, 10.40744, "x")], "wthr_date string, avg_tmpr_c double, lat double, lng double, station string"
    ).write.parquet(f"{tmp_path}/weather/part=2")
    found = read_weather(spark, f"{tmp_path}/weather")
    assert "station" not in found.columns and "year" in found.columns
    rows = sorted((r.weather_date, r.lat, r.lng, r.temp_f, r.temp_c, r.year, r.geohash) for r in found.collect())
    assert rows == [
        ("2020-01-01", 57.64911, 10.40744, 50.0, 10.0, None, "u4pr"),
        ("2020-01-02", 57.64911, 10.40744, None, 12.5, None, "u4pr"),
    ]
