"""What streaming jobs carry along and how they are spread."""

from __future__ import annotations

import os
from types import SimpleNamespace

from staylens.plans import streams
from staylens.streaming import arrivals, jobs


def recorded(monkeypatch, name):
    """The columns of the rows that a step of the jobs is given."""
    seen, step = [], getattr(jobs, name)
    monkeypatch.setattr(jobs, name, lambda rows, *more: seen.append(rows.columns) or step(rows, *more))
    return seen


def test_jobs_without_state_keep_the_number_of_partitions(spark):
    key, seen = "spark.sql.shuffle.partitions", []
    query = SimpleNamespace(awaitTermination=lambda: None, exception=lambda: None)
    before = spark.conf.get(key)
    spark.conf.set(key, "31")
    try:
        streams._run(spark, "none", lambda *_: seen.append(spark.conf.get(key)) or query, None)
    finally:
        spark.conf.set(key, before)
    assert seen == ["31"]


def test_cleanup_joins_bookings_with_hotels_once(spark, data_dir, monkeypatch):
    seen = recorded(monkeypatch, "exclude_invalid_hotels")
    assert streams.booking_cleanup_incremental(spark, os.path.join(data_dir, "sf0.001")).count()
    assert seen and all("booking_id" not in columns for columns in seen)


def test_stay_report_carries_only_what_it_needs(spark, data_dir, monkeypatch):
    seen = recorded(monkeypatch, "stay_counts")
    assert streams.stay_statistics_incremental(spark, os.path.join(data_dir, "sf0.001")).count()
    assert seen and all(set(columns) == {"booking_id", "hotel_id", "check_in", "check_out", "children"} for columns in seen)


def test_arrivals_are_joined_adaptively(spark, data_dir, monkeypatch):
    seen, write = {}, arrivals.write_batch

    def recording(table, path, *more, **options):
        conf = table.sparkSession.conf
        seen[path.rpartition("/")[2]] = (conf.get("spark.sql.adaptive.enabled"), conf.get("spark.sql.shuffle.partitions"))
        write(table, path, *more, **options)

    monkeypatch.setattr(arrivals, "write_batch", recording)
    assert streams.arrival_weather_stream(spark, os.path.join(data_dir, "sf0.001")).count()
    expected = ("true", spark.conf.get("spark.sql.shuffle.partitions"))
    assert {name: seen[name] for name in ("bookings", "weather", "arrivals")} == dict.fromkeys(("bookings", "weather", "arrivals"), expected)
