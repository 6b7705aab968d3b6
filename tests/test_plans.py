"""Plan shape: no Python evaluation, no Cartesian products, pruned scans."""

from __future__ import annotations

import os

import pytest

from staylens.plans import queries as Q

# Queries that use a scalar subquery bound, whose plan text prints a subquery.
QUERIES = [
    "booking_cleanup", "stay_statistics", "stay_statistics_by_dates", "idle_days", "find_invalid_hotels",
    "mean_stay_temperature", "mean_stay_temperature_by_dates", "nearest_weather_fill", "weather_prefix_fallback",
    "hotel_night_occupancy", "count_stay_types", "approx_top_hotels_by_nights", "hotel_registry_upsert",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    text = plan_text(getattr(Q, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan has {bad}"


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = Q.find_invalid_hotels(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    scans = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scans and all("user_id" not in s and "date_time" not in s for s in scans)


def test_stay_report_aggregates_before_joining(spark, data_dir):
    from staylens.plans import stays, tables as T

    folder = os.path.join(data_dir, "sf0.001")
    pre = stays.warm_stay_counts(T.bookings(spark, folder), T.hotels(spark, folder), T.readings(spark, folder))
    text = pre._jdf.queryExecution().optimizedPlan().toString()
    # The booking-side aggregate sits below the joins in the optimized plan.
    assert text.rfind("Aggregate") > text.find("Join")


def test_occupancy_never_expands_stays_before_adding_up(spark, data_dir):
    text = plan_text(Q.hotel_night_occupancy(spark, os.path.join(data_dir, "sf0.001")))
    # The plan is printed from the last step to the first: nights come after all sums.
    assert text.index("explode(sequence(") < text.index("Aggregate")
    assert text.count("explode(sequence(") == 1 and "Aggregate" not in text[: text.index("explode(sequence(")]


def test_bookings_are_not_sorted_to_join_hotels(spark, data_dir):
    text = plan_text(Q.enrich_with_hotels(spark, os.path.join(data_dir, "sf0.001")))
    assert "ShuffledHashJoin" in text and "Sort" not in text.replace("SortAggregate", "")
