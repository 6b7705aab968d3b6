"""Writers replace their target and read back exactly."""

from __future__ import annotations

import datetime as dt

from staylens.operators.reports import stay_report_columns
from staylens.sources.sinks import read_by_year, read_report_csv, write_by_year, write_report_csv


def test_by_year_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(1, dt.date(2016, 5, 4), "2016"), (2, None, "Unknown"), (2, None, "Unknown"), (3, dt.date(2107, 1, 1), "2107")],
        "booking_id long, check_in date, year string",
    )
    path = f"{scratch}/by_year"
    write_by_year(df, path)
    write_by_year(df.limit(0).unionByName(df), path)
    back = read_by_year(spark, path, df.schema)
    assert back.schema["year"].dataType.simpleString() == "string"
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    import os
    assert sorted(p for p in os.listdir(path) if p.startswith("year=")) == ["year=2016", "year=2107", "year=Unknown"]


def test_report_csv_round_trip(spark, scratch):
    # Hotel names are made up for the test and hold the characters a CSV must carry.
    names = ["  Outer spaces  ", 'Quote "inside"', "Comma, Inc", "Tab\there", "Zürich 東京", "", "back\\slash\"", "line\nbreak"]
    summary = spark.createDataFrame(
        [(n, i % 2 == 0, 1, 2, 3, 4, 5, "long_stay") for i, n in enumerate(names)],
        "hotel_name string, with_children boolean, short_stay long, standard_stay long, "
        "standard_extended_stay long, long_stay long, erroneous_data long, most_popular_stay_type string",
    )
    report = stay_report_columns(summary)
    path = f"{scratch}/report"
    write_report_csv(report, path)
    back = read_report_csv(spark, path, report.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))
    first = open(next(f"{path}/{p}" for p in __import__("os").listdir(path) if p.endswith(".csv"))).readline()
    assert not first.startswith("name,")
