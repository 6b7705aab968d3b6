"""The jobs run by name from the command line and write their outputs."""

from __future__ import annotations

import os
import shutil

from rowcompare import diff_rows, rows_of
from staylens.plans import cli, queries as Q
from staylens.sources.sinks import read_report_csv


def test_cleanup_and_stay_report(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    common = ["--bookings", f"{folder}/bookings.parquet", "--hotel-dump", f"{folder}/hotel_topic.parquet"]
    cli.run(["booking_cleanup", *common, "--output", f"{tmp_path}/clean"], spark)
    assert {p for p in os.listdir(f"{tmp_path}/clean") if p.startswith("year=")} >= {"year=Unknown"}
    assert spark.read.parquet(f"{tmp_path}/clean").count() == Q.booking_cleanup(spark, folder).count()
    cli.run(["stay_statistics", *common, "--weather", f"{folder}/weather_readings.parquet", "--output", f"{tmp_path}/report"], spark)
    expected = Q.stay_statistics(spark, folder)
    back = read_report_csv(spark, f"{tmp_path}/report", expected.schema)
    assert diff_rows(rows_of(back.collect()), rows_of(expected.collect())) is None


def test_streaming_job_once(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    incoming = f"{tmp_path}/incoming"
    os.makedirs(incoming)
    shutil.copyfile(f"{folder}/bookings.parquet", f"{incoming}/part-0.parquet")
    cli.run(["invalid_hotels_stream", "--bookings", incoming, "--output", f"{tmp_path}/out",
             "--checkpoint", f"{tmp_path}/ck", "--once"], spark)
    from staylens.streaming.tables import current_buckets

    got = rows_of(current_buckets(spark, f"{tmp_path}/out/invalid").collect())
    assert diff_rows(got, rows_of(Q.find_invalid_hotels(spark, folder).collect())) is None


def test_stay_report_stream_once(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    cli.run(["stay_statistics_incremental", "--bookings", f"{folder}/bookings.parquet*", "--hotel-dump", f"{folder}/hotel_topic.parquet*",
             "--weather", f"{folder}/weather_readings.parquet*", "--output", f"{tmp_path}/out", "--checkpoint", f"{tmp_path}/ck", "--once"], spark)
    from staylens.streaming.tables import latest_version

    got = rows_of(latest_version(spark, f"{tmp_path}/out/report").collect())
    assert diff_rows(got, rows_of(Q.stay_statistics(spark, folder).collect())) is None
