"""Streaming jobs fed in several arrivals, restarted between them, equal the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rowcompare import diff_rows, rows_of
from staylens.operators.bookings import repaired_bookings
from staylens.operators.gaps import find_invalid_hotels
from staylens.plans import cleanup, queries as Q, stays, streams, tables as T
from staylens.sources.readers import AVRO_FORMAT, read_bookings_stream, read_topic_stream, read_weather_stream
from staylens.streaming import jobs
from staylens.streaming.tables import BATCH_COL, current_buckets, latest_per_key, latest_version

AVAILABLE_NOW = {"availableNow": True}


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _arrivals(spark, src, out_dir, parts):
    """Split a table into ``parts`` files by a hash of each row, newest rows first in the last file."""
    df = spark.read.parquet(src).withColumn("_part", F.pmod(F.xxhash64(*spark.read.parquet(src).columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        p = f"{out_dir}/arrival-{i}"
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(spark, start, make_stream, arrivals, folder, sink, checkpoint, *extra):
    """Move arrivals into ``folder`` one by one, running (and so restarting) the query after each."""
    os.makedirs(folder, exist_ok=True)
    for i, src in enumerate(arrivals):
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(folder, f"{i:03d}-{name}"))
        q = start(make_stream(), *extra, sink, checkpoint, AVAILABLE_NOW)
        q.awaitTermination()
        assert q.exception() is None


def _same(a, b):
    assert diff_rows(rows_of(a.collect()), rows_of(b.collect())) is None


def test_invalid_hotels_stream(spark, small, tmp_path):
    arrivals = _arrivals(spark, f"{small}/bookings.parquet", tmp_path, 3)
    folder, sink = f"{tmp_path}/in", f"{tmp_path}/out"
    _feed(spark, jobs.start_invalid_hotels, lambda: read_bookings_stream(spark, folder), arrivals, folder, sink,
          f"{tmp_path}/ck")
    _same(current_buckets(spark, f"{sink}/invalid"), find_invalid_hotels(repaired_bookings(T.bookings(spark, small))))


def test_booking_cleanup_incremental(spark, small, tmp_path):
    arrivals = _arrivals(spark, f"{small}/bookings.parquet", tmp_path, 3)
    folder, sink = f"{tmp_path}/in", f"{tmp_path}/out"
    _feed(spark, jobs.start_booking_cleanup_incremental, lambda: read_bookings_stream(spark, folder), arrivals,
          folder, sink, f"{tmp_path}/ck", lambda s: T.hotel_topic(s, small))
    expected = cleanup.clean_bookings(T.bookings(spark, small), T.hotels(spark, small))
    _same(current_buckets(spark, f"{sink}/clean").select(*expected.columns), expected)


def test_a_batch_replaces_only_its_buckets(spark, small, tmp_path):
    """After all bookings, a second file brings one valid hotel a gap that makes it invalid."""
    bookings = T.bookings(spark, small)
    clean = cleanup.clean_bookings(bookings, T.hotels(spark, small))
    hotel, last = clean.groupBy("hotel_id").agg(F.max("check_in").cast("string")).orderBy("hotel_id").first()
    dates = {c: F.date_add(F.lit(last).cast("date"), n).cast("string") for c, n in (("srch_ci", 10), ("srch_co", 11))}
    raw = spark.read.parquet(f"{small}/bookings.parquet")
    late = raw.where(F.col("hotel_id") == hotel).limit(1).withColumns(dates).select(raw.columns)
    raw.coalesce(1).write.parquet(f"{tmp_path}/first")
    late.coalesce(1).write.parquet(f"{tmp_path}/second")
    folder, sink = f"{tmp_path}/in", f"{tmp_path}/out"
    _feed(spark, jobs.start_booking_cleanup_incremental, lambda: read_bookings_stream(spark, folder), [f"{tmp_path}/first", f"{tmp_path}/second"],
          folder, sink, f"{tmp_path}/ck", lambda s: T.hotel_topic(s, small))
    versions = latest_version(spark, f"{sink}/clean/versions").first()["versions"]
    assert sorted(versions.values())[-2:] == [0, 1]
    _same(current_buckets(spark, f"{sink}/clean").select(*clean.columns), clean.where(F.col("hotel_id") != hotel))


def test_booking_dedup_stream(spark, small, tmp_path):
    arrivals = _arrivals(spark, f"{small}/bookings.parquet", tmp_path, 2)
    folder, sink = f"{tmp_path}/in", f"{tmp_path}/out"
    _feed(spark, jobs.start_booking_dedup, lambda: read_bookings_stream(spark, folder), arrivals, folder, sink,
          f"{tmp_path}/ck")
    out = spark.read.parquet(sink).drop(BATCH_COL)
    ids = out.where(F.col("booking_id").isNotNull())
    assert ids.count() == ids.select("booking_id").distinct().count()
    source = T.bookings(spark, small)
    assert ids.count() == source.where(F.col("booking_id").isNotNull()).select("booking_id").distinct().count()
    assert out.where(F.col("booking_id").isNull()).count() == source.where(F.col("booking_id").isNull()).count()


def test_booking_dedup_reads_avro(spark, small, tmp_path):
    raw = spark.read.parquet(f"{small}/bookings.parquet")
    raw.coalesce(1).write.format(AVRO_FORMAT).save(f"{tmp_path}/in")
    stream = read_bookings_stream(spark, f"{tmp_path}/in", "avro")
    jobs.start_booking_dedup(stream, f"{tmp_path}/out", f"{tmp_path}/ck", AVAILABLE_NOW).awaitTermination()
    _same(spark.read.parquet(f"{tmp_path}/out").drop(BATCH_COL), streams.booking_dedup_stream(spark, small))


def _time_arrivals(spark, src, out_dir):
    """Three arrivals in search-time order; rows of the 40 days before the second cut arrive last (late)."""
    df = spark.read.parquet(src)
    ts = F.try_to_timestamp("date_time", F.lit("yyyy-MM-dd HH:mm:ss"))
    t1, t2 = df.select(F.percentile_approx(ts.cast("long"), [0.33, 0.66])).first()[0]
    late_from = t2 - 40 * 86400
    sec = F.coalesce(ts.cast("long"), F.lit(0))
    part = F.when(sec < t1, 0).when((sec >= t2) | (sec >= late_from), 2).otherwise(1)
    paths = []
    for i in range(3):
        p = f"{out_dir}/arrival-{i}"
        df.where(part == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_daily_search_counts_stream(spark, small, tmp_path):
    arrivals = _time_arrivals(spark, f"{small}/bookings.parquet", tmp_path)
    folder, sink = f"{tmp_path}/in", f"{tmp_path}/out"
    _feed(spark, jobs.start_daily_search_counts, lambda: read_bookings_stream(spark, folder), arrivals, folder, sink,
          f"{tmp_path}/ck")
    got = latest_per_key(spark.read.parquet(sink), ["hotel_id", "search_date"])
    b = T.bookings(spark, small).distinct()
    ts = F.try_to_timestamp("date_time", F.lit("yyyy-MM-dd HH:mm:ss"))
    expected = (
        b.where(ts.isNotNull() & F.col("hotel_id").isNotNull())
        .groupBy("hotel_id", F.to_date(ts).alias("search_date"))
        .agg(F.count(F.lit(1)).alias("searches"), F.count_if(F.col("children") > 0).alias("children_searches"))
    )
    _same(got, expected)


def test_stay_report_stream(spark, small, tmp_path):
    """Bookings, hotels and weather arrive in turns; each changes the report by itself."""
    sides = {name: f"{tmp_path}/{name}-in" for name in ("bookings", "hotel_topic", "weather_readings")}
    arrivals = {name: _arrivals(spark, f"{small}/{name}.parquet", f"{tmp_path}/{name}", 2) for name in sides}
    for folder in sides.values():
        os.makedirs(folder)
    sizes = []
    for name, part in (("bookings", 0), ("hotel_topic", 0), ("bookings", 1), ("weather_readings", 0), ("weather_readings", 1), ("hotel_topic", 1)):
        for file in os.listdir(arrivals[name][part]):
            if file.endswith(".parquet"):
                os.link(f"{arrivals[name][part]}/{file}", f"{sides[name]}/{part}-{file}")
        query = jobs.start_stay_report(
            read_bookings_stream(spark, sides["bookings"]), read_topic_stream(spark, dump_path=sides["hotel_topic"]),
            read_weather_stream(spark, sides["weather_readings"]), stays.report_from_counts, f"{tmp_path}/out", f"{tmp_path}/ck", AVAILABLE_NOW,
        )
        query.awaitTermination()
        sizes.append(latest_version(spark, f"{tmp_path}/out/report").count())
    assert sizes[:3] == [0, 0, 0] and 0 < sizes[3] < sizes[5]
    _same(latest_version(spark, f"{tmp_path}/out/report"), Q.stay_statistics(spark, small))


def test_topic_streams(spark, small, tmp_path):
    for table, start, check in [
        ("hotel_topic", jobs.start_hotel_registry, lambda sink: _same(
            current_buckets(spark, sink).drop("partition", "offset"), Q.hotel_registry_upsert(spark, small))),
        ("hotel_topic", jobs.start_hotel_topic_decode, lambda sink: _same(
            spark.read.parquet(sink).drop("partition", "offset", "timestamp"), Q.decode_hotel_messages(spark, small))),
    ]:
        base = f"{tmp_path}/{table}-{start.__name__}"
        arrivals = _arrivals(spark, f"{small}/{table}.parquet", base, 2)
        folder = f"{base}/in"
        _feed(spark, start, lambda: read_topic_stream(spark, dump_path=folder), arrivals, folder, f"{base}/out",
              f"{base}/ck")
        check(f"{base}/out")


def test_search_days_ignore_session_time_zone(spark, small, tmp_path):
    """Search days are wall-clock days of date_time whatever the session time zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = streams.daily_search_counts_stream(spark, small)
        rows = rows_of(got.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    b = T.bookings(spark, small).distinct()
    ok = F.col("date_time").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    expected = (
        b.where(ok & F.col("hotel_id").isNotNull())
        .groupBy("hotel_id", F.to_date(F.substring("date_time", 1, 10)).alias("search_date"))
        .agg(F.count(F.lit(1)).alias("searches"), F.count_if(F.col("children") > 0).alias("children_searches"))
    )
    assert diff_rows(rows, rows_of(expected.collect())) is None
