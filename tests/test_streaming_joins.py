"""Search sessions and arrival weather, fed late and in turns and restarted between, equal a plain computation."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from rowcompare import diff_rows, duck, rows_of
from staylens.operators.hotels import hotel_registry
from staylens.plans import reference_sql as RS
from staylens.plans import tables as T
from staylens.sources.readers import read_bookings_stream, read_topic_stream
from staylens.streaming.arrivals import current_arrivals, start_arrival_weather
from staylens.streaming.sessions import current_sessions, start_search_sessions

NOW = {"availableNow": True}


def put(rows, folder, name):
    """Add rows to a folder as one more file."""
    rows.coalesce(1).write.parquet(f"{folder}-{name}")
    os.makedirs(folder, exist_ok=True)
    for file in os.listdir(f"{folder}-{name}"):
        if file.endswith(".parquet"):
            os.link(f"{folder}-{name}/{file}", f"{folder}/{name}.parquet")


def slices(rows, time, parts, late_days):
    """Rows in the order of a time column, but each up to so many days late, in equal parts."""
    late = F.pmod(F.xxhash64(*rows.columns), F.lit(late_days)) * 86400
    order = rows.select("*", (F.unix_seconds(time) + late).alias("_at"))
    cuts = [float("-inf"), *order.approxQuantile("_at", [i / parts for i in range(1, parts)], 0.0), float("inf")]
    return [order.where((F.col("_at") > a) & (F.col("_at") <= b)).drop("_at") for a, b in zip(cuts, cuts[1:])]


def plain_sessions(rows):
    found = []
    for user in {r[0] for r in rows}:
        times = sorted(((t, place) for u, t, place in set(rows) if u == user), key=lambda x: x[0])
        session = []
        for t, place in times:
            if session and t - session[-1][0] > dt.timedelta(minutes=30):
                found.append((user, session))
                session = []
            session = [*session, (t, place)]
        found.append((user, session))
    return {(u, str(s[0][0]), str(s[-1][0]), len(s), len({p for _, p in s} - {None})) for u, s in found}


def test_sessions_of_late_searches(spark, tmp_path):
    rng = random.Random(3)
    # Made-up searches: breaks around 30 minutes, long sessions past midnight and the end of a month, exact repeats.
    rows, t = [], dt.datetime(2016, 1, 30, 20)
    for _ in range(500):
        t += dt.timedelta(seconds=rng.choice([0, 60, 900, 1799, 1800, 1801, 5400]))
        rows += [(rng.choice([1, 1, 1, 2]), t, rng.choice([None, 5, 6, 7]))] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    folder, sink = f"{tmp_path}/in", f"{tmp_path}/out"
    schema = "user_id long, date_time string, srch_destination_id int"
    odd = [(1, "n/a", 5), (2, "2016-02-30 10:00:00", 5)]
    for i in range(3):
        part = [(u, str(t), p) for u, t, p in rows[i::3]]
        put(spark.createDataFrame(part + odd + part[:3], schema), folder, str(i))
        query = start_search_sessions(read_bookings_stream(spark, folder), sink, f"{tmp_path}/checkpoint", NOW)
        query.awaitTermination()
        done = [r for k in range(i + 1) for r in rows[k::3]]
        assert {tuple(r) for r in current_sessions(spark, sink).collect()} == plain_sessions(done)


def test_searches_and_repeats_count_however_late(spark, tmp_path):
    # Made-up searches; the second file comes half a year late and repeats one of the first.
    folder, sink = f"{tmp_path}/in", f"{tmp_path}/out"
    first = [(1, "2016-01-01 10:00:00", 5), (1, "2016-09-01 10:00:00", 5)]
    for name, rows in (("0", first), ("1", [(1, "2016-01-01 10:20:00", 6), first[0]])):
        put(spark.createDataFrame(rows, "user_id long, date_time string, srch_destination_id int"), folder, name)
        start_search_sessions(read_bookings_stream(spark, folder), sink, f"{tmp_path}/checkpoint", NOW).awaitTermination()
    assert {tuple(r) for r in current_sessions(spark, sink).collect()} == {
        (1, "2016-01-01 10:00:00", "2016-01-01 10:20:00", 2, 2), (1, "2016-09-01 10:00:00", "2016-09-01 10:00:00", 1, 1)
    }


def test_bookings_and_weather_in_turns(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    bookings = spark.read.parquet(f"{source}/bookings.parquet")
    weather = spark.read.parquet(f"{source}/weather_topic.parquet")
    booked = slices(bookings, F.to_timestamp("date_time"), 3, 50)
    readings = slices(weather, F.col("timestamp"), 3, 10)
    sink, rooms, sky = (f"{tmp_path}/{n}" for n in ("out", "bookings", "weather"))
    put(booked[0].limit(0), rooms, "none")
    put(readings[0].limit(0), sky, "none")
    registry = hotel_registry(T.hotel_topic(spark, source))
    for side, rows, name in (
        (rooms, booked[0], "0"), (sky, readings[0], "0"), (sky, readings[1], "1"), (rooms, booked[1], "1"), (rooms, booked[2], "2"), (sky, readings[2], "2")
    ):
        put(rows, side, name)
        query = start_arrival_weather(
            read_bookings_stream(spark, rooms), read_topic_stream(spark, dump_path=sky), registry, sink, f"{tmp_path}/checkpoint", NOW
        )
        query.awaitTermination()
    got = rows_of(current_arrivals(spark, sink).collect())
    assert len(got) > 20
    assert diff_rows(got, rows_of(duck(source).sql(RS.ARRIVAL_WEATHER_STREAM).fetchall())) is None
