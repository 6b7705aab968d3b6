"""Small cases of exclusion, date repair, year labels, message decoding and report files. All rows are made up."""

from __future__ import annotations

import datetime as dt

from staylens.functions.messages import decode_object
from staylens.operators import bookings as B
from staylens.operators import gaps as G
from staylens.operators.hotels import hotel_message_quarantine
from staylens.sources.sinks import read_report_csv, write_report_csv


def test_exclusion_keeps_null_hotels_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "a"), (7, "b"), (7, "b"), (8, "c")], "hotel_id long, note string")
    invalid = spark.createDataFrame([(8,), (8,), (None,)], "hotel_id long")
    assert sorted(r.note for r in G.exclude_invalid_hotels(rows, invalid).collect()) == ["a", "b", "b"]


def test_gaps_with_missing_and_equal_dates(spark):
    raw = spark.createDataFrame(
        [(1, None, "2016-03-04", 5), (2, "2016-03-01", "2016-03-01", 5), (3, "2016-03-01", "2016-03-02", 5), (4, None, None, 5)],
        "booking_id long, check_in string, check_out string, hotel_id long",
    )
    out = {r.booking_id: (r.check_in, r.prev_check_in, r.idle_days) for r in G.idle_days(B.repaired_bookings(raw)).collect()}
    day = dt.date(2016, 3, 1)
    assert out == {1: (None, None, None), 2: (day, None, None), 3: (day, day, 0), 4: (None, None, None)}


def test_year_of_unpadded_and_mistyped_dates(spark):
    df = spark.createDataFrame([(1, "2017-4-9"), (2, "2107-04-09"), (3, "2017-04-09T")], "id long, date string")
    assert {r.id: r.year for r in B.label_year(df, "date").collect()} == {1: "2017", 2: "2107", 3: "Unknown"}


def test_only_a_single_object_is_decoded(spark):
    texts = ['{"Id":"7"}', '{"Id":"7"} xyz', '{"Id":"7"}{"Id":"8"}', '{"Id":"7"},{"Id":"8"}', '{"Id":"7"}]', '{"Meta":{"Id":5},"Id":"7"}', ' {"Id": 7.10} ', "[7]"]
    df = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(texts)], "n int, value binary")
    got = {r.n: r.id for r in decode_object(df, "value", {"Id": "id"}, keep=("n",)).collect()}
    assert got == {0: "7", 1: None, 2: None, 3: None, 4: None, 5: "7", 6: "7.10", 7: None}


def test_report_keeps_line_breaks_in_names(spark, tmp_path):
    report = spark.createDataFrame([("a\r\nb", 1), ("c\rd", 2), ("e\nf", 3)], "name string, n int")
    write_report_csv(report, f"{tmp_path}/report")
    assert sorted(read_report_csv(spark, f"{tmp_path}/report", report.schema).collect()) == sorted(report.collect())


def test_text_after_an_object_makes_a_message_invalid(spark):
    bad = ['{"Id":"7"},0] junk', '{"Id":"7"}] junk', '{"Id":"7"},0]', '{"Id":"7"} {"Id":"8"}', '{"Id":"7"}]', '{"Id":"7"},{"a":[0]}']
    df = spark.createDataFrame([(t.encode(), 0, n, dt.datetime(2020, 1, 1)) for n, t in enumerate(bad)], "value binary, partition int, offset long, timestamp timestamp")
    assert [r.id for r in decode_object(df, "value", {"Id": "id"}).collect()] == [None] * len(bad)
    assert {r.reason for r in hotel_message_quarantine(df).collect()} == {"malformed"}


def test_members_keep_their_own_text(spark):
    texts = {
        '{"Meta":{"Id":7},"Id":"7.0"}': "7.0",
        '{"Meta":{"Id":5},"Id":7.10}': "7.10",
        '{"Id":7.10,"Meta":[{"x":{"Id":7.100}}]}': "7.10",
        '{"a}":"{\\"Id\\":7.100,","b":{"Id":1},"Id" : 7.10 }': "7.10",
        '{"Name":"Id","b":{},"Id":1e2}': "1e2",
        '{"b":{"Id":7},"Id":[1]}': "[1]",
        '{"Id":"[x]{y}"}': "[x]{y}",
        '{"b":{"Id":7}}': None,
    }
    df = spark.createDataFrame([(t.encode(), t) for t in texts], "value binary, text string")
    assert {r.text: r.id for r in decode_object(df, "value", {"Id": "id"}, keep=("text",)).collect()} == texts
