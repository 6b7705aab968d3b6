"""Hit rate of recommended hotels, what may influence them, and searches without any history."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from staylens.ml.recommendations import HISTORY_UNTIL, recommend_hotels


def by_search(rows):
    found = defaultdict(dict)
    for r in rows.collect():
        found[r.id][r.rank] = r.hotel_id
    return {i: [h for _, h in sorted(ranks.items())] for i, ranks in found.items()}


def test_hit_rate_and_independence(spark, data_dir):
    searches = spark.read.parquet(os.path.join(data_dir, "sf0.1", "search_history.parquet"))
    found = by_search(recommend_hotels(searches))
    rows = searches.collect()
    new = [r for r in rows if r.date_time >= HISTORY_UNTIL]
    assert set(found) == {r.id for r in new} and all(len(set(h)) == 5 for h in found.values())

    booked = defaultdict(Counter)
    for r in rows:
        if r.date_time < HISTORY_UNTIL and r.hotel_id is not None:
            booked[r.srch_destination_id][r.hotel_id] += 1
    popular = {d: sorted(c, key=lambda h: (-c[h], h))[:5] for d, c in booked.items()}
    judged = [r for r in new if r.hotel_id is not None]
    hits = sum(r.hotel_id in found[r.id] for r in judged)
    assert hits >= 1.15 * sum(r.hotel_id in popular.get(r.srch_destination_id, ()) for r in judged)

    is_new = F.col("date_time") >= HISTORY_UNTIL
    changed = searches.withColumn("hotel_id", F.when(~is_new, F.col("hotel_id"))).withColumn("srch_co", F.when(~is_new, F.col("srch_co")))
    assert by_search(recommend_hotels(changed)) == found


def test_little_history(spark):
    schema = "id long, date_time string, user_id long, srch_destination_id long, hotel_id long"
    # Made-up searches: guest 1 returns to hotel 12, everyone else prefers 11.
    old = [(1, 1, 7, 12), (2, 1, 7, 12), (3, 2, 7, 11), (4, 3, 7, 11), (5, 4, 7, 11), (6, 5, 8, 13), (7, 5, None, 14), (8, 5, 8, None)]
    new = [(20, 1, 7, None), (21, 9, 7, 12), (22, 9, 99, None), (23, 9, None, None), (24, 1, 8, None)]
    rows = [(i, "2016-05-01 10:00:00", u, d, h) for i, u, d, h in old] + [(i, "2017-01-01 00:00:00", u, d, h) for i, u, d, h in new]
    found = by_search(recommend_hotels(spark.createDataFrame(rows, schema)))
    assert found == {20: [12, 11, 13, 14], 21: [11, 12, 13, 14], 22: [11, 12, 13, 14], 23: [11, 12, 13, 14], 24: [13, 11, 12, 14]}
    assert by_search(recommend_hotels(spark.createDataFrame(rows[len(old) :], schema))) == {}
    assert by_search(recommend_hotels(spark.createDataFrame(rows[: len(old)], schema))) == {}
