"""Hotel recommendations for searches, learned from what guests booked before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import saved_table

HISTORY_UNTIL = "2017-01-01"
HOTELS = 5


def _top(rows: DataFrame, keys: list[str], score: str, k: int) -> DataFrame:
    """Per key the k hotels with the highest score (ties: smaller id), as an array of (less, hotel_id)."""
    ordered = F.struct((-F.col(score)).alias("less"), "hotel_id")
    return rows.groupBy(*keys).agg(F.slice(F.array_sort(F.collect_list(ordered)), 1, k).alias("hotels"))


def recommend_hotels(searches: DataFrame, until: str = HISTORY_UNTIL, k: int = HOTELS) -> DataFrame:
    """(id, rank, hotel_id): the k likeliest hotels for each search from ``until`` on.

    Earlier searches are the history. A guest books a hotel again with a chance
    that is learned from it: how often two bookings of one guest at one
    destination name the same hotel. With the rest, the guest chooses like
    everyone who goes there. Where that gives fewer than k hotels, those booked
    most often anywhere follow. Neither the hotel nor the check-out of a new
    search is read.
    """
    place = F.col("srch_destination_id").alias("place")
    history = searches.where((F.col("date_time") < until) & F.col("hotel_id").isNotNull())
    booked = history.groupBy("user_id", place, "hotel_id").agg(F.count(F.lit(1)).alias("n"))
    booked = saved_table(booked, "booked-hotels")
    at_place = booked.groupBy("place", "hotel_id").agg(F.sum("n").alias("n"))
    at_place = saved_table(at_place.where("place is not null"), "hotels-of-destinations")
    overall = booked.groupBy("hotel_id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "hotel_id").limit(k).collect()

    visits = booked.where("place is not null").groupBy("user_id", "place").agg(F.sum("n").alias("visits"), F.sum(F.expr("n * (n - 1)")).alias("same"))
    loyalty = visits.agg(F.sum("same") / F.nullif(F.sum(F.expr("visits * (visits - 1)")), F.lit(0))).first()[0] or 0.0

    sums = at_place.groupBy("place").agg(F.sum("n").alias("total"))
    popular = at_place.join(sums, "place").select("place", "hotel_id", ((1 - loyalty) * F.col("n") / F.col("total")).alias("chance"))
    own = booked.join(visits.select("user_id", "place", "visits"), ["user_id", "place"]).join(popular, ["place", "hotel_id"])
    own = own.withColumn("chance", F.col("chance") + loyalty * F.col("n") / F.col("visits"))

    new = searches.where(F.col("date_time") >= until).select("id", "user_id", place)
    for_guest = _top(own, ["user_id", "place"], "chance", k).withColumnRenamed("hotels", "own")
    for_place = _top(popular, ["place"], "chance", k).withColumnRenamed("hotels", "popular")
    found = new.join(for_guest, ["user_id", "place"], "left").join(for_place, "place", "left")
    none = F.array().cast("array<struct<less:double,hotel_id:bigint>>")
    # A hotel in both lists comes first with its higher chance, that for the guest.
    likely = F.array_sort(F.concat(F.coalesce("own", none), F.coalesce("popular", none)))
    rest = F.array(*[F.lit(r.hotel_id) for r in overall]).cast("array<bigint>")
    hotels = F.slice(F.array_distinct(F.concat(F.transform(likely, lambda h: h["hotel_id"]), rest)), 1, k)
    return found.select("id", F.posexplode(hotels).alias("pos", "hotel_id")).select("id", (F.col("pos") + 1).alias("rank"), "hotel_id")
