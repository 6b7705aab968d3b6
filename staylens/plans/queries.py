"""Named queries over a folder of input tables.

Each function takes a session and the folder of the raw inputs (see
:mod:`staylens.plans.tables`) and returns a lazy DataFrame. Queries whose
purpose includes writing a folder write under the session's shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import stays as S
from staylens.operators import approx, bookings as B, demand, gaps as G, hotels as H, profiles, reports as R
from staylens.operators import spatial, totals, trips, weather as W
from staylens.plans import cleanup, stays, tables as T
from staylens.session import shared_folder
from staylens.sources import sinks
from staylens.sources.messages import decode_hotel_messages as _decode_hotels
from staylens.sources.messages import decode_weather_messages as _decode_weather
from staylens.sources.readers import read_weather, table_path


# --- sources and sinks -------------------------------------------------------


def read_topic_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every hotel-topic message with the log reader's seven columns."""
    return T.hotel_topic(spark, folder)


def read_weather_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather-topic message with the log reader's seven columns."""
    return T.weather_topic(spark, folder)


def read_weather_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Weather readings merged by column name, renamed, with their geohash cell."""
    return read_weather(spark, table_path(folder, "weather_readings"))


def assign_geohash(spark: SparkSession, folder: str) -> DataFrame:
    """Each weather reading with its precision-4 geohash cell."""
    return read_weather(spark, table_path(folder, "weather_readings"), precision=4)


def decode_hotel_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel payloads decoded into eight text columns."""
    return _decode_hotels(T.hotel_topic(spark, folder))


def decode_weather_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Weather payloads decoded into typed columns."""
    return _decode_weather(T.weather_topic(spark, folder))


def write_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired bookings written by check-in year, read back with the year as text."""
    df = B.label_year(B.repaired_bookings(T.bookings(spark, folder)))
    path = shared_folder(spark, "by-year")
    sinks.write_by_year(df, path)
    return sinks.read_by_year(spark, path, df.schema)


def write_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The stay report written as headerless CSV and read back with its types."""
    report = stays.stay_report(T.bookings(spark, folder), T.hotels(spark, folder), T.readings(spark, folder))
    path = shared_folder(spark, "stay-report")
    sinks.write_report_csv(report, path)
    return sinks.read_report_csv(spark, path, report.schema)


# --- booking dates and gaps ---------------------------------------------------


def parse_stay_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings with check-in and check-out parsed into dates."""
    return B.parse_stay_dates(T.bookings(spark, folder))


def repair_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings with swapped dates put in order and flagged."""
    return B.repaired_bookings(T.bookings(spark, folder))


def label_year(spark: SparkSession, folder: str) -> DataFrame:
    """Booking id, stored check-in text and its year label."""
    return B.label_year(T.bookings(spark, folder)).select("booking_id", "check_in", "year")


def night_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Booking id, nights and the list of night offsets."""
    return B.night_offsets(B.repaired_bookings(T.bookings(spark, folder)))


def expand_stay_nights(spark: SparkSession, folder: str) -> DataFrame:
    """One row per night stayed."""
    return B.expand_stay_nights(B.repaired_bookings(T.bookings(spark, folder)))


def classify_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings with nights and stay class."""
    return B.classify_stays(B.repaired_bookings(T.bookings(spark, folder)))


def flag_children(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings as read, with the children flag."""
    return B.flag_children(T.bookings(spark, folder))


def idle_days(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings with the previous check-in at the hotel and the days since it."""
    return G.idle_days(B.repaired_bookings(T.bookings(spark, folder)))


def filter_idle_band(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rows whose gap lies in the suspicious band."""
    return G.filter_idle_band(idle_days(spark, folder))


def find_invalid_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels with a suspicious gap and their largest such gap."""
    return G.find_invalid_hotels(B.repaired_bookings(T.bookings(spark, folder)))


def exclude_invalid_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rows with gaps, minus every row of an invalid hotel."""
    repaired = B.repaired_bookings(T.bookings(spark, folder))
    return G.exclude_invalid_hotels(G.idle_days(repaired), G.find_invalid_hotels(repaired))


def hotel_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel: how its check-in gaps are distributed and whether it is invalid."""
    return G.hotel_gap_profile(B.repaired_bookings(T.bookings(spark, folder)))


def booking_date_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rows with present but invalid date text, written to a folder of their own."""
    bad = B.booking_date_quarantine(T.bookings(spark, folder))
    path = shared_folder(spark, "date-quarantine")
    sinks.write_table(bad, path)
    return spark.read.schema(bad.schema).parquet(path)


def duplicate_booking_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Booking ids on two or more rows and whether the copies are identical."""
    return profiles.duplicate_ids(T.bookings(spark, folder))


def monthly_check_ins(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and swapped bookings per hotel and check-in month, repeats once."""
    rows = B.repaired_bookings(T.bookings(spark, folder).distinct())
    return (
        rows.where(F.col("hotel_id").isNotNull() & F.col("check_in").isNotNull())
        .groupBy("hotel_id", F.trunc("check_in", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("dates_swapped")).alias("swapped"))
    )


def hotel_night_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Booked nights and guests per hotel and calendar date, repeats once."""
    rows = B.repaired_bookings(T.bookings(spark, folder).distinct())
    return profiles.night_occupancy(rows)


def guest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each guest's adjoining and overlapping stays joined into trips, repeats once."""
    return trips.guest_trips(B.repaired_bookings(T.bookings(spark, folder).distinct()))


def _distinct_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings with repaired dates, exact repeats once."""
    return B.repaired_bookings(T.bookings(spark, folder).distinct())


def stay_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stays, nights and guests by country, city and month, with all subtotals."""
    return totals.stay_totals(_distinct_bookings(spark, folder), hotel_registry_upsert(spark, folder))


def booking_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and check-in month, how much was booked 180 to 0 days ahead."""
    return totals.booking_pace(_distinct_bookings(spark, folder), hotel_registry_upsert(spark, folder))


def guest_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the guests who first stayed in a month return in each later one."""
    return totals.guest_retention(B.repaired_bookings(T.bookings(spark, folder)))


def hotel_demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The months in which a hotel's demand lastingly rose or fell."""
    return demand.hotel_demand_shifts(_distinct_bookings(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected check-ins per country and week in the last quarter of 2017, from searches before it."""
    return demand.demand_forecast(_distinct_bookings(spark, folder), hotel_registry_upsert(spark, folder))


def hotel_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five hotels for each search of 2017, learned from the searches before."""
    from staylens.ml.recommendations import recommend_hotels

    return recommend_hotels(spark.read.parquet(table_path(folder, "search_history")))


# --- hotels -------------------------------------------------------------------


def bookings_as_described(spark: SparkSession, folder: str) -> DataFrame:
    """Each booking with its hotel's description at the time of the search."""
    return H.bookings_as_described(B.repaired_bookings(T.bookings(spark, folder)), hotel_history(spark, folder))


def enrich_with_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired bookings with the details of every matching hotel message."""
    return H.enrich_with_hotels(B.repaired_bookings(T.bookings(spark, folder)), T.hotels(spark, folder))


def invalid_hotel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid hotels with name, country, city, geohash and largest gap."""
    return H.invalid_hotel_report(find_invalid_hotels(spark, folder), T.hotels(spark, folder))


def hotel_registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current hotel table: the latest message per integer hotel id."""
    return H.hotel_registry(T.hotel_topic(spark, folder))


def hotel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each hotel's description with the time it was valid."""
    return H.hotel_history(T.hotel_topic(spark, folder))


def shared_hotel_names(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel names held by more than one hotel id."""
    return H.shared_hotel_names(hotel_registry_upsert(spark, folder))


def geohash_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Each hotel message's geohash against the cell of its coordinates."""
    return H.geohash_consistency(T.hotel_topic(spark, folder))


def orphan_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Booking counts per hotel id that no message describes."""
    return H.orphan_bookings(T.bookings(spark, folder), T.hotels(spark, folder))


def hotel_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel messages that cannot match bookings, written to a folder of their own."""
    bad = H.hotel_message_quarantine(T.hotel_topic(spark, folder))
    path = shared_folder(spark, "message-quarantine")
    sinks.write_table(bad, path)
    return spark.read.schema(bad.schema).parquet(path)


# --- cleanup job and its counts -----------------------------------------------


def booking_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bookings: repaired, gap-checked, invalid hotels removed, hotel details and year."""
    return cleanup.clean_bookings(T.bookings(spark, folder), T.hotels(spark, folder))


def bookings_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Clean booking rows per hotel name."""
    return cleanup.clean_counts_by(T.bookings(spark, folder), T.hotels(spark, folder), "hotel_name")


def bookings_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Clean booking rows per city name."""
    return cleanup.clean_counts_by(T.bookings(spark, folder), T.hotels(spark, folder), "city")


def bookings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Clean booking rows per check-in year label."""
    return cleanup.clean_counts_by_year(T.bookings(spark, folder), T.hotels(spark, folder))


def cleanup_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rows per year label and cleanup outcome (kept, invalid hotel, no hotel, both)."""
    return cleanup.cleanup_losses(T.bookings(spark, folder), T.hotels(spark, folder))


def city_stay_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Stay classes of clean bookings per country and city."""
    return R.city_stay_type_mix(cleanup.clean_stay_types(T.bookings(spark, folder), T.hotels(spark, folder)))


# --- weather and stay temperatures ----------------------------------------------


def daily_cell_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Mean readings per geohash cell and date."""
    return W.daily_cell_weather(T.readings(spark, folder))


def cell_mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell: days with weather and the mean of its daily means."""
    return W.cell_mean_temperature(daily_cell_weather(spark, folder))


def join_cell_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every night of every enriched booking with every daily row of its cell."""
    return W.join_cell_weather(enrich_with_hotels(spark, folder), daily_cell_weather(spark, folder))


def mean_stay_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking: nights and the mean temperature of its cell over all days."""
    return W.mean_stay_temperature(enrich_with_hotels(spark, folder), daily_cell_weather(spark, folder))


def mean_stay_temperature_by_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking: nights and the mean temperature of its cell over its nights."""
    return W.mean_stay_temperature_by_dates(enrich_with_hotels(spark, folder), daily_cell_weather(spark, folder))


def filter_warm_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose mean stay temperature is above freezing."""
    return W.filter_warm_stays(mean_stay_temperature(spark, folder))


def attach_stay_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows of warm bookings with nights and temperatures."""
    return W.attach_stay_temperature(filter_warm_stays(spark, folder), enrich_with_hotels(spark, folder))


def warm_bookings_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Warm bookings and their mean temperature per country and city."""
    return R.warm_bookings_by_city(attach_stay_temperature(spark, folder))


def hotels_without_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Registry hotels whose cell has no usable weather, with booking counts."""
    return W.hotels_without_weather(
        hotel_registry_upsert(spark, folder), daily_cell_weather(spark, folder), T.bookings(spark, folder)
    )


def weather_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cell temperatures from the files against those from the topic."""
    messages = _decode_weather(T.weather_topic(spark, folder), keep=("value",))
    return W.weather_source_reconciliation(daily_cell_weather(spark, folder), messages)


def weather_prefix_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel, the finest geohash prefix region with enough weather days."""
    return spatial.prefix_fallback(hotel_registry_upsert(spark, folder), daily_cell_weather(spark, folder))


def nearest_weather_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures for hotels without weather from the nearest ring of cells that has some."""
    return spatial.nearest_ring_fill(hotel_registry_upsert(spark, folder), daily_cell_weather(spark, folder))


def weather_demand_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, whether guests arrive more on warm or on cold days."""
    rows = B.repaired_bookings(T.bookings(spark, folder).distinct())
    return demand.weather_demand_correlation(rows, hotel_registry_upsert(spark, folder), daily_cell_weather(spark, folder))


# --- stay reports -----------------------------------------------------------------


def _warm_stay_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = attach_stay_temperature(spark, folder)
    return rows.select(
        "hotel_name",
        S.stay_type("nights").alias("stay_type"),
        S.with_children("children").alias("with_children"),
    )


def count_stay_types(spark: SparkSession, folder: str) -> DataFrame:
    """Warm stay rows per hotel name and stay type, with an any-children flag."""
    return R.count_stay_types(_warm_stay_rows(spark, folder))


def hotel_has_children(spark: SparkSession, folder: str) -> DataFrame:
    """Stay-type rows with the name-wide children flag."""
    return R.hotel_has_children(count_stay_types(spark, folder))


def most_popular_stay_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel name, the stay type(s) with the highest count."""
    return R.most_popular_stay_types(count_stay_types(spark, folder))


def pivot_stay_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel name, a count column per stay type."""
    return R.pivot_stay_types(count_stay_types(spark, folder))


def stay_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel name: counts by stay type, children flag, most popular type(s)."""
    return stays.stay_summary(T.bookings(spark, folder), T.hotels(spark, folder), T.readings(spark, folder))


def stay_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The stay summary with the report's eight column names."""
    return R.stay_report_columns(stay_type_summary(spark, folder))


def stay_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The stay-statistics report (cell temperatures over all days)."""
    return stays.stay_report(T.bookings(spark, folder), T.hotels(spark, folder), T.readings(spark, folder))


def stay_statistics_by_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The stay-statistics report with temperatures from the nights stayed."""
    return stays.stay_report(
        T.bookings(spark, folder), T.hotels(spark, folder), T.readings(spark, folder), match="stay_dates"
    )


# --- estimates ----------------------------------------------------------------------


def approx_distinct_guests_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel: booking rows and an estimate of distinct users."""
    return approx.distinct_guests_by_hotel(T.bookings(spark, folder))


def approx_nights_quantiles_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of nights per city among clean bookings."""
    rows = B.repaired_bookings(T.bookings(spark, folder)).select("hotel_id", "check_in", "check_out")
    kept = G.exclude_invalid_hotels(rows, G.find_invalid_hotels(rows))
    clean = H.enrich_with_hotels(kept, T.hotels(spark, folder)).select("country", "city", S.nights().alias("nights"))
    return approx.nights_quantiles_by_city(clean)


def approx_top_hotels_by_nights(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels holding a large share of all booked nights."""
    return approx.top_hotels_by_nights(B.repaired_bookings(T.bookings(spark, folder)))


def approx_cell_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell: reading count and the 10th, 50th and 90th temperature percentiles."""
    return approx.cell_temperature_quantiles(T.readings(spark, folder))


# --- learned and filled views ------------------------------------------------------


def stay_length_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out bookings with their actual and predicted stay class."""
    from staylens.ml.stays import predict_stay_length

    return predict_stay_length(B.repaired_bookings(T.bookings(spark, folder)))


def suspicious_hotel_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels scored by how unusual their booking volume and gaps are."""
    from staylens.ml.stays import score_hotels

    return score_hotels(B.repaired_bookings(T.bookings(spark, folder)))


def temperature_gap_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cell temperatures with missing days filled from neighbours and season."""
    return spatial.fill_daily_gaps(daily_cell_weather(spark, folder))
