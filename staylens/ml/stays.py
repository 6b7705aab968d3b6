"""Learned views of bookings: stay-length prediction and hotel anomaly scores.

Both are Spark ML / DataFrame jobs: features are built with built-in
expressions, models are fitted by distributed estimators, and scoring is a
projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import stays as S
from staylens.operators.gaps import IDLE_LOWER, IDLE_UPPER, check_in_groups
from staylens.session import saved_table

# Share of bookings held out for measuring prediction accuracy (by booking id hash).
HOLDOUT_SHARE = 0.2
# Numeric search features known at search time.
NUMERIC_FEATURES = (
    "srch_adults_cnt", "children", "srch_rm_cnt", "is_mobile", "is_package", "lead_days", "distance",
)
# Categorical search features, one-hot encoded.
CATEGORY_FEATURES = ("channel", "site_name", "posa_continent", "srch_destination_type_id", "check_in_month", "check_in_weekday")


def search_features(repaired: DataFrame) -> DataFrame:
    """Bookings with a known stay class and their search-time features.

    Lead days run from the search to the check-in; missing counts and
    distances are 0 with an indicator folded into the categorical codes.
    """
    searched = F.try_to_timestamp("date_time", F.lit("yyyy-MM-dd HH:mm:ss"))
    n = S.nights()
    rows = repaired.where(F.col("check_in").isNotNull() & F.col("check_out").isNotNull() & searched.isNotNull())
    return rows.select(
        "booking_id",
        S.stay_type(n).alias("stay_type"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("srch_adults_cnt", "children", "srch_rm_cnt", "is_mobile", "is_package")],
        F.greatest(F.datediff("check_in", F.to_date(searched)), F.lit(-1)).cast("double").alias("lead_days"),
        F.coalesce(F.log1p(F.col("orig_destination_distance")), F.lit(0.0)).alias("distance"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for c in ("channel", "site_name", "posa_continent", "srch_destination_type_id")],
        F.month("check_in").cast("string").alias("check_in_month"),
        F.dayofweek("check_in").cast("string").alias("check_in_weekday"),
        F.when(F.pmod(F.xxhash64("booking_id"), F.lit(1000)) < int(HOLDOUT_SHARE * 1000), True)
        .otherwise(False)
        .alias("held_out"),
    )


def stay_length_model() -> Pipeline:
    """Multinomial logistic regression over indexed and one-hot search features."""
    texts = [*CATEGORY_FEATURES, "stay_type"]
    indexer = StringIndexer(inputCols=texts, outputCols=[f"{c}_ix" for c in texts], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORY_FEATURES], outputCols=[f"{c}_oh" for c in CATEGORY_FEATURES])
    assembler = VectorAssembler(inputCols=list(NUMERIC_FEATURES) + [f"{c}_oh" for c in CATEGORY_FEATURES], outputCol="features")
    lr = LogisticRegression(labelCol="stay_type_ix", maxIter=20, regParam=0.01, family="multinomial")
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def predict_stay_length(repaired: DataFrame) -> DataFrame:
    """Fit on the training share and predict the held-out bookings' stay classes.

    Returns booking_id, stay_type (actual), predicted_stay_type and the
    predicted class's probability, for the held-out rows.
    """
    feats = saved_table(search_features(repaired), "search-features")  # fitting reads them many times
    model = stay_length_model().fit(feats.where(~F.col("held_out")))
    labels = model.stages[0].labelsArray[-1]
    scored = model.transform(feats.where(F.col("held_out")))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        "booking_id",
        "stay_type",
        F.try_element_at(names, F.col("prediction").cast("int") + 1).alias(
            "predicted_stay_type"
        ),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def hotel_gap_features(repaired: DataFrame, lower: int = IDLE_LOWER, upper: int = IDLE_UPPER) -> DataFrame:
    """Per hotel, from its (hotel, check-in date) groups: volume and gap statistics."""
    groups = check_in_groups(repaired.where(F.col("hotel_id").isNotNull())).where(F.col("check_in").isNotNull())
    gap = F.datediff("check_in", "prev_date")
    return groups.groupBy("hotel_id").agg(
        F.sum("rows").alias("bookings"),
        F.count(F.lit(1)).alias("dates"),
        F.avg(gap).alias("mean_gap"),
        F.coalesce(F.stddev_pop(gap), F.lit(0.0)).alias("gap_spread"),
        F.max(gap).alias("max_gap"),
        F.count_if((gap > lower) & (gap < upper)).alias("band_gaps"),
    )


def score_hotels(repaired: DataFrame) -> DataFrame:
    """Robust anomaly score per hotel from its booking volume and gap profile.

    Each feature is log-scaled and turned into a robust z-score against all
    hotels (median and median absolute deviation, fitted by quantile
    sketches); the score is the root mean square of the z-scores. Hotels with
    a single dated booking have no gaps and score on volume alone.
    """
    feats = hotel_gap_features(repaired)
    logged = feats.select(
        "hotel_id",
        "bookings",
        "band_gaps",
        F.log1p("bookings").alias("f_volume"),
        F.log1p(F.coalesce("mean_gap", F.lit(0.0))).alias("f_mean_gap"),
        F.log1p("gap_spread").alias("f_spread"),
        F.log1p(F.coalesce("max_gap", F.lit(0))).alias("f_max_gap"),
        (F.col("band_gaps") / F.greatest(F.col("dates") - 1, F.lit(1))).alias("f_band_share"),
    )
    logged = saved_table(logged, "hotel-features")
    names = ["f_volume", "f_mean_gap", "f_spread", "f_max_gap", "f_band_share"]
    z = []
    for c in names:
        median = logged.select(F.percentile_approx(c, 0.5, 10000)).scalar()
        mad = logged.select(F.percentile_approx(F.abs(F.col(c) - median), 0.5, 10000)).scalar()
        z.append((F.col(c) - median) / F.greatest(mad * 1.4826, F.lit(1e-6)))
    score = F.sqrt(sum(x * x for x in z) / len(z))
    return logged.select("hotel_id", "bookings", "band_gaps", score.alias("score"), (F.col("band_gaps") > 0).alias("invalid"))
