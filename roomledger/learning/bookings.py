"""Cancellation and length-of-stay models for bookings.

Both models train on bookings that check in before a cutoff and score the rest. All features are categorical,
so the training data is pre-aggregated to one weighted row per combination, and each training iteration scans
those rows rather than the individual bookings.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.dates import days_between
from roomledger.functions.labels import is_cancelled
from roomledger.models.rooms import count_room_variants
from roomledger.models.staging import Estate
from roomledger.operators.joins import skew_safe_join
from roomledger.session import run_concurrently
from roomledger.sources.scratch import checkpoint_to_parquet

# Tenants with at least this many training bookings, such as agencies, get their own coefficient.
_BULK_BOOKING_THRESHOLD = 50
# Feature hashing keeps the model size fixed regardless of feature cardinality.
_NUM_HASHED_FEATURES = 512
_L2_PENALTY = 0.01
_CHECK_IN_FEATURES = ["room_type", "city", "account", "season", "weekday"]


def _get_unambiguous_bookings(tenancies: DataFrame, cutoff: date) -> DataFrame:
    """Deduplicate tenancies, dropping those with conflicting rows or no nights. ``is_past`` flags training rows."""
    record = F.struct(*tenancies.drop("id").columns)
    return (
        tenancies.groupBy(F.col("id").alias("tenancy_id"))
        .agg(F.min(record).alias("lowest"), F.max(record).alias("highest"))
        .where("lowest = highest")
        .select("tenancy_id", "lowest.*")
        .where("check_in_date < check_out_date")
        .select(
            "tenancy_id",
            "room_id",
            "tenant_id",
            is_cancelled().alias("cancelled"),
            days_between("check_in_date", "check_out_date").alias("nights"),
            F.month("check_in_date").cast("string").alias("season"),
            F.weekday("check_in_date").cast("string").alias("weekday"),
            (F.col("check_in_date") < cutoff).alias("is_past"),
        )
    )


def _build_room_features(estate: Estate) -> DataFrame:
    """Return one room type and city per room id, taking the minimum when rows conflict."""
    variants = count_room_variants(
        estate.rooms, estate.properties, "room_type", "property_city"
    )
    return variants.groupBy("room_id").agg(
        F.min(F.trim("room_type")).alias("room_type"),
        F.min(F.trim("property_city")).alias("city"),
    )


def _build_examples(estate: Estate, cutoff: date, with_cancelled: bool) -> DataFrame:
    """Return the bookings for training and scoring, joined with their features."""
    bookings, rooms = run_concurrently(
        estate.tenancies.sparkSession,
        lambda: checkpoint_to_parquet(
            _get_unambiguous_bookings(estate.tenancies, cutoff)
        ),
        lambda: checkpoint_to_parquet(_build_room_features(estate)),
    )
    if not with_cancelled:
        bookings = bookings.where("NOT cancelled")
    bulk_accounts = checkpoint_to_parquet(
        bookings.where("is_past")
        .groupBy("tenant_id")
        .count()
        .where(F.col("count") >= _BULK_BOOKING_THRESHOLD)
        .select("tenant_id", F.col("tenant_id").alias("account"))
    )
    return skew_safe_join(
        skew_safe_join(bookings, bulk_accounts, "tenant_id", "left"),
        rooms,
        "room_id",
        "left",
    )


def _fit_and_score(
    test_df: DataFrame,
    train_df: DataFrame,
    estimator: LogisticRegression | LinearRegression,
) -> DataFrame:
    """Fit a linear model on ``train_df`` and add its ``score`` to ``test_df``, or 0 if ``train_df`` is empty.

    ``train_df`` has a ``label`` column and a ``count`` weight column. All other columns are used as features.
    """
    train_df = checkpoint_to_parquet(train_df)
    if train_df.isEmpty():
        return test_df.withColumn("score", F.lit(0.0))
    feature_cols = train_df.drop("label", "count").columns
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    model = (
        estimator.setWeightCol("count")
        .setRegParam(_L2_PENALTY)
        .fit(hasher.transform(train_df))
    )

    # Send only the coefficients to the executors. A fitted model references its session, which Spark 4.1 cannot
    # serialize once an Observation has been used in it.
    coefficients = F.lit(model.coefficients.toArray())
    sparse = F.unwrap_udt("features")
    terms = F.zip_with(
        sparse["indices"],
        sparse["values"],
        lambda index, value: coefficients[index] * value,
    )
    score = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return hasher.transform(test_df).withColumn("score", score)


def predict_cancellation_scores(estate: Estate, cutoff: date) -> DataFrame:
    """Predict cancellation probabilities from ``cutoff`` on by logistic regression; 0.5 with no training data."""
    nights = F.col("nights")
    length_bucket = (
        F.when(nights < 7, "days").when(nights < 28, "weeks").otherwise("months")
    )
    examples = _build_examples(estate, cutoff, with_cancelled=True).withColumn(
        "length", length_bucket
    )
    label = F.col("cancelled").cast("double").alias("label")
    train_df = (
        examples.where("is_past").groupBy(*_CHECK_IN_FEATURES, "length", label).count()
    )
    scored = _fit_and_score(
        examples.where("NOT is_past"), train_df, LogisticRegression(tol=1e-4)
    )
    return scored.select(
        "tenancy_id", "cancelled", (1 / (1 + F.exp(-F.col("score")))).alias("risk")
    )


def predict_stay_nights(estate: Estate, cutoff: date) -> DataFrame:
    """Predict nights per stay from ``cutoff`` on by ridge regression on log nights; 1 with no training data."""
    examples = _build_examples(estate, cutoff, with_cancelled=False)
    train_df = (
        examples.where("is_past")
        .groupBy(_CHECK_IN_FEATURES)
        .agg(F.count("*").alias("count"), F.avg(F.log("nights")).alias("label"))
    )
    scored = _fit_and_score(examples.where("NOT is_past"), train_df, LinearRegression())
    return scored.select(
        "tenancy_id",
        "nights",
        F.greatest(F.exp("score"), F.lit(1.0)).alias("predicted_nights"),
    )
