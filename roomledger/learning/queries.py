"""Entry points that fit and apply the models to a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomledger.learning import bookings
from roomledger.learning.forecast import forecast_monthly_occupancy
from roomledger.learning.like_for_like import compute_expected_occupancy
from roomledger.learning.seasons import cluster_seasonal_profiles
from roomledger.models.occupancy import monthly_occupancy
from roomledger.models.staging import read_estate
from roomledger.sources.scratch import checkpoint_to_parquet


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the cancellation probability of each booking from ``cutoff`` on, training on earlier bookings.

    Returns one row per booking with its ``risk`` and actual outcome. Features cover the dates, the room and
    the tenant type, and exclude the booking's own status and last-updated timestamp.
    """
    return bookings.predict_cancellation_scores(read_estate(spark, data_dir), cutoff)


def stay_length_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the length of each stay that starts on or after ``cutoff``, training on earlier stays.

    Returns one row per stay with actual and predicted nights. Only features known at check-in are used.
    """
    return bookings.predict_stay_nights(read_estate(spark, data_dir), cutoff)


def forecast_occupancy(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Forecast each property's occupancy for the six months from ``cutoff``, using the earlier months.

    Each row includes the actual rate and a naive baseline, so the result also serves as a backtest.
    """
    estate = read_estate(spark, data_dir)
    return forecast_monthly_occupancy(
        monthly_occupancy(estate), estate.properties, cutoff
    )


def property_season_clusters(
    spark: SparkSession, data_dir: str, before: date = date(2026, 1, 1)
) -> DataFrame:
    """Group properties into up to four clusters by seasonal pattern, regardless of overall occupancy level.

    Returns one row, with its peak month, per property name that has been open in all twelve calendar months.
    """
    return cluster_seasonal_profiles(
        monthly_occupancy(read_estate(spark, data_dir)), before
    )


def like_for_like_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each property's monthly occupancy with that expected from its own level and the month's demand.

    The result has the same grain as the monthly mart. A ``performance_index`` above 1 is better than expected.
    """
    return compute_expected_occupancy(
        checkpoint_to_parquet(monthly_occupancy(read_estate(spark, data_dir)))
    )
