"""Approximate queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomledger.entities import ROOMS, TENANCIES
from roomledger.estimates import sampling, sketches
from roomledger.models.staging import read_estate
from roomledger.sources.tables import read_raw, read_raw_tables


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column in a single pass, as a post-load data quality check.

    Returns one row per table and column. Row, null and empty string counts and the maximum length are exact.
    The distinct count is typically within 1%.
    """
    return sketches.profile_columns(read_raw_tables(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find room, tenant and property ids that make up at least 1% of a table, such as placeholders and agencies.

    Every key at 1% or more is reported, and none below 0.5%. Counts are within 0.1% of the table's row count.
    """
    tenancy_heavy_hitters = sketches.find_heavy_hitters(
        read_raw(spark, data_dir, TENANCIES), "room_id", "tenant_id"
    )
    return tenancy_heavy_hitters.union(
        sketches.find_heavy_hitters(read_raw(spark, data_dir, ROOMS), "property_id")
    )


def approx_distinct_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct tenants checking in per city and month, with the exact number of stays.

    Rolled-up dimensions have the value 'all', and each tenant is counted once in those totals.
    """
    return sketches.estimate_distinct_tenants(read_estate(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 stay length, in nights, for each city and room type."""
    return sketches.compute_stay_quantiles(read_estate(spark, data_dir))


def sampled_occupancy(
    spark: SparkSession, data_dir: str, share: float = 0.1
) -> DataFrame:
    """Estimate estate-wide monthly occupancy from a sample of rooms (10% by default).

    Returns one row per month with an available room. The rate is null if none of that month's rooms is sampled.
    """
    return sampling.estimate_occupancy_from_sample(read_estate(spark, data_dir), share)
