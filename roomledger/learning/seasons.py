"""Clustering of properties by seasonal occupancy profile."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.rates import pooled_rate
from roomledger.sources.scratch import checkpoint_to_parquet

_MONTHS = range(1, 13)


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _build_seasonal_profiles(monthly: DataFrame) -> DataFrame:
    """Return ``peak_month`` and mean-centred pooled rates for each property name with all twelve months."""
    return (
        monthly.withColumn("month_of_year", F.month("month"))
        .groupBy("property_name")
        .pivot("month_of_year", list(_MONTHS))
        .agg(pooled_rate())
        .dropna()
        .withColumn("rates", F.array(*map(str, _MONTHS)))
        .withColumn("mean", _array_sum("rates") / len(_MONTHS))
        .select(
            "property_name",
            F.array_position("rates", F.array_max("rates"))
            .cast("int")
            .alias("peak_month"),
            F.transform("rates", lambda rate: rate - F.col("mean")).alias("profile"),
        )
    )


def cluster_seasonal_profiles(
    monthly: DataFrame, before: date, num_clusters: int = 4
) -> DataFrame:
    """Run k-means on the seasonal profiles up to ``before`` and add each property's distance to its centroid."""
    # Sort so that the seeded centroid initialization is deterministic across runs.
    profiles = _build_seasonal_profiles(
        monthly.where(F.col("month") < before)
    ).sortWithinPartitions("property_name")
    points = checkpoint_to_parquet(profiles).withColumn(
        "features", array_to_vector("profile")
    )
    if points.isEmpty():
        clustered = points.withColumn("cluster_id", F.lit(0))
    else:
        clustered = (
            KMeans(k=num_clusters, seed=1, tol=1e-2, predictionCol="cluster_id")
            .fit(points)
            .transform(points)
        )

    mean_profile = F.array(
        *(F.avg(F.element_at("profile", month)) for month in _MONTHS)
    )
    # Safe to broadcast: one row per cluster.
    centroids = F.broadcast(
        clustered.groupBy("cluster_id").agg(mean_profile.alias("centre"))
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda rate, mean: (rate - mean) ** 2
    )
    return clustered.join(centroids, "cluster_id").select(
        "property_name",
        "peak_month",
        "cluster_id",
        F.sqrt(_array_sum(squared_diffs)).alias("distance"),
    )
