"""Sketch and histogram aggregations whose state is fixed-size or bounded by the date range, regardless of row count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.entities import Entity
from roomledger.functions.dates import month_label, month_start
from roomledger.functions.labels import TOTAL
from roomledger.models.rooms import count_room_variants
from roomledger.models.staging import Estate
from roomledger.models.tenancies import (
    get_room_stays,
    get_tenant_stays,
    with_property_label,
)
from roomledger.operators import spans
from roomledger.operators.frames import union_all
from roomledger.operators.joins import skew_safe_join

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14
# Tracking 2,000 values overcounts by less than 0.1% of the rows. A 0.75% threshold on the estimate therefore
# finds every value with a frequency of at least 1%, and none below 0.5%.
_MAX_TRACKED_VALUES = 2000
_HEAVY_HITTER_THRESHOLD = 0.0075
_TASKS_PER_SHARD = 256


def _with_shard(df: DataFrame) -> DataFrame:
    """Group input partitions into shards for a two-stage merge, so that no single task merges every sketch."""
    return df.withColumn("shard", F.floor(F.spark_partition_id() / _TASKS_PER_SHARD))


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings as if they were null.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
    ).alias("sketch")


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def _profile_table(entity: Entity, raw_df: DataFrame) -> DataFrame:
    def build_shard_stats(name: str) -> Column:
        return F.struct(
            F.count_if(F.isnull(name)).alias("nulls"),
            F.count_if(F.col(name) == "").alias("empties"),
            F.max(F.length(name)).alias("longest"),
            _build_hll_sketch(name),
        ).alias(name)

    def sum_or_zero(count_col: str) -> Column:
        return F.coalesce(F.sum(count_col), F.lit(0))

    def merge_shard_stats(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(f"{name}.nulls").alias("null_count"),
            sum_or_zero(f"{name}.empties").alias("empty_count"),
            F.max(f"{name}.longest").cast("long").alias("max_length"),
            _estimate_distinct_count(f"{name}.sketch").alias("distinct_values"),
        )

    return (
        _with_shard(raw_df)
        .groupBy("shard")
        .agg(F.count("*").alias("rows"), *map(build_shard_stats, entity.columns))
        .agg(F.array(*map(merge_shard_stats, entity.columns)).alias("columns"))
        .select(F.lit(entity.raw_table).alias("table_name"), F.inline("columns"))
    )


def profile_columns(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return exact row, null and empty counts, maximum length and approximate distinct count per raw column."""
    return union_all(_profile_table(entity, df) for entity, df in raw_tables.items())


def find_heavy_hitters(df: DataFrame, *columns: str) -> DataFrame:
    """Return the values of each column that occur in about 1% of rows or more, with their estimated counts."""
    top_k = F.expr(f"approx_top_k_estimate(sketch, {int(2 / _HEAVY_HITTER_THRESHOLD)})")
    return (
        _with_shard(df)
        .unpivot("shard", list(columns), "column_name", "value")
        .groupBy("column_name", "shard")
        .agg(
            F.count("*").alias("table_rows"),
            F.expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("table_rows").alias("table_rows"),
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
        )
        .select(
            "column_name",
            "table_rows",
            F.inline(top_k).alias("key_value", "estimated_rows"),
        )
        .where(
            F.isnotnull("key_value")
            & (F.col("estimated_rows") >= F.col("table_rows") * _HEAVY_HITTER_THRESHOLD)
        )
        .select("column_name", "key_value", "table_rows", "estimated_rows")
    )


def estimate_distinct_tenants(estate: Estate) -> DataFrame:
    """Count stays and estimate distinct tenants by city and check-in month, including totals."""
    dimensions = ["property_city", "month_label"]
    # Build the sketches once at the finest grain, then union them for the totals.
    return (
        with_property_label(get_tenant_stays(estate.tenancies), estate, "property_city")
        .groupBy("property_city", month_start("start").alias("month"))
        .agg(F.sum("copies").alias("stays"), _build_hll_sketch("tenant_id"))
        .withColumn("month_label", month_label("month"))
        .cube(dimensions)
        .agg(
            F.sum("stays").alias("stays"),
            _estimate_distinct_count("sketch").alias("tenants"),
        )
        .where("stays > 0")
        .fillna(TOTAL, dimensions)
    )


def compute_stay_quantiles(estate: Estate) -> DataFrame:
    """Compute the median, 90th and 99th percentile of nights per stay, by city and room type.

    Stay lengths are whole days, so a histogram is exact and as compact as a quantile sketch.
    """
    dimensions = ["property_city", "room_type"]
    # A staged city is never null, so this only filters out rooms with no matching property.
    rooms = count_room_variants(estate.rooms, estate.properties, *dimensions).where(
        "property_city IS NOT NULL"
    )
    histogram = (
        skew_safe_join(get_room_stays(estate.tenancies), rooms, "room_id", hot="both")
        .groupBy(*dimensions, spans.duration_days().alias("nights"))
        .agg(F.sum("copies").alias("copies"))
    )

    def percentile(percent: int) -> Column:
        meets_percentile = F.col("as_short") * 100 >= F.col("stays") * percent
        return F.min(F.when(meets_percentile, F.col("nights"))).alias(
            f"p{percent}_nights"
        )

    window = Window.partitionBy(dimensions)
    return (
        histogram.withColumn("as_short", F.sum("copies").over(window.orderBy("nights")))
        .withColumn("stays", F.sum("copies").over(window))
        .groupBy(*dimensions, "stays")
        .agg(percentile(50), percentile(90), percentile(99))
    )
