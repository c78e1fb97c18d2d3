"""Classify logged updates and measure their delivery lag."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.entities import TENANCIES, Entity
from roomledger.functions.dates import (
    MICROS_PER_HOUR,
    days_between,
    parse_timestamp,
    utc_day,
)
from roomledger.functions.labels import is_cancelled
from roomledger.history.versions import VERSION_COLUMNS, stage_with_version
from roomledger.operators.frames import union_all
from roomledger.operators.joins import semi_join
from roomledger.operators.ordered import OrderedGroups


def _count_booked_nights(booking: Column) -> Column:
    nights = F.greatest(
        days_between(booking["check_in_date"], booking["check_out_date"]), F.lit(0)
    )
    return F.when(booking["cancelled"], 0).otherwise(nights)


def classify_updates(raw_tenancies: DataFrame, update_log: DataFrame) -> DataFrame:
    """Classify each tenancy update against the previous version, which may come from the initial load."""
    state = F.struct(
        is_cancelled().alias("cancelled"), "room_id", "check_in_date", "check_out_date"
    )
    versions = (
        stage_with_version(
            TENANCIES,
            union_all([semi_join(raw_tenancies, update_log.select("_id")), update_log]),
        )
        .groupBy("id", *VERSION_COLUMNS)
        .agg(F.max(state).alias("new"))
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "created")
        .when(new["cancelled"] & ~old["cancelled"], "cancelled")
        .when(old["cancelled"] & ~new["cancelled"], "reinstated")
        .when(~old["room_id"].eqNullSafe(new["room_id"]), "moved")
        .when(old != new, "rescheduled")
        .otherwise("other")
    )
    return (
        OrderedGroups.of(versions, "id", VERSION_COLUMNS)
        .with_previous("old", "new")
        .rows.where("update_id IS NOT NULL")
        .select(
            "update_id",
            F.col("id").alias("tenancy_id"),
            change_type.alias("change"),
            (_count_booked_nights(new) - _count_booked_nights(old)).alias(
                "nights_gained"
            ),
        )
    )


def compute_delivery_lag(logs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Compute delivery counts, distinct update counts and edit-to-arrival lag per log and arrival date."""
    deliveries = union_all(
        log.select(
            F.lit(entity.log_table).alias("log_name"),
            "update_id",
            "logged_at",
            "updated_at",
        )
        for entity, log in logs.items()
    )
    return (
        deliveries.groupBy(deliveries.columns)
        .count()
        .withColumn(
            "lag",
            F.unix_micros("logged_at") - F.unix_micros(parse_timestamp("updated_at")),
        )
        .groupBy("log_name", utc_day("logged_at").alias("date"))
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("updates"),
            F.count_if(F.col("lag") > MICROS_PER_HOUR).alias("late"),
            (F.avg("lag") / 1e6).alias("mean_lag_seconds"),
            (F.max("lag") / 1e6).alias("max_lag_seconds"),
        )
    )
