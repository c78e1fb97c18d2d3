"""Consistency checks between lease, stay and deletion dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.dates import days_between
from roomledger.models.rooms import count_room_variants
from roomledger.models.staging import Estate
from roomledger.models.tenancies import get_room_stays
from roomledger.operators.frames import explode_copies
from roomledger.operators.joins import skew_safe_join


def _non_negative_days(start: Column | str, stop: Column | str) -> Column:
    return F.greatest(days_between(start, stop), F.lit(0))


def _day_after_lease() -> Column:
    return F.date_add("lease_end_date", 1)


def find_deletions_during_lease(properties: DataFrame) -> DataFrame:
    """Return properties deleted on or before their lease end date, with the number of lease days lost."""
    lost_days = _non_negative_days(
        F.greatest("deleted_at", "lease_start_date"), _day_after_lease()
    )
    return properties.where("deleted_at <= lease_end_date").select(
        F.col("id").alias("property_id"),
        "deleted_at",
        "lease_end_date",
        F.when(F.isnull("lease_start_date"), 0).otherwise(lost_days).alias("lost_days"),
    )


def find_stays_after_deletion(estate: Estate) -> DataFrame:
    """Return stays with nights on or after the deletion of their room or its property, whichever is earlier."""
    cutoff_date = F.least("room_deleted_at", "property_deleted_at").alias("cutoff_date")
    cutoffs = count_room_variants(estate.rooms, estate.properties, cutoff_date).where(
        "cutoff_date IS NOT NULL"
    )
    findings = (
        skew_safe_join(get_room_stays(estate.tenancies), cutoffs, "room_id", hot="both")
        .where("cutoff_date < stop")
        .select(
            F.col("id").alias("tenancy_id"),
            "room_id",
            "cutoff_date",
            days_between(F.greatest("start", "cutoff_date"), "stop").alias(
                "excluded_nights"
            ),
            "copies",
        )
    )
    return explode_copies(findings)


def find_stays_outside_lease(estate: Estate) -> DataFrame:
    """Return stays with nights before the first or after the last day of their property's lease."""
    leases = count_room_variants(
        estate.rooms,
        estate.properties,
        "property_id",
        "lease_start_date",
        "lease_end_date",
    )
    leases = leases.where("lease_start_date <= lease_end_date")
    findings = (
        skew_safe_join(get_room_stays(estate.tenancies), leases, "room_id", hot="both")
        .where(
            (F.col("start") < F.col("lease_start_date"))
            | (F.col("stop") > _day_after_lease())
        )
        .select(
            F.col("id").alias("tenancy_id"),
            "room_id",
            "property_id",
            _non_negative_days("start", F.least("stop", "lease_start_date")).alias(
                "nights_before"
            ),
            _non_negative_days(F.greatest("start", _day_after_lease()), "stop").alias(
                "nights_after"
            ),
            "copies",
        )
    )
    return explode_copies(findings)
