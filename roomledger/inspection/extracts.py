"""Record-level extracts that apply a single filter rule or select a subset of columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.entities import PROPERTIES, ROOMS, TENANCIES
from roomledger.functions.dates import days_between
from roomledger.functions.labels import is_cancelled
from roomledger.functions.ranges import (
    is_before_deletion,
    is_during_lease,
    is_during_stay,
)
from roomledger.models.rooms import (
    to_availability_windows,
    build_room_dimension,
    build_room_leases,
)
from roomledger.models.staging import read_estate, read_staged, exclude_deleted
from roomledger.models.tenancies import get_room_stays
from roomledger.operators import spans
from roomledger.operators.frames import skew_safe_sort, union_all
from roomledger.operators.joins import skew_safe_join


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an edge list linking every room and tenancy to its parent id, for tracing references."""
    return union_all(
        read_staged(spark, data_dir, entity).select(
            F.lit(entity.name).alias("table_name"),
            "id",
            F.col(foreign_key).alias("parent_id"),
        )
        for entity, foreign_key in ((ROOMS, "property_id"), (TENANCIES, "room_id"))
    )


def tenancies_without_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged tenancies without ``tenant_id``, for consumers that don't need tenant identity."""
    return read_staged(spark, data_dir, TENANCIES).drop("tenant_id")


def allocated_tenancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenancies with a non-null ``room_id``."""
    return read_staged(spark, data_dir, TENANCIES).where("room_id IS NOT NULL")


def kept_tenancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenancies that are not cancelled."""
    return read_staged(spark, data_dir, TENANCIES).where(~is_cancelled())


def live_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return properties that are not soft-deleted. These define the calendar for the strict refresh."""
    return exclude_deleted(read_staged(spark, data_dir, PROPERTIES))


def rooms_edited_during_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rooms last updated during their property's lease. The update may have changed historical figures."""
    properties, rooms, _ = read_estate(spark, data_dir)
    return build_room_dimension(rooms, properties).where(
        is_during_lease("room_updated_at")
    )


def tenancies_edited_in_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenancies last updated during the stay, such as walk-ins and extensions."""
    return read_staged(spark, data_dir, TENANCIES).where(is_during_stay("updated_at"))


def rooms_kept_to_lease_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rooms whose availability is not truncated by a room or property deletion."""
    properties, rooms, _ = read_estate(spark, data_dir)
    return (
        build_room_leases(rooms, properties)
        .where("lease_end_date IS NOT NULL")
        .where(is_before_deletion("lease_end_date", "room_deleted_at"))
        .where(is_before_deletion("lease_end_date", "property_deleted_at"))
    )


def room_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's number, with the name and city of its property, if any."""
    properties, rooms, _ = read_estate(spark, data_dir)
    return build_room_leases(rooms, properties).select(
        "room_id", "room_number", "property_name", "property_city"
    )


def tenancy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenancy's address. Fields from an unmatched room or property are null."""
    tenancies = read_staged(spark, data_dir, TENANCIES).select(
        "room_id", "id", "tenant_id"
    )
    return skew_safe_join(
        tenancies, room_directory(spark, data_dir), "room_id", "left", hot="both"
    )


def booking_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings sorted by room and date, for front desk printouts."""
    sort_columns = ["room_id", "check_in_date", "check_out_date", "id"]
    return skew_safe_sort(
        allocated_tenancies(spark, data_dir).select(*sort_columns, "status"),
        *sort_columns
    )


def last_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last occupied night of each stay, which is the night before check-out."""
    stays = get_room_stays(read_staged(spark, data_dir, TENANCIES))
    return stays.select("id", "room_id", spans.last_day().alias("last_night"))


def cancellation_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from last update to check-in and the nights released for each cancelled booking."""
    cancelled = read_staged(spark, data_dir, TENANCIES).where(is_cancelled())
    return cancelled.select(
        "id",
        days_between("updated_at", "check_in_date").alias("notice_days"),
        days_between("check_in_date", "check_out_date").alias("nights"),
    )


def counted_stay_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each stay to its room's availability windows, returning the part that counts towards occupancy."""
    properties, rooms, tenancies = read_estate(spark, data_dir)
    windows = to_availability_windows(build_room_leases(rooms, properties)).select(
        "room_id", F.col("start").alias("opens"), F.col("stop").alias("closes")
    )
    return (
        skew_safe_join(get_room_stays(tenancies), windows, "room_id", hot="both")
        .select(
            "id",
            "room_id",
            F.greatest("start", "opens").alias("counted_from"),
            F.least("stop", "closes").alias("counted_until"),
        )
        .where("counted_from < counted_until")
    )
