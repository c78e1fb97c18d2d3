"""Queries that build the core models from a data directory.

Queries that publish a view or a table use ``warehouse``, or a temporary warehouse if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from roomledger.entities import PROPERTIES, ROOMS, TENANCIES, Entity
from roomledger.models import calendar, occupancy, relations
from roomledger.models.rooms import (
    available_days,
    build_room_dimension,
    build_room_leases,
)
from roomledger.models.staging import (
    publish_staging_view,
    read_estate,
    read_staged,
    exclude_deleted,
)
from roomledger.models.tenancies import tenancy_facts
from roomledger.operators.frames import skew_safe_sort
from roomledger.sources.tables import attach_raw_table
from roomledger.sources.warehouse import Warehouse, given_or_temporary


def _attach_and_publish_view(
    warehouse: Warehouse, data_dir: str, entity: Entity
) -> DataFrame:
    attach_raw_table(warehouse, data_dir, entity)
    return publish_staging_view(warehouse, entity)


def stg_properties(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the properties staging view: upper-case name and city, typed dates and a deletion flag.

    One row per raw row. Missing labels become UNKNOWN and unparseable dates become null. ``is_deleted`` is
    true for any raw deletion marker, even if its date cannot be parsed.
    """
    with given_or_temporary(spark, warehouse) as warehouse:
        return _attach_and_publish_view(warehouse, data_dir, PROPERTIES)


def stg_rooms(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the rooms staging view: upper-case type, typed dates and a deletion flag.

    One row per raw row. Ids and the room number are passed through unchanged.
    """
    with given_or_temporary(spark, warehouse) as warehouse:
        return _attach_and_publish_view(warehouse, data_dir, ROOMS)


def stg_tenancies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the tenancies staging view: upper-case status and typed dates.

    One row per raw row. Cancelled bookings and those with inverted dates are kept for downstream jobs to filter.
    """
    with given_or_temporary(spark, warehouse) as warehouse:
        return _attach_and_publish_view(warehouse, data_dir, TENANCIES)


def dim_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the date dimension, covering the leases of all properties, including deleted ones.

    One row per date, with its month start and month label, for dashboards to join to.
    """
    days = calendar.build_calendar(read_staged(spark, data_dir, PROPERTIES))
    with given_or_temporary(spark, warehouse) as warehouse:
        return warehouse.replace_table(relations.CALENDAR, days)


def daily_spine_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date spine for non-deleted properties only, matching the strict refresh."""
    return calendar.build_calendar(
        exclude_deleted(read_staged(spark, data_dir, PROPERTIES))
    ).select("date")


def active_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every room with the dates that determine its availability: lease, room deletion and property deletion.

    One row per matching pair of room and property rows. Deleted rooms are kept because their history still counts.
    A room without a matching property has nulls in the property columns.
    """
    return build_room_leases(
        read_staged(spark, data_dir, ROOMS), read_staged(spark, data_dir, PROPERTIES)
    )


def rooms_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room dimension: every room with its property's labels and lease, and both update dates.

    One row per matching pair of room and property rows. An unmatched room has nulls in the property columns.
    """
    return build_room_dimension(
        read_staged(spark, data_dir, ROOMS), read_staged(spark, data_dir, PROPERTIES)
    )


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per room and available day: the occupancy denominator at daily grain.

    A room is available through the last day of the lease, but not on or after the day it or its property
    is deleted. Duplicate room or property ids produce duplicate rows.
    """
    return available_days(
        read_staged(spark, data_dir, ROOMS), read_staged(spark, data_dir, PROPERTIES)
    )


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per room and occupied calendar day, counting overlapping stays once.

    Cancelled bookings and check-out days are excluded. Unknown and unavailable rooms are included.
    """
    tenancies = read_staged(spark, data_dir, TENANCIES)
    return occupancy.explode_occupied_days(
        tenancies, read_staged(spark, data_dir, PROPERTIES)
    )


def fd_tenancies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the fact table of all bookings, and return it sorted by ``updated_at``.

    One row per matching combination of tenancy, room and property rows. Cancelled bookings are kept,
    as are those without a room or property, which are labelled UNKNOWN.
    """
    facts = tenancy_facts(read_estate(spark, data_dir))
    with given_or_temporary(spark, warehouse) as warehouse:
        stored = warehouse.replace_table(relations.FACTS, facts)
        return skew_safe_sort(stored, "updated_at", "id")


def fm_occupancy_rate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the main mart, the monthly occupancy rate by property, and return it by name and month.

    One row per property name and month with availability, future months included. The rate is occupied
    over available room-days, to four places. A room-day counts once however many stays hold it, and only
    if the room is available, so the rate never exceeds 1.
    """
    monthly = occupancy.monthly_occupancy(read_estate(spark, data_dir))
    with given_or_temporary(spark, warehouse) as warehouse:
        stored = warehouse.replace_table(relations.MONTHLY, monthly)
        return stored.orderBy("property_name", "month")


def fsum_occupancy_rate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the all-time occupancy rate by property, and return it sorted by rate in descending order.

    One row per property name with availability. The rate is total occupied over total available room-days, so
    months with more rooms carry more weight.
    """
    overall = occupancy.overall_occupancy(read_estate(spark, data_dir))
    with given_or_temporary(spark, warehouse) as warehouse:
        stored = warehouse.replace_table(relations.OVERALL, overall)
        return occupancy.sort_by_occupancy_rate(stored)
