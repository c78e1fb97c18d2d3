"""Tenancy models: bookings that count as stays, and the fact table of all bookings."""

from pyspark.sql import DataFrame

from roomledger.functions.labels import UNKNOWN, is_cancelled, coalesce_unknown
from roomledger.models.rooms import (
    is_small_dimension,
    build_room_dimension,
    count_room_variants,
)
from roomledger.models.staging import Estate
from roomledger.operators.frames import with_pushdown_barrier
from roomledger.operators.joins import skew_safe_join


def with_booking_spans(tenancies: DataFrame) -> DataFrame:
    """Return all tenancies with check-in renamed to ``start`` and check-out to ``stop`` (exclusive)."""
    renamed = tenancies.withColumnsRenamed(
        {"check_in_date": "start", "check_out_date": "stop"}
    )
    return with_pushdown_barrier(renamed, "start", "stop")


def stays(tenancies: DataFrame) -> DataFrame:
    """Return non-cancelled tenancies of at least one night, as spans."""
    return with_booking_spans(tenancies.where(~is_cancelled())).where("start < stop")


def get_room_stays(tenancies: DataFrame) -> DataFrame:
    """Return stays with a non-null ``room_id``, whether or not that room exists."""
    return stays(tenancies).where("room_id IS NOT NULL")


def get_tenant_stays(tenancies: DataFrame) -> DataFrame:
    """Return stays with a non-null ``tenant_id``."""
    return stays(tenancies).where("tenant_id IS NOT NULL")


def with_property_label(df: DataFrame, estate: Estate, label_col: str) -> DataFrame:
    """Join each row to its room's distinct values of the property column ``label_col``, defaulting to UNKNOWN.

    ``copies`` is the number of times the row would appear in the fact table with that label.
    """
    labels = count_room_variants(
        estate.rooms, estate.properties, coalesce_unknown(label_col)
    )
    return skew_safe_join(df, labels, "room_id", "left", hot="both").fillna(
        {label_col: UNKNOWN, "copies": 1}
    )


def tenancy_facts(estate: Estate, *keep: str) -> DataFrame:
    """Enrich tenancies with the room's update date and property labels, passing the ``keep`` columns through.

    Rooms are joined to properties first, so tenancies are shuffled at most once.
    """
    can_broadcast = is_small_dimension(estate.rooms, estate.properties)
    rooms = build_room_dimension(estate.rooms, estate.properties, can_broadcast).select(
        "room_id", "room_updated_at", "property_name", "property_city"
    )
    return skew_safe_join(
        estate.tenancies,
        rooms,
        "room_id",
        "left",
        hot="both",
        known_small=can_broadcast,
    ).select(
        "id",
        "tenant_id",
        "check_in_date",
        "check_out_date",
        "status",
        "updated_at",
        "room_id",
        "room_updated_at",
        coalesce_unknown("property_name"),
        coalesce_unknown("property_city"),
        *keep,
    )
