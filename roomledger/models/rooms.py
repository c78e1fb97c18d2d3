"""Rooms joined to their properties, and each room's availability window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators import spans
from roomledger.operators.frames import with_pushdown_barrier, repartition_evenly
from roomledger.operators.joins import join_fits_broadcast, skew_safe_join

_LEASE_COLUMNS = (
    "id",
    "property_name",
    "property_city",
    "lease_start_date",
    "lease_end_date",
    "deleted_at",
)


def is_small_dimension(rooms: DataFrame, properties: DataFrame) -> bool:
    """Return whether the room dimension is small enough to broadcast. Check once per job and reuse the result."""

    def project_for_sizing(staged_df: DataFrame) -> DataFrame:
        # Dates are fixed-width, so a placeholder gives the same size estimate without parsing them.
        return staged_df.selectExpr(
            *(
                name if dtype == "string" else f"0 AS {name}"
                for name, dtype in staged_df.dtypes
            )
        )

    sides = map(
        project_for_sizing, (rooms, properties.withColumnRenamed("id", "property_id"))
    )
    return join_fits_broadcast(*sides, "property_id")


def _join_properties(
    rooms: DataFrame, properties: DataFrame, small: bool = False
) -> DataFrame:
    def prefix_columns(staged_df: DataFrame, prefix: str) -> DataFrame:
        renames = {
            column: f"{prefix}_{column}"
            for column in ("id", "updated_at", "deleted_at")
        }
        return staged_df.drop("is_deleted").withColumnsRenamed(renames)

    return skew_safe_join(
        prefix_columns(rooms, "room"),
        prefix_columns(properties, "property"),
        "property_id",
        "left",
        hot="both",
        known_small=small,
    )


def build_room_leases(rooms: DataFrame, properties: DataFrame) -> DataFrame:
    """Left join rooms to properties to add the property's lease dates and deletion date."""
    return _join_properties(rooms, properties).select(
        "room_id",
        "room_number",
        "room_type",
        "property_id",
        "property_name",
        "property_city",
        "room_deleted_at",
        "property_deleted_at",
        "lease_start_date",
        "lease_end_date",
    )


def build_room_dimension(
    rooms: DataFrame, properties: DataFrame, small: bool = False
) -> DataFrame:
    """Left join rooms to properties to add the property's labels, lease dates and update date."""
    return _join_properties(rooms, properties, small).select(
        "room_id",
        "room_updated_at",
        "room_number",
        "room_type",
        "property_id",
        "property_name",
        "property_city",
        "property_updated_at",
        "lease_start_date",
        "lease_end_date",
    )


def _build_weighted_leases(
    rooms: DataFrame, properties: DataFrame, small: bool = False
) -> DataFrame:
    """Like ``build_room_leases``, but collapse duplicate property rows into one row with a ``copies`` count.

    A duplicated property multiplies its rooms' metrics. Carrying the count as a weight keeps the join linear
    when a large property also has many duplicates. ``copies`` is null for a room with no matching property.
    """
    return _join_properties(
        rooms,
        properties.groupBy(*_LEASE_COLUMNS).agg(F.count("*").alias("copies")),
        small,
    )


def count_room_variants(
    rooms: DataFrame, properties: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Count the ``build_room_leases`` rows per room id and ``group_cols``, as ``copies``.

    Joining bookings to this result avoids fan-out from duplicate room rows.
    """
    copies = F.sum(F.coalesce("copies", F.lit(1))).alias("copies")
    return (
        _build_weighted_leases(rooms, properties)
        .groupBy("room_id", *group_cols)
        .agg(copies)
    )


def to_availability_windows(leases: DataFrame) -> DataFrame:
    """Add each room's availability window as a span, dropping rooms that are never available.

    The lease end date is inclusive. Room and property deletion dates are exclusive.
    """
    stop = F.least(
        F.date_add("lease_end_date", 1), "property_deleted_at", "room_deleted_at"
    )
    # least() skips nulls, which is correct for deletion dates but would make a lease with no end date open-ended.
    windows = leases.withColumns(
        {
            "start": F.col("lease_start_date"),
            "stop": F.when(F.isnotnull("lease_end_date"), stop),
        }
    )
    return with_pushdown_barrier(windows, "start", "stop").where(
        "room_id IS NOT NULL AND start < stop"
    )


def build_room_windows(
    rooms: DataFrame, properties: DataFrame, *label_cols: str, small: bool = False
) -> DataFrame:
    """Return room availability spans with ``room_id``, ``copies`` and the requested ``label_cols``."""
    return to_availability_windows(
        _build_weighted_leases(rooms, properties, small)
    ).select("room_id", *label_cols, "start", "stop", "copies")


def available_days(rooms: DataFrame, properties: DataFrame) -> DataFrame:
    """Return one row per room row, matching property row and available day."""
    windows = repartition_evenly(
        to_availability_windows(build_room_leases(rooms, properties))
    )
    return spans.explode_by_day(windows, "room_id", "property_id", "property_name")
