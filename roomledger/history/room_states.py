"""Room state history (SCD Type 2) and point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.entities import ROOMS
from roomledger.functions.dates import parse_timestamp
from roomledger.history.versions import stage_with_version
from roomledger.operators.frames import union_all
from roomledger.operators.ordered import OrderedGroups
from roomledger.sources.scratch import checkpoint_to_parquet


def _get_state_changes(raw_rooms: DataFrame, room_log: DataFrame) -> OrderedGroups:
    """Return each room's versions in time order, one per timestamp, excluding no-op updates."""
    state = F.struct("property_id", "room_number", "room_type", "deleted_at").alias(
        "state"
    )
    versions = (
        stage_with_version(ROOMS, union_all([raw_rooms, room_log]))
        .where("version_at IS NOT NULL")
        .groupBy(F.col("id").alias("room_id"), F.col("version_at").alias("valid_from"))
        .agg(F.max(F.struct("update_id", state))["state"].alias("state"))
    )
    ordered_versions = OrderedGroups.of(versions, "room_id", ["valid_from"])
    return ordered_versions.with_previous("previous_state", "state").where(
        "state IS DISTINCT FROM previous_state"
    )


def build_room_history(raw_rooms: DataFrame, room_log: DataFrame) -> DataFrame:
    """Build one row per room state, valid from its update until the next change. The latest is open-ended."""
    periods = _get_state_changes(raw_rooms, room_log).with_next(
        "valid_to", "valid_from"
    )
    return periods.rows.select("room_id", "valid_from", "valid_to", "state.*")


def join_room_state_as_of(
    tenancy_log: DataFrame, raw_rooms: DataFrame, room_log: DataFrame
) -> DataFrame:
    """Join each tenancy update to its room's state as of the update time.

    This as-of join sorts tenancy updates and room changes into one timeline and forward-fills the latest change,
    which avoids a many-to-many join of updates and room versions.
    """
    tenancy_updates = tenancy_log.select(
        "update_id",
        F.col("_id").alias("tenancy_id"),
        "room_id",
        parse_timestamp("updated_at").alias("moment"),
    ).distinct()
    room_changes = _get_state_changes(raw_rooms, room_log).rows.select(
        "room_id",
        F.col("valid_from").alias("moment"),
        F.struct("valid_from", "state.*").alias("change"),
    )
    # Nulls sort first: updates with no timestamp precede all room changes, and room changes come first on a tie.
    timeline = OrderedGroups.of(
        union_all([tenancy_updates, checkpoint_to_parquet(room_changes)]),
        "room_id",
        ["moment", "update_id"],
    )
    return (
        timeline.with_previous("room", "change")
        .rows.where("update_id IS NOT NULL")
        .select(
            "update_id",
            "tenancy_id",
            "room_id",
            F.col("moment").alias("edited_at"),
            F.col("room.valid_from").alias("room_valid_from"),
            "room.property_id",
            "room.room_type",
            F.col("room.deleted_at").alias("room_deleted_at"),
        )
    )
