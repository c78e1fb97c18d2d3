"""Checks for records that the occupancy marts silently ignore or merge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.entities import PROPERTIES, ROOMS, TENANCIES, Entity
from roomledger.models.staging import Estate
from roomledger.models.tenancies import with_booking_spans
from roomledger.operators.frames import union_all
from roomledger.operators.joins import skew_safe_join, with_match_flag


def _find_violations(entity: Entity, rows: DataFrame, **checks: Column) -> DataFrame:
    """Return one row per input row and check whose condition is true, with the check's name in ``problem``."""
    return (
        rows.withColumns(checks | {"table_name": F.lit(entity.raw_table)})
        .unpivot(["table_name", "id"], list(checks), "problem", "found")
        .where("found")
    )


def _with_parent_flag(
    rows: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    return with_match_flag(
        rows, parents.select(F.col("id").alias(foreign_key)), "has_parent"
    )


def _foreign_key_checks(foreign_key: str) -> dict[str, Column]:
    return {
        "missing_parent": F.isnull(foreign_key),
        "unknown_parent": F.isnotnull(foreign_key) & ~F.col("has_parent"),
    }


def _date_range_checks(start_col: str, end_col: str) -> dict[str, Column]:
    return {
        "missing_date": F.isnull(start_col) | F.isnull(end_col),
        "inverted_dates": F.col(start_col) > F.col(end_col),
    }


def find_invalid_records(estate: Estate) -> DataFrame:
    """Count the rows excluded from occupancy by broken references or empty date ranges, per table, id and problem."""
    properties, rooms, tenancies = estate
    findings = [
        _find_violations(
            PROPERTIES,
            with_match_flag(
                properties, rooms.select(F.col("property_id").alias("id")), "has_rooms"
            ),
            no_rooms=~F.col("has_rooms"),
            **_date_range_checks("lease_start_date", "lease_end_date"),
        ),
        _find_violations(
            ROOMS,
            _with_parent_flag(rooms, "property_id", properties),
            **_foreign_key_checks("property_id"),
        ),
        _find_violations(
            TENANCIES,
            _with_parent_flag(with_booking_spans(tenancies), "room_id", rooms),
            zero_nights=F.col("start") == F.col("stop"),
            **_foreign_key_checks("room_id"),
            **_date_range_checks("start", "stop"),
        ),
    ]
    return (
        union_all(findings)
        .groupBy("table_name", "id", "problem")
        .agg(F.count("*").alias("row_count"))
    )


def find_duplicate_property_names(properties: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return properties that share a name with another property, with the room count of each."""
    property_names = properties.select(
        "property_name", F.col("id").alias("property_id")
    ).distinct()
    shared_names = (
        property_names.groupBy("property_name")
        .agg(F.count("*").alias("namesakes"))
        .where("namesakes > 1")
    )
    room_counts = rooms.groupBy("property_id").agg(
        F.count_distinct("id").alias("rooms")
    )
    duplicates = skew_safe_join(property_names, shared_names, "property_name")
    return (
        skew_safe_join(duplicates, room_counts, "property_id", "left")
        .fillna({"rooms": 0})
        .select("property_name", "property_id", "namesakes", "rooms")
    )
