"""Staging for raw documents: uppercase labels, parse dates and add soft-delete flags.

Staging does not filter or deduplicate rows. Select expressions are SQL strings so that the published views
and the DataFrames used by jobs share one definition.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roomledger.entities import ENTITIES, PROPERTIES, ROOMS, TENANCIES, Entity
from roomledger.functions.dates import day_sql, strict_day_sql
from roomledger.functions.labels import label_sql
from roomledger.sources.tables import read_raw, read_raw_tables
from roomledger.sources.warehouse import Warehouse


class Estate(NamedTuple):
    """The three staged tables. They may contain duplicate ids and orphaned foreign keys."""

    properties: DataFrame
    rooms: DataFrame
    tenancies: DataFrame


def _build_select_exprs(entity: Entity, strict: bool = False) -> list[str]:
    parse_date_sql = strict_day_sql if strict else day_sql

    def build_date_exprs(*columns: str) -> list[str]:
        return [f"{parse_date_sql(column)} AS {column}" for column in columns]

    # is_deleted checks the raw value, so an unparseable deleted_at still sets the flag even though the date is null.
    audit_exprs = [
        *build_date_exprs("updated_at", "deleted_at"),
        "deleted_at IS NOT NULL AS is_deleted",
    ]
    exprs_by_entity = {
        PROPERTIES: [
            f"{label_sql('name')} AS property_name",
            f"{label_sql('city')} AS property_city",
            *build_date_exprs("lease_start_date", "lease_end_date"),
            *audit_exprs,
        ],
        ROOMS: [
            "property_id",
            "room_number",
            f"{label_sql('type')} AS room_type",
            *audit_exprs,
        ],
        TENANCIES: [
            "room_id",
            "tenant_id",
            *build_date_exprs("check_in_date", "check_out_date"),
            f"{label_sql('status')} AS status",
            *build_date_exprs("updated_at"),
        ],
    }
    return ["_id AS id", *exprs_by_entity[entity]]


def stage(
    entity: Entity, raw_df: DataFrame, *passthrough_cols: str, strict: bool = False
) -> DataFrame:
    """Stage raw rows or logged updates, leaving ``passthrough_cols`` unchanged.

    Unparseable dates become null, or fail the job if ``strict`` is set.
    """
    return raw_df.selectExpr(*_build_select_exprs(entity, strict), *passthrough_cols)


def stage_estate(raw_tables: Mapping[Entity, DataFrame]) -> Estate:
    """Stage all three raw tables."""
    return Estate(*(stage(entity, raw_tables[entity]) for entity in ENTITIES))


def publish_staging_view(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Publish the entity's staging view, which reflects later changes to the warehouse's raw table."""
    query = f"SELECT {', '.join(_build_select_exprs(entity))} FROM {warehouse.full_name(entity.raw_relation)}"
    return warehouse.replace_view(entity.staged_relation, query)


def exclude_deleted(staged_df: DataFrame) -> DataFrame:
    """Filter out soft-deleted properties or rooms."""
    return staged_df.where("NOT is_deleted")


def read_staged(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read and stage one raw table from ``data_dir``."""
    return stage(entity, read_raw(spark, data_dir, entity))


def read_estate(spark: SparkSession, data_dir: str) -> Estate:
    """Read and stage all three raw tables from ``data_dir``."""
    return stage_estate(read_raw_tables(spark, data_dir))
