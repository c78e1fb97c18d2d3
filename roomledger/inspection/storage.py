"""Jobs that inspect export files and raw tables, and publish extracts for analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.entities import ENTITIES, PROPERTIES, ROOMS, TENANCIES, Entity
from roomledger.functions.labels import CANCELLED
from roomledger.functions.naming import snake_case
from roomledger.models import relations
from roomledger.models.rooms import build_room_dimension
from roomledger.models.staging import publish_staging_view, read_staged, exclude_deleted
from roomledger.operators.frames import create_empty_df, union_all
from roomledger.plans.loading import try_load_export, load_export
from roomledger.sources import exports
from roomledger.sources.tables import attach_raw_table, read_export_lines
from roomledger.sources.warehouse import Warehouse, given_or_temporary


def _restore_export_files(spark: SparkSession, data_dir: str, entity: Entity) -> str:
    return exports.restore_files(
        exports.filter_by_entity(read_export_lines(spark, data_dir), entity)
    )


def exported_tenancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all tenancy export files with the source application's key names and an inferred schema.

    Blank lines are skipped, and lines that are not a single JSON object are returned in ``_malformed_line``.
    """
    return exports.scan_documents(
        spark, _restore_export_files(spark, data_dir, TENANCIES), TENANCIES
    )


def exported_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all room export files, normalizing keys to the snake_case column names used on load.

    Keys that map to the same name share a column. Blank and malformed lines are handled as in ``exported_tenancies``.
    """
    return exports.scan_documents(
        spark, _restore_export_files(spark, data_dir, ROOMS), ROOMS, snake_case
    )


def _count_raw_table_rows(warehouse: Warehouse) -> list[DataFrame]:
    return [
        warehouse.read(entity.raw_relation).select(
            F.lit(entity.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("_id").alias("ids"),
        )
        for entity in ENTITIES
        if warehouse.stored_as(entity.raw_relation)
    ]


def raw_table_sizes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register the raw tables and count the rows and distinct ids in each registered table."""
    with given_or_temporary(spark, warehouse) as warehouse:
        for entity in ENTITIES:
            attach_raw_table(warehouse, data_dir, entity)
        return union_all(_count_raw_table_rows(warehouse))


def reload_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each archived export in order and report the raw table counts after each attempt.

    If an export is not ``accepted``, the counts are unchanged from the previous load.
    """
    with given_or_temporary(spark, warehouse) as warehouse:
        landing_dir = exports.restore_files(read_export_lines(spark, data_dir))
        history = [
            create_empty_df(
                spark,
                "export_date DATE, accepted BOOLEAN, table_name STRING, row_count LONG, ids LONG",
            )
        ]
        for export_date, export in exports.list_exports(spark, landing_dir).items():
            attempt_columns = {
                "export_date": F.lit(export_date),
                "accepted": F.lit(try_load_export(warehouse, export, load_export)),
            }
            history += [
                counts.withColumns(attempt_columns)
                for counts in _count_raw_table_rows(warehouse)
            ]
        return union_all(history)


def publish_stays(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a view of stays: non-cancelled tenancies of at least one night, with or without an assigned room."""
    with given_or_temporary(spark, warehouse) as warehouse:
        attach_raw_table(warehouse, data_dir, TENANCIES)
        publish_staging_view(warehouse, TENANCIES)
        query = (
            f"SELECT * FROM {warehouse.full_name(TENANCIES.staged_relation)} "
            f"WHERE status <> '{CANCELLED}' AND check_in_date < check_out_date"
        )
        return warehouse.replace_view(relations.STAYS, query)


def publish_room_pick_list(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the room dimension, excluding deleted rooms, as the pick list for dashboards."""
    rooms = exclude_deleted(read_staged(spark, data_dir, ROOMS))
    room_dimension = build_room_dimension(
        rooms, read_staged(spark, data_dir, PROPERTIES)
    )
    with given_or_temporary(spark, warehouse) as warehouse:
        return warehouse.replace_table(relations.ROOM_PICK_LIST, room_dimension)
