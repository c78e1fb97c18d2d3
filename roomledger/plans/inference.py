"""Load exports with schema inference, so that new keys automatically become typed columns."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.entities import ENTITIES, Entity
from roomledger.functions.naming import quoted_col, snake_case
from roomledger.operators.frames import union_all
from roomledger.session import run_concurrently
from roomledger.sources import exports
from roomledger.sources.warehouse import Warehouse


def _load_entity(warehouse: Warehouse, landing: str, entity: Entity) -> DataFrame:
    documents = exports.scan_documents(warehouse.spark, landing, entity, snake_case)
    return warehouse.replace_table(f"{entity.raw_relation}_inferred", documents)


def _profile_columns(entity: Entity, stored: DataFrame) -> DataFrame:
    """Return the data type and non-null count of each populated column in a stored table, per export."""
    *data_fields, (export_date_col, _), malformed_field = stored.dtypes
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count(quoted_col(name)).alias("filled"),
        )
        for name, data_type in [*data_fields, malformed_field]
    )
    return (
        stored.groupBy(F.col(export_date_col).alias("export_date"))
        .agg(F.count("*").alias("row_count"), F.array(*column_stats).alias("columns"))
        .select(
            F.lit(entity.name).alias("table_name"),
            "export_date",
            F.inline("columns"),
            "row_count",
        )
        .where("filled > 0")
    )


def load_with_schema_inference(warehouse: Warehouse, landing: str) -> DataFrame:
    """Overwrite ``raw.<entity>_inferred`` with all exports in ``landing``, and return a column profile.

    Types are inferred from every line. Nested values become structs and arrays, mixed-type keys become strings,
    and dates stay as strings for staging to parse. Keys with the same snake_case form map to the same column.
    ``_export_date`` identifies the source export, and unparseable lines are preserved in ``_malformed_line``.
    """
    load_tasks = (
        partial(_load_entity, warehouse, landing, entity) for entity in ENTITIES
    )
    with warehouse.all_or_nothing():
        profile_df = union_all(
            map(
                _profile_columns,
                ENTITIES,
                run_concurrently(warehouse.spark, *load_tasks),
            )
        )
    column_window = Window.partitionBy("table_name", "column_name")
    return profile_df.withColumn(
        "first_export", F.min("export_date").over(column_window)
    )
