"""Readers for the input tables in a *data folder*, each stored as a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomledger.entities import ENTITIES, Entity
from roomledger.sources.warehouse import Warehouse

EXPORT_LINES_SCHEMA = (
    "line_id BIGINT, export_date DATE, file_name STRING, line_text STRING"
)


def _table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's raw documents from the latest load, with all values as strings."""
    return spark.read.schema(entity.raw_schema).parquet(
        _table_path(data_dir, entity.raw_table)
    )


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[Entity, DataFrame]:
    """Read the raw tables of all three entities."""
    return {entity: read_raw(spark, data_dir, entity) for entity in ENTITIES}


def attach_raw_table(warehouse: Warehouse, data_dir: str, entity: Entity) -> None:
    """Register the entity's raw table in the warehouse as an external table, without copying data."""
    schema = StructType.fromDDL(entity.raw_schema)
    warehouse.attach(
        entity.raw_relation, _table_path(data_dir, entity.raw_table), schema
    )


def read_log(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's change log since the latest load: full documents with ``update_id`` and ``logged_at``."""
    return spark.read.schema(entity.log_schema).parquet(
        _table_path(data_dir, entity.log_table)
    )


def read_logs(spark: SparkSession, data_dir: str) -> dict[Entity, DataFrame]:
    """Read the change logs of all three entities."""
    return {entity: read_log(spark, data_dir, entity) for entity in ENTITIES}


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of export files, one row per line."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(
        _table_path(data_dir, "export_lines")
    )
