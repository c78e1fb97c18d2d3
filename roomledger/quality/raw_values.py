"""Checks on the raw tables, which hold unmodified source values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.entities import Entity
from roomledger.functions.dates import detect_date_format, has_invalid_date
from roomledger.operators.frames import union_all


def unpivot_date_columns(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return one row per raw row and date column, with its ``raw_value``."""
    return union_all(
        df.withColumns(
            {"table_name": F.lit(entity.raw_table), "id": F.col("_id")}
        ).unpivot(["table_name", "id"], entity.date_columns, "column_name", "raw_value")
        for entity, df in raw_tables.items()
    )


def count_date_formats(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the values in each date column by format."""
    return (
        unpivot_date_columns(raw_tables)
        .groupBy(
            "table_name",
            "column_name",
            detect_date_format("raw_value").alias("date_format"),
        )
        .agg(F.count("*").alias("row_count"))
    )


def find_unparseable_dates(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return each date value that staging cannot parse, with its document id and column."""
    return (
        unpivot_date_columns(raw_tables)
        .where(has_invalid_date("raw_value"))
        .groupBy("table_name", "id", "column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def find_duplicate_ids(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return duplicate ids with their row and distinct version counts. One version means exact duplicates."""
    return union_all(
        df.groupBy(entity.columns)
        .count()
        .groupBy(F.lit(entity.raw_table).alias("table_name"), F.col("_id").alias("id"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .where("row_count > 1")
        for entity, df in raw_tables.items()
    )
