"""Data quality scorecard: defect rates by raw table and defect type, for monitoring across loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.entities import Entity
from roomledger.models.staging import stage_estate
from roomledger.operators.frames import union_all
from roomledger.quality.raw_values import find_duplicate_ids, find_unparseable_dates
from roomledger.quality.records import find_invalid_records


def compute_defect_rates(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return the affected row count and its ``share`` of the table for each table and detected ``problem``."""
    duplicate_type = F.when(
        F.col("version_count") > 1, "conflicting_versions"
    ).otherwise("plain_copies")
    defect_dfs = [
        find_invalid_records(stage_estate(raw_tables)),
        find_unparseable_dates(raw_tables).withColumn(
            "problem", F.concat(F.lit("unreadable_"), "column_name")
        ),
        find_duplicate_ids(raw_tables).withColumn("problem", duplicate_type),
    ]
    # Each table's total is unioned in as a row with a null problem, so it is the maximum row_count for that table.
    table_count_dfs = (
        df.select(
            F.lit(entity.raw_table).alias("table_name"), F.count("*").alias("row_count")
        )
        for entity, df in raw_tables.items()
    )
    return (
        union_all([*defect_dfs, *table_count_dfs])
        .groupBy("table_name", "problem")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn(
            "table_rows", F.max("row_count").over(Window.partitionBy("table_name"))
        )
        .where("problem IS NOT NULL")
        .withColumn("share", F.col("row_count") / F.col("table_rows"))
    )
