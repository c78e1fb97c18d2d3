"""Reports on how the staging cleaning rules affect raw values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.entities import PROPERTIES, ROOMS, TENANCIES
from roomledger.functions.dates import INVALID_DATE_PREFIX, parse_date, has_invalid_date
from roomledger.functions.labels import UNKNOWN, label_sql
from roomledger.models.staging import read_staged, stage
from roomledger.operators.frames import union_all
from roomledger.quality.raw_values import unpivot_date_columns
from roomledger.sources.tables import read_raw, read_raw_tables

_LABEL_COLUMNS = {PROPERTIES: ["name", "city"], ROOMS: ["type"], TENANCIES: ["status"]}


def _count_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per distinct raw value of each label column, and add the staged ``label``."""
    raw_values = union_all(
        read_raw(spark, data_dir, entity).unpivot(
            [], columns, "column_name", "raw_value"
        )
        for entity, columns in _LABEL_COLUMNS.items()
    )
    return (
        raw_values.groupBy("column_name", "raw_value")
        .count()
        .withColumn("label", F.expr(label_sql("raw_value")))
    )


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels for which upper-casing merges multiple raw spellings, with spelling and row counts."""
    return (
        _count_label_values(spark, data_dir)
        .where("raw_value IS NOT NULL")
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("spellings"), F.sum("count").alias("row_count"))
        .where("spellings > 1")
    )


def unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows reported as UNKNOWN in each label column."""
    unknown_count = F.when(F.col("label") == UNKNOWN, F.col("count")).otherwise(0)
    return (
        _count_label_values(spark, data_dir)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(unknown_count).alias("unknown_rows"),
        )
    )


def deletion_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return soft-deleted properties and rooms. Those without a deletion date still count as available."""
    return union_all(
        read_staged(spark, data_dir, entity)
        .where("is_deleted")
        .select(F.lit(entity.name).alias("table_name"), "id", "deleted_at")
        for entity in (PROPERTIES, ROOMS)
    )


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw date column: non-null count, parseable count, and earliest and latest parsed dates."""
    return (
        unpivot_date_columns(read_raw_tables(spark, data_dir))
        .withColumn("day", parse_date("raw_value"))
        .groupBy("table_name", "column_name")
        .agg(
            F.count("raw_value").alias("filled"),
            F.count("day").alias("readable"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )


def strictly_staged_tenancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all tenancies in strict mode. Rows that would raise get null dates and the ``error`` message instead."""
    date_columns = TENANCIES.date_columns
    error = F.coalesce(
        *(
            F.when(has_invalid_date(name), F.concat(F.lit(INVALID_DATE_PREFIX), name))
            for name in date_columns
        )
    )
    flagged = read_raw(spark, data_dir, TENANCIES).withColumn("error", error)
    sanitized = flagged.withColumns(
        {name: F.when(F.isnull("error"), F.col(name)) for name in date_columns}
    )
    return stage(TENANCIES, sanitized, "error", strict=True)
