"""Reading, parsing and restoring export files.

An *export* is a folder with one JSON Lines file, or one folder of part files, per entity. A *landing
folder* holds successive exports as ``export_date=<day>/<file>`` or ``export_date=<day>/file_name=<file>/``.
The *archive* is a table of the same data, with one row per line.
"""

from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.entities import ENTITIES, Entity
from roomledger.functions.dates import has_invalid_date
from roomledger.operators.frames import create_empty_df, union_all
from roomledger.sources import discovery, folders
from roomledger.sources.json_lines import restore_number_literals, with_parsed_document
from roomledger.sources.scratch import create_scratch_folder

ORIGIN_SCHEMA = "export_date DATE, file_name STRING"


def restore_files(archive_df: DataFrame, landing_dir: str | None = None) -> str:
    """Write archived lines back out as JSON Lines files, and return the landing folder path."""
    landing_dir = landing_dir or create_scratch_folder(
        archive_df.sparkSession, "exports"
    )
    lines_df = archive_df.select("export_date", "file_name", "line_text")
    lines_df.write.mode("append").partitionBy("export_date", "file_name").text(
        landing_dir
    )
    return landing_dir


def restore_exports_lazily(
    archive_df: DataFrame, newest_first: bool = False
) -> Iterator[str]:
    """Return an iterator of export folders, restoring each one from the archive on demand."""
    days = sorted(
        (day for (day,) in archive_df.select("export_date").distinct().collect()),
        reverse=newest_first,
    )
    return (
        f"{restore_files(archive_df.where(F.col('export_date') == day))}/export_date={day}"
        for day in days
    )


def list_exports(spark: SparkSession, landing_dir: str) -> dict[date, str]:
    """Return the export folders in ``landing_dir`` by date, oldest first. Other entries are ignored."""
    export_dirs = {}
    for name in folders.list_names(spark, landing_dir):
        if name.startswith("export_date="):
            with suppress(ValueError):
                export_dirs[date.fromisoformat(name.removeprefix("export_date="))] = (
                    f"{landing_dir}/{name}"
                )
    return export_dirs


def get_entity_paths(spark: SparkSession, export_dir: str, entity: Entity) -> list[str]:
    """Return the paths matching the entity's file in an export, or an empty list if the file is missing."""
    # A missing file is read as an empty table, so a mistyped path would otherwise truncate all three tables.
    if not folders.exists(spark, export_dir):
        raise FileNotFoundError(f"There is no export at {export_dir}.")
    names = folders.list_names(spark, export_dir)
    return [
        f"{export_dir}/{name}"
        for name in names
        if name.removeprefix("file_name=") == entity.file_name
    ]


def read_lines(spark: SparkSession, export_dir: str, entity: Entity) -> DataFrame:
    """Read the entity's file into a ``line_text`` column, one row per line."""
    return spark.read.schema("line_text STRING").text(
        get_entity_paths(spark, export_dir, entity), lineSep="\n"
    )


def scan_documents(
    spark: SparkSession,
    landing_dir: str,
    entity: Entity,
    column_name: Callable[[str], str] = str,
    raise_malformed: bool = False,
) -> DataFrame:
    """Read the entity from all exports with ``discovery.read_with_inferred_schema``, adding ``_export_date``."""
    line_dfs = [create_empty_df(spark, "line_text STRING, day DATE")]
    for day, export_dir in list_exports(spark, landing_dir).items():
        line_dfs.append(
            read_lines(spark, export_dir, entity).withColumn("day", F.lit(day))
        )
    return discovery.read_with_inferred_schema(
        union_all(line_dfs), column_name, raise_malformed, _export_date=F.col("day")
    )


def parse_documents(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse each non-blank line, adding the entity's raw columns and two data quality flags.

    Values remain strings, missing keys become null, and unknown keys are ignored. ``malformed`` flags lines that
    are not a single JSON object, and ``unreadable_date`` flags those with a date that staging cannot parse.
    """
    fields_ddl = ", ".join(f"{key}: STRING" for key in entity.keys)
    column_exprs = (
        f"{restore_number_literals(f'document.{key}')} AS {column}"
        for key, column in zip(entity.keys, entity.columns)
    )
    return (
        with_parsed_document(lines_df, f"STRUCT<{fields_ddl}>")
        .selectExpr("*", *column_exprs, "document IS NULL AS malformed")
        .withColumn("unreadable_date", has_invalid_date(*entity.date_columns))
        .drop("document")
    )


def filter_by_entity(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows whose ``file_name`` matches the entity's file."""
    return lines_df.where(F.col("file_name") == entity.file_name)


def parse_known_files(lines_df: DataFrame) -> DataFrame:
    """Apply ``parse_documents`` with the entity schema for each ``file_name``. Unknown files are ignored."""
    return union_all(
        parse_documents(filter_by_entity(lines_df, entity), entity)
        for entity in ENTITIES
    )


def list_well_formed_exports(archive_df: DataFrame, parsed_df: DataFrame) -> list[date]:
    """Return the dates of archived exports with no malformed lines in ``parsed_df``, oldest first."""
    lines_df = union_all(
        [archive_df.select("export_date"), parsed_df.select("export_date", "malformed")]
    )
    status_df = lines_df.groupBy("export_date").agg(
        F.bool_or("malformed").alias("failed")
    )
    return sorted(row.export_date for row in status_df.collect() if not row.failed)
