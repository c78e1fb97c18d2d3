"""Load exports into the raw layer, either atomically or with invalid lines quarantined."""

import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomledger.entities import ENTITIES, Entity
from roomledger.models.relations import QUARANTINE
from roomledger.session import run_concurrently
from roomledger.sources import discovery, exports
from roomledger.sources.scratch import (
    checkpoint_to_parquet,
    create_scratch_folder,
    scratch_scope,
)
from roomledger.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

_QUARANTINE_COLUMNS = ["line_id", "export_date", "file_name", "reason", "line_text"]

# Loads an export folder into a warehouse, or raises ExportRejected.
LoadJob = Callable[[Warehouse, str], object]


class ExportRejected(ValueError):
    """Raised when an export fails validation. No table is modified."""


def _write_validated_draft(
    warehouse: Warehouse, export: str, entity: Entity, strict: bool
) -> tuple[str, StructType]:
    """Parse one file into an unpublished folder, validate it, and return the folder and its schema.

    Error flags are written alongside the data and read back for validation, so the JSON is parsed only once.
    """
    spark = warehouse.spark
    error_flags = ["malformed", "unreadable_date"] if strict else ["malformed"]
    column_names = entity.keys if strict else entity.columns
    parsed = exports.parse_documents(exports.read_lines(spark, export, entity), entity)
    df = parsed.selectExpr(*entity.columns, *error_flags).toDF(
        *column_names, *error_flags
    )
    folder = warehouse.write_draft(entity.raw_relation, df)
    invalid_rows = (
        spark.read.schema(df.schema).parquet(folder).where(" OR ".join(error_flags))
    )
    if row := invalid_rows.first():
        reason = (
            "a malformed line"
            if row.malformed
            else f"an unreadable date in the document {row['_id']}"
        )
        raise ExportRejected(f"{entity.file_name} in {export} has {reason}.")
    return folder, df.drop(*error_flags).schema


def _write_draft_with_new_keys(
    warehouse: Warehouse, export: str, entity: Entity
) -> tuple[str, StructType]:
    """Like ``_write_validated_draft``, but append a string column for each new field in the file."""
    spark = warehouse.spark
    lines = exports.read_lines(spark, export, entity)
    fields = {name: discovery.Field(name) for name in entity.columns}
    fields |= {field.name: field for field in discovery.discover_fields(lines)}
    df = discovery.read_fields(
        lines, list(fields.values()), malformed=F.col("malformed")
    )
    folder = warehouse.write_draft(entity.raw_relation, df)
    malformed_flag = df.columns[-1]
    if not spark.read.schema(df.schema).parquet(folder).where(malformed_flag).isEmpty():
        raise ExportRejected(f"{entity.file_name} in {export} has a malformed line.")
    return folder, df.drop(malformed_flag).schema


def load_export(
    warehouse: Warehouse, export: str, strict: bool = False, new_keys: bool = False
) -> None:
    """Replace the three raw tables with the documents in the folder ``export``.

    The tables are swapped only after all three files have been written and validated, so a malformed
    line raises ``ExportRejected`` and changes nothing. A ``strict`` load also rejects unparseable dates, and
    keeps the source key names instead of converting them to snake_case. With ``new_keys``, every top-level key
    is loaded, and spelling variants of a key map to the column with its snake_case name.
    """
    if strict and new_keys:
        raise ValueError("A strict load takes only the known keys.")
    writer = (
        _write_draft_with_new_keys
        if new_keys
        else partial(_write_validated_draft, strict=strict)
    )
    drafts = run_concurrently(
        warehouse.spark,
        *(partial(writer, warehouse, export, entity) for entity in ENTITIES),
    )
    with warehouse.all_or_nothing():
        for entity, (folder, schema) in zip(ENTITIES, drafts):
            warehouse.attach(entity.raw_relation, folder, schema)


def try_load_export(warehouse: Warehouse, export: str, job: LoadJob) -> bool:
    """Run ``job`` on the export and return whether it was accepted. A rejection is logged instead of raised."""
    try:
        job(warehouse, export)
    except ExportRejected as exc:
        _log.warning("Skipping an export: %s", exc)
        return False
    return True


def load_latest_valid_export(
    warehouse: Warehouse, export_dirs: Iterable[str], job: LoadJob
) -> None:
    """Run ``job`` on each of ``export_dirs``, which must be ordered newest first, until one is accepted.

    Every export is a full snapshot, so older ones are skipped once one loads. If none is valid, a new
    warehouse gets empty tables. An already loaded warehouse is left unchanged, and ``ExportRejected`` is raised.
    """
    if any(try_load_export(warehouse, export, job) for export in export_dirs):
        return
    if warehouse.published().keys() & {entity.raw_relation for entity in ENTITIES}:
        raise ExportRejected("No export is sound.")
    job(warehouse, create_scratch_folder(warehouse.spark, "empty-export"))


def load_archive_with_quarantine(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Load the valid lines of archived exports, quarantine the rest, and return the quarantine table.

    Documents go to ``raw.<entity>_by_export``. All four tables are partitioned by ``export_date``, and only
    the partitions for exports in ``archive`` are overwritten.
    """
    spark = warehouse.spark
    reason = (
        F.when(F.col("malformed"), "malformed")
        .when(F.isnull("_id"), "missing_id")
        .when(F.col("unreadable_date"), "unreadable_date")
    )
    classified = exports.parse_known_files(archive).withColumn("reason", reason)
    classified = classified.withColumn(
        "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
    )
    export_dates = [
        row.export_date for row in archive.select("export_date").distinct().collect()
    ]
    write_partitions = partial(
        warehouse.replace_partitions, column="export_date", days=export_dates
    )

    with scratch_scope(spark), warehouse.all_or_nothing():
        # Checkpoint so that the JSON is parsed only once for all four tables.
        classified = checkpoint_to_parquet(classified)
        tables = {
            QUARANTINE: classified.where("reason IS NOT NULL").select(
                _QUARANTINE_COLUMNS
            )
        }
        for entity in ENTITIES:
            valid_rows = exports.filter_by_entity(classified, entity).where(
                "reason IS NULL"
            )
            tables[f"{entity.raw_relation}_by_export"] = valid_rows.select(
                *entity.columns, "export_date"
            )
        run_concurrently(
            spark,
            *(
                partial(write_partitions, relation, df)
                for relation, df in tables.items()
            ),
        )
    return warehouse.read(QUARANTINE).select(_QUARANTINE_COLUMNS)
