"""Load and build jobs over a data folder. They publish to ``warehouse``, or to a temporary one if omitted.

The load jobs restore the folder's archived export lines to files and read from those. To load files that
are already in storage, call ``loading.load_export``, ``refresh.full_refresh`` or ``refresh.strict_refresh``.
"""

from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.entities import ENTITIES, Entity
from roomledger.functions.naming import quoted_col
from roomledger.models.occupancy import sort_by_occupancy_rate
from roomledger.models.relations import CALENDAR, FACTS, MONTHLY, OVERALL
from roomledger.operators.frames import skew_safe_sort, union_all
from roomledger.plans import inference, loading, refresh
from roomledger.sources.exports import restore_files, restore_exports_lazily
from roomledger.sources.scratch import checkpoint_to_parquet, scratch_scope
from roomledger.sources.tables import attach_raw_table, read_export_lines
from roomledger.sources.warehouse import Warehouse, given_or_temporary

_DOCUMENT_COLUMNS = [
    "table_name",
    "_id",
    "name",
    "city",
    "lease_start_date",
    "lease_end_date",
    "property_id",
    "room_number",
    "type",
    "room_id",
    "tenant_id",
    "check_in_date",
    "check_out_date",
    "status",
    "updated_at",
    "deleted_at",
]


def _load_latest_export(
    warehouse: Warehouse, data_dir: str, job: loading.LoadJob
) -> None:
    with scratch_scope(warehouse.spark):
        export_dirs = restore_exports_lazily(
            read_export_lines(warehouse.spark, data_dir), newest_first=True
        )
        loading.load_latest_valid_export(warehouse, export_dirs, job)


def _refresh_sequentially(
    warehouse: Warehouse, data_dir: str, job: loading.LoadJob = refresh.full_refresh
) -> bool:
    """Run ``job`` on every export, oldest first, and return whether any was accepted.

    If none is accepted, a new warehouse gets empty tables.
    """
    with scratch_scope(warehouse.spark):
        export_dirs = restore_exports_lazily(
            read_export_lines(warehouse.spark, data_dir)
        )
        accepted = [
            loading.try_load_export(warehouse, export, job) for export in export_dirs
        ]
        if not any(accepted):
            loading.load_latest_valid_export(warehouse, [], job)
    return any(accepted)


def _unpivot_new_columns(warehouse: Warehouse, entity: Entity) -> DataFrame:
    raw = warehouse.read(entity.raw_relation)
    cells = (
        F.struct(F.lit(name), quoted_col(name).alias("text"))
        for name in raw.drop(*entity.columns).columns
    )
    cell_array = (
        F.array(*cells)
        .cast("ARRAY<STRUCT<column_name: STRING, text: STRING>>")
        .alias("cells")
    )
    text = F.col("text")
    is_nested = F.col("text").rlike(r"\A[\[{]")
    return (
        raw.select("_id", cell_array)
        .select("_id", F.inline("cells"))
        .where(text.isNotNull())
        .select(
            F.lit(entity.name).alias("table_name"),
            F.col("_id").alias("id"),
            "column_name",
            F.when(~is_nested, text).alias("value"),
            F.when(is_nested, text).alias("nested_value"),
        )
    )


def load_raw_exports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace the raw tables with the latest export that has no malformed line, and return their rows.

    One row per document, tagged with its ``table_name`` and with null in the other tables' columns. Keys are
    converted to snake_case and values remain raw strings. Unknown keys and blank lines are ignored.
    """
    with given_or_temporary(spark, warehouse) as warehouse:
        _load_latest_export(warehouse, data_dir, loading.load_export)
        tables = (
            warehouse.read(entity.raw_relation).withColumn(
                "table_name", F.lit(entity.name)
            )
            for entity in ENTITIES
        )
        return union_all(tables).select(_DOCUMENT_COLUMNS)


def load_inferred_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all exports with schema inference, preserving keys added by the source application.

    Returns one row per table, export and populated column: its type, its non-null count in that export,
    and the export in which it first appeared.
    """
    landing_dir = restore_files(read_export_lines(spark, data_dir))
    with given_or_temporary(spark, warehouse) as warehouse:
        return inference.load_with_schema_inference(warehouse, landing_dir)


def load_with_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the valid lines of every export, quarantining invalid ones so that they don't block the load.

    Returns the quarantine table: one row per rejected line, unchanged, with the first matching reason
    among 'malformed', 'missing_id' and 'unreadable_date'.
    """
    with given_or_temporary(spark, warehouse) as warehouse:
        # Checkpoint because a partitioned table is readable only via the catalog, and temporary ones are dropped on exit.
        return checkpoint_to_parquet(
            loading.load_archive_with_quarantine(
                warehouse, read_export_lines(spark, data_dir)
            )
        )


def warehouse_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the staging views, the calendar and the three marts from the raw tables.

    Returns one row per relation, computed from the stored data: its layer, whether it is a view or a table,
    its row count, and for the two occupancy marts their total room-days, which must match.
    """
    with given_or_temporary(spark, warehouse) as warehouse:
        for entity in ENTITIES:
            attach_raw_table(warehouse, data_dir, entity)
        refresh.build_warehouse(warehouse)
        return refresh.summarize_relations(warehouse)


def elt_full_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the marts from the latest well-formed export, and return monthly occupancy by property.

    This is the nightly job. The result contains no data from earlier or rejected exports.
    """
    with given_or_temporary(spark, warehouse) as warehouse:
        _load_latest_export(warehouse, data_dir, refresh.full_refresh)
        return warehouse.read(MONTHLY).orderBy("property_name", "month")


def strict_full_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the marts from the latest export whose dates all parse, and return all-time occupancy.

    For audited figures: no date is silently nulled, overlapping tenancies are reported, and only days in the
    calendar of the non-deleted properties are counted.
    """
    with given_or_temporary(spark, warehouse) as warehouse:
        _load_latest_export(warehouse, data_dir, refresh.strict_refresh)
        return sort_by_occupancy_rate(warehouse.read(OVERALL))


def reopen_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh from each export in order, then reopen the warehouse by location and query the tenancy mart.

    The reader uses its own catalog names, rebuilds nothing, and sees only the latest accepted export. Rows
    are sorted by id. To query an existing warehouse, call ``Warehouse.open`` or run ``roomledger query``.
    """
    with given_or_temporary(spark, warehouse) as warehouse:
        _refresh_sequentially(warehouse, data_dir)
        with closing(
            Warehouse.open(spark, warehouse.location, keep_name=False)
        ) as reader:
            return skew_safe_sort(
                spark.sql(f"SELECT * FROM {reader.full_name(FACTS)}"), "id"
            )


def refresh_with_new_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh from each export in order with schema evolution on the raw tables, and return the new columns' values.

    One row per stored document and non-null new column. Strings that start with a bracket or a brace go in
    ``nested_value``, and all others in ``value``. The new columns don't affect the marts.
    """
    with given_or_temporary(spark, warehouse) as warehouse:
        _refresh_sequentially(
            warehouse, data_dir, partial(refresh.full_refresh, new_keys=True)
        )
        return union_all(_unpivot_new_columns(warehouse, entity) for entity in ENTITIES)


def expire_replaced_data(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh from each export in order, then delete the data files replaced or rejected during this run.

    Returns one row per stored table, computed after cleanup: the row count visible to readers, the row count
    across all remaining files, and the bytes freed. The result is empty if no export was accepted.
    """
    tables = {entity.raw_table: entity.raw_relation for entity in ENTITIES}
    tables |= {
        relation.partition(".")[2]: relation
        for relation in (CALENDAR, FACTS, MONTHLY, OVERALL)
    }
    with given_or_temporary(spark, warehouse) as warehouse:
        any_accepted = _refresh_sequentially(warehouse, data_dir)
        freed_bytes = warehouse.expire()

        def compute_storage_stats(name: str, relation: str) -> DataFrame:
            current = warehouse.read(relation)
            reader = spark.read.schema(current.schema).options(
                recursiveFileLookup=True, pathGlobFilter="*.parquet"
            )
            return current.agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("relation_name"),
                "row_count",
                reader.parquet(warehouse.folder(relation))
                .agg(F.count("*"))
                .scalar()
                .alias("rows_on_storage"),
                F.lit(freed_bytes[relation]).cast("long").alias("freed_bytes"),
            )

        return union_all(
            compute_storage_stats(*table) for table in tables.items()
        ).where(F.lit(any_accepted))
