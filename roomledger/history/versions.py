"""Last-write-wins resolution of document versions.

Versions are ordered by update timestamp (unparseable timestamps first), then by log position (rows from the
initial load first). The result depends only on this ordering, so updates may arrive late, be duplicated
or be batched arbitrarily.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.entities import Entity
from roomledger.functions.dates import parse_timestamp
from roomledger.models.staging import stage
from roomledger.operators.frames import input_bytes, union_all
from roomledger.operators.joins import semi_join, anti_join
from roomledger.sources.batch_tables import KeyedTable, next_batch_id
from roomledger.sources.scratch import checkpoint_to_parquet
from roomledger.sources.warehouse import Warehouse

VERSION_COLUMNS = ("version_at", "update_id")


def stage_with_version(
    entity: Entity, documents: DataFrame, *extra_columns: str
) -> DataFrame:
    """Stage raw rows or logged updates with ``version_at`` and ``update_id``. Raw rows get a null ``update_id``."""
    version_exprs = {"version_at": parse_timestamp("updated_at")}
    if "update_id" not in documents.columns:
        version_exprs["update_id"] = F.lit(None).cast("long")
    return stage(
        entity, documents.withColumns(version_exprs), *VERSION_COLUMNS, *extra_columns
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each id, breaking ties by the greatest remaining values in column order.

    Uses a max with map-side partial aggregation instead of a window, so it scales to any number of versions per id.
    """
    value_columns = [
        column for column in versions.columns if column not in ("id", *VERSION_COLUMNS)
    ]
    latest = F.max(F.struct(*VERSION_COLUMNS, *value_columns)).alias("latest")
    return versions.groupBy("id").agg(latest).select("id", "latest.*")


def _union_stored_and_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    # is_stored is the first column after the version columns, so it breaks ties in favour of the stored row.
    # This makes merges idempotent.
    return union_all(
        [
            stored.withColumn("is_stored", F.lit(True)),
            updates.withColumn("is_stored", F.lit(False)),
        ]
    )


def get_newer_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest of the versioned ``updates`` per id, if it is newer than all of that id's ``stored`` rows."""
    candidates = _union_stored_and_updates(
        updates, stored.select("id", *VERSION_COLUMNS)
    )
    return get_latest_versions(candidates).where("NOT is_stored").drop("is_stored")


def merged(entity: Entity, raw: DataFrame, log: DataFrame) -> DataFrame:
    """Return the staged rows with the entire log applied, without persisting a table."""
    updates = stage_with_version(entity, log)
    baseline_versions = semi_join(stage_with_version(entity, raw), updates.select("id"))
    newer_updates = checkpoint_to_parquet(
        get_newer_updates(updates, baseline_versions).drop(*VERSION_COLUMNS)
    )
    return anti_join(stage(entity, raw), newer_updates.select("id")).unionByName(
        newer_updates
    )


class MergedTable(KeyedTable):
    """A table of an entity's staged documents, stored as ``relation`` and upserted from its update log."""

    def __init__(
        self, warehouse: Warehouse, relation: str, entity: Entity, raw: DataFrame
    ) -> None:
        super().__init__(warehouse, relation, ["id"], stage_with_version(entity, raw))
        self._entity = entity

    def merge(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch of logged updates, ignoring any that are stale or already merged.

        The batch also records the rows it replaces, so ``changes_after`` gives downstream tables a full change feed.
        """
        versions = stage_with_version(self._entity, updates)
        if not input_bytes(versions):
            # Bucket selection uses input file sizes, which a streaming micro-batch lacks until it is materialized.
            versions = checkpoint_to_parquet(versions)
        latest_version = F.max(F.struct(*VERSION_COLUMNS, "is_stored")).over(
            Window.partitionBy("id")
        )
        candidates = _union_stored_and_updates(
            get_latest_versions(versions), self.lookup(versions)
        ).withColumn("leader", latest_version)
        self.change(
            batch_id or next_batch_id(self),
            candidates.where("NOT leader.is_stored"),
            present=~F.col("is_stored"),
        )
