"""Publish tables and views to the session catalog and persist them for other sessions."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from threading import Lock
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomledger.sources import folders, manifest
from roomledger.sources.drafts import DraftWriter
from roomledger.sources.manifest import ManifestEntry
from roomledger.sources.scratch import create_scratch_folder

# Replaces the warehouse name in persisted view SQL, since a reader may open the warehouse under another name.
_WAREHOUSE_PLACEHOLDER = "<warehouse>"


class Warehouse:
    """Manages the ``<name>_raw``, ``<name>_staging`` and ``<name>_marts`` namespaces stored under ``location``.

    Methods take a *relation* as ``layer.table``, such as ``marts.fd_tenancies``.

    An in-place overwrite deletes a table's files before writing new ones, so a failed run would lose the data.
    Instead, new data is written to a new folder and the catalog is updated once the write completes. An
    interrupted run leaves the table unchanged, and active readers keep their files. Each swap is also committed
    to the manifest, from which ``open`` restores the catalog. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, name: str | None, location: str) -> None:
        """Initialize the warehouse. If ``name`` is None, a random name is used and ``close`` drops the namespaces."""
        if name is not None and not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(
                f"A warehouse name must be a plain identifier, not {name!r}."
            )
        self.spark = spark
        self.name = name or f"roomledger_{uuid4().hex[:12]}"
        self.location = folders.qualify_path(spark, location)
        self._nameless = name is None
        self._layers: set[str] = set()
        self._drafts = DraftWriter(spark)
        self._unrecorded: dict[str, ManifestEntry] | None = None
        self._recording = Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create a temporary warehouse for runs without a target. Its files last until the application exits."""
        return cls(spark, None, create_scratch_folder(spark, "warehouse"))

    @classmethod
    def open(cls, spark: SparkSession, location: str, keep_name: bool = True) -> Self:
        """Register the tables and views last published at ``location`` in this session, without writing data."""
        latest_manifest = manifest.read_manifest(spark, location)
        if not latest_manifest.version:
            raise FileNotFoundError(f"Nothing has been published at {location}.")
        warehouse = cls(spark, latest_manifest.name if keep_name else None, location)
        warehouse._restore(latest_manifest.entries, latest_manifest.entries)
        return warehouse

    def close(self) -> None:
        """Drop the namespaces of an unnamed warehouse. Its files are kept and existing DataFrames remain valid."""
        while self._nameless and self._layers:
            self.spark.sql(
                f"DROP NAMESPACE {self.full_name(self._layers.pop())} CASCADE"
            )

    def full_name(self, relation: str) -> str:
        """Return the relation's qualified SQL name."""
        return f"{self.name}_{relation}"

    def folder(self, relation: str) -> str:
        """Return the relation's storage path."""
        return f"{self.location}/{relation.replace('.', '/')}"

    def read(self, relation: str) -> DataFrame:
        """Read a table or view from the catalog."""
        return self.spark.table(self.full_name(relation))

    def published(self) -> dict[str, ManifestEntry]:
        """Return the committed manifest entries, as a session opening the warehouse now would see them."""
        return manifest.read_manifest(self.spark, self.location).entries

    def stored_as(self, relation: str) -> str | None:
        """Return the relation's catalog type, 'view' or 'table', or None if it does not exist."""
        catalog = self.spark.catalog
        table_name = self.full_name(relation)
        if not catalog.tableExists(table_name):
            return None
        table_type = catalog.getTable(table_name).tableType
        # This class only creates external tables, whose files are kept when the table is dropped.
        if table_type == "MANAGED":
            raise ValueError(
                f"{table_name} is someone else's managed table; replacing it would delete its files."
            )
        return "view" if table_type == "VIEW" else "table"

    @contextmanager
    def all_or_nothing(self) -> Iterator[None]:
        """Commit the block's changes atomically for other sessions. On failure, roll back this session's catalog."""
        if self._unrecorded is not None:
            yield
            return
        self._unrecorded = changes = {}
        try:
            yield
            manifest.commit_manifest(self.spark, self.location, self.name, changes)
        except BaseException:
            self._restore(changes, self.published())
            raise
        finally:
            self._unrecorded = None

    def replace_view(self, relation: str, query: str) -> DataFrame:
        """Create or replace a view over stored relations. The view reflects later changes to them."""
        self._publish(
            relation,
            ManifestEntry(
                select=re.sub(
                    rf"\b{self.name}(?=_\w+\.)", _WAREHOUSE_PLACEHOLDER, query
                )
            ),
        )
        return self.read(relation)

    def replace_table(self, relation: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored table."""
        self.attach(relation, self.write_draft(relation, df), df.schema)
        return self.read(relation)

    def write_draft(self, relation: str, df: DataFrame, *partition_by: str) -> str:
        """Write ``df`` to a draft folder and return its path. Readers see it only after ``attach`` is called."""
        return self._drafts.write(relation, self.folder(relation), df, *partition_by)

    def attach(self, relation: str, path: str, schema: StructType) -> None:
        """Point the table at the Parquet data in ``path``, without copying it."""
        self._publish(
            relation,
            ManifestEntry(
                columns=schema.toNullable().toDDL(), path=self._relative(path)
            ),
        )

    def replace_partitions(
        self, relation: str, df: DataFrame, column: str, days: Iterable[date]
    ) -> None:
        """Overwrite only the partitions for ``days`` in a table partitioned by the date ``column``.

        A day with no rows in ``df`` is emptied, whereas a dynamic partition overwrite would leave it unchanged.
        """
        draft_path = self.write_draft(relation, df, column)
        previous_entry = (self.published() | (self._unrecorded or {})).get(
            relation, ManifestEntry()
        )
        partitions = dict(previous_entry.partitions or {})
        for day in days:
            folders.make_dirs(
                self.spark, partition_path := f"{draft_path}/{column}={day}"
            )
            partitions[str(day)] = self._relative(partition_path)
        ddl = df.schema.toNullable().toDDL()
        path = self._relative(self.folder(relation))
        self._publish(
            relation,
            ManifestEntry(
                columns=ddl, path=path, partitioned_by=column, partitions=partitions
            ),
        )

    def unused_folders(self, relation: str) -> list[str]:
        """List the folders of the table's superseded versions and unpublished drafts, from any run."""
        folder = self.folder(relation)
        referenced_names = {
            part for path in self._paths_in_use() for part in path.split("/")
        }
        return [
            f"{folder}/{name}"
            for name in folders.list_names(self.spark, folder)
            if name not in referenced_names
        ]

    def expire(self) -> Counter[str]:
        """Delete this instance's superseded, rejected and abandoned data, and return the bytes freed per relation.

        This never runs automatically, because it breaks readers that still use a superseded version. Files left by
        previous runs are not deleted; ``unused_folders`` lists them.
        """
        return self._drafts.remove_unused(self._paths_in_use())

    def _paths_in_use(self) -> list[str]:
        entries = [*self.published().values(), *(self._unrecorded or {}).values()]
        return [path for entry in entries for path in entry.data_paths]

    def _publish(self, relation: str, entry: ManifestEntry) -> None:
        self._register(relation, entry)
        with self._recording:
            if self._unrecorded is None:
                manifest.commit_manifest(
                    self.spark, self.location, self.name, {relation: entry}
                )
            else:
                self._unrecorded[relation] = entry

    def _restore(
        self, relations: Iterable[str], entries: dict[str, ManifestEntry]
    ) -> None:
        """Restore relations from ``entries``, dropping any not listed. Tables go first because views depend on them."""
        for relation in sorted(
            relations,
            key=lambda name: entries.get(name, ManifestEntry()).select is not None,
        ):
            if relation in entries:
                self._register(relation, entries[relation])
            elif relation_type := self.stored_as(relation):
                self.spark.sql(f"DROP {relation_type} {self.full_name(relation)}")

    def _register(self, relation: str, entry: ManifestEntry) -> None:
        self._create_namespace(relation.partition(".")[0])
        name = self.full_name(relation)
        sql = self.spark.sql
        existing_type = self.stored_as(relation)
        # Update a relation of the same type and schema in place, so it is never missing from the catalog.
        if entry.select:
            update_in_place = existing_type == "view"
        else:
            is_unpartitioned_table = (
                existing_type == "table" and not entry.partitioned_by
            )
            update_in_place = (
                is_unpartitioned_table
                and self.read(relation).schema.toDDL() == entry.columns
            )
        if existing_type and not update_in_place:
            sql(f"DROP {existing_type} {name}")

        if entry.select:
            sql(
                f"CREATE OR REPLACE VIEW {name} AS {entry.select.replace(_WAREHOUSE_PLACEHOLDER, self.name)}"
            )
        elif update_in_place:
            sql(f"ALTER TABLE {name} SET {self._location_clause(entry.path)}")
        else:
            partitioning = (
                f"PARTITIONED BY ({entry.partitioned_by})"
                if entry.partitioned_by
                else ""
            )
            sql(
                f"CREATE TABLE {name} ({entry.columns}) USING parquet {partitioning} {self._location_clause(entry.path)}"
            )
        for day, path in (entry.partitions or {}).items():
            sql(
                f"ALTER TABLE {name} ADD PARTITION ({entry.partitioned_by} = '{day}') {self._location_clause(path)}"
            )

    def _create_namespace(self, layer: str) -> None:
        if layer not in self._layers:
            # Dropping a namespace deletes its folder, so give a temporary namespace a separate, empty one.
            path = (
                self._relative(create_scratch_folder(self.spark, "namespace"))
                if self._nameless
                else layer
            )
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.full_name(layer)} {self._location_clause(path)}"
            )
            self._layers.add(layer)

    def _relative(self, path: str) -> str:
        return folders.qualify_path(self.spark, path).removeprefix(f"{self.location}/")

    def _location_clause(self, path: str) -> str:
        absolute_path = path if ":/" in path else f"{self.location}/{path}"
        return f"LOCATION {folders.quote_path(absolute_path)}"


@contextmanager
def given_or_temporary(
    spark: SparkSession, warehouse: Warehouse | None
) -> Iterator[Warehouse]:
    """Yield ``warehouse`` if given, otherwise a temporary warehouse that is dropped from the catalog on exit."""
    target = warehouse or Warehouse.temporary(spark)
    try:
        yield target
    finally:
        if warehouse is None:
            target.close()
