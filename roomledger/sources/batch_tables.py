"""Incrementally updated Parquet tables that write each batch without rewriting the whole table.

Plain Parquet has no MERGE, so each batch is written to a new folder and committed by Spark's ``_SUCCESS``
marker. Existing files are immutable, and an interrupted job leaves the table at its last committed batch.

A derived table is written with the batch ID of its upstream tables. Its ``last_batch`` then acts as a
high-water mark, the only state a job needs to resume. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators.frames import union_all
from roomledger.sources import folders
from roomledger.sources.buckets import BucketSpec, estimate_bucket_count
from roomledger.sources.warehouse import Warehouse

# Compact a keyed table into a full snapshot after this many batches, to keep reads cheap.
BATCHES_PER_SNAPSHOT = 32
# Also compact when the required bucket count grows by this factor, so that each bucket still fits in one task.
GROWTH_PER_SNAPSHOT = 4


class BatchTable:
    """A relation stored as committed folders: full snapshots and subsequent incremental batches."""

    def __init__(self, warehouse: Warehouse, relation: str, initial: DataFrame) -> None:
        """Open the table. If it doesn't exist yet, ``initial`` is stored as the snapshot at batch 0."""
        self._spark = warehouse.spark
        self._folder = warehouse.folder(relation)
        self._schema = initial.schema
        self._snapshots = self._complete_folders("snapshot")
        self._batches = self._complete_folders("batch")
        if not self._snapshots:
            self._snapshots[0] = self._write("snapshot", 0, initial)

    @property
    def last_batch(self) -> int:
        """The highest committed batch ID, or 0 if there are no batches."""
        return max(self._batches, default=0)

    def _complete_folders(self, kind: str) -> dict[int, str]:
        names = (
            name
            for name in folders.list_names(self._spark, self._folder)
            if name.startswith(kind)
        )
        return {
            int(name.split("-")[1]): f"{self._folder}/{name}"
            for name in names
            if folders.exists(self._spark, f"{self._folder}/{name}/_SUCCESS")
        }

    def _write(self, kind: str, batch_id: int, rows: DataFrame) -> str:
        return self._save(
            kind,
            rows.select(self._schema.names),
            f"{self._folder}/{kind}-{batch_id:09d}-{uuid4().hex}",
        )

    def _save(self, kind: str, rows: DataFrame, path: str) -> str:
        rows.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(path)
        return path

    def _add_batch(self, batch_id: int, rows: DataFrame) -> None:
        if batch_id > self.last_batch:
            self._batches[batch_id] = self._write("batch", batch_id, rows)

    def _batch_paths(self, after: int, through: int) -> list[str]:
        return [
            path
            for batch_id, path in sorted(self._batches.items())
            if after < batch_id <= through
        ]

    def _scan(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)


def next_batch_id(*tables: BatchTable) -> int:
    """Return the ID following the highest batch ID across the tables."""
    return max(table.last_batch for table in tables) + 1


class AppendTable(BatchTable):
    """An append-only table."""

    def read(self, through: int | None = None) -> DataFrame:
        """Read all rows, optionally only up to and including batch ``through``."""
        through = self.last_batch if through is None else through
        return self._scan(self._snapshots[0], *self._batch_paths(0, through))

    def added_after(self, batch_id: int) -> DataFrame:
        """Return the rows appended after ``batch_id``."""
        return self._scan(*self._batch_paths(batch_id, self.last_batch))

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch idempotently, skipping IDs at or below ``last_batch``."""
        self._add_batch(batch_id, rows)

    def append_unseen(self, batch_id: int, updates_df: DataFrame) -> None:
        """Deduplicate the logged updates and append those whose ``update_id`` isn't already in the table."""
        # IDs increase with the log, so this lower bound lets Parquet statistics skip nearly all earlier batches.
        min_update_id = updates_df.agg(F.min("update_id")).scalar()
        existing_df = self.read().where(F.col("update_id") >= min_update_id)
        self.append(
            batch_id, updates_df.distinct().join(existing_df, "update_id", "left_anti")
        )


class KeyedTable(BatchTable):
    """A table in which each batch replaces all rows for its keys. Keys must be non-null but need not be unique.

    Rows are versioned by ``_batch``, and a row is current unless a later batch contains its key. A key
    is deleted by writing a tombstone, a row with ``_present`` set to false.

    A snapshot and its subsequent batches share a bucket spec on ``bucket_by``, which is some or all of the keys.
    Finding a key's current rows therefore doesn't shuffle the table. Only a batch or lookup that is too large
    for the table's buckets uses a higher bucket count, and such a batch triggers a new snapshot.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        relation: str,
        keys: Sequence[str],
        initial: DataFrame,
        bucket_by: Sequence[str] = (),
    ) -> None:
        self._keys = list(keys)
        self._bucket_by = list(bucket_by or keys)
        self._columns = initial.columns
        super().__init__(warehouse, relation, self._stamped(initial, 0))

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current rows, or the table as of batch ``through``."""
        return self._current(self._stored(through)[1])

    def lookup(self, lookup_df: DataFrame, through: int | None = None) -> DataFrame:
        """Return the rows of ``read`` that match ``lookup_df`` on the bucket columns, in a single scan."""
        spec, stored_df = self._stored(through)
        resized_spec = self._fitted(spec, lookup_df)
        stored_df = stored_df if resized_spec == spec else resized_spec.deal(stored_df)
        keys_df = resized_spec.deal(lookup_df.select(self._bucket_by).distinct())
        return self._current(
            stored_df.join(keys_df.hint("shuffle_hash"), self._bucket_by, "left_semi")
        )

    def changed_after(self, batch_id: int) -> DataFrame:
        """Return the current rows for keys upserted after ``batch_id``."""
        return self._current(self._scan(*self._batch_paths(batch_id, self.last_batch)))

    def changes_after(self, batch_id: int) -> DataFrame:
        """Return the change feed after ``batch_id``, with ``copies`` set to 1 for inserts and -1 for tombstones."""
        changes_df = self._scan(*self._batch_paths(batch_id, self.last_batch))
        return changes_df.selectExpr(*self._columns, "if(_present, 1, -1) AS copies")

    def replace(
        self, batch_id: int, rows: DataFrame, clearing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key, and delete any other rows for the keys in ``clearing``."""
        change_dfs = [
            rows.withColumn("is_new", F.lit(True)),
            *([] if clearing is None else [clearing]),
        ]
        self.change(batch_id, union_all(change_dfs), present=F.isnotnull("is_new"))

    def change(self, batch_id: int, rows: DataFrame, present: Column) -> None:
        """Overwrite each key in ``rows`` with its rows that satisfy ``present``. The rest become tombstones."""
        self._add_batch(batch_id, self._stamped(rows, batch_id, present))
        last_id = self.last_batch
        if (
            last_id - self._snapshot_for(last_id) >= BATCHES_PER_SNAPSHOT
            or self._has_outgrown_buckets()
        ):
            self._snapshots[last_id] = self._write(
                "snapshot", last_id, self._stamped(self.read(), last_id)
            )

    def _has_outgrown_buckets(self) -> bool:
        snapshot_path, *batch_paths = self._paths_for(self.last_batch)
        spec = self._layout(snapshot_path)
        if any(self._layout(path) != spec for path in batch_paths):
            return True
        return (
            bool(batch_paths)
            and self._fitted(spec, self._scan(snapshot_path, *batch_paths)) != spec
        )

    @staticmethod
    def _fitted(spec: BucketSpec, rows: DataFrame) -> BucketSpec:
        """Return a larger bucket spec if ``rows`` reaches the growth threshold, otherwise ``spec``."""
        num_buckets = estimate_bucket_count(rows)
        return (
            BucketSpec(num_buckets, spec.columns)
            if num_buckets >= GROWTH_PER_SNAPSHOT * spec.count
            else spec
        )

    @staticmethod
    def _stamped(
        rows: DataFrame, batch_id: int, present: Column | bool = True
    ) -> DataFrame:
        return rows.withColumns(
            {"_batch": F.lit(batch_id).cast("long"), "_present": F.lit(present)}
        )

    def _snapshot_for(self, through: int) -> int:
        return max(
            batch_id for batch_id in list(self._snapshots) if batch_id <= through
        )

    def _paths_for(self, through: int) -> list[str]:
        snapshot_id = self._snapshot_for(through)
        return [self._snapshots[snapshot_id], *self._batch_paths(snapshot_id, through)]

    def _layout(self, folder: str) -> BucketSpec:
        # The folder name ends with its bucket count, which each new snapshot recomputes from the table size.
        return BucketSpec(int(folder.rpartition("-")[2]), self._bucket_by)

    def _save(self, kind: str, rows: DataFrame, path: str) -> str:
        if kind == "snapshot":
            spec = BucketSpec(estimate_bucket_count(rows), self._bucket_by)
        else:
            spec = self._fitted(
                self._layout(self._snapshots[max(self._snapshots)]), rows
            )
        spec.write(rows, folder := f"{path}-{spec.count}")
        return folder

    def _stored(self, through: int | None) -> tuple[BucketSpec, DataFrame]:
        paths = self._paths_for(self.last_batch if through is None else through)
        specs = [self._layout(path) for path in paths]
        largest_spec = max(specs)
        if min(specs) != largest_spec:
            # The job was interrupted between writing an oversized batch and its snapshot.
            return largest_spec, largest_spec.deal(self._scan(*paths))
        return largest_spec, largest_spec.read(self._spark, self._schema, paths)

    def _current(self, rows: DataFrame) -> DataFrame:
        latest_batch = F.max("_batch").over(Window.partitionBy(self._keys))
        return (
            rows.withColumn("_latest", latest_batch)
            .where("_present AND _batch = _latest")
            .select(self._columns)
        )
