"""Tracking and cleanup of draft folders. A warehouse instance only ever deletes folders that it wrote."""

from collections import Counter
from collections.abc import Collection, Sequence
from datetime import UTC, datetime
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from roomledger.sources import folders


class DraftWriter:
    """Writes draft folders and records their contents after each write, whether or not it succeeded."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: dict[str, tuple[str, list[Sequence[JavaObject]]]] = {}

    def write(
        self, relation: str, parent: str, df: DataFrame, *partition_by: str
    ) -> str:
        """Write ``df`` as Parquet to a new folder under ``parent``, and return its path."""
        draft_dir = f"{parent}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        try:
            df.write.partitionBy(*partition_by).parquet(draft_dir)
        finally:
            partitions = (
                folders.list_names(self._spark, draft_dir) if partition_by else []
            )
            bottom_up_dirs = [
                *(f"{draft_dir}/{partition}" for partition in partitions),
                draft_dir,
            ]
            self._written[draft_dir] = relation, [
                folders.list_statuses(self._spark, path) for path in bottom_up_dirs
            ]
        return draft_dir

    def remove_unused(self, paths_in_use: Collection[str]) -> Counter[str]:
        """Delete the files of drafts not referenced by ``paths_in_use``, and return the bytes freed per relation.

        Files added to a draft by other writers are preserved. An interrupted cleanup is safe to retry.
        """
        names_in_use = {part for path in paths_in_use for part in path.split("/")}
        freed_bytes = Counter()
        for draft_dir, (relation, listings) in list(self._written.items()):
            fs, hadoop_path = folders.get_filesystem_and_path(self._spark, draft_dir)
            if hadoop_path.getName() in names_in_use:
                continue
            for status in (status for listing in listings for status in listing):
                path = status.getPath()
                if not fs.exists(path):
                    continue
                # A failed write leaves behind Spark's _temporary folder of uncommitted task output.
                if (
                    status.isFile()
                    or path.getName() == "_temporary"
                    or not fs.listStatus(path)
                ):
                    size_bytes = fs.getContentSummary(path).getLength()
                    freed_bytes[relation] += size_bytes * fs.delete(path, True)
            if fs.exists(hadoop_path) and not fs.listStatus(hadoop_path):
                fs.delete(hadoop_path, False)
            del self._written[draft_dir]
        return freed_bytes
