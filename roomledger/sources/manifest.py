"""The manifest, stored in the warehouse folder, that maps relation names to their definitions.

Each commit writes a new version to a hidden file and then renames it, so readers always see a consistent state.
"""

import json
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from roomledger.sources import folders


class ManifestEntry(NamedTuple):
    """A view's ``select``, or a table's ``columns`` and ``path``. A path inside the warehouse is relative to it."""

    select: str | None = None
    columns: str | None = None
    path: str | None = None
    # For a partitioned table, the date partition column and the path of each partition.
    partitioned_by: str | None = None
    partitions: dict[str, str] | None = None

    @property
    def data_paths(self) -> list[str]:
        """The folders containing the relation's data."""
        if self.partitioned_by:
            return list(self.partitions.values())
        return [self.path] if self.path else []


class Manifest(NamedTuple):
    """A manifest version: the warehouse name used by its writer, and the relations in order of first publication."""

    version: int
    name: str | None
    entries: dict[str, ManifestEntry]


def read_manifest(spark: SparkSession, location: str) -> Manifest:
    """Read the latest manifest, or return an empty one at version 0 if nothing has been published."""
    latest_version = max(
        filter(str.isdigit, folders.list_names(spark, f"{location}/_manifest")),
        key=int,
        default=None,
    )
    if latest_version is None:
        return Manifest(0, None, {})
    payload = json.loads(
        folders.read_text(spark, f"{location}/_manifest/{latest_version}")
    )
    return Manifest(
        int(latest_version),
        payload["name"],
        {name: ManifestEntry(**entry) for name, entry in payload["entries"].items()},
    )


def commit_manifest(
    spark: SparkSession, location: str, name: str, changes: dict[str, ManifestEntry]
) -> None:
    """Commit a new manifest version, upserting the entries in ``changes``."""
    previous = read_manifest(spark, location)
    entries = {
        relation: entry._asdict()
        for relation, entry in (previous.entries | changes).items()
    }
    temp_path = f"{location}/_manifest/_{uuid4().hex}"
    folders.write_text(
        spark, temp_path, json.dumps({"name": name, "entries": entries}, indent=1)
    )
    folders.publish(
        spark, temp_path, f"{location}/_manifest/{previous.version + 1:09d}"
    )
