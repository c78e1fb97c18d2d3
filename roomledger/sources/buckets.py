"""Hash-bucketed Parquet folders, which avoid a shuffle for joins and windows on the bucket key.

Spark only supports bucketing through a catalog, so folders are temporarily registered as tables during planning.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomledger.operators.frames import input_bytes
from roomledger.sources import folders

# A single task sorts each bucket, and rows take about ten times their on-disk size in memory.
BUCKET_BYTES = 16 * 2**20
MIN_BUCKETS = 4


class BucketSpec(NamedTuple):
    """The number of buckets and the columns to bucket by."""

    count: int
    columns: Sequence[str]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` into one partition per bucket."""
        return rows.repartition(self.count, *self.columns)

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write a new folder with one file per bucket and a ``_SUCCESS`` marker."""
        # Skip sortBy: Spark ignores sort order when a bucket spans multiple files, so it would only add cost.
        writer = self.deal(rows).write.bucketBy(self.count, *self.columns)
        with _temporary_table_name(rows.sparkSession) as table_name:
            writer.options(path=folder, **folders.SUCCESS_MARKER_OPTIONS).saveAsTable(
                table_name, "parquet"
            )

    def read(
        self, spark: SparkSession, schema: StructType, siblings: Sequence[str]
    ) -> DataFrame:
        """Read folders written with this spec as one partition per bucket. They must share a parent folder."""
        parents, _, folder_names = zip(*(folder.rpartition("/") for folder in siblings))
        path_glob = f"{parents[0]}/{{{','.join(folder_names)}}}"
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(self.columns)}) INTO {self.count} BUCKETS LOCATION {folders.quote_path(path_glob)}"
            )
            return spark.table(table_name)


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate the bucket count from the input file size, keeping bucket size roughly constant as data grows."""
    max_buckets = int(
        rows.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return min(max(MIN_BUCKETS, ceil(input_bytes(rows) / BUCKET_BYTES)), max_buckets)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"roomledger_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        # The table is external, so dropping it doesn't delete its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
