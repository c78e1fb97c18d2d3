"""Log and export sources for the incremental jobs, as batches or as streams over a landing folder.

The ``read_*_stream`` functions read files delivered by the application. The ``replay_*`` functions first write a
stored backlog to the landing folder, skipping data that has already landed, so a replay can be safely restarted.
"""

from itertools import pairwise
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.entities import Entity
from roomledger.operators.frames import input_bytes
from roomledger.operators.joins import anti_join
from roomledger.sources import exports, folders

# Target batch size in input file bytes. Each batch scans the stored table once, so batches should be
# large. A smaller backlog is still split into two batches.
BATCH_BYTES = 4 * 2**30
MIN_BATCHES = 2

# Captures the export date and file name from the path of a single file or a folder of part files.
_EXPORT_PATH_PATTERN = r".*/export_date=(\d{4}-\d\d-\d\d)/(?:file_name=)?([^/]+)"


def split_log(log_df: DataFrame, batch_bytes: int = BATCH_BYTES) -> list[DataFrame]:
    """Split the log into consecutive ``update_id`` ranges of roughly equal size."""
    num_batches = _batches(log_df, batch_bytes)
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    (upper_bounds,) = log_df.agg(
        F.percentile_approx("update_id", percentiles, 50 * num_batches)
    ).first()
    batch_dfs = []
    for lower_bound, upper_bound in pairwise([None, *(upper_bounds or [])[:-1], None]):
        batch_df = (
            log_df
            if lower_bound is None
            else log_df.where(F.col("update_id") > lower_bound)
        )
        batch_dfs.append(
            batch_df
            if upper_bound is None
            else batch_df.where(F.col("update_id") <= upper_bound)
        )
    return batch_dfs


def read_log_stream(
    spark: SparkSession, landing_dir: str, entity: Entity, files_per_batch: int
) -> DataFrame:
    """Stream an entity's updates from Parquet files in ``landing_dir``."""
    reader = spark.readStream.schema(entity.log_schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(landing_dir)


def read_export_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream lines from the exports in ``landing_dir``. Files outside an export folder are ignored."""
    # A stream discovers partition columns only at startup, when the folder may still be empty.
    day, file_name = (
        F.regexp_extract("_metadata.file_path", _EXPORT_PATH_PATTERN, group)
        for group in (1, 2)
    )
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    lines_df = reader.text(landing_dir, lineSep="\n", recursiveFileLookup=True).select(
        day.try_cast("date").alias("export_date"),
        file_name.alias("file_name"),
        F.col("value").alias("line_text"),
    )
    return lines_df.where("export_date IS NOT NULL")


def replay_log(
    log_df: DataFrame, landing_dir: str, entity: Entity, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Write a stored log to ``landing_dir`` with at least one file per batch, and stream from that folder."""
    spark = log_df.sparkSession
    num_batches = _batches(log_df, batch_bytes)
    num_existing_files = len(folders.list_names(spark, landing_dir))
    if num_existing_files:
        log_df = anti_join(
            log_df,
            spark.read.schema(log_df.schema).parquet(landing_dir).select("update_id"),
        )
    log_df.write.mode("append").option(
        "maxRecordsPerFile", _compute_batch_size(log_df.count(), num_batches)
    ).parquet(landing_dir)
    num_files = len(folders.list_names(spark, landing_dir))
    return read_log_stream(
        spark, landing_dir, entity, _compute_batch_size(num_files, num_batches)
    )


def replay_exports(
    archive_df: DataFrame, landing_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Restore each archived export atomically to ``landing_dir``, and stream from that folder."""
    spark = archive_df.sparkSession
    pending_df = archive_df.where(
        ~F.col("export_date").isin(list(exports.list_exports(spark, landing_dir)))
    )
    incoming_dir = exports.restore_files(
        pending_df, f"{landing_dir}/_incoming-{uuid4().hex}"
    )
    for day, export_dir in exports.list_exports(spark, incoming_dir).items():
        folders.publish(spark, export_dir, f"{landing_dir}/export_date={day}")
    landed_df = spark.read.text(landing_dir, recursiveFileLookup=True)
    return read_export_stream(
        spark,
        landing_dir,
        _compute_batch_size(
            len(landed_df.inputFiles()), _batches(landed_df, batch_bytes)
        ),
    )


def _batches(backlog_df: DataFrame, batch_bytes: int) -> int:
    return max(MIN_BATCHES, ceil(input_bytes(backlog_df) / batch_bytes))


def _compute_batch_size(total: int, num_batches: int) -> int:
    return max(1, ceil(total / num_batches))
