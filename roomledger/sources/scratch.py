"""Scratch space on shared storage, for intermediate results that must survive executor loss.

Each scratch folder is newly created with a random name, and only these folders are ever deleted.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roomledger.sources import folders

_scoped_folders: ContextVar[list[str]] = ContextVar(
    "scratch folders of the innermost scope"
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roomledger-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when its ``scratch_scope`` exits, or on application exit if unscoped."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = folders.get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they don't accumulate in a streaming job."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, hadoop_path = folders.get_filesystem_and_path(spark, folder)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def checkpoint_to_parquet(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage, so that it can be reused even after executor loss.

    This writes Parquet rather than calling ``DataFrame.checkpoint``, so downstream steps can prune columns and
    row groups. To outlive the current scope, pass an empty folder from ``create_scratch_folder`` created before it.
    """
    folder = folder or create_scratch_folder(df.sparkSession, "checkpoint")
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
