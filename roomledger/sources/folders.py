"""File system utilities for any storage that Spark reads from: HDFS, an object store or a local disk.

PySpark has no API for this, so these functions use Hadoop's ``FileSystem``.
"""

from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Writer option that creates a _SUCCESS marker on commit, regardless of the cluster's default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they don't exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_statuses(spark: SparkSession, folder: str) -> Sequence[JavaObject]:
    """Return the ``FileStatus`` of each entry in a folder, or an empty list if the folder doesn't exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names, excluding those Spark treats as hidden. A missing folder gives an empty list."""
    names = (status.getPath().getName() for status in list_statuses(spark, folder))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def quote_path(path: str) -> str:
    """Escape and quote the path as a SQL string literal."""
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, which must not exist yet."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def publish(spark: SparkSession, temp_path: str, target_path: str) -> None:
    """Rename a temporary file or folder to its final path, which must not exist yet."""
    fs, source_path = get_filesystem_and_path(spark, temp_path)
    if exists(spark, target_path) or not fs.rename(
        source_path, get_filesystem_and_path(spark, target_path)[1]
    ):
        raise OSError(f"Could not publish {temp_path} as {target_path}.")
