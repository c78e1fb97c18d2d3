"""General-purpose DataFrame helpers shared across jobs."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.session import get_shuffle_partitions

_ROWS_PER_CHUNK = 10_000


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files without running a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.relation().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive ``columns`` so that they are evaluated only once.

    Spark pushes a filter below a projection by inlining the projection's expressions, so a filter on two
    staged dates would parse each up to four times. Filters on a generator's output cannot be pushed down,
    so the columns are passed through a single-row generator. Filters on other columns still reach the scan.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_cols, f"inline(array(struct({', '.join(columns)})))")


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin across all shuffle partitions, ahead of a step that multiplies rows.

    Adaptive query execution (AQE) sizes tasks by their input, so it would run such a step on too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def skew_safe_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by ``keys``, keeping partitions balanced when many rows tie.

    ``orderBy`` sends all tied rows to one task. Using the input partition id as a tiebreaker lets Spark split them.
    """
    return df.orderBy(*keys, F.spark_partition_id())


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Large counts are split into chunks and distributed across tasks."""
    copies, offset = F.col("copies"), F.col("done")
    chunks = df.withColumn(
        "done", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_ROWS_PER_CHUNK)))
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(F.lit(_ROWS_PER_CHUNK), copies - offset)
    )
    return (
        repartition_evenly(chunks)
        .withColumn("copy", F.explode(copy_indices))
        .drop("copies", "done", "copy")
    )
