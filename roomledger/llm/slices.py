"""Balanced partitioning for ordered scans and running totals that are too large for a single task.

``repartitionByRange`` resamples its boundaries on every run and does not expose them. Here they are sampled once
and embedded in the query plan, so per-range totals and other tables can use identical boundaries.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from roomledger.session import get_shuffle_partitions
from roomledger.sources.scratch import checkpoint_to_parquet

# Sampling affects only partition balance, not results. Sample size scales with shuffle partitions, not data size.
_SAMPLES_PER_SLICE = 32


def distribute_round_robin(
    df: DataFrame, group_id: Column, num_groups: int
) -> DataFrame:
    """Assign zero-based groups to ``task`` partitions round-robin. Hashing would skew a few expensive groups."""
    # When groups share tasks, keep the tasks small enough that one extra group does not create a straggler.
    num_tasks = min(num_groups, 4 * get_shuffle_partitions(df.sparkSession))
    return df.withColumn("task", (group_id % num_tasks).cast("int")).repartitionById(
        num_tasks, "task"
    )


def build_range_partitioner(keys: DataFrame) -> Callable[..., Column]:
    """Return a non-decreasing function that maps values for the columns of ``keys`` to a range partition id."""
    sample_size = _SAMPLES_PER_SLICE * get_shuffle_partitions(keys.sparkSession)
    sample = keys.sample(sample_size / max(keys.count(), sample_size), seed=0)
    sorted_keys = F.sort_array(F.collect_list(F.struct("*")))
    ((bounds_json,),) = sample.select(
        F.to_json(F.filter(sorted_keys, lambda _, i: i % _SAMPLES_PER_SLICE == 0))
    ).collect()
    bounds = F.from_json(F.lit(bounds_json), ArrayType(keys.schema))
    steps = F.lit(
        [
            2**power
            for power in range((sample_size // _SAMPLES_PER_SLICE).bit_length(), -1, -1)
        ]
    )

    def get_partition_id(*values: Column) -> Column:
        key = F.struct(
            *(
                value.alias(name)
                for value, name in zip(values, keys.columns, strict=True)
            )
        )
        # Binary search for the number of boundaries less than or equal to the key.
        return F.aggregate(
            steps,
            F.lit(0),
            lambda pos, step: F.when(
                key >= F.get(bounds, pos + step - 1), pos + step
            ).otherwise(pos),
        )

    return get_partition_id


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a column for each named amount, holding its sum over all preceding rows when sorted by ``order_by``.

    ``order_by`` should uniquely identify each row, and amounts must be non-null. The input is checkpointed once
    and shuffled once.
    """
    df = checkpoint_to_parquet(df)
    partitioned = df.withColumn(
        "slice", build_range_partitioner(df.select(*order_by))(*map(F.col, order_by))
    )
    sums = partitioned.groupBy("slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    totals = {row["slice"]: row for row in sums.collect()}
    preceding_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_prefix_sum(name: str) -> Column:
        partition_sums = (
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        )
        partition_offset = F.get(
            F.lit(list(accumulate(partition_sums, initial=0))), F.col("slice")
        )
        return partition_offset + F.coalesce(
            F.sum(amounts[name]).over(preceding_window), F.lit(0)
        )

    return partitioned.withColumns(
        {name: build_prefix_sum(name) for name in amounts}
    ).drop("slice")
