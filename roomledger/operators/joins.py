"""Joins that handle skewed keys by broadcasting or salting.

One campus can have a third of the rooms, and one placeholder room a third of the bookings. Adaptive query
execution (AQE) splits a skewed key only if both sides were shuffled for that specific join. It also detects
skew by compressed size, so it misses keys whose rows are duplicates. These joins instead measure the right
side and broadcast it if it is small enough. Otherwise they salt the hot keys found in a sample.

Measuring triggers a Spark job, so materialize expensive inputs first.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from roomledger.operators.frames import input_bytes, union_all
from roomledger.session import get_shuffle_partitions
from roomledger.sources.scratch import checkpoint_to_parquet

# Maximum uncompressed size of a broadcast.
BROADCAST_BYTES = 64 * 2**20
# Skip measuring a side whose input files exceed this size, to avoid an expensive extra scan.
MAX_MEASURED_INPUT_BYTES = 4 * 2**30
# Inputs up to this size are measured in a single task, without a shuffle.
SINGLE_TASK_INPUT_BYTES = 4 * 2**20
# Sampling fraction for hot key detection, and the minimum sampled row count for a key to qualify.
SAMPLE_SHARE = 0.01
FEWEST_SAMPLED_ROWS = 20

HotSide = Literal["left", "right", "both"]

# Per-row overhead in a broadcast hash table: a copy of the key, pointers and a slot.
_BYTES_PER_ENTRY = 96
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_SPLIT_COLUMNS = ["left_splits", "right_splits"]
_SALT_COLUMNS = ["left_salt", "right_salt"]


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotSide = "left",
    known_small: bool = False,
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` with skew handling, for an inner, left, left_semi or left_anti join.

    ``hot`` specifies which side may have skewed keys. Set ``known_small`` to skip the size check when the
    right side has already been measured as small enough to broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if known_small or fits_broadcast(right):
        return left.join(F.broadcast(right), keys, how)
    return _salted_join(left, right, keys, how, hot)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in ``keys``, joining on all columns of ``keys``."""
    return skew_safe_join(rows, keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no match in ``keys``, joining on all columns of ``keys``."""
    return skew_safe_join(rows, keys, keys.columns, "left_anti")


def with_match_flag(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``semi_join`` would keep each row."""
    flagged_keys = keys.distinct().withColumn(name, F.lit(True))
    return skew_safe_join(rows, flagged_keys, keys.columns, "left").fillna(
        {name: False}
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the measured size of ``rows`` is at most ``BROADCAST_BYTES``.

    Spark's own estimate is unreliable: it multiplies the sizes of join inputs and ignores compression.
    """
    return _should_measure_size(rows) and _is_within_broadcast_limit(
        rows.agg(F.sum(_estimate_row_bytes(rows)))
    )


def join_fits_broadcast(left: DataFrame, right: DataFrame, key: str) -> bool:
    """Check in one pass, without joining, whether both sides and any join of them on ``key`` can be broadcast."""
    row_sizes = union_all(
        df.select(
            key,
            F.lit(1).alias(f"{side}_rows"),
            _estimate_row_bytes(df).alias(f"{side}_bytes"),
        )
        for side, df in (("left", left), ("right", right))
    )
    if input_bytes(row_sizes) <= SINGLE_TASK_INPUT_BYTES:
        row_sizes = row_sizes.coalesce(1)
    joined_bytes_sql = "coalesce(sum({}_bytes), 0D) * coalesce(sum({}_rows), 1)".format
    key_sizes = row_sizes.groupBy(key).agg(
        F.expr(
            f"{joined_bytes_sql('left', 'right')} + {joined_bytes_sql('right', 'left')} AS bytes"
        )
    )
    return _should_measure_size(row_sizes) and _is_within_broadcast_limit(
        key_sizes.agg(F.sum("bytes"))
    )


def _should_measure_size(rows: DataFrame) -> bool:
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and input_bytes(rows) <= MAX_MEASURED_INPUT_BYTES


def _estimate_row_bytes(rows: DataFrame) -> Column:
    fields = rows.schema.fields
    variable_width_cols = (
        field.name
        for field in fields
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    size_exprs = [
        str(_BYTES_PER_ENTRY + 8 * len(fields)),
        *(f"coalesce(octet_length(string({name})), 0)" for name in variable_width_cols),
    ]
    return F.expr(" + ".join(size_exprs))


def _is_within_broadcast_limit(size_df: DataFrame) -> bool:
    ((total_bytes,),) = size_df.collect()
    return (total_bytes or 0) <= BROADCAST_BYTES


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return each hot key's ``key_hash`` and number of ``splits``, targeting half an average partition per split.

    The keys' row fractions sum to at most 1, so there are fewer hot keys than twice the shuffle partition count.
    """
    counts = (
        rows.sample(SAMPLE_SHARE, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .count()
    )
    fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    return (
        counts.where(F.col("count") >= FEWEST_SAMPLED_ROWS)
        .select(
            "key_hash",
            F.ceil(fraction * 2 * get_shuffle_partitions(rows.sparkSession)).alias(
                "splits"
            ),
        )
        .where("splits > 1")
    )


def _build_salting_plan(
    left: DataFrame, right: DataFrame, keys: list[str], hot: HotSide
) -> DataFrame:
    """Compute each side's split count per hot key, checkpointed so that both sides use the same sample."""
    sides = {"left": left, "right": right}
    hot_keys = union_all(
        _find_hot_keys(df, keys).withColumn("side", F.lit(f"{side}_splits"))
        for side, df in sides.items()
        if hot in (side, "both")
    )
    split_counts = (
        F.max(F.when(F.col("side") == name, F.col("splits"))).alias(name)
        for name in _SPLIT_COLUMNS
    )
    return checkpoint_to_parquet(hot_keys.groupBy("key_hash").agg(*split_counts))


def _add_salts(
    rows: DataFrame,
    keys: list[str],
    salting_plan: DataFrame,
    side: str,
    other_side: str,
) -> DataFrame:
    """Assign each row one salt for ``side``, and replicate it for every salt of ``other_side``."""
    # The split columns must come first. Spark drops a generator's inputs by position, and would drop the wrong
    # column if nested column pruning had expanded a preceding struct into several fields.
    return (
        F.broadcast(salting_plan)
        .join(rows.withColumn("key_hash", F.xxhash64(*keys)), "key_hash", "right")
        .fillna(1, _SPLIT_COLUMNS)
        # Salt by input partition id, which spreads out duplicate rows and is stable across task retries.
        .withColumn(f"{side}_salt", F.spark_partition_id() % F.col(f"{side}_splits"))
        .withColumn(
            f"{other_side}_salt",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_splits") - 1)),
        )
        .drop("key_hash")
    )


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, hot: HotSide
) -> DataFrame:
    right = right.dropna(subset=keys)
    if how in ("left_semi", "left_anti"):
        right, hot = right.select(keys).distinct(), "left"
    salting_plan = _build_salting_plan(left, right, keys, hot)
    salted_right = (
        _add_salts(right, keys, salting_plan, "right", "left")
        .drop(*_SPLIT_COLUMNS)
        .withColumn("paired", F.lit(True))
    )
    joined = _add_salts(left, keys, salting_plan, "left", "right").join(
        salted_right, keys + _SALT_COLUMNS, how
    )
    if how == "left":
        # A key that is hot on the right always has a match, so its unmatched rows are artifacts of salting.
        joined = joined.where("paired OR right_splits = 1")
    return joined.drop("paired", *_SPLIT_COLUMNS, *_SALT_COLUMNS)
