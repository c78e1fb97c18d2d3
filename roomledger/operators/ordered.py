"""Window operations over groups that may be too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.sources.scratch import checkpoint_to_parquet

# Maximum number of rows per key to sort in a single task.
TASK_ROWS = 20_000

_ROW_NUMBER_BUCKETS = 4096


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-safe lag and lead over rows grouped by ``key`` and sorted by ``order``.

    When all groups are small, this uses one window partition per key. If any group is too large, all rows
    are range-partitioned into slices of similar size. The window is then evaluated per slice, and a group
    that spans several slices carries one value across each slice boundary.
    """

    rows: DataFrame
    key: str
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(cls, rows: DataFrame, key: str, order: Sequence[str]) -> Self:
        """Create an instance, slicing the rows if any group is too large. ``order`` must be unique within a key."""
        (max_group_size,) = rows.groupBy(key).count().agg(F.max("count")).first()
        if (max_group_size or 0) <= TASK_ROWS:
            return cls(rows, key, order, sliced=False)
        # Range boundaries are sampled, so checkpoint the slices to keep them consistent when reused.
        sliced_df = rows.repartitionByRange(key, *order).withColumn(
            "slice", F.spark_partition_id()
        )
        return cls(checkpoint_to_parquet(sliced_df), key, order, sliced=True)

    def where(self, condition: str) -> Self:
        """Filter the rows. Subsequent previous and next lookups see only the remaining rows."""
        return replace(self, rows=self.rows.where(condition))

    def with_previous(self, name: str, value_col: str) -> Self:
        """Add the column ``name`` with the previous non-null value of ``value_col`` in the group."""
        return self._with_nearest(name, value_col, ascending=True)

    def with_next(self, name: str, value_col: str) -> Self:
        """Add the column ``name`` with the next non-null value of ``value_col`` in the group."""
        return self._with_nearest(name, value_col, ascending=False)

    def _with_nearest(self, name: str, value_col: str, ascending: bool) -> Self:
        preceding_window = (
            Window.partitionBy(self.key, *(["slice"] if self.sliced else []))
            .orderBy(*map(F.asc if ascending else F.desc, self.order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        df = self.rows.withColumn(
            name, F.last(value_col, ignorenulls=True).over(preceding_window)
        )
        if self.sliced:
            # One row per slice, so the broadcast is bounded by the number of shuffle partitions.
            carryover_df = F.broadcast(self._carried_into_slices(value_col, ascending))
            join_condition = (F.col("slice") == F.col("into_slice")) & F.col(
                self.key
            ).eqNullSafe(F.col("into_key"))
            df = df.join(carryover_df, join_condition, "left")
            df = df.withColumn(name, F.coalesce(name, "carried")).drop(
                *carryover_df.columns
            )
        return replace(self, rows=df)

    def _carried_into_slices(self, value_col: str, ascending: bool) -> DataFrame:
        """For the first key in each slice, return that key's last non-null value from the preceding slices."""
        first, last, direction = (
            (F.min, F.max, F.asc) if ascending else (F.max, F.min, F.desc)
        )
        row = F.struct(
            F.col(self.key).alias("key"), *self.order, F.col(value_col).alias("value")
        )
        slice_bounds = self.rows.groupBy("slice").agg(
            first(row).alias("entry"),
            last(F.when(F.isnotnull(value_col), row)).alias("exit"),
        )
        # 'entry' sorts before 'exit', so an entry row's window frame includes exit rows from preceding slices only.
        boundary_rows = slice_bounds.unpivot("slice", ["entry", "exit"], "way", "row")
        cumulative_window = Window.partitionBy("row.key").orderBy(
            direction("slice"), "way"
        )
        carryover = F.last(
            F.when(F.col("way") == "exit", F.col("row.value")), ignorenulls=True
        ).over(cumulative_window)
        return (
            boundary_rows.withColumn("carried", carryover)
            .where("way = 'entry'")
            .select(
                F.col("slice").alias("into_slice"),
                F.col("row.key").alias("into_key"),
                "carried",
            )
        )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Add ``serial``, a zero-based row number per key, in an arbitrary order determined only by ``id_cols``.

    Rows are numbered within each key's hash buckets, then offset by the row count of the preceding buckets.
    """
    bucketed = rows.withColumn(
        "bucket", F.pmod(F.xxhash64(*id_cols), F.lit(_ROW_NUMBER_BUCKETS))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("bucket"))
    offsets = (
        bucketed.groupBy(*keys, "bucket")
        .count()
        .withColumn("offset", cumulative_count - F.col("count"))
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(*keys, "bucket").orderBy(*id_cols)
    )
    return (
        bucketed.withColumn("place", bucket_row_number)
        .join(offsets, [*keys, "bucket"])
        .select(*rows.columns, (F.col("offset") + F.col("place") - 1).alias("serial"))
    )
