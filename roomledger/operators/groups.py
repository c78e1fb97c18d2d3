"""Apply a sequential algorithm to each group, for the few steps that cannot be expressed in SQL."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    solve: Callable[[Iterator[tuple]], Iterable[tuple]],
    results: str,
) -> DataFrame:
    """Apply ``solve`` to each group's ``values``, sorted by ``order``, and return its output with the group keys.

    ``results`` is the DDL schema of the output tuples. Keys and values must not be null. ``solve``
    receives and yields dates as days since the Unix epoch.

    Spark handles the shuffle and sort, and groups are streamed from Arrow batches, so cost scales with row
    count even for millions of small groups. Each group is processed by a single task, so callers first reduce
    it to its distinct date ranges. Their number is bounded by the calendar rather than by data volume:
    five years contain fewer than two million.
    """
    schema = StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(results).fields
    )
    arrow_schema = to_arrow_schema(schema)
    num_keys = len(keys)

    def to_list(column: pa.Array) -> list:
        converted = column.cast(pa.int32()) if pa.types.is_date(column.type) else column
        return converted.to_numpy(zero_copy_only=False).tolist()

    def process_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        records = (
            record for batch in batches for record in zip(*map(to_list, batch.columns))
        )
        for key, group in groupby(records, lambda record: record[:num_keys]):
            for result in solve(record[num_keys:] for record in group):
                yield key + result

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batched(process_groups(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*batch)), schema=arrow_schema)

    # Pickle the algorithm's module by value so that executors don't need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[solve.__module__])
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_df.select(*keys, *values).mapInArrow(process_partition, schema)
