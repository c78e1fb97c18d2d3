"""Incrementally update the stored monthly mart from all three update logs, without a full rebuild."""

from collections.abc import Mapping
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.entities import ENTITIES, PROPERTIES, ROOMS, TENANCIES, Entity
from roomledger.functions.dates import month_start, utc_day
from roomledger.history.live_mart import LiveMart, sum_signed_spans
from roomledger.history.versions import MergedTable
from roomledger.models.rooms import is_small_dimension, build_room_windows
from roomledger.models.staging import stage_estate
from roomledger.operators.frames import union_all
from roomledger.session import run_concurrently
from roomledger.sources.batch_tables import next_batch_id
from roomledger.sources.scratch import (
    checkpoint_to_parquet,
    create_scratch_folder,
    scratch_scope,
)
from roomledger.sources.warehouse import Warehouse

# Room availability windows, and whether they are small enough to broadcast.
_Supply = tuple[DataFrame, bool]


def split_into_monthly_batches(
    logs: Mapping[Entity, DataFrame],
) -> list[dict[Entity, DataFrame]]:
    """Split the logs into one batch per UTC month of ``logged_at``, oldest first."""

    def build_batch(first_day: date, next_month: date) -> dict[Entity, DataFrame]:
        start, stop = (
            datetime.combine(day, time(), UTC) for day in (first_day, next_month)
        )
        in_month = (F.col("logged_at") >= start) & (F.col("logged_at") < stop)
        return {entity: log.where(in_month) for entity, log in logs.items()}

    month = month_start(utc_day("logged_at"))
    month_bounds = (
        union_all(logs.values())
        .select(month, F.add_months(month, 1))
        .distinct()
        .collect()
    )
    return [build_batch(*bounds) for bounds in sorted(month_bounds)]


class IncrementalMart:
    """The monthly mart and its three input tables, persisted on first use and resumed after a restart."""

    def __init__(
        self, warehouse: Warehouse, raw_tables: Mapping[Entity, DataFrame]
    ) -> None:
        def open_input(entity: Entity) -> MergedTable:
            return MergedTable(
                warehouse, f"incremental.{entity.name}", entity, raw_tables[entity]
            )

        self._spark = warehouse.spark
        open_mart = partial(
            LiveMart, warehouse, "incremental", stage_estate(raw_tables)
        )
        open_input_tasks = (partial(open_input, entity) for entity in ENTITIES)
        self.mart, *inputs = run_concurrently(self._spark, open_mart, *open_input_tasks)
        self._inputs = dict(zip(ENTITIES, inputs))

    def read(self) -> DataFrame:
        """Read the current state of the mart."""
        return self.mart.cells.read()

    def apply(self, *batches: Mapping[Entity, DataFrame]) -> None:
        """For each batch in order, merge it into the input tables, then update the affected mart rows.

        The mart catches up on all unprocessed input batches, so a failure between the two steps
        loses no data. Merging by version is idempotent, so a batch can safely be replayed.
        """
        availability = None
        with scratch_scope(self._spark):
            for updates in batches:
                availability = self._apply_one(updates, availability)

    def _apply_one(
        self, updates: Mapping[Entity, DataFrame], prev_availability: _Supply | None
    ) -> _Supply:
        """Apply one batch and return the resulting availability, to be reused as the next ``prev_availability``."""
        batch_id = next_batch_id(self.mart.timelines, *self._inputs.values())
        checkpoint_dir = create_scratch_folder(self._spark, "windows")

        def merge(entity: Entity) -> None:
            if entity in updates:
                self._inputs[entity].merge(updates[entity], batch_id)

        def update_bookings() -> None:
            merge(TENANCIES)
            self.mart.update_timelines(batch_id, self._inputs[TENANCIES])

        def update_availability() -> _Supply:
            run_concurrently(
                self._spark, partial(merge, ROOMS), partial(merge, PROPERTIES)
            )
            return self._windows(batch_id, checkpoint_dir)

        def get_prev_availability() -> _Supply:
            return prev_availability or self._windows(self.mart.cells.last_batch)

        with scratch_scope(self._spark):
            _, (windows, is_small), (prev_windows, was_small) = run_concurrently(
                self._spark, update_bookings, update_availability, get_prev_availability
            )
            window_deltas = checkpoint_to_parquet(
                sum_signed_spans(
                    windows.union(prev_windows.withColumn("copies", -F.col("copies")))
                )
            )
            self.mart.update_cells(windows, window_deltas, is_small and was_small)
        return windows, is_small

    def _windows(self, batch_id: int, checkpoint_dir: str | None = None) -> _Supply:
        """Return the room availability windows as of ``batch_id``, and whether they can be broadcast."""
        dimension_tables = self._inputs[ROOMS].read(batch_id), self._inputs[
            PROPERTIES
        ].read(batch_id)
        is_small = is_small_dimension(*dimension_tables)
        return (
            checkpoint_to_parquet(
                build_room_windows(*dimension_tables, "property_name", small=is_small),
                checkpoint_dir,
            ),
            is_small,
        )
