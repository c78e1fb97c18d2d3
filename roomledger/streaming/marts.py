"""Marts updated incrementally from the tenancy update stream, with rooms and properties as static dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from roomledger.entities import TENANCIES, Entity
from roomledger.history.live_mart import LiveMart
from roomledger.history.versions import (
    VERSION_COLUMNS,
    MergedTable,
    stage_with_version,
    get_newer_updates,
)
from roomledger.models.rooms import is_small_dimension, build_room_windows
from roomledger.models.staging import stage_estate
from roomledger.models.tenancies import tenancy_facts
from roomledger.session import run_concurrently
from roomledger.sources.batch_tables import KeyedTable, next_batch_id
from roomledger.sources.scratch import checkpoint_to_parquet
from roomledger.sources.warehouse import Warehouse
from roomledger.streaming.job import StreamJob


class LiveFacts(StreamJob):
    """Maintains the tenancy fact table. Each row stores its version, so no copy of the tenancies is needed."""

    name = "live_facts"

    def __init__(
        self, warehouse: Warehouse, raw_tables: Mapping[Entity, DataFrame]
    ) -> None:
        super().__init__(warehouse)
        self._estate = stage_estate(raw_tables)
        initial_facts = self._facts_of(
            stage_with_version(TENANCIES, raw_tables[TENANCIES])
        )
        self._facts = KeyedTable(
            warehouse, f"{self.name}.fd_tenancies", ["id"], initial_facts
        )

    def _facts_of(self, tenancies: DataFrame) -> DataFrame:
        return tenancy_facts(
            self._estate._replace(tenancies=tenancies), *VERSION_COLUMNS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = stage_with_version(TENANCIES, batch_df)
        newer_updates = get_newer_updates(updates, self._facts.lookup(updates))
        self._facts.replace(
            next_batch_id(self._facts),
            self._facts_of(checkpoint_to_parquet(newer_updates)),
        )

    def read(self) -> DataFrame:
        return self._facts.read().drop(*VERSION_COLUMNS)


class LiveOccupancy(StreamJob):
    """Maintains the monthly occupancy mart.

    Each batch recomputes only the previous and current rooms of changed tenancies and applies the delta to the
    stored aggregates. This avoids recomputing a very large property for a single update.
    """

    name = "live_occupancy"

    def __init__(
        self, warehouse: Warehouse, raw_tables: Mapping[Entity, DataFrame]
    ) -> None:
        super().__init__(warehouse)
        estate = stage_estate(raw_tables)
        self._small = is_small_dimension(estate.rooms, estate.properties)
        self._windows, self._tenancies, self._mart = run_concurrently(
            self._spark,
            lambda: checkpoint_to_parquet(
                build_room_windows(
                    estate.rooms, estate.properties, "property_name", small=self._small
                )
            ),
            lambda: MergedTable(
                warehouse, f"{self.name}.tenancies", TENANCIES, raw_tables[TENANCIES]
            ),
            lambda: LiveMart(warehouse, self.name, estate),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tenancies.merge(batch_df)
        self._mart.update_timelines(self._tenancies.last_batch, self._tenancies)
        self._mart.update_cells(self._windows, small=self._small)

    def read(self) -> DataFrame:
        return self._mart.cells.read()
