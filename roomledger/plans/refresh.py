"""Build the staging layer and the marts, from the raw tables or end to end from export files.

Every step fully overwrites its relation, so jobs are idempotent and safe to rerun after an interruption.
Builds and refreshes are atomic: a session that opens the warehouse never sees a partial update.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.entities import ENTITIES, Entity
from roomledger.functions.naming import with_snake_case_columns
from roomledger.functions.rates import ROOM_DAY_COLUMNS
from roomledger.models.calendar import build_calendar
from roomledger.models.occupancy import (
    sort_by_occupancy_rate,
    monthly_occupancy,
    roll_up_monthly_occupancy,
)
from roomledger.models.relations import CALENDAR, FACTS, MONTHLY, OVERALL, OVERLAPS
from roomledger.models.staging import Estate, publish_staging_view, stage
from roomledger.models.tenancies import tenancy_facts
from roomledger.operators.frames import union_all
from roomledger.plans.loading import load_export
from roomledger.quality.overlaps import double_booked_periods
from roomledger.session import run_concurrently
from roomledger.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

BUILT_RELATIONS = (
    *(entity.staged_relation for entity in ENTITIES),
    CALENDAR,
    FACTS,
    MONTHLY,
    OVERALL,
)


def _write_occupancy_marts(
    warehouse: Warehouse, estate: Estate, live_calendar: bool
) -> None:
    monthly = warehouse.replace_table(MONTHLY, monthly_occupancy(estate, live_calendar))
    warehouse.replace_table(OVERALL, roll_up_monthly_occupancy(monthly))


def build_warehouse(warehouse: Warehouse) -> None:
    """Publish the three staging views over the raw tables, and write the calendar and the three marts."""
    with warehouse.all_or_nothing():
        estate = Estate(
            *(publish_staging_view(warehouse, entity) for entity in ENTITIES)
        )
        run_concurrently(
            warehouse.spark,
            lambda: _write_occupancy_marts(warehouse, estate, live_calendar=False),
            lambda: warehouse.replace_table(FACTS, tenancy_facts(estate)),
            lambda: warehouse.replace_table(
                CALENDAR, build_calendar(estate.properties)
            ),
        )


def summarize_relations(warehouse: Warehouse) -> DataFrame:
    """Return each built relation's layer, materialization and row count, plus the occupancy marts' totals."""

    def summarize(relation: str) -> DataFrame:
        layer, _, name = relation.partition(".")
        df = warehouse.read(relation)
        return df.select(
            F.lit(name).alias("relation_name"),
            F.lit(layer).alias("layer"),
            F.lit(warehouse.stored_as(relation)).alias("stored_as"),
            F.count("*").alias("row_count"),
            *(
                F.coalesce(F.sum(column), F.lit(0)).alias(column)
                for column in ROOM_DAY_COLUMNS
                if column in df.columns
            ),
        )

    return union_all(map(summarize, BUILT_RELATIONS))


def full_refresh(
    warehouse: Warehouse, export: str, new_keys: bool = False
) -> DataFrame:
    """Load the folder ``export``, rebuild the warehouse from it, and return the stored monthly mart.

    Unparseable dates become null. A malformed line raises ``ExportRejected`` before anything changes. With
    ``new_keys``, the raw tables also load new keys and spelling variants of existing keys.
    """
    with warehouse.all_or_nothing():
        load_export(warehouse, export, new_keys=new_keys)
        build_warehouse(warehouse)
    return warehouse.read(MONTHLY).orderBy("property_name", "month")


def _write_staging_table(warehouse: Warehouse, entity: Entity) -> DataFrame:
    raw = with_snake_case_columns(warehouse.read(entity.raw_relation))
    return warehouse.replace_table(
        entity.staged_relation, stage(entity, raw, strict=True)
    )


def _report_overlaps(warehouse: Warehouse, overlaps: DataFrame) -> None:
    if overlap_count := warehouse.replace_table(OVERLAPS, overlaps).count():
        _log.warning(
            "Found %d overlaps of tenancies; see %s.",
            overlap_count,
            warehouse.full_name(OVERLAPS),
        )


def strict_refresh(
    warehouse: Warehouse,
    export: str,
    overlaps_of: Callable[[DataFrame], DataFrame] = double_booked_periods,
) -> DataFrame:
    """Run the audited variant of ``full_refresh``, and return the stored all-time mart.

    An unparseable date also rejects the export. Staging is materialized as tables, the calendar excludes deleted
    properties, and overlaps are stored and logged without failing the run. They are reported as periods, since
    listing every pair for a placeholder room could stall the refresh; pass ``overlapping_tenancies`` to list pairs.
    """
    with warehouse.all_or_nothing():
        load_export(warehouse, export, strict=True)
        staging_tasks = (
            partial(_write_staging_table, warehouse, entity) for entity in ENTITIES
        )
        estate = Estate(*run_concurrently(warehouse.spark, *staging_tasks))
        run_concurrently(
            warehouse.spark,
            lambda: _write_occupancy_marts(warehouse, estate, live_calendar=True),
            lambda: warehouse.replace_table(FACTS, tenancy_facts(estate)),
            lambda: _report_overlaps(warehouse, overlaps_of(estate.tenancies)),
        )
    return sort_by_occupancy_rate(warehouse.read(OVERALL))
