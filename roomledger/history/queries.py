"""Jobs over the raw tables and update logs in a data directory.

Jobs that persist tables write to ``warehouse``, or to a temporary warehouse if none is given. Rerunning with the
same warehouse, including after an interruption, resumes from the stored state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roomledger.entities import ENTITIES, PROPERTIES, ROOMS, TENANCIES, Entity
from roomledger.history import changes, revisions, room_states
from roomledger.history.incremental import IncrementalMart, split_into_monthly_batches
from roomledger.history.versions import MergedTable, merged
from roomledger.models import relations
from roomledger.models.rooms import build_room_leases
from roomledger.models.staging import Estate, read_estate, read_staged
from roomledger.session import run_concurrently
from roomledger.sources.replay import split_log
from roomledger.sources.tables import read_log, read_logs, read_raw, read_raw_tables
from roomledger.sources.warehouse import Warehouse, given_or_temporary


def _merge_log(warehouse: Warehouse, data_dir: str, entity: Entity) -> DataFrame:
    spark = warehouse.spark
    table, batches = run_concurrently(
        spark,
        lambda: MergedTable(
            warehouse,
            f"current.{entity.name}",
            entity,
            read_raw(spark, data_dir, entity),
        ),
        lambda: split_log(read_log(spark, data_dir, entity)),
    )
    for updates in batches:
        table.merge(updates)
    return table.read().drop("version_at")


def merge_tenancy_updates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the tenancies and upsert their update log in batches, keeping the latest version of each id.

    An update replaces all rows with its id, unless one of them is newer. Returns the stored table:
    the staged columns plus ``update_id``, which is null for rows unchanged since the initial load.
    """
    return _merge_log(warehouse or Warehouse.temporary(spark), data_dir, TENANCIES)


def merge_room_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the room and property logs, including soft deletes and restores, and store the joined dimension.

    The join runs after the merges, so property changes propagate to all of the property's rooms, and rooms
    still match a late-arriving property.
    """
    with given_or_temporary(spark, warehouse) as warehouse:
        merge_tasks = (
            partial(_merge_log, warehouse, data_dir, entity)
            for entity in (ROOMS, PROPERTIES)
        )
        return warehouse.replace_table(
            relations.ROOM_LEASES,
            build_room_leases(*run_concurrently(spark, *merge_tasks)),
        )


def incremental_monthly_occupancy(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update the stored monthly mart from the three logs, in monthly batches.

    A tenancy change recomputes only its rooms. A room or property is recomputed only if its availability window
    or name changed. The result equals a full rebuild from the merged tables.
    """
    mart, batches = run_concurrently(
        spark,
        lambda: IncrementalMart(
            warehouse or Warehouse.temporary(spark), read_raw_tables(spark, data_dir)
        ),
        lambda: split_into_monthly_batches(read_logs(spark, data_dir)),
    )
    mart.apply(*batches)
    return mart.read()


def room_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each room's state, which a full reload would lose.

    The tracked attributes are property, number, type and deletion date. An update that changes none of them
    creates no new row. ``valid_to`` is exclusive, and null for the current state.
    """
    history = room_states.build_room_history(
        read_raw(spark, data_dir, ROOMS), read_log(spark, data_dir, ROOMS)
    )
    with given_or_temporary(spark, warehouse) as warehouse:
        return warehouse.replace_table(relations.ROOM_HISTORY, history)


def tenancy_room_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tenancy update to its room's property, type and deletion date as of the update time.

    One row per update. The room columns are null if the room had no version yet or the update has no timestamp.
    """
    return room_states.join_room_state_as_of(
        read_log(spark, data_dir, TENANCIES),
        read_raw(spark, data_dir, ROOMS),
        read_log(spark, data_dir, ROOMS),
    )


def occupancy_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published monthly figures that the logged updates add, remove or change.

    One row per changed property name and month, with room-days before and after, so that consumers
    of an earlier report can be notified. A renamed property appears under both names.
    """
    raw_tables = read_raw_tables(spark, data_dir)
    logs = read_logs(spark, data_dir)
    merge_tasks = (
        partial(merged, entity, raw_tables[entity], logs[entity]) for entity in ENTITIES
    )
    return revisions.compute_restatements(
        read_estate(spark, data_dir), Estate(*run_concurrently(spark, *merge_tasks))
    )


def deduplicated_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly occupancy per property id from the latest version of each property, room and tenancy.

    The published mart lets duplicate rows inflate room-days, counts stale versions of cancelled bookings, and
    combines properties that share a name. This job avoids all three, so comparing the two shows their impact.
    """
    return revisions.compute_occupancy_by_property_id(read_raw_tables(spark, data_dir))


def booking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tenancy update by comparing it with the previous version.

    One row per update, with the change in booked nights. ``change`` is the first match among 'created',
    'cancelled', 'reinstated', 'moved', 'rescheduled' and 'other'.
    """
    return changes.classify_updates(
        read_raw(spark, data_dir, TENANCIES), read_log(spark, data_dir, TENANCIES)
    )


def log_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each log's delivery lag, which indicates how long to wait before a day's figures are final.

    One row per log and UTC day, with counts of deliveries, distinct updates and those over an hour late, plus
    the mean and maximum lag from edit to log in seconds.
    """
    return changes.compute_delivery_lag(read_logs(spark, data_dir))


def booking_pace(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Compute weekly snapshots of on-the-books occupancy over a horizon of ``months`` months.

    One row per Monday and month, for the whole estate. Each snapshot includes only updates logged before
    its Monday, so late-arriving updates never change an earlier snapshot.
    """
    return revisions.compute_occupancy_on_the_books(
        read_staged(spark, data_dir, ROOMS),
        read_staged(spark, data_dir, PROPERTIES),
        read_raw(spark, data_dir, TENANCIES),
        read_log(spark, data_dir, TENANCIES),
        months,
    )
