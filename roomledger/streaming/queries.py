"""Entry points that run the streaming jobs over all available logs or archived exports in a data directory.

Each job stores its tables, checkpoint and landing files in ``warehouse``, or in a temporary warehouse if none
is given. Rerunning with the same warehouse, after an interruption or once the log has grown, resumes from the
checkpoint. To process a landing folder continuously, instantiate the job and call its ``start`` method.
"""

from pyspark.sql import DataFrame, SparkSession

from roomledger.entities import ROOMS, TENANCIES, Entity
from roomledger.session import run_concurrently
from roomledger.sources.replay import replay_exports, replay_log
from roomledger.sources.tables import (
    read_export_lines,
    read_log,
    read_raw,
    read_raw_tables,
)
from roomledger.sources.warehouse import Warehouse
from roomledger.streaming.alerts import (
    DeletedRoomAlerts,
    DoubleBookingAlerts,
    union_bookings_and_deletions,
)
from roomledger.streaming.events import CancellationEvents, HourlyActivity
from roomledger.streaming.ingest import ExportIngest
from roomledger.streaming.job import StreamJob
from roomledger.streaming.marts import LiveFacts, LiveOccupancy


def _replay_entity_log(
    warehouse: Warehouse, data_dir: str, kind: type[StreamJob], entity: Entity
) -> DataFrame:
    landing_dir = warehouse.folder(f"{kind.name}.{entity.log_table}")
    return replay_log(read_log(warehouse.spark, data_dir, entity), landing_dir, entity)


def _run_tenancy_stream(
    warehouse: Warehouse, data_dir: str, kind: type[StreamJob], *job_args: object
) -> DataFrame:
    job, stream = run_concurrently(
        warehouse.spark,
        lambda: kind(warehouse, *job_args),
        lambda: _replay_entity_log(warehouse, data_dir, kind, TENANCIES),
    )
    return job.catch_up(stream)


def stream_fd_tenancies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each batch of booking updates into the tenancy fact table and return the table.

    It is initialized from the raw tenancies. The result matches ``fd_tenancies`` over each tenancy's latest version.
    """
    raw_tables = read_raw_tables(spark, data_dir)
    return _run_tenancy_stream(
        warehouse or Warehouse.temporary(spark), data_dir, LiveFacts, raw_tables
    )


def stream_monthly_occupancy(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update monthly occupancy by property as bookings are created, moved and cancelled.

    Cancelling, shortening or moving a stay frees its nights, unless another stay still occupies them.
    """
    raw_tables = read_raw_tables(spark, data_dir)
    return _run_tenancy_stream(
        warehouse or Warehouse.temporary(spark), data_dir, LiveOccupancy, raw_tables
    )


def stream_double_bookings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return double bookings that were caused by updates and have not been resolved by later ones.

    Returns one row per pair of current stays that overlap in the same room, where at least one was updated.
    """
    raw_tenancies = read_raw(spark, data_dir, TENANCIES)
    return _run_tenancy_stream(
        warehouse or Warehouse.temporary(spark),
        data_dir,
        DoubleBookingAlerts,
        raw_tenancies,
    )


def stream_booking_activity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return hourly counts of booking updates, cancellations and late arrivals.

    Each update is counted once, in the UTC hour of its event time, regardless of late or duplicate delivery. A missing
    or unparseable event time falls back to the log time. An update is late if logged over an hour after its event time.
    """
    return _run_tenancy_stream(
        warehouse or Warehouse.temporary(spark), data_dir, HourlyActivity
    )


def stream_cancellation_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Derive cancellation and reinstatement events, with their days of notice, from full-document updates.

    Returns one row per update that changes a booking's status to or from cancelled.
    """
    return _run_tenancy_stream(
        warehouse or Warehouse.temporary(spark), data_dir, CancellationEvents
    )


def stream_deleted_room_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join the tenancy and room streams to flag bookings logged within a week of their room's deletion.

    Returns one row per booking update and room update, with the number of booked nights the deletion excludes.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    job, tenancy_updates, room_updates = run_concurrently(
        spark,
        lambda: DeletedRoomAlerts(warehouse),
        lambda: _replay_entity_log(warehouse, data_dir, DeletedRoomAlerts, TENANCIES),
        lambda: _replay_entity_log(warehouse, data_dir, DeletedRoomAlerts, ROOMS),
    )
    return job.catch_up(union_bookings_and_deletions(tenancy_updates, room_updates))


def stream_export_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest export files as a stream, quarantining malformed lines instead of failing.

    Returns one row per export and file, with the counts of stored documents, distinct IDs and malformed lines.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    landing_dir = warehouse.folder(f"{ExportIngest.name}.exports")
    job, stream = run_concurrently(
        spark,
        lambda: ExportIngest(warehouse),
        lambda: replay_exports(read_export_lines(spark, data_dir), landing_dir),
    )
    return job.catch_up(stream)
