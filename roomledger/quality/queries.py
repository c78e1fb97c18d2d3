"""Entry points that run the data-quality checks on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from roomledger.entities import PROPERTIES, ROOMS, TENANCIES
from roomledger.models.staging import read_estate, read_staged
from roomledger.operators.frames import skew_safe_sort
from roomledger.quality import (
    drift,
    leases,
    overlaps,
    raw_values,
    reconciliation,
    records,
    scorecard,
)
from roomledger.sources.tables import read_export_lines, read_raw_tables


def qc_overlapping_tenancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of tenancies that overlap in a room, sorted by room and check-in, for cleanup at the source.

    One row per pair of rows with different ids, regardless of status, with the number of overlapping days. A
    stay with no nights that falls inside another is also reported, with an overlap of 0 days or fewer.
    """
    pairs = overlaps.overlapping_tenancies(read_staged(spark, data_dir, TENANCIES))
    return skew_safe_sort(pairs, "room_id", "a_check_in", "tenancy_a", "tenancy_b")


def qc_cancelled_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlaps that are harmless because exactly one of the two bookings is cancelled.

    One row per pair, with the cancelled and non-cancelled booking ids and the number of overlapping days.
    """
    return overlaps.find_cancelled_overlaps(read_staged(spark, data_dir, TENANCIES))


def qc_double_booked_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's double-booked periods, with the peak number of concurrent tenancies.

    One row per room and contiguous period. Unlike the pairwise report, this stays small for a
    room that is rented by the bed.
    """
    return overlaps.double_booked_periods(read_staged(spark, data_dir, TENANCIES))


def qc_duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate bookings: the same tenant, room and dates under different ids.

    One row per duplicate group. These double bookings need only deduplication, not another room.
    """
    return overlaps.find_duplicate_bookings(read_staged(spark, data_dir, TENANCIES))


def qc_deleted_during_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return properties that were deleted before their lease expired.

    One row per matching property row. ``lost_days`` counts lease days from the deletion onward, for which rent may
    still be due although no room can be rented out.
    """
    return leases.find_deletions_during_lease(read_staged(spark, data_dir, PROPERTIES))


def qc_stays_past_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays that extend past the deletion of their room or property, with the nights excluded from occupancy.

    ``cutoff_date`` is the earlier of the two deletion dates. A check-out on that day excludes no nights.
    """
    return leases.find_stays_after_deletion(read_estate(spark, data_dir))


def qc_stays_outside_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays that begin before their property's lease or end after it, with the nights on either side.

    These nights were sold while the business had no lease on the building.
    """
    return leases.find_stays_outside_lease(read_estate(spark, data_dir))


def qc_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw date column by format, to detect format changes in the source application.

    One row per table, column and format: 'date', 'iso', 'space', 'null', or 'other' for unparseable values.
    """
    return raw_values.count_date_formats(read_raw_tables(spark, data_dir))


def qc_unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable date values, which staging converts to null and a strict refresh rejects.

    One row per table, id, column and raw value, with the number of raw rows that contain it.
    """
    return raw_values.find_unparseable_dates(read_raw_tables(spark, data_dir))


def qc_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids in each raw table, which inflate the marts.

    ``version_count`` is 1 for exact duplicates, which are safe to drop, and higher when the rows conflict.
    """
    return raw_values.find_duplicate_ids(read_raw_tables(spark, data_dir))


def qc_unusable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records excluded from occupancy because of a broken reference or an empty date range.

    One row per table, id and problem: 'missing_parent', 'unknown_parent', 'no_rooms', 'missing_date',
    'inverted_dates' or 'zero_nights'. A record can have several problems.
    """
    return records.find_invalid_records(read_estate(spark, data_dir))


def qc_namesake_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct properties that the marts merge because they have the same name.

    One row per duplicate name and property id, with the number of ids sharing the name and the property's room count.
    """
    properties = read_staged(spark, data_dir, PROPERTIES)
    return records.find_duplicate_property_names(
        properties, read_staged(spark, data_dir, ROOMS)
    )


def qc_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defect rates by raw table and defect type, as one small table for alerting.

    Covers invalid records, unparseable dates by column, and duplicate ids.
    """
    return scorecard.compute_defect_rates(read_raw_tables(spark, data_dir))


def calendar_choice_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly figures that differ between the standard and strict refresh because of their calendars.

    One row per property name and month that loses room-days when deleted properties are excluded from the
    calendar bounds, with the counts under both calendars.
    """
    return reconciliation.compare_calendars(read_estate(spark, data_dir))


def night_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booked nights to occupied room-days by month.

    Each booked night is assigned to the first matching category: cancelled, no known room, room
    unavailable, overlapping another stay, or counted.
    """
    return reconciliation.reconcile_booked_nights(read_estate(spark, data_dir))


def export_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in each export, to detect schema drift before it breaks a load.

    One row per export, file, top-level key and JSON type, with the key's target column name and
    the number of documents that contain it.
    """
    return drift.profile_schema(read_export_lines(spark, data_dir))


def export_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents added, removed or changed by each full reload, with the changed columns.

    One row per export, table and id that differs from the previous well-formed export. Only the values of
    known keys are compared, so duplicate lines and reordered keys don't count as changes.
    """
    return drift.diff_snapshots(read_export_lines(spark, data_dir))
