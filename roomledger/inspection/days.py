"""Calendar coverage and daily reports for leases and stays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.entities import PROPERTIES
from roomledger.functions.dates import days_between
from roomledger.functions.masks import has_night
from roomledger.models.calendar import calendar_bounds, with_lease_spans
from roomledger.models.occupancy import build_booked_masks
from roomledger.models.rooms import build_room_windows
from roomledger.models.staging import read_estate, read_staged
from roomledger.models.tenancies import with_booking_spans
from roomledger.operators import spans
from roomledger.operators.frames import repartition_evenly

_FRIDAY, _SATURDAY = 4, 5


def _get_nonempty_lease_spans(properties: DataFrame) -> DataFrame:
    return with_lease_spans(properties).where("start < stop")


def _count_spans_by_day(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Count the spans covering each date, per ``key``. Spans are aggregated before being exploded to days."""
    segments = spans.sum_weights_by_segment(rows, [key], **{name: F.lit(1)})
    return spans.explode_by_day(segments.where(F.col(name) > 0), key, name)


def calendar_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last calendar dates. An implausible value suggests a mistyped lease date."""
    properties = read_staged(spark, data_dir, PROPERTIES)
    return properties.agg(
        F.min("lease_start_date").alias("min_date"),
        F.max("lease_end_date").alias("max_date"),
    )


def lease_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the calendar each lease covers, which indicates how comparable all-time rates are."""
    properties = read_staged(spark, data_dir, PROPERTIES)
    calendar_share = spans.duration_days() / days_between(
        "calendar.start", "calendar.stop"
    )
    leases = _get_nonempty_lease_spans(properties).withColumn(
        "calendar", calendar_bounds(properties)
    )
    return leases.select(
        "id",
        spans.duration_days().alias("lease_days"),
        calendar_share.alias("calendar_share"),
    )


def lease_weekends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Friday and Saturday nights in each lease."""
    nights = F.sequence("start", spans.last_day())
    weekend_nights = F.size(
        F.filter(nights, lambda night: F.weekday(night).isin(_FRIDAY, _SATURDAY))
    )
    return _get_nonempty_lease_spans(read_staged(spark, data_dir, PROPERTIES)).select(
        "id",
        spans.duration_days().alias("nights"),
        weekend_nights.cast("long").alias("weekend_nights"),
    )


def lease_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lease and day, including deleted properties, for daily rent allocation."""
    return spans.explode_by_day(
        repartition_evenly(
            _get_nonempty_lease_spans(read_staged(spark, data_dir, PROPERTIES))
        ),
        "id",
    )


def leases_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active leases per city and day, treating the lease end date as inclusive."""
    return _count_spans_by_day(
        _get_nonempty_lease_spans(read_staged(spark, data_dir, PROPERTIES)),
        "property_city",
        "leases",
    )


def bookings_by_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per status and calendar night, including overlaps and duplicates."""
    properties, _, tenancies = read_estate(spark, data_dir)
    bookings = spans.clip(
        with_booking_spans(tenancies).where("start < stop"), calendar_bounds(properties)
    )
    return _count_spans_by_day(bookings, "status", "bookings")


def room_day_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy at its finest grain: one row per room id and available day, with an ``occupied`` flag."""
    properties, rooms, tenancies = read_estate(spark, data_dir)
    booked_masks = build_booked_masks(
        tenancies, calendar_bounds(properties)
    ).withColumnRenamed("nights", "booked")
    available_masks = spans.build_coverage_masks(
        build_room_windows(rooms, properties), "room_id"
    )
    # Use a sort-merge join: both sides are already partitioned by room and month, and Spark underestimates their size.
    masks = available_masks.join(
        booked_masks.hint("merge"), ["room_id", "month"], "left"
    ).fillna({"booked": 0})
    return spans.explode_night_masks(masks).select(
        "date", "room_id", has_night("booked", "night").alias("occupied")
    )
