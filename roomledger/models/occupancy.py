"""Occupancy: the share of available room-days that are covered by a stay.

Rates are computed without exploding to daily rows. Stays are combined before the shuffle into one night bitmask
per room and month, so overlapping stays count once and heavily booked rooms don't cause skew. The masks are
then intersected with the room's availability windows and their set bits are counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.masks import intersect_masks, month_night_mask
from roomledger.functions.rates import round_rate, occupancy_rate, sum_room_days
from roomledger.models.calendar import calendar_bounds
from roomledger.models.rooms import is_small_dimension, build_room_windows
from roomledger.models.staging import Estate, exclude_deleted
from roomledger.models.tenancies import get_room_stays
from roomledger.operators import spans
from roomledger.operators.joins import skew_safe_join


def build_booked_masks(tenancies: DataFrame, bounds: Column) -> DataFrame:
    """Build a mask of booked ``nights`` per room and month, clipped to the calendar ``bounds``."""
    # Clip first so a placeholder check-out such as 9999-12-31 doesn't explode into thousands of months.
    return spans.build_coverage_masks(
        spans.clip(get_room_stays(tenancies), bounds), "room_id"
    )


def explode_occupied_days(tenancies: DataFrame, properties: DataFrame) -> DataFrame:
    """Return one row per room and calendar day covered by a stay, whether or not the room is available."""
    return spans.explode_night_masks(
        build_booked_masks(tenancies, calendar_bounds(properties))
    ).select("date", "room_id")


def build_available_masks(windows: DataFrame, *labels: str) -> DataFrame:
    """Build monthly masks of ``available`` nights, aggregating rooms that share a window before exploding it."""
    window_counts = windows.groupBy(*labels, "start", "stop").agg(
        F.sum("copies").alias("copies")
    )
    return spans.explode_by_month(window_counts, *labels, "copies").withColumnRenamed(
        "nights", "available"
    )


def join_availability_windows(
    booked_masks: DataFrame, windows: DataFrame, small: bool = False
) -> DataFrame:
    """Join each room-month to the room's overlapping windows and add their ``available`` mask."""
    return (
        skew_safe_join(booked_masks, windows, "room_id", hot="right", known_small=small)
        .where("start <= last_day(month) AND month < stop")
        .withColumn("available", month_night_mask("start", "stop"))
    )


def build_night_masks(
    windows: DataFrame, booked_masks: DataFrame, *labels: str, small: bool = False
) -> DataFrame:
    """Build ``available`` and ``occupied`` night masks by ``labels`` and month, each weighted by ``copies``.

    Availability and occupancy are separate rows, so a room that is never booked needs no monthly rows of its own.
    """
    available_masks = build_available_masks(windows, *labels).withColumn(
        "occupied", F.lit(0)
    )
    occupied_masks = join_availability_windows(
        booked_masks, windows, small
    ).withColumns(
        {"available": F.lit(0), "occupied": intersect_masks("nights", "available")}
    )
    return available_masks.unionByName(occupied_masks.select(available_masks.columns))


def build_estate_masks(
    estate: Estate, *labels: str, live_calendar: bool = False
) -> DataFrame:
    """Run ``build_night_masks`` for a whole estate.

    With ``live_calendar``, only days within the calendar of non-deleted properties are counted.
    """
    bounds = calendar_bounds(
        exclude_deleted(estate.properties) if live_calendar else estate.properties
    )
    small = is_small_dimension(estate.rooms, estate.properties)
    windows = build_room_windows(estate.rooms, estate.properties, *labels, small=small)
    if live_calendar:
        windows = spans.clip(windows, bounds)
    return build_night_masks(
        windows, build_booked_masks(estate.tenancies, bounds), *labels, small=small
    )


def room_days(mask: Column | str) -> Column:
    """Return an aggregate expression that counts the nights set in ``mask``, weighted by each row's ``copies``."""
    return F.sum(F.bit_count(mask) * F.col("copies"))


def aggregate_room_days(masks: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the output of ``build_night_masks`` into ``available_room_days`` and ``occupied_room_days``."""
    return masks.groupBy(*keys).agg(
        room_days("available").alias("available_room_days"),
        room_days("occupied").alias("occupied_room_days"),
    )


def with_occupancy_rate(totals: DataFrame) -> DataFrame:
    """Add ``occupancy_rate``, rounded to the precision published in the marts."""
    return totals.withColumn("occupancy_rate", round_rate(occupancy_rate()))


def monthly_occupancy(estate: Estate, live_calendar: bool = False) -> DataFrame:
    """Compute room-days and occupancy rate per property name and month with availability.

    Properties that share a name are aggregated together.
    """
    masks = build_estate_masks(estate, "property_name", live_calendar=live_calendar)
    return with_occupancy_rate(aggregate_room_days(masks, "property_name", "month"))


def overall_occupancy(estate: Estate, label: str = "property_name") -> DataFrame:
    """Compute all-time room-days and occupancy rate per ``label``, which defaults to the property name."""
    return with_occupancy_rate(
        aggregate_room_days(build_estate_masks(estate, label), label)
    )


def roll_up_monthly_occupancy(monthly: DataFrame) -> DataFrame:
    """Derive ``overall_occupancy`` from a stored monthly mart, without rereading the tenancies."""
    return with_occupancy_rate(monthly.groupBy("property_name").agg(*sum_room_days()))


def sort_by_occupancy_rate(
    overall: DataFrame, label: str = "property_name"
) -> DataFrame:
    """Sort by the rounded rate in descending order, breaking ties by ``label``."""
    return overall.orderBy(F.desc("occupancy_rate"), label)
