"""Estimate the estate's occupancy from a sample of its rooms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.dates import month_start
from roomledger.functions.rates import occupancy_rate
from roomledger.models.calendar import calendar_bounds
from roomledger.models.occupancy import (
    build_booked_masks,
    build_night_masks,
    aggregate_room_days,
)
from roomledger.models.rooms import build_room_windows
from roomledger.models.staging import Estate
from roomledger.operators import spans


def _is_sampled(fraction: float) -> Column:
    return F.shiftrightunsigned(F.xxhash64("room_id"), 32) < int(fraction * 2**32)


def _count_rooms_by_month(windows: DataFrame, fraction: float) -> DataFrame:
    """Count the available room ids in each month, and how many of them are sampled."""
    month_bounds = {
        "start": month_start("start"),
        "stop": F.date_add(F.last_day(spans.last_day()), 1),
    }
    period_counts = (
        spans.remove_overlaps(windows.withColumns(month_bounds), "room_id")
        .groupBy("start", "stop")
        .agg(
            F.count("*").alias("rooms"),
            F.count_if(_is_sampled(fraction)).alias("sampled_rooms"),
        )
    )
    return (
        spans.explode_by_month(period_counts, "rooms", "sampled_rooms")
        .groupBy("month")
        .agg(
            F.sum("rooms").alias("rooms"), F.sum("sampled_rooms").alias("sampled_rooms")
        )
    )


def estimate_occupancy_from_sample(estate: Estate, fraction: float) -> DataFrame:
    """Return the available room count, sampled room count and sample occupancy rate for each month.

    Rooms are sampled by a hash of the room id, so the sample is deterministic and tenancies of
    unsampled rooms are filtered out at the scan, before their dates are parsed.
    """
    windows = build_room_windows(estate.rooms, estate.properties)
    sampled_windows = spans.remove_overlaps(
        windows.where(_is_sampled(fraction)), "room_id"
    ).withColumn("copies", F.lit(1))
    booked_masks = build_booked_masks(
        estate.tenancies.where(_is_sampled(fraction)),
        calendar_bounds(estate.properties),
    )
    return (
        _count_rooms_by_month(windows, fraction)
        .join(
            aggregate_room_days(
                build_night_masks(sampled_windows, booked_masks), "month"
            ),
            "month",
            "left",
        )
        .select(
            "month", "rooms", "sampled_rooms", occupancy_rate().alias("estimated_rate")
        )
    )
