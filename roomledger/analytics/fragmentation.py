"""Booking fragmentation metrics: gaps too short to sell, and rooms that consolidating stays would free.

As with spells, rooms are identified by id and duplicate rows count once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.masks import MAX_DAYS_IN_MONTH, has_night
from roomledger.models.calendar import calendar_bounds
from roomledger.models.occupancy import build_booked_masks
from roomledger.models.rooms import build_room_windows
from roomledger.models.spells import split_into_spells
from roomledger.models.staging import Estate
from roomledger.models.tenancies import get_room_stays
from roomledger.operators import spans


def count_stranded_nights(estate: Estate, minimum_stay: int) -> DataFrame:
    """Count vacant and stranded room-days for each city, room type and month with a vacancy.

    A vacancy is *stranded* if it has a stay on both sides and its full length, across months, is below ``minimum_stay``.
    """
    group_cols = ["property_city", "room_type"]
    timeline = spans.timeline_window("room_id")
    availability = build_room_windows(estate.rooms, estate.properties, *group_cols)
    listings = spans.remove_overlaps(availability, "room_id", *group_cols)
    between_stays = (F.lag("stop").over(timeline) == F.col("start")) & (
        F.lead("start").over(timeline) == F.col("stop")
    )
    vacancies = (
        split_into_spells(availability, get_room_stays(estate.tenancies))
        .withColumn("stranded", between_stays & (spans.duration_days() < minimum_stay))
        .where("NOT occupied")
        .join(
            listings.select(
                "room_id", *group_cols, F.struct("start", "stop").alias("listed")
            ),
            "room_id",
        )
    )
    days = F.bit_count("nights")
    vacant_days = F.sum(days)
    stranded_days = F.sum(F.when(F.col("stranded"), days).otherwise(0))
    return (
        spans.explode_by_month(
            spans.clip(vacancies, F.col("listed")), *group_cols, "stranded"
        )
        .groupBy(*group_cols, "month")
        .agg(
            vacant_days.alias("vacant_room_days"),
            stranded_days.alias("stranded_room_days"),
            (stranded_days / vacant_days).alias("stranded_share"),
        )
    )


def count_required_rooms(estate: Estate) -> DataFrame:
    """Count used and required rooms per property id, room type and month, among rooms available all month.

    The required count is the peak nightly occupancy, which always fits every stay without a mid-stay room change.
    Per-night counts are aggregated map-side, so large properties need neither a sort nor one row per day.
    """
    keys = ["property_id", "room_type"]
    available = spans.build_coverage_masks(
        build_room_windows(estate.rooms, estate.properties, *keys), "room_id", *keys
    )
    open_all_month = available.where("bit_count(nights) = day(last_day(month))").drop(
        "nights"
    )
    booked = build_booked_masks(estate.tenancies, calendar_bounds(estate.properties))
    peak_rooms = F.greatest(
        *(
            F.count_if(has_night("nights", F.lit(night)))
            for night in range(MAX_DAYS_IN_MONTH)
        )
    )
    return (
        open_all_month.join(booked, ["room_id", "month"], "left")
        .groupBy(*keys, "month")
        .agg(
            F.count("*").alias("open_rooms"),
            F.count("nights").alias("used_rooms"),
            peak_rooms.alias("needed_rooms"),
        )
        .withColumn("freeable_rooms", F.col("used_rooms") - F.col("needed_rooms"))
    )
