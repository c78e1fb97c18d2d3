"""Metrics derived from rooms' occupied and vacant spells: utilisation, time to relet and bookable inventory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.dates import month_start
from roomledger.models.rooms import build_room_windows
from roomledger.models.spells import build_estate_spells, split_into_spells
from roomledger.models.staging import Estate
from roomledger.models.tenancies import get_room_stays
from roomledger.operators import spans

# Maps each inventory column to the minimum consecutive free nights required for a room to count.
_MIN_FREE_NIGHTS = {
    "available_rooms": 0,
    "free_1_night": 1,
    "free_7_nights": 7,
    "free_30_nights": 30,
}


def build_spell_report(estate: Estate) -> DataFrame:
    """Return each room's spells with their first day, last day, state and duration."""
    return build_estate_spells(estate).select(
        "room_id",
        F.col("start").alias("first_day"),
        spans.last_day().alias("last_day"),
        F.when(F.col("occupied"), "occupied").otherwise("vacant").alias("state"),
        spans.duration_days().alias("days"),
    )


def compute_room_utilisation(estate: Estate) -> DataFrame:
    """Compute each room's all-time occupancy, last occupied night and longest vacancy."""
    occupied = F.col("occupied")
    days = spans.duration_days()
    available_days = F.sum(days)
    occupied_days = F.sum(F.when(occupied, days).otherwise(0))
    return (
        build_estate_spells(estate)
        .groupBy("room_id")
        .agg(
            available_days.alias("available_days"),
            occupied_days.alias("occupied_days"),
            (occupied_days / available_days).alias("occupancy_rate"),
            F.max(F.when(occupied, spans.last_day())).alias("last_occupied_night"),
            F.max(F.when(occupied, 0).otherwise(days)).alias("longest_vacancy_days"),
        )
    )


def _get_post_stay_vacancies(spells: DataFrame) -> DataFrame:
    """Return the vacant spells that follow a stay, flagged as ``relet`` if they end with another stay."""
    timeline = spans.timeline_window("room_id")
    # Adjacent spells always differ in state, so any spell adjacent to a vacancy is occupied.
    adjacency_flags = {
        "vacated": F.lag("stop").over(timeline) == F.col("start"),
        "relet": F.lead("start").over(timeline).eqNullSafe(F.col("stop")),
    }
    return spells.withColumns(adjacency_flags).where("vacated AND NOT occupied")


def compute_vacancy_survival(estate: Estate, as_of_date: date) -> DataFrame:
    """Compute Kaplan-Meier survival curves for post-stay vacancies, by the quarter in which they began.

    A vacancy is right-censored if it ends with the room's availability or is still open on ``as_of_date``:
    it counts as at risk for its observed duration, but not as relet.
    """
    cutoff = F.lit(as_of_date + timedelta(days=1))
    observed_spells = (
        build_estate_spells(estate)
        .withColumn("stop", F.least("stop", cutoff))
        .where("start < stop")
    )
    relet = F.col("relet")
    censored = F.col("censored")
    quarter_window = Window.partitionBy("start_quarter")
    return (
        _get_post_stay_vacancies(observed_spells)
        .groupBy(
            F.quarter("start").alias("start_quarter"),
            spans.duration_days().alias("days"),
        )
        .agg(F.count_if(relet).alias("relet"), F.count_if(~relet).alias("censored"))
        .withColumn(
            "at_risk",
            F.sum(relet + censored).over(quarter_window.orderBy(F.desc("days"))),
        )
        .withColumn(
            "still_vacant",
            F.product(1 - relet / F.col("at_risk")).over(
                quarter_window.orderBy("days")
            ),
        )
        .select("start_quarter", "days", "at_risk", "relet", "censored", "still_vacant")
    )


def count_free_rooms(estate: Estate) -> DataFrame:
    """Count available rooms and rooms free for the next 1, 7 and 30 nights, per city, room type and day."""
    group_cols = ["property_city", "room_type"]
    availability = build_room_windows(estate.rooms, estate.properties, *group_cols)
    listings = spans.remove_overlaps(availability, "room_id", *group_cols)
    vacancies = (
        split_into_spells(availability, get_room_stays(estate.tenancies))
        .where("NOT occupied")
        .select(
            "room_id", F.col("start").alias("emptied"), F.col("stop").alias("filled")
        )
    )
    # An n-night stay can start on any day of a vacancy except the last n - 1.
    nights = F.col("nights")
    bookable_spans = (
        vacancies.join(listings, "room_id")
        .withColumn(
            "nights",
            F.explode(
                F.lit(
                    [
                        min_nights
                        for min_nights in _MIN_FREE_NIGHTS.values()
                        if min_nights
                    ]
                )
            ),
        )
        .withColumn("start", F.greatest("start", "emptied"))
        .withColumn("stop", F.least("stop", F.date_sub("filled", nights - 1)))
        .where("start < stop")
    )
    segment_counts = spans.sum_weights_by_segment(
        bookable_spans.unionByName(
            listings.withColumn("nights", F.lit(0)), allowMissingColumns=True
        ),
        group_cols,
        **{
            name: (nights == min_nights).cast("int")
            for name, min_nights in _MIN_FREE_NIGHTS.items()
        },
    )
    daily_counts = spans.explode_by_day(
        segment_counts.where("available_rooms > 0"), *group_cols, *_MIN_FREE_NIGHTS
    )
    return daily_counts.select(*group_cols, "date", *_MIN_FREE_NIGHTS)


def compute_supply_changes(rooms: DataFrame, properties: DataFrame) -> DataFrame:
    """Count room openings and closures by cause per city and month, with a running total of open rooms.

    Duplicate rows are counted, consistent with the marts but unlike the spells.
    """
    close_date = F.col("stop")
    cause = (
        F.when(close_date > F.col("lease_end_date"), "lease_ended")
        .when(close_date == F.col("property_deleted_at"), "property_deleted")
        .otherwise("room_deleted")
    )
    event = F.when(F.col("edge") == "start", "opened").otherwise(F.col("cause"))
    net_change = (
        F.col("opened")
        - F.col("lease_ended")
        - F.col("property_deleted")
        - F.col("room_deleted")
    )
    return (
        build_room_windows(
            rooms, properties, "property_city", "lease_end_date", "property_deleted_at"
        )
        .withColumn("cause", cause)
        .unpivot(["property_city", "copies", "cause"], ["start", "stop"], "edge", "day")
        .withColumns({"event": event, "month": month_start("day")})
        .groupBy("property_city", "month")
        .pivot("event", ["opened", "lease_ended", "property_deleted", "room_deleted"])
        .sum("copies")
        .fillna(0)
        .withColumn(
            "open_rooms",
            F.sum(net_change).over(
                Window.partitionBy("property_city").orderBy("month")
            ),
        )
    )
