"""Reconciliation reports that explain differences between related occupancy metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.labels import is_cancelled
from roomledger.functions.masks import intersect_masks, month_night_mask
from roomledger.models.calendar import calendar_bounds
from roomledger.models.occupancy import build_estate_masks, room_days
from roomledger.models.rooms import build_room_windows
from roomledger.models.staging import Estate, exclude_deleted
from roomledger.models.tenancies import with_booking_spans
from roomledger.operators import spans
from roomledger.operators.frames import union_all
from roomledger.operators.joins import skew_safe_join
from roomledger.sources.scratch import checkpoint_to_parquet


def compare_calendars(estate: Estate) -> DataFrame:
    """Return the monthly figures that decrease when the calendar covers only non-deleted properties.

    Both variants are aggregated from the same bitmasks, so the tenancies are read only once.
    """
    live_mask = F.when(F.isnull("calendar"), 0).otherwise(
        month_night_mask("calendar.start", "calendar.stop")
    )
    return (
        build_estate_masks(estate, "property_name")
        .withColumn("calendar", calendar_bounds(exclude_deleted(estate.properties)))
        .withColumn("live", live_mask)
        .groupBy("property_name", "month")
        .agg(
            room_days("available").alias("available_all"),
            room_days("occupied").alias("occupied_all"),
            room_days(intersect_masks("available", "live")).alias("available_live"),
            room_days(intersect_masks("occupied", "live")).alias("occupied_live"),
        )
        .where("available_live < available_all")
    )


def _build_room_lookup(estate: Estate) -> DataFrame:
    """Return one row per room id and non-overlapping availability window, or a single row if the room has none.

    ``repeat`` flags every row after a room's first, so that its bookings are not double-counted.
    """
    windows = spans.remove_overlaps(
        build_room_windows(estate.rooms, estate.properties), "room_id"
    ).select(
        "room_id",
        F.col("start").alias("opens"),
        F.col("stop").alias("closes"),
        (F.row_number().over(spans.timeline_window("room_id")) > 1).alias("repeat"),
    )
    room_ids = estate.rooms.select(F.col("id").alias("room_id")).distinct()
    return checkpoint_to_parquet(
        room_ids.withColumn("known", F.lit(True)).join(windows, "room_id", "left")
    )


def _aggregate_beyond_calendar(bookings: DataFrame, estate: Estate) -> DataFrame:
    """Split bookings at the calendar end, and aggregate identical spans beyond it into a ``copies`` count.

    The room is irrelevant past that date, so bookings with placeholder check-outs are exploded into
    thousands of months once per group rather than once per booking.
    """
    with_end = bookings.withColumn(
        "end", F.coalesce(calendar_bounds(estate.properties)["stop"], "stop")
    )
    within = with_end.withColumns(
        {"stop": F.least("stop", "end"), "copies": F.lit(1)}
    ).where("start < stop")
    beyond = with_end.where("end < stop").groupBy(
        "kept", "known", "repeat", F.greatest("start", "end").alias("start"), "stop"
    )
    return union_all([within, beyond.agg(F.count("*").alias("copies"))])


def reconcile_booked_nights(estate: Estate) -> DataFrame:
    """Break down each month's booked nights into counted nights and exclusions, by first matching reason."""
    bookings = (
        with_booking_spans(estate.tenancies)
        .where("start < stop")
        .withColumn("kept", ~is_cancelled())
    )
    bookings = _aggregate_beyond_calendar(
        skew_safe_join(bookings, _build_room_lookup(estate), "room_id", "left"), estate
    )
    not_cancelled = F.col("kept")
    night_count = F.when(F.col("repeat"), 0).otherwise(
        F.bit_count("nights") * F.col("copies")
    )
    available_mask = F.when(
        not_cancelled & F.isnotnull("opens"), month_night_mask("opens", "closes")
    ).otherwise(0)
    per_room = (
        spans.explode_by_month(
            bookings, "room_id", "kept", "known", "opens", "closes", "repeat", "copies"
        )
        .withColumn("lettable", available_mask.bitwiseAND(F.col("nights")))
        # Only lettable nights need grouping by room. All others collapse to one row per month.
        .groupBy("month", F.when(F.col("lettable") != 0, F.col("room_id")))
        .agg(
            F.sum(night_count).alias("booked"),
            F.sum(F.when(not_cancelled, night_count).otherwise(0)).alias("kept"),
            F.sum(
                F.when(not_cancelled & F.col("known"), night_count).otherwise(0)
            ).alias("in_known_room"),
            F.sum(F.bit_count("lettable")).alias("available"),
            F.bit_count(F.bit_or("lettable")).alias("counted"),
        )
    )
    # Each exclusion category is the difference between the totals before and after one more filter.
    return per_room.groupBy("month").agg(
        F.sum("booked").alias("booked_nights"),
        (F.sum("booked") - F.sum("kept")).alias("cancelled_nights"),
        (F.sum("kept") - F.sum("in_known_room")).alias("no_room_nights"),
        (F.sum("in_known_room") - F.sum("available")).alias("unavailable_nights"),
        (F.sum("available") - F.sum("counted")).alias("overlap_nights"),
        F.sum("counted").alias("counted_nights"),
    )
