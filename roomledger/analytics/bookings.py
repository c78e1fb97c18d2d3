"""Booking metrics per property name: cancellations, daily arrivals and departures, and length of stay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.labels import is_cancelled
from roomledger.functions.masks import intersect_masks
from roomledger.functions.rates import round_rate
from roomledger.models.calendar import calendar_bounds
from roomledger.models.occupancy import join_availability_windows, room_days
from roomledger.models.rooms import build_room_windows
from roomledger.models.staging import Estate
from roomledger.models.tenancies import with_booking_spans, stays, with_property_label
from roomledger.operators import spans


def compute_cancellation_rates(estate: Estate) -> DataFrame:
    """Compute the share of cancelled fact rows per property name, pre-aggregating by room before the join."""
    room_counts = estate.tenancies.groupBy("room_id").agg(
        F.count("*").alias("tenancies"), F.count_if(is_cancelled()).alias("cancelled")
    )
    tenancies = F.col("tenancies")
    cancelled = F.col("cancelled")
    copies = F.col("copies")
    return (
        with_property_label(room_counts, estate, "property_name")
        .groupBy("property_name")
        .agg(
            F.sum(tenancies * copies).alias("tenancies"),
            F.sum(cancelled * copies).alias("cancelled"),
        )
        .withColumn("cancellation_rate", round_rate(cancelled / tenancies))
    )


def count_resold_nights(estate: Estate) -> DataFrame:
    """Count cancelled and resold room-days per property name and month, limited to available days."""
    bookings = with_booking_spans(estate.tenancies).where(
        "room_id IS NOT NULL AND start < stop"
    )
    bookings = spans.clip(bookings, calendar_bounds(estate.properties)).withColumn(
        "cancelled", is_cancelled()
    )
    cancelled = F.col("cancelled")
    nights = F.col("nights")
    cancellation_masks = (
        spans.explode_by_month(bookings, "room_id", "cancelled")
        .groupBy("room_id", "month")
        .agg(
            F.bit_or(F.when(cancelled, nights).otherwise(0)).alias("cancelled"),
            F.bit_or(F.when(cancelled, 0).otherwise(nights)).alias("kept"),
        )
        .where("cancelled <> 0")
    )
    return (
        join_availability_windows(
            cancellation_masks,
            build_room_windows(estate.rooms, estate.properties, "property_name"),
        )
        .withColumn("cancelled", intersect_masks("cancelled", "available"))
        .groupBy("property_name", "month")
        .agg(
            room_days("cancelled").alias("cancelled_room_days"),
            room_days(intersect_masks("cancelled", "kept")).alias("resold_room_days"),
        )
        .where("cancelled_room_days > 0")
        .withColumn(
            "resale_rate", F.col("resold_room_days") / F.col("cancelled_room_days")
        )
    )


def count_daily_arrivals_departures(estate: Estate) -> DataFrame:
    """Count arrivals, departures and turnovers (rooms with both) per property name and day.

    Tenancy and room ids are unpivoted into a single ``subject`` column and share the same two aggregations, so
    all three distinct counts come from one scan.
    """
    is_room = F.col("kind") == "room_id"
    arrives = F.col("arrives")
    departs = F.col("departs")
    return (
        with_property_label(stays(estate.tenancies), estate, "property_name")
        .unpivot(["property_name", "id", "room_id"], ["start", "stop"], "edge", "date")
        .withColumn("arrives", F.col("edge") == "start")
        .unpivot(
            ["property_name", "date", "arrives"], ["id", "room_id"], "kind", "subject"
        )
        .where("subject IS NOT NULL")
        .groupBy("property_name", "date", is_room.alias("is_room"), "subject")
        .agg(F.bool_or(arrives).alias("arrives"), F.bool_or(~arrives).alias("departs"))
        .groupBy("property_name", "date")
        .agg(
            F.count_if(~F.col("is_room") & arrives).alias("arrivals"),
            F.count_if(~F.col("is_room") & departs).alias("departures"),
            F.count_if(F.col("is_room") & arrives & departs).alias("turnovers"),
        )
    )


def compute_stay_length_stats(estate: Estate) -> DataFrame:
    """Compute exact length-of-stay statistics, in nights, by property name and check-in year."""
    # Spark's exact median stores one count per distinct value, so the date range bounds its aggregation buffer.
    return (
        with_property_label(stays(estate.tenancies), estate, "property_name")
        .select("property_name", "id", "start", spans.duration_days().alias("nights"))
        .distinct()
        .groupBy("property_name", F.year("start").alias("year"))
        .agg(
            F.count("*").alias("stays"),
            F.avg("nights").alias("mean_nights"),
            F.median("nights").alias("median_nights"),
            F.max("nights").alias("max_nights"),
        )
    )
