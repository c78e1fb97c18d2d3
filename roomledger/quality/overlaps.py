"""Checks for overlapping and duplicate bookings of the same room."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.labels import is_cancelled
from roomledger.models.tenancies import with_booking_spans, get_room_stays
from roomledger.operators import spans
from roomledger.operators.frames import explode_copies
from roomledger.operators.overlaps import find_overlapping_pairs

# Value of the qc_check column in the overlap report.
OVERLAP_CHECK = "OVERLAPPING TENANCIES"


def overlapping_tenancies(tenancies: DataFrame) -> DataFrame:
    """Return pairs of tenancy rows that overlap in a room, regardless of status. Back-to-back stays don't overlap."""
    pairs = find_overlapping_pairs(with_booking_spans(tenancies), "room_id").select(
        "room_id",
        F.col("a.id").alias("tenancy_a"),
        F.col("a.start").alias("a_check_in"),
        F.col("a.stop").alias("a_check_out"),
        F.col("b.id").alias("tenancy_b"),
        F.col("b.start").alias("b_check_in"),
        F.col("b.stop").alias("b_check_out"),
        "overlap_days",
        "copies",
    )
    return explode_copies(pairs).select(F.lit(OVERLAP_CHECK).alias("qc_check"), "*")


def find_cancelled_overlaps(tenancies: DataFrame) -> DataFrame:
    """Return overlaps between a cancelled booking and a non-cancelled one, usually its replacement."""
    bookings = with_booking_spans(tenancies).withColumn("cancelled", is_cancelled())
    a_id, b_id = F.col("a.id"), F.col("b.id")
    pairs = find_overlapping_pairs(bookings, "room_id", across="cancelled").select(
        "room_id",
        F.when(F.col("a.cancelled"), a_id).otherwise(b_id).alias("cancelled_id"),
        F.when(F.col("a.cancelled"), b_id).otherwise(a_id).alias("kept_id"),
        "overlap_days",
        "copies",
    )
    return explode_copies(pairs)


def double_booked_periods(tenancies: DataFrame) -> DataFrame:
    """Return the contiguous periods in which a room is booked by at least two distinct tenancies."""
    # Remove overlaps within each tenancy id so that its versions don't count as a double booking.
    stays = spans.remove_overlaps(get_room_stays(tenancies), "room_id", "id")
    double_booked = spans.sum_weights_by_segment(
        stays, ["room_id"], depth=F.lit(1)
    ).where("depth > 1")
    return spans.merge_adjacent_segments(
        double_booked, ["room_id"], F.max("depth").alias("peak_tenancies")
    ).select(
        "room_id",
        F.col("start").alias("first_night"),
        spans.last_day().alias("last_night"),
        spans.duration_days().alias("nights"),
        "peak_tenancies",
    )


def find_duplicate_bookings(tenancies: DataFrame) -> DataFrame:
    """Return stays with the same tenant, room and dates that appear under multiple ids."""
    return (
        get_room_stays(tenancies)
        .where("tenant_id IS NOT NULL")
        .groupBy("tenant_id", "room_id", "start", "stop")
        .agg(
            F.count_distinct("id").alias("tenancies"),
            F.min("id").alias("first_tenancy_id"),
        )
        .where("tenancies > 1")
        .withColumnsRenamed({"start": "check_in_date", "stop": "check_out_date"})
    )
