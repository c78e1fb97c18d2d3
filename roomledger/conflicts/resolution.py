"""Detect and resolve booking conflicts. Two stays in a room conflict if they overlap by at least one night."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.operators import spans
from roomledger.operators.groups import map_sorted_groups
from roomledger.operators.joins import skew_safe_join
from roomledger.sources.scratch import checkpoint_to_parquet

DATE_RANGE = ["room_id", "start", "stop"]


def _find_conflicting_ranges(ranges: DataFrame) -> DataFrame:
    """Return the ranges that overlap another or represent multiple ``rows``, with their ``cluster``."""
    return spans.cluster_spans(ranges, "room_id").where("rows > 1 OR NOT alone")


def group_conflicts(stays: DataFrame) -> DataFrame:
    """Return one row per cluster of overlapping stays in a room that involves multiple tenancies."""
    # Stays with the same check-in date always overlap, so the longest can represent them all.
    check_ins = stays.groupBy("room_id", "start").agg(
        F.max("stop").alias("stop"), F.count("*").alias("rows")
    )
    clusters = checkpoint_to_parquet(
        _find_conflicting_ranges(check_ins).select("room_id", "start", "cluster")
    )
    return (
        skew_safe_join(stays, clusters, ["room_id", "start"])
        .groupBy("room_id", F.col("cluster").alias("first_check_in"))
        .agg(
            F.max("stop").alias("last_check_out"),
            F.count_distinct("id").alias("tenancies"),
            F.min("id").alias("first_tenancy_id"),
        )
        .where("tenancies > 1")
    )


def _resolve_by_priority(ranges: Iterable[tuple]) -> Iterator[tuple]:
    """Keep each range unless it overlaps a kept one, and yield the highest-priority tenancy holding its nights.

    Only kept ranges are held in memory. They don't overlap, so there is at most one per day.
    """
    starts, stops, holders = [], [], []
    for rank, (start, stop, tenancy_id) in enumerate(ranges):
        lo = bisect_right(stops, start)
        hi = bisect_left(starts, stop)
        if lo < hi:
            _, blocking_id = min(holders[lo:hi])
            yield start, stop, False, blocking_id
        else:
            starts.insert(lo, start)
            stops.insert(lo, stop)
            holders.insert(lo, (rank, tenancy_id))
            yield start, stop, True, tenancy_id


def resolve_conflicts(stays: DataFrame) -> DataFrame:
    """Return each room's conflicting date ranges with a ``kept`` flag and the winning tenancy as ``holder``.

    Stays are ranked by last update date (ascending, nulls last), then by id and dates. Among stays with the
    same dates only the top-ranked can be kept, so ranges are deduplicated before the sequential step.
    """
    priority = F.struct(F.isnull("updated_at").alias("undated"), "updated_at", "id")
    ranges = stays.groupBy(DATE_RANGE).agg(
        F.min(priority).alias("best"), F.count("*").alias("rows")
    )
    resolutions = map_sorted_groups(
        _find_conflicting_ranges(ranges),
        keys=["room_id", "cluster"],
        order=["best", "start", "stop"],
        values=["start", "stop", "best.id"],
        solve=_resolve_by_priority,
        results="start DATE, stop DATE, kept BOOLEAN, holder STRING",
    )
    return checkpoint_to_parquet(resolutions)


def get_displaced_stays(stays: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Return the distinct stays displaced by ``resolve_conflicts``, with the blocking tenancy as ``holder``."""
    displaced_stays = skew_safe_join(stays, resolutions, DATE_RANGE).where(
        "NOT kept OR id <> holder"
    )
    return displaced_stays.select("id", *DATE_RANGE, "holder").distinct()


def rename_booking_columns(stays: DataFrame) -> DataFrame:
    """Rename the id and date range columns to the names used in reports."""
    return stays.withColumnsRenamed(
        {"id": "tenancy_id", "start": "check_in_date", "stop": "check_out_date"}
    )


def build_displacement_report(stays: DataFrame) -> DataFrame:
    """Return the stays displaced to resolve double bookings, each with the retained stay that blocks it."""
    return rename_booking_columns(
        get_displaced_stays(stays, resolve_conflicts(stays))
    ).withColumnRenamed("holder", "blocked_by")
