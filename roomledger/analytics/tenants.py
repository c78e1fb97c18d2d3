"""Tenant analytics derived from bookings, since the source application has no tenant table.

``tenant_id`` can be skewed because one agency may hold a large share of all bookings. Each job pre-aggregates
to days, months or date ranges with map-side combining before shuffling a tenant's rows to a single partition.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.dates import month_index
from roomledger.functions.labels import is_cancelled
from roomledger.models.calendar import calendar_bounds
from roomledger.models.staging import Estate
from roomledger.models.tenancies import get_tenant_stays, with_property_label
from roomledger.operators import spans
from roomledger.operators.groups import map_sorted_groups
from roomledger.operators.joins import skew_safe_join, with_match_flag
from roomledger.sources.scratch import checkpoint_to_parquet

_BLOCK_DAYS = 32


def build_tenant_dimension(tenancies: DataFrame) -> DataFrame:
    """Build one row per tenant with bookings, cancellations, nights housed and peak concurrent stays."""
    booking_counts = (
        tenancies.where("tenant_id IS NOT NULL")
        .groupBy("tenant_id", "id")
        .agg(F.bool_or(is_cancelled()).alias("cancelled"))
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("tenancies"), F.count_if("cancelled").alias("cancelled")
        )
    )
    stay_spans = spans.remove_overlaps(get_tenant_stays(tenancies), "tenant_id", "id")
    stay_stats = (
        spans.sum_weights_by_segment(stay_spans, ["tenant_id"], depth=F.lit(1))
        .where("depth > 0")
        .groupBy("tenant_id")
        .agg(
            F.min("start").alias("first_check_in"),
            F.max("stop").alias("last_check_out"),
            F.sum(spans.duration_days()).alias("nights_housed"),
            F.max("depth").alias("peak_tenancies"),
        )
    )
    return booking_counts.join(stay_stats, "tenant_id", "left").fillna(
        0, ["nights_housed", "peak_tenancies"]
    )


def compute_cohort_retention(tenancies: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute monthly retention, with cohorts defined by each tenant's first month housed within the calendar."""
    clipped_stays = spans.clip(get_tenant_stays(tenancies), calendar_bounds(properties))
    months_since = (month_index("month") - month_index("cohort_month")).cast("long")
    return (
        spans.build_coverage_masks(clipped_stays, "tenant_id")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("tenant_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("tenants"))
        # The whole cohort is present in its first month, so the maximum monthly count is the cohort size.
        .withColumn(
            "cohort_size", F.max("tenants").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", F.col("tenants") / F.col("cohort_size"))
    )


def count_moves_between_properties(estate: Estate) -> DataFrame:
    """Count tenant moves per origin and destination property, with the mean gap in days between stays."""
    # Stays that check in on the same day overlap, so a move can only go from the last stay of one
    # check-in day to the first stay of the next.
    stay = F.struct("stop", "id", "property_name")
    check_in_days = (
        with_property_label(get_tenant_stays(estate.tenancies), estate, "property_name")
        .groupBy("tenant_id", "start")
        .agg(
            F.min(stay)["property_name"].alias("to_property"),
            F.max(stay).alias("last_stay"),
        )
    )
    timeline = spans.timeline_window("tenant_id")
    return (
        check_in_days.withColumns(
            {
                "from_property": F.lag("last_stay.property_name").over(timeline),
                "gap_days": F.datediff("start", F.lag("last_stay.stop").over(timeline)),
            }
        )
        .where("from_property <> to_property AND gap_days >= 0")
        .groupBy("from_property", "to_property")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("tenant_id").alias("tenants"),
            F.avg("gap_days").alias("mean_gap_days"),
        )
    )


def _union_find_days(links: Iterable[tuple]) -> Iterator[tuple]:
    """Run union-find on day pairs. Yield each non-root day with its root, the earliest day in its component."""
    parent = {}

    def find_root(day: int) -> int:
        while (parent_day := parent.get(day, day)) != day:
            parent[day] = parent.get(parent_day, parent_day)
            day = parent[day]
        return day

    for link in links:
        earlier_root, later_root = sorted(map(find_root, link))
        if earlier_root != later_root:
            parent[later_root] = earlier_root
    return ((day, find_root(day)) for day in list(parent))


def build_block_forests(links: DataFrame) -> DataFrame:
    """Reduce ``(start, stop)`` edges to about one ``(day, root)`` edge per day, by union-find per tenant and block."""
    blocks = links.withColumn("block", F.floor(F.unix_date("start") / _BLOCK_DAYS))
    return map_sorted_groups(
        blocks,
        ["tenant_id", "block"],
        [],
        ["start", "stop"],
        _union_find_days,
        "day DATE, root DATE",
    )


def find_stay_chains(tenancies: DataFrame) -> DataFrame:
    """Find chains of a tenant's stays in which one checks in on the day another checks out.

    Chains are the connected components of a graph with these *handover* days as vertices and stays as edges. To limit
    skew from agencies, edges are reduced to forests in parallel, and only those day-level forests merge in one task.
    """
    # Stays with the same dates have the same links, so aggregate to one row per date range.
    date_ranges = checkpoint_to_parquet(
        get_tenant_stays(tenancies)
        .groupBy("tenant_id", "start", "stop")
        .agg(F.count_distinct("id").alias("stays"), F.min("id").alias("first_id"))
    )
    endpoints = date_ranges.unpivot(
        "tenant_id", ["start", "stop"], "edge", "day"
    ).groupBy("tenant_id", "day")
    handovers = checkpoint_to_parquet(
        endpoints.agg(F.expr("min(edge) <> max(edge) AS meet"))
        .where("meet")
        .drop("meet")
    )
    for endpoint in ("start", "stop"):
        date_ranges = with_match_flag(
            date_ranges,
            handovers.withColumnRenamed("day", endpoint),
            f"{endpoint}_linked",
        )
    date_ranges = checkpoint_to_parquet(
        date_ranges.where("start_linked OR stop_linked")
    )

    forests = build_block_forests(date_ranges.where("start_linked AND stop_linked"))
    roots = checkpoint_to_parquet(
        map_sorted_groups(
            forests,
            ["tenant_id"],
            [],
            ["day", "root"],
            _union_find_days,
            "day DATE, root DATE",
        )
    )
    keyed_ranges = date_ranges.withColumn(
        "day", F.expr("if(start_linked, start, stop)")
    )
    chains = (
        skew_safe_join(keyed_ranges, roots, ["tenant_id", "day"], "left")
        .groupBy("tenant_id", F.coalesce("root", "day"))
        .agg(
            F.min("first_id").alias("first_tenancy_id"),
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.sum("stays").alias("stays"),
        )
    )
    return chains.select(
        "tenant_id",
        "first_tenancy_id",
        F.col("start").alias("first_check_in"),
        F.col("stop").alias("last_check_out"),
        spans.duration_days().alias("nights"),
        "stays",
    )
