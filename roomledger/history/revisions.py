"""Revisions to occupancy figures as updates arrive."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.entities import ENTITIES, TENANCIES, Entity
from roomledger.functions.dates import month_start, utc_day
from roomledger.functions.masks import intersect_masks
from roomledger.functions.rates import occupancy_rate
from roomledger.history.versions import (
    VERSION_COLUMNS,
    get_latest_versions,
    stage_with_version,
)
from roomledger.models.occupancy import (
    build_available_masks,
    build_estate_masks,
    join_availability_windows,
    aggregate_room_days,
    room_days,
    with_occupancy_rate,
)
from roomledger.models.rooms import build_room_windows
from roomledger.models.staging import Estate
from roomledger.models.tenancies import get_room_stays
from roomledger.operators import spans
from roomledger.operators.frames import union_all
from roomledger.operators.joins import semi_join, skew_safe_join
from roomledger.session import run_concurrently
from roomledger.sources.scratch import checkpoint_to_parquet


def compute_restatements(before: Estate, after: Estate) -> DataFrame:
    """Return the property names and months whose room-days differ between two estate snapshots."""
    snapshots = {"before": before, "after": after}
    masks = union_all(
        build_estate_masks(estate, "property_name").withColumn("side", F.lit(side))
        for side, estate in snapshots.items()
    )
    counts = {
        f"{mask_column}_{side}": room_days(
            F.when(F.col("side") == side, F.col(mask_column)).otherwise(0)
        )
        for side in snapshots
        for mask_column in ("available", "occupied")
    }
    change_type = (
        F.when(F.col("available_before") == 0, "added")
        .when(F.col("available_after") == 0, "removed")
        .otherwise("changed")
    )
    return (
        masks.groupBy("property_name", "month")
        .agg(*(total.alias(name) for name, total in counts.items()))
        .where(
            "available_before <> available_after OR occupied_before <> occupied_after"
        )
        .select("property_name", "month", change_type.alias("change_type"), *counts)
    )


def compute_occupancy_by_property_id(
    raw_tables: Mapping[Entity, DataFrame],
) -> DataFrame:
    """Compute the monthly mart from the latest version of each id, keeping same-named properties separate."""
    properties, rooms, tenancies = (
        get_latest_versions(stage_with_version(entity, raw_tables[entity]))
        for entity in ENTITIES
    )
    group_columns = ["property_id", "property_name"]
    masks = build_estate_masks(
        Estate(
            checkpoint_to_parquet(properties), checkpoint_to_parquet(rooms), tenancies
        ),
        *group_columns,
    )
    return with_occupancy_rate(aggregate_room_days(masks, *group_columns, "month"))


def _first_snapshot_monday() -> Column:
    return F.next_day(utc_day("logged_at"), "Monday")


def _build_snapshot_month_grid(log: DataFrame, months: int) -> DataFrame:
    """Pair each snapshot date ``as_of`` (the Monday after an update) with each ``month`` in its horizon."""
    return (
        log.select(_first_snapshot_monday().alias("as_of"))
        .distinct()
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .select("as_of", F.add_months(month_start("as_of"), "ahead").alias("month"))
    )


def _get_weekly_effective_updates(initial_rows: DataFrame, log: DataFrame) -> DataFrame:
    """Return the effective update per id for each range of snapshot Mondays, ``[known_from, known_until)``."""
    updates = stage_with_version(
        TENANCIES, log.withColumn("known_from", _first_snapshot_monday()), "known_from"
    )
    # Initial rows have a null known_from, so they sort first and set the baseline version that updates must exceed.
    baseline_versions = semi_join(
        initial_rows.select("id", *VERSION_COLUMNS), updates.select("id")
    )
    version = F.struct(
        *VERSION_COLUMNS, "room_id", "check_in_date", "check_out_date", "status"
    )
    snapshot_window = Window.partitionBy("id").orderBy("known_from")
    return (
        union_all([updates, baseline_versions])
        .groupBy("id", "known_from")
        .agg(F.max(version).alias("latest"))
        .withColumns(
            {
                "known_until": F.lead("known_from").over(snapshot_window),
                "winner": F.max("latest").over(snapshot_window),
            }
        )
        .select("id", "known_from", "known_until", "winner.*")
        .where("update_id IS NOT NULL")
    )


def compute_occupancy_on_the_books(
    rooms: DataFrame,
    properties: DataFrame,
    raw_tenancies: DataFrame,
    log: DataFrame,
    months: int,
) -> DataFrame:
    """Compute estate occupancy for the coming ``months``, as known on each Monday that follows an update.

    Each tenancy version is assigned the range of Mondays on which it was effective. The log is therefore merged
    once rather than once per week, and only stays that overlap the reporting horizon are expanded per week.
    """
    initial_rows = stage_with_version(TENANCIES, raw_tenancies)
    snapshot_grid, effective_updates, windows = run_concurrently(
        log.sparkSession,
        lambda: checkpoint_to_parquet(_build_snapshot_month_grid(log, months)),
        lambda: checkpoint_to_parquet(_get_weekly_effective_updates(initial_rows, log)),
        lambda: build_room_windows(rooms, properties),
    )
    horizon = spans.bounds_subquery(
        snapshot_grid.withColumns(
            {"start": F.col("month"), "stop": F.add_months("month", 1)}
        )
    )
    superseded = effective_updates.groupBy("id").agg(
        F.min("known_from").alias("known_until")
    )
    initial_stays = skew_safe_join(
        spans.clip(get_room_stays(initial_rows), horizon), superseded, "id", "left"
    )
    versions = union_all(
        [spans.clip(get_room_stays(effective_updates), horizon), initial_stays]
    )

    # Safe to broadcast: the grid has only a few rows per week of the log, regardless of data volume.
    snapshot_grid = F.broadcast(snapshot_grid)
    booked_masks = (
        spans.explode_by_month(versions, "room_id", "known_from", "known_until")
        .join(snapshot_grid, "month")
        .where("known_from IS NULL OR known_from <= as_of")
        .where("known_until IS NULL OR as_of < known_until")
        .groupBy("as_of", "room_id", "month")
        .agg(F.bit_or("nights").alias("nights"))
    )
    available_masks = (
        build_available_masks(windows)
        .join(snapshot_grid, "month")
        .withColumn("occupied", F.lit(0))
    )
    occupied_masks = join_availability_windows(booked_masks, windows).select(
        "as_of",
        "month",
        "copies",
        intersect_masks("nights", "available").alias("occupied"),
    )
    totals = aggregate_room_days(
        union_all([available_masks, occupied_masks]), "as_of", "month"
    )
    return totals.withColumn("occupancy_rate", occupancy_rate())
