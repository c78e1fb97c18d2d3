"""Incremental maintenance of the monthly occupancy mart by applying deltas.

A state table stores one row per room with its *timeline*: the segments in which the room is occupied, each with
its stay count. A changed tenancy is subtracted from its old room's timeline and added to its new room's, so no
other tenancy is read, and the state per room is bounded by the calendar length regardless of booking volume.
Only segments in the changed period are recomputed. Unaffected segments come first in the new timeline, and
``kept`` stores their count so that the cell update can skip them too.

Occupied room-days are the intersection of timelines and availability windows. Their delta is the timeline delta
intersected with the new windows, plus the window delta intersected with the old timelines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.rates import ROOM_DAY_COLUMNS, sum_room_days
from roomledger.history.versions import MergedTable
from roomledger.models.occupancy import (
    build_available_masks,
    monthly_occupancy,
    aggregate_room_days,
    with_occupancy_rate,
)
from roomledger.models.staging import Estate
from roomledger.models.tenancies import get_room_stays
from roomledger.operators import spans
from roomledger.operators.frames import union_all
from roomledger.operators.joins import skew_safe_join
from roomledger.session import run_concurrently
from roomledger.sources.batch_tables import KeyedTable
from roomledger.sources.scratch import checkpoint_to_parquet
from roomledger.sources.warehouse import Warehouse

_CELL_KEY = ["property_name", "month"]
_SPAN_KEY = ["room_id", "start", "stop"]


class LiveMart:
    """The mart's ``cells`` and per-room ``timelines`` tables, created in the warehouse folder ``layer`` on first use."""

    def __init__(self, warehouse: Warehouse, layer: str, estate: Estate) -> None:
        timelines = _build_timelines(
            get_room_stays(estate.tenancies).withColumn("depth", F.lit(1))
        ).withColumn("kept", F.lit(0))
        self.cells, self.timelines = run_concurrently(
            warehouse.spark,
            lambda: KeyedTable(
                warehouse,
                f"{layer}.fm_occupancy_rate",
                _CELL_KEY,
                monthly_occupancy(estate),
            ),
            lambda: KeyedTable(warehouse, f"{layer}.timelines", ["room_id"], timelines),
        )

    def update_timelines(self, batch_id: int, tenancies: MergedTable) -> None:
        """Apply unprocessed tenancy changes to the timelines as batch ``batch_id``."""
        changes = get_room_stays(
            tenancies.changes_after(self.timelines.last_batch)
        ).select(*_SPAN_KEY, "copies")
        stay_deltas = checkpoint_to_parquet(
            sum_signed_spans(changes).withColumnRenamed("copies", "depth")
        )
        existing = checkpoint_to_parquet(
            _split_unaffected_segments(self.timelines.lookup(stay_deltas), stay_deltas)
        )
        affected = existing.drop("apart")
        recomputed = _build_timelines(
            union_all([_explode_timelines(affected), stay_deltas])
        )
        self.timelines.replace(
            batch_id,
            _merge_timeline_segments(existing.drop("timeline"), recomputed),
            clearing=affected,
        )

    def update_cells(
        self,
        windows: DataFrame,
        window_deltas: DataFrame | None = None,
        small: bool = False,
    ) -> None:
        """Update the cells through the latest timeline batch.

        ``windows`` holds the current availability windows, and ``window_deltas`` their net changes since the
        cells' last batch (see ``sum_signed_spans``). Set ``small`` if both are known to be small enough to broadcast.
        """
        last_batch_id = self.cells.last_batch
        batch_id = self.timelines.last_batch
        changes = _explode_timelines(
            _drop_kept_prefix(self.timelines.changes_after(last_batch_id))
        ).select(*_SPAN_KEY, "copies")
        masks = [_compute_occupied_masks(sum_signed_spans(changes), windows, small)]
        if window_deltas is not None:
            old_segments = _explode_timelines(
                self.timelines.lookup(window_deltas, through=last_batch_id)
            ).select(*_SPAN_KEY, F.lit(1).alias("copies"))
            masks += [
                _compute_occupied_masks(old_segments, window_deltas, small),
                build_available_masks(window_deltas, "property_name"),
            ]
        deltas = aggregate_room_days(union_all(masks).fillna(0), *_CELL_KEY)
        deltas = checkpoint_to_parquet(
            deltas.where(" OR ".join(f"{column} <> 0" for column in ROOM_DAY_COLUMNS))
        )
        totals = (
            union_all([self.cells.lookup(deltas), deltas])
            .groupBy(_CELL_KEY)
            .agg(*sum_room_days())
        )
        # Delete cells with no availability, since their occupancy rate is undefined.
        totals = totals.withColumn(
            "available_room_days", F.nullifzero("available_room_days")
        )
        self.cells.change(
            batch_id,
            with_occupancy_rate(totals),
            present=F.isnotnull("available_room_days"),
        )


def sum_signed_spans(signed_spans: DataFrame) -> DataFrame:
    """Sum the signed ``copies`` of identical spans, dropping spans that net to zero."""
    return (
        signed_spans.groupBy(signed_spans.drop("copies").columns)
        .agg(F.sum("copies").alias("copies"))
        .where("copies <> 0")
    )


def _build_timelines(stays: DataFrame) -> DataFrame:
    segments = spans.sum_weights_by_segment(
        stays.select(*_SPAN_KEY, "depth"), ["room_id"], fused=True, depth=F.col("depth")
    )
    timeline = F.collect_list(F.struct("start", "stop", "depth")).alias("timeline")
    return segments.where("depth > 0").groupBy("room_id").agg(timeline)


def _split_unaffected_segments(timelines: DataFrame, stays: DataFrame) -> DataFrame:
    """Move segments outside the overall date range of their room's ``stays`` from ``timeline`` to ``apart``."""

    def is_affected(segment: Column) -> Column:
        return (segment["start"] < F.col("until")) & (F.col("since") < segment["stop"])

    changed_periods = stays.groupBy("room_id").agg(
        F.min("start").alias("since"), F.max("stop").alias("until")
    )
    return timelines.join(changed_periods.hint("merge"), "room_id").select(
        "room_id",
        F.filter("timeline", is_affected).alias("timeline"),
        F.filter("timeline", lambda segment: ~is_affected(segment)).alias("apart"),
    )


def _merge_timeline_segments(unaffected: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Build each room's timeline from its unaffected (``apart``) segments followed by its recomputed segments."""
    kept_segments, new_segments = (
        F.coalesce(column, F.array()) for column in ("apart", "timeline")
    )
    joined = unaffected.where("size(apart) > 0").join(recomputed, "room_id", "full")
    return joined.select(
        "room_id",
        F.concat(kept_segments, new_segments).alias("timeline"),
        F.size(kept_segments).alias("kept"),
    )


def _drop_kept_prefix(timelines: DataFrame) -> DataFrame:
    return timelines.withColumn(
        "timeline", F.slice("timeline", F.zeroifnull("kept") + 1, F.size("timeline"))
    )


def _explode_timelines(timelines: DataFrame) -> DataFrame:
    return timelines.select("*", F.inline("timeline")).drop("timeline")


def _compute_occupied_masks(
    occupied_spans: DataFrame, windows: DataFrame, small: bool
) -> DataFrame:
    """Intersect signed spans with signed availability windows and return bitmasks of the ``occupied`` nights."""
    aliased_windows = windows.selectExpr(
        "room_id",
        "property_name",
        "start AS opens",
        "stop AS closes",
        "copies AS rooms",
    )
    overlaps = skew_safe_join(
        occupied_spans, aliased_windows, "room_id", hot="right", known_small=small
    ).selectExpr(
        "property_name",
        "greatest(start, opens) AS start",
        "least(stop, closes) AS stop",
        "copies * rooms AS copies",
    )
    masks = spans.explode_by_month(
        overlaps.where("start < stop"), "property_name", "copies"
    )
    return masks.withColumnRenamed("nights", "occupied").withColumn(
        "available", F.lit(0)
    )
