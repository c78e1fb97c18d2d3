"""Relocate displaced stays to free gaps in other rooms of the same property.

Packing stays into gaps is sequential, but it can run on aggregates: stays with the same dates are
interchangeable, and so are gaps. Each property is therefore aggregated into *lots* (date ranges with a count),
and the assignments are joined back to the rows by row number (``serial``) within the lot. The number of lots is
bounded by the number of distinct date ranges, regardless of property size.

A room linked to several properties can be used by only one of them at a time. Each pass therefore assigns every
stay and every gap to one property in which it has a match, until no pending stay fits any gap.

A large property's stays and gaps are hash-partitioned into shards that are packed in parallel. Only the remaining
rows that still have a match carry over to the next pass, which uses larger shards.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.conflicts.resolution import (
    DATE_RANGE,
    get_displaced_stays,
    resolve_conflicts,
    rename_booking_columns,
)
from roomledger.models.rooms import build_room_windows
from roomledger.models.spells import split_into_spells
from roomledger.models.staging import Estate
from roomledger.models.tenancies import get_room_stays
from roomledger.operators.frames import repartition_evenly, union_all
from roomledger.operators.groups import map_sorted_groups
from roomledger.operators.joins import fits_broadcast, anti_join, skew_safe_join
from roomledger.operators.ordered import with_row_number
from roomledger.session import run_concurrently
from roomledger.sources.scratch import (
    checkpoint_to_parquet,
    create_scratch_folder,
    scratch_scope,
)

# Target rows (stays and gaps) per shard in the first pass, and the growth factor for each later pass.
SHARD_ROWS = 2_000
_SHARD_GROWTH_FACTOR = 8

_STAY_KEY = ["id", *DATE_RANGE]
_SHARD_KEY = ["property_id", "shard"]
_INTERVAL_GROUP_KEY = [*_SHARD_KEY, "is_stay", "start", "stop"]
# Longer runs of row numbers are split so that they can be exploded by different tasks.
_MAX_RUN_LENGTH = 10_000


def _pack_stays_into_gaps(lots: Iterable[tuple]) -> Iterator[tuple]:
    """Greedily assign stays, in check-in order, to the earliest-ending free gaps that fit them.

    Yields runs of consecutive row numbers: the stay lot's dates and first row number, the gap lot's dates and
    first row number, and the run length. Free capacity only shrinks, so a skipped stay can never fit later.
    """
    free_gaps, occupied_gaps = [], []
    for start, stop, is_stay, size in lots:
        if not is_stay:
            insort(free_gaps, (stop, start, 0, size))
            continue
        while occupied_gaps and occupied_gaps[0][0] <= start:
            _, released = heappop(occupied_gaps)
            insort(free_gaps, released)
        assigned = 0
        while assigned < size and (
            best_fit_idx := bisect_left(free_gaps, (stop,))
        ) < len(free_gaps):
            gap_stop, gap_start, gap_serial, gap_count = free_gaps.pop(best_fit_idx)
            run_length = min(gap_count, size - assigned, _MAX_RUN_LENGTH)
            yield start, stop, assigned, gap_start, gap_stop, gap_serial, run_length
            heappush(
                occupied_gaps, (stop, (gap_stop, gap_start, gap_serial, run_length))
            )
            if run_length < gap_count:
                insort(
                    free_gaps,
                    (
                        gap_stop,
                        gap_start,
                        gap_serial + run_length,
                        gap_count - run_length,
                    ),
                )
            assigned += run_length


def _find_free_gaps(windows: DataFrame, stays: DataFrame) -> DataFrame:
    """Return the date ranges in each room's availability ``windows`` that ``stays`` do not cover."""
    return split_into_spells(windows, stays).where("NOT occupied").select(DATE_RANGE)


def _with_running_stop_bound(
    candidates: DataFrame, intervals: DataFrame, stop_bound: Column
) -> DataFrame:
    """Add a ``reach`` column: the running min or max ``stop`` of ``intervals`` as of each candidate's start."""
    dates = union_all(
        [
            intervals.select("property_id", "start", "stop"),
            candidates.select("property_id", "start"),
        ]
    )
    bounds = checkpoint_to_parquet(
        dates.groupBy("property_id", "start").agg(stop_bound.alias("reach"))
    )
    return skew_safe_join(candidates, bounds, ["property_id", "start"])


def _pick_property_by_hash(candidates: DataFrame, key_columns: list[str]) -> DataFrame:
    """Select one candidate property per key by hash, which distributes rows evenly and deterministically."""
    row_hash = F.xxhash64("property_id", *key_columns)
    return candidates.groupBy(key_columns).agg(
        F.min_by("property_id", row_hash).alias("property_id")
    )


def _get_candidate_stays(stays: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the stays that fit entirely within a gap, each assigned to one property that has such a gap."""
    max_stop = F.max(F.max("stop")).over(
        Window.partitionBy("property_id").orderBy("start")
    )
    return _pick_property_by_hash(
        _with_running_stop_bound(stays, gaps, max_stop).where("reach >= stop"),
        _STAY_KEY,
    )


def _get_candidate_gaps(gaps: DataFrame, candidate_stays: DataFrame) -> DataFrame:
    """Return the gaps that fully contain a candidate stay, each assigned to one property that has such a stay."""
    min_stop = F.min(F.min("stop")).over(
        Window.partitionBy("property_id").orderBy(F.desc("start"))
    )
    return _pick_property_by_hash(
        _with_running_stop_bound(gaps, candidate_stays, min_stop).where(
            "reach <= stop"
        ),
        DATE_RANGE,
    )


def assign_shards(
    candidate_stays: DataFrame, candidate_gaps: DataFrame, shard_rows: int
) -> DataFrame:
    """Union stays and gaps, and add a ``shard`` column that splits each property into groups of about ``shard_rows``."""
    intervals = union_all([candidate_stays, candidate_gaps]).withColumn(
        "is_stay", F.isnotnull("id")
    )
    shard_counts = (
        intervals.groupBy("property_id")
        .agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
        .where("shards > 1")
    )
    shard = F.coalesce(
        F.pmod(F.xxhash64(F.lit(shard_rows), *_STAY_KEY), "shards"), F.lit(0)
    )
    return (
        skew_safe_join(
            intervals, checkpoint_to_parquet(shard_counts), "property_id", "left"
        )
        .withColumn("shard", shard)
        .drop("shards")
    )


def _assign_rooms(intervals: DataFrame) -> DataFrame:
    """Return the stays matched to a gap in their shard, with the gap's room as ``new_room_id``."""
    numbered = checkpoint_to_parquet(
        with_row_number(intervals, _INTERVAL_GROUP_KEY, ["room_id", "id"])
    )
    runs = map_sorted_groups(
        numbered.groupBy(_INTERVAL_GROUP_KEY).count(),
        keys=_SHARD_KEY,
        order=["start", "is_stay", "stop"],
        values=["start", "stop", "is_stay", "count"],
        solve=_pack_stays_into_gaps,
        results="start DATE, stop DATE, serial LONG, gap_start DATE, gap_stop DATE, gap_serial LONG, run INT",
    )

    def build_join_key(start: str, stop: str, serial: Column) -> Column:
        fields = {"start": F.col(start), "stop": F.col(stop), "serial": serial}
        return F.struct(
            *_SHARD_KEY, *(value.alias(name) for name, value in fields.items())
        )

    offset = F.col("step")
    matches = (
        repartition_evenly(runs)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("run") - 1)))
        .select(
            build_join_key("start", "stop", F.col("serial") + offset).alias("stay"),
            build_join_key("gap_start", "gap_stop", F.col("gap_serial") + offset).alias(
                "gap"
            ),
        )
    )
    join_key = build_join_key("start", "stop", F.col("serial"))
    stays = numbered.where("is_stay").select(join_key.alias("stay"), *_STAY_KEY)
    gaps = numbered.where("NOT is_stay").select(
        join_key.alias("gap"), F.col("room_id").alias("new_room_id")
    )
    # Force sort-merge joins: Spark cannot estimate the size of the matches and must not broadcast them.
    return (
        matches.join(stays.hint("merge"), "stay")
        .join(gaps.hint("merge"), "gap")
        .drop("stay", "gap")
    )


def compute_relocations(estate: Estate) -> DataFrame:
    """Return each displaced stay with another room in its property that is free for the whole stay, if any."""
    spark = estate.tenancies.sparkSession
    stays = get_room_stays(estate.tenancies)
    room_properties = (
        estate.rooms.select(F.col("id").alias("room_id"), "property_id")
        .dropna()
        .distinct()
    )
    resolutions, room_properties = run_concurrently(
        spark,
        lambda: resolve_conflicts(stays),
        lambda: checkpoint_to_parquet(room_properties),
    )
    can_broadcast = fits_broadcast(room_properties)

    def join_properties(df: DataFrame) -> DataFrame:
        return skew_safe_join(
            df, room_properties, "room_id", hot="both", known_small=can_broadcast
        )

    retained_stays = anti_join(stays, resolutions.where("NOT kept").select(DATE_RANGE))
    displaced_stays, gaps = run_concurrently(
        spark,
        lambda: checkpoint_to_parquet(
            get_displaced_stays(stays, resolutions).select(_STAY_KEY)
        ),
        lambda: checkpoint_to_parquet(
            _find_free_gaps(
                build_room_windows(estate.rooms, estate.properties), retained_stays
            )
        ),
    )
    pending_stays = displaced_stays
    relocations = [
        displaced_stays.limit(0).withColumn("new_room_id", F.lit(None).cast("string"))
    ]
    for pass_index in count():
        output_dir = create_scratch_folder(spark, "relocation")
        with scratch_scope(spark):
            property_gaps = join_properties(gaps)
            candidate_stays = checkpoint_to_parquet(
                _get_candidate_stays(join_properties(pending_stays), property_gaps)
            )
            if candidate_stays.isEmpty():
                break
            # Every candidate gap fits a stay in its property, so a single-shard property assigns at least one.
            candidate_gaps = checkpoint_to_parquet(
                _get_candidate_gaps(property_gaps, candidate_stays)
            )
            assignments = checkpoint_to_parquet(
                _assign_rooms(
                    assign_shards(
                        candidate_stays,
                        candidate_gaps,
                        SHARD_ROWS * _SHARD_GROWTH_FACTOR ** min(pass_index, 12),
                    )
                )
            )
            # Non-candidate gaps fit no pending stay, so they are dropped from later passes.
            remaining_gaps = _find_free_gaps(
                candidate_gaps, assignments.withColumn("room_id", F.col("new_room_id"))
            )
            pass_result = checkpoint_to_parquet(
                union_all(
                    [
                        candidate_stays.select(_STAY_KEY).join(
                            assignments, _STAY_KEY, "left"
                        ),
                        remaining_gaps,
                    ]
                ),
                output_dir,
            )
        relocations.append(pass_result.where("new_room_id IS NOT NULL"))
        pending_stays = pass_result.where(
            "id IS NOT NULL AND new_room_id IS NULL"
        ).select(_STAY_KEY)
        gaps = pass_result.where("id IS NULL").select(DATE_RANGE)
    return rename_booking_columns(
        displaced_stays.join(union_all(relocations), _STAY_KEY, "left")
    )
