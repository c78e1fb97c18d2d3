"""Operations on half-open date intervals.

A *span* is a row with the dates ``start`` (inclusive) and ``stop`` (exclusive), where start < stop.
Stays, leases and the calendar are all represented as spans.

Operators that use a window function first reduce each key to one row per day, using an aggregation with
map-side combine. Window partition size is therefore bounded by the date range, regardless of key skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roomledger.functions.dates import days_between, month_index, month_start
from roomledger.functions.masks import MAX_DAYS_IN_MONTH, has_night, month_night_mask


def duration_days() -> Column:
    """Return the number of days in a span."""
    return days_between("start", "stop")


def last_day() -> Column:
    """Return the last day included in a span, such as the last night of a stay."""
    return F.date_sub("stop", 1)


def timeline_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``start``."""
    return Window.partitionBy(*keys).orderBy("start")


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def compute_extent(spans: DataFrame) -> DataFrame:
    """Return the span from the earliest start to the latest stop, ignoring nulls, or no rows if it is empty."""
    return spans.agg(F.min("start").alias("start"), F.max("stop").alias("stop")).where(
        "start < stop"
    )


def bounds_subquery(spans: DataFrame) -> Column:
    """Return ``compute_extent`` as a scalar subquery: a struct of start and stop, or null if the extent is empty."""
    return compute_extent(spans).select(F.struct("start", "stop")).scalar()


def clip(spans: DataFrame, bounds: Column) -> DataFrame:
    """Clip each span to ``bounds``, a struct of start and stop. Null bounds produce no rows."""
    return (
        spans.withColumn("bounds", bounds)
        .where("start < bounds.stop AND bounds.start < stop")
        .withColumns(
            {
                "start": F.greatest("start", "bounds.start"),
                "stop": F.least("stop", "bounds.stop"),
            }
        )
        .drop("bounds")
    )


def explode_by_day(spans: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each span into one row per ``date``. Equivalent to a range join against a calendar table."""
    return spans.select(
        F.explode(F.sequence("start", last_day())).alias("date"), *passthrough_cols
    )


def explode_by_month(spans: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each span into one row per ``month`` it overlaps, with a bitmask of its ``nights`` in that month."""
    max_month_offset = month_index(last_day()) - month_index("start")
    return (
        spans.withColumn("months_on", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn("month", F.add_months(month_start("start"), "months_on"))
        .select(
            *passthrough_cols,
            "month",
            month_night_mask("start", "stop").alias("nights"),
        )
    )


def build_coverage_masks(spans: DataFrame, *keys: str) -> DataFrame:
    """Return a bitmask of the ``nights`` covered by at least one span, per key and month."""
    return (
        explode_by_month(spans, *keys)
        .groupBy(*keys, "month")
        .agg(F.bit_or("nights").alias("nights"))
    )


def explode_night_masks(masks: DataFrame) -> DataFrame:
    """Explode each monthly ``nights`` bitmask into one row per set bit, with its index (``night``) and ``date``."""
    return (
        masks.withColumn(
            "night", F.explode(F.sequence(F.lit(0), F.lit(MAX_DAYS_IN_MONTH - 1)))
        )
        .where(has_night("nights", "night"))
        .withColumn("date", F.date_add("month", "night"))
    )


def remove_overlaps(spans: DataFrame, *keys: str) -> DataFrame:
    """Return non-overlapping spans that cover the same days per key. Adjacent spans are not merged."""
    prev_max_stop = F.max("stop").over(_preceding_window(timeline_window(*keys)))
    return (
        spans.groupBy(*keys, "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn("start", F.greatest("start", prev_max_stop))
        .where("start < stop")
    )


def sum_weights_by_segment(
    spans: DataFrame, keys: Sequence[str], fused: bool = False, **weights: Column
) -> DataFrame:
    """Split each key's timeline at every span boundary, and sum the weights of the spans covering each segment.

    For example, ``sum_weights_by_segment(stays, ["room_id"], depth=F.lit(1))`` counts concurrent stays per room.
    Gaps between spans become segments with totals of 0. If ``fused`` is set, split only where a total changes.
    """
    sign = F.when(F.col("edge") == "start", 1).otherwise(-1)
    deltas = (
        spans.withColumns(weights)
        .unpivot([*keys, *weights], ["start", "stop"], "edge", "day")
        .groupBy(*keys, F.col("day").alias("start"))
        .agg(*(F.sum(sign * F.col(name)).alias(name) for name in weights))
    )
    if fused:
        deltas = deltas.where(" OR ".join(f"{name} <> 0" for name in weights))
    window = timeline_window(*keys)
    running_totals = (
        F.sum(name).over(_cumulative_window(window)).alias(name) for name in weights
    )
    segments = deltas.select(
        *keys, "start", F.lead("start").over(window).alias("stop"), *running_totals
    )
    return segments.where("stop IS NOT NULL")


def merge_adjacent_segments(
    segments: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Merge adjacent ``sum_weights_by_segment`` segments with equal ``alike`` columns, applying ``agg_exprs``."""
    window = timeline_window(*keys)
    continues_run = F.lag("stop").over(window).eqNullSafe(F.col("start"))
    for name in alike:
        continues_run &= F.lag(name).over(window).eqNullSafe(F.col(name))
    return (
        segments.withColumn("run_start", F.when(~continues_run, F.col("start")))
        .withColumn("start", F.max("run_start").over(_cumulative_window(window)))
        .groupBy(*keys, *alike, "start")
        .agg(F.max("stop").alias("stop"), *agg_exprs)
    )


def cluster_spans(spans: DataFrame, key: str, touching: bool = False) -> DataFrame:
    """Label clusters of overlapping spans (gaps and islands), including adjacent spans if ``touching`` is set.

    Adds ``cluster``, the cluster's start date, and ``alone``, which is true for single-row clusters.
    ``spans`` must already be deduplicated on key, start and stop.
    """
    window = Window.partitionBy(key).orderBy("start", "stop")
    start = F.col("start")
    prev_max_stop = F.max("stop").over(_preceding_window(window))
    is_connected = start <= prev_max_stop if touching else start < prev_max_stop
    return (
        spans.withColumn("opens", ~is_connected.eqNullSafe(True))
        .withColumns(
            {
                "cluster": F.max(F.when(F.col("opens"), start)).over(
                    _cumulative_window(window)
                ),
                "alone": F.col("opens") & F.lead("opens", default=True).over(window),
            }
        )
        .drop("opens")
    )
