"""An interval self-join that scales with the number of overlaps rather than quadratically with rows per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.dates import days_between
from roomledger.operators import spans
from roomledger.operators.frames import with_pushdown_barrier

# Blocks of 2^5 days are longer than most stays, but short enough that stays in the same block often overlap.
_BLOCK_BITS = 5


def _date_block(date_col: Column | str) -> Column:
    return F.shiftright(F.unix_date(date_col), _BLOCK_BITS)


def find_overlapping_pairs(
    df: DataFrame, key: str, across: str | None = None
) -> DataFrame:
    """Return pairs of rows with the same ``key`` and different ``id`` where each starts before the other stops.

    Each distinct pair appears once, as structs ``a`` and ``b`` with a.id < b.id. ``copies`` is the number
    of input row pairs it represents. If ``across`` is set, the two rows must differ in that boolean column.
    An empty or inverted span pairs with a span that strictly contains it, with ``overlap_days`` of 0 or less.

    In every pair, the later row starts inside the earlier one, so each start is joined only to the spans
    that intersect its date block. This splits hot keys by time and never compares two empty spans, so cost
    stays linear for a room that receives all day passes. Both sides are deduplicated and shuffled
    specifically for this join, so adaptive query execution (AQE) can split any block that is still too large.
    """
    span_cols = ["id", "start", "stop", *([across] if across else [])]
    span_counts = (
        df.dropna(subset=[key, *span_cols])
        .groupBy(key, *span_cols)
        .agg(F.count("*").alias("copies"))
    )
    # Block predicate pushdown and column pruning so that all three uses share one scan and one shuffle.
    span_counts = with_pushdown_barrier(span_counts, *span_counts.columns)
    span = F.struct(*span_cols, "copies")
    side = F.col(across) if across else F.lit(True)
    # No overlap begins after the latest start, so cap the blocks generated for sentinel dates such as 9999-12-31.
    max_start = span_counts.agg(F.max("start")).scalar()
    earlier = (
        span_counts.where("start < stop")
        .withColumn("last_block", _date_block(F.least(spans.last_day(), max_start)))
        .withColumn("block", F.explode(F.sequence(_date_block("start"), "last_block")))
        .select(key, "block", side.alias("side"), span.alias("earlier"))
    )
    later = span_counts.select(
        key,
        _date_block("start").alias("block"),
        (~side if across else side).alias("side"),
        span.alias("later"),
    )
    return (
        # Force a sort-merge join: Spark's size estimate ignores the exploded rows, so a broadcast is unsafe.
        later.join(earlier.hint("merge"), [key, "block", "side"])
        .where(
            "earlier.start < later.stop AND later.start < earlier.stop AND earlier.id <> later.id"
        )
        .where(
            "earlier.start < later.start OR (earlier.start = later.start AND earlier.id < later.id)"
        )
        .select(
            key,
            F.least("earlier", "later").alias("a"),
            F.greatest("earlier", "later").alias("b"),
            days_between("later.start", F.least("earlier.stop", "later.stop")).alias(
                "overlap_days"
            ),
            (F.col("earlier.copies") * F.col("later.copies")).alias("copies"),
        )
    )
