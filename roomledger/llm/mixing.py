"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue that makes ``max_repeats`` passes over its documents, reshuffling on each pass. A copy's
virtual finish time is the source's cumulative word count through that copy, divided by the source's target. Sorting
by finish time interleaves the sources proportionally throughout the stream, which is then truncated at the budget.

Both prefix sums are computed over range partitions of a global order, so neither a large source nor a long list of
sources ends up in a single task. Only ids, hashes and sizes are shuffled until the texts are needed.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.slices import with_exclusive_prefix_sums
from roomledger.llm.words import split_words_column
from roomledger.operators.joins import skew_safe_join
from roomledger.sources.scratch import checkpoint_to_parquet

Weights = Mapping[str | None, float] | Sequence[float]


def build_mixing_schedule(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``max_repeats`` rows per document, each with the copy's word offset (``position``) and a ``kept`` flag.

    ``weights`` is either a mapping by source name, where missing sources get weight 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The budget is ``budget_share`` times the total word
    count. Each ``target`` is capped at ``max_repeats`` times its ``source_size``; the excess is redistributed by weight.

    Documents are never split, and a copy is kept if it starts within the budget, so a source can miss its target by
    about one document. Null or empty text has ``size`` 0 and is never kept. Null counts as its own source, and
    duplicate rows are separate documents, distinguished by ``row``. ``content`` hashes the source and text, so ids may
    be null or non-unique. The schedule is deterministic for a given ``seed``, regardless of partitioning.
    """
    word_count = F.size(split_words_column("text")).cast("long").alias("size")
    doc_metadata = documents.select(
        "doc_id", _content_hash(), _source_sort_key(F.col("source")), word_count
    )
    doc_sizes = checkpoint_to_parquet(
        doc_metadata.withColumn("row", F.monotonically_increasing_id())
    )
    sources = checkpoint_to_parquet(
        _with_weights(
            doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")), weights
        )
    )
    ((total_words, total_weight),) = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(weight), 0)"
    ).collect()
    budget = budget_share * total_words
    targets = checkpoint_to_parquet(
        _with_targets(sources, budget, total_weight, max_repeats)
    )

    copies = doc_sizes.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.lit(max_repeats)))
    )
    shuffled = copies.withColumn(
        "draw", F.hash(F.lit(seed), "repeat", "doc_id", "content")
    )
    sort_columns = ["queue", "repeat", "draw", "doc_id", "content", "size", "row"]
    queued = with_exclusive_prefix_sums(shuffled, sort_columns, ahead=F.col("size"))
    # The prefix sum is global, so subtract the full queues of all preceding sources.
    cumulative_words = (
        F.col("ahead") + F.col("size") - max_repeats * F.col("earlier_sources")
    )
    with_finish_times = skew_safe_join(queued, targets, "queue").select(
        *sort_columns,
        "source_size",
        "target",
        F.coalesce(F.try_divide(cumulative_words, "target"), F.lit(float("inf"))).alias(
            "finish"
        )
    )
    is_sampled = (
        (F.col("position") < budget) & (F.col("size") > 0) & (F.col("target") > 0)
    )
    return with_exclusive_prefix_sums(
        with_finish_times, ["finish", *sort_columns], position=F.col("size")
    ).select(
        "row",
        "doc_id",
        "content",
        "size",
        "source_size",
        "target",
        "repeat",
        "finish",
        "position",
        is_sampled.alias("kept"),
    )


def count_sampled_words(schedule: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words sampled over all repeats) per document."""
    sampled_words = F.sum(F.col("size") * F.col("kept").cast("int")).alias("taken")
    return (
        schedule.groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(sampled_words)
        .drop("row")
    )


def apply_mixing_schedule(documents: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return one full document row per sampled copy, in schedule order.

    Rows with the same id, source and text are deduplicated, and one of them is used for all their positions.
    """
    join_key = F.struct("doc_id", "content").alias("key")
    positions = checkpoint_to_parquet(
        schedule.select(join_key, "position", "kept", "repeat")
    )
    keyed_docs = documents.select(
        F.struct("doc_id", _content_hash()).alias("key"), F.struct("*").alias("row")
    )
    if (
        not positions.where("repeat = 1")
        .groupBy("key")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        keyed_docs = keyed_docs.groupBy("key").agg(
            F.min_by("row", F.sha2(F.to_json("row"), 256)).alias("row")
        )
    sampled_docs = skew_safe_join(
        keyed_docs,
        positions.where("kept").select("key", "position"),
        "key",
        hot="right",
    )
    return sampled_docs.orderBy("position").select("row.*")


def _source_sort_key(source: Column) -> Column:
    """Return a non-null key that sorts by source, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("queue")


def _content_hash() -> Column:
    return F.xxhash64(_source_sort_key(F.col("source")), "text").alias("content")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    ranked = with_exclusive_prefix_sums(
        sources, ["queue"], rank=F.lit(1), earlier_sources=F.col("source_size")
    )
    if isinstance(weights, Mapping):
        entries = (
            (_source_sort_key(F.lit(name)), F.lit(float(weight)))
            for name, weight in weights.items()
        )
        weight = F.try_element_at(F.create_map(*chain.from_iterable(entries)), "queue")
    else:
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("rank") % len(weights)).cast("int"),
        )
    return ranked.withColumn("weight", F.greatest(weight, F.lit(0.0)))


def _with_targets(
    sources: DataFrame, budget: float, total_weight: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by water-filling: sources saturate in order of cap / weight, and the rest share the remainder.

    The remaining budget per unit of weight rises while sources saturate and then falls, so its maximum is the water level.
    """
    cap = max_repeats * F.col("source_size")
    weight = F.col("weight")
    saturation_levels = sources.withColumn(
        "full_at", F.coalesce(F.try_divide(cap, weight), F.lit(float("inf")))
    )
    prefix_sums = with_exclusive_prefix_sums(
        saturation_levels, ["full_at", "queue"], capped_words=cap, capped_weight=weight
    )
    budget_per_weight = F.try_divide(
        budget - F.col("capped_words"), total_weight - F.col("capped_weight")
    )
    ((water_level,),) = (
        prefix_sums.where(weight > 0).agg(F.max(budget_per_weight)).collect()
    )
    target = F.least(cap.cast("double"), weight * (water_level or 0.0))
    return sources.select(
        "queue", "source_size", "earlier_sources", target.alias("target")
    )
