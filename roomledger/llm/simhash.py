"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If 64 bits are split into ``d + m`` blocks, two fingerprints within Hamming distance ``d`` match on at least ``m``
blocks (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). Distinct fingerprints are
therefore assigned to a *bucket* for every combination of ``m`` blocks, and distances are verified within each
bucket. The bucket key is a ``mask`` and the fingerprint ``bits`` it selects.

Exact duplicates share a fingerprint and are processed once. Oversized buckets are split recursively using the
same principle, and verification emits a spanning forest. This preserves connectivity without emitting every pair
in a group.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roomledger.llm.arrays import (
    chunk_slices,
    flatten_bytes,
    concat_index_ranges,
    lengths_to_offsets,
)
from roomledger.llm.components import connected_components, find_local_roots
from roomledger.llm.words import prepare_udf_text
from roomledger.operators.frames import union_all
from roomledger.operators.joins import anti_join, skew_safe_join
from roomledger.sources.scratch import checkpoint_to_parquet

# At distance 3, this gives 20 masks of about 32 bits each, so chance collisions stay rare among billions of texts.
AGREEING_BLOCKS = 3
# Buckets with more fingerprints than this are split before pairwise comparison.
BUCKET_ROWS = 512

_BUCKET_KEY = ["mask", "bits"]
# This seed makes shingle hashes match Spark's xxhash64.
_SEED = 42


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and the SimHash ``fingerprint`` of its full ``text``, as a long.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter text forms a
    single shingle. A bit is set if it is set in the XXH64 of more than half of the shingles, including duplicates.
    Null text and text without words have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def compute_simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (texts[chunk] for texts in batches for chunk in chunk_slices(texts))
        return (
            pa.array(_compute_majority_bits(*_hash_shingles(texts, shingle_words)))
            for texts in chunks
        )

    return documents.select(
        "doc_id", compute_simhash(prepare_udf_text("text")).alias("fingerprint")
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits. Null and empty texts
    count as duplicates of each other. Duplicate rows are preserved, ``component_id`` is null only if every id in
    the component is null, and empty input gives empty output.
    """
    fingerprints = checkpoint_to_parquet(compute_fingerprints(documents, shingle_words))
    with_components = skew_safe_join(
        fingerprints,
        group_fingerprints(fingerprints, max_distance),
        "fingerprint",
        "left",
    )
    return with_components.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Rows that share an id, including null, are distinguished by a text hash, which also serves as the tiebreaker.
    Every group therefore keeps one row regardless of its ids, and identical rows are deduplicated.
    """
    key = F.expr("struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS content)")
    duplicates = checkpoint_to_parquet(
        find_near_duplicate_groups(
            documents.select(key.alias("doc_id"), "text"), shingle_words, max_distance
        )
        .groupBy(F.col("doc_id").alias("key"))
        .agg(
            F.count("*").alias("copies"),
            F.expr("any(doc_id <=> component_id) AS first"),
        )
        .where("copies > 1 OR NOT first")
    )
    keyed_rows = documents.select(key.alias("key"), F.struct("*").alias("row"))
    deduplicated = anti_join(keyed_rows, duplicates.select("key"))
    tied_keys = duplicates.where("first").select("key")
    if not tied_keys.isEmpty():
        canonical_row = F.min_by("row", F.sha2(F.to_json("row"), 256)).alias("row")
        deduplicated = deduplicated.union(
            skew_safe_join(keyed_rows, tied_keys, "key")
            .groupBy("key")
            .agg(canonical_row)
        )
    return deduplicated.select("row.*")


def group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct document ``fingerprint`` to its ``component_id``, omitting single-document groups."""
    distinct_fingerprints = checkpoint_to_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints.select("fingerprint"), max_distance
        )
    )
    roots = checkpoint_to_parquet(components.withColumnRenamed("node", "fingerprint"))
    members = checkpoint_to_parquet(
        skew_safe_join(distinct_fingerprints, roots, "fingerprint", "left")
        .where("copies > 1 OR root IS NOT NULL")
        .select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return checkpoint_to_parquet(
        skew_safe_join(members, component_ids, "root").select(
            "fingerprint", "component_id"
        )
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all fingerprint pairs within ``max_distance``."""
    num_blocks = max_distance + AGREEING_BLOCKS
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, AGREEING_BLOCKS)],
        np.uint64,
    ).view(np.int64)
    members = _assign_buckets(
        distinct_fingerprints, F.lit(masks.tolist()).cast("array<bigint>")
    )
    finalized = []
    while not (
        oversized := checkpoint_to_parquet(
            _find_oversized_buckets(members, max_distance)
        )
    ).isEmpty():
        finalized.append(anti_join(members, oversized.select(_BUCKET_KEY)))
        members = checkpoint_to_parquet(
            _assign_buckets(
                skew_safe_join(members, oversized, _BUCKET_KEY), F.col("masks")
            ).distinct()
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A bucket can span batches, so carry each batch's last bucket over into the next comparison.
        rows = np.empty((0, 3), np.int64)
        for batch in batches:
            carryover = rows[(rows[:, :2] == rows[-1:, :2]).all(axis=1)]
            rows = np.vstack([carryover, np.column_stack(batch.columns)])
            yield pa.record_batch(
                list(_build_verified_forest(rows, max_distance)), ["a", "b"]
            )

    # A total order ensures a retried task emits the same forest, since part of its output may already have been read.
    sorted_members = (
        union_all([*finalized, members])
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions("bits", "mask", "fingerprint")
    )
    return (
        sorted_members.select(*_BUCKET_KEY, "fingerprint")
        .mapInArrow(verify_candidates, "a BIGINT, b BIGINT")
        .distinct()
    )


def _assign_buckets(rows: DataFrame, masks: Column) -> DataFrame:
    with_masks = rows.select("fingerprint", F.explode(masks).alias("mask"))
    return with_masks.selectExpr("mask", "fingerprint & mask AS bits", "fingerprint")


def _find_oversized_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Return each oversized bucket with the ``masks`` that split it.

    The bits that vary within a bucket are assigned round-robin to ``max_distance + 1`` blocks. A bucket with more
    than ``2 ** max_distance`` fingerprints has a varying bit in every block, so each sub-bucket is strictly smaller.
    """
    num_blocks = max_distance + 1
    return (
        members.groupBy(_BUCKET_KEY)
        .agg(
            F.count("*").alias("size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        .where(F.col("size") > max(BUCKET_ROWS, 2**max_distance))
        .withColumn(
            "varying",
            F.expr("filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"),
        )
        .selectExpr(
            *_BUCKET_KEY,
            f"""transform(sequence(0, {num_blocks - 1}), block -> aggregate(
                filter(varying, (bit, turn) -> turn % {num_blocks} = block), mask, (so_far, bit) -> so_far | (1L << bit)
            )) AS masks""",
        )
    )


def _build_verified_forest(
    rows: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each fingerprint to its component's minimum, given sorted (mask, bits, fingerprint) rows."""
    same_bucket_as_next = np.append((rows[1:, :2] == rows[:-1, :2]).all(axis=1), False)
    fingerprints = rows[:, 2]
    edges = [np.empty((2, 0), np.int64)]
    pairs = np.tile(np.arange(len(rows)), (2, 1))
    while (pairs := pairs[:, same_bucket_as_next[pairs[1]]]).size:
        pairs[1] += 1
        a, b = candidates = fingerprints[pairs]
        edges.append(
            candidates[:, np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance]
        )
    nodes, roots = find_local_roots(*np.hstack(edges))
    return nodes[nodes != roots], roots[nodes != roots]


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, concatenated in text order, and the shingle count per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_nonempty = pc.not_equal(tokens.flatten(), "")
    num_words = np.bincount(
        tokens.value_parent_indices().filter(is_nonempty), minlength=len(texts)
    )
    # Append a space to every word so that each shingle is a contiguous slice of the buffer.
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(tokens.flatten().filter(is_nonempty), "", " ")
    )
    counts = np.where(num_words > 0, np.maximum(num_words - shingle_words + 1, 1), 0)
    first_word_indices = concat_index_ranges(lengths_to_offsets(num_words)[:-1], counts)
    starts = offsets[first_word_indices]
    ends = (
        offsets[
            first_word_indices + np.minimum(num_words, shingle_words).repeat(counts)
        ]
        - 1
    )
    buffer = data.tobytes()
    hashes = (
        xxh64_intdigest(buffer[start:end], _SEED)
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64), counts


def _compute_majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each segment of ``hashes``, with segment lengths given by ``counts``."""
    result = np.zeros(len(counts), np.int64)
    is_nonempty = counts > 0
    starts = lengths_to_offsets(counts[is_nonempty])[:-1]
    for bit in range(32):
        # Count two bit positions per sum, one in each 32-bit half.
        votes = np.add.reduceat(hashes >> bit & 0x100000001, starts)
        for shift in (0, 32):
            result[is_nonempty] |= (
                2 * (votes >> shift & 0xFFFFFFFF) > counts[is_nonempty]
            ).astype(np.int64) << (bit + shift)
    return result
