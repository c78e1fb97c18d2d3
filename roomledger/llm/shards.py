"""Sharded vector search: index each shard, run every query block against every shard, and merge the rankings.

Inputs have a long ``vec_id`` and an array ``vector``. Only vectors of the same dimension are compared. Vectors are
hash-partitioned by id, so frequent vectors and dense regions cause no skew. Within a shard, identical vectors are
collapsed into one *node* with multiple ids. Rows that share an id are deduplicated to the one with the
lexicographically smallest vector.
"""

from collections.abc import Callable, Mapping
from itertools import chain
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from roomledger.llm.arrays import (
    matrix_to_lists,
    lists_to_matrix,
    flatten_lists,
    concat_index_ranges,
    to_list_array,
    lengths_to_offsets,
)
from roomledger.llm.slices import distribute_round_robin

# Approximate number of vectors per shard and queries per block.
SHARD_ROWS = 32_768
BLOCK_ROWS = 32_768
MIN_SHARDS = 8


class Hits(NamedTuple):
    """Matched nodes and their exact scores, with one row per query."""

    nodes: np.ndarray
    scores: np.ndarray


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and only finite components."""
    all_finite = (
        "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    return vectors.select(F.col("vec_id").cast("long"), "vector").where(
        f"vec_id IS NOT NULL AND {all_finite}"
    )


def index_shards(
    vectors: DataFrame,
    index_fn: Callable[[np.ndarray], dict[str, pa.Array]],
    columns: str,
    shard_rows: int,
) -> DataFrame:
    """Build a sharded index with one row per node.

    Returns ``dimension``, ``shard``, ``node``, ``vec_ids``, ``vector`` and the index-specific ``columns``.
    ``index_fn`` receives a shard's nodes as a matrix, ordered by their smallest id, and returns those extra columns.
    """

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        ids, matrix = _deduplicate_by_id(rows)
        _, first_indices, inverse_indices = np.unique(
            matrix, axis=0, return_index=True, return_inverse=True
        )
        node_rows, row_to_node = np.unique(
            first_indices[inverse_indices], return_inverse=True
        )
        base_columns = {
            "dimension": pa.repeat(key[0], len(node_rows)),
            "shard": pa.repeat(key[1], len(node_rows)),
            "node": np.arange(len(node_rows), dtype=np.int32),
            "vec_ids": to_list_array(
                ids[np.argsort(row_to_node, kind="stable")],
                lengths_to_offsets(np.bincount(row_to_node)),
            ),
            "vector": matrix_to_lists(matrix[node_rows]),
        }
        return pa.table(base_columns | index_fn(matrix[node_rows]))

    sharded_vectors, shard_counts = _partition_vectors(
        vectors, "shard", shard_rows, MIN_SHARDS
    )
    vector_type = vectors.schema["vector"].dataType.simpleString()
    schema = f"dimension INT, shard INT, node INT, vec_ids ARRAY<BIGINT>, vector {vector_type}, {columns}"
    partitioned = distribute_round_robin(
        sharded_vectors, F.col("shard"), max(shard_counts.values(), default=1)
    )
    return partitioned.groupBy("dimension", "shard", "task").applyInArrow(
        build_shard, schema
    )


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, np.ndarray, int], Hits],
    k: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` hits, excluding its own id.

    ``search_fn`` receives a shard's rows in node order, a query matrix and the number of nodes to return per query.
    It must break ties by lowest node index. The final ranking breaks ties by lowest ``vec_id``.
    """
    score_type = index.schema["vector"].dataType.elementType.simpleString()

    def search_tile(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(nodes) and len(query_block)):
            return pa.table({})
        nodes, (query_ids, query_matrix) = nodes.sort_by("node"), _deduplicate_by_id(
            query_block
        )
        # Fetch k + 1 nodes because the results may include the query's own id.
        return _select_top_k_ids(
            query_ids,
            search_fn(nodes, query_matrix, min(k + 1, len(nodes))),
            nodes["vec_ids"],
            k,
        )

    shard_counts = dict(index.groupBy("dimension").agg(F.max("shard") + 1).collect())
    query_blocks, block_counts = _partition_vectors(queries, "block", BLOCK_ROWS, 1)
    num_tiles = max(shard_counts.values(), default=1) * max(
        block_counts.values(), default=1
    )

    def group_by_tile(
        rows: DataFrame, replica_col: str, replica_counts: Mapping[int, int]
    ) -> GroupedData:
        replicated = rows.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), _lookup_by_dimension(replica_counts) - 1)),
        )
        tile_id = F.col("block").cast("long") * _lookup_by_dimension(
            shard_counts
        ) + F.col("shard")
        return distribute_round_robin(replicated, tile_id, num_tiles).groupBy(
            "dimension", "shard", "block", "task"
        )

    cogrouped = group_by_tile(index, "block", block_counts).cogroup(
        group_by_tile(query_blocks, "shard", shard_counts)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        cogrouped.applyInArrow(
            search_tile, f"query_id BIGINT, vec_id BIGINT, score {score_type}"
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def _partition_vectors(
    vectors: DataFrame, partition_col: str, rows: int, min_partitions: int
) -> tuple[DataFrame, dict[int, int]]:
    """Assign vectors to hash partitions of about ``rows`` rows each.

    Returns the vectors with ``dimension`` and ``partition_col`` added, and the partition count per dimension.
    """
    with_dimension = vectors.withColumn("dimension", F.size("vector"))
    row_counts = with_dimension.groupBy("dimension").count().collect()
    partition_counts = {
        dimension: max(ceil(count / rows), min_partitions)
        for dimension, count in row_counts
    }
    return (
        with_dimension.withColumn(
            partition_col,
            F.pmod(F.xxhash64("vec_id"), _lookup_by_dimension(partition_counts)).cast(
                "int"
            ),
        ),
        partition_counts,
    )


def _lookup_by_dimension(counts: Mapping[int, int]) -> Column:
    entries = map(F.lit, chain.from_iterable(counts.items()))
    return F.try_element_at(F.create_map(*entries).cast("map<int, int>"), "dimension")


def _deduplicate_by_id(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each, regardless of row order."""
    ids = rows["vec_id"].to_numpy()
    matrix = lists_to_matrix(rows["vector"])
    order = np.lexsort([*matrix.T[::-1], ids])
    first_indices = order[np.unique(ids[order], return_index=True)[1]]
    return ids[first_indices], matrix[first_indices]


def _select_top_k_ids(
    query_ids: np.ndarray, hits: Hits, vec_ids: pa.ChunkedArray, k: int
) -> pa.Table:
    flat_vec_ids, offsets = flatten_lists(vec_ids)
    nodes = hits.nodes.ravel()
    counts = np.minimum(np.diff(offsets)[nodes], k + 1)
    hit_vec_ids = flat_vec_ids[concat_index_ranges(offsets[nodes], counts)]
    hit_query_ids = query_ids.repeat(hits.nodes.shape[1]).repeat(counts)
    scores = hits.scores.ravel().repeat(counts)
    order = np.lexsort([hit_vec_ids, -scores, hit_query_ids])
    order = order[hit_vec_ids[order] != hit_query_ids[order]]
    order = order[
        np.arange(len(order))
        - np.searchsorted(hit_query_ids[order], hit_query_ids[order])
        < k
    ]
    return pa.table(
        {
            "query_id": hit_query_ids[order],
            "vec_id": hit_vec_ids[order],
            "score": scores[order],
        }
    )
