"""Exact top-k search by integer inner product, pruning candidates with one pivot table per shard.

The table stores each vector's distance to a set of pivots. By the triangle inequality, the distance from a candidate
to the query is at least the difference of their distances to any pivot, and ``q·x = (|q|² + |x|² - |q - x|²) / 2``
turns the tightest such lower bound into an upper bound on the score. Candidates are scored in descending order of upper
bound until the next bound is below the k-th score (Micó, Oncina and Vidal, "A new version of the nearest-neighbour
approximating and eliminating search algorithm", 1994).

Results are always exact. Pruning depends on the data: most candidates are skipped when the vectors have low
intrinsic dimensionality, and almost none when they are spread evenly over many dimensions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.arrays import matrix_to_lists, lists_to_matrix
from roomledger.llm.shards import (
    SHARD_ROWS,
    Hits,
    filter_finite_vectors,
    index_shards,
    search_shards,
)

# Upper bounds are padded by this fraction of the largest squared norm, which far exceeds any rounding error.
_MARGIN = 1e-9
_INITIAL_STEP_SIZE = 32
_MAX_SCORE = 2**63 - 1


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Keep finite vectors and quantize each component ``x`` to ``floor(scale * x)``, clamped to the long range."""
    return filter_finite_vectors(vectors).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    )


def build_table(
    vectors: DataFrame, num_pivots: int = 32, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Build a pivot table per shard and return one row per node, with its ``distances`` to the ``is_pivot`` nodes.

    Components must be integers. Vectors that are null, contain a null component, or have no id are excluded. Zero and
    empty vectors are included.
    """

    def build_shard_index(matrix: np.ndarray) -> dict[str, pa.Array]:
        is_pivot, distances = choose_pivots(matrix, num_pivots)
        return {"is_pivot": pa.array(is_pivot), "distances": matrix_to_lists(distances)}

    return index_shards(
        _filter_valid_vectors(vectors),
        build_shard_index,
        "is_pivot BOOLEAN, distances ARRAY<DOUBLE>",
        shard_rows,
    )


def search_table(table: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find up to ``k`` vectors with the highest inner products per query, excluding the query's own id.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, a long clamped to ``±(2 ** 63 - 1)``. Ties go to
    the smaller id. Queries that are invalid for indexing return no rows.
    """

    def search_shard(nodes: pa.Table, query_matrix: np.ndarray, top_k: int) -> Hits:
        pivot_table = PivotTable(
            lists_to_matrix(nodes["vector"]),
            nodes["is_pivot"].to_numpy(),
            lists_to_matrix(nodes["distances"]),
        )
        return Hits(
            *map(
                np.vstack,
                zip(*(pivot_table.search(query, top_k) for query in query_matrix)),
            )
        )

    return search_shards(table, _filter_valid_vectors(queries), search_shard, k)


def choose_pivots(matrix: np.ndarray, num_pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Select pivots by farthest-first traversal. Return the pivot mask and each row's distances to the pivots."""
    points, distances = matrix.astype(float), {}
    min_distances = np.full(len(points), np.inf)
    for _ in range(min(num_pivots, len(points))):
        pivot = int(min_distances.argmax())
        distances[pivot] = np.linalg.norm(points - points[pivot], axis=1)
        min_distances = np.minimum(min_distances, distances[pivot])
    pivot_indices = sorted(distances)
    return np.isin(np.arange(len(points)), pivot_indices), np.column_stack(
        [distances[pivot] for pivot in pivot_indices]
    )


class PivotTable:
    """Pivot table for one shard. ``scored`` counts the candidates that were not pruned, across all searches."""

    def __init__(
        self, matrix: np.ndarray, is_pivot: np.ndarray, distances: np.ndarray
    ) -> None:
        self._matrix = matrix
        self._pivots = matrix[is_pivot].astype(float)
        self._distances = np.ascontiguousarray(distances.T)
        self._squares = np.square(matrix, dtype=float).sum(axis=1)
        self.scored = 0

    def search(self, query: np.ndarray, top_k: int) -> Hits:
        """Return the ``top_k`` highest-scoring rows and their scores. Ties go to the lower row index."""
        query_sq_norm = np.square(query, dtype=float).sum()
        distance_lower_bounds = np.zeros(len(self._matrix))
        for node_distances, query_distance in zip(
            self._distances, np.linalg.norm(self._pivots - query, axis=1)
        ):
            np.maximum(
                distance_lower_bounds,
                np.abs(node_distances - query_distance),
                out=distance_lower_bounds,
            )
        max_sq_norm = self._squares.max()
        score_upper_bounds = (
            query_sq_norm + self._squares - distance_lower_bounds**2
        ) / 2 + _MARGIN * max(query_sq_norm, max_sq_norm)
        may_overflow = np.sqrt(query_sq_norm * max_sq_norm) > _MAX_SCORE / 2

        candidates = np.argsort(-score_upper_bounds)
        batch_size = max(top_k, _INITIAL_STEP_SIZE)
        nodes = scores = candidates[:0]
        while len(candidates) and (
            len(nodes) < top_k
            or max(score_upper_bounds[candidates[0]], -_MAX_SCORE) >= scores[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            nodes = np.append(nodes, batch)
            scores = np.append(scores, self._scores(batch, query, may_overflow))
            top_with_ties = np.flatnonzero(
                scores >= np.partition(scores, -top_k)[-top_k]
            )
            top_indices = top_with_ties[
                np.lexsort([nodes[top_with_ties], -scores[top_with_ties]])[:top_k]
            ]
            nodes = nodes[top_indices]
            scores = scores[top_indices]
        return Hits(nodes, scores)

    def _scores(
        self, nodes: np.ndarray, query: np.ndarray, may_overflow: bool
    ) -> np.ndarray:
        self.scored += len(nodes)
        if may_overflow:
            exact_scores = self._matrix[nodes].astype(object) @ query.astype(object)
            return exact_scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        return self._matrix[nodes] @ query


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return filter_finite_vectors(vectors).selectExpr(
        "vec_id", "cast(vector AS ARRAY<BIGINT>) AS vector"
    )
