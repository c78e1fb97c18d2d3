"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Implements Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs", 2018. Inserts and queries are batched so that each step is vectorized
with numpy. The index is an ordinary table that can be persisted and searched repeatedly.
"""

from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roomledger.llm.arrays import (
    lists_to_matrix,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from roomledger.llm.shards import (
    SHARD_ROWS,
    Hits,
    filter_finite_vectors,
    index_shards,
    search_shards,
)

# Number of nodes or queries per batch. Each needs a visited flag for every node in the shard.
_BATCH_SIZE = 256
_NO_NODE = -1


def build_index(
    vectors: DataFrame, degree: int = 16, beam: int = 80, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Build an HNSW graph per shard and return one row per node, with ``neighbours`` as a flat array of node indices.

    The array has ``2 * degree`` slots for the bottom layer and ``degree`` for each higher layer containing the
    node. Unused slots are -1. ``beam`` is the number of candidates considered when linking a new node.
    Vectors that are null, empty or zero, contain a null or non-finite component, or have no id are excluded.
    """

    def build_shard_index(matrix: np.ndarray) -> dict[str, pa.Array]:
        neighbours = HnswGraph.build(matrix, degree, beam).neighbour_lists()
        return {
            "degree": pa.repeat(pa.scalar(degree, pa.int32()), len(matrix)),
            "neighbours": neighbours,
        }

    return index_shards(
        _filter_valid_vectors(vectors),
        build_shard_index,
        "degree INT, neighbours ARRAY<INT>",
        shard_rows,
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam: int = 256
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours per query by inner product, excluding the query's own id.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, which is exact in double precision. Ties go to the
    smaller id. A wider ``beam`` improves recall but is slower. Queries that are invalid for indexing return no rows.
    """

    def search_shard(nodes: pa.Table, query_matrix: np.ndarray, top_k: int) -> Hits:
        matrix = lists_to_matrix(nodes["vector"])
        graph = HnswGraph(
            matrix, *flatten_lists(nodes["neighbours"]), nodes["degree"][0].as_py()
        )
        batches = np.split(
            query_matrix, range(_BATCH_SIZE, len(query_matrix), _BATCH_SIZE)
        )
        hits = (
            _rescore_candidates(
                matrix, batch, graph.search(batch, max(beam, top_k)), top_k
            )
            for batch in batches
        )
        return Hits(*map(np.vstack, zip(*hits)))

    return search_shards(index, _filter_valid_vectors(queries), search_shard, k)


class HnswGraph:
    """HNSW graph for one shard. ``links`` stores each node's links for all layers contiguously, indexed by ``offsets``."""

    def __init__(
        self, matrix: np.ndarray, links: np.ndarray, offsets: np.ndarray, degree: int
    ) -> None:
        # Traversal only compares scores, so single precision on a common scale is sufficient.
        self._vectors = (matrix / np.abs(matrix).max()).astype(np.float32)
        self._links = links
        self._offsets = offsets
        self._degree = degree
        self._levels = np.diff(offsets) // degree - 2
        self._entry = self._levels.argmax()

    @classmethod
    def build(cls, matrix: np.ndarray, degree: int, beam: int) -> Self:
        """Assign each node a random level and insert the nodes in descending level order."""
        rng = np.random.default_rng(0)
        levels = rng.geometric(1 - 1 / degree, len(matrix)) - 1
        offsets = lengths_to_offsets((levels + 2) * degree)
        graph = cls(matrix, np.full(offsets[-1], _NO_NODE, np.int32), offsets, degree)
        order = np.lexsort([rng.random(len(matrix)), -levels])
        order = order[order != graph._entry]
        level_starts = np.flatnonzero(np.diff(levels[order])) + 1
        for start, end in pairwise(
            sorted({*range(0, len(order), _BATCH_SIZE), *level_starts, len(order)})
        ):
            graph._insert(order[start:end], max(beam, degree))
        return graph

    def neighbour_lists(self) -> pa.Array:
        """Return one adjacency list per node."""
        return to_list_array(self._links, self._offsets)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` visited nodes for each query, or all nodes if the graph has at most ``beam``."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        entry_points = self._descend(queries, 0)
        # Pad the initial beam to guarantee a full result, even if few nodes are reachable from the entry point.
        padding_nodes = np.arange(min(beam, len(self._vectors)))
        start_nodes = np.hstack(
            [
                entry_points,
                np.where(padding_nodes == entry_points, _NO_NODE, padding_nodes),
            ]
        )
        return self._walk(queries, start_nodes, 0, len(padding_nodes))

    def _places(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        """Return the indices into ``links`` of each node's slots for the given layer."""
        layer_start = (layer + 1) * self._degree if layer else 0
        return self._offsets[nodes, None] + np.arange(
            layer_start, (layer + 2) * self._degree
        )

    def _descend(self, queries: np.ndarray, to_layer: int) -> np.ndarray:
        entry_points = np.full((len(queries), 1), self._entry)
        for layer in range(self._levels[self._entry], to_layer, -1):
            entry_points = self._walk(queries, entry_points, layer, 1)
        return entry_points

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = (self._vectors[nodes] @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, scores)

    def _walk(
        self, queries: np.ndarray, start_nodes: np.ndarray, layer: int, beam: int
    ) -> np.ndarray:
        """Run a best-first search on one layer. Each step expands the best unexpanded node of every query."""
        result = np.empty((len(queries), beam), np.int64)
        visited, expanded = np.zeros((2, len(queries), len(self._vectors) + 1), bool)
        expanded[:, _NO_NODE] = True
        active_rows = np.arange(len(queries))[:, None]
        candidates = start_nodes
        nodes = np.full(result.shape, _NO_NODE)
        scores = np.full(result.shape, -np.inf, np.float32)
        while len(active_rows):
            candidates = np.where(
                visited[active_rows, candidates], _NO_NODE, candidates
            )
            visited[active_rows, candidates] = True
            nodes, scores = _select_top_k(
                np.hstack([nodes, candidates]),
                np.hstack([scores, self._scores(queries, candidates)]),
                beam,
            )
            unexpanded = ~expanded[active_rows, nodes]
            if not (is_active := unexpanded.any(axis=1)).all():
                result[active_rows[~is_active, 0]] = nodes[~is_active]
                active_rows = active_rows[is_active]
                queries = queries[is_active]
                nodes = nodes[is_active]
                scores = scores[is_active]
            next_nodes = np.take_along_axis(
                nodes, unexpanded[is_active].argmax(axis=1, keepdims=True), axis=1
            )
            expanded[active_rows, next_nodes] = True
            candidates = self._links[self._places(next_nodes[:, 0], layer)]
        return result

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        """Insert a batch of same-level nodes. They are not reachable by search yet, so they are also scored pairwise."""
        vectors = self._vectors[nodes]
        level = self._levels[nodes[0]]
        pairwise_scores = vectors @ vectors.T
        np.fill_diagonal(pairwise_scores, -np.inf)
        batch_neighbours, _ = _select_top_k(
            np.broadcast_to(nodes, pairwise_scores.shape),
            pairwise_scores,
            min(self._degree, len(nodes) - 1),
        )
        candidates = self._descend(vectors, level)
        for layer in range(level, -1, -1):
            candidates = self._walk(vectors, candidates, layer, beam)
            neighbours = self._diverse(
                nodes, np.hstack([candidates, batch_neighbours]), self._degree
            )
            self._links[self._places(nodes, layer)[:, : self._degree]] = neighbours
            self._link_back(nodes.repeat(self._degree), neighbours.ravel(), layer)

    def _link_back(self, sources: np.ndarray, targets: np.ndarray, layer: int) -> None:
        """Add the reverse of each new link, pruning the neighbours of nodes that exceed the maximum degree."""
        sources = sources[targets != _NO_NODE]
        targets = targets[targets != _NO_NODE]
        is_new = (self._links[self._places(targets, layer)] != sources[:, None]).all(
            axis=1
        )
        order = np.flatnonzero(is_new)[np.argsort(targets[is_new], kind="stable")]
        nodes, group_starts, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        columns = np.arange(len(order)) - group_starts[rows]
        incoming = np.full((len(nodes), columns.max(initial=0) + 1), _NO_NODE)
        incoming[rows, columns] = sources[order]

        slots = self._places(nodes, layer)
        max_degree = slots.shape[1]
        candidates = -np.sort(-np.hstack([self._links[slots], incoming]), axis=1)
        self._links[slots] = candidates[:, :max_degree]
        counts = (candidates != _NO_NODE).sum(axis=1)
        rows_to_prune = np.argsort(counts, kind="stable")[
            np.count_nonzero(counts <= max_degree) :
        ]
        for start in range(0, len(rows_to_prune), _BATCH_SIZE):
            batch = rows_to_prune[start : start + _BATCH_SIZE]
            self._links[slots[batch]] = self._diverse(
                nodes[batch], candidates[batch, : counts[batch[-1]]], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select each node's best candidates, preferring those closer to it than to any higher-ranked selected one."""
        candidates, scores = _select_top_k(
            candidates,
            self._scores(self._vectors[nodes], candidates),
            candidates.shape[1],
        )
        vectors = self._vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_dominated = candidates == _NO_NODE
        for i in range(candidates.shape[1]):
            is_dominated[:, i + 1 :] |= (
                dominates[:, i, i + 1 :] & ~is_dominated[:, i, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(is_dominated, axis=1, kind="stable")[:, :max_neighbours],
            axis=1,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    double_vectors = filter_finite_vectors(vectors).selectExpr(
        "vec_id", "cast(vector AS ARRAY<DOUBLE>) AS vector"
    )
    return double_vectors.where("exists(vector, x -> x != 0)")


def _select_top_k(nodes: np.ndarray, scores: np.ndarray, top_k: int) -> Hits:
    """Return the ``top_k`` highest-scoring nodes of each row with their scores. Ties keep their input order."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
    return Hits(
        np.take_along_axis(nodes, order, axis=1),
        np.take_along_axis(scores, order, axis=1),
    )


def _rescore_candidates(
    matrix: np.ndarray, queries: np.ndarray, nodes: np.ndarray, top_k: int
) -> Hits:
    # Sum the components in a fixed order so that identical vectors get identical scores in every shard.
    nodes = np.sort(nodes, axis=1)
    scores = sum(
        component[nodes] * query_component[:, None]
        for component, query_component in zip(matrix.T, queries.T)
    )
    return _select_top_k(nodes, scores, top_k)
