"""Distributed connected components by randomized contraction, for graphs too large for one machine.

Each iteration maps every node to the node with the smallest hash among itself and its neighbours, using a new seed.
This removes a constant fraction of the nodes on average, regardless of topology, so even a long chain takes
O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). To handle skew,
the edges of high-degree nodes are partially aggregated before the shuffle and salted in the joins.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.operators.joins import skew_safe_join
from roomledger.sources.scratch import checkpoint_to_parquet

# Finish in a single task once contraction leaves at most this many edges. The threshold does not affect the result.
TASK_LINKS = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component id, ``root``, given edges in the long columns ``a`` and ``b``."""
    edges = checkpoint_to_parquet(edges.select("a", "b"))
    mappings = []
    while not mappings or edges.count() > TASK_LINKS:
        mappings.append(
            checkpoint_to_parquet(_compute_contraction_map(edges, seed=len(mappings)))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where("a != b")
        edges = checkpoint_to_parquet(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    roots = edges.repartition(1).mapInArrow(
        _resolve_components_locally, "node BIGINT, root BIGINT"
    )
    # Compose the mappings in reverse order so that only the final join is as large as the graph.
    return reduce(
        lambda acc, mapping: _relabel_nodes(
            mapping, "root", checkpoint_to_parquet(acc)
        ),
        reversed(mappings),
        roots,
    )


def find_local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (
        endpoints := roots[endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]]
    ).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return nodes, nodes[roots]


def _compute_contraction_map(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), col).alias("hash"), edges[col].alias("id"))
            for col in "ab"
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("root"))


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root from ``mapping``. Unmapped nodes are left unchanged."""
    targets = mapping.select(F.col("node").alias(column), F.col("root").alias("target"))
    joined = skew_safe_join(rows, targets, column, "left")
    return joined.withColumn(column, F.coalesce("target", column)).select(rows.columns)


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            list(find_local_roots(edges["a"].to_numpy(), edges["b"].to_numpy())),
            ["node", "root"],
        )
