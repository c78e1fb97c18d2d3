"""Compare HNSW and pivot-table search with brute-force search."""

from math import inf, nan

import numpy as np
import pytest

from roomledger.definitions import render_definition
from roomledger.llm import hnsw, pivots, queries, shards
from roomledger.llm.tables import read_vectors
from roomledger.sources.scratch import checkpoint_to_parquet
from tests.comparing import assert_matches_sql, collect_rows
from tests.llm.corpora import make_vectors, with_conflicting_columns

INVALID_VECTORS = [None, [1.0, None], [nan, 1.0], [1.0, inf], [-inf, 1.0]]


def brute_force_top_k(matrix, asking, k):
    """Return the exact top-k (query, rank, neighbour, score) tuples, using row indices as vector IDs."""
    results = []
    for query_id in asking:
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        neighbours = (
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in zip(range(1, k + 1), neighbours)
        ]
    return results


def recall(actual, expected):
    """Return the fraction of expected neighbours retrieved with an exactly matching score."""
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def by_graph(vectors, asking, k):
    return collect_rows(
        hnsw.search_index(
            checkpoint_to_parquet(hnsw.build_index(vectors)), vectors.where(asking), k
        )
    )


def by_pivots(vectors, asking, k):
    return collect_rows(
        pivots.search_table(
            checkpoint_to_parquet(pivots.build_table(vectors)), vectors.where(asking), k
        )
    )


def test_nearest_neighbours_meets_recall_target(spark, small_dir):
    matrix = np.array(
        [vector for _, vector in sorted(read_vectors(spark, small_dir).collect())]
    )
    actual = collect_rows(queries.nearest_neighbours(spark, small_dir))
    expected = brute_force_top_k(matrix, range(0, len(matrix), 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.99


def test_highest_scores_match_sql_definition(spark, small_dir):
    assert_matches_sql(
        queries.highest_scores(spark, small_dir),
        render_definition("highest_scores"),
        small_dir,
    )


@pytest.mark.parametrize("shape", ["even", "uneven lengths", "clusters", "near copies"])
def test_hnsw_maintains_recall_when_graph_is_much_larger_than_beam(shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 32))
    if shape == "uneven lengths":
        matrix *= rng.lognormal(0, 0.5, (3000, 1))
    elif shape == "clusters":
        matrix += 4 * rng.normal(size=(30, 32)).repeat(100, axis=0)
    elif shape == "near copies":
        matrix[:1000] = matrix[0] + matrix[:1000] / 100
    query_vectors = matrix[::15]
    results = hnsw.HnswGraph.build(matrix, degree=16, beam=80).search(
        query_vectors, beam=128
    )
    ground_truth = np.argsort(-query_vectors @ matrix.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(ground_truth, results)
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("search", [by_graph, by_pivots])
def test_ties_break_by_lowest_id_across_blocks_with_hot_vector(
    spark, monkeypatch, search
):
    matrix = np.random.default_rng(2).choice([-2.0, -1.0, 1.0, 3.0], (600, 4))
    matrix[::3] = 3
    monkeypatch.setattr(shards, "BLOCK_ROWS", 25)
    actual = search(
        with_conflicting_columns(make_vectors(spark, matrix.tolist())),
        "vec_id % 10 = 0",
        7,
    )
    assert actual == brute_force_top_k(matrix, range(0, 600, 10), 7)


@pytest.mark.parametrize("search", [by_graph, by_pivots])
def test_search_skips_invalid_vectors_and_mismatched_dimensions(spark, search):
    valid_vectors = [
        [1.0, 2.0],
        [-3.0, 1.0],
        [-3.0, 1.0],
        [2.0],
        [5.0],
        [1.0, 1.0, 1.0],
    ]
    vectors = make_vectors(
        spark,
        [*valid_vectors, [9.0, 9.0], *INVALID_VECTORS],
        [0, 1, 1, 2, 3, 4, None, *range(5, 10)],
    )
    assert search(vectors, "true", 5) == [
        (0, 1, 1, -1),
        (1, 1, 0, -1),
        (2, 1, 3, 10),
        (3, 1, 2, 10),
    ]
    assert (
        search(vectors, "false", 5) == search(make_vectors(spark, []), "true", 5) == []
    )


def test_only_exact_search_includes_zero_and_empty_vectors(spark):
    vectors = make_vectors(spark, [[0.0, -0.0], [1.0, 2.0], [], []])
    assert by_graph(vectors, "true", 5) == []
    assert by_pivots(vectors, "true", 5) == [
        (0, 1, 1, 0),
        (1, 1, 0, 0),
        (2, 1, 3, 0),
        (3, 1, 2, 0),
    ]


def test_quantize_rounds_down(spark):
    vectors = make_vectors(spark, [[0.5, -0.001, 0.999, 1e300], *INVALID_VECTORS])
    assert collect_rows(pivots.quantize(vectors)) == [(0, [128, -1, 255, 2**63 - 1])]


def test_scores_are_exact_beyond_double_precision_and_saturate_at_max_long(spark):
    large_value = 2**31 + 1
    vectors = make_vectors(
        spark,
        [
            [large_value, 1],
            [large_value, 2],
            [large_value, 3],
            [2**40, 0],
            [-(2**40), 0],
        ],
    )
    expected = [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, large_value**2 + 3),
        (0, 3, 1, large_value**2 + 2),
        (0, 4, 4, 1 - 2**63),
    ]
    assert by_pivots(vectors, "vec_id = 0", 5) == expected


def test_pivots_prune_most_candidates_on_low_rank_data():
    rng = np.random.default_rng(3)
    matrix = np.floor(
        rng.normal(size=(5000, 5)) @ rng.normal(size=(5, 64)) * 40
    ).astype(np.int64)
    table = pivots.PivotTable(matrix, *pivots.choose_pivots(matrix, 32))
    for query in matrix[:50]:
        assert (
            table.search(query, 6).nodes.tolist()
            == np.argsort(-(matrix @ query), kind="stable")[:6].tolist()
        )
    assert table.scored < 0.05 * 50 * len(matrix)
