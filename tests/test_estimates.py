"""Test that approximate results stay within their documented error bounds."""

from math import sqrt

import pytest

from roomledger.definitions import render_definition
from roomledger.entities import ENTITIES
from roomledger.estimates import queries
from roomledger.estimates.sampling import estimate_occupancy_from_sample
from roomledger.estimates.sketches import find_heavy_hitters
from tests.comparing import connect


@pytest.fixture(params=["small_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_rows(data_dir, name, keys):
    """Run a SQL definition and return its rows, keyed by the first ``keys`` columns."""
    return {
        row[:keys]: row[keys:]
        for row in connect(data_dir).sql(render_definition(name)).fetchall()
    }


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3)


def test_column_profile(spark, data_dir):
    conn, expected = connect(data_dir), {}
    for entity in ENTITIES:
        for column in entity.columns:
            *counts, distinct_count = conn.sql(f"""
                SELECT count(*), count(*) - count({column}), count(*) FILTER ({column} = ''),
                    max(length({column})), count(DISTINCT {column})
                FROM {entity.raw_table}""").fetchall()[0]
            expected[entity.raw_table, column] = (
                *counts,
                approx_count(distinct_count) if distinct_count else 0,
            )
    profile = queries.approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 20
    assert {row[:2]: row[2:] for row in profile} == expected


def test_heavy_keys(spark, data_dir):
    exact_counts = get_exact_rows(data_dir, "key_frequencies", keys=2)
    estimates = {
        row[:2]: row[2:] for row in queries.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key
        for key, (total, row_count) in exact_counts.items()
        if row_count >= total / 100
    } <= estimates.keys()
    for key, estimate in estimates.items():
        total, row_count = exact_counts[key]
        assert row_count >= total / 200
        assert estimate == (total, pytest.approx(row_count, abs=total / 200))


def test_detects_heavy_hitters_at_threshold_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 202 = 1 THEN 'light' ELSE string(id) END AS key"
    (heavy_hitter,) = find_heavy_hitters(
        spark.range(300_000).selectExpr(key_expr), "key"
    ).collect()
    assert (heavy_hitter.key_value, heavy_hitter.estimated_rows) == (
        "heavy",
        pytest.approx(3000, abs=300),
    )
