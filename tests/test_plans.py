"""Tests for the physical plans of the core queries, which determine their cost on a cluster."""

import re

import pytest

from roomledger.models.occupancy import monthly_occupancy, overall_occupancy
from roomledger.models.staging import read_estate
from roomledger.models.tenancies import get_room_stays, tenancy_facts
from roomledger.quality.overlaps import overlapping_tenancies
from tests.comparing import get_physical_plan
from tests.scaling import as_if_large

SLOW_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"


@pytest.fixture
def estate(spark, tiny_dir):
    return read_estate(spark, tiny_dir)


@pytest.mark.parametrize("mart", [monthly_occupancy, overall_occupancy, tenancy_facts])
def test_marts_use_only_equi_joins_and_no_python_udfs(spark, estate, mart):
    assert not re.search(SLOW_OPERATORS, get_physical_plan(mart(estate)))
    with as_if_large(spark):
        assert not re.search(SLOW_OPERATORS, get_physical_plan(mart(estate)))


def test_occupancy_scans_tenancies_once_with_column_pruning_and_no_sort(estate):
    plan = get_physical_plan(monthly_occupancy(estate))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*check_in_date.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "room_id",
        "status",
        "check_in_date",
        "check_out_date",
    ]
    assert "PushedFilters: [IsNotNull(room_id)]" in plan
    assert not re.search("Sort|Window", plan)


def test_facts_avoid_shuffle_when_rooms_fit_broadcast(estate):
    assert "hashpartitioning" not in get_physical_plan(tenancy_facts(estate))


def test_each_stay_date_is_parsed_once(estate):
    assert (
        get_physical_plan(
            get_room_stays(estate.tenancies).select("start", "stop")
        ).count("RLIKE")
        == 2
    )


def test_overlap_self_join_reuses_exchange(estate):
    pairs_df = overlapping_tenancies(estate.tenancies)
    pairs_df.collect()
    assert "ReusedExchange" in get_physical_plan(pairs_df)
    assert not re.search(SLOW_OPERATORS, get_physical_plan(pairs_df))
