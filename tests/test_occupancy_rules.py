"""Tests for the occupancy rules, one small case per rule. All cases share one dataset, keyed by case name."""

from typing import NamedTuple

import pytest

from roomledger.models.occupancy import monthly_occupancy
from roomledger.models.queries import (
    fd_tenancies,
    fm_occupancy_rate,
    fsum_occupancy_rate,
)
from roomledger.models.staging import read_estate
from roomledger.quality.queries import qc_overlapping_tenancies
from tests.comparing import collect_rows
from tests.estates import (
    make_property,
    generate_messy_tables,
    make_room,
    make_tenancy,
    write_tables,
)


class OccupancyCase(NamedTuple):
    """Expected (available, occupied) room-days, and overrides to a baseline of one room leased for February 2024."""

    expected: tuple[int, int] | None
    stays: tuple[dict, ...] = ()
    rooms: tuple[dict, ...] = ({},)
    properties: tuple[dict, ...] = ({},)


def stay_overrides(check_in: int, check_out: int, **overrides) -> dict:
    return {
        "check_in_date": f"2024-02-{check_in:02}",
        "check_out_date": f"2024-02-{check_out:02}",
    } | overrides


CASES = {
    "a month without stays has a row": OccupancyCase((29, 0)),
    "a one-day lease has a day": OccupancyCase(
        (1, 1), (stay_overrides(1, 9),), properties=({"lease_end_date": "2024-02-01"},)
    ),
    "an inverted lease has no days": OccupancyCase(
        None, properties=({"lease_end_date": "2024-01-20"},)
    ),
    "a missing lease end is not open-ended": OccupancyCase(
        None, properties=({"lease_end_date": None, "deleted_at": "2024-02-20"},)
    ),
    "a room's deletion day is excluded": OccupancyCase(
        (9, 5), (stay_overrides(5, 15),), ({"deleted_at": "2024-02-10"},)
    ),
    "a property's deletion day is excluded": OccupancyCase(
        (9, 0), properties=({"deleted_at": "2024-02-10 08:00:00"},)
    ),
    "a deletion on the first day leaves nothing": OccupancyCase(
        None, rooms=({"deleted_at": "2024-02-01"},)
    ),
    "an unreadable deletion limits nothing": OccupancyCase(
        (29, 0), rooms=({"deleted_at": "n/a"},)
    ),
    "a room without its property adds nothing": OccupancyCase(
        None, (stay_overrides(1, 5),), ({"property_id": "gone"},)
    ),
    "a stay without its room adds nothing": OccupancyCase(
        (29, 0), (stay_overrides(1, 5, room_id=None),)
    ),
    "check-out day is no night": OccupancyCase((29, 4), (stay_overrides(1, 5),)),
    "the leap day is a night": OccupancyCase(
        (29, 2), (stay_overrides(28, 1, check_out_date="2024-03-01"),)
    ),
    "empty and inverted stays hold nothing": OccupancyCase(
        (29, 0), (stay_overrides(5, 5), stay_overrides(9, 7))
    ),
    "a missing stay date holds nothing": OccupancyCase(
        (29, 0), (stay_overrides(1, 5, check_out_date=None),)
    ),
    "an endless stay fills the lease": OccupancyCase(
        (29, 29), (stay_overrides(1, 5, check_out_date="9999-12-31"),)
    ),
    "cancelled in any case is free": OccupancyCase(
        (29, 0), (stay_overrides(1, 5, status="CanCelled"),)
    ),
    "other spellings still stay": OccupancyCase(
        (29, 3),
        (
            stay_overrides(1, 2, status="canceled"),
            stay_overrides(2, 3, status=" cancelled"),
            stay_overrides(3, 4, status=None),
        ),
    ),
    "overlapping stays count once": OccupancyCase(
        (29, 7), (stay_overrides(1, 5), stay_overrides(3, 8))
    ),
    "nested stays count once": OccupancyCase(
        (29, 19), (stay_overrides(1, 20), stay_overrides(3, 5), stay_overrides(9, 12))
    ),
    "a repeated room doubles both counts": OccupancyCase(
        (58, 8), (stay_overrides(1, 5),), ({}, {})
    ),
    "a repeated property doubles both counts": OccupancyCase(
        (58, 8), (stay_overrides(1, 5),), properties=({}, {})
    ),
}


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    raw = {"raw_properties": [], "raw_rooms": [], "raw_tenancies": []}
    for name, case in CASES.items():
        raw["raw_properties"] += [
            make_property(name, "2024-02-01", "2024-02-29", name) | row
            for row in case.properties
        ]
        raw["raw_rooms"] += [make_room(name, name) | row for row in case.rooms]
        raw["raw_tenancies"] += [
            make_tenancy("t1", name, None, None) | row for row in case.stays
        ]
    return fm_occupancy_rate(
        spark, write_tables(tmp_path_factory.mktemp("rules"), **raw)
    ).collect()


@pytest.mark.parametrize("name", CASES)
def test_occupancy_rule(mart, name):
    actual = [row[2:4] for row in mart if row.property_name == name.upper()]
    assert actual == ([CASES[name].expected] if CASES[name].expected else [])


def test_property_names_are_grouped_by_uppercase_without_trimming(spark, tables):
    names = ["Cédar", "CÉDAR", "cédar ", "", None, "unknown"]
    data_dir = tables(
        raw_properties=[
            make_property(f"p{n}", "2025-01-01", "2025-01-10", name)
            for n, name in enumerate(names)
        ],
        raw_rooms=[make_room(f"r{n}", f"p{n}") for n in range(len(names))],
    )
    overall = collect_rows(
        fsum_occupancy_rate(spark, data_dir), "property_name", "available_room_days"
    )
    assert overall == [("", 10), ("CÉDAR", 20), ("CÉDAR ", 10), ("UNKNOWN", 20)]


def test_overall_rate_is_ratio_of_totals_scaled_before_rounding(spark, tables):
    data_dir = tables(
        raw_properties=[make_property("p1", "2101-01-01", "2103-03-11")],
        raw_rooms=[make_room("r1", "p1")],
        raw_tenancies=[make_tenancy("t1", "r1", "2101-01-01", "2101-02-27")],
    )
    assert collect_rows(fsum_occupancy_rate(spark, data_dir)) == [
        ("ALDER HOUSE", 800, 57, 0.0712)
    ]


def test_only_live_calendar_excludes_deleted_property_history(spark, tables):
    properties = [
        make_property("p1", "2025-01-01", "2025-12-31", deleted_at="2025-03-01")
    ]
    estate = read_estate(
        spark, tables(raw_properties=properties, raw_rooms=[make_room("r1", "p1")])
    )
    assert monthly_occupancy(estate).count() == 2
    assert monthly_occupancy(estate, live_calendar=True).count() == 0


def test_facts_include_all_tenancies_ordered_by_updated_at(spark, tables):
    data_dir = tables(
        raw_properties=[make_property("p1", "2025-01-01", "2025-12-31")],
        raw_rooms=[
            make_room("r1", "p1", deleted_at="2025-01-01"),
            make_room("r2", "gone"),
        ],
        raw_tenancies=[
            make_tenancy(
                "t1",
                "r1",
                "2025-03-09",
                "2025-03-01",
                status="cancelled",
                updated_at="2025-02-02",
            ),
            make_tenancy("t3", "r2", None, None),
            make_tenancy("t2", "gone", None, None),
            make_tenancy("t4", None, None, None, updated_at="n/a"),
        ],
    )
    facts = [
        (fact.id, fact.property_name)
        for fact in fd_tenancies(spark, data_dir).collect()
    ]
    assert facts == [
        ("t4", "UNKNOWN"),
        ("t2", "UNKNOWN"),
        ("t3", "UNKNOWN"),
        ("t1", "ALDER HOUSE"),
    ]


def test_overlaps_exclude_adjacent_stays_but_include_nested_empty_stays(spark, tables):
    dates = {
        "long": (1, 10),
        "next": (10, 12),
        "pass": (5, 5),
        "pass too": (5, 5),
        "upside down": (8, 6),
    }
    data_dir = tables(
        raw_tenancies=[
            make_tenancy(id, "r1", None, None) | stay_overrides(*days)
            for id, days in dates.items()
        ]
    )
    pairs = collect_rows(
        qc_overlapping_tenancies(spark, data_dir),
        "tenancy_a",
        "tenancy_b",
        "overlap_days",
    )
    assert pairs == [
        ("long", "pass", 0),
        ("long", "pass too", 0),
        ("long", "upside down", -2),
    ]


def test_duplicate_and_cancelled_stays_do_not_affect_occupancy(spark, tables):
    source = generate_messy_tables(seed=11)
    stays = source["raw_tenancies"]
    cancelled = [
        row | {"status": "cancelled", "check_out_date": "2027-01-01"} for row in stays
    ]
    augmented = source | {"raw_tenancies": stays + cancelled + stays}
    before, after = (
        fm_occupancy_rate(spark, tables(**raw)).collect() for raw in (source, augmented)
    )
    assert before == after
    assert all(0 <= row.occupied_room_days <= row.available_room_days for row in before)
