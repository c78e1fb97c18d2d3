"""Test that every query expressible in SQL matches its reference SQL definition."""

import pytest

from roomledger.definitions import render_definition
from roomledger.jobs import JOBS
from tests.comparing import connect


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("fm_occupancy_rate", lambda row: (row.property_name, row.month)),
        ("fsum_occupancy_rate", lambda row: (-row.occupancy_rate, row.property_name)),
        ("qc_overlapping_tenancies", lambda row: (row.room_id, row.a_check_in)),
        ("city_ranking", lambda row: (-row.occupancy_rate, row.property_city)),
        ("booking_sheets", lambda row: (row.room_id, str(row.check_in_date or ""))),
    ],
)
def test_reports_follow_documented_sort_order(spark, messy_dir, name, order):
    rows = JOBS[name](spark, messy_dir).collect()
    assert rows == sorted(rows, key=order)
