"""Test the stranded-night and spare-room reports on a dataset small enough to verify by hand."""

import pytest

from roomledger.analytics.queries import spare_rooms, stranded_nights
from tests.comparing import collect_rows
from tests.estates import make_property, make_room, make_tenancy, write_tables

JANUARY, FEBRUARY = "2025-01-01", "2025-02-01"


@pytest.fixture(scope="module")
def estate_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("scattered"),
        raw_properties=[make_property("p1", "2025-01-01", "2025-02-28")] * 2,
        raw_rooms=[
            make_room("r1", "p1"),
            make_room("r1", "p1"),
            make_room("r2", "p1"),
            make_room("r3", "p1", deleted_at="2025-02-04"),
        ],
        raw_tenancies=[
            # Two vacant nights before the first stay, a four-night gap spanning the end of January, and a seven-night gap.
            make_tenancy("t1", "r1", "2025-01-03", "2025-01-31"),
            make_tenancy("t2", "r1", "2025-02-04", "2025-02-10"),
            make_tenancy("t3", "r1", "2025-02-17", "9999-12-31"),
            make_tenancy("t4", "r1", "2025-02-01", "2025-02-03", status="cancelled"),
            # This stay would fit in the four-night gap in r1.
            make_tenancy("t5", "r2", "2025-01-31", "2025-02-04"),
            # Checks out two nights before the room is deleted.
            make_tenancy("t6", "r3", "2025-01-01", "2025-02-02"),
        ],
    )


@pytest.mark.parametrize(
    ("minimum_stay", "stranded"), [(4, (0, 0)), (7, (1, 3)), (8, (1, 10))]
)
def test_stranded_nights_counts_only_short_gaps_between_stays(
    spark, estate_dir, minimum_stay, stranded
):
    actual = collect_rows(
        stranded_nights(spark, estate_dir, minimum_stay),
        "month",
        "vacant_room_days",
        "stranded_room_days",
    )
    assert actual == [
        (JANUARY, 3 + 30, stranded[0]),
        (FEBRUARY, 10 + 25 + 2, stranded[1]),
    ]


def test_peak_occupancy_determines_rooms_needed(spark, estate_dir):
    assert collect_rows(spare_rooms(spark, estate_dir)) == [
        ("p1", "SINGLE", JANUARY, 3, 3, 2, 1),
        ("p1", "SINGLE", FEBRUARY, 2, 2, 1, 1),
    ]
