"""End-to-end tests from export files to marts, using a small fictional estate and hand-calculated expected values."""

import pytest

from roomledger.analytics.queries import cancellation_rate, occupancy_chart_series
from roomledger.models import queries as models
from roomledger.models.relations import FACTS, MONTHLY, OVERALL, OVERLAPS
from roomledger.plans.refresh import full_refresh, strict_refresh
from roomledger.quality import queries as quality
from roomledger.quality.overlaps import overlapping_tenancies
from tests.comparing import collect_rows
from tests.estates import (
    make_property,
    make_room,
    make_tenancy,
    write_export,
    write_tables,
)

PROPERTIES = [
    make_property("p1", "2025-01-01", "2026-03-31", "Alder"),
    make_property("p2", "2025-03-01", "2026-06-30", "Birch", deleted_at=None),
    make_property(
        "p3", "2025-06-01", "2026-12-31", "Cedar", deleted_at="2025-12-01 00:00:00"
    ),
]
ROOMS = [
    make_room("a1", "p1"),
    make_room("a2", "p1"),
    make_room("b1", "p2", deleted_at="2025-12-31 00:00:00"),
    make_room("b2", "p2"),
    make_room("c1", "p3"),
    make_room("c2", "p3"),
]
TENANCIES = [
    make_tenancy("t01", "a1", "2025-01-10", "2025-03-15"),
    make_tenancy("t02", "a1", "2025-03-15", "2025-06-30"),
    make_tenancy("t03", "a1", "2025-07-15", "2025-12-31"),
    make_tenancy("t04", "a2", "2025-02-01", "2025-05-01"),
    make_tenancy("t05", "a2", "2025-05-01", "2025-09-30"),
    make_tenancy("t06", "a2", "2025-10-10", "2026-04-15"),
    make_tenancy("t07", "b1", "2025-03-10", "2025-06-01"),
    make_tenancy("t08", "b1", "2025-06-05", "2025-10-15"),
    make_tenancy("t09", "b1", "2025-11-01", "2026-02-28"),
    make_tenancy("t10", "b2", "2025-04-01", "2025-07-01"),
    make_tenancy("t11", "b2", "2025-06-25", "2025-12-01"),
    make_tenancy("t12", "b2", "2026-01-01", "2026-04-30"),
    make_tenancy("t13", "c1", "2025-06-10", "2025-09-01"),
    make_tenancy("t14", "c1", "2025-09-10", "2025-11-30"),
    make_tenancy("t15", "c2", "2025-07-01", "2025-07-15", status="cancelled"),
    make_tenancy("t16", "c2", "2025-07-05", "2026-01-31"),
]

# Per property: (first month in 2025, occupied room-days by month, available room-days by month).
MONTHS = {
    "ALDER": (
        1,
        [22, 56, 62, 60, 62, 59, 48, 62, 59, 53, 60, 61, 31, 28, 31],
        [62, 56, 62, 60, 62, 60, 62, 62, 60, 62, 60, 62, 62, 56, 62],
    ),
    "BIRCH": (
        3,
        [22, 60, 62, 56, 62, 62, 60, 45, 60, 30, 31, 28, 31, 29, 0, 0],
        [62, 60, 62, 60, 62, 62, 60, 62, 60, 61, 31, 28, 31, 30, 31, 30],
    ),
    "CEDAR": (6, [21, 58, 62, 51, 62, 59], [60, 62, 62, 60, 62, 60]),
}
EXPECTED_MONTHLY = [
    (
        name,
        f"{2025 + month // 12}-{month % 12 + 1:02}-01",
        available_days,
        occupied_days,
        round(occupied_days / available_days, 4),
    )
    for name, (first_month, occupied, available) in MONTHS.items()
    for month, (occupied_days, available_days) in enumerate(
        zip(occupied, available, strict=True), start=first_month - 1
    )
]
EXPECTED_OVERALL = [
    ("CEDAR", 366, 313, 0.8552),
    ("ALDER", 910, 754, 0.8286),
    ("BIRCH", 792, 638, 0.8056),
]
EXPECTED_OVERLAPS = [("t10", "t11", 6), ("t15", "t16", 10)]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    folder = tmp_path_factory.mktemp("sample") / "export"
    return write_export(folder, properties=PROPERTIES, rooms=ROOMS, tenancies=TENANCIES)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("sample")
    return write_tables(
        folder, raw_properties=PROPERTIES, raw_rooms=ROOMS, raw_tenancies=TENANCIES
    )


def test_full_refresh(warehouse, export):
    monthly = full_refresh(warehouse, export).collect()
    assert [
        (name, str(month), *metrics) for name, month, *metrics in monthly
    ] == EXPECTED_MONTHLY
    assert collect_rows(warehouse.read(OVERALL)) == sorted(EXPECTED_OVERALL)
    fact_counts_df = warehouse.read(FACTS).groupBy("property_name").count()
    assert collect_rows(fact_counts_df) == [("ALDER", 6), ("BIRCH", 6), ("CEDAR", 4)]


def test_strict_refresh_builds_same_marts_and_reports_overlaps(
    warehouse, export, caplog
):
    assert strict_refresh(warehouse, export).collect() == EXPECTED_OVERALL
    assert collect_rows(warehouse.read(MONTHLY)) == EXPECTED_MONTHLY
    assert collect_rows(warehouse.read(OVERLAPS), "nights", "peak_tenancies") == [
        (6, 2)
    ]
    strict_refresh(warehouse, export, overlapping_tenancies)
    assert (
        collect_rows(warehouse.read(OVERLAPS), "tenancy_a", "tenancy_b", "overlap_days")
        == EXPECTED_OVERLAPS
    )
    assert "Found 2 overlaps of tenancies" in caplog.text


@pytest.mark.parametrize(
    ("query", "days"),
    [
        (models.dim_date, 730),
        (models.daily_spine_live, 546),
        (models.daily_availability, 2068),
        (models.daily_occupancy, 1839),
    ],
)
def test_day_counts(spark, data_dir, query, days):
    assert query(spark, data_dir).count() == days


@pytest.mark.parametrize(
    ("query", "findings"),
    [
        (quality.qc_cancelled_overlaps, [("c2", "t15", "t16", 10)]),
        (quality.qc_deleted_during_lease, [("p3", "2025-12-01", "2026-12-31", 396)]),
        (
            quality.qc_stays_past_deletion,
            [("t09", "b1", "2025-12-31", 59), ("t16", "c2", "2025-12-01", 61)],
        ),
        (quality.qc_stays_outside_lease, [("t06", "a2", "p1", 0, 14)]),
        (
            cancellation_rate,
            [("ALDER", 6, 0, 0.0), ("BIRCH", 6, 0, 0.0), ("CEDAR", 4, 1, 0.25)],
        ),
    ],
)
def test_quality_and_analytics_queries_return_expected_rows(
    spark, data_dir, query, findings
):
    assert collect_rows(query(spark, data_dir)) == findings


def test_chart_series_is_zero_when_vacant_and_null_after_property_closes(
    spark, data_dir
):
    *_, last_month = occupancy_chart_series(spark, data_dir).collect()
    assert last_month[1:] == (
        "ALDER",
        None,
        "BIRCH",
        0.0,
        "CEDAR",
        None,
        None,
        None,
        None,
        None,
    )
