"""Test that bucket counts scale with table size, so the data each task holds or reads stays bounded."""

from math import ceil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from roomledger.sources import buckets
from roomledger.sources.batch_tables import KeyedTable
from roomledger.streaming import queries as streaming
from tests.comparing import get_physical_plan, collect_rows
from tests.estates import make_log_entry, make_tenancy

STAYS = [
    make_tenancy(f"t{i}", f"r{i}", "2025-03-01", "2025-03-05") for i in range(2400)
]


def patch_bucket_bytes(monkeypatch, data_dir, table_name, num_buckets):
    monkeypatch.setattr(
        buckets,
        "BUCKET_BYTES",
        ceil(Path(data_dir, f"{table_name}.parquet").stat().st_size / num_buckets),
    )


def rows_per_bucket(warehouse, relation):
    snapshot = max(
        Path(warehouse.folder(relation).removeprefix("file:")).glob("snapshot-*")
    )
    return [pq.read_metadata(file).num_rows for file in snapshot.glob("*.parquet")]


def max_rows_per_file(warehouse, relation):
    files = Path(warehouse.folder(relation).removeprefix("file:")).glob("*/*.parquet")
    return max(pq.read_metadata(file).num_rows for file in files)


@pytest.fixture
def large_dir(tables, monkeypatch):
    """Return a data directory whose tenancies fill 24 buckets, three times the shuffle partition count."""
    updates = [
        make_log_entry(i, make_tenancy(f"t{i}", "r7", "2025-03-04", "2025-03-09"))
        for i in (1, 2)
    ]
    data_dir = tables(raw_tenancies=STAYS, tenancy_updates=updates)
    patch_bucket_bytes(monkeypatch, data_dir, "raw_tenancies", 24)
    return data_dir


@pytest.mark.parametrize("megabytes", [500, 3000, 100_000])
def test_bucket_size_is_bounded_regardless_of_table_size(spark, monkeypatch, megabytes):
    monkeypatch.setattr(buckets, "input_bytes", lambda _: megabytes * 2**20)
    assert megabytes / buckets.estimate_bucket_count(spark.range(1)) <= 16


def test_hot_room_alerts_are_written_to_small_buckets(
    spark, warehouse, tables, monkeypatch
):
    overlapping_stays = [
        make_tenancy(f"t{i}", "r1", "2025-03-01", "2025-03-05") for i in range(600)
    ]
    data_dir = tables(
        raw_tenancies=overlapping_stays,
        tenancy_updates=[
            make_log_entry(*entry) for entry in enumerate(overlapping_stays)
        ],
    )
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 12 * 1024)
    alerts = streaming.stream_double_bookings(spark, data_dir, warehouse)
    assert alerts.count() == alerts.distinct().count() == 600 * 599 // 2
    assert max_rows_per_file(warehouse, "double_bookings.alerts_by_party") < 30_000


def test_large_lookup_in_small_table_uses_more_partitions(spark, warehouse, large_dir):
    small_df = spark.createDataFrame(
        [("t1",), ("t1",), ("t2",), ("unwanted",)], "_id STRING"
    )
    table = KeyedTable(warehouse, "test.keyed", ["_id"], small_df)
    matched_df = table.lookup(spark.read.parquet(f"{large_dir}/raw_tenancies.parquet"))
    assert collect_rows(matched_df) == [("t1",), ("t1",), ("t2",)]
    assert matched_df.rdd.getNumPartitions() == 24


def test_crash_between_large_batch_and_snapshot_loses_no_data(
    spark, warehouse, large_dir
):
    small_df = spark.createDataFrame(
        [("t1", "old"), ("gone", "old"), ("kept", "old")], "_id STRING, room_id STRING"
    )
    large_df = spark.read.parquet(f"{large_dir}/raw_tenancies.parquet").select(
        small_df.columns
    )
    KeyedTable(warehouse, "test.keyed", ["_id"], small_df).replace(
        1, large_df, clearing=small_df.where("_id = 'gone'")
    )
    assert max_rows_per_file(warehouse, "test.keyed") < 150
    max(
        Path(warehouse.folder("test.keyed").removeprefix("file:")).glob(
            "snapshot-*/_SUCCESS"
        )
    ).unlink()

    reopened = KeyedTable(warehouse, "test.keyed", ["_id"], small_df)
    expected = sorted(
        [("kept", "old"), *((row["_id"], row["room_id"]) for row in STAYS)]
    )
    assert sorted(collect_rows(reopened.read())) == expected
    assert collect_rows(reopened.lookup(small_df)) == [("kept", "old"), ("t1", "r1")]
    reopened.replace(1, large_df)
    assert sorted(collect_rows(reopened.read())) == expected
    assert "Exchange" not in get_physical_plan(reopened.read())
