"""Test that work for a hot key (at least a third of all rows) is distributed across tasks or skipped."""

import random
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import functions as F

from roomledger.analytics import tenants
from roomledger.entities import TENANCIES
from roomledger.history.incremental import IncrementalMart
from roomledger.models.staging import read_staged
from roomledger.models.tenancies import get_tenant_stays
from roomledger.sources.tables import read_logs, read_raw_tables
from tests.comparing import collect_rows
from tests.estates import make_property, make_log_entry, make_room, make_tenancy
from tests.scaling import with_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def day(offset):
    return str(date(2025, 1, 1) + timedelta(offset))


def test_tenancy_update_in_large_property_changes_only_affected_rooms(
    spark, warehouse, tables
):
    data_dir = tables(
        raw_properties=[make_property("campus", "2025-01-01", "2025-03-31")],
        raw_rooms=[make_room(f"r{i}", "campus") for i in range(100)],
        raw_tenancies=[
            make_tenancy(f"t{i}", f"r{i}", "2025-01-01", "2025-01-11")
            for i in range(100)
        ],
        tenancy_updates=[
            make_log_entry(1, make_tenancy("t3", "r7", "2025-01-09", "2025-02-03"))
        ],
        property_updates=[
            make_log_entry(
                1, make_property("campus", "2025-01-01", "2025-03-31", city="Westmere")
            )
        ],
    )
    job = IncrementalMart(warehouse, read_raw_tables(spark, data_dir))
    job.apply(read_logs(spark, data_dir))
    assert set(collect_rows(job.mart.timelines.changes_after(0), "room_id")) == {
        ("r3",),
        ("r7",),
    }
    assert collect_rows(
        job.mart.cells.changed_after(0),
        "month",
        "available_room_days",
        "occupied_room_days",
    ) == [
        ("2025-01-01", 3100, 1000 - 10 + 21),
        ("2025-02-01", 2800, 2),
    ]


def test_hot_tenant_edges_are_pruned_across_multiple_partitions(spark, tables):
    rng = random.Random(1)
    start_offsets = [rng.randrange(600) for _ in range(6000)]
    stays = [
        make_tenancy(f"t{i}", None, day(start), day(start + rng.randint(1, 30)))
        for i, start in enumerate(start_offsets)
    ]
    edges_df = get_tenant_stays(
        read_staged(spark, tables(raw_tenancies=stays), TENANCIES)
    )
    with with_settings(spark, NO_COALESCE_CONF):
        rows_per_partition = Counter(
            tenants.build_block_forests(edges_df)
            .select(F.spark_partition_id())
            .collect()
        )
    assert len(rows_per_partition) >= 6 and rows_per_partition.total() < 2 * 600
