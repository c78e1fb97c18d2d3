"""Tests for batch-updated tables and scratch storage."""

import re

import pytest

from roomledger.entities import TENANCIES
from roomledger.operators.frames import input_bytes
from roomledger.sources import batch_tables, scratch
from roomledger.sources.batch_tables import AppendTable, KeyedTable
from roomledger.sources.replay import split_log
from roomledger.sources.tables import read_log
from tests.comparing import get_physical_plan, collect_rows
from tests.scaling import as_if_large


def test_keyed_table_reads_are_consistent_across_snapshots(
    spark, warehouse, monkeypatch
):
    def create_df(*rows):
        return spark.createDataFrame(list(rows), "key STRING, value INT")

    monkeypatch.setattr(batch_tables, "BATCHES_PER_SNAPSHOT", 2)
    table = KeyedTable(
        warehouse,
        "test.keyed",
        ["key"],
        create_df(("a", 0), ("a", 0), ("b", 0), ("c", 0)),
    )
    table.replace(
        1, create_df(("b", 1), ("b", 1)), clearing=create_df(("b", 0), ("c", 0))
    )
    table.replace(2, create_df(("d", 2)))
    table.replace(3, create_df(("c", 3)), clearing=create_df(("d", 2)))
    table.replace(3, create_df(("a", 99)))

    reopened = KeyedTable(warehouse, "test.keyed", ["key"], create_df())
    assert collect_rows(reopened.read()) == [
        ("a", 0),
        ("a", 0),
        ("b", 1),
        ("b", 1),
        ("c", 3),
    ]
    assert collect_rows(reopened.read(through=1)) == [
        ("a", 0),
        ("a", 0),
        ("b", 1),
        ("b", 1),
    ]
    assert collect_rows(reopened.changed_after(1)) == [("c", 3)]


def test_lookup_scans_once_and_shuffles_only_lookup_keys(spark, warehouse):
    initial_df = spark.range(1000).selectExpr("string(id) AS key", "id AS value")
    with as_if_large(spark):
        table = KeyedTable(warehouse, "test.keyed", ["key"], initial_df)
        table.replace(
            1, initial_df.where("value = 7").withColumn("value", -initial_df.value)
        )
        result_df = table.lookup(
            spark.createDataFrame([("7",), ("7",), ("8",), ("none",)], "key STRING")
        )
        assert collect_rows(result_df) == [("7", -7), ("8", 8)]
        plan = get_physical_plan(result_df)
    assert plan.count("Bucketed: true") == plan.count("ReadSchema") == 1
    assert not any(
        "value" in columns for columns in re.findall(r"Exchange\nInput.*", plan)
    )
    assert "Exchange" not in get_physical_plan(table.read())
    assert not spark.catalog.listTables()


def test_backlog_is_split_into_batches_by_size(spark, tiny_dir):
    log_df = read_log(spark, tiny_dir, TENANCIES)
    sizes = [
        batch.count()
        for batch in split_log(log_df, batch_bytes=input_bytes(log_df) // 5 + 1)
    ]
    assert (
        len(sizes) == 5
        and sum(sizes) == log_df.count()
        and max(sizes) < 1.2 * min(sizes)
    )


def test_append_table_deduplicates_batches_and_updates(spark, warehouse):
    def create_updates_df(*ids):
        return spark.createDataFrame(
            [(update_id,) for update_id in ids], "update_id BIGINT"
        )

    table = AppendTable(warehouse, "test.appended", create_updates_df())
    table.append_unseen(1, create_updates_df(5, 5, 6))
    table.append(1, create_updates_df(7))
    table.append_unseen(2, create_updates_df(1, 6))
    assert collect_rows(table.read()) == [(1,), (5,), (6,)]


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "theirs").mkdir()
    conf = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, name, default=None: conf.get(name, default)
    )
    unscoped_df = scratch.checkpoint_to_parquet(spark.range(3))
    with scratch.scratch_scope(spark):
        assert scratch.checkpoint_to_parquet(spark.range(5)).count() == 5
        assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 2
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
