"""Tests for reopening a warehouse and expiring old data. The malformed records are synthetic."""

import subprocess
import sys
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import roomledger
from roomledger.cli import main
from roomledger.models import queries as models
from roomledger.models.relations import FACTS
from roomledger.plans import queries, refresh
from roomledger.plans.loading import ExportRejected
from roomledger.sources.warehouse import Warehouse
from tests.comparing import collect_rows
from tests.estates import write_export
from tests.test_loading import ESTATE, SMALLER_ESTATE, read_stored_relations


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder.removeprefix("file:")).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def worn(spark, tmp_path_factory):
    """Return a warehouse with one superseded export, one rejected export, and one refresh that failed midway."""
    folder = tmp_path_factory.mktemp("worn")
    warehouse = Warehouse(spark, "worn", str(folder / "warehouse"))
    full_export = write_export(folder / "whole", **ESTATE)
    refresh.full_refresh(warehouse, full_export)
    refresh.full_refresh(warehouse, write_export(folder / "smaller", **SMALLER_ESTATE))
    with pytest.raises(ExportRejected):
        refresh.full_refresh(
            warehouse,
            write_export(folder / "bad", **ESTATE | {"properties": ["cut off"]}),
        )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="lost"
    ):
        failing_col = F.raise_error("lost").cast("string")
        patch.setattr(
            refresh,
            "tenancy_facts",
            lambda estate: estate.tenancies.withColumn("id", failing_col),
        )
        refresh.full_refresh(warehouse, full_export)
    return warehouse


def test_reader_sees_only_last_successful_refresh_and_modifies_no_files(spark, worn):
    mtimes_before = get_file_mtimes(worn.location)
    with closing(Warehouse.open(spark, worn.location, keep_name=False)) as reader:
        actual = read_stored_relations(reader)
    assert (
        len(actual) == 10
        and len(actual["raw.rooms"])
        == len(actual["staging.stg_tenancies"])
        == len(actual[FACTS])
        == 1
    )
    assert actual == read_stored_relations(worn)
    assert get_file_mtimes(worn.location) == mtimes_before


def test_new_process_can_query_marts_by_name(worn):
    sql = "SELECT id || ' in ' || property_name FROM worn_marts.fd_tenancies JOIN worn_staging.stg_tenancies USING (id)"
    command = [
        sys.executable,
        "-m",
        "roomledger",
        "query",
        sql,
        "--warehouse",
        worn.location,
    ]
    root = Path(roomledger.__file__).parents[1]
    stdout = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=300, check=True
    ).stdout
    assert "t1 in ALDER HOUSE" in stdout and "t2" not in stdout


def test_open_raises_on_empty_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path))


def test_expire_removes_only_unused_files_from_its_own_run(spark, worn, capsys):
    before = read_stored_relations(worn)
    unused_dirs = worn.unused_folders("raw.rooms")
    assert main(["unused", "--warehouse", worn.location]) == 0
    assert len(unused_dirs) == 3 and set(unused_dirs) < set(
        capsys.readouterr().out.split()
    )
    replaced_dir = Path(unused_dirs[0].removeprefix("file:"))
    external_files = [
        replaced_dir / "part-theirs.parquet",
        replaced_dir.with_name("20200101T000000-theirs") / "part-0.parquet",
    ]
    for path in external_files:
        path.parent.mkdir(exist_ok=True)
        path.write_text("not written by the warehouse")

    sizes = {
        path: path.stat().st_size
        for path in get_file_mtimes(worn.location)
        if path.suffix != ".crc"
    }
    assert not Warehouse(spark, "worn", worn.location).expire()
    freed_bytes = worn.expire()
    assert (
        freed_bytes.total()
        == sum(size for path, size in sizes.items() if not path.exists())
        > 0
    )
    assert (
        all(path.exists() for path in external_files)
        and list(replaced_dir.iterdir()) == external_files[:1]
    )
    assert not any(
        worn.unused_folders(relation) for relation in before if relation != "raw.rooms"
    )
    assert read_stored_relations(worn) == before
    assert not worn.expire()


def test_expire_leaves_only_current_rows_in_storage(spark, messy_dir, empty_dir):
    storage_stats = queries.expire_replaced_data(spark, messy_dir).collect()
    assert len(storage_stats) == 7
    assert all(
        row.rows_on_storage == row.row_count > 0 and row.freed_bytes > 0
        for row in storage_stats
    )
    assert queries.expire_replaced_data(spark, empty_dir).isEmpty()


def test_reopened_table_preserves_date_partitions(spark, warehouse, messy_dir):
    quarantined_rows = collect_rows(
        queries.load_with_quarantine(spark, messy_dir, warehouse),
        "line_id",
        "export_date",
    )
    with closing(Warehouse.open(spark, warehouse.location, keep_name=False)) as reader:
        assert (
            collect_rows(reader.read("raw.quarantine"), "line_id", "export_date")
            == quarantined_rows
        )


def test_job_without_warehouse_leaves_catalog_unchanged(spark, tiny_dir):
    namespaces = collect_rows(spark.sql("SHOW NAMESPACES"))
    results = [models.stg_rooms(spark, tiny_dir), models.dim_date(spark, tiny_dir)]
    assert collect_rows(spark.sql("SHOW NAMESPACES")) == namespaces
    assert not any(result.isEmpty() for result in results)
