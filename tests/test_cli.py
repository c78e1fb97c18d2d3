"""Test the CLI using the shared Spark test session."""

import pytest

from roomledger.cli import main
from roomledger.jobs import JOBS
from tests.estates import make_property, make_room, make_tenancy, write_export

pytestmark = pytest.mark.usefixtures("spark")


def test_jobs_command_lists_names_and_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()
    assert "monthly occupancy rate" in descriptions["fm_occupancy_rate"]


def test_refresh_publishes_tables_queryable_with_sql(tmp_path, capsys):
    export_dir = write_export(
        tmp_path / "export",
        properties=[make_property("p1", "2025-01-01", "2025-01-31")],
        rooms=[make_room("r1", "p1")],
        tenancies=[
            make_tenancy("t1", "r1", "2025-01-01", "2025-01-11", updated_at="last week")
        ],
    )
    refresh_args = ["refresh", export_dir, "--warehouse", str(tmp_path / "warehouse")]
    assert (
        main(
            [
                *refresh_args,
                "--sql",
                "SELECT occupancy_rate FROM estate_marts.fsum_occupancy_rate",
            ]
        )
        == 0
    )
    assert "0.3226" in capsys.readouterr().out
    assert main([*refresh_args, "--strict"]) == 1
    assert "unreadable date in the document t1" in capsys.readouterr().err


def test_run_command_writes_all_result_rows(spark, tiny_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "daily_spine_live",
                tiny_dir,
                "--output",
                output_dir,
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert (
        spark.read.csv(output_dir, header=True).count()
        == JOBS["daily_spine_live"](spark, tiny_dir).count()
    )


def test_warehouse_option_is_rejected_when_job_stores_no_tables(
    tiny_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(["run", "room_spells", tiny_dir, "--warehouse", str(tmp_path)])
    assert "stores no tables" in capsys.readouterr().err
