"""Test loading exports and publishing tables. The malformed lines are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from roomledger.entities import ENTITIES, ROOMS
from roomledger.models.relations import FACTS, MONTHLY
from roomledger.plans import queries, refresh
from roomledger.plans.loading import ExportRejected, load_export
from roomledger.sources.exports import list_exports, parse_documents, restore_files
from roomledger.sources.replay import read_export_stream
from roomledger.sources.warehouse import Warehouse
from roomledger.streaming.ingest import ExportIngest
from tests.comparing import collect_rows
from tests.estates import (
    EXPORT_DAYS,
    make_archive,
    make_property,
    make_room,
    make_tenancy,
    write_export,
)

FIRST, SECOND, *_ = EXPORT_DAYS
ESTATE = {
    "properties": [make_property("p1", "2025-01-01", "2025-01-31")],
    "rooms": [make_room("r1", "p1"), make_room("r2", "p1")],
    "tenancies": [
        make_tenancy("t1", "r1", "2025-01-01", "2025-01-11"),
        make_tenancy("t2", "r2", "2025-01-01", "2025-01-02"),
    ],
}
SMALLER_ESTATE = {name: documents[:1] for name, documents in ESTATE.items()}


def parsed(spark, lines):
    return parse_documents(
        spark.createDataFrame([(line,) for line in lines], "line_text STRING"), ROOMS
    )


def read_stored_relations(warehouse):
    relations = (
        *(entity.raw_relation for entity in ENTITIES),
        *refresh.BUILT_RELATIONS,
    )
    return {
        name: collect_rows(warehouse.read(name))
        for name in relations
        if warehouse.stored_as(name)
    }


def test_line_must_contain_exactly_one_json_object(spark):
    lines = [
        '{"_id": "r1"',
        '{"_id": "r1"} junk',
        '{"_id": "r1"}{"_id": "r2"}',
        '{"_id": "r1"},{"_id": "r2"}',
        '{"_id": "r1"},{"_id": "r2"}]',
        '{"_id": "r1",}',
        '{"_id": NaN}',
        '{"_id": 1.0, 2.0: "r1"}',
        '{"_id": 01.5}',
        '{"_id": 1.5.2}',
        '{"_id": 1.}',
        "{'_id': 'r1'}",
        '[{"_id": "r1"}]',
        '"r1"',
        '""',
        "null",
        "[]",
        "7",
        "plain text",
    ]
    assert parsed(spark, lines).select("line_text", "malformed").collect() == [
        (line, True) for line in lines
    ]


def test_values_load_as_strings_and_blank_lines_are_skipped(spark):
    expected_by_line = {
        '{"room_number": 114}': "114",
        '{"room_number": 1.5}': "1.5",
        '{"room_number": 3.10}': "3.10",
        '{"room_number":12345678.5}': "12345678.5",
        '{"room_number": -0}': "-0",
        '{"room_number": 0.12345678901234567890123}': "0.12345678901234567890123",
        r'{"type": "\\", "a": 1, "room_number": 1e3 }': "1e3",
        r'{"room_number": "\": 1.50, 2.0", "a": 2.0}': '": 1.50, 2.0',
        '{"room_number": [1.50,"2.50",-3E+2]}': '[1.50,"2.50",-3E+2]',
        '{"a": "' + r"\" 1.0" * 20_000 + '", "room_number": 1.0}': "1.0",
        '{"room_number": true}': "true",
        '{"room_number": {"wing":[1,"b"]}}': '{"wing":[1,"b"]}',
        r'{"room_number": "é \"7\""}': 'é "7"',
        ' {"room_number": " "}\r': " ",
        '{"room_number": null}': None,
        '{"Room_Number": "1", "extra": {"room_number": "2"}}': None,
        "{}": None,
    }
    documents = parsed(spark, ["", " \t\r", *expected_by_line]).select(
        "room_number", "malformed"
    )
    assert documents.collect() == [
        (room_number, False) for room_number in expected_by_line.values()
    ]


def test_reload_overwrites_tables_and_views_reflect_new_data(warehouse, tmp_path):
    refresh.full_refresh(warehouse, write_export(tmp_path / "first", **ESTATE))
    load_export(
        warehouse, write_export(tmp_path / "second", rooms=[make_room("r9", "p1")])
    )
    assert collect_rows(warehouse.read("staging.stg_rooms"), "id", "deleted_at") == [
        ("r9", None)
    ]
    assert warehouse.read("staging.stg_tenancies").isEmpty()


@pytest.mark.parametrize(
    ("job", "bad_line"),
    [
        (refresh.full_refresh, '{"_id": "t9", "roomId'),
        (refresh.strict_refresh, make_tenancy("t9", "r1", "2025", None)),
    ],
)
def test_rejected_export_leaves_warehouse_unchanged(warehouse, tmp_path, job, bad_line):
    job(warehouse, write_export(tmp_path / "good", **ESTATE))
    before = read_stored_relations(warehouse)
    with pytest.raises(ExportRejected, match="tenancies.jsonl"):
        job(
            warehouse,
            write_export(
                tmp_path / "bad", **SMALLER_ESTATE | {"tenancies": [bad_line]}
            ),
        )
    assert read_stored_relations(warehouse) == before


def test_missing_export_directory_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_export(warehouse, str(tmp_path / "nowhere"))


def test_archive_without_valid_export_does_not_truncate_tables(
    spark, warehouse, tables, tmp_path
):
    data_dir = tables(export_lines=make_archive((FIRST, "rooms.jsonl", "cut off")))
    assert queries.load_raw_exports(spark, data_dir).isEmpty()
    load_export(warehouse, write_export(tmp_path / "good", **ESTATE))
    with pytest.raises(ExportRejected):
        queries.load_raw_exports(spark, data_dir, warehouse)
    assert warehouse.read("raw.rooms").count() == 2


def test_refresh_can_be_retried_after_partial_failure(warehouse, tmp_path, monkeypatch):
    refresh.full_refresh(warehouse, write_export(tmp_path / "first", **ESTATE))
    second_export_dir = write_export(tmp_path / "second", **SMALLER_ESTATE)
    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="lost"
    ):
        error_expr = F.raise_error("lost").cast("string")
        patch.setattr(
            refresh,
            "tenancy_facts",
            lambda estate: estate.tenancies.withColumn("id", error_expr),
        )
        refresh.full_refresh(warehouse, second_export_dir)
    assert warehouse.read(FACTS).count() == 2

    assert collect_rows(refresh.full_refresh(warehouse, second_export_dir)) == [
        ("ALDER HOUSE", "2025-01-01", 31, 10, 0.3226)
    ]
    assert warehouse.read(FACTS).count() == 1


def test_full_and_strict_refresh_can_alternate_in_same_warehouse(warehouse, tmp_path):
    export_dir = write_export(tmp_path / "export", **ESTATE)
    for job, materialization, foreign_key in [
        (refresh.full_refresh, "view", "property_id"),
        (refresh.strict_refresh, "table", "propertyId"),
        (refresh.full_refresh, "view", "property_id"),
    ]:
        job(warehouse, export_dir)
        assert warehouse.stored_as("staging.stg_rooms") == materialization
        assert foreign_key in warehouse.read("raw.rooms").columns
        assert collect_rows(warehouse.read(MONTHLY), "occupied_room_days") == [(11,)]


def test_reloading_export_overwrites_only_its_own_rows(spark, warehouse, tables):
    def load(*lines):
        data_dir = tables(
            export_lines=make_archive(
                *((export_date, "rooms.jsonl", text) for export_date, text in lines)
            )
        )
        return collect_rows(
            queries.load_with_quarantine(spark, data_dir, warehouse),
            "export_date",
            "reason",
        )

    assert load(
        (FIRST, '{"_id": "r1"}'),
        (FIRST, '{"updatedAt": "n/a"}'),
        (SECOND, '{"_id": "r2"}'),
        (SECOND, '{"_id": "r3", "updatedAt": "n/a"}'),
    ) == [(str(FIRST), "missing_id"), (str(SECOND), "unreadable_date")]
    assert load((SECOND, '{"_id": "r3"}')) == [(str(FIRST), "missing_id")]
    assert collect_rows(warehouse.read("raw.rooms_by_export"), "_id") == [
        ("r1",),
        ("r3",),
    ]


def test_ingest_can_start_before_the_first_export_lands(spark, warehouse, tmp_path):
    lines = make_archive(
        (FIRST, "rooms.jsonl", '{"_id": "r1"}'), (FIRST, "rooms.jsonl", "cut off")
    )
    job = ExportIngest(warehouse)
    stream = job.start(
        read_export_stream(spark, str(tmp_path), files_per_batch=10), every="1 second"
    )
    try:
        restore_files(spark.createDataFrame(lines), str(tmp_path))
        # Wait twice: the first call may return after a trigger that listed the directory just before the files landed.
        stream.processAllAvailable()
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_rows(job.read()) == [(str(FIRST), "rooms.jsonl", 1, 1, 1)]


def test_ingest_reads_plain_files_and_ignores_non_export_paths(
    spark, warehouse, tmp_path
):
    write_export(tmp_path / f"export_date={FIRST}", rooms=ESTATE["rooms"])
    write_export(tmp_path / "export_date=soon", rooms=ESTATE["rooms"])
    (tmp_path / "notes.txt").write_text("not an export")
    assert list(list_exports(spark, str(tmp_path))) == [FIRST]
    counts = ExportIngest(warehouse).catch_up(
        read_export_stream(spark, str(tmp_path), files_per_batch=10)
    )
    assert collect_rows(counts) == [(str(FIRST), "rooms.jsonl", 2, 2, 0)]


def test_inference_detects_new_keys_and_their_types(spark, warehouse, tables):
    lines = make_archive(
        (FIRST, "rooms.jsonl", '{"_id": "r1", "floorArea": 12, "legacyID": 5}'),
        (
            SECOND,
            "rooms.jsonl",
            '{"_id": "r1", "floorArea": 12.5, "legacyID": "L5", "bed.info": {"twin": true}}',
        ),
        (SECOND, "rooms.jsonl", "cut off"),
    )
    schema_df = queries.load_inferred_schema(
        spark, tables(export_lines=lines), warehouse
    )
    latest_schema_df = schema_df.where(F.col("export_date") == SECOND)
    assert collect_rows(
        latest_schema_df,
        "column_name",
        "data_type",
        "filled",
        "row_count",
        "first_export",
    ) == [
        ("_id", "string", 1, 2, str(FIRST)),
        ("_malformed_line", "string", 1, 2, str(SECOND)),
        ("bed.info", "struct<twin:boolean>", 1, 2, str(SECOND)),
        ("floor_area", "double", 1, 2, str(FIRST)),
        ("legacy_id", "string", 1, 2, str(FIRST)),
    ]
    stored_rows = collect_rows(
        warehouse.read("raw.rooms_inferred"),
        "floor_area",
        "legacy_id",
        "_malformed_line",
    )
    assert stored_rows == [
        (None, None, "cut off"),
        (12.0, "5", None),
        (12.5, "L5", None),
    ]


def test_inference_on_empty_input_returns_no_rows(spark, empty_dir):
    assert queries.load_inferred_schema(spark, empty_dir).isEmpty()


def test_replaced_table_version_stays_readable_until_expired(spark, warehouse):
    original_df = warehouse.replace_table("marts.numbers", spark.range(3))
    warehouse.replace_table("marts.numbers", original_df.where("id > 0"))
    (unused_dir,) = warehouse.unused_folders("marts.numbers")
    assert warehouse.read("marts.numbers").count() == 2
    assert original_df.count() == spark.read.parquet(unused_dir).count() == 3


def test_managed_table_is_never_dropped(spark, warehouse):
    warehouse.replace_table("marts.ours", spark.range(1))
    spark.range(3).write.saveAsTable(warehouse.full_name("marts.theirs"))
    with pytest.raises(ValueError, match="managed table"):
        warehouse.replace_view("marts.theirs", "SELECT 1 AS one")
    assert warehouse.read("marts.theirs").count() == 3


def test_warehouse_allows_special_characters_in_path_but_not_name(spark, tmp_path):
    special_path_warehouse = Warehouse(spark, "odd_folder", str(tmp_path / "it's here"))
    assert (
        special_path_warehouse.replace_table("marts.numbers", spark.range(3)).count()
        == 3
    )
    with pytest.raises(ValueError, match="plain identifier"):
        Warehouse(spark, "two words", str(tmp_path))
