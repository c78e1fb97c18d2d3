"""Test schema inference and schema evolution for exports. The malformed lines are synthetic."""

import json
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException

from roomledger.entities import ENTITIES, ROOMS
from roomledger.functions.naming import snake_case
from roomledger.inspection import storage
from roomledger.models.relations import MONTHLY
from roomledger.plans import queries, refresh
from roomledger.plans.loading import ExportRejected
from roomledger.sources import discovery
from roomledger.sources.tables import read_export_lines
from tests.comparing import collect_rows
from tests.estates import (
    EXPORT_DAYS,
    make_archive,
    make_property,
    make_tenancy,
    write_export,
)

FIRST, SECOND, THIRD, _ = EXPORT_DAYS


def create_lines_df(spark, *lines):
    return spark.createDataFrame([(line,) for line in lines], "line_text STRING")


def parse_document(text):
    try:
        parsed = json.loads(text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_scan_infers_types_skips_blank_lines_and_reports_malformed_lines(spark):
    lines_df = create_lines_df(
        spark,
        '{"a": 1, "b": "7", "c": true, "d": [1, 2.5], "e": {"x": 1}, "f": null, "g": {}, "h": {"k": 1, "K": 2}}',
        "\f",
        " \t",
        '{"a": 2, "b": "8", "c": "true", "e": {"y z": "s"}}',
        '{"a": 3',
    )
    parsed_df = discovery.read_with_inferred_schema(lines_df)
    assert parsed_df.dtypes == [
        ("a", "bigint"),
        ("b", "string"),
        ("c", "string"),
        ("d", "array<double>"),
        ("e", "struct<x:bigint,y z:string>"),
        ("f", "string"),
        ("g", "string"),
        ("h", "string"),
        ("_malformed_line", "string"),
    ]
    assert parsed_df.collect() == [
        (1, "7", "true", [1, 2.5], (1, None), None, "{}", '{"k":1,"K":2}', None),
        (2, "8", "true", None, (None, "s"), None, None, None, None),
        (*[None] * 8, '{"a": 3'),
    ]
    with pytest.raises(SparkRuntimeException, match='Malformed line: {"a": 3'):
        discovery.read_with_inferred_schema(lines_df, raise_malformed=True).count()
    assert (
        discovery.read_with_inferred_schema(
            lines_df.limit(4), raise_malformed=True
        ).count()
        == 2
    )


def test_inference_rejects_too_many_distinct_keys(spark, monkeypatch):
    monkeypatch.setattr(discovery, "MOST_KEYS", 2)
    with pytest.raises(discovery.TooManyKeys):
        discovery.read_with_inferred_schema(
            create_lines_df(spark, '{"t1": 1, "t2": 2}', '{"t3": 3}')
        )


@pytest.mark.parametrize(
    ("query", "file_name", "key", "column"),
    [
        (storage.exported_tenancies, "tenancies.jsonl", "roomId", "roomId"),
        (storage.exported_rooms, "rooms.jsonl", "propertyId", "property_id"),
    ],
)
def test_every_line_of_every_export_is_scanned(
    spark, messy_dir, query, file_name, key, column
):
    expected = Counter()
    for _, export_date, source_file, text in read_export_lines(
        spark, messy_dir
    ).collect():
        if source_file == file_name and text.strip():
            document = parse_document(text)
            expected[
                (
                    (export_date, None, text)
                    if document is None
                    else (export_date, document.get(key), None)
                )
            ] += 1
    parsed_df = query(spark, messy_dir)
    assert column in parsed_df.columns
    assert (
        Counter(
            map(
                tuple,
                parsed_df.select("_export_date", column, "_malformed_line").collect(),
            )
        )
        == expected
    )


def test_inference_merges_key_variants_and_avoids_metadata_column_collisions(
    spark, warehouse, tables
):
    lines = make_archive(
        (
            FIRST,
            "rooms.jsonl",
            '{"room_number": 7, "type": "pod", "file_name": "plan.pdf"}',
        ),
        (
            SECOND,
            "rooms.jsonl",
            '{"roomNumber": "7b", "Type": "loft", "export_date": "soon", "_export_date": 1}',
        ),
    )
    schema_df = queries.load_inferred_schema(
        spark, tables(export_lines=lines), warehouse
    )
    assert collect_rows(
        schema_df.where("column_name = 'room_number'"), "export_date", "data_type"
    ) == [
        (str(FIRST), "string"),
        (str(SECOND), "string"),
    ]
    columns = (
        "room_number",
        "type",
        "file_name",
        "export_date",
        "_export_date",
        "_export_date_",
    )
    assert collect_rows(warehouse.read("raw.rooms_inferred"), *columns) == [
        ("7", "pod", "plan.pdf", None, None, str(FIRST)),
        ("7b", "loft", None, "soon", 1, str(SECOND)),
    ]


def test_refresh_loads_new_keys_and_key_variants(warehouse, tmp_path):
    job = partial(refresh.full_refresh, warehouse, new_keys=True)
    estate = {
        "properties": [make_property("p1", "2025-01-01", "2025-01-31")],
        "rooms": [
            '{"_id": "r1", "property_id": "p1", "room_number": 1, "roomNumber": 3.10, "Type": "pod", "a.b`c": 1e3}',
            '{"_id": "r2", "type": "pod", "Type": null, "malformed": true, "file_name": {"n": [0.10]}, "": "x"}',
        ],
        "tenancies": [make_tenancy("t1", "r1", "2025-01-01", "2025-01-11")],
    }
    job(write_export(tmp_path / "good", **estate))
    with pytest.raises(ExportRejected):
        job(write_export(tmp_path / "bad", rooms=['{"other": 1}', "cut off"]))

    rooms = warehouse.read("raw.rooms")
    assert rooms.columns == [*ROOMS.columns, "", "a.b`c", "file_name", "malformed"]
    assert collect_rows(rooms) == [
        ("r1", "p1", "3.10", "pod", None, None, None, "1e3", None, None),
        ("r2", None, None, None, None, None, "x", None, '{"n":[0.10]}', "true"),
    ]
    assert collect_rows(warehouse.read(MONTHLY)) == [
        ("ALDER HOUSE", "2025-01-01", 31, 10, 0.3226)
    ]


def test_refresh_returns_new_key_values_from_latest_valid_export(
    spark, messy_dir, empty_dir
):
    expected = Counter()
    entity_by_file = {entity.file_name: entity for entity in ENTITIES}
    for _, export_date, source_file, text in read_export_lines(
        spark, messy_dir
    ).collect():
        if (
            export_date == THIRD
            and source_file in entity_by_file
            and (document := parse_document(text))
        ):
            for key in document.keys() - entity_by_file[source_file].keys:
                value = document[key]
                serialized = (
                    value
                    if isinstance(value, str)
                    else json.dumps(value, separators=(",", ":"))
                )
                values = (
                    (None, serialized) if serialized[0] in "[{" else (serialized, None)
                )
                expected[
                    entity_by_file[source_file].name,
                    document.get("_id"),
                    snake_case(key),
                    *values,
                ] += 1
    assert (
        expected
        and Counter(
            map(tuple, queries.refresh_with_new_keys(spark, messy_dir).collect())
        )
        == expected
    )
    assert queries.refresh_with_new_keys(spark, empty_dir).isEmpty()
