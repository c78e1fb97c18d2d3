"""Builders for small test datasets. All names, ids and malformed values are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roomledger.entities import ENTITIES, PROPERTIES, ROOMS, TENANCIES, Entity

DEFAULT_UPDATED_AT = "2025-01-01T00:00:00Z"
EXPORT_DAYS = [
    date(2025, 9, 30),
    date(2025, 10, 31),
    date(2025, 11, 30),
    date(2025, 12, 31),
]


def make_property(id, start, end, name="Alder House", **overrides) -> dict:
    dates = {
        "lease_start_date": start,
        "lease_end_date": end,
        "updated_at": DEFAULT_UPDATED_AT,
    }
    return {"_id": id, "name": name, "city": "Eastmere"} | dates | overrides


def make_room(id, property_id, **overrides) -> dict:
    return {
        "_id": id,
        "property_id": property_id,
        "room_number": "1",
        "type": "single",
        "updated_at": DEFAULT_UPDATED_AT,
    } | overrides


def make_tenancy(id, room_id, check_in, check_out, **overrides) -> dict:
    dates = {
        "check_in_date": check_in,
        "check_out_date": check_out,
        "updated_at": DEFAULT_UPDATED_AT,
    }
    return (
        {"_id": id, "room_id": room_id, "tenant_id": "u1", "status": "active"}
        | dates
        | overrides
    )


def make_log_entry(
    update_id: int, document: dict, logged_at: str = "2026-01-05T12:00:00Z"
) -> dict:
    return {
        "update_id": update_id,
        "logged_at": datetime.fromisoformat(logged_at),
    } | document


def to_export_line(entity: Entity, document: dict) -> str:
    """Serialize a document as a JSON line in the application's export format."""
    column_to_key = dict(zip(entity.columns, entity.keys))
    return json.dumps(
        {column_to_key.get(column, column): value for column, value in document.items()}
    )


def make_archive(*lines: tuple[date, str, str]) -> list[dict]:
    """Build export_lines rows from (export date, file name, text) tuples."""
    columns = ("line_id", "export_date", "file_name", "line_text")
    return [dict(zip(columns, (line_id, *line))) for line_id, line in enumerate(lines)]


def write_export(folder: Path, **documents: list[dict | str]) -> str:
    """Write an export folder. Strings are written verbatim, and files have no trailing newline."""
    folder.mkdir(parents=True)
    for entity in ENTITIES:
        if entity.name in documents:
            lines = (
                line if isinstance(line, str) else to_export_line(entity, line)
                for line in documents[entity.name]
            )
            (folder / entity.file_name).write_text("\n".join(lines), encoding="utf-8")
    return str(folder)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all seven tables to a data folder as Parquet. Omitted tables are written empty."""
    string_type = pa.string()
    export_schema = {
        "line_id": pa.int64(),
        "export_date": pa.date32(),
        "file_name": string_type,
        "line_text": string_type,
    }
    schemas = {"export_lines": export_schema}
    for entity in ENTITIES:
        schemas[entity.raw_table] = dict.fromkeys(entity.columns, string_type)
        log_fields = {"update_id": pa.int64(), "logged_at": pa.timestamp("us", "UTC")}
        schemas[entity.log_table] = log_fields | schemas[entity.raw_table]
    assert tables.keys() <= schemas.keys()
    for name, schema in schemas.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


class _MessyDataGenerator(random.Random):
    """Generate random documents with low-cardinality ids and timestamps, so duplicates, ties and conflicts are common."""

    unreadable = [
        None,
        "",
        "n/a",
        "2025",
        "2025-05",
        "2025-02-30",
        "2025-05-17 tbc",
        "2025-05-17T24:00:00Z",
    ]
    times = [
        "",
        "T00:00:00Z",
        " 09:00:00",
        "T09:00:00.250Z",
        "T18:00:00+09:00",
        "T23:30:00-05:00",
    ]
    dirt = 0.06

    def date_text(self, day: date) -> str | None:
        return (
            self.choice(self.unreadable)
            if self.random() < self.dirt
            else f"{day}{self.choice(self.times)}"
        )

    def day(self, start_date: str, days: int, step: int = 1) -> date:
        return date.fromisoformat(start_date) + timedelta(self.randrange(0, days, step))

    def link(self, prefix: str, num_ids: int) -> str | None:
        return self.choices(
            [None, "gone", f"{prefix}0", f"{prefix}{self.randrange(num_ids)}"],
            [1, 1, 8, 15],
        )[0]

    def document(self, entity: Entity) -> dict:
        updated = {"updated_at": self.date_text(self.day("2026-01-03", 4))}
        deleted = {
            "deleted_at": (
                self.date_text(self.day("2024-06-01", 800))
                if self.random() < 0.3
                else None
            )
        }
        if entity is PROPERTIES:
            start = self.day("2024-01-01", 600)
            end = start + timedelta(self.choice([-9, 0, 45, 400, 700, 900]))
            name = self.choice(
                [
                    "Alder",
                    "ALDER",
                    "alder ",
                    "Birch",
                    "Cédar",
                    "Дуб",
                    "榆",
                    "Elm",
                    "Fir",
                    "",
                    None,
                ]
            )
            city = self.choice(["Eastmere", "eastmere", "Westmere", None])
            dates = self.date_text(start), self.date_text(end)
            return make_property(
                f"p{self.randrange(14)}", *dates, name, city=city, **updated, **deleted
            )
        if entity is ROOMS:
            attributes = {
                "type": self.choice(["pod", "POD", "loft", "", None]),
                "room_number": self.choice(["7", None]),
            }
            return make_room(
                f"r{self.randrange(30)}",
                self.link("p", 13),
                **attributes,
                **updated,
                **deleted,
            )
        check_in = self.day("2024-10-01", 560, step=7)
        check_out = check_in + timedelta(
            self.choice([-3, 0, 1, 2, 7, 7, 7, 14, 35, 140])
        )
        status = self.choice(
            ["active"] * 6 + ["cancelled", "Cancelled", "canceled", " cancelled", None]
        )
        dates = self.date_text(check_in), self.date_text(check_out)
        overrides = {"tenant_id": self.link("u", 25), "status": status} | updated
        return make_tenancy(
            f"t{self.randrange(350)}", self.link("r", 28), *dates, **overrides
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        return self.sample(rows, len(rows))

    def log(self, entity: Entity, size: int) -> list[dict]:
        rows = []
        for update_id in self.sample(range(10 * size), size):
            logged_at = datetime(2026, 1, 3, tzinfo=UTC) + timedelta(
                self.randrange(40), hours=self.choice([0, 1, 10])
            )
            rows.append(
                make_log_entry(update_id, self.document(entity), logged_at.isoformat())
            )
        return self.with_copies(rows)

    def exports(self, sizes: dict[Entity, int]) -> list[dict]:
        """Generate four exports: one clean, one with malformed lines, one with unparseable dates, one with both."""
        lines = []
        for entity, size in sizes.items():
            documents = []
            for day, invalid_date_rate, malformed in zip(
                EXPORT_DAYS, (0, 0, 0.06, 0.06), (False, True, False, True)
            ):
                self.dirt = invalid_date_rate
                documents = documents[size // 4 :]
                documents += [
                    self.document(entity) for _ in range(size - len(documents))
                ]
                extra_fields = [
                    {},
                    {},
                    {"legacyID": 5},
                    {"legacyID": "L5"},
                    {"sync": {"status": "x"}, "tags": [True]},
                ]
                texts = [
                    to_export_line(entity, document | self.choice(extra_fields))
                    for document in documents
                ]
                texts += [
                    "",
                    " \t",
                    '{"notice": "resumed", "ok": false, "room_number": 12}',
                ]
                texts += [
                    texts[0][:25],
                    "not json",
                    "[{}]",
                    "7",
                    texts[1] + " x",
                    texts[2] * 2,
                ] * malformed
                lines += [
                    (day, entity.file_name, text) for text in self.with_copies(texts)
                ]
        return make_archive(
            *lines,
            (EXPORT_DAYS[2], "notes.txt", "ignore me"),
            (EXPORT_DAYS[2], "notes.txt", '{"a": 1}'),
        )


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all seven tables with nulls, unparseable dates, duplicate rows and ids, and skewed keys."""
    generator, tables = _MessyDataGenerator(seed), {}
    sizes = {PROPERTIES: 18, ROOMS: 45, TENANCIES: 500}
    for entity, size in sizes.items():
        tables[entity.raw_table] = generator.with_copies(
            [generator.document(entity) for _ in range(size)]
        )
        tables[entity.log_table] = generator.log(entity, size)
    # Give the longest lease to a soft-deleted property so that the two calendars differ.
    tables["raw_properties"].append(
        make_property(
            "p0", "2023-11-20", "2028-06-30", "Birch", deleted_at="2028-06-01"
        )
    )
    return tables | {
        "export_lines": generator.exports({PROPERTIES: 12, ROOMS: 24, TENANCIES: 120})
    }
