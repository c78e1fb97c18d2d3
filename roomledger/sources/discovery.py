"""Schema inference for JSON Lines: one pass discovers the keys of all documents, and another reads the values.

Keys that map to the same column name share that column. Within a document, the last occurrence takes precedence.
"""

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from roomledger.functions.naming import snake_case
from roomledger.operators.frames import with_pushdown_barrier
from roomledger.sources.json_lines import (
    JSON_MAP_TYPE,
    restore_number_literals,
    with_parsed_document,
    with_outline,
)

MALFORMED_LINE = "_malformed_line"
# Maximum number of distinct keys. Beyond this, the keys are really data, such as IDs, and can't each be a column.
MOST_KEYS = 5_000


class TooManyKeys(ValueError):
    """Raised when the number of distinct top-level keys exceeds ``MOST_KEYS``."""


class Field(NamedTuple):
    """An output column and the JSON keys that map to it."""

    name: str
    keys: tuple[str, ...] = ()
    data_type: DataType = StringType()


def discover_fields(
    lines_df: DataFrame, column_name: Callable[[str], str] = snake_case
) -> list[Field]:
    """Return string fields for all top-level keys, sorted by name. Names are case-insensitive, as in Spark."""
    # Most documents have the same keys, so deduplicate the key arrays before exploding them.
    keys_df = (
        with_parsed_document(lines_df.select("line_text"), JSON_MAP_TYPE)
        .select(F.map_keys("document").alias("keys"))
        .distinct()
    )
    distinct_keys = (
        keys_df.select(F.explode("keys")).distinct().limit(MOST_KEYS + 1).collect()
    )
    if len(distinct_keys) > MOST_KEYS:
        raise TooManyKeys(f"The documents have more than {MOST_KEYS} different keys.")
    keys_by_column: dict[str, list[str]] = {}
    for (key,) in sorted(distinct_keys):
        keys_by_column.setdefault(column_name(key).lower(), []).append(key)
    return sorted(
        Field(column_name(keys[0]), tuple(keys)) for keys in keys_by_column.values()
    )


def with_inferred_types(lines_df: DataFrame, fields: Sequence[Field]) -> list[Field]:
    """Return the fields with the narrowest types that fit all their values. Mixed types and dates remain strings."""
    is_string = F.get(F.map_values("outline"), "place").startswith(" ")
    field_index_map = F.create_map(
        *(
            F.lit(item)
            for i, field in enumerate(fields)
            for key in field.keys
            for item in (key, i)
        )
    )
    values_df = (
        with_outline(with_parsed_document(lines_df.select("line_text"), JSON_MAP_TYPE))
        .select("outline", F.posexplode("document").alias("place", "key", "value"))
        .where("value IS NOT NULL")
        .select(
            "key",
            F.when(
                ~is_string, F.try_parse_json(F.expr(restore_number_literals("value")))
            ).alias("value"),
        )
    )
    schema_agg = F.schema_of_variant_agg(F.coalesce("value", F.parse_json(F.lit('""'))))
    schemas = dict(
        values_df.groupBy(field_index_map.cast("map<string, int>")[F.col("key")])
        .agg(schema_agg)
        .collect()
    )
    return [
        field._replace(data_type=_infer_data_type(schemas.get(i, "VOID")))
        for i, field in enumerate(fields)
    ]


def read_fields(
    lines_df: DataFrame, fields: Sequence[Field], **extra_columns: Column
) -> DataFrame:
    """Parse each non-blank line into ``fields``, followed by ``extra_columns``, which may reference ``malformed``.

    An extra column whose name collides with a field is suffixed with underscores, so that no key is lost.
    """
    parsed_df = with_parsed_document(lines_df, JSON_MAP_TYPE).selectExpr(
        "* EXCEPT (document)",
        "document IS NULL AS malformed",
        "reverse(map_keys(document)) AS keys",
        f"reverse(transform(map_values(document), value -> {restore_number_literals('value')})) AS texts",
    )
    field_names = {field.name.lower() for field in fields}
    aliased_columns = (
        column.alias(make_unique_name(name, field_names))
        for name, column in extra_columns.items()
    )
    return with_pushdown_barrier(parsed_df, "keys", "texts").select(
        *map(_parse_field, fields), *aliased_columns
    )


def read_with_inferred_schema(
    lines_df: DataFrame,
    column_name: Callable[[str], str] = str,
    raise_malformed: bool = False,
    **extra_columns: Column,
) -> DataFrame:
    """Parse the documents in ``line_text`` with an inferred schema, and append ``extra_columns``.

    A malformed line yields null fields with its text in ``_malformed_line``, or fails the job if ``raise_malformed``.
    """
    fields = with_inferred_types(lines_df, discover_fields(lines_df, column_name))
    line = F.col("line_text")
    if raise_malformed:
        assertion = F.assert_true(
            F.isnotnull("document"), F.concat(F.lit("Malformed line: "), line)
        )
        return read_fields(
            with_parsed_document(lines_df, JSON_MAP_TYPE)
            .where(assertion.isNull())
            .drop("document"),
            fields,
            **extra_columns,
        )
    return read_fields(
        lines_df,
        fields,
        **extra_columns,
        **{MALFORMED_LINE: F.when(F.col("malformed"), line)},
    )


def make_unique_name(name: str, existing_names: Collection[str]) -> str:
    """Append underscores to ``name`` until it is not in ``existing_names``."""
    return (
        make_unique_name(f"{name}_", existing_names) if name in existing_names else name
    )


def _parse_field(field: Field) -> Column:
    null_position = F.lit(None).cast("int")
    positions = (
        F.nullifzero(F.array_position("keys", key)).cast("int") for key in field.keys
    )
    raw_value = F.try_element_at(
        "texts", F.least(null_position, null_position, *positions)
    )
    is_nested = isinstance(field.data_type, StructType | ArrayType)
    return (
        F.from_json(raw_value, field.data_type)
        if is_nested
        else raw_value.cast(field.data_type)
    ).alias(field.name)


def _infer_data_type(variant_schema: str) -> DataType:
    """Convert a schema string from ``schema_of_variant_agg`` to a column type."""
    return _to_storable_type(
        DataType.fromDDL(
            re.sub(
                r"(`[^`]*`)|\bOBJECT<",
                lambda match: match[1] or "STRUCT<",
                variant_schema,
            )
        )
    )


def _to_storable_type(data_type: DataType) -> DataType:
    match data_type:
        case ArrayType():
            return ArrayType(_to_storable_type(data_type.elementType))
        # Parquet doesn't support empty structs or field names that differ only in case.
        case StructType() if (
            len({name.lower() for name in data_type.names}) == len(data_type) > 0
        ):
            return StructType(
                [
                    StructField(field.name, _to_storable_type(field.dataType))
                    for field in data_type
                ]
            )
        case DecimalType() if data_type.scale:
            return DoubleType()
        case NumericType() | BooleanType():
            return data_type
    return StringType()
