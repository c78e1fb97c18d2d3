"""Detect schema drift and document-level changes between consecutive exports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.entities import ENTITIES
from roomledger.functions.naming import snake_case_expr
from roomledger.operators.joins import semi_join
from roomledger.sources.exports import parse_known_files, list_well_formed_exports
from roomledger.sources.json_lines import with_outline
from roomledger.sources.scratch import checkpoint_to_parquet

# The known columns of all three files, excluding the id.
_VALUE_COLUMNS = sorted(
    {column for entity in ENTITIES for column in entity.columns} - {"_id"}
)


def _extract_document_shapes(archive: DataFrame) -> DataFrame:
    """Count each export file's documents by their top-level ``keys`` and the first character of each value."""
    first_chars = F.transform(
        F.map_values("outline"), lambda value: F.substring(value, 1, 1)
    )
    return (
        with_outline(archive)
        .groupBy(
            "export_date",
            "file_name",
            F.map_keys("outline").alias("keys"),
            first_chars.alias("initials"),
        )
        .agg(F.count("*").alias("documents"))
    )


def profile_schema(archive: DataFrame) -> DataFrame:
    """Count the documents in each export file by top-level key and JSON value type."""
    first_char = F.get("initials", "position")
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    json_key = F.replace(F.substr("key", F.lit(2)), F.lit('" '), F.lit('"'))
    later_keys = F.slice("keys", F.col("position") + 2, F.size("keys"))
    return (
        _extract_document_shapes(archive)
        .select("*", F.posexplode("keys").alias("position", "key"))
        # Keep only the last occurrence of a duplicate key in a document, matching load behavior.
        .where(~F.array_contains(later_keys, F.col("key")))
        .withColumns(
            {
                "json_key": json_key,
                "json_type": json_type,
                "column_name": snake_case_expr(json_key),
            }
        )
        .groupBy("export_date", "file_name", "json_key", "json_type", "column_name")
        .agg(F.sum("documents").alias("documents"))
    )


def _build_diff_sides(documents: DataFrame, days: list[date]) -> DataFrame:
    """Emit each document as the new side of its own export's diff and the old side of the next export's diff."""
    export_dates = F.lit(days).cast("array<date>")
    position = F.array_position(export_dates, F.col("export_date")).cast("int") - 1
    diff_position = F.col("position") + F.col("in_old").cast("int")
    return (
        documents.where(F.col("export_date").isin(days))
        .withColumn("position", position)
        .withColumn("in_old", F.explode(F.lit([False, True])))
        .where(diff_position.between(1, len(days) - 1))
        .withColumns(
            {
                "export_date": F.get(export_dates, diff_position),
                "in_new": ~F.col("in_old"),
            }
        )
    )


def diff_snapshots(archive: DataFrame) -> DataFrame:
    """Return the documents added, removed or changed between consecutive well-formed exports."""
    key_columns = ["export_date", "file_name", "_id"]
    parsed = checkpoint_to_parquet(
        parse_known_files(archive).select(*key_columns, *_VALUE_COLUMNS, "malformed")
    )
    sides = _build_diff_sides(
        parsed.where("_id IS NOT NULL"), list_well_formed_exports(archive, parsed)
    )

    in_old, in_new = F.col("in_old"), F.col("in_new")
    presence_aggs = (
        F.bool_or(in_old).alias("in_old"),
        F.bool_or(in_new).alias("in_new"),
    )
    versions = checkpoint_to_parquet(
        sides.groupBy(*key_columns, *_VALUE_COLUMNS).agg(*presence_aggs)
    )
    # Most documents are unchanged, so filter them out before unpivoting.
    changed = semi_join(versions, versions.where(in_old != in_new).select(key_columns))
    return (
        changed.unpivot(
            [*key_columns, "in_old", "in_new"], _VALUE_COLUMNS, "column_name", "value"
        )
        .groupBy(*key_columns, "column_name", "value")
        .agg(*presence_aggs)
        .groupBy(key_columns)
        .agg(
            *presence_aggs,
            F.collect_set(F.when(in_old != in_new, F.col("column_name"))).alias(
                "differing"
            )
        )
        .where(F.size("differing") > 0)
        .select(
            "export_date",
            F.substring_index("file_name", ".", 1).alias("table_name"),
            F.col("_id").alias("id"),
            F.when(~in_old, "added")
            .when(~in_new, "removed")
            .otherwise("changed")
            .alias("change_type"),
            F.when(in_old & in_new, F.array_join(F.sort_array("differing"), ",")).alias(
                "changed_columns"
            ),
        )
    )
