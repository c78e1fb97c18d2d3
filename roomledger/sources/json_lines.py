"""Strict JSON Lines parsing, which validates in the same pass that each line is exactly one JSON object.

Spark's JSON parser stops after the first value and ignores trailing content, even in FAILFAST mode. It
would accept ``{"a":1} junk``, and silently drop the second of two concatenated documents. Each line is
therefore parsed as the first element of an array whose second element is a sentinel, which the parser
reaches only if the line has no trailing content.

The parser also converts numbers through a double, which would turn room 3.10 into room 3.1. Numbers are therefore
encoded as tagged strings before parsing, and the tags are stripped afterwards.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.operators.frames import with_pushdown_barrier

JSON_MAP_TYPE = "MAP<STRING, STRING>"

# Disable two non-standard JSON extensions that Spark allows by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NON_WHITESPACE_PATTERN = r"(?U)\S"

_NUMBER_TAG = f"number-{uuid4().hex}"
_POSSIBLE_NON_INTEGER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Captures the text before the next unquoted number, and the number itself, unless it is in key position.
_NEXT_NUMBER_PATTERN = (
    rf'(?s)\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*+:)'
)


def with_parsed_document(
    lines_df: DataFrame,
    object_type: str,
    input_col: str = "line_text",
    output_col: str = "document",
) -> DataFrame:
    """Drop blank lines and parse ``input_col`` into ``output_col``, which is null unless the line is one JSON object.

    ``object_type`` is ``JSON_MAP_TYPE``, or a struct of strings that includes ``_id``. Pass the parsed values
    through ``restore_number_literals``.
    """
    line = F.col(input_col)
    tagged_line = F.regexp_replace(line, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"')
    json_text = F.when(
        line.rlike(_POSSIBLE_NON_INTEGER_PATTERN), tagged_line
    ).otherwise(line)
    # Derive the sentinel from the line's hash, so that a line cannot close the array with a forged sentinel.
    sentinel = F.xxhash64(line).cast("string")
    json_array = F.concat(
        F.lit("["), json_text, F.lit(',{"_id":"'), sentinel, F.lit('"}]')
    )
    is_single_object = (F.size("parsed") == 2) & (F.get("parsed", 1)["_id"] == sentinel)
    documents_df = (
        lines_df.where(line.rlike(_NON_WHITESPACE_PATTERN))
        .withColumn(
            "parsed",
            F.from_json(json_array, f"ARRAY<{object_type}>", _STRICT_JSON_OPTIONS),
        )
        .withColumn(output_col, F.when(is_single_object, F.get("parsed", 0)))
        .drop("parsed")
    )
    return with_pushdown_barrier(documents_df, output_col)


def with_outline(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and add ``outline``, the document as a map with a space before each key and string value.

    Values are parsed as strings, which makes ``"12"`` indistinguishable from ``12``. Inserting a space after every
    quote doesn't affect JSON validity, and lets the first character identify the type.
    """
    spaced_df = lines_df.withColumn(
        "spaced", F.replace("line_text", F.lit('"'), F.lit('" '))
    )
    return with_parsed_document(spaced_df, JSON_MAP_TYPE, "spaced", "outline").drop(
        "spaced"
    )


def restore_number_literals(value_expr: str) -> str:
    """Return a SQL expression that strips number tags from a parsed value, restoring the original literals."""
    untagged_expr = f"""regexp_replace({value_expr}, '^{_NUMBER_TAG}|"{_NUMBER_TAG}([^"]*)"', '$1')"""
    return f"if(contains({value_expr}, '{_NUMBER_TAG}'), {untagged_expr}, {value_expr})"
