"""Convert document keys to column names: ``checkInDate`` becomes ``check_in_date``, and ``_id`` is unchanged."""

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BOUNDARY_PATTERN = "(?<=[a-z0-9])(?=[A-Z])"


def snake_case(key: str) -> str:
    """Convert a document key to a snake_case column name."""
    return re.sub(_WORD_BOUNDARY_PATTERN, "_", key).lower()


def snake_case_expr(key: Column | str) -> Column:
    """Column expression equivalent of ``snake_case``, for keys stored as values."""
    return F.lower(F.regexp_replace(key, _WORD_BOUNDARY_PATTERN, "_"))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def with_snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake_case. Raises ``ValueError`` if two keys map to the same name."""
    names = [snake_case(key) for key in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"Different keys would load as the same column: {', '.join(duplicates)}."
        )
    return df.toDF(*names)
