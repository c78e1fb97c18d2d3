"""Helpers for labels: the user-entered names, cities, room types and statuses from the application."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder for a missing label, and the only status that frees a room.
UNKNOWN = "UNKNOWN"
CANCELLED = "CANCELLED"

# Marks a total in reports with subtotals. Staged labels are upper case, so they cannot collide with it.
TOTAL = "all"


def label_sql(column: str) -> str:
    """Return SQL that upper-cases a label and maps null to UNKNOWN. Whitespace and empty strings are preserved."""
    return f"coalesce(upper({column}), '{UNKNOWN}')"


def coalesce_unknown(column: str) -> Column:
    """Replace null labels, such as those from an outer join, with UNKNOWN."""
    return F.coalesce(column, F.lit(UNKNOWN)).alias(column)


def is_cancelled() -> Column:
    """Check whether a staged ``status`` is CANCELLED. Variants such as CANCELED or padded values count as active."""
    return F.col("status") == CANCELLED
