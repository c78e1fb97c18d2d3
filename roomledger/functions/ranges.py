"""Date range predicates for leases, stays and deletions. Each handles its end date differently."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_during_lease(date_col: str) -> Column:
    """Check whether a date falls within the lease, inclusive of both its start and end dates."""
    return F.col(date_col).between(F.col("lease_start_date"), F.col("lease_end_date"))


def is_during_stay(date_col: str) -> Column:
    """Check whether a date falls between check-in (inclusive) and check-out (exclusive)."""
    return (F.col("check_in_date") <= F.col(date_col)) & (
        F.col(date_col) < F.col("check_out_date")
    )


def is_before_deletion(date_col: str, deleted_at: str) -> Column:
    """Check whether a date is strictly before the deletion date. Always true if the deletion date is null."""
    return F.isnull(deleted_at) | (F.col(date_col) < F.col(deleted_at))
