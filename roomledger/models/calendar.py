"""The reporting calendar, which runs from the earliest lease start to the latest lease end.

It has no gaps and can include future dates. Jobs clip spans to its bounds instead of joining to its daily rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.dates import month_label, month_start
from roomledger.operators import spans


def with_lease_spans(properties: DataFrame) -> DataFrame:
    """Add each lease's ``start`` and exclusive ``stop``, the day after its last day. Either may be null."""
    return properties.withColumns(
        {"start": F.col("lease_start_date"), "stop": F.date_add("lease_end_date", 1)}
    )


def calendar_bounds(properties: DataFrame) -> Column:
    """Return the calendar bounds as a scalar subquery for ``spans.clip``."""
    return spans.bounds_subquery(with_lease_spans(properties))


def build_calendar(properties: DataFrame) -> DataFrame:
    """Return one row per calendar ``date``, with its month start and month label."""
    days = spans.explode_by_day(spans.compute_extent(with_lease_spans(properties)))
    return days.withColumns(
        {"month_start": month_start("date"), "month_label": month_label("date")}
    )
