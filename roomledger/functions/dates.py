"""Date parsing and calendar arithmetic. Nothing here depends on the session time zone.

A date string is valid if the entire string is a real date in ``yyyy-MM-dd`` format, optionally followed by ``T``
or a space, a time with seconds, fractional seconds and a time zone. Spark's casts alone are too lenient: they
also accept ``2024``, ``2024-05`` and ``2024-05-17 tbc``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_PATTERN = f"[T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:[.][0-9]+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?"
_DATETIME_PATTERN = rf"^{_DAY_PATTERN}(?:{_TIME_PATTERN})?\z"

_DAY_LENGTH = len("2024-05-17")

INVALID_DATE_PREFIX = "Unreadable date: "
MICROS_PER_HOUR = 3600 * 1_000_000


def day_sql(column: str) -> str:
    """Return the SQL for ``parse_date``. It is a string so that staging view definitions can embed it."""
    return f"CASE WHEN {column} RLIKE r'{_DATETIME_PATTERN}' THEN try_cast({column} AS DATE) END"


def strict_day_sql(column: str) -> str:
    """Like ``day_sql``, but an invalid date string fails the job instead of returning null."""
    error_sql = f"raise_error(concat('{INVALID_DATE_PREFIX}', {column}))"
    return f"CASE WHEN {column} IS NOT NULL THEN coalesce({day_sql(column)}, {error_sql}) END"


def parse_date(column: str) -> Column:
    """Parse the date part of a string, ignoring any time and zone. Invalid strings become null."""
    return F.expr(day_sql(column))


def has_invalid_date(*columns: str) -> Column:
    """Check whether any of the columns has a non-null value that ``parse_date`` cannot parse."""
    return F.expr(
        " OR ".join(
            f"({name} IS NOT NULL AND {day_sql(name)} IS NULL)" for name in columns
        )
    )


def parse_timestamp(column: str) -> Column:
    """Parse a valid date string as a timestamp. The zone defaults to UTC and the time to midnight."""
    # Spark's cast rejects offsets beyond 18 hours, so the offset is split off and subtracted.
    offset = f"right({column}, 6)"
    local_time = f"left({column}, length({column}) - 6)"
    return F.expr(f"""CASE
        WHEN {column} NOT RLIKE r'{_DATETIME_PATTERN}' THEN NULL
        WHEN endswith({column}, 'Z') THEN try_cast({column} AS TIMESTAMP_LTZ)
        WHEN length({column}) = {_DAY_LENGTH} THEN try_cast({column} || 'T00:00:00Z' AS TIMESTAMP_LTZ)
        WHEN left({offset}, 1) IN ('+', '-')
            THEN try_cast({local_time} || 'Z' AS TIMESTAMP_LTZ) - try_cast({offset} AS INTERVAL HOUR TO MINUTE)
        ELSE try_cast({column} || 'Z' AS TIMESTAMP_LTZ)
    END""")


def detect_date_format(column: str) -> Column:
    """Classify a date string's format as 'null', 'other' (invalid), 'date', 'iso' or 'space'."""
    separator = F.substring(column, _DAY_LENGTH + 1, 1)
    return (
        F.when(F.isnull(column), "null")
        .when(parse_date(column).isNull(), "other")
        .when(separator == "", "date")
        .when(separator == "T", "iso")
        .otherwise("space")
    )


def days_between(start: Column | str, stop: Column | str) -> Column:
    """Return the number of days in ``[start, stop)``; negative if ``stop`` is before ``start``."""
    return F.datediff(stop, start).cast("long")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of its month, which is the month key in all tables."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number, for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def utc_day(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86400).cast("int")
    )


def utc_hour(timestamp_col: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp_col) / 3600) * 3600)
