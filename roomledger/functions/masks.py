"""Night masks: integer bitmasks of the nights within one month, with bit 0 for the 1st.

Union is ``bit_or``, intersection is a bitwise AND and size is ``bit_count``. Any number of overlapping
stays can therefore be aggregated map-side into one integer per room and month, without sorting or exploding
to one row per day.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DAYS_IN_MONTH = 31


def month_night_mask(start: str, stop: str) -> Column:
    """Build the bitmask of nights in ``[start, stop)`` that fall in the row's ``month``. Requires start <= stop."""

    def day_bit_sql(date_col: str) -> str:
        return f"shiftleft(1L, greatest(0, least(datediff({date_col}, month), day(last_day(month)))))"

    return F.expr(f"{day_bit_sql(stop)} - {day_bit_sql(start)}")


def intersect_masks(left: str, right: str) -> Column:
    """Return the bitmask of nights set in both mask columns."""
    return F.col(left).bitwiseAND(F.col(right))


def has_night(mask: str, day_offset: Column | str) -> Column:
    """Check whether the mask includes the night ``day_offset`` days after the first of the month."""
    return F.getbit(mask, day_offset) == 1


def weekday_mask(day_offset: int) -> int:
    """Build the bitmask of the night at ``day_offset`` and all later nights on the same weekday."""
    return sum(1 << night for night in range(day_offset, MAX_DAYS_IN_MONTH, 7))
