"""Occupancy rate expressions based on room-days, and the rounding rule used by the marts."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

ROOM_DAY_COLUMNS = ("available_room_days", "occupied_room_days")


def occupancy_rate() -> Column:
    """Return a row's occupied room-days divided by its available room-days, unrounded."""
    return F.try_divide("occupied_room_days", "available_room_days")


def pooled_rate(window: WindowSpec | None = None) -> Column:
    """Compute occupancy over a group or window as a ratio of sums, not an average of rates."""
    available, occupied = (
        F.sum(column).over(window) if window else F.sum(column)
        for column in ROOM_DAY_COLUMNS
    )
    return F.try_divide(occupied, available)


def sum_room_days() -> list[Column]:
    """Return the aggregate expressions that roll room-days up to a coarser grain."""
    return [F.sum(column).alias(column) for column in ROOM_DAY_COLUMNS]


def round_rate(ratio: Column) -> Column:
    """Round a ratio to four decimal places, as published in the marts.

    The double is scaled before it is rounded, so 57/800 gives 0.0712. ``round(ratio, 4)`` works on the
    double's decimal representation and would give 0.0713.
    """
    return F.round(ratio * 10000) / 10000
