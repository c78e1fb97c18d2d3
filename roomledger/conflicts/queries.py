"""Entry points for running the double-booking queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomledger.conflicts import relocation, resolution
from roomledger.entities import TENANCIES
from roomledger.models.staging import read_estate, read_staged
from roomledger.models.tenancies import get_room_stays


def conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group double bookings so that transitively overlapping stays are handled together.

    Returns one row per room and conflict group, with its first check-in, last check-out and tenancy count.
    """
    return resolution.group_conflicts(
        get_room_stays(read_staged(spark, data_dir, TENANCIES))
    )


def resolve_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stays displaced when the earliest finalized booking takes priority.

    Returns one row per displaced stay, with the retained stay that blocks it. Displaced stays never block others.
    """
    return resolution.build_displacement_report(
        get_room_stays(read_staged(spark, data_dir, TENANCIES))
    )


def relocate_displaced_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each displaced stay a free room in the same property.

    Returns one row per displaced stay. Stays are never split or rescheduled, and ``new_room_id`` is null only if
    no room remains free for the entire stay. The assignment is deterministic.
    """
    return relocation.compute_relocations(read_estate(spark, data_dir))
