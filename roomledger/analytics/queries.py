"""Entry points for running the analytics queries against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomledger.analytics import (
    bookings,
    breakdowns,
    fragmentation,
    tenants,
    timelines,
    trends,
)
from roomledger.entities import PROPERTIES, ROOMS, TENANCIES
from roomledger.models.occupancy import (
    build_estate_masks,
    monthly_occupancy,
    aggregate_room_days,
)
from roomledger.models.staging import read_estate, read_staged
from roomledger.sources.scratch import checkpoint_to_parquet


def occupancy_chart_series(
    spark: SparkSession, data_dir: str, series: int = 5
) -> DataFrame:
    """Build the occupancy-over-time chart series for the largest properties (five by default).

    Returns one row per month in the mart, with name and rate columns for each series. Size is measured in all-time
    available room-days. The rate is null when a property has no availability, so the chart shows a gap.
    """
    return trends.build_chart_series(
        checkpoint_to_parquet(monthly_occupancy(read_estate(spark, data_dir))), series
    )


def occupancy_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each property's monthly occupancy with the prior month, prior year and trailing 12 months.

    Returns one row per monthly mart row, with unrounded rates. A comparison is null if its month is missing.
    """
    return trends.compute_monthly_trends(
        monthly_occupancy(read_estate(spark, data_dir))
    )


def occupancy_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each city's year-over-year occupancy change to opened, closed and continuing properties.

    Returns one row per city and month. Prior-year occupied room-days plus the changes from openings, closures
    (negative) and properties open in both years equal the current month's occupied room-days.
    """
    group_cols = ["property_city", "property_id"]
    masks = build_estate_masks(read_estate(spark, data_dir), *group_cols)
    return trends.compute_yoy_bridge(aggregate_room_days(masks, *group_cols, "month"))


def daily_property_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily occupancy per property, with a trailing 28-day rate to smooth weekly seasonality.

    Returns one row per property name and day with availability. The counts reconcile with the monthly mart.
    """
    return breakdowns.compute_daily_occupancy(read_estate(spark, data_dir))


def weekday_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy per city, year and weekday (Monday = 1) to inform pricing."""
    return breakdowns.compute_weekday_occupancy(read_estate(spark, data_dir))


def occupancy_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy by city, room type and month, with all subtotals for dashboard drill-down.

    Rolled-up dimensions have the value 'all'.
    """
    return breakdowns.build_occupancy_cube(read_estate(spark, data_dir))


def city_month_leaders(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top properties by occupancy (three by default) per city and month, with the citywide rate.

    Ties are broken by available room-days descending, then by name.
    """
    return breakdowns.rank_top_properties_by_city(read_estate(spark, data_dir), places)


def room_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each room's available days into alternating occupied and vacant periods (spells).

    Overlapping or back-to-back stays merge into one spell. A day without availability ends a spell.
    """
    return timelines.build_spell_report(read_estate(spark, data_dir))


def room_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's utilisation and longest vacancy to identify underused rooms.

    Returns one row per room id with any availability. Future lease days count as vacant unless booked.
    """
    return timelines.compute_room_utilisation(read_estate(spark, data_dir))


def time_to_relet(
    spark: SparkSession, data_dir: str, loaded_on: date = date(2025, 12, 31)
) -> DataFrame:
    """Estimate the probability that a vacated room is still vacant after N days, as of the load date.

    Returns one survival curve per quarter of the year in which vacancies began, with one row per duration.
    """
    return timelines.compute_vacancy_survival(read_estate(spark, data_dir), loaded_on)


def bookable_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rooms bookable for 1, 7 and 30 consecutive nights starting on each day.

    Returns one row per city, room type and day. A room counts only if it is available for all of those nights.
    """
    return timelines.count_free_rooms(read_estate(spark, data_dir))


def stranded_nights(
    spark: SparkSession, data_dir: str, minimum_stay: int = 7
) -> DataFrame:
    """Compute the share of vacant nights in gaps between stays shorter than the minimum stay (a week by default).

    Returns one row per city, room type and month with a vacant day. A high share calls for a lower ``minimum_stay``
    or tighter room allocation, since more demand would not fill those nights.
    """
    return fragmentation.count_stranded_nights(
        read_estate(spark, data_dir), minimum_stay
    )


def spare_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rooms that consolidating stays would free for a full month, for refurbishment or long-term rental.

    Returns one row per property id, room type and month with a room available all month. Only those rooms count,
    and stays keep their property and room type. Overlapping stays in the same room require only one room.
    """
    return fragmentation.count_required_rooms(read_estate(spark, data_dir))


def room_supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in each city's room supply by cause, including upcoming lease expiries.

    Returns one row per city and month in which a room opens or closes. A room closes on its first unavailable
    day, due to lease expiry, property deletion or room deletion.
    """
    rooms = read_staged(spark, data_dir, ROOMS)
    return timelines.compute_supply_changes(
        rooms, read_staged(spark, data_dir, PROPERTIES)
    )


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property's cancellation rate, rounded to four decimal places.

    Fact rows are counted without deduplication. Rows without a named property are grouped under UNKNOWN.
    """
    return bookings.compute_cancellation_rates(read_estate(spark, data_dir))


def cancelled_nights_resold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled room-days and how many of them were resold.

    Returns one row per property name and month with a cancelled night on which the room was available.
    """
    return bookings.count_resold_nights(read_estate(spark, data_dir))


def arrivals_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each property's daily check-ins, check-outs and turnovers for housekeeping planning.

    A turnover is a room with a check-out and a check-in on the same day. Duplicate rows count once.
    """
    return bookings.count_daily_arrivals_departures(read_estate(spark, data_dir))


def stay_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median and maximum length of stay per property and check-in year.

    Stays use their booked dates and are not clipped to the lease. Duplicate rows count once.
    """
    return bookings.compute_stay_length_stats(read_estate(spark, data_dir))


def tenant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a tenant dimension from bookings, since the source application does not export one.

    ``nights_housed`` counts each night once, regardless of how many rooms the tenant holds. ``peak_tenancies`` is
    the maximum number of concurrent tenancies, which distinguishes agencies from individuals.
    """
    return tenants.build_tenant_dimension(read_staged(spark, data_dir, TENANCIES))


def tenant_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each monthly cohort of new tenants.

    Returns one row per cohort and month offset. Tenants who leave are counted again when they return.
    """
    tenancies = read_staged(spark, data_dir, TENANCIES)
    return tenants.compute_cohort_retention(
        tenancies, read_staged(spark, data_dir, PROPERTIES)
    )


def tenant_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tenant moves between properties, with the mean gap between stays.

    A move is a pair of consecutive, non-overlapping stays by one tenant under different property names.
    """
    return tenants.count_moves_between_properties(read_estate(spark, data_dir))


def residence_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tenants' continuous residence periods by chaining renewals and same-day room changes.

    Returns one row per chain of two or more directly or transitively linked stays by a tenant. Two stays are linked
    when one checks in on the day the other checks out. Overlap alone does not link them.
    """
    return tenants.find_stay_chains(read_staged(spark, data_dir, TENANCIES))
