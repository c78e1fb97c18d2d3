"""Breakdowns of the marts' room-day metrics by day, weekday, city and room type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.dates import month_label
from roomledger.functions.labels import TOTAL
from roomledger.functions.masks import MAX_DAYS_IN_MONTH, weekday_mask
from roomledger.functions.rates import occupancy_rate, pooled_rate, sum_room_days
from roomledger.models.occupancy import build_estate_masks, aggregate_room_days
from roomledger.models.staging import Estate


def _sum_room_days_by_mask(
    estate: Estate, group_col: str, day_masks: Sequence[int]
) -> DataFrame:
    """Sum room-days per ``group_col``, month and day mask. ``date`` is the first day in the mask.

    The n-th bitmask in ``day_masks`` must start on the n-th day of the month. Sums are computed as arrays and
    exploded after aggregation, which avoids generating one row per room-day.
    """

    def sum_per_mask(mask_col: str) -> Column:
        return F.array(
            *(
                F.expr(f"sum(bit_count({mask_col} & {mask}) * copies)")
                for mask in day_masks
            )
        ).alias(mask_col)

    return (
        build_estate_masks(estate, group_col)
        .groupBy(group_col, "month")
        .agg(sum_per_mask("available"), sum_per_mask("occupied"))
        .select("*", F.posexplode("available").alias("part", "available_room_days"))
        .where("available_room_days > 0")
        .select(
            group_col,
            F.date_add("month", "part").alias("date"),
            "available_room_days",
            F.get("occupied", "part").alias("occupied_room_days"),
        )
    )


def compute_daily_occupancy(estate: Estate) -> DataFrame:
    """Compute daily and trailing 28-day occupancy per property name, for days with availability."""
    day_masks = [1 << night for night in range(MAX_DAYS_IN_MONTH)]
    daily_totals = _sum_room_days_by_mask(
        estate, "property_name", day_masks
    ).withColumn("day", F.unix_date("date"))
    trailing_28d_window = (
        Window.partitionBy("property_name")
        .orderBy("day")
        .rangeBetween(-27, Window.currentRow)
    )
    return daily_totals.select(
        "property_name",
        "date",
        F.col("available_room_days").alias("available_rooms"),
        F.col("occupied_room_days").alias("occupied_rooms"),
        occupancy_rate().alias("occupancy_rate"),
        pooled_rate(trailing_28d_window).alias("rate_28d"),
    )


def compute_weekday_occupancy(estate: Estate) -> DataFrame:
    """Compute occupancy per city, year and weekday on which the night begins (Monday = 1)."""
    weekday_masks = [weekday_mask(offset) for offset in range(7)]
    return (
        _sum_room_days_by_mask(estate, "property_city", weekday_masks)
        .groupBy(
            "property_city",
            F.year("date").alias("year"),
            (F.weekday("date") + 1).alias("weekday"),
        )
        .agg(*sum_room_days())
        .withColumn("occupancy_rate", occupancy_rate())
    )


def build_occupancy_cube(estate: Estate) -> DataFrame:
    """Build an occupancy cube over city, room type and month, including all subtotals."""
    group_cols = ["property_city", "room_type"]
    dimensions = [*group_cols, "month_label"]
    # The cube expands each input row into eight, so pre-aggregate the masks to its finest grain first.
    return (
        aggregate_room_days(
            build_estate_masks(estate, *group_cols), *group_cols, "month"
        )
        .withColumn("month_label", month_label("month"))
        .cube(dimensions)
        .agg(*sum_room_days())
        .where("available_room_days > 0")
        .fillna(TOTAL, dimensions)
        .withColumn("occupancy_rate", occupancy_rate())
    )


def rank_top_properties_by_city(estate: Estate, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` property names by occupancy per city and month, along with the citywide rate."""
    city_month_keys = ["property_city", "month"]
    masks = build_estate_masks(estate, "property_city", "property_name")
    property_totals = aggregate_room_days(masks, *city_month_keys, "property_name")
    city_rates = property_totals.groupBy(city_month_keys).agg(
        pooled_rate().alias("city_rate")
    )
    # Computing the city rate outside this window lets Spark apply the top-N limit in each task before the shuffle.
    rank_window = Window.partitionBy(city_month_keys).orderBy(
        F.desc("occupancy_rate"), F.desc("available_room_days"), "property_name"
    )
    return (
        property_totals.withColumn("occupancy_rate", occupancy_rate())
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(city_rates, city_month_keys)
        .select(
            *city_month_keys,
            F.col("place").cast("long"),
            "property_name",
            "available_room_days",
            "occupancy_rate",
            "city_rate",
        )
    )
