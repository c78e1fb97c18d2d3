"""Time series derived from the monthly occupancy mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.dates import month_index
from roomledger.functions.rates import occupancy_rate, pooled_rate


def build_chart_series(monthly_mart: DataFrame, top_n: int = 5) -> DataFrame:
    """Return one row per month with name and rate columns for the ``top_n`` properties by available room-days.

    ``monthly_mart`` is scanned twice, so it should be materialized.
    """
    property_sizes = monthly_mart.groupBy("property_name").agg(
        F.sum("available_room_days").alias("room_days")
    )
    top_properties = property_sizes.orderBy(F.desc("room_days"), "property_name").take(
        top_n
    )
    names = [row.property_name for row in top_properties] + [None] * (
        top_n - len(top_properties)
    )
    agg_exprs = []
    for rank, name in enumerate(names, start=1):
        rate = F.max(F.when(F.col("property_name") == name, F.col("occupancy_rate")))
        agg_exprs += [
            F.lit(name).cast("string").alias(f"name_{rank}"),
            rate.alias(f"rate_{rank}"),
        ]
    return monthly_mart.groupBy("month").agg(*agg_exprs).orderBy("month")


def compute_monthly_trends(monthly_mart: DataFrame) -> DataFrame:
    """Compute each month's occupancy rate along with the prior-month, prior-year and trailing 12-month rates.

    Window frames are ranges of calendar months, so an older row is never substituted for a missing month.
    """
    month_window = Window.partitionBy("property_name").orderBy("month_number")
    trailing_12m_window = month_window.rangeBetween(-11, Window.currentRow)
    return monthly_mart.withColumn("month_number", month_index("month")).select(
        "property_name",
        "month",
        occupancy_rate().alias("occupancy_rate"),
        pooled_rate(month_window.rangeBetween(-1, -1)).alias("previous_month_rate"),
        pooled_rate(month_window.rangeBetween(-12, -12)).alias("previous_year_rate"),
        pooled_rate(trailing_12m_window).alias("trailing_12m_rate"),
        F.count("*").over(trailing_12m_window).alias("trailing_months"),
    )


def compute_yoy_bridge(monthly_totals: DataFrame) -> DataFrame:
    """Break down the year-over-year change in occupied room-days by source, per city and month.

    ``monthly_totals`` holds room-days per ``property_city``, ``property_id`` and ``month``. Each row is also
    shifted forward 12 months as the prior-year baseline, so properties that have since closed are included.
    """
    is_prior = F.col("months_on") > 0
    occupied = F.col("occupied_room_days")
    prior, current = F.col("before"), F.col("now")
    return (
        monthly_totals.withColumn("months_on", F.explode(F.lit([0, 12])))
        .groupBy(
            "property_city",
            "property_id",
            F.add_months("month", "months_on").alias("month"),
        )
        .agg(
            F.sum(F.when(is_prior, occupied)).alias("before"),
            F.sum(F.when(~is_prior, occupied)).alias("now"),
        )
        .groupBy("property_city", "month")
        .agg(
            F.sum(prior).alias("year_before"),
            F.sum(F.when(prior.isNull(), current)).alias("from_openings"),
            F.sum(F.when(current.isNull(), -prior)).alias("from_closures"),
            F.sum(current - prior).alias("from_continuing"),
            F.sum(current).alias("occupied_room_days"),
        )
        .fillna(0)
    )
