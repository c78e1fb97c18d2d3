"""Monthly occupancy forecasting per property.

The monthly rate is modelled as the estate-wide *level*, plus a *seasonal effect* for the property's city, plus
a recency-weighted property *offset*. The last month's remaining residual carries over into the next few
months, because long stays span month boundaries. Estimates based on little data are shrunk: a property's
towards its city, and a city's towards the estate.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.dates import month_index
from roomledger.functions.rates import occupancy_rate, pooled_rate
from roomledger.operators.joins import skew_safe_join
from roomledger.sources.scratch import checkpoint_to_parquet

# Shrinkage strength: the number of room-days at which the observed data and the prior have equal weight.
_SEASON_PRIOR_DAYS = 1500
_OFFSET_PRIOR_DAYS = 150
# Exponential decay of an observation's weight per month of age.
_DECAY_FACTOR = 0.95
# Fraction of the last month's residual retained per month of forecast horizon.
_RESIDUAL_CARRYOVER = 0.4


def _with_seasonal_effect(df: DataFrame, history: DataFrame, level: float) -> DataFrame:
    """Add ``season``, the city's historical deviation from ``level`` for that month of the year."""
    excess = F.col("occupied_room_days") - level * F.col("available_room_days")
    city_stats = checkpoint_to_parquet(
        history.groupBy("city", "month_of_year").agg(
            F.sum(excess).alias("excess"),
            F.sum("available_room_days").alias("evidence"),
        )
    )
    seasonal_priors = city_stats.groupBy("month_of_year").agg(
        (F.sum("excess") / F.sum("evidence")).alias("usual")
    )
    season = (F.col("excess") + F.col("usual") * _SEASON_PRIOR_DAYS) / (
        F.col("evidence") + _SEASON_PRIOR_DAYS
    )
    return (
        skew_safe_join(df, city_stats, ["city", "month_of_year"], "left")
        .join(F.broadcast(seasonal_priors), "month_of_year", "left")
        .fillna(0, ["excess", "evidence", "usual"])
        .withColumn("season", season)
    )


def _compute_property_history_stats(history: DataFrame, level: float) -> DataFrame:
    """Return each property name's historical rate, ``offset`` and last-month residual (``surprise``)."""
    residual = occupancy_rate() - level - F.col("season")
    weight = F.col("available_room_days") * F.pow(_DECAY_FACTOR, -F.col("ahead"))
    offset = F.sum(residual * weight) / (F.sum(weight) + _OFFSET_PRIOR_DAYS)
    return history.groupBy("property_name").agg(
        pooled_rate().alias("baseline_rate"),
        offset.alias("offset"),
        (F.max(F.when(F.col("ahead") == -1, residual)) - offset).alias("surprise"),
    )


def forecast_monthly_occupancy(
    monthly: DataFrame, properties: DataFrame, cutoff: date, horizon: int = 6
) -> DataFrame:
    """Forecast ``horizon`` months of the mart, starting with the month of ``cutoff``, from the earlier months.

    Each row includes the predicted rate, the actual rate and the property's historical rate as a baseline.
    """
    cities = properties.groupBy("property_name").agg(
        F.min(F.trim("property_city")).alias("city")
    )
    months_ahead = month_index("month") - month_index(F.lit(cutoff))
    df = checkpoint_to_parquet(
        monthly.withColumns({"ahead": months_ahead, "month_of_year": F.month("month")})
        .where(F.col("ahead") < horizon)
        .join(cities, "property_name")
    )
    is_past = F.col("ahead") < 0
    level = df.where(is_past).agg(pooled_rate()).first()[0] or 0.0
    df = _with_seasonal_effect(df, df.where(is_past), level)

    carryover = F.col("surprise") * F.pow(_RESIDUAL_CARRYOVER, F.col("ahead") + 1)
    predicted = level + F.col("season") + F.col("offset") + carryover
    return (
        df.where(~is_past)
        .join(
            _compute_property_history_stats(df.where(is_past), level),
            "property_name",
            "left",
        )
        .fillna({"baseline_rate": level, "offset": 0.0, "surprise": 0.0})
        .select(
            "property_name",
            "month",
            "available_room_days",
            occupancy_rate().alias("actual_rate"),
            "baseline_rate",
            F.greatest(F.lit(0.0), F.least(F.lit(1.0), predicted)).alias(
                "predicted_rate"
            ),
        )
    )
