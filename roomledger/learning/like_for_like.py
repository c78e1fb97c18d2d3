"""Decomposition of occupancy into one factor per property name and one factor per month.

This is a Poisson model with two-way fixed effects. Expected room-days are available room-days times both
factors, fitted so that they sum to the occupied room-days of every property and of every month.

Given the month factors, each property's factor has a closed form in its own rows. That leaves one unknown per
month for Newton's method, regardless of the number of properties. Iterative proportional fitting would fail to
converge when a factor tends to 0. Each Newton step is solved by conjugate gradients, which need only
Hessian-vector products, so each pass over the properties sums two values per month and no matrix is materialized.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.rates import ROOM_DAY_COLUMNS, sum_room_days
from roomledger.sources.scratch import checkpoint_to_parquet

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 300
_MAX_STEP_SIZE = 5.0
# Stop conjugate gradients once the residual norm falls to this fraction of the gradient norm.
_CG_TOLERANCE = 0.02


class _MonthlyTotals(NamedTuple):
    """Epoch days and room-day totals of the months with non-zero occupancy, sorted by month."""

    days: np.ndarray
    available: np.ndarray
    occupied: np.ndarray


class _PassResult(NamedTuple):
    """The property term of the loss, expected room-days per month, and the Hessian-vector product (``slope``)."""

    loss: float
    expected: np.ndarray
    slope: np.ndarray


def _evaluate_objective(
    properties: DataFrame, days: np.ndarray, effects: np.ndarray, direction: np.ndarray
) -> _PassResult:
    """Compute the loss term, expected room-days and Hessian-vector product at the given monthly log factors."""
    num_months = len(days)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        expected = np.zeros(num_months)
        hvp = np.zeros(num_months)
        for batch in batches:
            occupied = batch["occupied"].to_numpy()
            cells = batch["cells"].flatten()
            property_idx = batch["cells"].value_parent_indices().to_numpy()
            month_idx = np.searchsorted(days, cells.field("day").to_numpy())
            logits = (
                np.log(cells.field("available_room_days").to_numpy())
                + effects[month_idx]
            )
            log_normalizer = np.full(len(batch), -np.inf)
            np.logaddexp.at(log_normalizer, property_idx, logits)
            share = np.exp(logits - log_normalizer[property_idx])
            deviation = (
                direction[month_idx]
                - np.bincount(property_idx, share * direction[month_idx])[property_idx]
            )
            loss += occupied @ log_normalizer
            expected += np.bincount(
                month_idx, share * occupied[property_idx], num_months
            )
            hvp += np.bincount(
                month_idx, share * occupied[property_idx] * deviation, num_months
            )
        yield pa.record_batch({"sums": [np.concatenate([[loss], expected, hvp])]})

    partial_sums = properties.mapInArrow(aggregate_partition, "sums ARRAY<DOUBLE>")
    sums = (
        partial_sums.select(Summarizer.sum(array_to_vector("sums")))
        .first()[0]
        .toArray()
    )
    return _PassResult(sums[0], *np.split(sums[1:], 2))


def _compute_newton_step(
    properties: DataFrame,
    months: _MonthlyTotals,
    effects: np.ndarray,
    expected: np.ndarray,
) -> np.ndarray:
    """Solve for the step by conjugate gradients, preconditioned by expected room-days, which dominate the Hessian."""
    step = np.zeros_like(effects)
    residual = months.occupied - expected
    direction = residual / expected
    initial_norm_sq = norm_sq = residual @ direction
    for _ in effects:
        # Factors are only identified up to scale, so the Hessian is singular without a small ridge term.
        hvp = (
            _evaluate_objective(properties, months.days, effects, direction).slope
            + 1e-11 * months.occupied * direction
        )
        step_size = norm_sq / (direction @ hvp)
        step = step + step_size * direction
        residual = residual - step_size * hvp
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / expected)
        if (
            norm_sq <= _CG_TOLERANCE**2 * initial_norm_sq
            or np.abs(residual / months.occupied).max() < _TOLERANCE / 10
        ):
            break
        direction = residual / expected + norm_sq / prev_norm_sq * direction
    return step


def _solve_newton(properties: DataFrame, months: _MonthlyTotals) -> np.ndarray:
    """Solve for the monthly log factors at which each month's expected and occupied room-days match."""
    effects = np.log(months.occupied / months.available)
    step = np.zeros(len(months.days))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        loss, expected, _ = _evaluate_objective(properties, months.days, effects, step)
        if np.abs(expected / months.occupied - 1).max() < _TOLERANCE:
            return effects
        loss -= months.occupied @ effects
        if loss > best_loss + 1e-12 * abs(best_loss):
            # The last step increased the loss, so backtrack by half.
            step /= 2
            effects = effects - step
            continue
        step = _compute_newton_step(properties, months, effects, expected)
        step *= min(1, _MAX_STEP_SIZE / np.abs(step).max())
        effects, best_loss = effects + step, loss
    raise ArithmeticError(
        f"The month factors did not converge in {_MAX_ITERATIONS} steps."
    )


def _fit_month_effects(monthly: DataFrame) -> DataFrame:
    """Fit the log factor (``effect``) of each month. Months with no occupancy have factor 0 and are omitted."""
    spark = monthly.sparkSession
    day = F.unix_date("month").alias("day")
    occupied_months = (
        monthly.groupBy(day).agg(*sum_room_days()).where("occupied_room_days > 0")
    )
    months = _MonthlyTotals(
        *np.array(sorted(occupied_months.collect()), dtype=np.int64).reshape(-1, 3).T
    )
    effects = np.zeros(0)
    if len(months.days):
        properties = (
            # The broadcast side has only one row per month.
            monthly.withColumn("day", day)
            .join(F.broadcast(occupied_months), "day", "left_semi")
            .groupBy("property_name")
            # The collected list is bounded: at most one entry per month for each property name.
            .agg(
                F.sum("occupied_room_days").alias("occupied"),
                F.collect_list(F.struct("day", "available_room_days")).alias("cells"),
            )
            .where("occupied > 0")
        )
        effects = _solve_newton(
            checkpoint_to_parquet(properties.drop("property_name")), months
        )
    return spark.createDataFrame(
        pa.table({"month": months.days.astype("datetime64[D]"), "effect": effects})
    )


def compute_expected_occupancy(monthly: DataFrame) -> DataFrame:
    """Return the mart's rows with ``expected_room_days`` and ``performance_index`` (occupied / expected).

    ``monthly`` is scanned several times, so it should be materialized.
    """
    window = Window.partitionBy("property_name")
    # Subtract the property's maximum effect so that the exponential cannot overflow.
    weight = F.col("available_room_days") * F.exp(
        F.col("effect") - F.max("effect").over(window)
    )
    expected = (
        F.sum("occupied_room_days").over(window)
        * F.col("weight")
        / F.sum("weight").over(window)
    )
    return (
        # The broadcast side has only one row per month.
        monthly.join(F.broadcast(_fit_month_effects(monthly)), "month", "left")
        .withColumn("weight", weight)
        .select(
            "property_name",
            "month",
            *ROOM_DAY_COLUMNS,
            F.coalesce(expected, F.lit(0)).alias("expected_room_days"),
        )
        .withColumn(
            "performance_index",
            F.try_divide("occupied_room_days", "expected_room_days"),
        )
    )
