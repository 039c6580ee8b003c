"""Survival analysis for right-censored data.

Durations are whole days. Spark aggregates the subjects to one row per day, so the remaining sorting
and solving is bounded by the number of days rather than the data volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, product

from saleclock.errors import NotConvergedError
from saleclock.operators.regression import (
    SINGULARITY_TOLERANCE,
    Estimate,
    compute_moments,
)

MAX_NEWTON_STEPS = 60
STEP_TOLERANCE = 1e-8


def kaplan_meier(
    subjects: DataFrame, group_col: str, day_col: str, event_col: str
) -> DataFrame:
    """Compute Kaplan-Meier curves: at_risk, events, censored and surviving per group and day."""
    ascending_window = Window.partitionBy(group_col).orderBy(day_col)
    exit_count = col("events") + col("censored")
    descending_window = Window.partitionBy(group_col).orderBy(desc(day_col))
    return (
        subjects.groupBy(group_col, day_col)
        .agg(
            count_if(event_col).alias("events"),
            count_if(~col(event_col)).alias("censored"),
        )
        .withColumn("at_risk", F.sum(exit_count).over(descending_window))
        .withColumn(
            "surviving", product(expr("1 - events / at_risk")).over(ascending_window)
        )
    )


@dataclass(frozen=True)
class HazardFit:
    subjects: int
    events: int
    estimates: dict[str, Estimate]
    """Estimates keyed by term; empty if the likelihood has no unique finite maximum."""


def fit_proportional_hazards(
    subjects: DataFrame, day_col: str, event_col: str, terms: Sequence[str]
) -> HazardFit:
    """Fit a Cox proportional hazards model by Newton's method, using Breslow's method for ties.

    Each iteration runs one aggregation over `subjects`, so materialize or cache it first.
    """
    moments = compute_moments(subjects, [*terms, event_col])
    event_count = round(moments.totals[-1])
    if event_count == 0 or moments.constant[:-1].any():
        return HazardFit(moments.n, event_count, {})

    scales = moments.deviations[:-1]
    standardized = subjects.selectExpr(
        f"{day_col} AS day",
        f"{event_col} AS event",
        *[
            f"(double({term}) - {float(mean)!r}D) / {float(scale)!r}D AS x{i}"
            for i, (term, mean, scale) in enumerate(zip(terms, moments.means, scales))
        ],
    )
    optimum = _maximize_likelihood(
        standardized, len(terms), flat_below=SINGULARITY_TOLERANCE * event_count
    )
    if optimum is None:
        return HazardFit(moments.n, event_count, {})
    std_errors = np.sqrt(np.diag(np.linalg.inv(optimum.information)))
    estimates = map(Estimate, optimum.coefficients / scales, std_errors / scales)
    return HazardFit(moments.n, event_count, dict(zip(terms, estimates)))


@dataclass(frozen=True)
class _Likelihood:
    coefficients: np.ndarray
    log_value: float
    gradient: np.ndarray
    information: np.ndarray

    def is_no_worse_than(self, other: "_Likelihood") -> bool:
        is_finite = np.isfinite(self.log_value) and np.isfinite(self.information).all()
        return is_finite and self.log_value >= other.log_value - 1e-12 * (
            1 + abs(other.log_value)
        )


def _maximize_likelihood(
    subjects: DataFrame, size: int, flat_below: float
) -> _Likelihood | None:
    """Maximize the partial likelihood by Newton's method with step halving, starting from zero.

    Returns None if the information matrix has an eigenvalue below `flat_below`. The likelihood is
    then flat in some direction, so its maximum is either non-unique or at infinity.
    """
    best = _evaluate_likelihood(subjects, np.zeros(size))
    damping = 1.0
    for _ in range(MAX_NEWTON_STEPS):
        if np.linalg.eigvalsh(best.information)[0] < flat_below:
            return None
        step = np.linalg.solve(best.information, best.gradient)
        if np.abs(step).max() < STEP_TOLERANCE:
            return best
        candidate = _evaluate_likelihood(subjects, best.coefficients + damping * step)
        best, damping = (
            (candidate, 1.0)
            if candidate.is_no_worse_than(best)
            else (best, damping / 2)
        )
    raise NotConvergedError(f"The likelihood still rose after {MAX_NEWTON_STEPS} steps")


def _evaluate_likelihood(subjects: DataFrame, coefficients: np.ndarray) -> _Likelihood:
    """Compute the partial likelihood and derivatives from daily risk-weighted sums of 1, x, x x'."""
    factors = ["1D", *(f"x{i}" for i in range(len(coefficients)))]
    row_idx, col_idx = np.triu_indices(len(factors))
    linear_predictor = " + ".join(
        f"{float(coef)!r}D * {x}" for coef, x in zip(coefficients, factors[1:])
    )
    risk_sum_exprs = [
        f"sum(risk * {factors[i]} * {factors[j]})" for i, j in zip(row_idx, col_idx)
    ]
    event_sum_exprs = [f"sum(if(event, {factor}, 0))" for factor in factors]
    daily_rows = (
        subjects.withColumn("risk", expr(f"exp({linear_predictor})"))
        .groupBy("day")
        .agg(expr(f"array({', '.join(event_sum_exprs + risk_sum_exprs)})"))
        .collect()
    )
    daily_sums = np.array([sums for _, sums in sorted(daily_rows, reverse=True)])
    event_sums = daily_sums[:, : len(factors)]
    risk_sums = daily_sums[:, len(factors) :]

    risk_set_sums = np.empty((len(daily_sums), len(factors), len(factors)))
    risk_set_sums[:, row_idx, col_idx] = risk_set_sums[:, col_idx, row_idx] = np.cumsum(
        risk_sums, axis=0
    )
    has_events = event_sums[:, 0] > 0
    risk_set_sums = risk_set_sums[has_events]
    event_counts = event_sums[has_events, 0]
    observed_sums = event_sums[:, 1:].sum(axis=0)

    with np.errstate(all="ignore"):
        weighted_moments = risk_set_sums / risk_set_sums[:, :1, :1]
        means = weighted_moments[:, 0, 1:]
        covariances = (
            weighted_moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
        )
        return _Likelihood(
            coefficients,
            log_value=observed_sums @ coefficients
            - event_counts @ np.log(risk_set_sums[:, 0, 0]),
            gradient=observed_sums - event_counts @ means,
            information=np.tensordot(event_counts, covariances, axes=1),
        )
