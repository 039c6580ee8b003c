"""Least squares in a single aggregation, collecting only sums and covariances to the driver."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from saleclock.operators.reshape import create_literal_df

INTERCEPT = "intercept"

# Standardized terms are treated as collinear if some linear combination has variance below this.
SINGULARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Moments:
    n: int
    totals: np.ndarray
    constant: np.ndarray
    covariance: np.ndarray

    @property
    def means(self) -> np.ndarray:
        return self.totals / self.n

    @property
    def deviations(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))


class Estimate(NamedTuple):
    coefficient: float
    std_error: float


@dataclass(frozen=True)
class LinearFit:
    n: int
    r_squared: float | None
    estimates: dict[str, Estimate]
    """Estimates keyed by term, including the intercept; empty if the fit is degenerate."""


def build_estimates_table(
    spark: SparkSession, terms: Sequence[str], estimates: Mapping[str, Estimate]
) -> DataFrame:
    """Return one row per term, with a null coefficient and standard error if it has no estimate."""
    rows = [(term, *estimates.get(term, (None, None))) for term in terms]
    return create_literal_df(
        spark, rows, "term string, coefficient double, std_error double"
    )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute sums and population covariances. Columns must be numeric or Boolean, with no nulls."""
    col_exprs = [f"double({name})" for name in columns]
    upper_indices = np.triu_indices(len(col_exprs))

    def build_array_sql(expressions) -> str:
        return f"array({', '.join(expressions)})"

    n, totals, is_constant, covariances = df.selectExpr(
        "count(*)",
        build_array_sql(f"coalesce(sum({expr}), 0)" for expr in col_exprs),
        build_array_sql(f"min({expr}) <=> max({expr})" for expr in col_exprs),
        build_array_sql(
            f"coalesce(covar_pop({col_exprs[i]}, {col_exprs[j]}), 0)"
            for i, j in zip(*upper_indices)
        ),
    ).first()
    cov_matrix = np.empty((len(col_exprs), len(col_exprs)))
    cov_matrix[upper_indices] = cov_matrix.T[upper_indices] = covariances
    return Moments(n, np.array(totals), np.array(is_constant), cov_matrix)


def fit_least_squares(df: DataFrame, outcome: str, terms: Sequence[str]) -> LinearFit:
    """Fit ordinary least squares with an intercept and classical standard errors.

    Returns no estimates if there are too few rows, the terms are collinear or the outcome is
    constant. MLlib would instead fall back to an iterative solver and return a non-unique solution.
    """
    moments = compute_moments(df, [*terms, outcome])
    residual_dof = moments.n - len(terms) - 1
    if residual_dof < 1 or moments.constant.any():
        return LinearFit(moments.n, None, {})
    scales = np.outer(moments.deviations[:-1], moments.deviations[:-1])
    correlation = moments.covariance[:-1, :-1] / scales
    if np.linalg.eigvalsh(correlation)[0] < SINGULARITY_TOLERANCE:
        return LinearFit(moments.n, None, {})

    precision = np.linalg.inv(correlation) / scales
    cov_xy = moments.covariance[:-1, -1]
    outcome_variance = moments.covariance[-1, -1]
    means = moments.means[:-1]
    slopes = precision @ cov_xy
    residual_variance = max(outcome_variance - slopes @ cov_xy, 0.0)

    coefficients = [moments.means[-1] - slopes @ means, *slopes]
    variance_factors = np.array([1 + means @ precision @ means, *np.diag(precision)])
    estimates = map(
        Estimate,
        coefficients,
        np.sqrt(variance_factors * residual_variance / residual_dof),
    )
    r_squared = float(1 - residual_variance / outcome_variance)
    return LinearFit(moments.n, r_squared, dict(zip([INTERCEPT, *terms], estimates)))
