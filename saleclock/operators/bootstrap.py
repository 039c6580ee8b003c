"""Bootstrap confidence intervals for group means.

Uses the Poisson bootstrap: each resample gives each row a Poisson(1) weight, so tasks run
independently. The k rows that share a value get a single Poisson(k) draw, so the cost scales with
the number of distinct values. Draws are seeded by group and value, so the result does not depend
on row order, partitioning or task retries.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rank, when, xxhash64

from saleclock.operators.quantiles import count_values
from saleclock.operators.reshape import get_shuffle_partitions

# Floating-point sums depend on summation order; rounding to this precision keeps results stable.
_DECIMALS = 10
# A resample of n rows is empty with probability exp(-n). Groups below this size draw extra
# resamples to replace the empty ones.
_MIN_ROWS_FOR_NONEMPTY_RESAMPLE = 40
_DRAWS_PER_BLOCK = 1 << 20


def bootstrap_mean_intervals(
    df: DataFrame,
    group_col: str,
    value_col: str,
    resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each group's n, total and mean, with the mean's percentile interval (ci_low, ci_high)."""
    resample_sums = (
        _resample(count_values(df, [group_col], value_col), group_col, resamples, seed)
        .groupBy(group_col, "resample")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(total) AS total"),
            F.expr("min(lowest) AS lowest"),
            F.expr("max(highest) AS highest"),
        )
        .where("n > 0")
        .withColumn(
            "resample",
            rank().over(Window.partitionBy(group_col).orderBy("resample")) - 1,
        )
        .where(col("resample") <= resamples)
    )
    tail_prob = (1 - confidence_level) / 2
    sample_aggs = [
        F.expr(f"max({name}) FILTER (WHERE resample = 0) AS {name}")
        for name in ("n", "total", "lowest", "highest")
    ]
    bounds = f"percentile(total / n, array({tail_prob}D, {1 - tail_prob}D)) FILTER (WHERE resample > 0)"

    def clamp(expr: str, low: str, high: str) -> str:
        return f"greatest({low}, least({high}, {expr}))"

    return (
        resample_sums.groupBy(group_col)
        .agg(*sample_aggs, F.expr(f"{bounds} AS bounds"))
        .withColumn("mean", F.expr(clamp("total / n", "lowest", "highest")))
        .selectExpr(
            group_col,
            "n",
            "total",
            "mean",
            clamp(f"round(bounds[0], {_DECIMALS})", "lowest", "mean") + " AS ci_low",
            clamp(f"round(bounds[1], {_DECIMALS})", "mean", "highest") + " AS ci_high",
        )
    )


def _resample(
    counts: DataFrame, group_col: str, resamples: int, seed: int
) -> DataFrame:
    """Return partial sums `n` and `total` per group and resample. Resample 0 is the original data."""

    def draw_uniforms(seeds: np.ndarray, num_draws: int) -> np.ndarray:
        """Return one row per seed with its first `num_draws` SplitMix64 outputs, scaled to [0, 1)."""
        bits = (
            seeds[:, None]
            + np.arange(1, num_draws + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
        )
        bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
        bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
        return ((bits ^ bits >> 31) >> 11) / 2.0**53

    def invert_poisson_cdf(mean: int, probabilities: np.ndarray) -> np.ndarray:
        """Evaluate the inverse Poisson CDF, truncating tails with negligible probability mass."""
        half_width = 12 + 8 * math.isqrt(mean)
        outcomes = np.arange(max(mean - half_width, 0), mean + half_width)
        cumulative = np.exp(np.append(0, np.log(mean / outcomes[1:]).cumsum())).cumsum()
        return outcomes[np.searchsorted(cumulative, probabilities * cumulative[-1])]

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, num_draws), group_pdf in batch.groupby([group_col, "draws"]):
                n = np.zeros(num_draws + 1, dtype="int64")
                total = np.zeros(num_draws + 1)
                block_ids = np.arange(len(group_pdf)) * num_draws // _DRAWS_PER_BLOCK
                for (frequency, _), block in group_pdf.groupby(
                    ["frequency", block_ids]
                ):
                    uniforms = draw_uniforms(
                        block.seed.to_numpy().view(np.uint64), num_draws
                    )
                    weights = np.insert(
                        invert_poisson_cdf(frequency, uniforms), 0, frequency, axis=1
                    )
                    n += weights.sum(axis=0)
                    total += block.value.to_numpy() @ weights
                sums = {
                    group_col: label,
                    "resample": range(num_draws + 1),
                    "n": n,
                    "total": total,
                }
                yield pd.DataFrame(sums).assign(
                    lowest=group_pdf.value.min(), highest=group_pdf.value.max()
                )

    schema = (
        f"{group_col} {dict(counts.dtypes)[group_col]}, resample bigint, n bigint, total double,"
        " lowest double, highest double"
    )
    extra_draws = when(
        F.sum("frequency") < _MIN_ROWS_FOR_NONEMPTY_RESAMPLE, resamples + 200
    ).otherwise(0)
    with_draws = counts.join(
        counts.groupBy(group_col).agg((extra_draws + resamples).alias("draws")),
        group_col,
    )
    # Repartition explicitly: a row costs about a thousand draws, which its shuffle size doesn't show.
    repartitioned = with_draws.repartition(
        get_shuffle_partitions(counts.sparkSession), "value"
    )
    seeded = repartitioned.withColumn("seed", xxhash64(lit(seed), group_col, "value"))
    return seeded.mapInPandas(compute_partial_sums, schema)
