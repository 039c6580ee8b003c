"""Exact ranks, quantiles and box plot statistics for groups of any size.

Spark's built-in exact `percentile` holds all of a group's distinct values in one task. These
operators compute value counts first, which collapses duplicates before the shuffle, and then take
cumulative sums over blocks of adjacent values. Rows with a null group or value are excluded.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from saleclock.functions import all_not_null
from saleclock.operators.reshape import get_shuffle_partitions
from saleclock.operators.windows import GroupSum, RunningSum, with_window_values

# Blocks have equal width on a log scale, which suits counts, prices and durations without sampling
# the data. More shuffle partitions give narrower blocks. At the minimum width, a block spans
# 1/16,384 of its values' magnitude, and fewer than half a million blocks cover 0 to a trillion.
BLOCKS_PER_PARTITION = 16
MAX_BLOCKS_PER_LOG_UNIT = 16_384

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_IQRS = 1.5

_IS_LOW = f"value < q1 - {FENCE_IQRS} * (q3 - q1)"
_IS_HIGH = f"value > q3 + {FENCE_IQRS} * (q3 - q1)"


class FixedWidthBlocks(NamedTuple):
    """Blocks of a fixed `width`, shuffled into `tasks` partitions before values are counted.

    Use this for high-cardinality values that are close together on a log scale, such as
    timestamps. Heavily duplicated values should be pre-aggregated.
    """

    width: int
    tasks: int


def count_values(
    rows: DataFrame, group_cols: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return the `frequency` of each distinct `value` per group, with values cast to double.

    `weight` names an optional column holding the number of source rows each row represents.
    """
    return (
        rows.where(all_not_null(*group_cols, value))
        .groupBy(*group_cols, col(value).cast("double").alias("value"))
        .agg((F.sum(weight) if weight else count("*")).alias("frequency"))
    )


def rank_values(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rank the output of `count_values` within each group.

    Adds `last_rank` and `mean_rank`, the maximum and average 1-based rank of the rows tied on each
    value, along with the group's size `n` and sum `total`.
    """
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    blocks_per_log_unit = min(
        BLOCKS_PER_PARTITION * num_partitions, MAX_BLOCKS_PER_LOG_UNIT
    )
    block = expr(
        f"coalesce(floor(sign(value) * log1p(abs(value)) * {blocks_per_log_unit}), 0)"
    )
    return _rank_in_blocks(counts.withColumn("block", block), group_cols)


def _rank_in_blocks(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    window_aggs = {
        "last_rank": RunningSum("frequency"),
        "n": GroupSum("frequency"),
        "total": GroupSum(expr("frequency * value")),
    }
    ranked = with_window_values(counts, window_aggs, group_cols, ["value"], "block")
    return ranked.drop("block").withColumn(
        "mean_rank", expr("last_rank - (frequency - 1) / 2")
    )


def describe(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    weight: str | None = None,
    blocks: FixedWidthBlocks | None = None,
) -> DataFrame:
    """Return n, mean, stddev, min_value, q1, median, q3 and max_value for each non-empty group.

    Statistics that the caller does not select are not computed.
    """
    if blocks is None:
        return _describe_counts(
            count_values(rows, group_cols, value, weight), group_cols
        )
    block = expr(f"coalesce(floor(double({value}) / {blocks.width}), 0)")
    partitioned = rows.withColumn("block", block).repartition(
        blocks.tasks, "block", *group_cols
    )
    counts = count_values(partitioned, ["block", *group_cols], value, weight)
    return _describe_ranks(_rank_in_blocks(counts, group_cols), group_cols)


def box_stats(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    unit: float = 1,
    weight: str | None = None,
) -> DataFrame:
    """Return `describe` statistics plus whisker_low, whisker_high, outliers_low and outliers_high.

    The whiskers are the most extreme values within 1.5 interquartile ranges of the quartiles.
    Integers compare exactly against those fences, so pass cents or microseconds, and a `unit` to
    divide the results by. The per-group statistics are broadcast, so the groups should be a small,
    fixed set: one per box in the plot.
    """
    counts = count_values(rows, group_cols, value, weight)
    stats = _describe_counts(counts, group_cols)
    box_plot_stats = (
        counts.join(broadcast(stats), list(group_cols))
        .groupBy(*group_cols)
        .agg(
            *[
                expr(f"max({name}) AS {name}")
                for name in stats.columns
                if name not in group_cols
            ],
            expr(f"min(value) FILTER (WHERE NOT {_IS_LOW}) AS whisker_low"),
            expr(f"max(value) FILTER (WHERE NOT {_IS_HIGH}) AS whisker_high"),
            expr(f"sum(if({_IS_LOW}, frequency, 0)) AS outliers_low"),
            expr(f"sum(if({_IS_HIGH}, frequency, 0)) AS outliers_high"),
        )
    )
    scaled_cols = [
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value",
        "whisker_low",
        "whisker_high",
    ]
    return box_plot_stats.withColumns(
        {name: expr(f"{name} / {unit}") for name in scaled_cols}
    )


def find_outliers(
    rows: DataFrame, group_cols: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return each `value` outside the `box_stats` whiskers, with its `side` and `frequency`."""
    counts = count_values(rows, group_cols, value, weight)
    return (
        counts.join(broadcast(_describe_counts(counts, group_cols)), list(group_cols))
        .where(f"{_IS_LOW} OR {_IS_HIGH}")
        .selectExpr(
            *group_cols, "value", f"if({_IS_LOW}, 'low', 'high') AS side", "frequency"
        )
    )


def _describe_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return _describe_ranks(rank_values(counts, group_cols), group_cols)


def _describe_ranks(ranked: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sum_of_squares = "if(count(*) = 1, 0, sum(frequency * pow(value - total / n, 2)))"
    return ranked.groupBy(*group_cols).agg(
        expr("max(n) AS n"),
        expr("if(count(*) = 1, min(value), max(total / n)) AS mean"),
        expr(f"sqrt(try_divide({sum_of_squares}, max(n) - 1)) AS stddev"),
        expr("min(value) AS min_value"),
        *[_quantile(fraction).alias(name) for name, fraction in QUARTILES.items()],
        expr("max(value) AS max_value"),
    )


def _quantile(fraction: float) -> Column:
    """Linearly interpolate the sorted values at the 0-based position `fraction * (n - 1)`."""
    position = f"{fraction}D * (n - 1)"
    lower = f"min(value) FILTER (WHERE last_rank > floor({position}))"
    upper = f"min(value) FILTER (WHERE last_rank > ceil({position}))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")
