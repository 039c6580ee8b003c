"""Hypothesis tests for comparing a small number of arbitrarily large groups.

Spark aggregates each group to its count, mean and variance, or to a rank sum, and the test
statistic is an expression over those aggregates. Rows with a null group or value are dropped, and
any result that would require division by zero is null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, try_divide

from saleclock.functions import all_not_null
from saleclock.functions.distributions import chi_square_tail, f_tail, t_tails
from saleclock.operators.quantiles import count_values, rank_values
from saleclock.operators.reshape import explode_cases
from saleclock.scratch import materialize


def group_moments(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return one row with `groups`, an array of each group's label, n, mean and sample variance.

    A constant group gets its exact value and a variance of exactly 0, free of rounding error.
    """
    is_constant = f"min({value_col}) = max({value_col})"
    return (
        df.where(all_not_null(group_col, value_col))
        .groupBy(col(group_col).alias("label"))
        .agg(
            expr("count(*) AS n"),
            expr(f"if({is_constant}, min({value_col}), avg({value_col})) AS mean"),
            expr(f"if({is_constant}, 0, var_samp({value_col})) AS variance"),
        )
        .selectExpr(
            "sort_array(collect_list(struct(label, n, mean, variance))) AS groups"
        )
    )


def one_way_anova(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Run a one-way ANOVA of `value_col` across groups and return a single row."""

    def sum_over_groups(term: str) -> str:
        return f"if(size(groups) > 0, aggregate(groups, 0D, (sum, g) -> sum + {term}), NULL)"

    # Subtract the first group's mean so that equal means differ by exactly 0.
    shifted_mean = "(g.mean - groups[0].mean)"
    return (
        group_moments(df, group_col, value_col)
        .selectExpr(
            "groups",
            f"bigint({sum_over_groups('g.n')}) AS n",
            "size(groups) AS group_count",
        )
        .withColumn("centre", expr(f"{sum_over_groups(f'g.n * {shifted_mean}')} / n"))
        .selectExpr(
            "coalesce(n, 0) AS n",
            "group_count",
            f"{sum_over_groups(f'g.n * pow({shifted_mean} - centre, 2)')} AS ss_between",
            f"{sum_over_groups('(g.n - 1) * g.variance')} AS ss_within",
            "if(group_count > 0, group_count - 1L, NULL) AS df_between",
            "n - group_count AS df_within",
        )
        .withColumn("ms_between", try_divide("ss_between", "df_between"))
        .withColumn("ms_within", try_divide("ss_within", "df_within"))
        .withColumn("f_statistic", try_divide("ms_between", "ms_within"))
        .withColumn("p_value", f_tail("f_statistic", "df_between", "df_within"))
        .withColumn(
            "eta_squared", expr("try_divide(ss_between, ss_between + ss_within)")
        )
    )


def welch_test(df: DataFrame, flag_col: str, value_col: str) -> DataFrame:
    """Run Welch's two-sided t-test of flagged (a) against unflagged (b) rows; return one row."""
    pair = group_moments(df, flag_col, value_col).selectExpr(
        "get(filter(groups, g -> g.label), 0) AS a",
        "get(filter(groups, g -> NOT g.label), 0) AS b",
    )
    return _with_welch_statistic(pair).select(
        expr("coalesce(a.n, 0) AS n_a"),
        expr("coalesce(b.n, 0) AS n_b"),
        expr("a.mean AS mean_a"),
        expr("b.mean AS mean_b"),
        "t_statistic",
        "df",
        t_tails("t_statistic", "df").alias("p_value"),
    )


def pairwise_t_tests(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Run two-sided t-tests on all pairs of groups, with Bonferroni correction and Hedges' g.

    Groups of equal size use Student's t-test, which then has the same statistic as Welch's.
    """
    pairs = (
        group_moments(df, group_col, value_col)
        .selectExpr("groups", "size(groups) AS k", "posexplode(groups) AS (place, a)")
        .selectExpr(
            "k * (k - 1) / 2 AS tests", "a", "explode(slice(groups, place + 2, k)) AS b"
        )
    )
    pooled_variance = (
        "((a.n - 1) * a.variance + (b.n - 1) * b.variance) / (a.n + b.n - 2)"
    )
    hedges_g = (
        f"(a.mean - b.mean) / sqrt({pooled_variance}) * (1 - 3 / (4 * (a.n + b.n) - 9))"
    )
    return (
        _with_welch_statistic(pairs)
        .withColumn("df", expr("if(testable AND a.n = b.n, a.n + b.n - 2, df)"))
        .withColumn("p_value", t_tails("t_statistic", "df"))
        .selectExpr(
            "a.label AS label_a",
            "b.label AS label_b",
            "a.n AS n_a",
            "b.n AS n_b",
            "t_statistic",
            "df",
            "p_value",
            "if(testable, least(1D, p_value * tests), NULL) AS p_corrected",
            f"if(testable, {hedges_g}, NULL) AS hedges_g",
        )
    )


def _with_welch_statistic(pairs: DataFrame) -> DataFrame:
    """Add Welch's statistic and degrees of freedom for the moments in columns `a` and `b`."""
    se_squared_a = "(a.variance / a.n)"
    se_squared_b = "(b.variance / b.n)"
    statistic = f"(a.mean - b.mean) / sqrt({se_squared_a} + {se_squared_b})"
    dof_denominator = (
        f"pow({se_squared_a}, 2) / (a.n - 1) + pow({se_squared_b}, 2) / (b.n - 1)"
    )
    return pairs.selectExpr(
        "*", "a.n > 1 AND b.n > 1 AND a.variance + b.variance > 0 AS testable"
    ).selectExpr(
        "*",
        f"if(testable, {statistic}, NULL) AS t_statistic",
        f"if(testable, pow({se_squared_a} + {se_squared_b}, 2) / ({dof_denominator}), NULL) AS df",
    )


def kruskal_wallis_test(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's n and mean_rank, with the tie-corrected H test across all groups."""
    counts = materialize(count_values(df, [group_col], value_col))
    pooled_counts = counts.groupBy("value").agg(F.sum("frequency").alias("frequency"))
    ranks = rank_values(pooled_counts, []).selectExpr(
        "value", "frequency AS ties", "n", "mean_rank"
    )
    group_stats = (
        counts.join(ranks, "value")
        .groupBy(group_col)
        .agg(
            expr("sum(frequency) AS n"),
            expr("sum(frequency * mean_rank) / sum(frequency) AS mean_rank"),
            expr("sum(frequency * (mean_rank - (n + 1) / 2)) AS deviation"),
            expr("sum(frequency * pow(mean_rank - (n + 1) / 2, 2)) AS squares"),
        )
    )
    # H is (N - 1) times the ratio of the ranks' between-group to total sum of squares. This form
    # needs no separate tie correction.
    statistic = "try_divide((sum(n) - 1) * sum(pow(deviation, 2) / n), sum(squares))"
    result = group_stats.selectExpr(
        f"collect_list(struct({group_col}, n, mean_rank)) AS groups",
        f"if(count(*) > 1, {statistic}, NULL) AS h_statistic",
        "int(count(*) - 1) AS df",
    ).withColumn("p_value", chi_square_tail("h_statistic", "df"))
    return result.select(inline("groups"), "h_statistic", "df", "p_value")


def rank_correlation(
    df: DataFrame, group_cols: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute Spearman's `rho` per group over the `n` rows where both columns are non-null."""
    points = materialize(
        df.where(all_not_null(x_col, y_col))
        .groupBy(
            *group_cols,
            col(x_col).cast("double").alias("x"),
            col(y_col).cast("double").alias("y"),
        )
        .agg(count("*").alias("weight"))
    )
    counts = (
        points.select(
            *group_cols, "weight", explode_cases({"x": "x", "y": "y"}, "axis", "value")
        )
        .groupBy(*group_cols, "axis", "value")
        .agg(F.sum("weight").alias("frequency"))
    )
    ranks = materialize(
        rank_values(counts, [*group_cols, "axis"]).selectExpr(
            *group_cols, "axis", "value", "mean_rank - (n + 1) / 2 AS centred"
        )
    )
    for axis in ("x", "y"):
        axis_ranks = ranks.where(col("axis") == axis)
        axis_ranks = axis_ranks.selectExpr(
            *group_cols, f"value AS {axis}", f"centred AS rank_{axis}"
        )
        points = points.join(axis_ranks, [*group_cols, axis])
    sum_squares_product = (
        "sum(weight * rank_x * rank_x) * sum(weight * rank_y * rank_y)"
    )
    return points.groupBy(*group_cols).agg(
        expr("sum(weight) AS n"),
        expr(
            f"try_divide(sum(weight * rank_x * rank_y), sqrt({sum_squares_product})) AS rho"
        ),
    )
