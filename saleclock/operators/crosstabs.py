"""Contingency tables and chi-square tests for categorical variables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, when

from saleclock.functions import all_not_null
from saleclock.functions.distributions import chi_square_tail


def crosstab(observations: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Cross-tabulate `row_value` by `column_value` for each group, including zero-count cells.

    Observations with a null in either column are dropped. The variables are categorical, so each
    table is small regardless of the number of observations. Returns each cell's `n`, `row_total`,
    `column_total` and `table_total`.
    """

    def total_by(*columns: str):
        return F.sum("n").over(Window.partitionBy(*group_cols, *columns))

    cell_key = "struct(row_value, column_value)"
    return (
        observations.where(all_not_null("row_value", "column_value"))
        .groupBy(*group_cols, "row_value", "column_value")
        .count()
        .groupBy(*group_cols)
        .agg(
            expr("collect_set(row_value) AS row_values"),
            expr("collect_set(column_value) AS column_values"),
            expr(
                f"map_from_entries(collect_list(struct({cell_key}, count))) AS counts"
            ),
        )
        .withColumn("row_value", explode("row_values"))
        .withColumn("column_value", explode("column_values"))
        .selectExpr(
            *group_cols,
            "row_value",
            "column_value",
            f"coalesce(counts[{cell_key}], 0) AS n",
        )
        .withColumns(
            {
                "row_total": total_by("row_value"),
                "column_total": total_by("column_value"),
                "table_total": total_by(),
            }
        )
    )


def chi_square_test(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Run Pearson's test of independence and compute Cramer's V for each table from `crosstab`.

    Yates's continuity correction is applied to 2x2 tables. A table with a single row or column has
    no degrees of freedom: its statistic is 0 and its p-value is 1.
    """
    with_expected = cells.withColumn(
        "expected", expr("row_total / table_total * column_total")
    )
    sums = with_expected.groupBy(*group_cols).agg(
        expr("sum(n) AS n"),
        expr("size(collect_set(row_value)) - 1 AS free_rows"),
        expr("size(collect_set(column_value)) - 1 AS free_columns"),
        expr("sum(pow(n - expected, 2) / expected) AS plain"),
        expr(
            "sum(pow(greatest(abs(n - expected) - 0.5, 0), 2) / expected) AS corrected"
        ),
    )
    statistic = "CASE df WHEN 0 THEN 0 WHEN 1 THEN corrected ELSE plain END"
    p_value = when(col("df") == 0, 1.0).otherwise(chi_square_tail("chi_square", "df"))
    return (
        sums.withColumn("df", expr("free_rows * free_columns"))
        .withColumn("chi_square", expr(statistic))
        .select(
            *group_cols,
            "n",
            "df",
            "chi_square",
            p_value.alias("p_value"),
            expr(
                "sqrt(try_divide(chi_square, n * least(free_rows, free_columns))) AS cramers_v"
            ),
        )
    )
