"""Run the full exploratory analysis as a single job.

The price history is scanned three times: for value counts, distinct sales and anomalies.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from saleclock.operators.profiles import (
    COLUMN_KEY,
    describe_numbers,
    describe_texts,
    describe_times,
    profile_columns,
    build_value_counts,
)
from saleclock.operators.reshape import explode_cases, union_with_label
from saleclock.plans.exploration.catalog import (
    bin_catalog,
    count_releases_by_month,
    cross_categories,
    measure_early_access,
)
from saleclock.plans.exploration.first_sales import (
    FIRST_SALES_TABLE,
    bin_waits,
    compare_peaks_by_wait,
    describe_waits,
    find_first_sales,
    grid_first_year_by_score,
    grid_waits_by_score,
    detect_anomalies,
)
from saleclock.plans.exploration.profiles import (
    ANALYSED_TABLES,
    correlate_attributes,
    tally_categories,
)
from saleclock.plans.exploration.sales import (
    bin_depths,
    box_prices,
    count_sales_by_month,
    distinct_sales,
    find_outlying_prices,
)
from saleclock.plans.exploration.tags import rank_tags, rank_tags_by_tier
from saleclock.scratch import materialize
from saleclock.session import run_concurrently
from saleclock.sources.warehouse import open_warehouse


class Chart(NamedTuple):
    """A chart's query, the query's inputs, and the columns that label each data point."""

    query: Callable[..., DataFrame]
    inputs: list
    labels: list[str]


def list_charts(
    tables: dict[str, DataFrame], sales: DataFrame, first_sales: DataFrame
) -> dict[str, Chart]:
    """Return all chart definitions, keyed by the name of the equivalent standalone job.

    The price history in `tables` may be passed pre-aggregated by `build_value_counts`.
    """
    games, tags, history = (tables[name] for name in ANALYSED_TABLES)
    crosstab_labels = ["row_variable", "row_value", "column_variable", "column_value"]
    return {
        "column_profile": Chart(profile_columns, [tables], [*COLUMN_KEY, "data_type"]),
        "numeric_summary": Chart(describe_numbers, [tables], COLUMN_KEY),
        "timestamp_summary": Chart(describe_times, [tables], COLUMN_KEY),
        "text_summary": Chart(describe_texts, [tables], [*COLUMN_KEY, "top_value"]),
        "value_frequencies": Chart(
            tally_categories, [tables], ["column_name", "value_text"]
        ),
        "correlation_matrix": Chart(
            correlate_attributes, [games], ["column_a", "column_b"]
        ),
        "catalog_histograms": Chart(bin_catalog, [games], ["measure", "bin_number"]),
        "catalog_crosstabs": Chart(cross_categories, [games], crosstab_labels),
        "release_seasonality": Chart(
            count_releases_by_month, [games], ["release_month"]
        ),
        "early_access_by_year": Chart(measure_early_access, [games], ["release_year"]),
        "top_tags": Chart(rank_tags, [tags], ["tag"]),
        "top_tags_per_review_tier": Chart(
            rank_tags_by_tier, [tags, games], ["review_tier", "tag"]
        ),
        "price_box_stats": Chart(box_prices, [history], ["measure"]),
        "price_outliers": Chart(
            find_outlying_prices, [history], ["measure", "side", "amount"]
        ),
        "discount_depth_histograms": Chart(
            bin_depths, [sales], ["measure", "bin_number"]
        ),
        "sale_seasonality": Chart(count_sales_by_month, [sales], ["sale_month"]),
        "first_sale_histogram": Chart(bin_waits, [first_sales], ["bin_number"]),
        "first_sale_spread": Chart(
            describe_waits, [first_sales], ["subset", "review_tier"]
        ),
        "first_sale_by_score": Chart(
            grid_waits_by_score, [first_sales], ["review_tier", "steam_score", "week"]
        ),
        "first_year_sales_by_score": Chart(
            grid_first_year_by_score,
            [first_sales],
            ["review_tier", "steam_score", "day"],
        ),
        "engagement_by_sale_bin": Chart(
            compare_peaks_by_wait, [first_sales], ["bin_number", "sale_bin"]
        ),
    }


def unpivot_chart_table(df: DataFrame, label_cols: list[str]) -> DataFrame:
    """Unpivot a chart table to `mark` (concatenated labels), `figure` (metric name) and `value`."""
    metrics = {
        name: col(name).cast("double") for name in df.columns if name not in label_cols
    }
    point_label = concat_ws(" / ", *label_cols).alias("mark")
    return df.select(point_label, explode_cases(metrics, "figure", "value"))


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tables for all exploratory charts, first sales and anomalies.

    Returns all chart metrics in one long-format table with columns chart, mark, figure and value.
    Timestamps in that table are Unix epoch seconds.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    tables = dict(zip(ANALYSED_TABLES, warehouse.read_all(*ANALYSED_TABLES)))
    history = tables["game_history"]
    tables["game_history"], sales = run_concurrently(
        spark,
        lambda: build_value_counts(history),
        lambda: materialize(distinct_sales(history)),
    )
    first_sales = warehouse.replace(
        FIRST_SALES_TABLE, find_first_sales(sales, tables["game_info"])
    )

    def write_chart_table(name: str, chart: Chart) -> DataFrame:
        return unpivot_chart_table(
            warehouse.replace(name, chart.query(*chart.inputs)), chart.labels
        )

    def write_anomalies() -> DataFrame:
        anomalies = detect_anomalies(history, first_sales)
        rule_counts = (
            warehouse.replace("price_anomalies", anomalies).groupBy("rule_name").count()
        )
        return unpivot_chart_table(rule_counts, ["rule_name"])

    charts = list_charts(tables, sales, first_sales)
    steps = {
        name: partial(write_chart_table, name, chart) for name, chart in charts.items()
    }
    steps["price_anomalies"] = write_anomalies
    return union_with_label(
        "chart", dict(zip(steps, run_concurrently(spark, *steps.values())))
    )
