"""Exploratory statistics on prices and sales in the raw price history.

A sale here is any record with a discount percent in the valid range. Unlike discounts in the
lifecycle tables, its prices are not validated against that percent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, lit

from saleclock.functions.prices import CENTS_PER_DOLLAR, is_sale, to_cents
from saleclock.functions.times import utc_month
from saleclock.operators.histograms import histograms
from saleclock.operators.profiles import select_with_weight
from saleclock.operators.quantiles import box_stats, find_outliers
from saleclock.operators.reshape import (
    explode_cases,
    fill_missing_groups,
    create_label_df,
)
from saleclock.plans.exploration.catalog import calendar_months
from saleclock.sources.warehouse import read_table

SALE_SCHEMA = "game_id string, observed_at timestamp, discount_pct int"
MEASURES = ("deal_price", "regular_price", "discount_pct")
DEPTH_BINS = 25


def sale_rows(history: DataFrame) -> DataFrame:
    """Return sale records with the `SALE_SCHEMA` columns, without deduplicating them."""
    return history.where(is_sale("discount_pct")).select(
        "game_id", "observed_at", "discount_pct"
    )


def distinct_sales(history: DataFrame) -> DataFrame:
    return sale_rows(history).distinct()


def summarize_sales(history: DataFrame) -> DataFrame:
    """Aggregate discounts for each game with a sale. Sales are not weighted by duration."""
    sales_by_game = distinct_sales(history).groupBy("game_id")
    return sales_by_game.agg(
        count("*").alias("sale_count"),
        F.min("discount_pct").alias("min_pct"),
        F.max("discount_pct").alias("max_pct"),
        avg("discount_pct").alias("mean_pct"),
    )


def bin_depths(sales: DataFrame) -> DataFrame:
    """Build the 'sale', 'game_min' and 'game_max' discount histograms from deduplicated sales."""
    game_extremes = (
        sales.groupBy("game_id")
        .agg(
            F.min("discount_pct").alias("game_min"),
            F.max("discount_pct").alias("game_max"),
        )
        .unpivot([], ["game_min", "game_max"], "measure", "value")
    )
    depths = sales.selectExpr("'sale' AS measure", "discount_pct AS value")
    return histograms(depths.unionByName(game_extremes), lit(DEPTH_BINS)).drop(
        "bin_count"
    )


def count_sales_by_month(sales: DataFrame) -> DataFrame:
    """Count already deduplicated sales by UTC month of observation, returning all 12 months."""
    counts = sales.groupBy(utc_month("observed_at").alias("sale_month")).agg(
        count("*").alias("sale_count"), count_distinct("game_id").alias("games")
    )
    months = calendar_months(sales.sparkSession, "sale_month")
    return fill_missing_groups(months, counts, ["sale_count", "games"])


def box_prices(history: DataFrame) -> DataFrame:
    """Compute box plot statistics for both prices and the discount percent over all stored rows."""
    stats = box_stats(
        _unpivot_scaled_measures(history),
        ["measure"],
        "value",
        CENTS_PER_DOLLAR,
        "weight",
    )
    measures = create_label_df(history.sparkSession, "measure", MEASURES)
    plot_stats = stats.drop("mean", "stddev", "min_value", "max_value")
    return fill_missing_groups(
        measures, plot_stats, ["n", "outliers_low", "outliers_high"]
    )


def find_outlying_prices(history: DataFrame) -> DataFrame:
    """Return the distinct values outside the `box_prices` whiskers, with their row counts."""
    return find_outliers(
        _unpivot_scaled_measures(history), ["measure"], "value", "weight"
    ).selectExpr(
        "measure",
        f"value / {CENTS_PER_DOLLAR} AS amount",
        "side",
        "frequency AS row_count",
    )


def _unpivot_scaled_measures(history: DataFrame) -> DataFrame:
    """Unpivot to a `measure` and an integer `value`, in cents or hundredths of a percent."""
    values = explode_cases(
        {name: to_cents(name) for name in MEASURES}, "measure", "value"
    )
    return select_with_weight(history, MEASURES).select("weight", values)


def discount_range_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's sale count and its minimum, maximum and mean discount."""
    return summarize_sales(read_table(spark, data_dir, "game_history"))


def discount_depth_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of all discounts and of the per-game minimum and maximum discounts."""
    return bin_depths(distinct_sales(read_table(spark, data_dir, "game_history")))


def sale_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and distinct games with a sale per calendar month."""
    return count_sales_by_month(
        distinct_sales(read_table(spark, data_dir, "game_history"))
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles, whiskers and outlier counts for deal price, regular price and discount."""
    return box_prices(read_table(spark, data_dir, "game_history"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box plot outliers for prices and discounts, with their frequencies."""
    return find_outlying_prices(read_table(spark, data_dir, "game_history"))
