"""Approximate metrics that scan the price history once and shuffle only fixed-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    trunc,
)

from saleclock.functions import all_not_null
from saleclock.functions.times import utc_date, utc_year
from saleclock.operators.reshape import explode_cases
from saleclock.plans.exploration.sales import MEASURES, sale_rows
from saleclock.sources.warehouse import read_table

PERCENTILES = (1, 25, 50, 75, 99)
# KLL sketches of this size have a rank error of about 1 in 5,000.
QUANTILE_SKETCH_SIZE = 16_384
# 2 ** 15 HLL registers give a standard error of about 0.6%.
SKETCH_BITS = 15
# Sketches are merged in two stages: within groups of this many tasks, then across groups.
TASKS_PER_MERGE = 1024


def estimate_quantiles(history: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact non-null count per year and measure."""
    measures = explode_cases(
        {name: col(name).cast("double") for name in MEASURES}, "measure", "value"
    )
    probabilities = lit([percentile / 100 for percentile in PERCENTILES])
    quantiles = kll_sketch_get_quantile_double("sketch", probabilities)
    exploded_quantiles = explode(map_from_arrays(lit(list(PERCENTILES)), quantiles))
    return (
        history.select(
            utc_year("observed_at").alias("price_year"), _task_group(), measures
        )
        .where(all_not_null("value"))
        .groupBy("price_year", "measure", "task_group")
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("price_year", "measure")
        .agg(F.sum("n").alias("n"), kll_merge_agg_double("sketch").alias("sketch"))
        .select("*", exploded_quantiles.alias("percentile", "estimate"))
        .select("price_year", "measure", "percentile", "n", "estimate")
    )


def estimate_games_on_sale(history: DataFrame) -> DataFrame:
    """Estimate the distinct games on sale for each month that has a sale.

    The yearly and 'all' rows are rolled up by merging the monthly sketches.
    """
    monthly_sketches = (
        sale_rows(history)
        .select(
            "game_id",
            trunc(utc_date("observed_at"), "month").alias("month"),
            _task_group(),
        )
        .groupBy("month", "task_group")
        .agg(
            count("*").alias("n"), hll_sketch_agg("game_id", SKETCH_BITS).alias("games")
        )
        .groupBy("month")
        .agg(F.sum("n").alias("n"), hll_union_agg("games").alias("games"))
    )
    periods = expr(
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n").alias("sale_rows"),
            hll_sketch_estimate(hll_union_agg("games")).alias("games_estimate"),
        )
    )


def _task_group() -> Column:
    return expr(f"spark_partition_id() div {TASKS_PER_MERGE} AS task_group")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and discount percentiles for each year."""
    return estimate_quantiles(read_table(spark, data_dir, "game_history"))


def approx_games_on_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct games on sale per month, per year and overall."""
    return estimate_games_on_sale(read_table(spark, data_dir, "game_history"))
