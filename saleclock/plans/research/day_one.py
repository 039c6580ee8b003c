"""Compare peak player counts between games with and without a day-one sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, log1p

from saleclock.operators.bootstrap import bootstrap_mean_intervals
from saleclock.operators.inference import welch_test
from saleclock.plans.exploration.first_sales import read_first_sales


def with_log_peak(games: DataFrame) -> DataFrame:
    """Filter to non-negative peak player counts and add `log_peak` to limit outlier influence."""
    valid_games = games.where("peak_player_count >= 0")
    return valid_games.withColumn("log_peak", log1p("peak_player_count"))


def day_one_sample(first_sales: DataFrame) -> DataFrame:
    """Select games first on sale at or after release, and add `day_one_sale` and `log_peak`."""
    post_release_sales = with_log_peak(first_sales).where("first_sale_days >= 0")
    return post_release_sales.withColumn("day_one_sale", expr("first_sale_days <= 1"))


def compare_day_one_peaks(first_sales: DataFrame) -> DataFrame:
    """Run Welch's t-test on log peaks and back-transform the mean difference to a ratio."""
    return welch_test(
        day_one_sample(first_sales), "day_one_sale", "log_peak"
    ).selectExpr(
        "n_a AS day_one_games",
        "n_b AS other_games",
        "mean_a AS day_one_mean",
        "mean_b AS other_mean",
        "t_statistic",
        "df",
        "p_value",
        "exp(mean_a - mean_b) AS peak_ratio",
        "100 * expm1(mean_a - mean_b) AS peak_change_pct",
    )


def day_one_sale_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether peak player counts differ for games with a day-one sale, and by how much."""
    return compare_day_one_peaks(read_first_sales(spark, data_dir))


def day_one_peak_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean log peak by `day_one_sale`, with 95% bootstrap confidence intervals."""
    sample = day_one_sample(read_first_sales(spark, data_dir))
    return bootstrap_mean_intervals(sample, "day_one_sale", "log_peak").selectExpr(
        "day_one_sale", "n AS games", "mean AS mean_log_peak", "ci_low", "ci_high"
    )
