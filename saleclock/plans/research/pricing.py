"""Analyze peak player counts by price, defined as a game's highest recorded regular price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from saleclock.functions import alias_expressions
from saleclock.functions.buckets import price_tier
from saleclock.functions.prices import (
    CENTS_PER_DOLLAR,
    rounded_cents,
    to_cents,
    to_dollars,
)
from saleclock.operators.histograms import histograms
from saleclock.operators.inference import (
    kruskal_wallis_test,
    one_way_anova,
    pairwise_t_tests,
)
from saleclock.operators.regression import (
    INTERCEPT,
    build_estimates_table,
    fit_least_squares,
)
from saleclock.plans.research.day_one import with_log_peak
from saleclock.sources.warehouse import read_table, read_tables

BIN_WIDTH_CENTS = 500

REGRESSION_TERMS = {
    "log_price": "log1p(top_price)",
    "score": "steam_score / 100",
    "early_access": "early_access",
    "achievements": "achievements",
    "mature": "mature",
}


def get_top_prices(history: DataFrame) -> DataFrame:
    """Return each game's highest regular price (even if invalid), its first timestamp and tier."""
    sort_key = "if(cents IS NULL, NULL, struct(-cents, observed_at))"
    return (
        history.withColumn("cents", rounded_cents("regular_price"))
        .groupBy("game_id")
        .agg(
            expr("max(cents) AS top_cents"),
            expr(f"min_by(observed_at, {sort_key}) AS top_price_at"),
        )
        .withColumn("top_price", to_dollars("top_cents"))
        .withColumn("top_cents", to_cents("top_price"))
        .withColumn("price_tier", price_tier("top_price"))
    )


def build_priced_games(history: DataFrame, game_info: DataFrame) -> DataFrame:
    """Return every game in the price history with its top price and metadata, if available."""
    return get_top_prices(history).join(game_info, "game_id", "left")


def build_tier_sample(priced_games: DataFrame) -> DataFrame:
    """Select the price tier, peak and log peak of games with a non-negative peak player count."""
    return with_log_peak(priced_games).select(
        "price_tier", "peak_player_count", "log_peak"
    )


def bin_top_prices(history: DataFrame) -> DataFrame:
    """Bin paid games by top price. Omit empty bins, since one outlier could create millions."""
    paid_games = get_top_prices(history).where("top_cents > 0")
    values = paid_games.selectExpr("'top_price' AS measure", "top_cents AS value")
    bin_count = expr(f"greatest(high DIV {BIN_WIDTH_CENTS}, 1)")
    histogram = histograms(values, bin_count, unit=CENTS_PER_DOLLAR, keep_empty=False)
    return histogram.drop("measure").withColumnRenamed("n", "games")


def compare_tiers(sample: DataFrame) -> DataFrame:
    return one_way_anova(sample, "price_tier", "log_peak").withColumnRenamed(
        "n", "games"
    )


def compare_tier_pairs(sample: DataFrame) -> DataFrame:
    return pairwise_t_tests(sample, "price_tier", "log_peak").withColumnsRenamed(
        {"label_a": "tier_a", "label_b": "tier_b", "n_a": "games_a", "n_b": "games_b"}
    )


def compare_tier_ranks(sample: DataFrame) -> DataFrame:
    result = kruskal_wallis_test(sample, "price_tier", "peak_player_count")
    return result.withColumnRenamed("n", "games")


def regress_peaks(priced_games: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log peak on complete cases and return one row per term."""
    games = with_log_peak(priced_games).where("top_price >= 0")
    sample = games.select("log_peak", *alias_expressions(REGRESSION_TERMS)).dropna()
    fit = fit_least_squares(sample, "log_peak", list(REGRESSION_TERMS))
    estimates = build_estimates_table(
        sample.sparkSession, [INTERCEPT, *REGRESSION_TERMS], fit.estimates
    )
    return estimates.withColumns(
        {
            "games": lit(fit.n).cast("bigint"),
            "r_squared": lit(fit.r_squared).cast("double"),
        }
    )


def read_priced_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_priced_games(
        *read_tables(spark, data_dir, "game_history", "game_info")
    )


def game_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's highest recorded regular price and the corresponding price tier."""
    return read_priced_games(spark, data_dir).select(
        "game_id", "top_price", "top_price_at", "price_tier", "peak_player_count"
    )


def top_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of paid games' top prices, with bins about five dollars wide."""
    return bin_top_prices(read_table(spark, data_dir, "game_history"))


def price_tier_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of log peak by price tier and report the variance explained."""
    return compare_tiers(build_tier_sample(read_priced_games(spark, data_dir)))


def price_tier_pairwise_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise t-tests of log peak by price tier, with adjusted p-values and effect sizes."""
    return compare_tier_pairs(build_tier_sample(read_priced_games(spark, data_dir)))


def price_tier_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a nonparametric Kruskal-Wallis test of peak player counts across price tiers."""
    return compare_tier_ranks(build_tier_sample(read_priced_games(spark, data_dir)))


def peak_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log peak on log price, controlling for review score and the three boolean flags."""
    return regress_peaks(read_priced_games(spark, data_dir))
