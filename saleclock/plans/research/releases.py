"""Test associations between release month and engagement, and between game features and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from saleclock.functions import all_not_null
from saleclock.functions.buckets import REVIEW_TIERS
from saleclock.operators.crosstabs import chi_square_test, crosstab
from saleclock.operators.inference import one_way_anova
from saleclock.operators.quantiles import describe
from saleclock.operators.reshape import (
    explode_cases,
    fill_missing_groups,
    create_label_df,
    create_literal_df,
)
from saleclock.plans.exploration.catalog import with_categories
from saleclock.sources.warehouse import read_table

# Steam had no early access before 2013, so older games would only dilute that comparison.
TESTED_FLAGS = {
    "mature": "mature",
    "achievements": "achievements",
    "early_access": "early_access",
    "early_access_since_2013": (
        "if(release_date > TIMESTAMP '2013-01-01 00:00:00Z', early_access, NULL)"
    ),
}


def describe_monthly_peaks(game_info: DataFrame) -> DataFrame:
    """Summarize peak players for each month with a release. `games` counts only known peaks."""
    games = with_categories(game_info).where(all_not_null("release_month"))
    peak_stats = describe(games, ["release_month"], "peak_player_count").selectExpr(
        "release_month", "n AS games", "mean AS mean_peak", "median AS median_peak"
    )
    return fill_missing_groups(
        games.select("release_month").distinct(), peak_stats, ["games"]
    )


def compare_months(game_info: DataFrame) -> DataFrame:
    anova = one_way_anova(
        with_categories(game_info), "release_month", "peak_player_count"
    )
    return anova.withColumnRenamed("n", "games")


def compare_flags_with_tiers(game_info: DataFrame) -> DataFrame:
    """Run a chi-square test of review tier against each of the `TESTED_FLAGS`."""
    flags = {name: expr(flag) for name, flag in TESTED_FLAGS.items()}
    observations = with_categories(game_info).select(
        col("review_tier").alias("row_value"),
        explode_cases(flags, "test_name", "column_value"),
    )
    results = chi_square_test(crosstab(observations, ["test_name"]), ["test_name"])
    test_names = create_label_df(game_info.sparkSession, "test_name", flags)
    return fill_missing_groups(
        test_names, results.withColumnRenamed("n", "games"), ["games"]
    )


def count_recent_tiers(game_info: DataFrame) -> DataFrame:
    """Count releases since 2013 for all ten combinations of review tier and early access."""
    counts = game_info.groupBy(
        REVIEW_TIERS.number("steam_score").alias("tier_number"),
        expr(TESTED_FLAGS["early_access_since_2013"]).alias("early_access"),
    ).agg(count("*").alias("games"))
    combinations = [
        (*tier, flag)
        for tier in REVIEW_TIERS.numbered_labels()
        for flag in (False, True)
    ]
    schema = "tier_number int, review_tier string, early_access boolean"
    all_groups = create_literal_df(game_info.sparkSession, combinations, schema)
    return fill_missing_groups(all_groups, counts, ["games"]).select(
        *all_groups.columns, "games"
    )


def early_access_tiers_since_2013(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games released after 1 January 2013 by review tier and early access."""
    return count_recent_tiers(read_table(spark, data_dir, "game_info"))


def peak_by_release_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median peak player count for each calendar month of release."""
    return describe_monthly_peaks(read_table(spark, data_dir, "game_info"))


def release_month_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether peak player counts differ between release months."""
    return compare_months(read_table(spark, data_dir, "game_info"))


def review_tier_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether review tier is independent of mature content, achievements and early access."""
    return compare_flags_with_tiers(read_table(spark, data_dir, "game_info"))
