"""Catalog distributions: scores, audience sizes, flags by review tier, and release dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, map_from_arrays

from saleclock.functions.buckets import review_tier
from saleclock.functions.times import utc_month, utc_year
from saleclock.operators.bootstrap import bootstrap_mean_intervals
from saleclock.operators.crosstabs import crosstab
from saleclock.operators.histograms import histograms
from saleclock.operators.reshape import fill_missing_groups, create_literal_df
from saleclock.sources.warehouse import read_table

RECENT_YEAR = 2024
HISTOGRAM_BINS = {"steam_score": 25, "collected": 50, "steam_review_count": 500}
# (row variable, column variable) pairs.
CROSSTABS = (
    ("mature", "review_tier"),
    ("review_tier", "achievements"),
    ("review_tier", "early_access"),
    ("achievements", "mature"),
    ("release_month", "review_tier"),
)


def with_categories(game_info: DataFrame) -> DataFrame:
    """Add each game's review_tier, release_year and release_month."""
    return game_info.withColumns(
        {
            "review_tier": review_tier("steam_score"),
            "release_year": utc_year("release_date"),
            "release_month": utc_month("release_date"),
        }
    )


def calendar_months(spark: SparkSession, column_name: str) -> DataFrame:
    return create_literal_df(
        spark, [(month,) for month in range(1, 13)], f"{column_name} int"
    )


def bin_catalog(game_info: DataFrame) -> DataFrame:
    """Compute a histogram for each column in `HISTOGRAM_BINS`."""
    values = game_info.unpivot([], list(HISTOGRAM_BINS), "measure", "value")
    bins_by_measure = map_from_arrays(
        lit(list(HISTOGRAM_BINS)), lit(list(HISTOGRAM_BINS.values()))
    )
    histogram_df = histograms(values, bins_by_measure[col("measure")])
    return histogram_df.drop("bin_count").withColumnRenamed("n", "games")


def cross_categories(game_info: DataFrame) -> DataFrame:
    """Cross-tabulate each pair in `CROSSTABS`, with the game count and row share per cell."""
    cell_structs = ", ".join(
        f"struct('{row}' AS row_variable, '{column}' AS column_variable,"
        f" string({row}) AS row_value, string({column}) AS column_value)"
        for row, column in CROSSTABS
    )
    observations = with_categories(game_info).selectExpr(
        f"inline(array({cell_structs}))"
    )
    return crosstab(observations, ["row_variable", "column_variable"]).selectExpr(
        *observations.columns, "n AS games", "n / row_total AS row_share"
    )


def count_releases_by_month(game_info: DataFrame, year: int = RECENT_YEAR) -> DataFrame:
    """Count releases for each of the 12 calendar months, across all years and in `year`."""
    counts = (
        with_categories(game_info)
        .groupBy("release_month")
        .agg(
            count("*").alias("releases"),
            count_if(col("release_year") == year).alias(f"releases_{year}"),
        )
    )
    months = calendar_months(game_info.sparkSession, "release_month")
    return fill_missing_groups(months, counts, counts.columns[1:])


def measure_early_access(game_info: DataFrame) -> DataFrame:
    """Count games with a non-null flag and compute their early-access share per release year."""
    return bootstrap_mean_intervals(
        with_categories(game_info), "release_year", "early_access"
    ).selectExpr(
        "release_year",
        "n AS games",
        "bigint(total) AS early_access_games",
        "mean AS share",
        "ci_low",
        "ci_high",
    )


def catalog_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of review score, owner count and review count."""
    return bin_catalog(read_table(spark, data_dir, "game_info"))


def catalog_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate review tier, maturity, achievements, early access and release month."""
    return cross_categories(read_table(spark, data_dir, "game_info"))


def release_seasonality(
    spark: SparkSession, data_dir: str, year: int = RECENT_YEAR
) -> DataFrame:
    """Count releases per calendar month, across all years and in `year`."""
    return count_releases_by_month(read_table(spark, data_dir, "game_info"), year)


def early_access_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the early-access share per release year, with a 95% bootstrap confidence interval."""
    return measure_early_access(read_table(spark, data_dir, "game_info"))
