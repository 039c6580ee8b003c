"""Eligible games grouped by tag, release year, price band, review tier and early access."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    struct,
    transform,
)

from saleclock.functions import all_not_null
from saleclock.functions.buckets import PRICE_BANDS, REVIEW_TIERS
from saleclock.operators.quantiles import describe
from saleclock.operators.reshape import (
    explode_cases,
    fill_missing_groups,
    create_literal_df,
    union_all,
)
from saleclock.plans.dashboard.cohorts import read_eligible_games
from saleclock.scratch import materialize

FACET_COLUMNS = ["facet", "facet_value"]


def explode_facets(games: DataFrame, facets: Mapping[str, Column]) -> DataFrame:
    """Explode each game into one row per non-null facet value, including each of its tags."""

    def build_facet_struct(facet: str, value: Column) -> Column:
        return struct(
            lit(facet).alias("facet"), value.cast("string").alias("facet_value")
        )

    tag_facets = transform("tags", lambda tag: build_facet_struct("tag", tag))
    other_facets = array(
        *[build_facet_struct(facet, value) for facet, value in facets.items()]
    )
    return games.select("*", inline(concat(tag_facets, other_facets))).where(
        all_not_null("facet_value")
    )


def list_filter_options(games: DataFrame) -> DataFrame:
    """Return game counts for each tag, the earliest and latest release year and each price band."""
    facets = {"year": col("release_year"), "price_band": col("price_band")}
    game_facets = explode_facets(games, facets)
    counts = materialize(
        game_facets.groupBy(*FACET_COLUMNS).agg(count("*").alias("games"))
    )

    years = counts.where("facet = 'year'").selectExpr(
        "min_by(struct(facet_value, games), int(facet_value)) AS year_min",
        "max_by(struct(facet_value, games), int(facet_value)) AS year_max",
    )
    year_bounds = years.select(
        explode_cases({name: name for name in years.columns}, "facet", "year")
    ).dropna()
    price_bands = create_literal_df(
        games.sparkSession,
        [("price_band", label) for label in PRICE_BANDS.labels],
        "facet string, facet_value string",
    )
    return union_all(
        [
            counts.where("facet = 'tag'"),
            year_bounds.select("facet", "year.*"),
            fill_missing_groups(price_bands, counts, ["games"]),
        ]
    )


def summarize_timing_by_facet(games: DataFrame) -> DataFrame:
    """Aggregate game counts and first-discount timing and depth per facet value."""
    facets = {
        "release_year": col("release_year"),
        "early_access": col("early_access"),
        "review_tier": REVIEW_TIERS.label("steam_review_score"),
    }
    projected = games.select(
        "tags",
        "release_year",
        "early_access",
        "steam_review_score",
        "right_censored",
        "days_to_first_discount",
        "first_discount_pct",
        "discounted_within_90_days",
    )
    game_facets = explode_facets(materialize(projected), facets)
    metrics = game_facets.groupBy(*FACET_COLUMNS).agg(
        expr("count(*) AS games"),
        expr("count_if(right_censored) AS censored_games"),
        expr("median(first_discount_pct) AS median_first_pct"),
        expr("100 * avg(int(discounted_within_90_days)) AS within_90_pct"),
    )
    # The built-in median suits percentages (at most 100 values), but durations are mostly unique.
    timing_stats = describe(game_facets, FACET_COLUMNS, "days_to_first_discount")
    return metrics.join(timing_stats, FACET_COLUMNS, "left").selectExpr(
        *FACET_COLUMNS,
        "games",
        "censored_games",
        "median AS median_days",
        "median_first_pct",
        "within_90_pct",
    )


def facet_domains(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Return the available values for the dashboard's filters."""
    return list_filter_options(read_eligible_games(spark, data_dir, published_dir))


def discount_timing_by_facet(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Summarize first discounts by tag, release year, review tier and early access."""
    return summarize_timing_by_facet(
        read_eligible_games(spark, data_dir, published_dir)
    )
