"""Factors associated with an early first discount, among games with reliable timing data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from saleclock.functions import all_not_null
from saleclock.operators.inference import rank_correlation
from saleclock.operators.regression import build_estimates_table
from saleclock.operators.reshape import (
    explode_cases,
    fill_missing_groups,
    create_literal_df,
)
from saleclock.operators.survival import fit_proportional_hazards, kaplan_meier
from saleclock.plans.dashboard.cohorts import eligible_games
from saleclock.plans.lifecycle.summary import read_and_summarize
from saleclock.scratch import materialize

HAZARD_TERMS = {
    "log_price": "ln(release_price_usd)",
    "score": "steam_review_score / 100",
    "early_access": "early_access",
    "release_year": "release_year - 2020",
}
DISCOUNT_MEASURES = ("days_to_first_discount", "first_discount_pct")
OUTCOMES = ("steam_review_score", "steam_review_count", "peak_player_count")

# Days to the first discount, or to the end of follow-up for censored games, rounded up.
_DAY_NUMBER = "int(ceil(coalesce(days_to_first_discount, followup_days))) AS day_number"


def estimate_survival_curves(games: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier curve of time to first discount for each price band."""
    priced_games = games.where(all_not_null("price_band")).selectExpr("*", _DAY_NUMBER)
    return kaplan_meier(
        priced_games, "price_band", "day_number", "has_observed_discount"
    ).selectExpr(
        "price_band",
        "day_number",
        "at_risk",
        "events AS discounted_games",
        "censored AS censored_games",
        "surviving AS undiscounted_share",
    )


def fit_hazard_model(games: DataFrame) -> DataFrame:
    """Fit a Cox model, with one row per term. A hazard ratio above 1 means an earlier discount."""
    term_exprs = [f"{formula} AS {term}" for term, formula in HAZARD_TERMS.items()]
    event_col = "has_observed_discount"
    sample = materialize(games.selectExpr(_DAY_NUMBER, event_col, *term_exprs).dropna())
    fit = fit_proportional_hazards(sample, "day_number", event_col, list(HAZARD_TERMS))
    estimates = build_estimates_table(
        games.sparkSession, list(HAZARD_TERMS), fit.estimates
    )
    return estimates.selectExpr(
        "term",
        "coefficient",
        "exp(coefficient) AS hazard_ratio",
        "std_error",
        f"{fit.subjects}L AS games",
        f"{fit.events}L AS discounted_games",
    )


def correlate_timing_with_success(games: DataFrame) -> DataFrame:
    """Compute Spearman's rho for each discount measure and outcome, over discounted games."""

    def unpivot(columns: tuple[str, ...], label_col: str, value_col: str) -> Column:
        return explode_cases(
            {name: col(name).cast("double") for name in columns}, label_col, value_col
        )

    points = (
        games.where("has_observed_discount")
        .select(*OUTCOMES, unpivot(DISCOUNT_MEASURES, "discount_measure", "x"))
        .select("discount_measure", "x", unpivot(OUTCOMES, "outcome", "y"))
    )
    pairs = create_literal_df(
        games.sparkSession,
        [(measure, outcome) for measure in DISCOUNT_MEASURES for outcome in OUTCOMES],
        "discount_measure string, outcome string",
    )
    correlations = rank_correlation(points, pairs.columns, "x", "y").withColumnRenamed(
        "n", "games"
    )
    return fill_missing_groups(pairs, correlations, ["games"])


def first_discount_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of games still undiscounted by launch price band and day since release."""
    return estimate_survival_curves(eligible_games(read_and_summarize(spark, data_dir)))


def first_discount_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model time to first discount from price, review score, early access and release year."""
    return fit_hazard_model(eligible_games(read_and_summarize(spark, data_dir)))


def timing_success_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the timing and depth of the first discount with reviews and peak player counts."""
    return correlate_timing_with_success(
        eligible_games(read_and_summarize(spark, data_dir))
    )
