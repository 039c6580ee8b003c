"""Per-game metrics: price coverage, launch price, discount depth and time to first discount.

Metrics are computed in two steps. `aggregate_game_activity` computes those that depend only on a
game's own records. `build_game_summary` combines them with the cutoff, the latest timestamp in the
entire price history, which determines each game's follow-up period. Changing the cutoff therefore
does not require reprocessing the records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from saleclock.functions import null_as_false, alias_expressions
from saleclock.functions.prices import CENTS_PER_DOLLAR
from saleclock.functions.times import days_between
from saleclock.operators.timeline import TIED, Timeline
from saleclock.plans.lifecycle.dimension import build_game_dimension, get_release_dates
from saleclock.plans.lifecycle.episodes import mark_episode_starts
from saleclock.plans.lifecycle.records import (
    IS_DISCOUNT,
    IS_VALID,
    RECORD_ORDER,
    build_price_timeline,
    with_days_from_release,
)
from saleclock.sources.warehouse import read_tables

# In days from release. Release dates have no time component, so the previous day is included.
EARLIEST_DAY = -1
# A price history that starts later than this may be missing the first discount.
LATEST_COVERAGE_START_DAY = 7
LATEST_LAUNCH_PRICE_DAY = 30
HORIZONS = (30, 90, 180, 365)


def horizon_flag(days: int) -> str:
    return f"discounted_within_{days}_days"


COVERAGE_COLUMNS = (
    "first_price_observed_at",
    "price_coverage_start_days",
    "has_price_history",
    "has_ambiguous_price_history",
    "discount_timing_eligible",
)
SUMMARY_COLUMNS = (
    "game_id",
    "reported_release_date",
    "discount_timing_eligible",
    "price_record_count",
    "invalid_price_record_count",
    "release_price_usd",
    "first_discount_at",
    "first_discount_pct",
    "median_discount_pct",
    "max_discount_pct",
    "discount_episode_count",
    "days_to_first_discount",
    "followup_days",
    "has_observed_discount",
    "right_censored",
    *map(horizon_flag, HORIZONS),
)

# Record-level flags used to filter the aggregates. Pre-release discounts are excluded.
_RECORD_FLAGS = {
    "is_valid": IS_VALID,
    "is_counted": f"{IS_DISCOUNT} AND days_from_release >= {EARLIEST_DAY}",
    "is_launch_price": (
        f"{IS_VALID} AND regular_cents > 0"
        f" AND days_from_release BETWEEN {EARLIEST_DAY} AND {LATEST_LAUNCH_PRICE_DAY}"
    ),
}
_FIRST_RECORD_EXPR = f"min(struct({', '.join(RECORD_ORDER)}))"
# Aggregates over a game's price points, where `observed_at` is each point's earliest timestamp.
COVERAGE_AGGREGATES = {
    "first_price_observed_at": "min(observed_at)",
    "has_ambiguous_price_history": f"any({TIED})",
}
ACTIVITY_AGGREGATES = {
    **COVERAGE_AGGREGATES,
    "price_record_count": "sum(records)",
    "invalid_price_record_count": "sum(records) FILTER (WHERE NOT is_valid)",
    "release_price_usd": (
        f"({_FIRST_RECORD_EXPR} FILTER (WHERE is_launch_price)).regular_cents / {CENTS_PER_DOLLAR}"
    ),
    "first_discount_at": "min(observed_at) FILTER (WHERE is_counted)",
    "first_discount_pct": f"({_FIRST_RECORD_EXPR} FILTER (WHERE is_counted)).discount_pct",
    "median_discount_pct": "percentile(discount_pct, 0.5, records) FILTER (WHERE is_counted)",
    "max_discount_pct": "max(discount_pct) FILTER (WHERE is_counted)",
    "discount_episode_count": "sum(episodes) FILTER (WHERE is_counted)",
}
_ACTIVITY_DEFAULTS = {
    "has_ambiguous_price_history": False,
    "price_record_count": 0,
    "invalid_price_record_count": 0,
    "discount_episode_count": 0,
}


def aggregate_game_activity(timeline: Timeline, game_info: DataFrame) -> DataFrame:
    """Compute `ACTIVITY_AGGREGATES` for each game in the timeline.

    Games have few distinct prices, so a cheap pre-aggregation by price point greatly reduces the
    input to the expensive aggregates. The median's aggregation buffer holds counts for at most
    100 distinct percentages.
    """
    records = with_days_from_release(
        mark_episode_starts(timeline), get_release_dates(game_info)
    )
    # An episode that began before EARLIEST_DAY is counted from its first record on or after it.
    previous_is_prerelease = (
        days_between("reported_release_date", "previous_at") < EARLIEST_DAY
    )
    price_point_keys = [*RECORD_ORDER[1:], *alias_expressions(_RECORD_FLAGS)]
    partial_aggregates = [
        expr("min(observed_at) AS observed_at"),
        expr(f"any({TIED}) AS {TIED}"),
        expr("count(*) AS records"),
        count_if(col("is_episode_start") | previous_is_prerelease).alias("episodes"),
    ]

    def aggregate_by_game(df: DataFrame) -> DataFrame:
        price_points = df.groupBy("game_id", *price_point_keys).agg(*partial_aggregates)
        return price_points.groupBy("game_id").agg(
            *alias_expressions(ACTIVITY_AGGREGATES)
        )

    return records.transform(aggregate_by_game).rows()


def with_eligibility(games: DataFrame, cutoff: Column) -> DataFrame:
    """Flag games eligible for timing analysis. Requires the `COVERAGE_AGGREGATES` columns.

    A game must be released by the cutoff, with a price history that starts around release and has
    no conflicting records at the same timestamp.
    """
    is_eligible = expr(
        "is_game AND followup_days >= 0 AND NOT has_ambiguous_price_history AND"
        f" price_coverage_start_days BETWEEN {EARLIEST_DAY} AND {LATEST_COVERAGE_START_DAY}"
    )
    end_times = {
        "price_coverage_start_days": "first_price_observed_at",
        "followup_days": cutoff,
    }
    return games.withColumns(
        {
            name: days_between("reported_release_date", end)
            for name, end in end_times.items()
        }
    ).withColumn("discount_timing_eligible", null_as_false(is_eligible))


def build_game_summary(
    games: DataFrame, activity: DataFrame, cutoff: Column
) -> DataFrame:
    """Left join games to their activity and add coverage and summary columns as of the cutoff.

    An eligible game with no observed discount is right-censored: it may still be discounted later.
    A horizon flag is null until the follow-up period reaches that horizon, even if the game was
    already discounted, because including only early positives would overstate the discounted share.
    """
    horizon_exprs = [
        f"if(discount_timing_eligible AND followup_days >= {days},"
        f" coalesce(wait <= {days}, false), NULL) AS {horizon_flag(days)}"
        for days in HORIZONS
    ]
    defaults = {
        name: value
        for name, value in _ACTIVITY_DEFAULTS.items()
        if name in activity.columns
    }
    return (
        with_eligibility(
            games.join(activity, "game_id", "left").fillna(defaults), cutoff
        )
        .withColumn("wait", days_between("reported_release_date", "first_discount_at"))
        .selectExpr(
            "*",
            "price_record_count > 0 AS has_price_history",
            "first_discount_at IS NOT NULL AS has_observed_discount",
            "discount_timing_eligible AND first_discount_at IS NULL AS right_censored",
            "if(discount_timing_eligible, if(wait < 0, 0, wait), NULL) AS days_to_first_discount",
            *horizon_exprs,
        )
        .drop("wait")
    )


def summarize_games(
    game_list: DataFrame, game_info: DataFrame, history: DataFrame
) -> DataFrame:
    """Return every resolved game with its metadata, coverage and summary columns."""
    timeline = build_price_timeline(history)
    activity = aggregate_game_activity(timeline, game_info)
    return build_game_summary(
        build_game_dimension(game_list, game_info), activity, timeline.end
    )


def read_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_games(
        *read_tables(spark, data_dir, "game_list", "game_info", "game_history")
    )


def game_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's price history coverage and eligibility for discount timing analysis."""
    return read_and_summarize(spark, data_dir).select("game_id", *COVERAGE_COLUMNS)


def game_discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's launch price, discount depth and right-censored time to first discount."""
    return read_and_summarize(spark, data_dir).select(*SUMMARY_COLUMNS)
