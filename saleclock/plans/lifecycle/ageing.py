"""Discount depth by game age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, inline

from saleclock.functions import alias_expressions
from saleclock.operators.timeline import TIED
from saleclock.plans.lifecycle.dimension import build_game_dimension, get_release_dates
from saleclock.plans.lifecycle.episodes import number_episodes
from saleclock.plans.lifecycle.records import (
    IS_DISCOUNT,
    build_price_timeline,
    with_days_from_release,
)
from saleclock.plans.lifecycle.summary import COVERAGE_AGGREGATES, with_eligibility
from saleclock.sources.warehouse import read_tables

DAYS_PER_YEAR = 365
HALF_OFF_PCT = 50


def summarize_depth_by_age(
    game_list: DataFrame, game_info: DataFrame, history: DataFrame
) -> DataFrame:
    """Summarize the maximum discount of eligible games' episodes by game age at episode start."""
    timeline = build_price_timeline(history)
    records = with_days_from_release(
        number_episodes(timeline), get_release_dates(game_info)
    )
    depth_counts = records.transform(_count_depths).rows()
    games = build_game_dimension(game_list, game_info).join(depth_counts, "game_id")
    return (
        with_eligibility(games, timeline.end)
        .where("discount_timing_eligible")
        .select("game_id", inline("depths"))
        .groupBy("age_years")
        .agg(
            expr("sum(n) AS episodes"),
            expr("count(DISTINCT game_id) AS games"),
            expr("sum(n * max_pct) / sum(n) AS mean_pct"),
            expr("percentile(max_pct, 0.5, n) AS median_pct"),
            expr(
                f"sum(if(max_pct >= {HALF_OFF_PCT}, n, 0)) / sum(n) AS half_off_share"
            ),
        )
    )


def _count_depths(records: DataFrame) -> DataFrame:
    """Count each game's episodes by age and depth, as an array with at most 100 entries per year.

    Also computes the coverage aggregates used for eligibility, avoiding another history scan.
    """
    start_day_expr = f"min(days_from_release) FILTER (WHERE {IS_DISCOUNT})"
    coverage_aggs = [
        expr("min(observed_at) AS observed_at"),
        expr(f"any({TIED}) AS {TIED}"),
    ]
    return (
        records.groupBy("game_id", "discount_episode_number")
        .agg(
            expr(f"int(greatest({start_day_expr}, 0) / {DAYS_PER_YEAR}) AS age_years"),
            expr(f"max(discount_pct) FILTER (WHERE {IS_DISCOUNT}) AS max_pct"),
            *coverage_aggs,
        )
        .groupBy("game_id", "age_years", "max_pct")
        .agg(count("*").alias("n"), *coverage_aggs)
        .groupBy("game_id")
        .agg(
            expr(
                "collect_list(if(max_pct > 0, struct(age_years, max_pct, n), NULL)) AS depths"
            ),
            *alias_expressions(COVERAGE_AGGREGATES),
        )
    )


def discount_depth_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discount depth statistics for each year since release."""
    tables = read_tables(spark, data_dir, "game_list", "game_info", "game_history")
    return summarize_depth_by_age(*tables)
