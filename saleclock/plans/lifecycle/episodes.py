"""Sessionize discount records into sale episodes, split by a full-price record or a long gap.

A change in discount depth does not start an episode, and an invalid record does not split one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from saleclock.functions.prices import DISCOUNT, FULL_PRICE, to_dollars
from saleclock.functions.times import days_between
from saleclock.operators.timeline import Timeline
from saleclock.operators.windows import Next, Previous, RunningSum, WindowFunction
from saleclock.plans.lifecycle.records import (
    IS_DISCOUNT,
    IS_VALID,
    build_price_timeline,
    prices_in_dollars,
    read_history_and_releases,
    with_days_from_release,
)
from saleclock.sources.warehouse import read_table

# A longer gap between discounts starts a new episode; assume the first sale's end went unrecorded.
MAX_GAP_DAYS = 14


def mark_episode_starts(timeline: Timeline) -> Timeline:
    """Add the previous valid record's status and timestamp, the gap and `is_episode_start`."""
    continues_episode = f"follows_discount IS TRUE AND gap_days <= {MAX_GAP_DAYS}"
    return (
        timeline.with_window_values(
            follows_discount=Previous(expr(f"if({IS_VALID}, {IS_DISCOUNT}, NULL)")),
            previous_at=Previous(expr(f"if({IS_VALID}, observed_at, NULL)")),
        )
        .with_columns(gap_days=days_between("previous_at", "observed_at"))
        .with_columns(
            is_episode_start=expr(f"{IS_DISCOUNT} AND NOT ({continues_episode})")
        )
    )


def number_episodes(
    timeline: Timeline, **extra_window_values: WindowFunction
) -> Timeline:
    """Add per-game running counts of discount records and episodes, including the current row."""
    return mark_episode_starts(timeline).with_window_values(
        discount_record_number=RunningSum(expr(f"int({IS_DISCOUNT})")),
        discount_episode_number=RunningSum(expr("int(is_episode_start)")),
        **extra_window_values,
    )


def list_discount_records(timeline: Timeline, games: DataFrame) -> DataFrame:
    """Return each valid discount record with its episode and the previous valid record's status."""
    discounts = with_days_from_release(
        number_episodes(timeline).where(IS_DISCOUNT), games
    ).rows()
    previous_status = (
        f"decode(follows_discount, true, '{DISCOUNT}', false, '{FULL_PRICE}')"
    )
    return discounts.select(
        "game_id",
        "discount_record_number",
        "discount_episode_number",
        "is_episode_start",
        expr(f"{previous_status} AS previous_status"),
        "gap_days",
        "observed_at",
        *prices_in_dollars(),
        "discount_pct",
        "days_from_release",
    )


def aggregate_episodes(timeline: Timeline, earlier: str | None = None) -> DataFrame:
    """Aggregate a timeline of classified records to one row per episode.

    `ended_at` is null unless the next valid record is at full price. The columns started_at,
    first_deal_cents, first_regular_cents and first_pct identify the episode's first record. If the
    timeline omits the start of games' histories, `earlier` names a column of prior episode counts.
    """

    def get_start_value(column: str, alias: str) -> Column:
        return expr(f"max({column}) FILTER (WHERE is_episode_start) AS {alias}")

    episode_aggs = [
        expr("count(*) AS record_count"),
        expr("min(observed_at) AS started_at"),
        expr("max(observed_at) AS last_record_at"),
        expr("max(next_at) FILTER (WHERE NOT next_is_discount) AS ended_at"),
        expr("max(discount_pct) AS max_pct"),
        expr("min(deal_cents) AS lowest_cents"),
        get_start_value("deal_cents", "first_deal_cents"),
        get_start_value("regular_cents", "first_regular_cents"),
        get_start_value("discount_pct", "first_pct"),
        get_start_value("previous_start_at", "previous_start_at"),
    ]
    discounts = number_episodes(
        timeline.where(IS_VALID),
        next_is_discount=Next(expr(IS_DISCOUNT)),
        next_at=Next("observed_at"),
        previous_start_at=Previous(expr("if(is_episode_start, observed_at, NULL)")),
    ).where(IS_DISCOUNT)
    episode_number = expr(
        f"discount_episode_number + {earlier or 0} AS discount_episode_number"
    )
    return discounts.transform(
        lambda df: df.groupBy("game_id", episode_number).agg(*episode_aggs)
    ).rows()


def discount_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid discount record, numbered per game and assigned to a sale episode."""
    history, releases = read_history_and_releases(spark, data_dir)
    return list_discount_records(build_price_timeline(history), releases)


def discount_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale episode's start, end, depth and days since the previous episode started."""
    timeline = build_price_timeline(read_table(spark, data_dir, "game_history"))
    return aggregate_episodes(timeline).select(
        "game_id",
        "discount_episode_number",
        "record_count",
        "started_at",
        "last_record_at",
        "ended_at",
        "first_pct",
        "max_pct",
        to_dollars("lowest_cents").alias("lowest_price_usd"),
        days_between("started_at", "ended_at").alias("duration_days"),
        days_between("previous_start_at", "started_at").alias("days_since_previous"),
    )
