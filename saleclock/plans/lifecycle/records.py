"""Deduplicate, classify and number price history records.

These transformations add columns to a `Timeline`. They share one shuffle and one sort of the price
history, and Catalyst prunes any whose columns a query does not use.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from saleclock.functions import percent_of
from saleclock.functions.prices import (
    DISCOUNT,
    INVALID,
    implied_percent,
    record_status,
    to_cents,
    to_dollars,
)
from saleclock.functions.times import days_between
from saleclock.operators.skew import SkewProfile
from saleclock.operators.timeline import Timeline
from saleclock.operators.windows import Previous, RunningSum
from saleclock.plans.lifecycle.dimension import get_listed_ids, get_release_dates
from saleclock.sources.warehouse import read_tables

# These columns form the deduplication key and also define the sort order within a game.
RECORD_SCHEMA = (
    "game_id string, observed_at timestamp, deal_cents bigint, regular_cents bigint,"
    " discount_pct int"
)
RECORD_ORDER = ("observed_at", "deal_cents", "regular_cents", "discount_pct")

IS_VALID = f"record_status <> '{INVALID}'"
IS_DISCOUNT = f"record_status = '{DISCOUNT}'"


def to_records(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert raw rows to the record schema, using cents to remove float noise. Keeps duplicates."""
    return history.select(
        "game_id",
        "observed_at",
        to_cents("deal_price").alias("deal_cents"),
        to_cents("regular_price").alias("regular_cents"),
        "discount_pct",
        *extra_columns,
    )


def classify(records: DataFrame) -> DataFrame:
    status = record_status("deal_cents", "regular_cents", "discount_pct")
    return records.withColumn("record_status", status)


def prices_in_dollars() -> list[Column]:
    return [
        to_dollars("deal_cents").alias("deal_price_usd"),
        to_dollars("regular_cents").alias("regular_price_usd"),
    ]


def build_record_timeline(
    records: DataFrame, **options: DataFrame | SkewProfile | str | None
) -> Timeline:
    """Build a deduplicated, ordered timeline per game with `record_status`. See `Timeline.of`."""
    return Timeline.of(records, "game_id", "observed_at", **options).transform(classify)


def build_price_timeline(
    history: DataFrame,
    first_by: str | None = None,
    **options: DataFrame | SkewProfile | None,
) -> Timeline:
    records = to_records(history, first_by) if first_by else to_records(history)
    return build_record_timeline(records, first_by=first_by, **options)


def with_days_from_release(timeline: Timeline, games: DataFrame) -> Timeline:
    """Add the signed `days_from_release`, null for a game without a release date in `games`."""
    joined = timeline.attach(games.select("game_id", "reported_release_date"))
    days = days_between("reported_release_date", "observed_at")
    return joined.with_columns(days_from_release=days)


def list_price_records(timeline: Timeline, games: DataFrame) -> DataFrame:
    """Return all records with a per-game row number and a flag for tied timestamps."""
    flagged = timeline.with_tie_flag("ambiguous_timestamp")
    numbered = flagged.with_window_values(price_record_number=RunningSum(lit(1)))
    records = with_days_from_release(numbered, games).rows()
    return records.select(
        "game_id",
        "price_record_number",
        "observed_at",
        *prices_in_dollars(),
        "discount_pct",
        implied_percent("deal_cents", "regular_cents").alias("calculated_discount_pct"),
        "record_status",
        "ambiguous_timestamp",
        "days_from_release",
    )


def find_regular_price_changes(history: DataFrame, games: DataFrame) -> DataFrame:
    """Return valid records whose regular price differs from the game's previous valid record."""
    changes = (
        build_price_timeline(history)
        .with_window_values(
            price_record_number=RunningSum(lit(1)),
            old_cents=Previous(expr(f"if({IS_VALID}, regular_cents, NULL)")),
        )
        .where(f"{IS_VALID} AND regular_cents <> old_cents")
    )
    old_cents = col("old_cents")
    new_cents = col("regular_cents")
    change_kind = (
        when(new_cents == 0, "made_free")
        .when(new_cents < old_cents, "cut")
        .otherwise("raise")
    )
    return (
        with_days_from_release(changes, games)
        .rows()
        .select(
            "game_id",
            "price_record_number",
            "observed_at",
            "days_from_release",
            to_dollars(old_cents).alias("old_price_usd"),
            to_dollars(new_cents).alias("new_price_usd"),
            change_kind.alias("change_kind"),
            percent_of(new_cents - old_cents, old_cents).alias("change_pct"),
        )
    )


def read_history_and_releases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the price history and the release dates of listed games."""
    game_list, game_info, history = read_tables(
        spark, data_dir, "game_list", "game_info", "game_history"
    )
    return history, get_release_dates(game_info).join(
        get_listed_ids(game_list), "game_id", "left_semi"
    )


def price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated price records with row number, status and days from release."""
    history, release_dates = read_history_and_releases(spark, data_dir)
    return list_price_records(build_price_timeline(history), release_dates)


def regular_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular price changes (not temporary discounts) with their days from release."""
    return find_regular_price_changes(*read_history_and_releases(spark, data_dir))
