"""Time-based price metrics. Each valid record is effective until the game's next valid record."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lead,
    sequence,
    try_divide,
)

from saleclock.functions.prices import to_dollars
from saleclock.functions.times import MICROS_PER_DAY, micros_between, utc_date
from saleclock.operators.windows import Next, Previous
from saleclock.plans.lifecycle.records import (
    IS_DISCOUNT,
    IS_VALID,
    build_price_timeline,
)
from saleclock.sources.warehouse import read_table


def compute_time_weighted_prices(history: DataFrame) -> DataFrame:
    """Compute each game's tracked time, discounted time and mean price up to the end of history."""
    timeline = build_price_timeline(history)
    records = timeline.where(IS_VALID).with_window_values(next_at=Next("observed_at"))
    duration_micros = micros_between("observed_at", coalesce("next_at", timeline.end))
    duration_aggs = [
        expr("sum(held) AS tracked"),
        expr(f"sum(if({IS_DISCOUNT}, held, 0)) AS discounted"),
        expr("sum(double(held) * deal_cents) AS weighted_cents"),
    ]
    intervals = records.with_columns(held=duration_micros)
    totals = intervals.transform(
        lambda df: df.groupBy("game_id").agg(*duration_aggs)
    ).rows()
    return totals.select(
        "game_id",
        (col("tracked") / MICROS_PER_DAY).alias("tracked_days"),
        (col("discounted") / MICROS_PER_DAY).alias("discounted_days"),
        try_divide("discounted", "tracked").alias("discounted_share"),
        to_dollars(try_divide("weighted_cents", "tracked")).alias("mean_price_usd"),
    )


def count_games_on_sale(history: DataFrame) -> DataFrame:
    """Count the games tracked and on sale at the end of each UTC day that the history spans.

    To avoid exploding each game into daily rows, per-record deltas are aggregated by day and a
    running sum gives the totals. The window covers only a few thousand rows, at most one per day.
    """
    valid_timeline = build_price_timeline(history).where(IS_VALID)
    records = valid_timeline.with_window_values(old_pct=Previous("discount_pct")).rows()
    daily_deltas = records.groupBy(utc_date("observed_at").alias("day")).agg(
        expr("count_if(old_pct IS NULL) AS games"),
        expr("sum(int(discount_pct > 0) - int(coalesce(old_pct, 0) > 0)) AS sales"),
        expr("sum(discount_pct - coalesce(old_pct, 0)) AS points"),
    )
    day_window = Window.orderBy("day")
    interval_end = coalesce(date_sub(lead("day").over(day_window), 1), "day")
    running_totals = daily_deltas.select(
        sequence("day", interval_end).alias("days"),
        F.sum("games").over(day_window).alias("tracked_games"),
        F.sum("sales").over(day_window).alias("games_on_sale"),
        F.sum("points").over(day_window).alias("points"),
    )
    return running_totals.select(
        explode("days").alias("price_date"),
        "tracked_games",
        "games_on_sale",
        try_divide("points", "games_on_sale").alias("mean_pct"),
    )


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's time on sale and time-weighted mean price."""
    return compute_time_weighted_prices(read_table(spark, data_dir, "game_history"))


def daily_games_on_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games on sale at the end of each day, to help identify store-wide sales."""
    return count_games_on_sale(read_table(spark, data_dir, "game_history"))
