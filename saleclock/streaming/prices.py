"""Tables updated incrementally from the price feed, tolerating out-of-order and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from saleclock.functions.prices import to_dollars
from saleclock.functions.times import days_between, utc_date
from saleclock.operators.keys import first_per_key
from saleclock.operators.skew import measure_skew
from saleclock.plans.exploration.sales import SALE_SCHEMA, sale_rows
from saleclock.plans.lifecycle.records import (
    IS_DISCOUNT,
    IS_VALID,
    RECORD_ORDER,
    RECORD_SCHEMA,
    classify,
    prices_in_dollars,
    to_records,
)
from saleclock.plans.lifecycle.summary import EARLIEST_DAY
from saleclock.sources.incremental import UpsertTable
from saleclock.sources.warehouse import Warehouse, open_warehouse
from saleclock.streaming.follower import Follower, fold_into, price_events


class PriceRecords(Follower):
    """Maintains deduplicated price records with their status."""

    name = "distinct_price_records"
    feed = "game_history"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = f"{RECORD_SCHEMA}, record_status string"
        self.records = price_events(warehouse, self.name, schema)

    def apply(self, batch_df, batch_id):
        self.records.append_new(classify(to_records(batch_df)), batch_id)

    def result(self):
        return self.records.read().select(
            "game_id",
            "observed_at",
            *prices_in_dollars(),
            "discount_pct",
            "record_status",
        )


class CurrentPrices(Follower):
    """Maintains each game's latest valid record and all-time lowest price."""

    name = "current_prices"
    feed = "game_history"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = f"{RECORD_SCHEMA}, lowest_cents bigint"
        self.prices = UpsertTable(warehouse.commits(self.name), schema, ["game_id"])

    def apply(self, batch_df, batch_id):
        valid_df = classify(to_records(batch_df)).where(IS_VALID)
        fold_into(
            self.prices,
            valid_df.selectExpr("*", "deal_cents AS lowest_cents"),
            batch_id,
            _get_latest_records,
        )

    def result(self):
        return self.prices.read().select(
            "game_id",
            "observed_at",
            *prices_in_dollars(),
            "discount_pct",
            expr("discount_pct > 0 AS on_sale"),
            to_dollars("lowest_cents").alias("lowest_price_usd"),
        )


class FirstDiscounts(Follower):
    """Maintains the earliest valid discount since release for each game with a release date."""

    name = "first_discounts"
    feed = "game_history"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = f"{RECORD_SCHEMA}, days_from_release double"
        self.firsts = UpsertTable(warehouse.commits(self.name), schema, ["game_id"])

    def apply(self, batch_df, batch_id):
        skew = measure_skew(batch_df, "game_id", "observed_at")
        discounts = (
            skew.join(
                classify(to_records(batch_df)).where(IS_DISCOUNT),
                self.tables.read("game_info"),
            )
            .withColumn(
                "days_from_release", days_between("release_date", "observed_at")
            )
            .where(col("days_from_release") >= EARLIEST_DAY)
            .select("game_id", *RECORD_ORDER, "days_from_release")
        )
        fold_into(self.firsts, discounts, batch_id, _get_earliest_records)

    def result(self):
        return self.firsts.read().selectExpr(
            "game_id",
            "observed_at AS first_discount_at",
            "discount_pct AS first_discount_pct",
            "greatest(days_from_release, 0) AS days_after_release",
        )


class DailySales(Follower):
    """Maintains sale counts and discount depth per UTC day, counting duplicate sales only once."""

    name = "daily_sale_counts"
    feed = "game_history"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.sales = price_events(warehouse, "counted_sales", SALE_SCHEMA)
        schema = "sale_date date, sale_count bigint, total_pct bigint, max_pct int"
        self.days = UpsertTable(warehouse.commits(self.name), schema, ["sale_date"])

    def apply(self, batch_df, batch_id):
        new_sales = self.sales.append_new(sale_rows(batch_df), batch_id)
        sale_metrics = new_sales.select(
            utc_date("observed_at").alias("sale_date"),
            lit(1).alias("sale_count"),
            col("discount_pct").alias("total_pct"),
            col("discount_pct").alias("max_pct"),
        )
        fold_into(self.days, sale_metrics, batch_id, _aggregate_daily_totals)

    def result(self):
        return self.days.read().selectExpr(
            "sale_date", "sale_count", "total_pct / sale_count AS mean_pct", "max_pct"
        )


def _get_latest_records(records: DataFrame) -> DataFrame:
    per_game = records.groupBy("game_id").agg(
        F.max(struct(*RECORD_ORDER)).alias("latest"),
        F.min("lowest_cents").alias("lowest_cents"),
    )
    return per_game.select("game_id", "latest.*", "lowest_cents")


def _get_earliest_records(records: DataFrame) -> DataFrame:
    return first_per_key(records, ["game_id"], *RECORD_ORDER)


def _aggregate_daily_totals(figures: DataFrame) -> DataFrame:
    return figures.groupBy("sale_date").agg(
        F.sum("sale_count").alias("sale_count"),
        F.sum("total_pct").alias("total_pct"),
        F.max("max_pct").alias("max_pct"),
    )


def stream_price_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of deduplicated, classified price records from the price feed."""
    return PriceRecords(open_warehouse(spark, data_dir, out_dir)).catch_up()


def stream_current_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each game's current price and all-time lowest price from the price feed."""
    return CurrentPrices(open_warehouse(spark, data_dir, out_dir)).catch_up()


def stream_first_discounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect each game's first discount, and update it when an earlier one arrives late."""
    return FirstDiscounts(open_warehouse(spark, data_dir, out_dir)).catch_up()


def stream_daily_sale_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count sales per day of event time, updating past days when late rows arrive."""
    return DailySales(open_warehouse(spark, data_dir, out_dir)).catch_up()
