"""Cluster games by their seasonal sale patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from saleclock.functions.times import utc_month
from saleclock.operators.clustering import cluster_points
from saleclock.plans.exploration.sales import distinct_sales
from saleclock.scratch import materialize
from saleclock.sources.warehouse import read_table


def build_seasonal_profiles(history: DataFrame) -> DataFrame:
    """Compute each game's `sale_count` and `profile`, its share of sales per calendar month."""
    monthly_shares = ", ".join(
        f"count_if(month = {month}) / count(*)" for month in range(1, 13)
    )
    return (
        distinct_sales(history)
        .withColumn("month", utc_month("observed_at"))
        .groupBy("game_id")
        .agg(
            expr("count(*) AS sale_count"), expr(f"array({monthly_shares}) AS profile")
        )
    )


def seasonal_sale_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster games by the months in which they go on sale."""
    profiles = materialize(
        build_seasonal_profiles(read_table(spark, data_dir, "game_history"))
    )
    return cluster_points(profiles, "profile", k).drop("profile")
