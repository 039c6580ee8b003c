"""Find tags and tag pairs associated with high peak player counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from saleclock.operators.quantiles import describe
from saleclock.operators.ranking import top_k
from saleclock.plans.exploration.tags import count_tag_rows
from saleclock.plans.lifecycle.dimension import collect_tag_lists
from saleclock.scratch import materialize
from saleclock.sources.warehouse import read_tables

# Below this sample size, the median reflects individual games more than their tags.
MIN_SUPPORT = 15


def rank_tags_by_peak(
    game_tags: DataFrame,
    game_info: DataFrame,
    k: int = 20,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Return the top k tags by median peak among those that meet `min_support`.

    A game with two titles is counted twice.
    """
    tag_peaks = count_tag_rows(game_tags).join(game_info, "game_id")
    tag_stats = describe(tag_peaks, ["tag"], "peak_player_count", weight="tag_rows")
    frequent_tags = tag_stats.where(col("n") >= min_support)
    tag_medians = frequent_tags.selectExpr(
        "tag", "n AS tag_rows", "median AS median_peak"
    )
    return top_k(tag_medians, k, score="median_peak", label="tag", rank="tag_rank")


def compute_tag_pair_metrics(
    game_tags: DataFrame, game_info: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute the game count, lift and median peak for each tag pair that meets `min_support`.

    A pair's support cannot exceed that of either tag, so infrequent tags are pruned first without
    affecting the result. Pairs are generated from tag arrays instead of a self-join: games with the
    same tags and peak are pre-aggregated, and the tag vocabulary bounds the pairs per game.
    """
    distinct_game_tags = materialize(game_tags.select("game_id", "tag").distinct())
    tagged_game_count = distinct_game_tags.select("game_id").distinct().count()
    frequent_tags = materialize(
        distinct_game_tags.groupBy("tag").count().where(col("count") >= min_support)
    )

    pair_keys = ["tag_a", "tag_b"]
    pair_peak_counts = materialize(
        collect_tag_lists(distinct_game_tags.join(frequent_tags, "tag", "left_semi"))
        .join(game_info, "game_id", "left")
        .groupBy("tags", "peak_player_count")
        .count()
        .selectExpr("*", "posexplode(tags) AS (place, tag_a)")
        .withColumn("tag_b", expr("explode(slice(tags, place + 2, size(tags)))"))
        .groupBy(*pair_keys, "peak_player_count")
        .agg(F.sum("count").alias("games"))
    )
    pair_support = pair_peak_counts.groupBy(*pair_keys).agg(
        F.sum("games").alias("games")
    )
    return (
        pair_support.where(col("games") >= min_support)
        .join(
            describe(pair_peak_counts, pair_keys, "peak_player_count", weight="games"),
            pair_keys,
            "left",
        )
        .join(frequent_tags.toDF("tag_a", "games_a"), "tag_a")
        .join(frequent_tags.toDF("tag_b", "games_b"), "tag_b")
        .selectExpr(
            *pair_keys,
            "games",
            f"double(games) * {tagged_game_count} / (double(games_a) * games_b) AS lift",
            "median AS median_peak",
        )
    )


def top_tags_by_median_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tags by median peak player count among those that meet `MIN_SUPPORT`."""
    return rank_tags_by_peak(*read_tables(spark, data_dir, "game_tags", "game_info"))


def tag_pair_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence metrics and the median peak player count for each frequent tag pair."""
    return compute_tag_pair_metrics(
        *read_tables(spark, data_dir, "game_tags", "game_info")
    )
