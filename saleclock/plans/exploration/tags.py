"""Tag frequency rankings. Rows are not deduplicated, so a game with two titles counts twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from saleclock.functions.buckets import REVIEW_TIERS, review_tier
from saleclock.operators.ranking import top_k, top_k_per_group
from saleclock.sources.warehouse import read_table, read_tables

TOP_TAGS = 7
TOP_TAGS_PER_TIER = 6


def count_tag_rows(game_tags: DataFrame) -> DataFrame:
    """Count rows per game and tag, leaving few rows per game regardless of its title count."""
    return game_tags.groupBy("game_id", "tag").agg(count("*").alias("tag_rows"))


def rank_tags(game_tags: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    counts = game_tags.groupBy("tag").agg(count("*").alias("tag_rows"))
    return top_k(counts, k, score="tag_rows", label="tag", rank="tag_rank")


def rank_tags_by_tier(
    game_tags: DataFrame, game_info: DataFrame, k: int = TOP_TAGS_PER_TIER
) -> DataFrame:
    tiers = game_info.select("game_id", review_tier("steam_score").alias("review_tier"))
    counts = (
        count_tag_rows(game_tags)
        .join(tiers.where(col("review_tier") != REVIEW_TIERS.labels[0]), "game_id")
        .groupBy("review_tier", "tag")
        .agg(F.sum("tag_rows").alias("tag_rows"))
    )
    return top_k_per_group(
        counts, "review_tier", k, score="tag_rows", label="tag", rank="tag_rank"
    )


def top_tags(spark: SparkSession, data_dir: str, k: int = TOP_TAGS) -> DataFrame:
    """Return the `k` most frequent tags."""
    return rank_tags(read_table(spark, data_dir, "game_tags"), k)


def top_tags_per_review_tier(
    spark: SparkSession, data_dir: str, k: int = TOP_TAGS_PER_TIER
) -> DataFrame:
    """Return the top `k` tags per review tier, excluding the lowest tier (too few games)."""
    return rank_tags_by_tier(*read_tables(spark, data_dir, "game_tags", "game_info"), k)
