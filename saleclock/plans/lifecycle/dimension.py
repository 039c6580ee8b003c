"""The game dimension: one row for each id that a listed title resolved to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, min_by, sort_array

from saleclock.functions import all_not_null
from saleclock.sources.warehouse import read_tables

DIMENSION_COLUMNS = (
    "game_id",
    "title",
    "content_type",
    "reported_release_date",
    "steam_review_score",
    "steam_review_count",
    "early_access",
    "peak_player_count",
    "tags",
    "is_game",
)


def get_listed_ids(game_list: DataFrame) -> DataFrame:
    """Return the distinct non-null game ids in the title mapping."""
    return game_list.where(all_not_null("game_id")).select("game_id").distinct()


def get_release_dates(game_info: DataFrame) -> DataFrame:
    return game_info.selectExpr("game_id", "release_date AS reported_release_date")


def build_game_dimension(game_list: DataFrame, game_info: DataFrame) -> DataFrame:
    """Build the dimension without tags. A missing title falls back to the first listed title."""
    listed_games = (
        game_list.where(all_not_null("game_id"))
        .groupBy("game_id")
        .agg(min_by("title", "list_pos").alias("listed_title"))
    )
    return listed_games.join(game_info, "game_id", "left").selectExpr(
        "game_id",
        "coalesce(title, listed_title) AS title",
        "content_type",
        "release_date AS reported_release_date",
        "steam_score AS steam_review_score",
        "steam_review_count",
        "early_access",
        "peak_player_count",
        "content_type <=> 'game' AS is_game",
    )


def collect_tag_lists(game_tags: DataFrame) -> DataFrame:
    """Collect each game's distinct `tags` into a sorted array, bounded by the vocabulary size."""
    return game_tags.groupBy("game_id").agg(
        sort_array(collect_set("tag")).alias("tags")
    )


def with_tags(games: DataFrame, game_tags: DataFrame) -> DataFrame:
    """Add a `tags` column, using an empty array instead of null for untagged games."""
    games_with_tags = games.join(collect_tag_lists(game_tags), "game_id", "left")
    return games_with_tags.withColumn("tags", expr("coalesce(tags, array())"))


def game_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per resolved game id, with its title, metadata and tags."""
    game_list, game_info, game_tags = read_tables(
        spark, data_dir, "game_list", "game_info", "game_tags"
    )
    return with_tags(build_game_dimension(game_list, game_info), game_tags).select(
        *DIMENSION_COLUMNS
    )
