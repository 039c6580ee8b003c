"""File-based data exchange with external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from saleclock.operators.reshape import ensure_min_parallelism
from saleclock.plans.ingest.metadata import parse_metadata
from saleclock.plans.lifecycle.dimension import collect_tag_lists
from saleclock.scratch import new_scratch_path
from saleclock.sources.folders import read_documents, write_documents
from saleclock.sources.warehouse import open_warehouse, read_table


def inspect_documents(files: DataFrame) -> DataFrame:
    """Return each metadata file's size, parse status, content type and review entry count."""
    return parse_metadata(files).selectExpr(
        "game_id",
        "byte_count",
        "info IS NOT NULL AS readable",
        "info.type AS content_type",
        "if(info IS NULL, NULL, coalesce(array_size(info.reviews), 0)) AS review_entries",
    )


def build_title_catalog(
    game_list: DataFrame, game_info: DataFrame, game_tags: DataFrame
) -> DataFrame:
    """Return every listed title with its game's main attributes and tags."""
    attributes = game_info.select(
        "game_id", "release_date", "steam_score", "early_access"
    )
    games = attributes.join(collect_tag_lists(game_tags), "game_id", "full")
    tags = expr("coalesce(tags, array()) AS tags")
    return game_list.join(games, "game_id", "left").select(
        "title", *attributes.columns, tags
    )


def scan_document_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the metadata documents to a new folder and inspect the non-empty files."""
    folder = out_dir or new_scratch_path(spark)
    write_documents(
        ensure_min_parallelism(read_table(spark, data_dir, "info_documents")), folder
    )
    return inspect_documents(read_documents(spark, folder).where("byte_count > 0"))


def csv_staging_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the title catalog to CSV and read it back as the downstream stage would."""
    tables = open_warehouse(spark, data_dir, out_dir)
    catalog = build_title_catalog(
        *tables.read_all("game_list", "game_info", "game_tags")
    )
    tables.replace("title_catalog", catalog)
    return tables.read("title_catalog")
