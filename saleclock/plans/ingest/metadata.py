"""Build the game and tag tables from landed metadata documents."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    explode,
    expr,
    struct,
)

from saleclock.functions import all_not_null
from saleclock.functions.documents import document_id, is_document, parse_whole
from saleclock.functions.times import parse_utc_date
from saleclock.operators.keys import (
    last_per_key,
    find_duplicate_keys,
    require_unique,
    upsert,
)
from saleclock.operators.reshape import with_expensive_column
from saleclock.plans.lifecycle.dimension import get_listed_ids
from saleclock.scratch import materialize
from saleclock.session import run_concurrently
from saleclock.sources.schemas import INFO_BODY_SCHEMA, with_derived_columns
from saleclock.sources.warehouse import Warehouse, open_warehouse, read_tables

log = logging.getLogger(__name__)

# The review source whose score and count are extracted.
REVIEW_SOURCE = "Steam"

ENGAGEMENT_COLUMNS = ("early_access", "peak_player_count")


def parse_metadata(documents: DataFrame) -> DataFrame:
    """Add each document's `game_id` and parsed `info`, which is null if parsing fails.

    Already parsed documents are returned unchanged.
    """
    if "info" in documents.columns:
        return documents
    keyed_documents = documents.withColumn("game_id", document_id("file_name"))
    return with_expensive_column(
        keyed_documents, "info", parse_whole("body", INFO_BODY_SCHEMA)
    )


def flatten_metadata(documents: DataFrame) -> DataFrame:
    """Flatten each parseable document into one row of staging and engagement columns."""
    review_expr = (
        f"get(filter(info.reviews, review -> review.source = '{REVIEW_SOURCE}'), 0)"
    )
    parsed = parse_metadata(documents.where(is_document("file_name"))).where(
        "info IS NOT NULL"
    )
    return parsed.selectExpr(
        "game_id",
        "info.type AS content_type",
        "info.achievements",
        "info.mature",
        "info.releaseDate AS release_date",
        "info.stats.rank AS popularity_rank",
        "info.stats.collected",
        f"{review_expr}.score AS steam_score",
        f"{review_expr}.count AS steam_review_count",
        "coalesce(info.tags, array()) AS tags",
        "info.earlyAccess AS early_access",
        "info.players.peak AS peak_player_count",
    )


def build_typed_games(game_list: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return one row per listed title with a review score. Invalid release dates become null."""
    scored_games = metadata.where(all_not_null("steam_score"))
    typed_games = scored_games.withColumn(
        "release_date", parse_utc_date("release_date")
    )
    return game_list.join(typed_games, "game_id").select("title", *typed_games.columns)


def bridge_tags(games: DataFrame) -> DataFrame:
    """Explode to one row per title and distinct tag. Titles are unique, so no shuffle is needed."""
    tag = explode(array_distinct(array_compact("tags"))).alias("tag")
    return games.select("game_id", "title", tag)


def deduplicate_by_game_id(titles: DataFrame) -> DataFrame:
    """Deduplicate by game id, keeping the last listed title."""
    return last_per_key(titles, ["game_id"], "list_pos").drop("list_pos")


def parse_landed_metadata(tables: Warehouse) -> DataFrame:
    """Parse and materialize landed documents for reuse, keeping `body` only if parsing fails."""
    parsed = parse_metadata(tables.read("info_documents"))
    return materialize(parsed.withColumn("body", expr("if(info IS NULL, body, NULL)")))


def store_staged_metadata(tables: Warehouse) -> DataFrame:
    """Overwrite the staging CSV and record the ids whose documents need fetching or refetching."""
    game_list, documents = tables.read_all("game_list", "info_documents")
    listed_ids = get_listed_ids(game_list)
    metadata = flatten_metadata(documents).drop(*ENGAGEMENT_COLUMNS)
    staged = tables.replace("staged_metadata", metadata.join(listed_ids, "game_id"))

    landed_files = documents.select(
        document_id("file_name").alias("game_id"), "file_name"
    )
    ids_to_fetch = (
        listed_ids.join(staged, "game_id", "left_anti")
        .join(landed_files, "game_id", "left")
        .selectExpr(
            "game_id", "if(file_name IS NULL, 'missing', 'unreadable') AS reason"
        )
    )
    tables.replace("metadata_to_fetch", ids_to_fetch)
    return staged


def store_unreadable_metadata(
    tables: Warehouse, documents: DataFrame | None = None
) -> DataFrame:
    """Overwrite the metadata quarantine table with the documents that fail to parse."""
    if documents is None:
        documents = tables.read("info_documents")
    malformed = parse_metadata(documents).where("info IS NULL")
    return tables.replace(
        "metadata_quarantine", malformed.select("game_id", "fetched_at", "body")
    )


def store_core_tables(tables: Warehouse) -> DataFrame:
    """Overwrite the game and tag tables. The game table still has one row per title."""
    games = build_typed_games(*tables.read_all("game_list", "staged_metadata"))
    game_info, _ = run_concurrently(
        tables.spark,
        lambda: tables.replace("game_info", with_derived_columns(games.drop("tags"))),
        lambda: tables.replace("game_tags", bridge_tags(games)),
    )
    return game_info


def store_enriched_games(tables: Warehouse) -> DataFrame:
    """Deduplicate the game table by id, add the engagement columns and overwrite it.

    A game whose document no longer exists keeps its current values.
    """
    games, game_list, documents = tables.read_all(
        "game_info", "game_list", "info_documents"
    )
    duplicate_ids = tables.replace(
        "repeated_game_ids", find_duplicate_keys(games, "game_id")
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%d game ids have several titles; each keeps its last",
            duplicate_ids.count(),
        )

    deduplicated = deduplicate_by_game_id(
        games.join(game_list.select("title", "list_pos"), "title", "left")
    )
    engagement = struct(*ENGAGEMENT_COLUMNS)
    updates = materialize(
        flatten_metadata(documents).select("game_id", engagement.alias("new"))
    )
    require_unique("game_id", game_info=deduplicated, info_documents=updates)
    enriched = (
        with_derived_columns(deduplicated)
        .join(updates, "game_id", "left")
        .withColumn("new", coalesce("new", engagement))
    )
    other_columns = enriched.drop("title", "new", *ENGAGEMENT_COLUMNS).columns
    return tables.replace(
        "game_info", enriched.select("title", *other_columns, "new.*")
    )


def upsert_games(tables: Warehouse, documents: DataFrame | None = None) -> DataFrame:
    """Upsert valid documents into the game table and return it with a `change_kind` column."""
    existing, game_list, landed = tables.read_all(
        "game_info", "game_list", "info_documents"
    )
    documents = landed if documents is None else documents
    existing = existing.drop("has_release_date", "review_tier")
    incoming = build_typed_games(
        deduplicate_by_game_id(game_list), flatten_metadata(documents)
    )
    merged = materialize(
        upsert(existing, incoming.select(*existing.columns), "game_id")
    )
    tables.replace("game_info", with_derived_columns(merged.drop("change_kind")))
    return merged


def upsert_tags(tables: Warehouse, documents: DataFrame | None = None) -> DataFrame:
    """Replace the tags of games that have a valid document."""
    existing, game_list, landed = tables.read_all(
        "game_tags", "game_list", "info_documents"
    )
    documents = landed if documents is None else documents
    games = build_typed_games(game_list, flatten_metadata(documents))
    incoming = materialize(games.select("game_id", "title", "tags"))
    unchanged = existing.join(
        materialize(get_listed_ids(incoming)), "game_id", "left_anti"
    )
    return tables.replace("game_tags", unchanged.unionByName(bridge_tags(incoming)))


def load_game_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the metadata documents of all listed games into the staging CSV."""
    return store_staged_metadata(open_warehouse(spark, data_dir, out_dir))


def build_core_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the typed game table and the tag table from the title mapping and staged metadata.

    Uses the latest output of `load_game_metadata`, running that step first if there is none.
    """
    tables = open_warehouse(spark, data_dir, out_dir)
    if not tables.has("staged_metadata"):
        store_staged_metadata(tables)
    return store_core_tables(tables)


def enrich_game_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the game table by id and add the early access and peak player columns.

    Uses the table in `out_dir`, running `build_core_tables` first if it does not exist.
    """
    tables = open_warehouse(spark, data_dir, out_dir)
    if not tables.has_written("game_info"):
        build_core_tables(spark, data_dir, tables.root)
    return store_enriched_games(tables)


def build_tag_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the game-to-tag bridge table from the landed documents."""
    game_list, documents = read_tables(spark, data_dir, "game_list", "info_documents")
    return bridge_tags(build_typed_games(game_list, flatten_metadata(documents)))


def upsert_game_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly fetched metadata into the game table: insert new games, update existing ones."""
    return upsert_games(open_warehouse(spark, data_dir, out_dir))


def upsert_game_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the stored tags of newly fetched games, leaving other games unchanged."""
    return upsert_tags(open_warehouse(spark, data_dir, out_dir))
