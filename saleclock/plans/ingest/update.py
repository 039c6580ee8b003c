"""Incrementally load a collection batch into the core tables and republish the analysis.

Every step is an idempotent upsert or merge, so no progress tracking is needed: all steps can be
rerun safely after an interruption or with the same batch.
"""

from pyspark.sql import DataFrame, SparkSession

from saleclock.operators.skew import SkewProfile
from saleclock.plans.ingest.history import (
    accepted_prices,
    check_listed_documents,
    measure_merge,
    merge_into_log,
    quarantined,
)
from saleclock.plans.ingest.metadata import (
    parse_landed_metadata,
    store_unreadable_metadata,
    upsert_games,
    upsert_tags,
)
from saleclock.plans.ingest.rebuild import LANDED_TABLES
from saleclock.plans.ingest.titles import store_mapping, store_titles
from saleclock.plans.lifecycle.publish import CORE_TABLES
from saleclock.plans.lifecycle.refresh import republish_listed_games
from saleclock.scratch import materialize
from saleclock.session import run_concurrently
from saleclock.sources.warehouse import Warehouse, open_warehouse


def update_core_tables(tables: Warehouse) -> SkewProfile:
    """Apply the landed batch to the four core tables and quarantine its invalid documents.

    Returns the skew profile of the input rows to the price history merge.
    """
    tables.locate(*LANDED_TABLES, *CORE_TABLES)
    store_titles(tables)
    store_mapping(tables)

    def merge_prices() -> SkewProfile:
        documents, game_list = tables.read_all("history_documents", "game_list")
        checked_documents = materialize(check_listed_documents(documents, game_list))
        tables.replace("history_quarantine", quarantined(checked_documents))
        prices = materialize(accepted_prices(checked_documents))
        skew = measure_merge(tables.read("game_history"), prices)
        merge_into_log(tables, prices, skew)
        return skew

    def apply_metadata() -> None:
        documents = parse_landed_metadata(tables)
        run_concurrently(
            tables.spark,
            lambda: upsert_games(tables, documents),
            lambda: upsert_tags(tables, documents),
            lambda: store_unreadable_metadata(tables, documents),
        )

    skew, _ = run_concurrently(tables.spark, merge_prices, apply_metadata)
    return skew


def apply_collection_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a landed batch into the core tables, then validate and republish the analysis.

    No stored data is removed. Prices for ids missing from the new mapping are excluded from the
    analysis and reported in `unlisted_price_ids`. Returns summary metrics for every listed game.
    """
    tables = open_warehouse(spark, data_dir, out_dir)
    skew = update_core_tables(tables)
    # The merge removes skew caused by duplicates, so planning for it would add a needless shuffle.
    build = republish_listed_games(tables, None if skew.has_pile else skew)
    return (
        build.dimension.select("game_id", "steam_review_score", "tags")
        .join(build.summary, "game_id")
        .join(tables.read("game_info"), "game_id", "left")
        .select(
            "game_id",
            "review_tier",
            "has_release_date",
            "steam_review_score",
            "tags",
            "discount_timing_eligible",
            "price_record_count",
            "release_price_usd",
            "first_discount_pct",
            "discount_episode_count",
            "days_to_first_discount",
            "followup_days",
        )
    )
