"""Run the full pipeline, from a landed collection batch to the published analysis tables."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from saleclock.functions import fingerprint
from saleclock.operators.reshape import union_with_label
from saleclock.plans.ingest.history import store_price_history
from saleclock.plans.ingest.metadata import (
    store_core_tables,
    store_enriched_games,
    store_staged_metadata,
    store_unreadable_metadata,
)
from saleclock.plans.ingest.titles import store_mapping, store_titles
from saleclock.plans.lifecycle.publish import SUMMARY_TABLE, publish_analysis_tables
from saleclock.session import run_concurrently
from saleclock.sources import filesystem
from saleclock.sources.warehouse import Warehouse, open_warehouse

log = logging.getLogger(__name__)

LANDED_TABLES = (
    "listing_pastes",
    "lookup_responses",
    "info_documents",
    "history_documents",
)


def _publish(tables: Warehouse) -> None:
    publish_analysis_tables(tables).require_published()


STAGES = {
    "titles": store_titles,
    "mapping": store_mapping,
    "history": store_price_history,
    "metadata_quarantine": store_unreadable_metadata,
    "metadata": store_staged_metadata,
    "core_tables": store_core_tables,
    "enrichment": store_enriched_games,
    "analysis_tables": _publish,
}


def run_stages(tables: Warehouse) -> list[str]:
    """Run the pending stages for the landed batch and return their names.

    Stages are idempotent, so an interrupted stage is safely rerun.
    """
    progress_folder = _resolve_progress_folder(tables)
    completed_stages = filesystem.list_child_names(tables.spark, progress_folder)
    pending_stages = [name for name in STAGES if name not in completed_stages]

    def run_if_pending(*stage_names: str) -> None:
        for name in stage_names:
            if name in pending_stages:
                log.info("Running stage %s", name)
                STAGES[name](tables)
                filesystem.touch(tables.spark, f"{progress_folder}/{name}")

    run_if_pending("titles", "mapping")
    run_concurrently(
        tables.spark,
        lambda: run_if_pending("history", "metadata_quarantine"),
        lambda: run_if_pending("metadata", "core_tables", "enrichment"),
    )
    run_if_pending("analysis_tables")
    return pending_stages


def _resolve_progress_folder(tables: Warehouse) -> str:
    """Return the last rebuild's progress folder if the inputs are unchanged, or create one."""
    inputs = dict(zip(LANDED_TABLES, tables.read_all(*LANDED_TABLES)))
    inputs["game_list"] = tables.read_delivered("game_list")
    fingerprints = {
        name: df.agg(fingerprint(*df.columns).alias("of"))
        for name, df in inputs.items()
    }
    serialized = repr(sorted(union_with_label("name", fingerprints).collect()))
    digest = hashlib.sha256(serialized.encode()).hexdigest()[:16]

    rebuilds_root = tables.path("_progress", "rebuilds")
    previous_runs = sorted(filesystem.list_child_names(tables.spark, rebuilds_root))
    if previous_runs and previous_runs[-1].endswith(digest):
        return f"{rebuilds_root}/{previous_runs[-1]}"
    folder = f"{rebuilds_root}/{len(previous_runs):08d}-{digest}"
    filesystem.touch(tables.spark, f"{folder}/_STARTED")
    return folder


def rebuild_from_raw(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the analysis tables from raw listings and documents, resuming an interrupted run."""
    tables = open_warehouse(spark, data_dir, out_dir)
    run_stages(tables)
    return tables.read(SUMMARY_TABLE).select(
        "game_id",
        "discount_timing_eligible",
        "price_record_count",
        "invalid_price_record_count",
        "release_price_usd",
        "first_discount_pct",
        "discount_episode_count",
        "days_to_first_discount",
        "followup_days",
        "right_censored",
    )
