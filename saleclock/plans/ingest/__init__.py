"""Ingest pasted listings and landed JSON documents into the four core tables."""

from saleclock.plans.ingest.audits import (
    key_audit,
    orphan_game_ids,
    pending_document_ids,
    title_id_groups,
)
from saleclock.plans.ingest.handoffs import csv_staging_round_trip, scan_document_folder
from saleclock.plans.ingest.metadata import (
    build_core_tables,
    build_tag_bridge,
    enrich_game_info,
    load_game_metadata,
    upsert_game_info,
    upsert_game_tags,
)
from saleclock.plans.ingest.rebuild import rebuild_from_raw
from saleclock.plans.ingest.update import apply_collection_batch

__all__ = [
    "apply_collection_batch",
    "build_core_tables",
    "build_tag_bridge",
    "csv_staging_round_trip",
    "enrich_game_info",
    "key_audit",
    "load_game_metadata",
    "orphan_game_ids",
    "pending_document_ids",
    "rebuild_from_raw",
    "scan_document_folder",
    "title_id_groups",
    "upsert_game_info",
    "upsert_game_tags",
]
