"""Test the output, failure recovery and idempotency of the ingestion jobs.

The malformed document bodies are synthetic test data.
"""

from pathlib import Path

import pytest
from saleclock.plans.ingest.audits import pending_document_ids
from saleclock.plans.ingest.metadata import (
    ENGAGEMENT_COLUMNS,
    build_core_tables,
    enrich_game_info,
    load_game_metadata,
    upsert_game_info,
    upsert_game_tags,
)
from saleclock.plans.ingest.rebuild import rebuild_from_raw, run_stages
from saleclock.plans.ingest.update import apply_collection_batch
from saleclock.plans.lifecycle.publish import build_analysis_tables
from saleclock.sources.warehouse import open_warehouse, read_table
from tests.builders import (
    document,
    history_entry,
    info_body,
    listing,
    paste,
    price,
    response,
    table,
    write_tables,
)
from tests.compare import assert_same_rows, run_reference_query, sorted_tuples
from tests.faults import InjectedFailure, stopping_before_commit

BATCH = {
    "listing_pastes": [
        paste(1, "Rating\n\tA\n2019\nB\n87.5%\nZ\nC\n$9.99\n2048\n-50%\nA\nAa")
    ],
    "lookup_responses": [
        response(2, {"B": None, "C": "c", "Aa": "a", "Unasked": "u"}),
        response(1, {"B": "old", "C": "older"}),
        response(3, '{"C": "cut off", "Z": '),
    ],
    "game_list": listing(("A", "a"), ("B", "b"), ("Also A", "a"), ("D", "d")),
    "info_documents": [
        document(
            "a", info_body(tags=["x", "x", None], earlyAccess=True, players={"peak": 9})
        ),
        document("b", '{"type": "game", "rev'),
        document("c", info_body(score=None)),
    ],
    "history_documents": [
        document(
            "a", [history_entry(0, 10.0, 10.0, 0), history_entry(9, 5.0, 10.0, 50)] * 2
        ),
        document(
            "d", [history_entry(0, 4.0, 4.0, 0), history_entry(1, 4.0, 4.0, 0, shop=35)]
        ),
    ],
    "game_history": [
        price("a", 0, 10.000001, 10.0, 0),
        price("z", 0, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def batch_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("batch"), **BATCH)


def test_metadata_load_lists_documents_to_refetch(spark, batch_dir, out_dir):
    assert sorted_tuples(load_game_metadata(spark, batch_dir, out_dir), "tags") == [
        (["x", "x", None],)
    ]
    to_fetch_df = read_table(spark, out_dir, "metadata_to_fetch")
    assert sorted_tuples(to_fetch_df) == [("b", "unreadable"), ("d", "missing")]


def test_enrichment_recovers_from_failure_and_is_idempotent(spark, batch_dir, out_dir):
    build_core_tables(spark, batch_dir, out_dir)
    tags_df = read_table(spark, out_dir, "game_tags")
    assert sorted_tuples(tags_df) == [("a", "A", "x"), ("a", "Also A", "x")]

    with stopping_before_commit("game_info"), pytest.raises(InjectedFailure):
        enrich_game_info(spark, batch_dir, out_dir)
    assert sorted_tuples(read_table(spark, out_dir, "game_info"), "title") == [
        ("A",),
        ("Also A",),
    ]
    assert sorted_tuples(read_table(spark, out_dir, "repeated_game_ids")) == [("a", 2)]

    enriched_df = enrich_game_info(spark, batch_dir, out_dir)
    assert sorted_tuples(enriched_df, "title", *ENGAGEMENT_COLUMNS) == [
        ("Also A", True, 9)
    ]
    assert sorted_tuples(enrich_game_info(spark, batch_dir, out_dir)) == sorted_tuples(
        enriched_df
    )


def test_metadata_upsert_is_idempotent(spark, awkward_dir, out_dir):
    first_df, second_df = (
        upsert_game_info(spark, awkward_dir, out_dir) for _ in range(2)
    )
    assert len(set(sorted_tuples(first_df, "change_kind"))) == 3
    assert set(sorted_tuples(second_df, "change_kind")) == {("unchanged",)}
    assert sorted_tuples(second_df.drop("change_kind")) == sorted_tuples(
        first_df.drop("change_kind")
    )


def test_rebuild_resumes_after_failure_and_restarts_for_new_batch(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(tmp_path / "landing", **BATCH)
    warehouse = open_warehouse(spark, data_dir, out_dir)
    with stopping_before_commit("game_info"), pytest.raises(InjectedFailure):
        run_stages(warehouse)
    assert run_stages(warehouse) == ["core_tables", "enrichment", "analysis_tables"]
    assert run_stages(warehouse) == []
    expected = run_reference_query("rebuild_from_raw", data_dir)
    assert_same_rows(rebuild_from_raw(spark, data_dir, out_dir), expected)
    quarantine_dfs = warehouse.read_all("metadata_quarantine", "history_quarantine")
    assert [sorted_tuples(df, "game_id") for df in quarantine_dfs] == [
        [("b",)],
        [("d",)],
    ]

    # Rerun with a same-length content change, a different title mapping, then the original batch.
    doc_a, doc_d = BATCH["history_documents"]
    edited_docs = [
        {**doc_a, "body": doc_a["body"].replace('"cut": 50', '"cut": 75')},
        doc_d,
    ]
    for overrides in (
        {"history_documents": edited_docs},
        {"game_list": listing(("A", "e"))},
        {},
    ):
        write_tables(tmp_path / "landing", **{**BATCH, **overrides})
        with stopping_before_commit("candidate_titles"), pytest.raises(InjectedFailure):
            run_stages(warehouse)
    assert len(list(Path(out_dir, "_progress", "rebuilds").iterdir())) == 4


def test_collection_batches_are_applied_exactly_once_and_incrementally(
    spark, tmp_path, out_dir
):
    first_dir = write_tables(tmp_path / "first", **BATCH)
    with stopping_before_commit("game_tags"), pytest.raises(InjectedFailure):
        apply_collection_batch(spark, first_dir, out_dir)
    first_df = apply_collection_batch(spark, first_dir, out_dir)
    assert_same_rows(first_df, run_reference_query("apply_collection_batch", first_dir))
    assert sorted_tuples(read_table(spark, out_dir, "unlisted_price_ids")) == [("z", 1)]
    assert sorted_tuples(
        read_table(spark, out_dir, "history_quarantine"), "game_id"
    ) == [("d",)]

    overrides = {"info_documents": [document("a", "")]}
    overrides["history_documents"] = [document("a", [history_entry(4, 2.5, 10.0, 75)])]
    second_dir = write_tables(tmp_path / "second", **{**BATCH, **overrides})
    second_df = apply_collection_batch(spark, second_dir, out_dir).where(
        "game_id = 'a'"
    )
    assert sorted_tuples(
        second_df, "tags", "price_record_count", "first_discount_pct"
    ) == [(["x"], 3, 75)]
    stored_df = read_table(spark, out_dir, "game_info")
    assert sorted_tuples(stored_df, "game_id", "review_tier", "has_release_date") == [
        ("a", "Good", True)
    ]


def test_upsert_replaces_tags_only_for_fetched_games(spark, tmp_path):
    existing_tags = [
        {"game_id": game_id, "title": game_id.upper(), "tag": "old"}
        for game_id in "abd"
    ]
    upserted_df = upsert_game_tags(
        spark, write_tables(tmp_path, **BATCH, game_tags=existing_tags)
    )
    expected = [
        ("a", "A", "x"),
        ("a", "Also A", "x"),
        ("b", "B", "old"),
        ("d", "D", "old"),
    ]
    assert sorted_tuples(upserted_df) == expected
