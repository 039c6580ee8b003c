"""Test that applying a batch counts the price history once and parses each document once."""

from unittest.mock import patch

from pyspark.sql.functions import col, lit

from saleclock.operators import skew, timeline
from saleclock.plans.ingest import metadata
from saleclock.plans.ingest.update import apply_collection_batch, update_core_tables
from saleclock.sources.warehouse import open_warehouse, read_table
from tests.builders import (
    document,
    game,
    info_body,
    listing,
    price,
    table,
    write_tables,
)
from tests.compare import physical_plan, sorted_tuples


def test_precomputed_counts_limit_scan_to_skewed_keys(strained_spark, tmp_path):
    rows = [price("a", n / 10, 5.0, 10.0, 50) for n in range(20)] + [
        price("b", 0, 1.0, 1.0, 0)
    ]
    history_df = read_table(
        strained_spark, write_tables(tmp_path, game_history=rows), "game_history"
    )
    counts_df = history_df.select(
        "game_id", lit(1).alias("n"), col("observed_at").alias("latest")
    )
    with patch.object(
        skew, "_find_overfull", wraps=skew._find_overfull
    ) as find_overfull_spy:
        skew_stats = skew.measure_skew(history_df, "game_id", "observed_at", counts_df)
    assert skew_stats == skew.measure_skew(history_df, "game_id", "observed_at")
    assert "EqualTo(game_id,a)" in physical_plan(
        find_overfull_spy.call_args_list[0].args[0], "formatted"
    )


def test_metadata_is_parsed_once_for_games_tags_and_quarantine(spark, tmp_path):
    # The malformed bodies are synthetic test data.
    documents = [
        document("a", info_body(60, tags=["x", None])),
        document("b", '{"type": '),
    ]
    documents += [
        document("c", None),
        {**document("d", "no JSON"), "file_name": "notes.txt"},
    ]
    game_tables = {"game_list": listing(*zip("ABC", "abc")), "game_info": [game("b")]}
    warehouse = open_warehouse(
        spark, write_tables(tmp_path, info_documents=documents, **game_tables)
    )
    with patch.object(metadata, "parse_whole", wraps=metadata.parse_whole) as parse_spy:
        update_core_tables(warehouse)
    assert sorted_tuples(warehouse.read("game_info"), "game_id", "steam_score") == [
        ("a", 60),
        ("b", 80),
    ]
    assert sorted_tuples(warehouse.read("game_tags")) == [("a", "A", "x")]
    quarantine = sorted_tuples(warehouse.read("metadata_quarantine"), "game_id", "body")
    assert quarantine == [("b", '{"type": '), ("c", None), ("notes.txt", "no JSON")]
    assert parse_spy.call_count == 1


def test_initial_analysis_reuses_skew_stats_from_merge(strained_spark, tmp_path):
    skewed_rows = [price("a", n, 10.0, 10.0, 0) for n in range(20)]
    rows_with_nulls = [
        price("b", 0, None, 1.0, 0),
        price("b", None, 1.0, 1.0, 0),
        price(None, 30, 1.0, 1.0, 0),
    ]
    unlisted_rows = [price("z", 40, 1.0, 1.0, 0)]
    game_tables = {
        "game_list": listing(*zip("AB", "ab")),
        "game_info": [game("a"), game("b")],
    }
    data_dir = write_tables(
        tmp_path,
        game_history=skewed_rows + 2 * rows_with_nulls + unlisted_rows,
        **game_tables
    )
    with patch.object(
        timeline, "measure_skew", wraps=skew.measure_skew
    ) as measure_skew_spy:
        result_df = apply_collection_batch(strained_spark, data_dir)
    metrics = sorted_tuples(result_df, "game_id", "price_record_count", "followup_days")
    assert metrics == [("a", 20, 19), ("b", 1, 19)]
    assert not measure_skew_spy.called
