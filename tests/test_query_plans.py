"""Test physical plan properties that cannot be detected from query results on small datasets."""

import re

import pytest

from saleclock.catalog import JOBS
from saleclock.operators.components import min_partner_per_key
from saleclock.plans.ingest.handoffs import build_title_catalog
from saleclock.plans.ingest.metadata import (
    bridge_tags,
    flatten_metadata,
    build_typed_games,
)
from saleclock.plans.lifecycle.publish import tallied_activity
from saleclock.plans.lifecycle.records import build_price_timeline
from saleclock.sources.warehouse import read_tables
from tests.builders import document, game, info_body, table
from tests.compare import executed_plan, physical_plan


def count(pattern: str, plan: str) -> int:
    return len(re.findall(pattern, plan))


@pytest.mark.parametrize(
    "name",
    ["price_records", "discount_records", "discount_episodes", "game_discount_summary"],
)
def test_price_history_is_shuffled_once(spark, sample_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(JOBS[name](session, sample_dir), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        len([cols for cols in shuffle_inputs if re.search("_at#|_pct#|_cents#", cols)])
        == 1
    )


@pytest.mark.parametrize(
    "name", ["price_records", "discount_episodes", "game_discount_summary"]
)
def test_skewed_games_reuse_one_shuffle_across_passes(
    strained_spark, awkward_dir, name
):
    plan = executed_plan(JOBS[name](strained_spark, awkward_dir))
    assert count(r"FileScan parquet \[game_id#\d+,observed_at", plan) == 2


@pytest.mark.parametrize(
    "name", ["numeric_summary", "price_box_stats", "first_sale_spread"]
)
def test_exact_quantiles_scan_price_history_once(spark, awkward_dir, name):
    plan = executed_plan(JOBS[name](spark, awkward_dir))
    assert count(r"FileScan parquet \[[^\]]*discount_pct", plan) == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(
        JOBS["discount_range_per_game"](spark, sample_dir), "formatted"
    )
    assert (
        "GreaterThanOrEqual(discount_pct,1), LessThanOrEqual(discount_pct,100)" in plan
    )
    assert (
        "ReadSchema: struct<game_id:string,observed_at:timestamp,discount_pct:int>"
        in plan
    )
    assert "body" not in physical_plan(JOBS["pending_document_ids"](spark, sample_dir))


@pytest.mark.parametrize("name", ["build_tag_bridge"])
def test_documents_are_parsed_once(spark, sample_dir, name):
    assert count(r"from_json\(", physical_plan(JOBS[name](spark, sample_dir))) == 1


def test_validation_checks_reuse_summary_shuffle(spark, strained_spark, awkward_dir):
    for session, expected_scans in ((spark, 1), (strained_spark, 2)):
        history_df, game_info_df = read_tables(
            session, awkward_dir, "game_history", "game_info"
        )
        plan = executed_plan(
            tallied_activity(build_price_timeline(history_df), game_info_df)
        )
        assert (
            count(r"FileScan parquet \[game_id#\d+,observed_at", plan) == expected_scans
        )


def test_prices_and_discounts_are_sorted_in_separate_tasks(spark, awkward_dir):
    history_df, game_info_df = read_tables(
        spark, awkward_dir, "game_history", "game_info"
    )
    plan = physical_plan(
        tallied_activity(build_price_timeline(history_df), game_info_df), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert any(
        "discount_rows#" in cols and "price_rows#" not in cols
        for cols in shuffle_inputs
    )


@pytest.mark.parametrize("name", ["approx_price_quantiles", "approx_games_on_sale"])
def test_sketches_preserve_scan_parallelism(spark, sample_dir, name):
    assert "Coalesce" not in physical_plan(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["bridge", "catalog", "components"])
def test_hot_game_id_triggers_skew_join(spark, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    game_list_df = session.range(9000).selectExpr(
        "md5(string(id)) AS title", "if(id < 8000, 'hot', string(id)) AS game_id"
    )
    if name == "bridge":
        documents_df = table(
            session, "info_documents", [document("hot", info_body(tags=["x"]))]
        )
        result_df = bridge_tags(
            build_typed_games(game_list_df, flatten_metadata(documents_df))
        )
    elif name == "components":
        result_df = game_list_df.join(
            min_partner_per_key(game_list_df, "game_id", "title"), "game_id"
        )
    else:
        tags_df = table(session, "game_tags", [{"game_id": "hot", "tag": "x"}])
        result_df = build_title_catalog(
            game_list_df, table(session, "game_info", [game("hot")]), tags_df
        )
    assert "skew=true" in executed_plan(result_df)
