"""Check lifecycle rules against hand-computed results to catch bugs shared by the code and SQL."""

import pytest
from saleclock.plans.lifecycle.episodes import discount_episodes
from saleclock.plans.lifecycle.publish import build_analysis_tables
from saleclock.plans.lifecycle.summary import (
    HORIZONS,
    SUMMARY_COLUMNS,
    game_discount_summary,
    horizon_flag,
)
from saleclock.sources.warehouse import read_table
from tests import worked
from tests.builders import day, write_tables
from tests.compare import sorted_tuples

T, N = True, None


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **worked.TABLES)


def test_summary_counts_prices_and_discount_depths(spark, worked_dir):
    summary_df = game_discount_summary(spark, worked_dir)
    assert sorted_tuples(
        summary_df, "game_id", *SUMMARY_COLUMNS[3:6], *SUMMARY_COLUMNS[7:11]
    ) == [
        ("a", 7, 1, 20, 20, 37.5, 75, 3),
        ("b", 2, 0, 10, N, N, N, 0),
        ("c", 1, 0, 30, 10, 10, 10, 1),
        ("d", 2, 0, 10, 10, 10, 10, 1),
        ("e", 2, 0, 5, 20, 20, 20, 1),
        ("f", 1, 0, N, N, N, N, 0),
        ("g", 0, 0, N, N, N, N, 0),
        ("h", 2, 0, 60, 10, 10, 10, 1),
        ("i", 2, 1, 10, N, N, N, 0),
    ]


def test_eligibility_censoring_and_horizons(spark, worked_dir):
    eligible_df = game_discount_summary(spark, worked_dir).where(
        "discount_timing_eligible"
    )
    timing_columns = (
        "game_id",
        "days_to_first_discount",
        "followup_days",
        "right_censored",
    )
    assert sorted_tuples(
        eligible_df, *timing_columns, *map(horizon_flag, HORIZONS)
    ) == [
        ("a", 30, 366, False, T, T, T, T),
        ("b", N, 366, T, False, False, False, False),
        ("c", 0, 60, False, T, N, N, N),
        ("h", 30.5, 366, False, False, T, T, T),
    ]


def test_episodes_end_only_when_full_price_is_observed(spark, worked_dir):
    episodes_df = discount_episodes(spark, worked_dir).where("game_id = 'a'")
    columns = (
        "started_at",
        "ended_at",
        "record_count",
        "first_pct",
        "days_since_previous",
    )
    assert sorted_tuples(episodes_df, *columns) == [
        (day(30), N, 2, 20, N),
        (day(58.5), day(60), 1, 50, 28.5),
        (day(61), N, 1, 75, 2.5),
    ]
