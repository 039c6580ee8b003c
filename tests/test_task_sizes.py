"""A larger price log must increase task count, not task size, without changing results."""

from collections.abc import Callable
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from saleclock.catalog import JOBS
from saleclock.operators import quantiles, timeline
from saleclock.operators.reshape import TASK_ROWS_SETTING
from saleclock.operators.skew import SLICE_ROWS_SETTING
from saleclock.plans.lifecycle import publish
from tests.builders import (
    document,
    game,
    history_entry,
    info_body,
    listing,
    price,
    write_tables,
)
from tests.compare import assert_same_rows, run_reference_query

TASK_ROWS = 300
# Allow headroom because hash partitioning does not distribute rows evenly.
MAX_TASK_ROWS = 2 * TASK_ROWS


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, TASK_ROWS)
    session.conf.set(SLICE_ROWS_SETTING, 100)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory) -> str:
    """Write a skewed synthetic dataset: 200 games with 10 price records each, and one with 600."""
    row_counts = {f"g{i}": 10 for i in range(200)} | {"restless": 600}
    logs = {
        game_id: [
            (t + game_index / 1000, 10.0 - t % 3, 10.0, 10 * (t % 3))
            for t in range(row_count)
        ]
        for game_index, (game_id, row_count) in enumerate(row_counts.items())
    }
    return write_tables(
        tmp_path_factory.mktemp("log"),
        game_list=listing(*[(game_id, game_id) for game_id in logs]),
        game_info=[game(game_id) for game_id in logs],
        game_history=[
            price(game_id, *entry, fetched=1000 + (entry[0] > 8))
            for game_id, log in logs.items()
            for entry in log
        ],
        info_documents=[document(game_id, info_body()) for game_id in logs],
        history_documents=[
            document(game_id, [history_entry(*entry) for entry in log])
            for game_id, log in logs.items()
        ],
    )


def max_partition_rows(df: DataFrame) -> int:
    partition_sizes_df = df.groupBy(spark_partition_id()).count()
    return partition_sizes_df.agg(F.max("count")).first()[0] or 0


@pytest.fixture
def largest_sort(session, log_dir) -> Callable[[str], int]:
    """Provide a function that validates a job and returns its max log rows sorted per task."""

    def run_job(job_name: str) -> int:
        with patch.object(timeline, "_presort", wraps=timeline._presort) as presort_spy:
            assert_same_rows(
                JOBS[job_name](session, log_dir), run_reference_query(job_name, log_dir)
            )
        return max(
            max_partition_rows(call.args[0]) for call in presort_spy.call_args_list
        )

    return run_job


def test_discount_episodes_task_size_is_bounded(largest_sort):
    assert largest_sort("discount_episodes") <= MAX_TASK_ROWS


def test_discount_depth_by_age_task_size_is_bounded(largest_sort):
    assert largest_sort("discount_depth_by_age") <= MAX_TASK_ROWS


def test_daily_games_on_sale_task_size_is_bounded(largest_sort):
    assert largest_sort("daily_games_on_sale") <= MAX_TASK_ROWS


def test_game_exceeding_task_size_is_sliced_by_default(spark, log_dir):
    session = spark.newSession()
    job_name = "daily_games_on_sale"
    session.conf.set(TASK_ROWS_SETTING, 100)
    with patch.object(timeline, "_presort", wraps=timeline._presort) as presort_spy:
        assert_same_rows(
            JOBS[job_name](session, log_dir), run_reference_query(job_name, log_dir)
        )
    assert (
        max(max_partition_rows(call.args[0]) for call in presort_spy.call_args_list)
        <= 250
    )


def test_rebuild_from_raw_task_size_is_bounded(largest_sort):
    assert largest_sort("rebuild_from_raw") <= MAX_TASK_ROWS


def test_time_weighted_prices_task_size_is_bounded(largest_sort):
    assert largest_sort("time_weighted_prices") <= MAX_TASK_ROWS


def test_time_weighted_prices_aggregation_reuses_sort_partitioning(session, log_dir):
    assert (
        max_partition_rows(JOBS["time_weighted_prices"](session, log_dir))
        <= MAX_TASK_ROWS / 10
    )


def test_ranking_task_size_is_bounded_for_clustered_timestamps(session, log_dir):
    job_name = "timestamp_summary"
    with patch.object(
        quantiles, "with_window_values", wraps=quantiles.with_window_values
    ) as window_spy:
        assert_same_rows(
            JOBS[job_name](session, log_dir), run_reference_query(job_name, log_dir)
        )
    assert max_partition_rows(window_spy.call_args.args[0]) <= MAX_TASK_ROWS
