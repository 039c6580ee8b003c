"""Test that a run's cost scales with its new records, regardless of existing history size."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from saleclock.operators.skew import measure_skew
from saleclock.streaming import runs
from tests.builders import game, listing, price, write_tables
from tests.compare import assert_same_rows, run_reference_query, sorted_tuples
from tests.faults import stopping_before_commit

GAMES = {"game_list": listing(*zip("AB", "ab")), "game_info": [game("a"), game("b")]}
FIRST_RUN = [
    price(game_id, day, 10.0, 10.0, 0, fetched=50) for game_id in "ab" for day in (0, 9)
]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_run_sorts_only_new_records(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    history = [
        price(game_id, day, 10.0, 10.0, 0, fetched=50)
        for game_id in "abc"
        for day in range(40)
    ]
    conflicting = price("a", 39, 5.0, 10.0, 50, 60)
    duplicate = price("b", 3, 10.0, 10.0, 0, 60)
    late_sale = price("b", 2.5, 5.0, 10.0, 50, 70)
    before_release = price("c", -9, 1.0, 1.0, 7, 70)
    data_dir = write_tables(
        tmp_path,
        game_list=listing(*zip("ABC", "abc")),
        game_info=[game(game_id) for game_id in "abc"],
        game_history=[*history, conflicting, duplicate, late_sale, before_release],
    )
    with patch.object(
        runs, "tallied_activity", wraps=runs.tallied_activity
    ) as activity_spy:
        reports_df = runs.stream_run_reports(spark, data_dir)
    assert_same_rows(reports_df, run_reference_query("stream_run_reports", data_dir))
    assert [call.args[0].rows().count() for call in activity_spy.call_args_list] == [
        120,
        1,
        2,
    ]


def test_resumed_run_does_not_flag_replayed_records_as_conflicts(
    spark, tmp_path, out_dir
):
    first_dir = write_tables(tmp_path / "first", game_history=FIRST_RUN, **GAMES)
    runs.stream_run_reports(spark, first_dir, out_dir)
    conflicting = price("a", 0, 5.0, 10.0, 50, 60)
    late_sale = price("b", 4, 5.0, 10.0, 50, 60)
    second_dir = write_tables(
        tmp_path / "second", game_history=[*FIRST_RUN, conflicting, late_sale], **GAMES
    )
    with stopping_before_commit("run_reports"), pytest.raises(StreamingQueryException):
        runs.stream_run_reports(spark, second_dir, out_dir)
    reports_df = runs.stream_run_reports(spark, second_dir, out_dir)
    assert_same_rows(reports_df, run_reference_query("stream_run_reports", second_dir))
