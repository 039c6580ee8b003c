"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import json
import os
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from saleclock.sources.warehouse import open_warehouse
from saleclock.streaming.episodes import DiscountEpisodes
from saleclock.streaming.prices import (
    CurrentPrices,
    stream_price_records,
)
from saleclock.streaming.runs import stream_run_reports
from tests.builders import (
    day,
    deliver,
    game,
    listing,
    price,
    table,
    write_tables,
)
from tests.compare import sorted_tuples
from tests.faults import stopping_before_commit


def test_late_records_merge_split_and_renumber_episodes(spark, empty_dir, out_dir):
    episodes = DiscountEpisodes(open_warehouse(spark, empty_dir, out_dir))

    def apply_batch(batch_id: int, *records: tuple[float, int]) -> list[tuple]:
        rows = [
            price("a", day_offset, 10 - pct / 10, 10.0, pct)
            for day_offset, pct in records
        ]
        episodes.apply(table(spark, "game_history", rows), batch_id)
        return sorted_tuples(
            episodes.result(), "discount_episode_number", "started_at", "ended_at"
        )

    initial = apply_batch(1, (-90, 10), (0, 50), (20, 50))
    assert initial == [(1, day(-90), None), (2, day(0), None), (3, day(20), None)]
    merged = apply_batch(2, (10, 40))
    assert merged == [(1, day(-90), None), (2, day(0), None)]
    split = apply_batch(3, (5, 0))
    assert split == [(1, day(-90), None), (2, day(0), day(5)), (3, day(10), None)]
    renumbered = apply_batch(4, (-200, 10), (10, 40))
    assert renumbered == [
        (1, day(-200), None),
        *[(n + 1, *times) for n, *times in split],
    ]


def test_new_record_rewrites_only_latest_episodes(spark, empty_dir, out_dir):
    warehouse = open_warehouse(spark, empty_dir, out_dir)
    episodes = DiscountEpisodes(warehouse)
    sales = [
        price(game_id, 30 * month, 5.0, 10.0, 50)
        for game_id in "ab"
        for month in range(51)
    ]
    episodes.apply(table(spark, "game_history", sales[:-1]), 1)
    episodes.apply(table(spark, "game_history", sales[-1:]), 2)
    assert episodes.result().count() == 102
    assert (
        spark.read.parquet(
            warehouse.commits(episodes.name).current()[-1].folder
        ).count()
        == 2
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, out_dir):
    data_dir = deliver(tmp_path, "game_history", [price("a", 5, 10.0, 10.0, 0)])
    stream_price_records(spark, data_dir, out_dir)
    deliver(tmp_path, "game_history", [price("a", 1, 4.0, 10.0, 60)])
    old_mtime = day(-3000).timestamp()
    os.utime(
        tmp_path / "game_history.parquet" / "part-1.parquet", (old_mtime, old_mtime)
    )
    assert stream_price_records(spark, data_dir, out_dir).count() == 2


def test_running_stream_ingests_new_files(spark, tmp_path, out_dir):
    data_dir = deliver(tmp_path, "game_history", [price("a", 5, 10.0, 10.0, 0)])
    prices = CurrentPrices(open_warehouse(spark, data_dir, out_dir))
    query = prices.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        deliver(tmp_path, "game_history", [price("a", 1, 4.0, 10.0, 60)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_tuples(prices.result()) == [("a", day(5), 10.0, 10.0, 0, False, 4.0)]


def test_each_run_is_reported_exactly_once_with_point_in_time_metrics(
    spark, tmp_path, out_dir
):
    def collect_reports(folder: str, history: list[dict]) -> list[tuple]:
        game_tables = {"game_list": listing(("A", "a")), "game_info": [game("a")]}
        data_dir = write_tables(tmp_path / folder, game_history=history, **game_tables)
        return sorted_tuples(stream_run_reports(spark, data_dir, out_dir))

    history = [
        price("a", day_offset, 10.0, 10.0, 0, fetched=30) for day_offset in (0, 20, 20)
    ]
    history += [
        price("a", 20, 10.0, 10.0, 0, fetched=60),
        price("a", 9, 5.0, 10.0, 50, fetched=60),
    ]
    with stopping_before_commit("run_activity"), pytest.raises(StreamingQueryException):
        collect_reports("stopped", history)
    history += [
        price("a", 20, 1.0, 10.0, 0, fetched=90),
        price("z", 80, 1.0, 1.0, 0, fetched=90),
    ]
    assert collect_reports("resumed", history) == [
        (day(30), 3, 2, 0, 2, 0, 0, 1, 1, day(20), True),
        (day(60), 2, 1, 1, 3, 1, 0, 1, 0, day(20), True),
        (day(90), 2, 2, 0, 5, 1, 1, 0, 0, day(80), False),
    ]
