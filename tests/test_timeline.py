"""Splitting skewed keys into time slices must bound task size without changing results."""

from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id, unix_micros

from saleclock.operators.reshape import create_literal_df
from saleclock.operators.skew import SLICE_ROWS_SETTING, SLICE_WIDTHS, measure_skew
from saleclock.operators.timeline import Timeline
from saleclock.operators.windows import GroupSum, Next, Previous, RunningSum
from tests.compare import sorted_tuples

WEEK = SLICE_WIDTHS[0]


def make_events_df(spark, events):
    df = create_literal_df(spark, events, "key string, micros bigint, value int")
    return df.selectExpr("key", "timestamp_micros(micros) AS time", "value")


def reference_scan(events, labels):
    sorted_events = sorted(set(events), key=lambda e: (e[0], e[1], e[2] is None, e[2]))
    for key, group in groupby(sorted_events, key=lambda event: event[0]):
        group = list(group)
        timestamps = [micros for _, micros, _ in group]
        for i, (_, micros, value) in enumerate(group):
            prior_values = [v for _, _, v in group[:i] if v is not None]
            prev_value = prior_values[-1] if prior_values else None
            next_micros = timestamps[i + 1] if i + 1 < len(group) else None
            is_tied = timestamps.count(micros) > 1
            yield key, i + 1, value, len(
                group
            ), prev_value, next_micros, is_tied, labels.get(key)


events = st.lists(
    st.tuples(
        st.sampled_from(
            ["heavy", "heavy", "heavy", "it's heavy too", "it's heavy too", "a", "b"]
        ),
        st.builds(
            int.__mul__, st.integers(-4, 4), st.sampled_from([0, 1, *SLICE_WIDTHS])
        ),
        st.none() | st.integers(0, 3),
    ),
    min_size=80,
    max_size=120,
)


@given(events)
def test_sliced_timeline_matches_reference_scan(strained_spark, events):
    labels = {"heavy": "H", "a": "A", "absent": "X"}
    timeline = (
        Timeline.of(make_events_df(strained_spark, events), "key", "time")
        .with_tie_flag("tied")
        .with_window_values(
            number=RunningSum(lit(1)),
            size=GroupSum(lit(1)),
            previous=Previous("value"),
            following=Next(unix_micros("time")),
        )
        .attach(
            create_literal_df(
                strained_spark, list(labels.items()), "key string, label string"
            )
        )
    )
    assert timeline.skew.heavy_keys
    columns = (
        "key",
        "number",
        "value",
        "size",
        "previous",
        "following",
        "tied",
        "label",
    )
    assert sorted_tuples(timeline.rows(), *columns) == list(
        reference_scan(events, labels)
    )


def test_non_skewed_keys_are_not_sliced(strained_spark):
    events = [(f"key {n % 20}", n, 0) for n in range(200)]
    timeline = Timeline.of(make_events_df(strained_spark, events), "key", "time")
    assert timeline.sliced is None
    assert (timeline.skew.rows, timeline.skew.end_micros) == (200, 199)


@pytest.mark.parametrize("step", [WEEK // 5, 120_000_000, 250_000, 200])
def test_slice_size_is_bounded_at_any_event_rate(strained_spark, step):
    events_df = make_events_df(
        strained_spark, [("burst", n * step, 0) for n in range(300)]
    )
    skew = measure_skew(events_df, "key", "time")
    slice_sizes_df = events_df.groupBy(skew.slice_start("time")).count()
    assert skew.heavy_keys == ["burst"]
    assert not skew.has_pile
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= int(
        strained_spark.conf.get(SLICE_ROWS_SETTING)
    )


def test_duplicates_causing_skew_are_detected_and_removed(strained_spark):
    timeline = Timeline.of(
        make_events_df(strained_spark, [("pile", 5, 1)] * 500), "key", "time"
    )
    assert timeline.skew.has_pile
    assert timeline.rows().count() == 1


def test_skewed_key_is_distributed_across_partitions(spark):
    events_df = spark.range(450_000).selectExpr(
        "if(id < 150000, 'restless', string(id DIV 50)) AS key",
        "timestamp_seconds(id * 3000) AS time",
    )
    timeline = Timeline.of(events_df, "key", "time").with_window_values(
        number=RunningSum(lit(1))
    )
    partition_stats_df = timeline.sliced.groupBy(spark_partition_id()).agg(
        count("*"), F.max("number")
    )
    _, partition_sizes, max_row_numbers = zip(*partition_stats_df.collect())
    assert sum(partition_sizes) == max(max_row_numbers) == 150_000
    assert max(partition_sizes) < 30_000
