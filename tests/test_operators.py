from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, lit

from saleclock.errors import DuplicateKeyError
from saleclock.operators.components import connected_components
from saleclock.operators.histograms import histograms
from saleclock.operators.keys import require_unique, upsert
from saleclock.operators.quantiles import box_stats, describe
from saleclock.operators.ranking import (
    RANGE_COLUMN,
    assign_range_ids,
    add_row_numbers,
    top_k,
)
from saleclock.operators.reshape import create_literal_df
from tests.compare import rows_by_key, sorted_tuples

numbers = st.integers(-3, 3).map(float) | st.floats(-1e9, 1e9) | st.floats(1, 1.001)
samples = st.lists(st.lists(numbers, min_size=1, max_size=40), min_size=8, max_size=12)


def near(value):
    return pytest.approx(value, rel=1e-9, abs=1e-6)


def make_labelled_df(spark, samples, value_type="double"):
    rows = [
        (label, value)
        for label, sample in enumerate(samples)
        for value in [*sample, None]
    ]
    return create_literal_df(spark, rows, f"measure int, value {value_type}")


@given(samples)
def test_quantiles_match_numpy(spark, samples):
    stats = rows_by_key(
        describe(make_labelled_df(spark, samples), ["measure"], "value"), "measure"
    )
    for label, sample in enumerate(samples):
        stddev = near(np.std(sample, ddof=1)) if len(sample) > 1 else None
        quantiles = map(near, np.quantile(sample, [0, 0.25, 0.5, 0.75, 1]))
        expected = [label, len(sample), near(np.mean(sample)), stddev, *quantiles]
        assert list(stats[label].values()) == expected


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values_df = make_labelled_df(
        spark, [[1, 2, 3, 4, 100], [-1, 2, 3, 4, 7], [0, 5, 5, 5, 6]], "int"
    )
    stats_df = box_stats(values_df, ["measure"], "value")
    columns = (
        "measure",
        "whisker_low",
        "whisker_high",
        "outliers_low",
        "outliers_high",
    )
    assert sorted_tuples(stats_df, *columns) == [
        (0, 1, 4, 0, 1),
        (1, -1, 7, 0, 0),
        (2, 5, 5, 1, 1),
    ]


whole_numbers = st.integers(-30, 30) | st.integers(-(2**63), 2**63 - 1)


@given(
    st.lists(st.lists(whole_numbers, min_size=1), min_size=6, max_size=9),
    st.integers(1, 30),
)
@example([[0, 5, 10], [7, 7]], 2)
def test_histograms_match_exact_fractions(spark, samples, bins):
    histogram_df = histograms(make_labelled_df(spark, samples, "bigint"), lit(bins))
    actual = rows_by_key(histogram_df, "measure", "bin_number")
    assert len(actual) == len(samples) * bins
    for label, sample in enumerate(samples):
        margin = Fraction(1, 2) if min(sample) == max(sample) else 0
        low, width = min(sample) - margin, Fraction(
            max(sample) - min(sample) + 2 * margin, bins
        )
        counts = Counter(min((value - low) // width + 1, bins) for value in sample)
        for bin_num in range(1, bins + 1):
            assert actual[label, bin_num]["n"] == counts[bin_num]
            assert actual[label, bin_num]["bin_high"] == pytest.approx(
                float(low + bin_num * width)
            )


def test_top_k_breaks_ties_by_label(spark):
    df = create_literal_df(
        spark, [("b", 2), ("a", 2), ("c", 3), ("B", 2)], "tag string, n int"
    )
    assert sorted_tuples(top_k(df, 3, "n", "tag", "rank")) == [
        (1, "c", 3),
        (2, "B", 2),
        (3, "a", 2),
    ]


def test_row_numbers_are_consecutive_across_range_partitions_with_ties(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n % 3, None if n % 5 == 0 else min(n % 7, 1), n) for n in range(600)]
    order_by = [asc_nulls_last("score"), "id"]
    ranges_df = assign_range_ids(
        create_literal_df(session, rows, "team int, score int, id int"), order_by
    )
    assert ranges_df.select(RANGE_COLUMN).distinct().count() == 8

    actual = sorted_tuples(
        add_row_numbers(ranges_df, ["team"], order_by, "place"), "team", "place", "id"
    )
    expected = sorted(rows, key=lambda row: (row[0], row[1] is None, row[1], row[2]))
    assert actual == [
        (team, n % 200 + 1, row_id) for n, (team, _, row_id) in enumerate(expected)
    ]


def test_upsert_overwrites_with_nulls_and_preserves_other_columns(spark):
    target_df = create_literal_df(
        spark,
        [("A", "a", 1), ("B", "b", 2), ("D", None, 4)],
        "k string, v string, place int",
    )
    updates_df = create_literal_df(
        spark, [("B", None), ("C", None), ("D", None)], "k string, v string"
    )
    assert sorted_tuples(upsert(target_df, updates_df, "k")) == [
        ("A", "a", 1, "unchanged"),
        ("B", None, 2, "updated"),
        ("C", None, None, "inserted"),
        ("D", None, 4, "unchanged"),
    ]


def test_require_unique_reports_all_tables_with_duplicate_keys(spark):
    unique_df = spark.range(3)
    duplicates_df = spark.range(3).union(spark.range(1, 3))
    require_unique("id", fine=unique_df)
    with pytest.raises(
        DuplicateKeyError, match="^left repeats 2 .* such as 1; right repeats 2"
    ):
        require_unique("id", left=duplicates_df, fine=unique_df, right=duplicates_df)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(3)
    path_nodes = rng.sample(range(400), 400)
    edges = list(zip(path_nodes, path_nodes[1:]))
    edges += [(999, leaf) for leaf in range(500, 700)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(group)) for node, group in components.items() if node != min(group)
    )
    assert (
        sorted_tuples(
            connected_components(create_literal_df(spark, edges, "a int, b int"))
        )
        == expected
    )
