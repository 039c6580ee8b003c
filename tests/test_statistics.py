"""Check statistical tests against hand-computed values and inputs with undefined results."""

import math

import numpy as np
import pytest

from saleclock.operators.bootstrap import bootstrap_mean_intervals
from saleclock.operators.crosstabs import chi_square_test, crosstab
from saleclock.operators.inference import (
    kruskal_wallis_test,
    one_way_anova,
    pairwise_t_tests,
    rank_correlation,
    welch_test,
)
from saleclock.operators.reshape import create_literal_df
from tests.compare import rows_by_key, records, sorted_tuples


def make_groups_df(spark, samples: dict, label_type="string"):
    rows = [(label, value) for label, sample in samples.items() for value in sample]
    return create_literal_df(spark, rows, f"label {label_type}, value double")


def get_metrics(result_df, *metric_names):
    (row,) = records(result_df)
    return [row[name] for name in metric_names]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([[10, 20], [20, 10]], [1, 5.4, math.erfc(math.sqrt(2.7)), 0.3]),
        ([[10, 0], [5, 5], [0, 10]], [2, 20, math.exp(-10), math.sqrt(2 / 3)]),
        ([[5, 5], [5, 6]], [1, 0, 1, 0]),
        ([[3, 4]], [0, 0, 1, None]),
    ],
)
def test_chi_square(spark, counts, expected):
    rows = [
        (0, r, c)
        for r, row in enumerate(counts)
        for c, n in enumerate(row)
        for _ in range(n)
    ]
    rows.append((0, None, 0))
    observations_df = create_literal_df(
        spark, rows, "t int, row_value int, column_value int"
    )
    result_df = chi_square_test(crosstab(observations_df, ["t"]), ["t"])
    assert get_metrics(
        result_df, "df", "chi_square", "p_value", "cramers_v"
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("samples", "expected"),
    [
        (
            {"a": [1, 2, 3], "b": [2, 3, 4], "c": [6, 7, 8, None]},
            [42, 6, 21, 1 / 512, 0.875],
        ),
        ({"a": [1, 2, 3], None: [9]}, [0, 2, None, None, 0]),
        ({"a": [1], "b": [3]}, [2, 0, None, None, 1]),
        ({"a": [0.1] * 30, "b": [0.1] * 49}, [0, 0, None, None, None]),
    ],
)
def test_one_way_anova(spark, samples, expected):
    result_df = one_way_anova(make_groups_df(spark, samples), "label", "value")
    metric_names = ("ss_between", "ss_within", "f_statistic", "p_value", "eta_squared")
    assert get_metrics(result_df, *metric_names) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("samples", "expected"),
    [
        ({True: [1, 2, 3], False: [2, 4, 6, 8]}, [3, 4, -3 / math.sqrt(2), 216 / 53]),
        ({True: [1], False: [2, 4]}, [1, 2, None, None]),
        ({True: [0.1] * 30, False: [0.7] * 49}, [30, 49, None, None]),
        ({False: [2, 4]}, [0, 2, None, None]),
    ],
)
def test_welch(spark, samples, expected):
    result_df = welch_test(make_groups_df(spark, samples, "boolean"), "label", "value")
    assert get_metrics(result_df, "n_a", "n_b", "t_statistic", "df") == pytest.approx(
        expected
    )


def test_bonferroni_correction_counts_untestable_pairs(spark):
    samples = {"a": [1, 2, 3], "b": [2, 4, 6, 8], "c": [20, 30, 40], "lone": [5]}
    pairs = rows_by_key(
        pairwise_t_tests(make_groups_df(spark, samples), "label", "value"),
        "label_a",
        "label_b",
    )
    assert len(pairs) == 6
    assert pairs["a", "b"]["hedges_g"] == pytest.approx(-1.2044, abs=1e-4)
    assert pairs["a", "c"]["df"] == 4
    assert pairs["a", "c"]["p_corrected"] == pytest.approx(
        6 * pairs["a", "c"]["p_value"]
    )
    assert list(pairs["a", "lone"].values())[4:] == [None] * 5


@pytest.mark.parametrize(
    ("samples", "expected"),
    [
        ({"a": [1, 2], "b": [3, 4]}, [(1.5, 2.4), (3.5, 2.4)]),
        ({"a": [1, 2], "b": [2, 4]}, [(1.75, 1.5), (3.25, 1.5)]),
        ({"a": [7, 7], "b": [7]}, [(2, None), (2, None)]),
        ({"a": [1, 2]}, [(1.5, None)]),
    ],
)
def test_kruskal_wallis(spark, samples, expected):
    result_df = kruskal_wallis_test(make_groups_df(spark, samples), "label", "value")
    assert sorted_tuples(result_df, "mean_rank", "h_statistic") == [
        pytest.approx(row) for row in expected
    ]


def test_rank_correlation_is_scale_invariant(spark):
    rows = [("rising", x, 10.0**x) for x in range(6)] + [
        ("falling", x, -x) for x in (1, 1, 2, 9)
    ]
    rows += [("flat", x, 3.0) for x in range(3)] + [("lone", 1, 1.0), ("lone", 2, None)]
    points_df = create_literal_df(spark, rows, "g string, a int, b double")
    assert sorted_tuples(rank_correlation(points_df, ["g"], "a", "b")) == [
        ("falling", 4, -1),
        ("flat", 3, None),
        ("lone", 1, None),
        ("rising", 6, 1),
    ]


def test_bootstrap_matches_numpy_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(1)
    samples = {
        "skewed": np.round(rng.exponential(3, 400), 1).tolist(),
        "pair": [0.0, 1.0],
        "constant": [0.1] * 7,
        "lone": [2.5],
    }
    groups_df = make_groups_df(spark, samples)
    intervals = rows_by_key(
        bootstrap_mean_intervals(groups_df, "label", "value"), "label"
    )
    for label, sample in samples.items():
        interval = intervals[label]
        assert (
            min(sample)
            <= interval["ci_low"]
            <= interval["mean"]
            <= interval["ci_high"]
            <= max(sample)
        )

    means = rng.choice(samples["skewed"], (20_000, 400)).mean(axis=1)
    bounds = [intervals["skewed"]["ci_low"], intervals["skewed"]["ci_high"]]
    assert bounds == pytest.approx(
        np.quantile(means, [0.025, 0.975]), abs=0.3 * means.std()
    )

    repartitioned = rows_by_key(
        bootstrap_mean_intervals(groups_df.repartition(5), "label", "value"), "label"
    )
    assert [
        repartitioned["skewed"]["ci_low"],
        repartitioned["skewed"]["ci_high"],
    ] == bounds


def test_bootstrap_does_not_drop_small_group_resamples_as_empty(spark):
    pairs_df = make_groups_df(spark, {f"pair {i}": [0.0, 1.0] for i in range(400)})
    intervals = records(
        bootstrap_mean_intervals(pairs_df, "label", "value", resamples=1)
    )
    # Dropping empty resamples would collapse the interval to the mean for 31% of pairs, not 20%.
    zero_width_rate = sum(row["ci_low"] == row["ci_high"] for row in intervals) / len(
        intervals
    )
    assert zero_width_rate == pytest.approx(0.2, abs=0.05)
