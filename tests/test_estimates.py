"""Check estimates that have no SQL equivalent against exact values, within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from saleclock.catalog import JOBS, has_definition
from saleclock.plans.exploration.catalog import early_access_by_year
from saleclock.plans.exploration.estimates import (
    PERCENTILES,
    approx_games_on_sale,
    approx_price_quantiles,
)
from saleclock.plans.exploration.report import exploration_report
from saleclock.plans.exploration.sales import MEASURES
from saleclock.plans.research.day_one import day_one_peak_interval
from saleclock.sources.warehouse import read_table
from tests.compare import (
    assert_same_rows,
    run_reference_query,
    rows_by_key,
    records,
    run_sql,
    sorted_tuples,
)

NORMAL_95 = np.array([-1.96, 1.96])


@pytest.fixture(
    params=[("spark", "sample_dir"), ("strained_spark", "awkward_dir")], ids="-".join
)
def situation(request):
    return tuple(map(request.getfixturevalue, request.param))


def test_approx_quantiles_are_within_rank_tolerance(situation):
    values = defaultdict(list)
    for row in records(run_sql("SELECT * FROM game_history", situation[1])):
        for measure in MEASURES:
            if row[measure] is not None:
                values[row["observed_at"].year, measure].append(row[measure])

    estimates = rows_by_key(
        approx_price_quantiles(*situation), "price_year", "measure", "percentile"
    )
    assert set(estimates) == {(*group, p) for group in values for p in PERCENTILES}
    for (year, measure, percentile), row in estimates.items():
        sorted_values = sorted(values[year, measure])
        min_rank = bisect_left(sorted_values, row["estimate"]) + 1
        max_rank = bisect_right(sorted_values, row["estimate"])
        tolerance = 0.001 * len(sorted_values) + 1
        assert row["n"] == len(sorted_values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_values) * percentile / 100
            <= max_rank + tolerance
        )


def test_approx_game_counts_are_close_to_exact_counts(situation):
    game_ids = defaultdict(list)
    sales_sql = "SELECT * FROM game_history WHERE discount_pct BETWEEN 1 AND 100"
    for row in records(run_sql(sales_sql, situation[1])):
        for period in (
            f"{row['observed_at']:%Y-%m}",
            f"{row['observed_at']:%Y}",
            "all",
        ):
            game_ids[period].append(row["game_id"])

    estimates = rows_by_key(approx_games_on_sale(*situation), "period")
    assert set(estimates) == set(game_ids)
    for period, row in estimates.items():
        assert row["sale_rows"] == len(game_ids[period])
        assert row["games_estimate"] == pytest.approx(
            len(set(game_ids[period])), rel=0.05, abs=2
        )


def test_early_access_intervals_match_normal_approximation(situation):
    flags = defaultdict(list)
    for row in records(run_reference_query("catalog_games", situation[1])):
        if row["release_year"] is not None and row["early_access"] is not None:
            flags[row["release_year"]].append(row["early_access"])

    intervals = rows_by_key(early_access_by_year(*situation), "release_year")
    assert set(intervals) == set(flags)
    for year, row in intervals.items():
        n_games = len(flags[year])
        share = np.mean(flags[year])
        std_error = np.sqrt(share * (1 - share) / n_games)
        assert (row["games"], row["early_access_games"]) == (n_games, sum(flags[year]))
        assert 0 <= row["ci_low"] <= row["share"] == share <= row["ci_high"] <= 1
        if std_error == 0:
            assert row["ci_low"] == row["ci_high"]
        if n_games >= 30:
            expected = pytest.approx(
                share + NORMAL_95 * std_error, abs=std_error / 2 + 2 / n_games
            )
            assert [row["ci_low"], row["ci_high"]] == expected


def test_day_one_intervals_match_normal_approximation(situation):
    log_peaks = defaultdict(list)
    for flag, log_peak in sorted_tuples(
        run_reference_query("day_one_sample", situation[1])
    ):
        log_peaks[flag].append(log_peak)

    intervals = rows_by_key(day_one_peak_interval(*situation), "day_one_sale")
    assert set(intervals) == {True, False}
    for flag, row in intervals.items():
        sample = np.array(log_peaks[flag])
        assert [row["games"], row["mean_log_peak"]] == pytest.approx(
            [len(sample), sample.mean()]
        )
        assert sample.min() <= row["ci_low"] <= row["mean_log_peak"]
        assert row["mean_log_peak"] <= row["ci_high"] <= sample.max()
        if len(sample) >= 100:
            std_error = sample.std(ddof=1) / np.sqrt(len(sample))
            expected = pytest.approx(
                sample.mean() + NORMAL_95 * std_error, abs=std_error / 2
            )
            assert [row["ci_low"], row["ci_high"]] == expected


def test_exploration_report_writes_and_lists_every_chart(spark, awkward_dir, out_dir):
    report = rows_by_key(
        exploration_report(spark, awkward_dir, out_dir), "chart", "mark", "figure"
    )
    charts = {chart for chart, _, _ in report}
    assert len(charts) == 22
    for chart in filter(has_definition, charts):
        assert_same_rows(
            read_table(spark, out_dir, chart), run_reference_query(chart, awkward_dir)
        )
    for row in records(run_reference_query("top_tags", awkward_dir)):
        assert report["top_tags", row["tag"], "tag_rows"]["value"] == row["tag_rows"]


def test_research_report_writes_auxiliary_tables(spark, awkward_dir, out_dir):
    JOBS["engagement_research_report"](spark, awkward_dir, out_dir)
    for name in (
        "peak_by_release_month",
        "price_tier_pairwise_tests",
        "top_tags_by_median_peak",
    ):
        assert_same_rows(
            read_table(spark, out_dir, name), run_reference_query(name, awkward_dir)
        )


@pytest.mark.parametrize("name", [name for name in JOBS if not has_definition(name)])
def test_empty_tables_produce_no_estimates(spark, empty_dir, name):
    for row in records(JOBS[name](spark, empty_dir)):
        assert not any(value for value in row.values() if not isinstance(value, str))
