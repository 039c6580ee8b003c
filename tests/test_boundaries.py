"""Boundary tests that check each job against hand-computed results."""

from datetime import date, timedelta
from functools import partial

import pytest
from pytest import approx

from saleclock.catalog import JOBS
from tests.builders import day, game, listing, price, write_tables
from tests.compare import rows_by_key, sorted_tuples


def make_tag_rows(*rows: tuple[str, str]) -> list[dict]:
    return [{"game_id": game_id, "title": game_id, "tag": tag} for game_id, tag in rows]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Provide a function that runs a job on the given tables and returns its sorted rows."""

    def run_job(job_name: str, **tables: list[dict]) -> list[tuple]:
        return sorted_tuples(
            JOBS[job_name](
                spark, write_tables(tmp_path_factory.mktemp(job_name), **tables)
            )
        )

    return run_job


@pytest.fixture(scope="module")
def on_short_log(run):
    """Provide a job runner for a short price history with a cutoff of day 4.

    Game a has an invalid record on day 2 and two records on day 3.
    """
    history = [
        price("a", 0, 10.0, 10.0, 0),
        price("a", 1, 5.0, 10.0, 50),
        price("a", 2, 99.0, 20.0, 0),
        price("a", 3, 2.0, 8.0, 75),
        price("a", 3, 8.0, 8.0, 0),
        price("b", 1.25, 3.0, 4.0, 25),
        price("b", 1.5, 0.0, 0.0, 0),
        price("b", 4, 0.01, 0.01, 0),
        price("c", 4, 7.0, 10.0, 30),
    ]
    return partial(
        run, game_history=history, game_list=listing(("A", "a")), game_info=[game("a")]
    )


@pytest.fixture(scope="module")
def on_cohort(run):
    """Provide a job runner for a cohort with first discounts on days -0.5, 90 and 90.5.

    Game d is censored 90 days after its release.
    """
    history = [
        price("a", -0.5, 8.0, 10.0, 20),
        price("a", 365, 5.0, 10.0, 50),
        price("b", 0, 19.99, 19.99, 0),
        price("b", 90, 16.19, 19.99, 19),
        price("c", 7, 10.0, 10.0, 0),
        price("c", 90.5, 4.0, 10.0, 60),
        price("d", 366, 10.0, 10.0, 0),
        price("late", 456, 1.0, 2.0, 50),
    ]
    info = [
        game("a", early_access=True),
        game("b", steam_score=84),
        game("c", steam_score=85),
    ]
    return partial(
        run,
        game_history=history,
        game_info=[*info, game("d", 366), game("late")],
        game_list=listing(*[(name, name) for name in (*"abcd", "late")]),
        game_tags=make_tag_rows(
            *[(name, "x") for name in "abcd"], ("d", "X"), ("late", "unseen")
        ),
    )


@pytest.fixture(scope="module")
def on_first_sales(run):
    days_to_sale = {
        "early": -0.25,
        "zero": 0,
        "week": 7,
        "hit": 6,
        "year": 365,
        "after": 365.5,
    }
    peak_players = {"week": 200_000, "hit": 200_001}
    history = [
        price(name, days, None, None, 100) for name, days in days_to_sale.items()
    ]
    history += [price("week", 1, 0.0, 1.0, 101), price("week", -1, 1.0, 1.0, 0)]
    info = [
        game(name, peak_player_count=peak_players.get(name)) for name in days_to_sale
    ]
    return partial(
        run,
        game_history=[*history, price("undated", 1, 1.0, 2.0, 50)],
        game_info=[*info, game("undated", None, early_access=False)],
    )


def test_time_weighted_prices(on_short_log):
    assert on_short_log("time_weighted_prices") == [
        ("a", 4, 2, 0.5, 7),
        ("b", 2.75, 0.25, approx(1 / 11), approx(3 / 11)),
        ("c", 0, 0, None, None),
    ]


def test_daily_games_on_sale(on_short_log):
    metrics = [(1, 0, None), (2, 1, 50), (2, 1, 50), (2, 0, None), (3, 1, 30)]
    expected = [
        (date(2024, 1, day_of_month), *row)
        for day_of_month, row in enumerate(metrics, start=1)
    ]
    assert on_short_log("daily_games_on_sale") == expected


def test_regular_price_changes(on_short_log):
    assert on_short_log("regular_price_changes") == [
        ("a", 4, day(3), 3, 10, 8, "cut", -20),
        ("b", 2, day(1.5), None, 4, 0, "made_free", -100),
        ("b", 3, day(4), None, 0, 0.01, "raise", None),
    ]


def test_price_outliers(on_short_log):
    # Q1 and Q3 are 2 and 8 for deal prices, 4 and 10 for regular prices, 0 and 30 for discounts.
    assert on_short_log("price_outliers") == [
        ("deal_price", 99, "high", 1),
        ("regular_price", 20, "high", 1),
    ]


def test_discount_depth_by_age(on_cohort):
    expected = [(0, 3, 3, 33, 20, approx(1 / 3)), (1, 1, 1, 50, 50, 1)]
    assert on_cohort("discount_depth_by_age") == expected


def test_first_discount_survival(on_cohort):
    steps = [(0, 4, 1, 0, approx(0.75)), (90, 3, 1, 1, approx(0.5)), (91, 1, 1, 0, 0)]
    assert on_cohort("first_discount_survival") == [
        ("$10–19.99", *step) for step in steps
    ]


def test_facet_domains(on_cohort):
    empty_bands = ("Under $10", "$20–29.99", "$30–59.99", "$60+")
    assert set(on_cohort("facet_domains")) == {
        *[("price_band", band, 0) for band in empty_bands],
        ("price_band", "$10–19.99", 4),
        ("tag", "X", 1),
        ("tag", "x", 4),
        ("year_min", "2024", 3),
        ("year_max", "2025", 1),
    }


def test_discount_timing_by_facet(on_cohort):
    assert on_cohort("discount_timing_by_facet") == [
        ("early_access", "true", 1, 0, 0, 20, 100),
        ("release_year", "2024", 3, 0, 90, 20, approx(200 / 3)),
        ("release_year", "2025", 1, 1, None, None, 0),
        ("review_tier", "Excellent", 1, 0, 90.5, 60, 0),
        ("review_tier", "Good", 3, 1, 45, 19.5, approx(200 / 3)),
        ("tag", "X", 1, 1, None, None, 0),
        ("tag", "x", 4, 1, 90, 20, 50),
    ]


def test_tags_require_at_least_fifteen_games_or_rows(run):
    names = [f"g{n}" for n in range(20)]
    rows = [(name, "a") for name in names] + [(name, "B") for name in names[:15]]
    rows += [(name, "c") for name in names[6:]]
    info = [game(name, peak_player_count=n or None) for n, name in enumerate(names)]
    duplicate_tag = {"game_id": "g19", "title": "another title", "tag": "c"}
    tables = {"game_tags": [*make_tag_rows(*rows), duplicate_tag], "game_info": info}
    assert run("tag_pair_engagement", **tables) == [("B", "a", 15, 1, 7.5)]
    assert run("top_tags_by_median_peak", **tables) == [
        (1, "c", 15, 13),
        (2, "a", 19, 10),
    ]


def test_build_first_sale_table(on_first_sales):
    rows = on_first_sales("build_first_sale_table")
    assert [row[0] for row in rows] == ["after", "early", "hit", "week", "year", "zero"]
    assert rows[1] == ("early", day(-0.25), day(0), 80, "Good", None, -0.25)
    assert rows[3] == ("week", day(7), day(0), 80, "Good", 200_000, 7)


def test_backfill_early_access(on_first_sales):
    flags = {row[0]: row[1:] for row in on_first_sales("backfill_early_access")}
    assert flags.pop("early") == (True, None, True)
    assert flags.pop("undated") == (False, False, False)
    assert set(flags.values()) == {(False, None, None)}


def test_engagement_by_sale_bin(on_first_sales):
    assert on_first_sales("engagement_by_sale_bin") == [
        (1, "0-7", 2, 1, 200_000, 200_000),
        (2, "8-30", 0, 0, None, None),
        (3, "31-90", 0, 0, None, None),
        (4, "91-150", 0, 0, None, None),
        (5, "150+", 1, 0, None, None),
    ]


def test_first_sales_by_score(on_first_sales):
    weekly_counts = [(0, 2), (1, 1), (52, 2)]
    daily_counts = [(0, 1), (6, 1), (7, 1), (365, 1)]
    assert on_first_sales("first_sale_by_score") == [
        ("Good", 80, *cell) for cell in weekly_counts
    ]
    assert on_first_sales("first_year_sales_by_score") == [
        ("Good", 80, *cell) for cell in daily_counts
    ]


def test_early_access_tiers_since_2013(run):
    cutoff_day = (date(2013, 1, 1) - date(2024, 1, 1)).days
    info = [
        game("at midnight", cutoff_day, early_access=True),
        game("next day", cutoff_day + 1, early_access=True, steam_score=29),
        game("future", 9000, early_access=False, steam_score=30),
        game("undated", None, early_access=True),
        game("unflagged"),
    ]
    cells = run("early_access_tiers_since_2013", game_info=info)
    assert len(cells) == 10
    assert [cell for cell in cells if cell[-1]] == [
        (1, "Terrible", True, 1),
        (2, "Poor", False, 1),
    ]


def test_correlation_matrix(spark, tmp_path):
    rows = [(1, 1, True), (2, 3, False), (3, 2, None)]
    info = [game(str(n), steam_score=n, collected=c, mature=m) for n, c, m in rows]
    matrix = JOBS["correlation_matrix"](spark, write_tables(tmp_path, game_info=info))
    cells = rows_by_key(matrix.where("column_a = 'steam_score'"), "column_b")
    actual = {name: (cell["n"], cell["correlation"]) for name, cell in cells.items()}
    assert (actual["collected"], actual["mature"]) == (
        (3, approx(0.5)),
        (2, approx(-1)),
    )
    assert (actual["has_release_date"], actual["achievements"]) == (
        (3, None),
        (0, None),
    )


def test_timestamp_quartiles_preserve_subsecond_precision(run):
    timestamps = [
        day(0) + timedelta(seconds=seconds) for seconds in (0.25, 0.625, 1, 1.375, 1.75)
    ]
    history = [
        {**price("a", 0, 1.0, 1.0, 0), "observed_at": ts} for ts in timestamps[::4]
    ]
    summary = run("timestamp_summary", game_history=history)
    assert ("game_history", "observed_at", 2, *timestamps) in summary


def test_extreme_price_still_determines_tier(run):
    history = [price("a", 0, 4.0, 4.0, 0), price("a", 1, 4.0, 1e17, 0)]
    assert run("game_price_tiers", game_history=history) == [
        ("a", 1e17, day(1), "$30+", None)
    ]
