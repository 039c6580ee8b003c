"""Validate fitted models against NumPy results on the full dataset, or on held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from saleclock.catalog import get_reference_sql
from saleclock.errors import NotConvergedError
from saleclock.operators import clustering, survival
from saleclock.operators.clustering import cluster_points
from saleclock.operators.regression import INTERCEPT, fit_least_squares
from saleclock.operators.reshape import create_literal_df
from saleclock.operators.survival import fit_proportional_hazards
from saleclock.plans.research.forecast import (
    early_discount_classifier,
    forecast_early_discounts,
)
from saleclock.plans.research.pricing import REGRESSION_TERMS, peak_regression
from saleclock.plans.research.seasons import seasonal_sale_clusters
from saleclock.plans.research.timing import HAZARD_TERMS, first_discount_hazard_model
from tests.compare import (
    assert_same_rows,
    run_reference_query,
    rows_by_key,
    run_sql,
    sorted_tuples,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def term_values(rows_by_term: dict, terms, column: str) -> np.ndarray:
    return np.array([rows_by_term[term][column] for term in terms])


def test_regression_matches_numpy_least_squares(spark, data_dir):
    sql = f"""
        SELECT ln(1 + t.peak_player_count), 1, ln(1 + top_price), steam_score / 100, early_access,
            achievements, mature
        FROM ({get_reference_sql("game_price_tiers")}) t JOIN game_info USING (game_id)
        WHERE top_price >= 0 AND t.peak_player_count >= 0
    """
    sample = np.array(
        [row for row in sorted_tuples(run_sql(sql, data_dir)) if None not in row], float
    )
    y, x = sample[:, 0], sample[:, 1:]
    coefficients, (rss,), *_ = np.linalg.lstsq(x, y)
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - 6))

    fit = rows_by_key(peak_regression(spark, data_dir), "term")
    terms = [INTERCEPT, *REGRESSION_TERMS]
    assert term_values(fit, terms, "coefficient") == pytest.approx(
        coefficients, rel=1e-8
    )
    assert term_values(fit, terms, "std_error") == pytest.approx(std_errors, rel=1e-8)
    assert term_values(fit, terms, "r_squared") == pytest.approx(
        1 - rss / (len(y) * y.var())
    )
    assert set(term_values(fit, terms, "games")) == {len(y)}


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(1, 1, 2), (2, 2, 1), (4, 5, 5)], id="too few rows"),
        pytest.param([(n * n, n, 3 * n + 1) for n in range(9)], id="dependent terms"),
        pytest.param([(n * n, n, 4) for n in range(9)], id="constant term"),
        pytest.param([(7, n, n * n) for n in range(9)], id="constant outcome"),
    ],
)
def test_degenerate_regression_returns_no_estimates(spark, rows):
    fit = fit_least_squares(
        create_literal_df(spark, rows, "y int, a int, b int"), "y", ["a", "b"]
    )
    assert (fit.n, fit.r_squared, fit.estimates) == (len(rows), None, {})


def test_hazard_model_maximizes_partial_likelihood(spark, data_dir):
    sql = f"""
        SELECT ceil(if(right_censored, followup_days, days_to_first_discount)), NOT right_censored,
            ln(release_price_usd), steam_review_score / 100, early_access, release_year - 2020
        FROM ({get_reference_sql("eligible_games")})
    """
    sample = np.array(
        [row for row in sorted_tuples(run_sql(sql, data_dir)) if None not in row], float
    )
    days = sample[:, 0]
    discounted = sample[:, 1] == 1
    x = sample[:, 2:]
    fit = rows_by_key(first_discount_hazard_model(spark, data_dir), "term")
    coefficients = term_values(fit, HAZARD_TERMS, "coefficient")

    gradient = np.zeros(4)
    information = np.zeros((4, 4))
    for event_index in np.flatnonzero(discounted):
        at_risk = x[days >= days[event_index]]
        risks = np.exp(at_risk @ coefficients)
        gradient += x[event_index] - np.average(at_risk, axis=0, weights=risks)
        information += np.cov(at_risk.T, aweights=risks, ddof=0)

    assert np.linalg.solve(information, gradient) == pytest.approx(0, abs=1e-7)
    std_errors = np.sqrt(np.diag(np.linalg.inv(information)))
    assert term_values(fit, HAZARD_TERMS, "std_error") == pytest.approx(
        std_errors, rel=1e-7
    )
    assert term_values(fit, HAZARD_TERMS, "hazard_ratio") == pytest.approx(
        np.exp(coefficients)
    )
    assert (fit["score"]["games"], fit["score"]["discounted_games"]) == (
        len(x),
        discounted.sum(),
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(n, False, n % 2, n % 3) for n in range(12)], id="no events"),
        pytest.param([(n, True, 1, n % 3) for n in range(12)], id="constant term"),
        pytest.param(
            [(n, True, n % 3, 2 * (n % 3)) for n in range(12)], id="dependent terms"
        ),
        pytest.param(
            [(n, n % 2 == 0, n % 2, n % 3) for n in range(12)],
            id="one side never fails",
        ),
        pytest.param(
            [(n, True, n * n, n % 3) for n in range(12)], id="a term gives the order"
        ),
    ],
)
def test_hazard_model_without_finite_maximum_returns_no_estimates(spark, rows):
    subjects_df = create_literal_df(spark, rows, "t int, failed boolean, a int, b int")
    assert (
        fit_proportional_hazards(subjects_df, "t", "failed", ["a", "b"]).estimates == {}
    )


def test_hazard_model_handles_tied_event_times(spark):
    rows = [(1, n < 6, 1) for n in range(10)] + [(1, n < 2, 0) for n in range(10)]
    subjects_df = create_literal_df(spark, rows, "t int, failed boolean, a int")
    fit = fit_proportional_hazards(subjects_df, "t", "failed", ["a"])
    assert fit.estimates["a"] == pytest.approx((math.log(3), math.sqrt(1 / 6 + 1 / 2)))


def area_under_curve(scored) -> float:
    positive = scored.label.astype(bool)
    return (scored.probability.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def test_classifier_is_calibrated_and_ranks_held_out_games(spark, samples):
    scored = early_discount_classifier(spark, str(samples / "sf0.1")).toPandas()
    train, test = (scored[scored.data_split == split] for split in ("train", "test"))
    assert scored.probability.between(0, 1).all()
    assert train.probability.mean() == pytest.approx(train.label.mean(), abs=0.01)
    assert area_under_curve(test) >= 0.65


def test_classifier_learns_synthetic_signal_and_scores_edge_cases(spark):
    rng = np.random.default_rng(5)
    rows = []
    for index in range(900):
        tags = [tag for tag in ("Bargain", "Puzzle", "Co-op") if rng.random() < 0.5]
        price_usd = float(rng.choice([4, 50]))
        year = 2023 if index % 3 == 0 else 2020
        discounted_early = rng.random() < 0.05 + 0.6 * ("Bargain" in tags) + 0.3 * (
            price_usd < 10
        )
        rows.append((str(index), tags, price_usd, 70, False, year, discounted_early))
    rows += [
        (game_id, ["Never seen"], None, None, None, 2031, None)
        for game_id in ("odd", "odd twin")
    ]
    rows += [("bare", [], None, None, None, 1990, True)]
    schema = (
        "game_id string, tags array<string>, release_price_usd double, steam_review_score int,"
        " early_access boolean, release_year int, discounted_within_90_days boolean"
    )
    release_date = expr("make_timestamp(release_year, 6, 15, 0, 0, 0)")
    games_df = create_literal_df(spark, rows, schema).withColumn(
        "reported_release_date", release_date
    )

    scored = forecast_early_discounts(games_df).toPandas().set_index("game_id")
    assert scored.probability.between(0, 1).all()
    assert area_under_curve(scored[scored.data_split == "test"]) >= 0.8
    assert scored.data_split["odd"] == "unlabeled"
    assert scored.probability["odd"] == scored.probability["odd twin"]


def test_seasonal_clusters_converge_and_are_deterministic(
    spark, strained_spark, data_dir
):
    sales = run_reference_query("distinct_sales", data_dir).to_pandas()
    counts = (
        sales.groupby(["game_id", sales.observed_at.dt.month])
        .size()
        .unstack(fill_value=0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    result = seasonal_sale_clusters(spark, data_dir).toArrow()
    games = result.to_pandas().set_index("game_id").loc[counts.index]
    clusters = games.cluster_number.to_numpy()
    assert len(result) == len(counts)
    assert set(clusters) == {0, 1, 2, 3}
    assert (games.sale_count == counts.sum(axis=1)).all()

    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert games.distance.to_numpy() == pytest.approx(
        clusters.choose(distances.T), abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.99
    assert_same_rows(seasonal_sale_clusters(strained_spark, data_dir), result)


@pytest.mark.parametrize(
    "places", [[0], [0, 1], [0, 1e-6, 2e-6, 1], [0, 1e-3, 2e-3, 3e-3, 1]]
)
def test_no_cluster_is_empty_given_enough_distinct_points(spark, places):
    points_df = create_literal_df(
        spark, [([x, 1.0],) for x in places] * 2, "point array<double>"
    )
    clustered_df = cluster_points(points_df, "point", 4)
    assignments = set(
        sorted_tuples(clustered_df.selectExpr("point[0]", "cluster_number"))
    )
    assert len(assignments) == len(places)
    assert {cluster for _, cluster in assignments} == set(range(min(4, len(places))))


def test_models_raise_when_iteration_limit_is_reached(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(survival, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(NotConvergedError):
        first_discount_hazard_model(spark, sample_dir)
    monkeypatch.setattr(clustering, "MAX_STARTS", 1)
    monkeypatch.setattr(clustering, "MAX_UNSETTLED", -1)
    with pytest.raises(NotConvergedError):
        cluster_points(
            spark.range(4).selectExpr("array(double(id)) AS point"), "point", 2
        )
