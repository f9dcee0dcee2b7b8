"""Test the model fitting routines against their textbook definitions."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from skyledger.models import series
from skyledger.models.linear import LinearModel, compute_standardised_moments
from skyledger.models.shapley import TreeExplainer, Node
from skyledger.operators.scaling import Scaler


def least_squares(design, target):
    weights = np.linalg.lstsq(design, target)[0]
    return weights, float(((target - design @ weights) ** 2).sum())


@pytest.fixture(scope="module")
def regression(spark):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(
        rng.normal([1000, 0, 5], [8, 1, 2], (400, 3)), columns=["a", "b", "noise"]
    )
    pdf = pdf.assign(constant=0.1, y=0.5 * pdf.a - 3 * pdf.b + rng.normal(0, 0.3, 400))
    df = spark.createDataFrame(pdf).repartition(5)
    scaler = Scaler.fit(df, ["a", "b", "noise", "constant"])
    moments = compute_standardised_moments(df, scaler, "y", "int(b > 0)", [0, 1])
    return (
        df,
        scaler,
        moments[0] + moments[1],
        scaler.apply(pdf[scaler.features].to_numpy()),
        pdf.y.to_numpy(),
    )


def test_ridge_solves_the_normal_equations(regression):
    _, _, moments, x, y = regression
    expected = [
        y.mean(),
        *np.linalg.solve(x.T @ x + 50 * np.eye(4), x.T @ (y - y.mean())),
    ]
    assert moments.ridge(50.0)[:, 0] == pytest.approx(expected, abs=1e-8)


def test_lasso_satisfies_kkt_conditions(regression):
    _, _, moments, x, y = regression
    intercept, *slopes = moments.lasso(0.1)[:, 0]
    negative_gradient = x.T @ (y - intercept - x @ slopes) / len(y)
    assert slopes[2:] == [0, 0]
    assert negative_gradient[:2] == pytest.approx(0.1 * np.sign(slopes[:2]))
    assert np.abs(negative_gradient[2:]).max() < 0.1


def test_mse_from_moments_matches_mse_from_predictions(regression):
    df, scaler, moments, _, _ = regression
    model = LinearModel.from_solution(scaler, moments.ridge(0.0))
    mse = (
        df.withColumn("p", model.prediction())
        .selectExpr("avg(pow(p - y, 2))")
        .first()[0]
    )
    assert mse == pytest.approx(
        moments.mean_squared_error(moments.ridge(0.0))[0], rel=1e-6
    )
    assert mse == pytest.approx(0.09, rel=0.2)


@pytest.mark.parametrize(("days", "memory"), [(12, 0.2), (61, 0.5), (400, 1.0)])
def test_adf_statistic_matches_per_lag_regressions(days, memory):
    y = np.zeros(days)
    for day, shock in enumerate(
        np.convolve(np.random.default_rng(days).normal(size=days), [1, 0.7], "same")
    ):
        y[day] = memory * y[day - 1] + shock
    d = np.diff(y)

    def design(lags, nobs):
        return np.array(
            [
                [1, y[t], *(d[t - lag] for lag in range(1, lags + 1))]
                for t in range(len(d) - nobs, len(d))
            ]
        )

    max_lag = min(math.ceil(12 * (days / 100) ** 0.25), days // 2 - 2)
    m = len(d) - max_lag
    lag = min(
        range(max_lag + 1),
        key=lambda p: m * math.log(least_squares(design(p, m), d[-m:])[1] / m) + 2 * p,
    )
    x = design(lag, len(d) - lag)
    weights, rss = least_squares(x, d[lag:])
    standard_error = math.sqrt(rss / (len(x) - lag - 2) * np.linalg.inv(x.T @ x)[1, 1])
    assert series.dickey_fuller(y) == (lag, pytest.approx(weights[1] / standard_error))


@pytest.mark.parametrize(
    "values",
    [np.full(40, 3.3), np.arange(40) / 10, np.tile([1.0, 2.0], 20), np.ones(3)],
)
def test_degenerate_series_have_no_adf_statistic(values):
    assert series.dickey_fuller(values) is None


def test_arma_recovers_a_known_process():
    shocks = np.random.default_rng(8).normal(size=6000)
    x = np.zeros(6000)
    for t in range(2, len(x)):
        x[t] = (
            1.0 * x[t - 1]
            - 0.5 * x[t - 2]
            + shocks[t]
            + 0.4 * shocks[t - 1]
            + 0.3 * shocks[t - 2]
        )
    assert series.fit_arma(20 + x)[0] == pytest.approx(
        [20, 1.0, -0.5, 0.4, 0.3], abs=0.1
    )


@pytest.mark.parametrize(
    "values", [np.full(12, 3.3), np.zeros(12), np.arange(30.0), 1.3 ** np.arange(30)]
)
def test_arma_stays_stationary_and_invertible_on_degenerate_series(values):
    model, residuals = series.fit_arma(values)
    assert np.abs([*np.roots([1, *-model[1:3]]), *np.roots([1, *model[3:]])]).max() < 1
    assert np.isfinite(series.forecast_arma(values, model, residuals, 50)).all()


@pytest.mark.parametrize("table_bytes", [0, 3_000, 10**6])
def test_shapley_values_equal_the_average_over_all_coalitions(table_bytes):
    rng = np.random.default_rng(9)

    def grow(tree, node_id, cover, depth):
        if depth == 0 or (node_id and rng.random() < 0.15):
            tree[node_id] = Node(rng.normal(), cover, -1, None, -1, -1)
        else:
            frac = rng.uniform(0.1, 0.9)
            tree[node_id] = Node(
                0.0,
                cover,
                int(rng.integers(5)),
                rng.normal(),
                2 * node_id + 1,
                2 * node_id + 2,
            )
            grow(
                grow(tree, 2 * node_id + 1, cover * frac, depth - 1),
                2 * node_id + 2,
                cover * (1 - frac),
                depth - 1,
            )
        return tree

    def expectation(tree, node, row, coalition):
        if node.left < 0:
            return node.value
        left, right = tree[node.left], tree[node.right]
        if node.feature in coalition:
            return expectation(
                tree,
                left if row[node.feature] <= node.threshold else right,
                row,
                coalition,
            )
        return sum(
            child.rows / node.rows * expectation(tree, child, row, coalition)
            for child in (left, right)
        )

    def payoff(row, coalition):
        return sum(expectation(tree, tree[0], row, coalition) for tree in trees)

    trees = [grow({}, 0, 100.0, depth) for depth in (0, 1, 7)]
    inputs = rng.normal(size=(4, 5))
    explainer = TreeExplainer(trees, table_bytes)
    explainer.shapley_values(-inputs)
    base_value, values = explainer.shapley_values(inputs)
    assert base_value == pytest.approx(payoff(inputs[0], ()))
    for (n, feature), value in np.ndenumerate(values):
        coalitions = [
            coalition
            for size in range(5)
            for coalition in combinations(set(range(5)) - {feature}, size)
        ]
        contributions = [
            (payoff(inputs[n], (*coalition, feature)) - payoff(inputs[n], coalition))
            / math.comb(4, len(coalition))
            for coalition in coalitions
        ]
        assert value == pytest.approx(sum(contributions) / 5)


def test_batch_shapley_values_use_lookup_tables_and_match_per_row_values():
    rng, tree = np.random.default_rng(3), {}
    for node_id in reversed(range(31)):
        tree[node_id] = Node(rng.normal(), rng.uniform(1, 9), -1, None, -1, -1)
        if node_id < 15:
            cover = tree[2 * node_id + 1].rows + tree[2 * node_id + 2].rows
            tree[node_id] = Node(
                0.0,
                cover,
                int(rng.integers(5)),
                rng.normal(),
                2 * node_id + 1,
                2 * node_id + 2,
            )
    explainer = TreeExplainer([tree])
    inputs = rng.normal(size=(600, 5))
    visited = set()
    per_row_values = [explainer.shapley_values(row[None])[1][0] for row in inputs]
    add_below = explainer._add_below

    def recording_add_below(tree_index, node_id, fractions, path_state, *args):
        visited.update([node_id] if len(path_state) == len(inputs) else [])
        return add_below(tree_index, node_id, fractions, path_state, *args)

    explainer._add_below = recording_add_below
    np.testing.assert_allclose(
        explainer.shapley_values(inputs)[1], per_row_values, atol=1e-12
    )
    assert visited == set(range(7))
