"""Holdout split, scaling, encoding, errors and the per-key learners."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.functions.learners import Boosted, Forest, Perceptron, fit_tree
from courtline.operators import forecast


def _rows(spark, n, key=("P", "pts")):
    data = [(key[0], key[1], dt.date(2024, 1, 1) + dt.timedelta(days=i), f"T{i % 3}", float(i),
             False) for i in range(n)]
    return spark.createDataFrame(data, "player string, market string, date date, opp string, "
                                       "mp double, is_test boolean")


@pytest.mark.parametrize("n,tests", [(11, 3), (5, 1), (1, 1), (10, 2)])
def test_split_sizes(spark, n, tests):
    rows = forecast.holdout_split(_rows(spark, n).drop("is_test"))
    assert rows.filter("is_test").count() == tests


def test_split_is_fixed_by_seed(spark):
    df = _rows(spark, 30).drop("is_test")
    a = sorted(r.date for r in forecast.holdout_split(df, seed=1).filter("is_test").collect())
    b = sorted(r.date for r in forecast.holdout_split(df, seed=1).filter("is_test").collect())
    assert a == b


def test_standard_scale_uses_training_rows(spark):
    df = spark.createDataFrame([("P", "pts", 1.0, False), ("P", "pts", 3.0, False),
                                ("P", "pts", 9.0, True), ("Q", "pts", 4.0, False)],
                               "player string, market string, mp double, is_test boolean")
    got = sorted((r.player, r.mp, r.mp_z) for r in forecast.standard_scale(df, ["mp"]).collect())
    assert got == [("P", 1.0, -1.0), ("P", 3.0, 1.0), ("P", 9.0, 7.0), ("Q", 4.0, 0.0)]


def test_one_hot_over_sorted_training_opponents(spark):
    df = spark.createDataFrame([("P", "pts", "B", False), ("P", "pts", "A", False),
                                ("P", "pts", "C", True)],
                               "player string, market string, opp string, is_test boolean")
    got = {r.opp: r.opp_vec for r in forecast.one_hot_opponent(df).collect()}
    assert got == {"A": [1, 0], "B": [0, 1], "C": [0, 0]}


def test_holdout_error(spark):
    df = spark.createDataFrame([("P", "pts", "test", 1.0, 3.0), ("P", "pts", "test", 4.0, 3.0),
                                ("P", "pts", "train", 0.0, 9.0), ("Q", "pts", "train", 1.0, 1.0)],
                               "player string, market string, role string, label double, pred double")
    got = {r.player: (r.rmse, r.mae) for r in forecast.holdout_error(df).collect()}
    assert got["P"] == (pytest.approx(np.sqrt(2.5)), pytest.approx(1.5))
    assert got["Q"] == (None, None)


@pytest.mark.parametrize("model", [Boosted(), Forest(), Perceptron(epochs=50)])
def test_learners_fixed_by_seed_and_beat_the_mean(model):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 6))
    y = 4 * x[:, 0] + 2 * (x[:, 1] > 0) + rng.normal(scale=0.2, size=200)
    p1 = model.fit(x[:150], y[:150], rng=np.random.default_rng(7)).predict(x[150:])
    p2 = model.fit(x[:150], y[:150], rng=np.random.default_rng(7)).predict(x[150:])
    assert np.allclose(p1, p2)
    mse = np.mean((p1 - y[150:]) ** 2)
    assert mse < np.mean((y[:150].mean() - y[150:]) ** 2) / 2


def test_constant_label_is_predicted_exactly():
    x = np.random.default_rng(0).normal(size=(40, 3))
    y = np.full(40, 6.0)
    assert np.allclose(Boosted().fit(x, y).predict(x[:5]), 6.0)
    assert np.allclose(Forest().fit(x, y, rng=np.random.default_rng(1)).predict(x[:5]), 6.0)


def test_grouped_fit_returns_null_below_two_training_rows(spark):
    rows = spark.createDataFrame(
        [("P", "pts", "train", "d1", [1.0], 3.0, 1.0), ("P", "pts", "serve", "g1", [2.0], None, 1.0),
         ("Q", "pts", "train", "d1", [1.0], 3.0, 1.0), ("Q", "pts", "train", "d2", [2.0], 5.0, 1.0),
         ("Q", "pts", "serve", "g1", [2.0], None, 1.0)],
        "player string, market string, role string, ref string, features array<double>, "
        "label double, weight double")
    got = {r.player: r.pred for r in forecast.grouped_fit(rows, "boosted")
           .filter("role = 'serve'").collect()}
    assert got["P"] is None and got["Q"] is not None


def test_stump_matches_exhaustive_split_search():
    rng = np.random.default_rng(11)
    x = rng.normal(size=(60, 5))
    y = 3.0 * (x[:, 2] > 0.3) + rng.normal(scale=0.1, size=60)
    base = y.mean()
    tree = fit_tree(x, base - y, np.ones(60), max_depth=1)
    best = None
    for f in range(x.shape[1]):
        values = np.sort(x[:, f])
        for t in (values[:-1] + values[1:]) / 2:
            left = x[:, f] <= t
            sse = ((y[left] - y[left].mean()) ** 2).sum() + ((y[~left] - y[~left].mean()) ** 2).sum()
            if best is None or sse < best[0]:
                best = (sse, f, t, y[left].mean(), y[~left].mean())
    _, f, t, left_mean, right_mean = best
    assert tree.feature[0] == f and np.isclose(tree.threshold[0], t)
    assert np.isclose(base + tree.value[tree.left[0]], left_mean)
    assert np.isclose(base + tree.value[tree.right[0]], right_mean)


@pytest.mark.parametrize("on_all", [False, True])
def test_scaling_on_training_rows_or_on_all(spark, on_all):
    rows = _rows(spark, 11).withColumns({"x": F.col("mp") * F.col("mp"), "label": F.col("mp")})
    serving = spark.createDataFrame([("P", "pts", "g", "AAA", 7.0)], "player string, market string, game_id string, opp string, x double")
    split = {str(r.date): (r.x, r.is_test) for r in forecast.holdout_split(rows).collect()}
    used = [x for x, test in split.values() if on_all or not test]
    got = {r.ref: r.features[0] for r in forecast.model_rows(rows, serving, ["x"], scale_on_all=on_all).collect()}
    for ref, (x, _) in {**split, "g": (7.0, False)}.items():
        assert got[ref] == pytest.approx((x - np.mean(used)) / np.std(used))


def test_games_are_shuffled_once_between_split_and_fit(spark):
    games = _rows(spark, 11).withColumns({"x": F.col("mp"), "label": F.col("mp")})
    serving = spark.createDataFrame([("P", "pts", "g", "AAA", 7.0)], "player string, market string, game_id string, opp string, x double")
    fitted = forecast.grouped_fit(forecast.model_rows(games, serving, ["x"]), "boosted")
    plan = fitted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the games and the rows to serve
    assert fitted.where("pred is not null").count() == 4
