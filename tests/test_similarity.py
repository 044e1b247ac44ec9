"""Imputation, scaling, weights and the similar-game forecast."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from courtline.operators import similarity


def test_impute_then_scale(spark):
    df = spark.createDataFrame([("P", 1, 2), ("P", 2, None), ("P", 3, 6), ("Q", 1, 5), ("Q", 2, 5)],
                               "player string, n int, x int")
    out = similarity.minmax_scale(similarity.mean_impute(df, ["x"]), ["x"]).orderBy("player", "n")
    assert [r.x for r in out.collect()] == [0.0, 0.5, 1.0, 0.0, 0.0]


def test_weights(spark):
    df = spark.createDataFrame([(100, 200)], "d int, latest int")
    r = df.select(similarity.recency_weight(F.col("d"), F.col("latest")).alias("rw"),
                  similarity.sample_weight(F.col("d")).alias("sw")).collect()[0]
    assert math.isclose(r.rw, 0.778801, abs_tol=1e-6)
    assert math.isclose(r.sw, 0.632121, abs_tol=1e-6)


def _logs(spark, rows):
    cols = similarity.SIMILARITY_COLUMNS
    full = []
    for player, day, opp, pts in rows:
        values = {c: 1.0 for c in cols}
        values.update(pts=float(pts), p_r=float(pts), p_a=float(pts), p_r_a=float(pts))
        full.append((player, dt.date(2024, 1, day), opp, day, *[values[c] for c in cols]))
    schema = "player string, date date, opp string, days_since int, " + ", ".join(
        f"{c} double" for c in cols)
    return spark.createDataFrame(full, schema)


def test_forecast_is_mean_of_nearest_and_null_without_meeting(spark):
    logs = _logs(spark, [("P", 1, "X", 10), ("P", 2, "Y", 20), ("P", 3, "Z", 30)])
    requests = spark.createDataFrame([("P", "X", "pts"), ("P", "W", "pts")],
                                     "player string, opp string, stat string")
    got = {r.opp: r.forecast for r in similarity.similar_game_forecast(logs, requests).collect()}
    assert got == {"X": 20.0, "W": None}


def test_nearest_keeps_k(spark):
    logs = _logs(spark, [("P", d, "X" if d % 2 else "Y", d) for d in range(1, 25)])
    requests = spark.createDataFrame([("P", "X", "trb")], "player string, opp string, stat string")
    near = similarity.nearest_games(similarity.centroid_distance(logs, requests))
    assert near.count() == 10


def test_only_games_that_can_be_near_are_passed_on(spark):
    logs = _logs(spark, [("P", d, "X" if d % 2 else "Y", d) for d in range(1, 25)])
    requests = spark.createDataFrame([("P", "X", "trb"), ("P", None, "trb"), (None, "X", "trb")], "player string, opp string, stat string")
    few, every = (similarity.centroid_distance(logs, requests, k=k) for k in (3, None))
    assert every.count() == 24 and few.count() < 6
    ranked = [similarity.nearest_games(d, 3).orderBy("rank").collect() for d in (few, every)]
    assert ranked[0] == ranked[1] and len(ranked[0]) == 3


def _brute_force_forecast(pdf, player, opp, stat, cols, k=10):
    """The similar-game forecast computed directly with pandas and NumPy."""
    g = pdf[pdf.player == player].copy()
    x = g[cols].astype(float)
    x = x.fillna(x.mean()).fillna(0.0)
    span = x.max() - x.min()
    x = ((x - x.min()) / span.where(span != 0)).fillna(0.0)
    x = x.mul(np.exp(similarity.RECENCY_RATE * (g.days_since - g.days_since.max())), axis=0)
    met = (g.opp == opp).to_numpy()
    if not met.any():
        return None
    keep = [c for c in cols if c != stat]
    centroid = x[met].mean()
    dist = np.sqrt(((x[keep] - centroid[keep]) ** 2).sum(axis=1)).round(similarity.DISTANCE_DP)
    order = sorted(range(len(g)), key=lambda i: (dist.iloc[i], g.date.iloc[i]))[:k]
    target = g[stat].iloc[order].astype(float)
    return None if target.isna().all() else float(target.mean())


def test_forecast_equals_brute_force(spark):
    # Made-up game logs: three players, four opponents, some missing values.
    cols = similarity.SIMILARITY_COLUMNS
    rng = np.random.default_rng(7)
    rows = []
    for player in ("P", "Q", "R"):
        for day in range(1, 29):
            values = [None if rng.random() < 0.1 else float(rng.integers(0, 40)) for _ in cols]
            if player == "R":
                values[cols.index("ast")] = 3.0
            rows.append((player, dt.date(2024, 1, day), "WXYZ"[int(rng.integers(0, 4))],
                         day * 3, *values))
    schema = "player string, date date, opp string, days_since int, " + ", ".join(
        f"{c} double" for c in cols)
    logs = spark.createDataFrame(rows, schema)
    wanted = [(p, o, s) for p in ("P", "Q", "R") for o in ("W", "Z", "V")
              for s in ("pts", "ast", "p_r_a")]
    requests = spark.createDataFrame(wanted, "player string, opp string, stat string")
    got = {(r.player, r.opp, r.stat): r.forecast
           for r in similarity.similar_game_forecast(logs, requests).collect()}
    pdf = pd.DataFrame(rows, columns=["player", "date", "opp", "days_since", *cols])
    assert len(got) == len(wanted)
    for key in wanted:
        want = _brute_force_forecast(pdf, *key, cols)
        if want is None:
            assert got[key] is None, key
        else:
            assert math.isclose(got[key], want, rel_tol=1e-9, abs_tol=1e-9), key


def test_only_raw_columns_of_games_are_shuffled_and_only_once(spark, capsys):
    games = spark.createDataFrame([("P", "2024-01-01", "A", 1), ("P", "2024-01-02", "B", 2)],
                                  "player string, date string, opp string, days_since int")
    games = games.withColumns({c: F.col("days_since") for c in similarity.SIMILARITY_COLUMNS}).repartition(3, "date")
    # Requests come from the same logs as the games.
    requests = games.select("player", "opp", F.lit("pts").alias("stat"))
    found = similarity.similar_game_forecast(games, requests)
    assert sorted((r.opp, r.forecast, r.games) for r in found.collect()) == [("A", 1.5, 2), ("B", 1.5, 2)]
    found.explain(mode="formatted")
    shuffled = [part.splitlines()[1] for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part.splitlines()[0]]
    by_player = [columns for columns in shuffled if "gmsc" in columns]
    assert len(by_player) == 2 and not any("f_gmsc" in columns for columns in by_player)
