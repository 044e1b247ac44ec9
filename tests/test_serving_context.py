"""Training rows and serving features against values worked out by hand; all players are invented."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.operators import context, matchups, rotation

DAY = dt.date(2024, 1, 1)


def test_training_table_labels_each_market_and_drops_missing_ones(spark):
    logs = spark.createDataFrame(
        [("A", DAY, "Y", 1, 30, 5.0, 69, 20, None), ("B", DAY, "Y", 1, 25, 1.0, 69, 8, 3)],
        "player string, date date, opp string, hoa int, mp int, plus_minus double, days_since int, pts int, trb int")
    totals = spark.createDataFrame([("A", DAY), ("B", DAY)], "player string, date date").withColumns(
        {c: F.lit(i) for i, c in enumerate(context.POSITION_COLUMNS)})
    rows = context.training_table(logs, totals, ["pts", "trb"]).collect()
    assert {(r.player, r.market, r.label) for r in rows} == {("A", "pts", 20), ("B", "pts", 8), ("B", "trb", 3)}
    assert all([r[c] for c in context.POSITION_COLUMNS] == list(range(27)) for r in rows)
    keys = spark.createDataFrame([("B", "trb")], "player string, market string")
    assert [r.label for r in context.training_table(logs, totals, ["pts", "trb"], keys).collect()] == [3]


@pytest.fixture()
def adjusted(spark):
    """Forecasts for X against Y: A and B play for X, C and D for Y; B is doubtful, D is out."""
    requests = matchups.matchup_rosters(
        spark.createDataFrame([("X", "Y"), ("X", "Y")], "team string, opp string"),
        spark.createDataFrame([("A", "X"), ("B", "X"), ("C", "Y"), ("D", "Y"), ("E", "Z")], "player string, team string"),
        ["pts"], ["pts", "blk"])
    forecasts = spark.createDataFrame(
        [("A", "Y", "pts", 21.0), ("A", "Z", "pts", 99.0), ("C", "X", "pts", 12.0), ("D", "X", "pts", 30.0)],
        "player string, opp string, stat string, forecast double")
    profiles = spark.createDataFrame(
        [("A", 15.0, 0.0), ("B", 10.0, 1.0), ("C", 11.0, 2.0), ("D", 28.0, 3.0)], "player string, avg_pts double, avg_blk double")
    status = spark.createDataFrame([("B", "Game Time Decision"), ("D", "Out"), ("C", "Probable")], "player string, status string")
    return matchups.injury_adjusted_forecast(requests, forecasts, profiles, status)


def test_forecasts_fall_back_to_the_profile_and_follow_injuries(adjusted):
    values = {(r.side, r.player, r.stat): r.value for r in adjusted.collect()}
    assert values == {
        ("teammates", "A", "pts"): 21.0, ("teammates", "B", "pts"): 8.5,
        ("opponents", "C", "pts"): 12.0, ("opponents", "C", "blk"): 2.0,
        ("opponents", "D", "pts"): 0.0, ("opponents", "D", "blk"): 0.0}


def test_position_means_and_serving_features(spark, adjusted):
    positions = spark.createDataFrame([("A", "G"), ("B", "G"), ("C", "F"), ("D", "F")], "player string, pos string")
    means = matchups.position_means(adjusted, positions)
    expected = dict.fromkeys(context.POSITION_COLUMNS, 0.0) | {
        "teammates_points_G": 14.75, "opponents_points_F": 6.0, "opponents_blocks_F": 1.0}
    row = means.collect()[0].asDict()
    assert {c: row[c] for c in expected} == expected

    props = spark.createDataFrame([("A", "X", "Y", 0), ("E", "Z", "Y", 1)], "player string, team string, opp string, hoa int")
    form = spark.createDataFrame([("A", 31.5, 2.0)], "player string, mp double, plus_minus double")
    served = {r.player: r.asDict() for r in matchups.serving_features(props, means, form).collect()}
    assert {c: served["A"][c] for c in expected} == expected
    assert (served["A"]["mp"], served["A"]["plus_minus"], served["A"]["hoa"]) == (31.5, 2.0, 0)
    assert all(served["E"][c] == 0 for c in expected) and served["E"]["mp"] is None


def test_top_rotation_leaves_the_player_out(spark):
    logs = spark.createDataFrame(
        [("X", "A", 30), ("X", "A", 34), ("X", "B", 33), ("X", "C", 10), ("X", "D", 33), ("Y", "E", 5), ("Y", "F", None)],
        "team string, player string, mp int")
    positions = spark.createDataFrame([("B", "F"), ("E", "C")], "player string, pos string")
    props = spark.createDataFrame([("B", "g1", "X", "Y"), ("C", "g1", "X", "W")], "player string, game_id string, team string, opp string")
    rows = {r.player: r for r in rotation.top_rotation(props, logs, positions, k=2).collect()}
    assert [tuple(m) for m in rows["B"].teammates] == [("D", None), ("A", None)]
    assert [tuple(m) for m in rows["B"].opponents] == [("E", "C"), ("F", None)]
    assert [tuple(m) for m in rows["C"].teammates] == [("B", "F"), ("D", None)]
    assert rows["C"].opponents == []
