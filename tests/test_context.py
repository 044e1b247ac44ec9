"""Rosters, per-game maps and position features on small invented games."""

from __future__ import annotations

import datetime as dt

from courtline.operators import context

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
LOG = ("player string, date date, team string, opp string, pos string, pts int, trb int, ast int, "
       "tpm int, blk int, tov int")


def _logs(spark, rows):
    return spark.createDataFrame(rows, LOG)


def test_zero_fill_keeps_absent_teammates(spark):
    logs = _logs(spark, [("A", D1, "X", "Y", "G", 10, 1, 1, 0, 0, 0),
                         ("B", D1, "X", "Y", "F", 7, 2, 2, 1, 1, 1),
                         ("A", D2, "X", "Y", "G", 12, 1, 1, 0, 0, 0)])
    maps = context.game_stat_maps(context.side_rosters(logs))
    day2 = maps.filter(f"date = '{D2}' and team = 'X'").collect()[0]
    assert day2.teammates_points == {"A": 12, "B": 0}
    assert day2.opponents_points == {}


def test_position_totals_leave_the_focal_player_out(spark):
    logs = _logs(spark, [("Focal", D1, "X", "Y", "G", 20, 0, 0, 0, 0, 0),
                         ("Mate", D1, "X", "Y", "G", 10, 0, 0, 0, 0, 0),
                         ("Wing", D1, "X", "Y", "F", 7, 0, 0, 0, 0, 0),
                         ("Rival", D1, "Y", "X", "C", 3, 0, 0, 0, 2, 0)])
    positions = logs.select("player", "pos")
    row = (context.position_totals(logs, positions)
           .filter("player = 'Focal'").collect()[0])
    assert (row.teammates_points_G, row.teammates_points_F, row.teammates_points_C) == (10, 7, 0)
    assert row.opponents_blocks_C == 2


def test_both_routes_to_position_sums_agree(spark):
    logs = _logs(spark, [("A", D1, "X", "Y", "G", 20, 3, 1, 0, 0, 2),
                         ("B", D1, "X", "Y", "F", 10, 4, 2, 1, 1, 0),
                         ("C", D1, "Y", "X", "C", 8, 9, 0, 0, 3, 1),
                         ("D", D1, "Y", "X", "G", None, 1, 5, 0, 0, 0),
                         ("A", D2, "X", "Z", "G", 15, 2, 2, 0, 0, 1),
                         ("E", D2, "Z", "X", "X", 4, 1, 1, 0, 0, 0)])
    positions = logs.groupBy("player").agg({"pos": "max"}).withColumnRenamed("max(pos)", "pos")
    maps = context.game_stat_maps(context.side_rosters(logs))
    cols = ["player", "date", *context.POSITION_COLUMNS]
    direct = sorted(tuple(r) for r in context.position_totals(logs, positions).select(cols).collect())
    via_maps = sorted(tuple(r) for r in
                      context.map_to_columns(maps, logs, positions).select(cols).collect())
    assert direct == via_maps
    assert {r[0] for r in direct} == {"A", "B", "C", "D"}


def test_position_totals_of_some_players_count_everyone(spark):
    day = dt.date(2024, 1, 1)
    logs = spark.createDataFrame([(p, day, t, o, 5, 1, 2, 3, n) for n, (p, t, o) in enumerate(
        [("A", "X", "Y"), ("B", "X", "Y"), ("C", "Y", "X"), ("D", "X", None), ("E", None, "X")])],
        "player string, date date, team string, opp string, pts int, trb int, ast int, tov int, blk int")
    positions = spark.createDataFrame([("A", "G"), ("B", "G"), ("C", "C"), ("D", "F"), ("E", "C")], "player string, pos string")
    everyone = {r.player: r for r in context.position_totals(logs, positions).collect()}
    some = spark.createDataFrame([("A",), ("D",)], "player string")
    got = context.position_totals(logs, positions, sums=context.team_sums(logs, positions), players=some).collect()
    assert {r.player: r for r in got} == {p: everyone[p] for p in ("A", "D")}
    assert everyone["A"].teammates_points_G == 5 and everyone["A"].opponents_blocks_C == 2
