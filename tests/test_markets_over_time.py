"""Current and closing offers, settled props, defences and injury spells on small invented feeds."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from courtline.operators import closing, injuries, odds, reconcile

NOON = dt.datetime(2024, 1, 1, 12)


def _at(hours: int) -> dt.datetime:
    return NOON + dt.timedelta(hours=hours)


def test_best_offers_forget_what_a_bookmaker_withdrew(spark):
    quotes = spark.createDataFrame([
        (1, _at(0), "Alpha", "Ann", "Over", 10.5, 300), (2, _at(1), "Alpha", "Ann", "Over", 10.5, -110),
        (2, _at(1), "Alpha", "Ann", "under", 10.5, -110), (1, _at(0), "Beta", "Anne", "Over", 10.5, -110),
        (1, _at(0), "Beta", "Anne", "Over", 12.5, 150), (1, _at(0), "Beta", "Anne", "Over", None, 900),
        (1, _at(0), "Gamma", "Anne", "Under", 10.5, 120), (3, _at(2), "Gamma", "Anne", "Under", 10.5, None)],
        "payload_seq long, fetched_at timestamp, bookmaker string, description string, side string, point double, price int")
    quotes = quotes.selectExpr("*", "'g' AS game_id", "'player_points' AS market_key")
    aliases = spark.createDataFrame([("Ann", "Anne")], "alias string, player string")
    rows = {r.line: r for r in odds.best_offers(quotes, aliases).collect()}
    even, high = rows[10.5], rows[12.5]
    assert (even.over, even.over_book, even.under, even.under_book, even.books) == (-110, "Alpha", -110, "Alpha", 2)
    assert even.margin == pytest.approx(0.047619, abs=1e-6)
    assert (high.over, high.over_book, high.under, high.books, high.margin) == (150, "Beta", None, 1, None)


def test_injury_spells_end_with_a_report_that_lists_nobody(spark):
    def body(*entries):
        return json.dumps([{"player": p, "team": "X", "status": s} for p, s in entries])

    payloads = spark.createDataFrame([
        (1, _at(0), body(("A", "Out"), ("B", None))), (2, _at(1), body(("A", "Probable"), ("A", "Out"), ("B", None))),
        (3, _at(2), "not json"), (4, _at(3), "[]"), (5, _at(4), body(("A", "Out"))), (6, _at(5), body(("A", "Probable")))],
        "payload_seq long, fetched_at timestamp, body string")
    aliases = spark.createDataFrame([], "alias string, player string")
    rows = [tuple(r) for r in injuries.injury_timeline(payloads, aliases).orderBy("player", "from_seq").collect()]
    assert rows == [("A", 1, "Out", _at(0), _at(3), 2), ("A", 5, "Out", _at(4), _at(5), 1),
                    ("A", 6, "Probable", _at(5), None, 1), ("B", 1, None, _at(0), _at(3), 2)]


def test_reconcile_takes_the_newest_snapshot_of_final_games(spark):
    athletes = spark.createDataFrame([
        ("g", _at(9), 1, 0, 0, "Ann", {"pts": "3"}), ("g", _at(10), 2, 0, 0, " Ann ", {"pts": "12", "trb": "4", "ast": "N/A", "tpm": "1"}),
        ("g", _at(10), 2, 0, 1, "Anne", {"pts": "99"}), ("g", _at(10), 2, 1, 0, "Unknown Player", {"pts": "1"}),
        ("late", _at(40), 3, 0, 0, "Ann", {"pts": "1"})],
        "game_id string, fetched_at timestamp, payload_seq long, team_pos int, athlete_pos int, player string, stats map<string,string>")
    events = spark.createDataFrame([("g", _at(8), "Xs", "Ys"), ("late", _at(39), "Xs", "Ys")],
                                   "event_id string, commence_time timestamp, home_team string, away_team string")
    teams = spark.createDataFrame([("Xs", "X"), ("Ys", "Y")], "team_name string, team_code string")
    aliases = spark.createDataFrame([("Ann", "Anne")], "alias string, player string")
    logs = spark.createDataFrame([("Anne", NOON.date(), "Y", "X", 12, 5, 2, None), ("Bo", NOON.date(), "X", "Y", 7, None, None, None),
                                  ("Cy", NOON.date(), "X", "Z", 7, 7, 7, 7)],
                                 "player string, date date, team string, opp string, pts int, trb int, ast int, tpm int")
    now = spark.createDataFrame([(_at(40),)], "as_of timestamp")
    rows = reconcile.box_score_reconcile(athletes, events, teams, aliases, logs, now).collect()
    assert {(r.game_id, r.player, r.stat): (r.live, r.logged, r.status) for r in rows} == {
        ("g", "Anne", "pts"): (12, 12, "equal"), ("g", "Anne", "trb"): (4, 5, "differs"), ("g", "Anne", "ast"): (None, 2, "log_only"),
        ("g", "Anne", "tpm"): (1, None, "live_only"), ("g", "Bo", "pts"): (None, 7, "log_only")}
