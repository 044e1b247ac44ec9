"""Quote pivot, prop matchups, the screen's pieces and pick scoring."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from courtline import jobs
from courtline.operators import consistency, odds

QUOTE = ("bookmaker string, market string, game_id string, player string, side string, "
         "point double, price int, payload_seq long, book_pos int, outcome_pos int, "
         "home_code string, away_code string")


def test_pivot_takes_first_line_and_last_prices(spark):
    q = spark.createDataFrame([
        ("B", "pts", "g", "P", "Over", 10.5, -110, 1, 0, 0, "H", "V"),
        ("B", "pts", "g", "P", "Under", 10.5, -120, 1, 0, 1, "H", "V"),
        ("B", "pts", "g", "P", "over", 11.5, 105, 2, 0, 0, "H", "V")], QUOTE)
    r = odds.quote_pivot(q).collect()[0]
    assert (r.line, r.over, r.under) == (10.5, 105, -120)


def test_matchup_sides(spark):
    props = spark.createDataFrame([("P", "H", "V"), ("Q", "H", "V"), ("R", "H", "V")],
                                  "player string, home_code string, away_code string")
    teams = spark.createDataFrame([("P", "V"), ("Q", "H"), ("R", "Z")], "player string, team string")
    got = {r.player: (r.hoa, r.opp, r.team_mismatch)
           for r in odds.prop_matchup(props, teams).collect()}
    assert got == {"P": (1, "H", False), "Q": (0, "V", False), "R": (1, "V", True)}


def test_valid_props_reasons(spark):
    df = spark.createDataFrame([
        ("P", "T", "O", "pts", 10.5, 100, None), ("P", None, "O", "pts", 10.5, 100, 100),
        ("P", "T", "O", "pts", 10.5, None, None), ("P", "T", "O", "pts", 0.0, 100, 100),
        ("P", "T", "O", "pts", float("nan"), 100, 100)],
        "player string, team string, opp string, market string, line double, over int, under int")
    got = [r.reject_reason for r in odds.valid_props(df).collect()]
    assert got == [None, "missing_field", "missing_price", "bad_line", "bad_line"]


def test_hit_count_lowered_line(spark):
    props = spark.createDataFrame([("B", "g", "P", "pts", 10.5), ("B", "g", "Z", "pts", 10.5)],
                                  "bookmaker string, game_id string, player string, market string, "
                                  "line double")
    logs = spark.createDataFrame([("P", d, v) for d, v in [("2024-01-01", 9), ("2024-01-02", 10),
                                                           ("2024-01-03", 11)]],
                                 "player string, date string, pts int")
    logs = logs.withColumn("date", F.to_date("date"))
    for m in ["trb", "ast", "tpm", "p_r", "p_a", "a_r", "p_r_a"]:
        logs = logs.withColumn(m, F.lit(None).cast("int"))
    got = {r.player: (r.lowered, r.hits) for r in consistency.hit_count(props, logs).collect()}
    assert got == {"P": (9.5, 2), "Z": (9.5, 0)}


def test_consistency_rank_is_first_position(spark):
    top = spark.createDataFrame([("pts", 1, "A"), ("pts", 2, "B"), ("pts", 3, "A"), ("pts", 4, "C")],
                                "market string, pos int, player string")
    got = {r.player: r.rank for r in consistency.consistency_rank(top).collect()}
    assert got == {"A": 0, "B": 1, "C": 3}


def test_line_history_keeps_alternate_lines_and_returning_prices(spark):
    """Quotes are made up for the test: a price that goes and returns, a NULL line, an alias."""
    quotes = spark.createDataFrame([
        ("B", "player_points", "g", "P.", "Over", 10.5, -110, 1, 0, 0, 5),
        ("B", "player_points", "g", "P", "over", 10.5, 105, 2, 0, 0, 3),
        ("B", "player_points", "g", "P", "OVER", 10.5, -110, 3, 0, 0, 4),
        ("B", "player_points", "g", "P", "Over", None, -110, 3, 0, 1, 4),
        ("B", "unknown", "g", "P", "Over", 1.5, -110, 3, 0, 2, 4)],
        "bookmaker string, market_key string, game_id string, description string, side string, "
        "point double, price int, payload_seq long, book_pos int, outcome_pos int, fetched_at int")
    aliases = spark.createDataFrame([("P.", "P")], "alias string, player string")
    got = [tuple(r)[3:] for r in odds.prop_line_history(quotes, aliases).orderBy("pos").collect()]
    assert got == [("P", 1, "over", 10.5, -110, 5, 4, 2), ("P", 2, "over", 10.5, 105, 3, 3, 1),
                   ("P", 3, "over", None, -110, 4, 4, 1)]


def test_side_hit_count_follows_the_mean(spark):
    props = spark.createDataFrame(
        [("B", "high", "P", "pts", 20.5), ("B", "low", "P", "pts", 5.5), ("B", "none", "P", "pts", None),
         ("B", "new", "Z", "pts", 5.5), ("B", "even", "P", "tpm", 1.5)],
        "bookmaker string, game_id string, player string, market string, line double")
    # Twelve games: 30 points in the two oldest, then 10; threes average exactly 1.10 over ten of them.
    rows = [("P", f"2024-01-{d:02d}", 30 if d < 3 else 10, None if d < 3 else 2 if d == 12 else 1) for d in range(1, 13)]
    logs = spark.createDataFrame(rows, "player string, date string, pts int, tpm int").withColumn("date", F.to_date("date"))
    for m in ("trb", "ast", "p_r", "p_a", "a_r", "p_r_a"):
        logs = logs.withColumn(m, F.lit(None).cast("int"))
    got = {r.game_id: (r.stat and float(r.stat), r.side, r.hits)
           for r in consistency.side_hit_count(props, logs).collect()}
    assert got == {"high": (13.33, "under", 10), "low": (13.33, "over", 10), "none": (13.33, None, 0),
                   "new": (None, "over", 0), "even": (1.1, "over", 1)}


def test_eligible_props_are_built_from_one_read_of_the_quotes(spark, sf0001, capsys):
    jobs.eligible_props(spark, sf0001).explain()
    assert len(re.findall(r"FileScan parquet \[[^]]*market_key", capsys.readouterr().out)) == 1


def test_eligible_props_with_their_own_hits_are_those_joined_with_them(spark):
    rows = [("B", "g", "P", "pts", None, 7), ("B", "h", "P", "pts", None, 6), ("B", "i", "P", "pts", "bad_line", 9),
            (None, "g", "P", "pts", None, 9), ("B", None, "P", "pts", None, 9), ("B", "g", None, "pts", None, 9),
            ("B", "g", "P", "ast", None, 9), ("B", "g", "hurt", "pts", None, 9), ("B", "g", "banned", "pts", None, 9)]
    counted = spark.createDataFrame(rows, "bookmaker string, game_id string, player string, market string, "
                                          "reject_reason string, hits int")
    top = spark.createDataFrame([("pts", 1, "hurt"), ("pts", 2, "banned"), ("pts", 3, "P")], "market string, pos int, player string")
    injured, banned = (spark.createDataFrame([(name,)], "player string") for name in ("hurt", "banned"))
    joined = consistency.eligible_props(counted.drop("hits"), counted, top, injured, banned).collect()
    assert consistency.eligible_props(counted, None, top, injured, banned).collect() == joined
    assert [tuple(r) for r in joined] == [("B", "g", "P", "pts", 7, 2)]
