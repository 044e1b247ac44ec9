"""Cleaning raw box-score lines: hand-worked cases of every parsing rule."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from courtline.functions import parse
from courtline.operators import cleaning
from courtline.sources import raw_logs
from tests.helpers import lines


def test_full_row_cleans_as_worked_by_hand(spark):
    logs, rejects = cleaning.clean_game_logs(lines(spark, {}))
    r = logs.collect()[0]
    assert (r.age, r.team, r.opp, r.hoa, r.gs, r.result) == (24, "CHA", "PHX", 1, 1, 1)
    assert r.total_score == 212 and r.ft_percent is None
    assert r.plus_minus == Decimal("7.0") and r.p_r_a == 28
    assert r.month == 1 and r.days_since == 73
    assert rejects.count() == 0


def test_flags(spark):
    df = spark.createDataFrame([("",), ("@",), ("N",), (None,), (" @ ",)], "hoa string")
    got = [r[0] for r in df.select(parse.flag("hoa", "@")).collect()]
    assert got == [0, 1, None, 0, 1]


def test_played_filter(spark):
    df = lines(spark, {"mp": "0", "game_date": "2024-01-01"},
               {"mp": "12", "fg_percent": "", "game_date": "2024-01-02"},
               {"mp": "", "fg_percent": ".500", "game_date": "2024-01-03"},
               {"mp": "Inactive", "fg_percent": ".500", "game_date": "2024-01-04"})
    got = sorted(str(r.date) for r in cleaning.clean_game_logs(df)[0].collect())
    assert got == ["2024-01-03", "2024-01-04"]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(" .500 ", "3-5"), ("", "N/A"), ("abc", "-"), ("NaN", "12-20")],
                               "rate string, pair string")
    got = df.select(parse.double_text("rate"), parse.pair_first("pair")).collect()
    assert [tuple(r) for r in got] == [(0.5, 3), (None, None), (None, None), (None, 12)]


def test_result_parse(spark):
    df = spark.createDataFrame([("L 99-101 (2OT)",), ("postponed",), ("W 110-102",)], "result string")
    got = df.select(parse.win_flag(parse.strip_overtime(F.col("result"))),
                    parse.total_score("result")).collect()
    assert [tuple(r) for r in got] == [(0, 200), (None, None), (1, 212)]


def test_newest_line_wins(spark):
    df = lines(spark,
               {"line_id": 1, "batch_file": "game_logs_20240106.csv", "pts": "18", "rk": "3"},
               {"line_id": 2, "batch_file": "game_logs_20240201.csv", "pts": "20", "rk": "1"},
               {"line_id": 3, "batch_file": "game_logs_20240201.csv", "pts": "22", "rk": "7"},
               {"line_id": 4, "batch_file": "game_logs_20240110.csv", "pts": "30", "rk": "9"})
    rows = cleaning.clean_game_logs(df)[0].collect()
    assert len(rows) == 1 and rows[0].pts == 22


def test_typed_load_names_first_bad_column(spark):
    df = lines(spark, {"line_id": 1, "mp": "Did Not Dress", "pts": "x"},
               {"line_id": 2, "game_date": "2024-13-40"}, {"line_id": 3, "pts": " None "})
    got = {r.line_id: r.reject_reason for r in raw_logs.typed_log_load(df).collect()}
    assert got == {1: "mp", 2: "date", 3: None}


def test_apending_twice_equals_once(spark):
    history = cleaning.clean_game_logs(lines(spark, {"game_date": "2024-01-01"}))[0]
    batch = cleaning.clean_game_logs(lines(spark, {"game_date": "2024-01-01", "pts": "40"},
                                           {"game_date": "2024-01-02"}))[0]
    once = cleaning.history_append(history, batch)
    twice = cleaning.history_append(once, batch)
    key = lambda df: sorted((r.player, str(r.date), r.pts) for r in df.collect())
    assert key(once) == key(twice)
    assert ("Ari Vešić", "2024-01-01", 18) in key(once)
