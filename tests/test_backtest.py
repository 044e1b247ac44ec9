"""A past day's picks rest on what was known before it: the daily plan over cut-off tables gives the same rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from courtline import jobs


def _rows(df, *columns):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect()), key=repr)


def test_later_games_change_only_how_picks_ended(spark, sf001, scratch_dir):
    picks = jobs.pick_backtest(spark, sf001)
    rows = {(r.bookmaker, r.game_id, r.player, r.market): r for r in picks.collect()}
    day = sorted(r.game_day for r in rows.values())[len(rows) // 2]
    later = F.coalesce(F.try_to_date("game_date") >= F.lit(day), F.lit(False))
    for name in os.listdir(sf001):
        table = spark.read.parquet(f"{sf001}/{name}")
        if name == "box_score_lines.parquet":
            table = table.withColumns({"pts": F.when(later, "1").otherwise(F.col("pts")), "mp": F.when(later, "48").otherwise(F.col("mp"))})
        elif name.split(".")[0] not in ("teams", "name_aliases", "position_overrides", "game_events", "odds_payloads", "injury_reports", "banned_players"):
            continue
        table.write.parquet(f"{scratch_dir}/{name}")
    changed = {(r.bookmaker, r.game_id, r.player, r.market): r for r in jobs.pick_backtest(spark, scratch_dir).where(F.col("game_day") <= F.lit(day)).collect()}
    want = {k: r for k, r in rows.items() if r.game_day <= day}
    assert changed.keys() == want.keys() and want
    for k, r in want.items():
        assert abs(changed[k].predicted - r.predicted) < 1e-9 and abs(changed[k].error - r.error) < 1e-9
        assert (changed[k].line, changed[k].odds) == (r.line, r.odds)
        if r.game_day < day:
            assert changed[k].actual == r.actual
        assert r.profit is None or r.result == "over" or r.profit == (0.0 if r.result == "push" else -1.0)
