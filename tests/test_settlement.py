"""Live box-score settlement, in batch and as a stream, and the streaming ingest."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from courtline import jobs
from courtline.operators import cleaning
from courtline.sources.tables import read_table
from courtline.streaming import ingest, live
from tests.helpers import lines

EVENTS = "event_id string, commence_time timestamp_ntz, home_team string, away_team string"
PAYLOADS = "payload_seq long, game_id string, fetched_at timestamp_ntz, body string"
SHEET = "sheet_row long, game_day date, player string, market string, line double, bookmaker string"
TIP = dt.datetime(2024, 3, 2, 0, 30)


def _body(players: dict[str, list[str]]) -> str:
    """A box-score body of one team with the given athletes (invented test data)."""
    athletes = [{"athlete": {"displayName": n}, "stats": s} for n, s in players.items()]
    return json.dumps({"boxscore": {"players": [{"team": {"displayName": "Home"},
                                                 "statistics": [{"athletes": athletes}]}]}})


def _stats(pts: int) -> list[str]:
    return ["30", "5-9", "2-4", "1-1", "1", "4", "5", "3", "1", "0", "2", "1", "+4", str(pts)]


def _tables(spark):
    events = spark.createDataFrame([("g1", TIP, "Home", "Away")], EVENTS)
    payloads = spark.createDataFrame([
        (1, "g1", TIP + dt.timedelta(hours=2), _body({"Ann": _stats(12), "Bo": []})),
        (2, "g1", TIP + dt.timedelta(hours=1), _body({"Ann": _stats(8), "Bo": []})),
        (3, "g1", TIP - dt.timedelta(hours=1), json.dumps({"boxscore": {}})),
        (4, "g1", TIP, "{not json"),
    ], PAYLOADS)
    sheet = spark.createDataFrame([
        (0, dt.date(2024, 3, 1), " Ann ", "pts ", 10.5, "B"), (1, dt.date(2024, 3, 1), "Bo", "pts", 1.5, "B"),
        (2, dt.date(2024, 3, 1), "Cy", "pts", 1.5, "B"), (3, dt.date(2024, 3, 1), "Ann", "p_r_a", 9.5, "B"),
        (4, dt.date(2024, 3, 1), "Ann", "xyz", 1.0, "B")], SHEET)
    return events, payloads, sheet


def test_stream_equals_batch_split_over_files(spark, scratch_dir):
    events, payloads, sheet = _tables(spark)
    # Land each snapshot as its own file, newest first, so older snapshots arrive later.
    landing = f"{scratch_dir}/landing"
    for seq in (1, 2, 3, 4):
        payloads.filter(F.col("payload_seq") == seq).coalesce(1).write.mode("append").parquet(landing)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    want = {0: "12", 1: "N/A", 2: None, 3: "20", 4: None}
    first = live.run_live_settlement(spark, landing, events, sheet, out, ckpt, files_per_batch=1)
    assert {r.sheet_row: r.actual for r in first.collect()} == want
    # A restart over the same checkpoint finds nothing new and leaves the result.
    again = live.run_live_settlement(spark, landing, events, sheet, out, ckpt, files_per_batch=1)
    assert {r.sheet_row: r.actual for r in again.collect()} == want


def test_stats_pass_through_the_stream_by_position(spark):
    events, payloads, _ = _tables(spark)
    rows = live.snapshot_rows(payloads, events).where("player = 'Ann'").orderBy("payload_seq").collect()
    assert [r.stats for r in rows] == [_stats(12), _stats(8)]


def test_finished_days_leave_the_stream_and_late_snapshots_still_count(spark, scratch_dir):
    events = spark.createDataFrame([(f"g{d}", TIP + dt.timedelta(days=d), "Home", "Away") for d in range(9)], EVENTS)
    landing, out, ckpt = (f"{scratch_dir}/{name}" for name in ("landing", "out", "ckpt"))
    sheet = spark.createDataFrame([(d, dt.date(2024, 3, 1) + dt.timedelta(days=d), "Ann", "pts", 1.5, "B") for d in (0, 8)], SHEET)

    def land(seq, day, hours, pts):
        row = (seq, f"g{day}", TIP + dt.timedelta(days=day, hours=hours), _body({"Ann": _stats(pts)}))
        spark.createDataFrame([row], PAYLOADS).coalesce(1).write.mode("append").parquet(landing)
        settled = live.run_live_settlement(spark, landing, events, sheet, out, ckpt)
        state = spark.read.format("statestore").option("stateVarName", "newest").load(ckpt)
        return [r.actual for r in settled.orderBy("sheet_row").collect()], [str(r.key.game_day) for r in state.collect()]

    assert land(1, 0, 2, 10) == (["10", None], ["2024-03-01"])
    assert land(2, 8, 2, 20) == (["10", "20"], ["2024-03-09"])
    # The first day is finished: an older snapshot of it changes nothing, a newer one counts.
    assert land(3, 0, 1, 7) == (["10", "20"], ["2024-03-09"])
    assert land(4, 0, 3, 13) == (["13", "20"], ["2024-03-09"])
    versions = spark.read.schema(live.STORED_SCHEMA).parquet(out).groupBy("game_day").count().collect()
    assert live.stored_stats(spark, out).count() == 2 and len(versions) == 2


def test_stream_equals_batch_on_landed_tables(spark, sf001):
    batch = sorted(tuple(r) for r in jobs.settle_actuals(spark, sf001).collect())
    stream = sorted((r.sheet_row, r.actual) for r in jobs.live_settlement(spark, sf001).collect())
    assert batch == stream


def test_streaming_ingest_equals_batch_cleaning(spark, scratch_dir):
    base = [{"line_id": i, "batch_file": f"game_logs_2024010{b}.csv", "game_date": d, "pts": p,
             "rk": str(i)}
            for i, (b, d, p) in enumerate([(1, "2024-01-01", "10"), (2, "2024-01-01", "12"),
                                           (2, "2024-01-02", "8"), (3, "2024-01-03", "9"),
                                           (3, "2024-01-02", "11"), (4, "bad", "1")])]
    raw = lines(spark, *base)
    landing = f"{scratch_dir}/landing"
    (raw.withColumn("batch", F.col("batch_file")).repartition("batch")
     .write.partitionBy("batch").parquet(landing))
    overrides = spark.createDataFrame([], "player string, pos string")
    table, prof, ckpt = f"{scratch_dir}/logs", f"{scratch_dir}/profiles", f"{scratch_dir}/ckpt"
    got = ingest.run_incremental_ingest(spark, landing, table, prof, ckpt, overrides, 1)
    # A restart over the same checkpoint, and a replayed batch, change nothing.
    again = ingest.run_incremental_ingest(spark, landing, table, prof, ckpt, overrides, 1)
    want = cleaning.clean_game_logs(raw)[0]
    key = lambda df: sorted((r.player, str(r.date), r.pts) for r in df.collect())
    assert key(got) == key(want) == key(again)
    assert key(want) == [("Ari Vešić", "2024-01-01", 12), ("Ari Vešić", "2024-01-02", 11),
                         ("Ari Vešić", "2024-01-03", 9)]
    assert ingest.resolve_profiles(spark, prof).count() == 1
