"""The whole pick plan on landed tables: every pick row satisfies its definition."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtline import jobs


def test_daily_picks_rows_meet_their_definition(spark, sf001):
    keys = ["bookmaker", "game_id", "player", "market"]
    picks = jobs.daily_picks(spark, sf001)
    props = jobs.prepare_props(spark, sf001).select(*keys, "over", "under")
    hits = jobs.hit_count(spark, sf001).select(*keys, "hits")
    rank = jobs.consistency_rank(spark, sf001).select("market", "player",
                                                      F.col("rank").alias("want_rank"))
    rows = (picks.join(props, keys, "left").join(hits, keys, "left")
            .join(rank, ["market", "player"], "left").collect())
    assert rows, "the sf0.01 slate should yield picks"
    assert len({tuple(r[k] for k in keys) for r in rows}) == len(rows)
    for r in rows:
        assert r.predicted > r.line + 0.9 * r.error
        assert abs(r.score - (r.predicted - r.error - r.line) / r.line) < 1e-9
        assert r.score >= 0
        assert r.odds == (r.over if r.predicted >= r.line else r.under)
        assert r.last_ten == f"{r.hits}/10"
        assert r.hits >= 7
        assert r.rank == r.want_rank
