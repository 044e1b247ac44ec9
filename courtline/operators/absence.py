"""How teammates' stats change when a player who is now injured does not play.

Every teammate's history is split by whether the injured player took part in the same game.
The split is one aggregation per pair of players over all markets at once, so a history is
joined once, not once per market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.injuries import LATEST_INJURY_CTES
from courtline.operators.profiles import latest_team
from courtline.schemas import MARKETS

OUT = ["Out", "Out For Season"]


def absence_effect(logs: DataFrame, all_games: DataFrame, status: DataFrame) -> DataFrame:
    """Per absent player, teammate and market: games and means with and without the absent one.

    Absent players are out by `status` and have a latest team; teammates are all others with that
    latest team. Their games for it count from the absent player's first one on. `all_games`
    decides who played: it keeps games without a field goal, which `logs` lacks. Means skip NULL
    values and are NULL if none are left.
    """
    teams = latest_team(logs).select("player", "team")
    absent = status.where(F.col("status").isin(*OUT)).join(teams, "player").select(F.col("player").alias("absent"), "team")
    since = (logs.select(F.col("player").alias("absent"), "team", "date").join(absent, ["absent", "team"], "left_semi")
             .groupBy("absent", "team").agg(F.min("date").alias("since")))
    pairs = since.join(teams, "team").where(F.col("player") != F.col("absent"))
    present = all_games.where(F.col("mp").isNotNull() | F.col("pts").isNotNull()).select(
        F.col("player").alias("absent"), "team", "date", F.lit(True).alias("present"))
    games = (pairs.join(logs.select("player", "team", "date", *MARKETS), ["player", "team"])
             .where(F.col("date") >= F.col("since")).join(present, ["absent", "team", "date"], "left"))
    there = F.col("present").isNotNull()
    means = [F.avg(F.when(side, F.col(m))).alias(f"{name}_{m}") for m in MARKETS for name, side in (("with", there), ("without", ~there))]
    split = games.groupBy("absent", "player", "team").agg(
        F.count_if(there).alias("games_with"), F.count_if(~there).alias("games_without"), *means)
    by_market = F.array(*(F.struct(F.lit(m).alias("market"), F.col(f"with_{m}").alias("mean_with"), F.col(f"without_{m}").alias("mean_without"))
                          for m in MARKETS))
    return split.select("absent", "player", "team", "games_with", "games_without", F.inline(by_market)).select(
        "absent", "player", "market", "team", "games_with", "games_without", "mean_with", "mean_without")


# Reference SQL (DuckDB). Needs the `logs` CTE first, and reads its `typed` lines for games without a field goal.
ABSENCE_EFFECT_SQL = ", " + LATEST_INJURY_CTES + f""",
current AS (SELECT player, team FROM logs QUALIFY row_number() OVER (PARTITION BY player ORDER BY date DESC) = 1),
everyone AS (
  SELECT player, date, team, mp, pts FROM typed
  WHERE date IS NOT NULL AND coalesce(player, '') <> '' AND (mp IS NULL OR mp <> 0)
  QUALIFY row_number() OVER (PARTITION BY player, date ORDER BY batch_file DESC, rk DESC NULLS LAST, line_id DESC) = 1
),
absentees AS (
  SELECT c.player AS absent, c.team, (SELECT min(date) FROM logs l WHERE l.player = c.player AND l.team = c.team) AS since
  FROM current c JOIN injury_report i ON i.player = c.player WHERE i.status IN ({", ".join(f"'{s}'" for s in OUT)})
),
games AS (
  SELECT a.absent, l.*, EXISTS (SELECT 1 FROM everyone e WHERE e.player = a.absent AND e.team = a.team AND e.date = l.date
                                AND (e.mp IS NOT NULL OR e.pts IS NOT NULL)) AS present
  FROM absentees a JOIN current c ON c.team = a.team AND c.player <> a.absent
  JOIN logs l ON l.player = c.player AND l.team = a.team AND l.date >= a.since
)
""" + " UNION ALL ".join(f"""
SELECT absent, player, '{m}' AS market, team, count(*) FILTER (WHERE present) AS games_with,
       count(*) FILTER (WHERE NOT present) AS games_without,
       avg({m}) FILTER (WHERE present) AS mean_with, avg({m}) FILTER (WHERE NOT present) AS mean_without
FROM games GROUP BY absent, player, team""" for m in MARKETS)
