"""What each team allows the opposing guards, forwards and centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.cleaning import ALL_GAMES_CTE
from courtline.operators.profiles import PROFILE_POSITIONS_CTE
from courtline.schemas import MARKETS, POSITIONS


def defense_by_position(logs: DataFrame, players: DataFrame) -> DataFrame:
    """Per season, team, position and market: the mean total that opponents reach in a game.

    `players` gives each player's position; players without a known one add nothing, but the
    team's game counts. A season starts in July. `rank` is 1 for the team that allows least, and
    ties share the smallest. All totals of a game come from one aggregation over its rows.
    """
    season = F.year("date") - F.when(F.month("date") <= 6, 1).otherwise(0)
    faced = logs.where(F.col("opp").isNotNull()).join(players.select("player", "pos"), "player", "left")
    totals = [F.coalesce(F.sum(F.when(F.col("pos") == p, F.col(m))), F.lit(0)).alias(f"{p}_{m}") for p in POSITIONS for m in MARKETS]
    games = faced.groupBy(season.alias("season"), F.col("opp").alias("team"), "date").agg(*totals)
    sums = games.groupBy("season", "team").agg(F.count(F.lit(1)).alias("games"), *(
        F.sum(f"{p}_{m}").alias(f"{p}_{m}") for p in POSITIONS for m in MARKETS))
    rows = sums.select("season", "team", "games", F.inline(F.array(*(
        F.struct(F.lit(p).alias("pos"), F.lit(m).alias("market"), F.col(f"{p}_{m}").alias("total")) for p in POSITIONS for m in MARKETS))))
    league = Window.partitionBy("season", "pos", "market")
    return rows.withColumn("allowed", F.col("total") / F.col("games")).select(
        "season", "team", "pos", "market", "games", "allowed",
        (F.sum("total").over(league) / F.sum("games").over(league)).alias("league"),
        F.rank().over(league.orderBy("allowed")).alias("rank"))


# Reference SQL (DuckDB). Needs the `logs` CTE first, and reads its `typed` lines for games without a field goal.
DEFENSE_BY_POSITION_SQL = PROFILE_POSITIONS_CTE + ALL_GAMES_CTE + f"""
, faced AS (
  SELECT year(g.date) - (month(g.date) <= 6)::INTEGER AS season, g.opp AS team, g.date, p.pos AS player_pos,
         unnest({MARKETS}) AS market, unnest([{", ".join(f"g.{m}" for m in MARKETS)}]) AS v
  FROM all_games g LEFT JOIN profile_pos p ON p.player = g.player WHERE g.opp IS NOT NULL
),
totals AS (
  SELECT season, team, date, pos, market, coalesce(sum(CASE WHEN player_pos = pos THEN v END), 0) AS total
  FROM faced, (SELECT unnest({POSITIONS}) AS pos)
  GROUP BY season, team, date, pos, market
),
means AS (
  SELECT season, team, pos, market, count(*) AS games, sum(total) / count(*) AS allowed FROM totals GROUP BY season, team, pos, market
),
league AS (SELECT season, pos, market, sum(total) / count(*) AS league FROM totals GROUP BY season, pos, market)
SELECT season, team, pos, market, games, allowed, league,
       rank() OVER (PARTITION BY season, pos, market ORDER BY allowed) AS rank
FROM means JOIN league USING (season, pos, market)"""
