"""Per-player summaries of the game-log history: latest team, profiles, recent form.

"Last N games" is a `row_number` over the player's rows, newest first, with
`rn <= N`; Spark turns this into a per-partition group limit before the
shuffle, so only N rows per player cross the network. A player has at most one
row per day, which bounds every per-player group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.schemas import PROFILE_STATS


def newest_rows(logs: DataFrame, n: int, key: str = "player", order: str = "date") -> DataFrame:
    """The n newest rows of each key, with `rn` = 1 for the newest."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return logs.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)


def latest_team(logs: DataFrame) -> DataFrame:
    """Each player's team and position in their newest game."""
    return (logs.groupBy("player")
            .agg(F.max_by(F.struct("team", "pos"), "date").alias("t"))
            .select("player", "t.team", "t.pos"))


def position_override(logs: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace the logged position on all rows of the players listed in `overrides`."""
    o = overrides.select("player", F.col("pos").alias("_override_pos"))
    return (logs.join(o, "player", "left")
            .withColumn("pos", F.coalesce("_override_pos", "pos"))
            .drop("_override_pos"))


def mean_2dp(c: Column) -> Column:
    """Mean skipping NULLs, exact in decimal, rounded half away from zero to 2 places."""
    return F.round(F.avg(c.cast("decimal(18,0)")), 2).cast("decimal(7,2)")


def player_profiles(logs: DataFrame, n: int = 15, stats=PROFILE_STATS) -> DataFrame:
    """Latest team and position plus 2-dp means of `stats` over the n newest games."""
    recent = newest_rows(logs, n)
    return (recent.groupBy("player")
            .agg(F.min_by(F.struct("team", "pos"), "rn").alias("t"),
                 *[mean_2dp(F.col(s)).alias(f"avg_{s}") for s in stats])
            .select("player", "t.team", "t.pos", *[f"avg_{s}" for s in stats]))


def recent_form(logs: DataFrame, n: int = 10) -> DataFrame:
    """Mean minutes and plus-minus over each player's n newest games, NULLs skipped."""
    return (newest_rows(logs, n).groupBy("player")
            .agg(F.avg(F.col("mp").cast("double")).alias("mp"),
                 F.avg(F.col("plus_minus").cast("double")).alias("plus_minus")))


# Reference SQL (DuckDB) over the cleaned logs of `cleaning.CLEAN_LOGS_CTE`.
LATEST_TEAM_SQL = """
SELECT player, first(team ORDER BY date DESC) AS team, first(pos ORDER BY date DESC) AS pos FROM logs GROUP BY player
"""

RECENT_FORM_SQL = """
SELECT player, avg(mp::DOUBLE) AS mp, avg(plus_minus::DOUBLE) AS plus_minus
FROM (SELECT *, row_number() OVER (PARTITION BY player ORDER BY date DESC) AS rn FROM logs)
WHERE rn <= 10 GROUP BY player
"""

# Logs with curated positions, and each player's position in their newest game.
PROFILE_POSITIONS_CTE = """
, placed_logs AS (
  SELECT l.* REPLACE (coalesce(o.pos, l.pos) AS pos)
  FROM logs l LEFT JOIN position_overrides o USING (player)
),
profile_pos AS (SELECT player, first(pos ORDER BY date DESC) AS pos FROM placed_logs GROUP BY player)
"""

POSITION_OVERRIDE_SQL = PROFILE_POSITIONS_CTE + "SELECT player, date, pos FROM placed_logs"


def mean_2dp_sql(c: str) -> str:
    """Mean of an integer column rounded half away from zero to 2 places, in integer arithmetic."""
    return (f"CASE WHEN count({c}) > 0 THEN (sign(sum({c})) * ((abs(sum({c})) * 200 + count({c}))"
            f" // (2 * count({c}))) / 100)::DECIMAL(7,2) END")


PLAYER_PROFILES_SQL = PROFILE_POSITIONS_CTE + f"""
SELECT player, first(team ORDER BY date DESC) AS team, first(pos ORDER BY date DESC) AS pos,
  {mean_2dp_sql('pts')} AS avg_pts, {mean_2dp_sql('trb')} AS avg_trb,
  {mean_2dp_sql('p_r_a')} AS avg_p_r_a
FROM (SELECT *, row_number() OVER (PARTITION BY player ORDER BY date DESC) AS rn FROM placed_logs)
WHERE rn <= 15 GROUP BY player
"""
