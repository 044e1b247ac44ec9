"""Which box scores have arrived for each scheduled game, how late, and which were restated.

Lines repeat in later scrape batches, so they are first reduced to one row per game side and
player, map-side, and only then counted per side. A line that is repeated changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions import parse
from courtline.sources.feeds import game_day

SIDES = {"home": ("home_team", "away_team"), "away": ("away_team", "home_team")}


def game_sides(events: DataFrame, teams: DataFrame) -> DataFrame:
    """Two rows per scheduled game: its day, the side, and the codes of the side's team and of the other one."""
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.col(own).alias("own"), F.col(other).alias("other"))
                      for side, (own, other) in SIDES.items()))
    code = teams.select("team_name", "team_code")
    return (events.select("event_id", game_day(F.col("commence_time")).alias("game_day"), F.inline(sides))
            .join(code.toDF("own", "team"), "own", "left").join(code.toDF("other", "opp"), "other", "left")
            .select("event_id", "side", "game_day", "team", "opp"))


def ingest_audit(events: DataFrame, teams: DataFrame, lines: DataFrame) -> DataFrame:
    """Per scheduled game and side: players listed, played and restated, and the first and last batch.

    A player is restated if the lines of that game hold different points. Sides without any line
    have counts of 0 and no batches.
    """
    day = {"game_day": parse.iso_date("game_date"), "team": parse.fix_team_code("team"), "opp": parse.fix_team_code("opp")}
    key = list(day)
    read = lines.select(*[c.alias(k) for k, c in day.items()], F.trim("player").alias("player"),
                        (parse.int_text("mp") > 0).alias("played"), parse.int_text("pts").alias("pts"), "batch_file")
    players = read.where(F.col("game_day").isNotNull()).groupBy(*key, "player").agg(
        F.max("played").alias("played"), (F.min("pts") < F.max("pts")).alias("restated"),
        F.min("batch_file").alias("first_batch"), F.max("batch_file").alias("last_batch"))
    named = F.col("player").isNotNull()
    arrived = players.groupBy(*key).agg(
        F.count("player").alias("players"), F.count_if(named & F.col("played")).alias("played"),
        F.count_if(named & F.col("restated")).alias("restated"),
        F.min("first_batch").alias("first_batch"), F.max("last_batch").alias("last_batch"))
    return game_sides(events, teams).join(arrived, key, "left").select(
        "event_id", "side", "game_day", "team", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("players", "played", "restated")],
        "first_batch", "last_batch")


# Reference SQL (DuckDB). Needs the `typed` lines of the cleaning CTEs first.
INGEST_AUDIT_SQL = """, sides AS (
  SELECT e.event_id, s.side, (e.commence_time - INTERVAL 6 HOUR)::DATE AS game_day, t.team_code AS team, o.team_code AS opp
  FROM game_events e CROSS JOIN (VALUES ('home'), ('away')) s(side)
  LEFT JOIN teams t ON t.team_name = CASE s.side WHEN 'home' THEN e.home_team ELSE e.away_team END
  LEFT JOIN teams o ON o.team_name = CASE s.side WHEN 'home' THEN e.away_team ELSE e.home_team END
)
SELECT s.event_id, s.side, s.game_day, s.team, count(DISTINCT l.player) AS players,
       count(DISTINCT l.player) FILTER (WHERE l.mp > 0) AS played,
       (SELECT count(*) FROM (SELECT r.player FROM typed r WHERE r.date = s.game_day AND r.team = s.team AND r.opp = s.opp
                              AND r.player IS NOT NULL GROUP BY r.player HAVING count(DISTINCT r.pts) > 1)) AS restated,
       min(l.batch_file) AS first_batch, max(l.batch_file) AS last_batch
FROM sides s LEFT JOIN typed l ON l.date = s.game_day AND l.team = s.team AND l.opp = s.opp
GROUP BY s.event_id, s.side, s.game_day, s.team, s.opp"""
