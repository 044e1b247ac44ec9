"""Finished live box scores against the official game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.cleaning import ALL_GAMES_CTE
from courtline.operators.odds import name_alias, team_codes
from courtline.operators.settlement import INT_TEXT
from courtline.sources.feeds import BOXSCORE_CTES, UNKNOWN_PLAYER, game_day

STATS = ["pts", "trb", "ast", "tpm"]


def box_score_reconcile(athletes: DataFrame, events: DataFrame, teams: DataFrame, aliases: DataFrame,
                        logs: DataFrame, now: DataFrame) -> DataFrame:
    """Every stat of a final game that the live feed or the game logs have, and whether they agree.

    `athletes` are labelled athlete rows of live snapshots; only a game's newest snapshot with
    athletes counts, and in it the first row of a name. Logged rows belong to a game if its day
    and both its teams match. A game is final once the UTC date of `now.as_of` less 6 hours is past its day.
    A live value that is no whole number is missing; stats that both sides lack give no row.
    """
    days = events.select(F.col("event_id").alias("game_id"), game_day(F.col("commence_time")).alias("game_day"), "home_team", "away_team")
    final = days.join(F.broadcast(now)).where(F.to_date(F.col("as_of") - F.expr("INTERVAL 6 HOURS")) > F.col("game_day")).drop("as_of")
    newest = athletes.groupBy("game_id").agg(F.max(F.struct("fetched_at", "payload_seq")).payload_seq.alias("payload_seq"))
    games = team_codes(final.join(newest, "game_id"), teams)

    named = athletes.withColumn("player", F.trim("player")).where(~F.col("player").isin("", UNKNOWN_PLAYER))
    shown = name_alias(named.join(games.select("game_id", "payload_seq"), ["game_id", "payload_seq"], "left_semi"), aliases)
    whole = {s: F.when(F.col(f"stats.{s}").rlike(INT_TEXT), F.trim(f"stats.{s}").try_cast("int")) for s in STATS}
    live = shown.groupBy("game_id", "player").agg(
        F.min_by(F.struct(*(v.alias(s) for s, v in whole.items())), F.struct("team_pos", "athlete_pos")).alias("live"))

    sides = games.select("game_id", "game_day", F.inline(F.array(
        F.struct(F.col("home_code").alias("team"), F.col("away_code").alias("opp")),
        F.struct(F.col("away_code").alias("team"), F.col("home_code").alias("opp")))))
    logged = logs.withColumnRenamed("date", "game_day").join(sides, ["game_day", "team", "opp"]).select(
        "game_id", "player", F.struct(*(F.col(s).cast("int").alias(s) for s in STATS)).alias("logged"))

    pairs = F.array(*(F.struct(F.lit(s).alias("stat"), F.col(f"live.{s}").alias("live"), F.col(f"logged.{s}").alias("logged")) for s in STATS))
    rows = live.join(logged, ["game_id", "player"], "full").select("game_id", "player", F.inline(pairs))
    status = (F.when(F.col("logged").isNull(), "live_only").when(F.col("live").isNull(), "log_only")
              .when(F.col("live") == F.col("logged"), "equal").otherwise("differs"))
    return rows.where("live IS NOT NULL OR logged IS NOT NULL").join(days.select("game_id", "game_day"), "game_id").select(
        "game_id", "player", "stat", "game_day", "live", "logged", status.alias("status"))


def _whole_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{INT_TEXT}') THEN TRY_CAST(trim({c}) AS INTEGER) END"


# Reference SQL (DuckDB). Needs the `logs` CTE first; stats 14, 7, 8 and 3 of an athlete are pts, trb, ast and threes.
BOX_SCORE_RECONCILE_SQL = ALL_GAMES_CTE + ", " + BOXSCORE_CTES + f"""
, final AS (
  SELECT event_id AS game_id, (commence_time - INTERVAL 6 HOUR)::DATE AS game_day, h.team_code AS home, a.team_code AS away
  FROM game_events e LEFT JOIN teams h ON h.team_name = e.home_team LEFT JOIN teams a ON a.team_name = e.away_team
  WHERE (SELECT max(fetched_at) - INTERVAL 6 HOUR FROM live_box_payloads)::DATE > (commence_time - INTERVAL 6 HOUR)::DATE
    AND event_id IN (SELECT game_id FROM athletes)
),
newest AS (
  SELECT * FROM athletes QUALIFY dense_rank() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, payload_seq DESC) = 1
),
shown AS (
  SELECT n.game_id, coalesce(a.player, trim(n.player)) AS player, n.stats
  FROM newest n JOIN final USING (game_id) LEFT JOIN name_aliases a ON a.alias = trim(n.player)
  WHERE trim(n.player) NOT IN ('', '{UNKNOWN_PLAYER}')
  QUALIFY row_number() OVER (PARTITION BY n.game_id, coalesce(a.player, trim(n.player)) ORDER BY team_pos, athlete_pos) = 1
),
live AS (
  SELECT game_id, player, unnest(['pts', 'trb', 'ast', 'tpm']) AS stat, unnest([
    {_whole_sql("stats[14]")}, {_whole_sql("stats[7]")}, {_whole_sql("stats[8]")}, {_whole_sql("split_part(stats[3], '-', 1)")}]) AS live
  FROM shown
),
logged AS (
  SELECT f.game_id, g.player, unnest(['pts', 'trb', 'ast', 'tpm']) AS stat, unnest([g.pts, g.trb, g.ast, g.tpm]) AS logged
  FROM all_games g JOIN final f ON f.game_day = g.date AND ((g.team = f.home AND g.opp = f.away) OR (g.team = f.away AND g.opp = f.home))
)
SELECT game_id, player, stat, f.game_day, live, logged,
       CASE WHEN logged IS NULL THEN 'live_only' WHEN live IS NULL THEN 'log_only' WHEN live = logged THEN 'equal' ELSE 'differs' END AS status
FROM live FULL JOIN logged USING (game_id, player, stat) JOIN final f USING (game_id)
WHERE live IS NOT NULL OR logged IS NOT NULL"""
