"""The latest injury report: one row per listed player, and players grouped by team."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.odds import name_alias
from courtline.operators.ordering import sequence_number
from courtline.sources import feeds


def latest_report(payloads: DataFrame) -> DataFrame:
    """Elements of the newest parsable injury payload (greatest fetched_at, then payload_seq)."""
    parsable = payloads.filter(
        feeds.parse_array(F.col("body"), feeds.INJURY_BODY).isNotNull())
    newest = (parsable.groupBy().agg(F.max(F.struct("fetched_at", "payload_seq")).alias("_m"))
              .select(F.col("_m.payload_seq").alias("_latest")))
    chosen = payloads.join(F.broadcast(newest), F.col("payload_seq") == F.col("_latest"))
    return feeds.injury_feed_scan(chosen.drop("_latest"))


def injury_report_load(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per player of the latest report: team and status of their last entry.

    Names are mapped through the alias list; entries without a player are
    dropped. `seq` is the entry's 0-based position in the report.
    """
    rows = name_alias(latest_report(payloads), aliases).filter(F.col("player").isNotNull())
    return (rows.groupBy("player")
            .agg(F.max_by(F.struct("team", "status", "pos"), "pos").alias("e"))
            .select("player", "e.team", "e.status", F.col("e.pos").alias("seq")))


def injury_status(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Current status per player of the latest report."""
    return injury_report_load(payloads, aliases).select("player", "status")


def injuries_by_team(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per team of the latest report, its (player, status) entries in feed order."""
    rows = name_alias(latest_report(payloads), aliases).filter(F.col("team").isNotNull())
    entries = F.sort_array(F.collect_list(F.struct("pos", "player", "status")))
    return (rows.groupBy("team").agg(entries.alias("_e"))
            .select("team", F.transform("_e", lambda e: F.struct(
                e["player"].alias("player"), e["status"].alias("status"))).alias("entries")))


def injury_timeline(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every player's status history over all parsable reports, one row per spell.

    A spell is a longest run of consecutive reports that list the player with the same status
    (NULL equals NULL); a report's last entry for a player counts. It holds from the first
    report's fetch until that of the report after the run; `valid_to` is NULL while it lasts.
    Reports without entries end spells too. Entries without a player are dropped.
    """
    parsable = payloads.where(feeds.parse_array(F.col("body"), feeds.INJURY_BODY).isNotNull())
    reports = sequence_number(parsable.select("fetched_at", "payload_seq"), ["fetched_at", "payload_seq"], "report")
    listed = name_alias(feeds.injury_feed_scan(payloads), aliases).where(F.col("player").isNotNull())
    statuses = (listed.groupBy("player", "payload_seq").agg(F.max_by(F.struct("status"), "pos").alias("e"))
                .join(reports, "payload_seq").select("player", "report", "payload_seq", "fetched_at", "e.status"))
    history = Window.partitionBy("player").orderBy("report")
    goes_on = ((F.lag("report").over(history) == F.col("report") - 1)
               & F.lag("status").over(history).eqNullSafe(F.col("status")))
    spells = (statuses.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
              .withColumn("_spell", F.sum("_starts").over(history))
              .groupBy("player", "_spell", "status").agg(
                  F.min_by(F.struct("payload_seq", "fetched_at"), "report").alias("first"),
                  (F.max("report") + 1).alias("_next"), F.count(F.lit(1)).alias("reports")))
    after = reports.select(F.col("report").alias("_next"), F.col("fetched_at").alias("valid_to"))
    return spells.join(after, "_next", "left").select(
        "player", F.col("first.payload_seq").alias("from_seq"), "status",
        F.col("first.fetched_at").alias("valid_from"), "valid_to", "reports")


# Reference SQL (DuckDB) for the latest report, used to test the functions above.
LATEST_INJURY_CTES = feeds.INJURY_ELEMENTS_CTES + """,
_latest_injury AS (
  SELECT payload_seq FROM _injury_bodies ORDER BY fetched_at DESC NULLS LAST, payload_seq DESC LIMIT 1
),
latest_injuries AS (
  SELECT i.pos, coalesce(n.player, i.e.player) AS player, i.e.team AS team, i.e.status AS status
  FROM injury_elements i
  JOIN _latest_injury l ON l.payload_seq = i.payload_seq
  LEFT JOIN name_aliases n ON n.alias = i.e.player
),
injury_report AS (
  SELECT player, arg_max(team, pos) AS team, arg_max(status, pos) AS status, max(pos)::INTEGER AS seq
  FROM latest_injuries WHERE player IS NOT NULL GROUP BY player
)
"""
INJURY_REPORT_LOAD_SQL = "WITH " + LATEST_INJURY_CTES + "SELECT player, team, status, seq FROM injury_report"
INJURY_STATUS_SQL = "WITH " + LATEST_INJURY_CTES + "SELECT player, status FROM injury_report"
INJURIES_BY_TEAM_SQL = "WITH " + LATEST_INJURY_CTES + """
SELECT team, list({'player': player, 'status': status} ORDER BY pos, player, status) AS entries
FROM latest_injuries WHERE team IS NOT NULL GROUP BY team"""
INJURY_TIMELINE_SQL = "WITH " + feeds.INJURY_ELEMENTS_CTES + """,
reports AS (
  SELECT payload_seq, fetched_at, row_number() OVER (ORDER BY fetched_at, payload_seq) AS n,
         lead(fetched_at) OVER (ORDER BY fetched_at, payload_seq) AS next_at
  FROM _injury_bodies
),
named AS (
  SELECT i.payload_seq, i.pos, coalesce(a.player, i.e.player) AS player, i.e.status AS status
  FROM injury_elements i LEFT JOIN name_aliases a ON a.alias = i.e.player
),
statuses AS (
  SELECT n.player, n.status, r.*
  FROM named n JOIN reports r USING (payload_seq) WHERE n.player IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n.player, n.payload_seq ORDER BY n.pos DESC) = 1
),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY player, status ORDER BY n) AS run FROM statuses
)
SELECT player, first(payload_seq ORDER BY n) AS from_seq, status, min(fetched_at) AS valid_from,
       last(next_at ORDER BY n) AS valid_to, count(*) AS reports
FROM runs GROUP BY player, status, run"""
