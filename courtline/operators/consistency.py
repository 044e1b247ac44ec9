"""Consistency ranking of players per market and the recent-hit screen of props.

Markets are unpivoted into rows so all eight are ranked by one aggregation
instead of eight queries. The coefficient of variation is computed from exact
integer sums (n, sum x, sum x^2), so its value, and therefore the ranking, does
not depend on the order in which partial sums are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.profiles import mean_2dp, mean_2dp_sql, newest_rows
from courtline.schemas import LINE_DROP, LINE_DROP_DEFAULT, MARKETS


def unpivot_markets(df: DataFrame, keep: list[str], markets=MARKETS) -> DataFrame:
    """One row per input row and market, with the market's value in `value`."""
    return df.unpivot(keep, [F.col(m).cast("long").alias(m) for m in markets], "market", "value")


def consistency_stats(logs: DataFrame, n: int = 20, min_minutes: float = 15.0,
                      markets=MARKETS) -> DataFrame:
    """Per (market, player, team) over each player's n newest games: mean, stddev, cv.

    Groups are split by team, so a traded player has a row per team. Groups
    with mean <= 0 or mean minutes <= `min_minutes` are dropped. The standard
    deviation is the sample one (NULL for one value); NULL values are skipped.
    """
    recent = newest_rows(logs, n).select("player", "team", "mp", *markets)
    long = unpivot_markets(recent, ["player", "team", "mp"], markets)
    sums = (long.groupBy("market", "player", "team")
            .agg(F.count("value").alias("n"),
                 F.sum("value").alias("s1"),
                 F.sum(F.col("value") * F.col("value")).alias("s2"),
                 F.avg("mp").alias("mean_mp")))
    mean = F.col("s1") / F.col("n")
    var = F.when(F.col("n") > 1,
                 (F.col("n") * F.col("s2") - F.col("s1") * F.col("s1"))
                 / (F.col("n") * (F.col("n") - 1)))
    # greatest() skips NULLs, so the one-value case is kept NULL explicitly.
    stddev = F.when(var.isNotNull(), F.sqrt(F.greatest(var, F.lit(0.0))))
    stats = sums.select("market", "player", "team", mean.alias("mean"),
                        stddev.alias("stddev"), "mean_mp")
    return (stats.filter((F.col("mean") > 0) & (F.col("mean_mp") > min_minutes))
            .select("market", "player", "team", "mean", "stddev",
                    (F.col("stddev") / F.col("mean")).alias("cv")))


CV_DP = 9


def most_consistent(stats: DataFrame, k: int = 400) -> DataFrame:
    """The k rows of lowest cv per market (NULL cv last, then player, team); `pos` is 1-based."""
    # Ranked on cv to 9 decimals: values equal in exact arithmetic can differ in their last
    # bits depending on how sums were combined, and must tie so the names decide.
    w = Window.partitionBy("market").orderBy(F.round("cv", CV_DP).asc_nulls_last(), "player", "team")
    return (stats.withColumn("pos", F.row_number().over(w))
            .filter(F.col("pos") <= k)
            .select("market", "pos", "player", "team", "cv"))


def consistency_rank(top: DataFrame) -> DataFrame:
    """0-based position of each player's first row in a market's list."""
    return (top.groupBy("market", "player")
            .agg((F.min("pos") - 1).cast("int").alias("rank")))


def lowered_line(market, line):
    """The prop line lowered by the market's screening margin."""
    drop = F.lit(LINE_DROP_DEFAULT)
    for m, d in LINE_DROP.items():
        drop = F.when(market == m, F.lit(d)).otherwise(drop)
    return line - drop


def recent_values(logs: DataFrame, n: int = 10, markets=MARKETS) -> DataFrame:
    """Per (player, market) the values of the n newest games (at most n entries)."""
    recent = newest_rows(logs, n).select("player", *markets)
    return (unpivot_markets(recent, ["player"], markets)
            .groupBy("player", "market")
            .agg(F.collect_list("value").alias("values")))


def hit_count(props: DataFrame, logs: DataFrame, n: int = 10,
              keys=("bookmaker", "game_id", "player", "market")) -> DataFrame:
    """For each prop, how many of the player's n newest games reached the lowered line.

    NULL values never count; a player without history has 0 hits.
    """
    lowered = lowered_line(F.col("market"), F.col("line"))
    p = props.select(*keys, lowered.alias("lowered"))
    hits = F.size(F.filter(F.coalesce("values", F.array()), lambda v: v >= F.col("lowered")))
    return (p.join(recent_values(logs, n), ["player", "market"], "left")
            .select(*keys, "lowered", hits.cast("int").alias("hits")))


def side_hit_count(props: DataFrame, logs: DataFrame, n: int = 10, mean_games: int = 15,
                   keys=("bookmaker", "game_id", "player", "market")) -> DataFrame:
    """For each prop, how many of the n newest games fell on the side the player's mean favours.

    `stat` is the player's mean over `mean_games` games. Below the lowered line it favours
    'under', and the games below that line are counted; otherwise, or without a mean, it is
    'over'. A prop without a line has no side and 0 hits. NULL values never count. Both sides
    are compared as decimals, so 1.10 is not below 1.5 - 0.4.
    """
    recent = newest_rows(logs, max(n, mean_games)).select("player", "rn", *MARKETS)
    values = unpivot_markets(recent, ["player", "rn"]).groupBy("player", "market").agg(
        F.collect_list(F.when(F.col("rn") <= n, F.col("value"))).alias("values"),
        mean_2dp(F.when(F.col("rn") <= mean_games, F.col("value"))).alias("stat"))
    p = props.select(*keys, lowered_line(F.col("market"), F.col("line")).alias("lowered"))
    limit = F.col("lowered").try_cast("decimal(18,4)")
    under = F.coalesce(F.col("stat") < limit, F.lit(False))
    hits = F.size(F.filter(F.coalesce("values", F.array()),
                           lambda v: F.when(under, v < limit).otherwise(v >= limit)))
    side = F.when(limit.isNotNull(), F.when(under, "under").otherwise("over"))
    return p.join(values, ["player", "market"], "left").select(
        *keys, "lowered", "stat", side.alias("side"), hits.cast("int").alias("hits"))


def eligible_props(valid: DataFrame, hits: DataFrame | None, top: DataFrame, injured: DataFrame,
                   banned: DataFrame, min_hits: int = 7) -> DataFrame:
    """Valid props on consistent, healthy, allowed players with at least `min_hits` recent hits.

    A player qualifies for a market when they have a row in that market's
    consistency list; anyone on the injury report (any status) or the ban
    list is left out. The 0-based consistency rank and the hits are attached.

    Without `hits`, `valid` must have a `hits` column of its own. Props that are not stored
    should come that way: joined with their hits, they would be built from the quotes twice.
    """
    keys = ["bookmaker", "game_id", "player", "market"]
    rank = consistency_rank(top)
    usable = valid.filter(F.col("reject_reason").isNull())
    if hits is None:
        counted = usable.filter(F.col("hits") >= min_hits).select(*keys, "hits").dropna(subset=keys)
    else:
        counted = usable.select(*keys).join(hits.filter(F.col("hits") >= min_hits).select(*keys, "hits"), keys)
    return (counted.join(rank, ["market", "player"])
            .join(injured.select("player").distinct(), "player", "left_anti")
            .join(banned.select("player").distinct(), "player", "left_anti")
            .select(*keys, "hits", "rank"))


# Reference SQL (DuckDB) over the cleaned logs of `cleaning.CLEAN_LOGS_CTE`.
CONSISTENCY_CTE = """
, recent AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player ORDER BY date DESC) AS rn
                 FROM logs) WHERE rn <= 20
),
long AS (
  SELECT player, team, mp, market, value::BIGINT AS value FROM recent
  UNPIVOT INCLUDE NULLS (value FOR market IN (pts, trb, ast, tpm, p_r, p_a, a_r, p_r_a))
),
stats AS (
  SELECT market, player, team, avg(value) AS mean, stddev_samp(value) AS stddev,
         stddev_samp(value) / avg(value) AS cv
  FROM long GROUP BY market, player, team
  HAVING avg(value) > 0 AND avg(mp) > 15
),
ranked AS (
  SELECT market, row_number() OVER (PARTITION BY market ORDER BY round(cv, 9) ASC NULLS LAST, player, team)
           AS pos, player, team, cv
  FROM stats
)
"""

CONSISTENCY_STATS_SQL = CONSISTENCY_CTE + "SELECT market, player, team, mean, stddev, cv FROM stats"
MOST_CONSISTENT_SQL = (CONSISTENCY_CTE
                       + "SELECT market, pos::INTEGER AS pos, player, team, cv FROM ranked"
                         " WHERE pos <= 400")
CONSISTENCY_RANK_SQL = (CONSISTENCY_CTE + "SELECT market, player, (min(pos) - 1)::INTEGER AS rank"
                        " FROM ranked WHERE pos <= 400 GROUP BY market, player")


# Needs the `logs` and `props` CTEs first (the cleaned logs and the prepared props).
_DROP_SQL = ("CASE market " + " ".join(f"WHEN '{m}' THEN {d}::DOUBLE" for m, d in LINE_DROP.items())
             + f" ELSE {LINE_DROP_DEFAULT}::DOUBLE END")
_VALUE_SQL = "CASE p.market " + " ".join(f"WHEN '{m}' THEN r.{m}" for m in MARKETS) + " END"
HIT_COUNT_CTES = f""", lowered AS (SELECT *, line - {_DROP_SQL} AS lowered FROM props),
last_ten AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player ORDER BY date DESC) AS rn FROM logs)
  WHERE rn <= 10
),
hits AS (
  SELECT p.bookmaker, p.game_id, p.player, p.market, p.lowered,
         count(CASE WHEN {_VALUE_SQL} >= p.lowered THEN 1 END)::INTEGER AS hits
  FROM lowered p LEFT JOIN last_ten r ON r.player = p.player
  GROUP BY p.bookmaker, p.game_id, p.player, p.market, p.lowered
)
"""
HIT_COUNT_SQL = HIT_COUNT_CTES + "SELECT * FROM hits"

# Needs the `logs` and `props` CTEs first.
_STAT_SQL = "CASE p.market " + " ".join(
    f"WHEN '{m}' THEN {mean_2dp_sql('r.' + m)}" for m in MARKETS) + " END"
SIDE_HIT_COUNT_SQL = f"""
, lowered AS (SELECT *, line - {_DROP_SQL} AS lowered FROM props),
newest AS (SELECT *, row_number() OVER (PARTITION BY player ORDER BY date DESC) AS rn FROM logs),
expected AS (
  SELECT p.bookmaker, p.game_id, p.player, p.market, p.lowered, {_STAT_SQL} AS stat,
         count(CASE WHEN r.rn <= 10 AND {_VALUE_SQL} >= p.lowered::DECIMAL(18,4) THEN 1 END) AS reached,
         count(CASE WHEN r.rn <= 10 AND {_VALUE_SQL} < p.lowered::DECIMAL(18,4) THEN 1 END) AS missed
  FROM lowered p LEFT JOIN newest r ON r.player = p.player AND r.rn <= 15
  GROUP BY p.bookmaker, p.game_id, p.player, p.market, p.lowered
)
SELECT bookmaker, game_id, player, market, lowered, stat,
       CASE WHEN lowered IS NULL THEN NULL WHEN stat < lowered::DECIMAL(18,4) THEN 'under' ELSE 'over' END AS side,
       (CASE WHEN stat < lowered::DECIMAL(18,4) THEN missed ELSE reached END)::INTEGER AS hits
FROM expected"""

# Needs the `logs`, `props`, `hits`, consistency `ranked` and `injury_report` CTEs first.
ELIGIBLE_PROPS_SQL = """
SELECT v.bookmaker, v.game_id, v.player, v.market, h.hits, r.rank
FROM props v
JOIN hits h ON h.bookmaker = v.bookmaker AND h.game_id = v.game_id AND h.player = v.player
  AND h.market = v.market
JOIN (SELECT market, player, (min(pos) - 1)::INTEGER AS rank FROM ranked WHERE pos <= 400
      GROUP BY market, player) r ON r.market = v.market AND r.player = v.player
WHERE v.player IS NOT NULL AND v.team IS NOT NULL AND v.opp IS NOT NULL AND v.market IS NOT NULL
  AND (v.over IS NOT NULL OR v.under IS NOT NULL)
  AND v.line IS NOT NULL AND NOT isnan(v.line) AND v.line <> 0
  AND h.hits >= 7
  AND NOT EXISTS (SELECT 1 FROM injury_report i WHERE i.player = v.player)
  AND NOT EXISTS (SELECT 1 FROM banned_players b WHERE b.player = v.player)
"""
