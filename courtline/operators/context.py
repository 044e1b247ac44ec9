"""Game context: rosters, per-game player maps and position features.

A *game side* is one (date, team, opp) row: every real game has two. The
forecasting model describes a game by what the other players at each
position (guard, forward, centre) produced, for the player's own team
(`teammates_`) and the opposing team (`opponents_`).

Two routes give the same leave-one-out position sums:

* `position_totals` aggregates the logs once per (date, team, position) and
  subtracts the focal player's own value, so no per-player work repeats;
* `map_to_columns` reads the stored per-game player maps (`game_stat_maps`),
  which is what a consumer of that table does.

Every aggregation here is keyed by game side or team, whose groups are
bounded by a roster, so no key can collect an unbounded number of rows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.schemas import GAME_MAP_METRICS, POSITION_FIELDS, POSITIONS

GAME_SIDE = ["date", "team", "opp"]
# Box-score columns carried into the zero-filled roster rows.
ROSTER_STATS = ["pts", "trb", "ast", "tpm", "blk", "tov"]
SIDES = ["teammates", "opponents"]


def distinct_games(logs: DataFrame) -> DataFrame:
    """Distinct (date, team, opp) game sides of the logs."""
    return logs.select(*GAME_SIDE).distinct()


def team_rosters(logs: DataFrame) -> DataFrame:
    """Distinct (team, player) pairs of the logs."""
    return logs.select("team", "player").distinct()


def roster_arrays(logs: DataFrame) -> DataFrame:
    """(team, roster): every team's players in one sorted array."""
    return logs.where(F.col("team").isNotNull()).groupBy("team").agg(F.array_sort(F.collect_set("player")).alias("roster"))


def side_rosters(logs: DataFrame, rosters: DataFrame | None = None, stats=ROSTER_STATS) -> DataFrame:
    """One row per game side with both rosters as arrays, `teammates` and `opponents`.

    An element has a player and their stats on that date for that team, 0 without a row or value.
    `rosters` is a stored `roster_arrays`: its size is known then, so while it is small Spark
    hands it to every task and game sides are never dealt by their few teams.
    """
    rosters = roster_arrays(logs) if rosters is None else rosters
    values = F.struct(*[F.coalesce(F.col(s), F.lit(0)).cast("int").alias(s) for s in stats])
    played = logs.groupBy("date", "team").agg(F.map_from_entries(F.collect_list(F.struct("player", values))).alias("played"))
    nobody = F.array().cast(f"array<struct<player:string,{','.join(f'{s}:int' for s in stats)}>>")
    out = distinct_games(logs)
    for side, team in zip(SIDES, ("team", "opp")):
        def filled(player: Column) -> Column:
            own = F.try_element_at("_played", player)
            return F.struct(player.alias("player"), *[F.coalesce(own[s], F.lit(0)).alias(s) for s in stats])

        out = (out.join(played.toDF("date", team, "_played"), ["date", team], "left")
               .join(rosters.toDF(team, "_roster"), team, "left")
               .withColumn(side, F.coalesce(F.transform("_roster", filled), nobody)).drop("_played", "_roster"))
    return out


def roster_zero_fill(sides: DataFrame) -> DataFrame:
    """The players of `side_rosters` as rows: game side, side, player and stats."""
    def named(side: str) -> Column:
        return F.transform(side, lambda p: F.struct(F.lit(side).alias("side"), p.alias("p")))

    return sides.select(*GAME_SIDE, F.inline(F.concat(*map(named, SIDES)))).select(*GAME_SIDE, "side", "p.*")


def game_stat_maps(sides: DataFrame, metrics: dict = GAME_MAP_METRICS) -> DataFrame:
    """The players of `side_rosters` as player -> value maps per game side.

    One row per (date, team, opp) with `teammates_<metric>` (focal players
    included) and `opponents_<metric>` maps; an empty side is an empty map.
    All maps of a side have the same players in the same order.
    """
    def by_player(side: str, parts: list[str]) -> Column:
        return F.map_from_entries(F.transform(side, lambda p: F.struct(p["player"], reduce(add, (p[part] for part in parts)))))

    return sides.select(*GAME_SIDE, *[by_player(side, parts).alias(f"{side}_{metric}")
                                      for side in SIDES for metric, parts in metrics.items()])


def roster_contains(game_stats: DataFrame, players: DataFrame | None = None) -> DataFrame:
    """(player, date, team, opp) for every game side whose teammates map lists the player.

    `players` (a one-column table) limits the output to those players.
    """
    out = game_stats.select(F.explode(F.map_keys("teammates_points")).alias("player"), *GAME_SIDE)
    if players is not None:
        out = out.join(players.select("player").distinct(), "player", "left_semi")
    return out


def player_positions(profiles: DataFrame) -> DataFrame:
    """(player, pos) for players whose profile position is G, F or C."""
    return profiles.select("player", "pos").filter(F.col("pos").isin(*POSITIONS))


def _position_columns(fields=POSITION_FIELDS) -> list[str]:
    return [f"{side}_{metric}_{p}" for side, metric, _ in fields for p in POSITIONS]


POSITION_COLUMNS = _position_columns()


def _sums_by_position(rows: DataFrame, key: list[str], stats: list[str]) -> DataFrame:
    """Per key, `<stat>_<pos>` = sum of the stat over rows at that position (0 if none)."""
    aggs = [F.coalesce(F.sum(F.when(F.col("pos") == p, F.col(s))), F.lit(0)).cast("long")
            .alias(f"{s}_{p}") for s in stats for p in POSITIONS]
    return rows.groupBy(*key).agg(*aggs)


def _side_stats(side: str, fields) -> list[str]:
    return sorted({stat for s, _, stat in fields if s == side})


def team_sums(logs: DataFrame, positions: DataFrame, fields=POSITION_FIELDS) -> DataFrame:
    """What each team's players produced on each date, summed by position."""
    stats = sorted({stat for _, _, stat in fields})
    rows = logs.select("player", "date", "team", *stats).join(player_positions(positions), "player")
    return _sums_by_position(rows, ["date", "team"], stats)


def position_totals(logs: DataFrame, positions: DataFrame, fields=POSITION_FIELDS, sums: DataFrame | None = None,
                    players: DataFrame | None = None) -> DataFrame:
    """Per (player, date), position sums of the other players of both teams in that game.

    `positions` gives each player's position; players without G, F or C are
    left out as focal players and as contributors. The focal player's own
    value is subtracted from their own position on the teammates side.

    `players` (with a column `player`, no name twice) limits the focal players, not the
    contributors. `sums` is a stored `team_sums`: its size is known then, so while it is
    small Spark hands it to every task and no game row is shuffled.
    """
    team_stats, opp_stats = (_side_stats(side, fields) for side in SIDES)
    by_team = team_sums(logs, positions, fields) if sums is None else sums
    focal = logs if players is None else logs.join(players, "player", "left_semi")
    rows = focal.select("player", "date", "team", "opp", *team_stats).join(player_positions(positions), "player")
    mates = by_team.select("date", "team", *[F.col(f"{s}_{p}").alias(f"_t_{s}_{p}")
                                             for s in team_stats for p in POSITIONS])
    rivals = by_team.select("date", F.col("team").alias("opp"),
                            *[F.col(f"{s}_{p}").alias(f"_o_{s}_{p}")
                              for s in opp_stats for p in POSITIONS])
    # Plain equality: a row without a team (or opponent) has no teammates (or opponents).
    joined = rows.join(mates, ["date", "team"], "left").join(rivals, ["date", "opp"], "left")
    out = [F.col("player"), F.col("date"), F.col("team"), F.col("opp"), F.col("pos")]
    for side, metric, stat in fields:
        for p in POSITIONS:
            if side == "teammates":
                own = F.when(F.col("pos") == p, F.coalesce(F.col(stat), F.lit(0))).otherwise(0)
                value = F.coalesce(F.col(f"_t_{stat}_{p}") - own, F.lit(0))
            else:
                value = F.coalesce(F.col(f"_o_{stat}_{p}"), F.lit(0))
            out.append(value.cast("long").alias(f"{side}_{metric}_{p}"))
    return joined.select(*out)


def map_to_columns(game_stats: DataFrame, logs: DataFrame, positions: DataFrame,
                   fields=POSITION_FIELDS) -> DataFrame:
    """Leave-one-out position sums read from the per-game player maps.

    The maps of a game side are read together, their players' values summed by
    position, and the focal player's own teammates value is subtracted.
    Zero-filled entries add nothing. One row per (player, date) of the logs
    whose player has a G, F or C position.
    """
    pos = player_positions(positions)

    def players(side: str) -> Column:
        names = [f"{side}_{metric}" for s, metric, _ in fields if s == side]
        together = F.arrays_zip(F.map_keys(names[0]), *[F.map_values(n) for n in names])
        return F.transform(together, lambda e: F.struct(e["0"].alias("player"), *[
            (e[str(names.index(n) + 1)] if n in names else F.lit(0)).alias(f"_v_{n}") for n in (f"{s}_{m}" for s, m, _ in fields)]))

    sums = (game_stats.select(*GAME_SIDE, F.inline(F.concat(*map(players, SIDES)))).join(pos, "player").groupBy(*GAME_SIDE)
            .agg(*[F.sum(F.when(F.col("pos") == p, F.col(f"_v_{side}_{metric}")).otherwise(0)).alias(f"_s_{side}_{metric}_{p}")
                   for side, metric, _ in fields for p in POSITIONS]))
    focal = logs.select("player", *GAME_SIDE).join(pos, "player")
    own_maps = game_stats.select(*[F.col(c).alias(f"_g_{c}") for c in GAME_SIDE],
                                 *sorted({f"teammates_{m}" for s, m, _ in fields
                                          if s == "teammates"}))
    sums = sums.select(*[F.col(c).alias(f"_k_{c}") for c in GAME_SIDE],
                       *[c for c in sums.columns if c not in GAME_SIDE])

    def same_side(prefix: str):
        # The opponent may be unknown (NULL) on a game side; it still names one side.
        return ((F.col("date") == F.col(f"{prefix}date")) & (F.col("team") == F.col(f"{prefix}team"))
                & F.col("opp").eqNullSafe(F.col(f"{prefix}opp")))

    joined = (focal.join(own_maps, same_side("_g_"), "left")
              .join(sums, same_side("_k_"), "left"))
    out = [F.col("player"), F.col("date"), F.col("team"), F.col("opp"), F.col("pos")]
    for side, metric, _ in fields:
        for p in POSITIONS:
            total = F.coalesce(F.col(f"_s_{side}_{metric}_{p}"), F.lit(0))
            if side == "teammates":
                own_value = F.coalesce(F.try_element_at(F.col(f"teammates_{metric}"),
                                                        F.col("player")), F.lit(0))
                total = total - F.when(F.col("pos") == p, own_value).otherwise(0)
            out.append(total.cast("long").alias(f"{side}_{metric}_{p}"))
    return joined.select(*out)


def training_table(logs: DataFrame, totals: DataFrame, markets: list[str],
                   keys: DataFrame | None = None) -> DataFrame:
    """One training row per (player, date, market): features plus the market value as label.

    Logs are joined to the position totals on (player, date); rows whose
    label is NULL are dropped. `keys` (player, market) limits the rows to
    the keys that will be modelled, before any per-key work.
    """
    base = logs.select("player", "date", "opp", "hoa", "mp", "plus_minus", "days_since",
                       *markets)
    feats = totals.select("player", "date", *POSITION_COLUMNS)
    long = base.join(feats, ["player", "date"]).unpivot(
        ["player", "date", "opp", "hoa", "mp", "plus_minus", "days_since", *POSITION_COLUMNS],
        [F.col(m).cast("int").alias(m) for m in markets], "market", "label")
    if keys is not None:
        long = long.join(keys.select("player", "market").distinct(), ["player", "market"],
                         "left_semi")
    return long.filter(F.col("label").isNotNull())


# Reference SQL (DuckDB) over the cleaned logs of `cleaning.CLEAN_LOGS_CTE`.
DISTINCT_GAMES_SQL = "SELECT DISTINCT date, team, opp FROM logs"
TEAM_ROSTERS_SQL = "SELECT DISTINCT team, player FROM logs"

# Leave-one-out position sums, with positions from the profiles after overrides
# (`profiles.PROFILE_POSITIONS_CTE`).
POSITION_TOTALS_SQL = """
, placed AS (
  SELECT l.player, l.date, l.team, l.opp, p.pos, l.pts, l.blk
  FROM logs l JOIN profile_pos p USING (player) WHERE p.pos IN ('G', 'F', 'C')
)
SELECT a.player, a.date,
  (SELECT coalesce(sum(b.pts), 0) FROM placed b
    WHERE b.date = a.date AND b.team = a.team AND b.pos = 'G' AND b.player <> a.player)::BIGINT
    AS teammates_points_G,
  (SELECT coalesce(sum(b.pts), 0) FROM placed b
    WHERE b.date = a.date AND b.team = a.team AND b.pos = 'F' AND b.player <> a.player)::BIGINT
    AS teammates_points_F,
  (SELECT coalesce(sum(b.blk), 0) FROM placed b
    WHERE b.date = a.date AND b.team = a.opp AND b.pos = 'C')::BIGINT AS opponents_blocks_C
FROM placed a
"""

MAP_TO_COLUMNS_SQL = """
, placed AS (
  SELECT l.player, l.date, l.team, l.pts
  FROM logs l JOIN profile_pos p USING (player) WHERE p.pos IN ('G', 'F', 'C')
),
guards AS (
  SELECT l.player, l.date, l.team, p.pos, l.pts FROM logs l JOIN profile_pos p USING (player)
  WHERE p.pos = 'G'
)
SELECT a.player, a.date,
  (SELECT coalesce(sum(b.pts), 0) FROM guards b
    WHERE b.date = a.date AND b.team = a.team AND b.player <> a.player)::BIGINT
    AS teammates_points_G
FROM placed a
"""


# Zero-filled rosters of each game side (needs the `logs` CTE first).
_ZERO_FILLED = ", ".join(f"coalesce(l.{c}, 0)::INTEGER AS {c}" for c in ROSTER_STATS)
ROSTER_ZERO_FILL_CTES = f""", games AS (SELECT DISTINCT date, team, opp FROM logs),
rosters AS (SELECT DISTINCT team, player FROM logs),
sides AS (
  SELECT g.date, g.team, g.opp, 'teammates' AS side, r.player, g.team AS stat_team
  FROM games g JOIN rosters r ON r.team = g.team
  UNION ALL
  SELECT g.date, g.team, g.opp, 'opponents' AS side, r.player, g.opp AS stat_team
  FROM games g JOIN rosters r ON r.team = g.opp
),
zero_filled AS (
  SELECT s.date, s.team, s.opp, s.side, s.player, {_ZERO_FILLED}
  FROM sides s LEFT JOIN logs l ON l.date = s.date AND l.team = s.stat_team AND l.player = s.player
)
"""
ROSTER_ZERO_FILL_SQL = ROSTER_ZERO_FILL_CTES + "SELECT * FROM zero_filled"
ROSTER_CONTAINS_SQL = (ROSTER_ZERO_FILL_CTES
                       + "SELECT player, date, team, opp FROM zero_filled WHERE side = 'teammates'")


def _side_map_sql(side: str, value: str) -> str:
    entries = f"list({{'k': player, 'v': {value}}} ORDER BY player) FILTER (WHERE side = '{side}')"
    return f"coalesce(map_from_entries({entries}), MAP {{}})"


GAME_STAT_MAPS_SQL = ROSTER_ZERO_FILL_CTES + f"""
SELECT date, team, opp, {_side_map_sql('teammates', 'pts')} AS teammates_points,
       {_side_map_sql('opponents', 'blk')} AS opponents_blocks
FROM zero_filled GROUP BY date, team, opp
"""
