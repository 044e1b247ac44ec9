"""Serving context of a prop: what both rosters are expected to produce.

For every matchup (team, opp) that has a prop, each player on either roster
gets a forecast per stat: the similar-game forecast against the other team,
else the player's profile average; players ruled out count 0 and
game-time decisions are discounted. Averaging those by position gives the
same 27 position features the model is trained on, and together with the
player's recent form they make one serving row per prop.

All of it is keyed by matchup or player, so the work grows with the number
of distinct matchups and rostered players, never with the number of props.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.context import POSITION_COLUMNS, player_positions
from courtline.schemas import POSITION_FIELDS, POSITIONS

TEAM_STATS = ["pts", "trb", "ast", "tov"]
OPPONENT_STATS = ["pts", "trb", "ast", "tov", "blk"]
# Injury statuses that rule a player out, and the discount of a game-time decision.
OUT_STATUSES = ["Out", "Out For Season"]
DOUBTFUL_STATUS = "Game Time Decision"
DOUBTFUL_FACTOR = 0.85


def matchup_rosters(matchups: DataFrame, teams_of_players: DataFrame,
                    team_stats=TEAM_STATS, opponent_stats=OPPONENT_STATS) -> DataFrame:
    """Forecast requests (team, opp, side, player, versus, stat) for both rosters.

    Players whose latest team is `team` are side 'teammates' facing `opp`;
    those of `opp` are side 'opponents' facing `team`.
    """
    m = matchups.select("team", "opp").distinct()
    roster = teams_of_players.select("player", F.col("team").alias("_roster"))
    own = (m.join(roster, F.col("team") == F.col("_roster"))
           .select("team", "opp", F.lit("teammates").alias("side"), "player",
                   F.col("opp").alias("versus"),
                   F.explode(F.array(*[F.lit(s) for s in team_stats])).alias("stat")))
    other = (m.join(roster, F.col("opp") == F.col("_roster"))
             .select("team", "opp", F.lit("opponents").alias("side"), "player",
                     F.col("team").alias("versus"),
                     F.explode(F.array(*[F.lit(s) for s in opponent_stats])).alias("stat")))
    return own.unionByName(other)


def injury_adjusted_forecast(requests: DataFrame, forecasts: DataFrame, profiles: DataFrame,
                             status: DataFrame) -> DataFrame:
    """Each request's forecast: similar-game value, else profile average; injuries applied.

    `forecasts` holds (player, opp, stat, forecast) with `opp` the team faced;
    `profiles` the `avg_<stat>` columns; `status` (player, status).
    """
    stats = sorted({r for r in ["pts", "trb", "ast", "tov", "blk", "tpm", "stl"]
                    if f"avg_{r}" in profiles.columns})
    avg = F.lit(None).cast("double")
    for s in stats:
        avg = F.when(F.col("stat") == s, F.col(f"avg_{s}").cast("double")).otherwise(avg)
    f = forecasts.select("player", F.col("opp").alias("versus"), "stat", "forecast")
    p = profiles.select("player", *[f"avg_{s}" for s in stats])
    st = status.select("player", F.col("status").alias("_status"))
    base = F.coalesce(F.col("forecast"), avg)
    value = (F.when(F.col("_status").isin(*OUT_STATUSES), F.lit(0.0))
             .when(F.col("_status") == DOUBTFUL_STATUS, base * DOUBTFUL_FACTOR)
             .otherwise(base))
    return (requests.join(f, ["player", "versus", "stat"], "left")
            .join(p, "player", "left")
            .join(st, "player", "left")
            .select("team", "opp", "side", "player", "versus", "stat",
                    F.col("forecast").alias("similar_forecast"),
                    F.col("_status").alias("status"), value.alias("value")))


def position_means(adjusted: DataFrame, positions: DataFrame, fields=POSITION_FIELDS) -> DataFrame:
    """Per matchup, the mean adjusted forecast by position for each field; empty is 0.

    Players without a G, F or C position are left out.
    """
    rows = adjusted.join(player_positions(positions), "player")
    aggs = []
    for side, metric, stat in fields:
        for p in POSITIONS:
            hit = (F.col("side") == side) & (F.col("stat") == stat) & (F.col("pos") == p)
            aggs.append(F.coalesce(F.avg(F.when(hit, F.col("value"))), F.lit(0.0))
                        .alias(f"{side}_{metric}_{p}"))
    return rows.groupBy("team", "opp").agg(*aggs)


def serving_features(props: DataFrame, means: DataFrame, form: DataFrame) -> DataFrame:
    """One feature row per prop: its matchup's position means, recent form, opp and hoa.

    Props whose matchup has no position means get zeros, as an empty
    position does.
    """
    m = means.select("team", "opp", *POSITION_COLUMNS)
    f = form.select("player", "mp", "plus_minus")
    out = props.join(m, ["team", "opp"], "left").join(f, "player", "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in POSITION_COLUMNS})


# Reference SQL (DuckDB) for matchup_rosters; needs the `logs`, `props` and
# `latest_team` CTEs first (see `odds.PROPS_CTES`).
def _roster_side_sql(side: str, roster_of: str, versus: str, stats: list[str]) -> str:
    values = ", ".join(f"('{s}')" for s in stats)
    return (f"SELECT m.team, m.opp, '{side}' AS side, t.player, m.{versus} AS versus, s.stat "
            f"FROM (SELECT DISTINCT team, opp FROM props) m "
            f"JOIN latest_team t ON t.team = m.{roster_of} CROSS JOIN (VALUES {values}) s(stat)")


MATCHUP_ROSTERS_SQL = (_roster_side_sql("teammates", "team", "opp", TEAM_STATS) + "\nUNION ALL\n"
                       + _roster_side_sql("opponents", "opp", "team", OPPONENT_STATS))
