"""The main rotation of each side of a prop's game: who plays the most minutes.

Mean minutes are computed per (team, player) once; each team keeps only its
top k + 1 players (a per-team group limit, applied before the shuffle), so
what is joined to the props is bounded by the number of teams, whatever
the number of props.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def team_minutes(logs: DataFrame, positions: DataFrame, k: int) -> DataFrame:
    """Per team, its k players of most mean minutes as a sorted array of (player, pos)."""
    means = logs.groupBy("team", "player").agg(F.avg("mp").alias("mean_mp"))
    w = Window.partitionBy("team").orderBy(F.col("mean_mp").desc_nulls_last(), "player")
    top = (means.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= k)
           .join(positions.select("player", "pos"), "player", "left"))
    return (top.groupBy("team")
            .agg(F.array_sort(F.collect_list(F.struct("rn", "player", "pos"))).alias("top")))


def top_rotation(props: DataFrame, logs: DataFrame, positions: DataFrame, k: int = 8) -> DataFrame:
    """Per (player, game_id) prop: top k teammates (the player excluded) and top k opponents.

    Minutes means are over all of a team's rows; ties go by player name.
    """
    top = team_minutes(logs, positions, k + 1)
    mates = top.select(F.col("team").alias("_mt"), F.col("top").alias("_mates"))
    rivals = top.select(F.col("team").alias("_ot"), F.col("top").alias("_rivals"))
    as_pairs = lambda arr: F.transform(arr, lambda e: F.struct(e["player"].alias("player"),
                                                                e["pos"].alias("pos")))
    empty = F.array().cast("array<struct<rn:int,player:string,pos:string>>")
    joined = (props.join(mates, F.col("team") == F.col("_mt"), "left")
              .join(rivals, F.col("opp") == F.col("_ot"), "left"))
    own = F.filter(F.coalesce("_mates", empty), lambda e: e["player"] != F.col("player"))
    return joined.select(
        "player", "game_id",
        as_pairs(F.slice(own, 1, k)).alias("teammates"),
        as_pairs(F.slice(F.coalesce("_rivals", empty), 1, k)).alias("opponents"))
