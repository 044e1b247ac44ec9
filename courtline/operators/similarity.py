"""Similar-game search: forecast a stat from the player's games most like their games
against the coming opponent.

Per player, the 23 similarity columns are imputed (player mean, then 0),
min-max scaled within the player and multiplied by a recency weight, once
for all targets. A request (player, opponent, stat) takes the centroid of
the player's weighted rows against that opponent and ranks all the player's
games by Euclidean distance to it over the columns other than the target;
the forecast is the mean raw target of the 10 nearest games.

Every window is partitioned by player and a player has at most one game a
day, so window partitions stay bounded. Requests are deduplicated before
they meet the games, so the history is scanned once however many props
share a player. Each player's games and requests meet in one small group,
where the distances are computed for all requests together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.schemas import SIMILARITY_COLUMNS

RECENCY_RATE = 0.0025
SAMPLE_WEIGHT_RATE = 0.01
DISTANCE_DP = 9


def _whole(key: str = "player"):
    return Window.partitionBy(key)


def mean_impute(df: DataFrame, cols: list[str], key: str = "player") -> DataFrame:
    """NULLs become the key's mean of the non-NULL values, then 0; columns become doubles."""
    w = _whole(key)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"),
                                         F.avg(F.col(c).cast("double")).over(w), F.lit(0.0))
                           for c in cols})


def minmax_scale(df: DataFrame, cols: list[str], key: str = "player") -> DataFrame:
    """(x - min) / (max - min) within the key; a constant column gives 0."""
    w = _whole(key)
    out = {}
    for c in cols:
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        out[c] = F.coalesce(F.try_divide(F.col(c) - lo, hi - lo), F.lit(0.0))
    return df.withColumns(out)


def recency_weight(days_since: Column, latest_days: Column, rate: float = RECENCY_RATE) -> Column:
    """exp(rate * (days_since - latest)): 1 for the newest game, smaller for older ones."""
    return F.exp(F.lit(rate) * (days_since - latest_days))


def sample_weight(days_since: Column, rate: float = SAMPLE_WEIGHT_RATE) -> Column:
    """1 - exp(-rate * days_since): 0 at the epoch, negative before it, towards 1 after."""
    return -F.expm1(F.lit(-rate) * days_since)


def weighted_features(logs: DataFrame, cols=SIMILARITY_COLUMNS, key: str = "player",
                      rate: float = RECENCY_RATE) -> DataFrame:
    """Imputed, scaled and recency-weighted similarity columns per game row.

    Keeps key, date, opp and days_since; feature columns are named `f_<col>`
    and the raw columns are kept for the targets. Games are dealt by key before
    the features are added, so only the raw columns are shuffled, and once.
    """
    games = logs.select(key, "date", "opp", "days_since", *cols).repartition(key)
    base = games.select(key, "date", "opp", "days_since",
                        *[F.col(c).alias(f"f_{c}") for c in cols],
                        *[F.col(c).cast("double").alias(c) for c in cols])
    fcols = [f"f_{c}" for c in cols]
    scaled = minmax_scale(mean_impute(base, fcols, key), fcols, key)
    w = recency_weight(F.col("days_since"), F.max("days_since").over(_whole(key)), rate)
    return scaled.withColumns({c: F.col(c) * w for c in fcols})


def _games_type(spark_date: str) -> str:
    return f"player string, opp string, stat string, games array<struct<squares:double,date:{spark_date},game_opp:string,target:double>>"


def request_games(feats: DataFrame, requests: DataFrame, cols=SIMILARITY_COLUMNS, k: int | None = None) -> DataFrame:
    """One row per request with `games`: the player's games and their squared distances to the centroid.

    The games and the requests of a player meet once, so what is shuffled grows with the two tables
    and not with their pairs. With `k`, only games that can be among the k nearest after rounding are
    kept. Requests whose player never met the opponent have no games.
    """
    names = list(cols)

    def of_player(games: pa.Table, wanted: pa.Table) -> pa.Table:
        x, raw = (np.array([games[f"{kind}{c}"].to_numpy() for c in names], dtype=float).reshape(len(names), games.num_rows)
                  for kind in ("f_", ""))
        met = games["opp"].to_pylist()
        rows_of: dict[str, list[int]] = {}
        for i, o in enumerate(met):
            if o is not None:
                rows_of.setdefault(o, []).append(i)
        squares: dict[str, np.ndarray] = {}
        sizes, picked, totals, targets = [0], [], [], []
        for o, stat in zip(wanted["opp"].to_pylist(), wanted["stat"].to_pylist()):
            if o not in rows_of:
                sizes.append(0)
                continue
            if o not in squares:
                squares[o] = (x - x[:, rows_of[o]].mean(axis=1, keepdims=True)) ** 2
            total = np.zeros(games.num_rows)
            for c, part in zip(names, squares[o]):
                if c != stat:
                    total += part
            near = np.arange(games.num_rows)
            if k is not None and len(near) > k:
                distance = np.sqrt(total)
                near = np.nonzero(~(distance > np.partition(distance, k - 1)[k - 1] + 2 * 10.0 ** -DISTANCE_DP))[0]
            sizes.append(len(near))
            picked.append(near)
            totals.append(total[near])
            targets.append(raw[names.index(stat)][near] if stat in names else np.full(len(near), np.nan))
        at = pa.array(np.concatenate(picked) if picked else np.zeros(0, np.int64))
        values = [pa.array(np.concatenate(v) if v else np.zeros(0), from_pandas=True) for v in (totals, targets)]
        found = pa.StructArray.from_arrays(
            [values[0], *(games[c].combine_chunks().take(at) for c in ("date", "opp")), values[1]], ["squares", "date", "game_opp", "target"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), found)
        return pa.table([*(wanted[c] for c in ("player", "opp", "stat")), lists], ["player", "opp", "stat", "games"])

    games = feats.select("player", "date", "opp", *[f"f_{c}" for c in names], *names)
    # New columns: games and requests may both come from the same logs.
    asked = requests.select(*[F.col(c).alias(c) for c in ("player", "opp", "stat")]).distinct()
    return games.groupBy("player").cogroup(asked.groupBy("player")).applyInArrow(
        of_player, _games_type(feats.schema["date"].dataType.simpleString()))


def _distance(squares: Column) -> Column:
    return F.round(F.sqrt(squares), DISTANCE_DP)


def centroid_distance(logs: DataFrame, requests: DataFrame, cols=SIMILARITY_COLUMNS,
                      rate: float = RECENCY_RATE, feats: DataFrame | None = None, k: int | None = None) -> DataFrame:
    """Distance of every game of the player to the centroid of their games against `opp`.

    `requests` holds (player, opp, stat); `stat` is one of `cols` and is left
    out of the distance. Requests whose player never met the opponent get no
    rows. Distances are rounded to 9 decimals so that ranking does not depend
    on the last bits of the summation order. A caller that ranks the games may
    pass `k` to get only those that can be among the k nearest.

    Pass the weighted features as `feats` if they are at hand (from `weighted_features`); they
    are dealt by player already, so the search does not shuffle them again.
    """
    feats = weighted_features(logs, cols, rate=rate) if feats is None else feats
    return request_games(feats, requests, cols, k).select("player", "opp", "stat", F.inline("games")).select(
        "player", "opp", "stat", "date", "game_opp", _distance(F.col("squares")).alias("distance"), "target")


def nearest_games(distances: DataFrame, k: int = 10) -> DataFrame:
    """The k games of least distance per request; ties go to the older game."""
    w = Window.partitionBy("player", "opp", "stat").orderBy("distance", "date")
    return (distances.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def similar_game_forecast(logs: DataFrame, requests: DataFrame, k: int = 10,
                          cols=SIMILARITY_COLUMNS, feats: DataFrame | None = None) -> DataFrame:
    """Mean raw target over the k most similar games; NULL if the player never met `opp`."""
    feats = weighted_features(logs, cols) if feats is None else feats
    ranked = F.array_sort(F.transform("games", lambda g: F.struct(
        _distance(g.squares).alias("distance"), g.date.alias("date"), g.target.alias("target"))))
    near = request_games(feats, requests, cols, k).select("player", "opp", "stat", F.slice(ranked, 1, k).alias("near"))
    known = F.filter(F.transform("near", lambda g: g.target), lambda t: t.isNotNull())
    total = F.aggregate(known, F.lit(0.0), lambda a, t: a + t)
    return near.select("player", "opp", "stat", F.try_divide(total, F.size(known)).alias("forecast"),
                       F.nullif(F.size("near"), F.lit(0)).cast("long").alias("games"))


# Reference SQL (DuckDB) for the per-player transforms above, used to test them.
# Each needs the `logs` CTE of the cleaned game logs first.
def _imputed_sql(c: str) -> str:
    return f"coalesce({c}::DOUBLE, avg({c}::DOUBLE) OVER (PARTITION BY player), 0.0)"


def _scaled_sql(c: str) -> str:
    w = "OVER (PARTITION BY player)"
    return f"coalesce(({c} - min({c}) {w}) / nullif(max({c}) {w} - min({c}) {w}, 0), 0.0)"


MINMAX_SCALE_SQL = (f", imputed AS (SELECT player, date, {_imputed_sql('pts')} AS pts, "
                    f"{_imputed_sql('mp')} AS mp FROM logs)\n"
                    f"SELECT player, date, {_scaled_sql('pts')} AS pts, {_scaled_sql('mp')} AS mp "
                    "FROM imputed")
RECENCY_WEIGHT_SQL = (f"SELECT player, date, exp({RECENCY_RATE} * (days_since - max(days_since) "
                      "OVER (PARTITION BY player))) AS weight FROM logs")
SAMPLE_WEIGHT_SQL = (f"SELECT player, date, 1 - exp(-{SAMPLE_WEIGHT_RATE} * days_since) AS weight "
                     "FROM logs")
