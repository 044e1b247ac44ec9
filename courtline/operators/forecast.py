"""Per-(player, market) forecasting models, fitted for all keys in one Spark job.

The data preparation stays in Spark: a seeded hash split into training and
held-out rows, z-scoring with the training rows' statistics, one-hot
encoding of the opponent over the key's training opponents, and the
held-out error. Only the fit itself leaves the JVM: rows are grouped by
key and each group is fitted by a small NumPy learner inside
`applyInPandas`, which returns predictions for the held-out and serving
rows. A key's rows are that player's games (at most one a day), so every
group is small and bounded, and Spark spreads the keys over the cluster.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.learners import Boosted, Forest, Perceptron
from courtline.operators.context import POSITION_COLUMNS

KEYS = ["player", "market"]
FEATURES = POSITION_COLUMNS + ["mp", "plus_minus"]
DEFAULT_SEED = 20231024


def holdout_split(rows: DataFrame, keys=KEYS, seed: int = DEFAULT_SEED,
                  order: str = "date") -> DataFrame:
    """Add `is_test`: exactly ceil(n / 5) of each key's n rows, chosen by a seeded hash."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys],
                          F.col(order).cast("string")))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(h, order))
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return rows.withColumn("is_test", rank <= F.floor((n + 4) / 5))


def standard_scale(rows: DataFrame, cols: list[str], keys=KEYS, known: Column | None = None) -> DataFrame:
    """Z-score `cols` of all rows per key with the mean and population sd of its `known` rows.

    Those are the training rows by default. A zero sd divides by 1.
    """
    known = ~F.col("is_test") if known is None else known
    of_key = Window.partitionBy(*keys)
    scaled = {}
    for c in cols:
        x = F.col(c).cast("double")
        mean, sd = (f(F.when(known, x)).over(of_key) for f in (F.avg, F.stddev_pop))
        scaled[f"{c}_z"] = (x - mean) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    return rows.withColumns(scaled)


def one_hot_opponent(rows: DataFrame, keys=KEYS) -> DataFrame:
    """`opp_vec`: the opponent one-hot over the key's sorted training opponents; unseen is all zeros."""
    met = F.sort_array(F.collect_set(F.when(~F.col("is_test"), F.col("opp"))).over(Window.partitionBy(*keys)))
    return (rows.withColumn("_opps", met)
            .withColumn("opp_vec", F.transform("_opps", lambda o: F.coalesce((o == F.col("opp")).cast("int"), F.lit(0))))
            .drop("_opps"))


def holdout_error(preds: DataFrame, keys=KEYS) -> DataFrame:
    """Per key, RMSE and MAE of held-out predictions; NULL without any."""
    test = preds.filter((F.col("role") == "test") & F.col("pred").isNotNull())
    e = F.col("pred") - F.col("label")
    errors = test.groupBy(*keys).agg(F.sqrt(F.avg(e * e)).alias("rmse"),
                                     F.avg(F.abs(e)).alias("mae"))
    return preds.select(*keys).distinct().join(errors, keys, "left")


# ---------------------------------------------------------------- grouped fit

LEARNERS: dict[str, Callable[..., object]] = {
    "boosted": lambda **kw: Boosted(**{"rounds": 20, "depth": 3, "rate": 0.1, "lam": 1.0, **kw}),
    "weighted_boosted": lambda **kw: Boosted(**{"rounds": 20, "depth": 3, "rate": 0.1,
                                                "lam": 0.0, **kw}),
    "forest": lambda **kw: Forest(**{"trees": 20, **kw}),
    "mlp": lambda **kw: Perceptron(**kw),
}


def _key_seed(seed: int, key_values) -> np.random.Generator:
    text = "|".join(str(v) for v in key_values).encode("utf-8")
    return np.random.default_rng([seed, zlib.crc32(text)])


def _fit_group(keys, learner: str, params: dict, seed: int, min_train: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[keys + ["role", "ref", "label"]].copy()
        out["pred"] = np.nan
        train = (pdf["role"] == "train").to_numpy()
        if train.sum() < min_train:
            return out
        x = np.stack(pdf["features"].to_numpy()).astype(float)
        if learner == "mlp":
            x = np.nan_to_num(x, nan=0.0)
        y = pdf["label"].to_numpy(dtype=float)
        w = pdf["weight"].to_numpy(dtype=float)
        rng = _key_seed(seed, [pdf[k].iloc[0] for k in keys])
        model = LEARNERS[learner](**params)
        model.fit(x[train], y[train], w[train], rng=rng)
        rest = ~train
        out.loc[rest, "pred"] = model.predict(x[rest])
        out.loc[train, "pred"] = np.nan
        return out
    return fit


def dealt_by_key(rows: DataFrame, keys=KEYS) -> DataFrame:
    """`rows` dealt by key for a grouped fit.

    A fit costs far more than its few rows suggest, so keys go to a fixed number
    of tasks that adaptive execution does not merge.
    """
    session = rows.sparkSession
    tasks = max(4 * session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, *keys)


def grouped_fit(rows: DataFrame, learner: str, params: dict | None = None, keys=KEYS,
                seed: int = DEFAULT_SEED, min_train: int = 2) -> DataFrame:
    """Fit one model per key on its 'train' rows; predict its 'test' and 'serve' rows.

    `rows` holds the keys, `role` ('train', 'test' or 'serve'), `ref` (a row
    reference returned as is), `features` (array<double>), `label` and
    `weight`. Keys with fewer than `min_train` training rows get NULL
    predictions. Returns keys, role, ref, label and `pred` for all rows. Rows
    that are dealt by key already (`dealt_by_key`) are not shuffled again.
    """
    schema = T.StructType([*[rows.schema[k] for k in keys],
                           T.StructField("role", T.StringType()),
                           T.StructField("ref", T.StringType()),
                           T.StructField("label", T.DoubleType()),
                           T.StructField("pred", T.DoubleType())])
    fit = _fit_group(list(keys), learner, params or {}, seed, min_train)
    return (rows.select(*keys, "role", "ref", "features", F.col("label").cast("double"),
                        F.col("weight").cast("double"))
            .groupBy(*keys).applyInPandas(fit, schema)
            .withColumn("pred", F.nanvl("pred", F.lit(None).cast("double"))))


def model_rows(training: DataFrame, serving: DataFrame, features=FEATURES, keys=KEYS,
               seed: int = DEFAULT_SEED, weight: str | None = None, scale_on_all: bool = False) -> DataFrame:
    """Training, held-out and serving rows with scaled features and the one-hot opponent.

    `training` holds keys, date, opp, `features` columns and `label`;
    `serving` keys, game_id, opp and the same feature columns. The opponent
    list uses the training rows only, and so does scaling unless `scale_on_all`
    adds the held-out ones. Both tables are dealt by key first, while their columns
    are still narrow; splitting, scaling and a grouped fit need no other shuffle.
    """
    split = holdout_split(dealt_by_key(training, keys), keys, seed)
    values = [F.col(c).cast("double").alias(c) for c in features]
    known = split.select(
        *keys, F.when(F.col("is_test"), "test").otherwise("train").alias("role"), F.col("date").cast("string").alias("ref"),
        F.col("label").cast("double").alias("label"), (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("weight"),
        "opp", "is_test", *values)
    asked = dealt_by_key(serving, keys).select(
        *keys, F.lit("serve").alias("role"), F.col("game_id").alias("ref"), F.lit(None).cast("double").alias("label"),
        F.lit(1.0).alias("weight"), "opp", F.lit(True).alias("is_test"), *values)
    rows = one_hot_opponent(standard_scale(known.unionByName(asked), features, keys, F.col("role") != "serve" if scale_on_all else None), keys)
    vector = F.concat(F.array(*[F.col(f"{c}_z") for c in features]), F.transform("opp_vec", lambda v: v.cast("double")))
    return rows.select(*keys, "role", "ref", vector.alias("features"), "label", "weight")


def forecasts(preds: DataFrame, error: str = "rmse", keys=KEYS) -> DataFrame:
    """(keys, game_id, predicted, error) from a grouped fit's serving and held-out rows."""
    errs = holdout_error(preds, keys)
    serve = preds.filter(F.col("role") == "serve").select(
        *keys, F.col("ref").alias("game_id"), F.col("pred").alias("predicted"))
    return serve.join(errs.select(*keys, F.col(error).alias("error")), keys, "left")


def round_half(c) -> F.Column:
    """Round to the nearest 0.5."""
    return F.round(c * 2) / 2
