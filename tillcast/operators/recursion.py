"""One-step and recursive prediction with per-series linear lag models, JVM-side.

A linear model row holds (keys, intercept, weights) with weights over
lag_1..lag_k.  One-step prediction is a join and a dot product.  Recursive
prediction folds over the steps with ``aggregate``: each step predicts from
the current lag state, then shifts the prediction in as the new lag_1, so
the whole horizon is computed inside one expression per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast import SERIES_KEYS


def _join(left: DataFrame, models: DataFrame, keys) -> DataFrame:
    m = models.select(*[F.col(k).alias(f"_m_{k}") for k in keys], "intercept", "weights")
    cond = [left[k].eqNullSafe(m[f"_m_{k}"]) for k in keys]
    return left.join(m, cond).drop(*[f"_m_{k}" for k in keys])


def _dot(weights, values):
    prods = F.zip_with(weights, values, lambda w, v: w * v)
    return F.aggregate(prods, F.lit(0.0), lambda a, b: a + b)


def predict_one_step(models: DataFrame, features: DataFrame, keys=SERIES_KEYS,
                     num_lags: int = 7) -> DataFrame:
    """yhat from each row's own actual lags (lag_1..lag_k columns), never from predictions."""
    j = _join(features, models, keys)
    lags = F.array(*[F.col(f"lag_{i}") for i in range(1, num_lags + 1)])
    return j.select(*keys, "ds", "y", (F.col("intercept") + _dot(F.col("weights"), lags)).alias("yhat"))


def forecast_recursive(models: DataFrame, state: DataFrame, keys=SERIES_KEYS, horizon: int = 30,
                       num_lags: int = 7) -> DataFrame:
    """Forecast `horizon` days past last_ds, feeding each prediction back as lag_1.

    `state` has (keys, last_ds, state) with the last values newest first; series
    with fewer than `num_lags` values are skipped.
    """
    j = _join(state.where(F.size("state") >= num_lags), models, keys)
    init = F.struct(F.slice("state", 1, num_lags).alias("s"),
                    F.array().cast("array<double>").alias("out"))

    def step(acc, _i):
        yhat = F.col("intercept") + _dot(F.col("weights"), acc["s"])
        return F.struct(
            F.concat(F.array(yhat), F.slice(acc["s"], 1, num_lags - 1)).alias("s"),
            F.concat(acc["out"], F.array(yhat)).alias("out"))

    folded = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)
    out = j.select(*keys, "last_ds", F.posexplode(folded["out"]).alias("pos", "yhat"))
    return out.select(*keys, F.date_add("last_ds", F.col("pos") + 1).alias("ds"),
                      (F.col("pos") + 1).cast("int").alias("step"), "yhat")
