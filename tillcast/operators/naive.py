"""Closed-form baseline forecasts and their rolling-origin backtest.

Three baselines are scored from each origin: ``MEAN`` (mean of all training
days), ``LAST`` (last training value) and ``SEASONAL`` (the value 7 days
earlier, i.e. the last training week repeated).

Origin k's test window is the 7 days ending 7(k-1) days before the series'
last day; its training days are all earlier days.  Everything is computed in
one pass over one series window: running sums give the training mean at every
day, the last training day of each origin is a "boundary" row whose statistics
are carried forward to the test window with a running ``last(ignorenulls)``,
and ``lag(y, 7)`` is the seasonal forecast.  The final per-origin aggregate
groups by (series, k), which the series partitioning already satisfies, so
there is a single shuffle for the whole backtest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast import SERIES_KEYS
from tillcast.operators.series import series_window

METHODS = ["MEAN", "LAST", "SEASONAL"]


def _origin_rows(dense: DataFrame, keys, origins: int, test_days: int = 7) -> DataFrame:
    w = series_window(keys)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    j = F.date_diff("last_ds", "ds")
    idx = F.date_diff("ds", "first_ds")
    is_boundary = (j % test_days == 0) & (j >= test_days)
    running = dense.select(
        *keys, "ds", "y", "first_ds", "last_ds",
        (F.floor(j / test_days) + 1).cast("int").alias("k"),
        F.when(is_boundary, F.struct(
            (F.sum("y").over(w.rowsBetween(Window.unboundedPreceding, 0))
             / (idx + 1)).alias("mean"),
            F.col("y").alias("last"),
            (idx + 1).alias("n_train"),
        )).alias("boundary"),
        F.lag("y", test_days).over(w).alias("seasonal"),
    )
    carried = running.select(
        "*", F.last("boundary", ignorenulls=True).over(before).alias("train")
    )
    return carried.where(F.col("k") <= origins)


def _scores(rows: DataFrame, keys, min_train: int, skip: bool) -> DataFrame:
    n_train = F.first("train.n_train", ignorenulls=True)
    enough = F.coalesce(n_train >= min_train, F.lit(False))
    agg = rows.groupBy(*keys, "k").agg(
        F.min("ds").alias("cutoff"),
        enough.alias("enough"),
        F.avg(F.abs(F.col("y") - F.col("train.mean"))).alias("MEAN"),
        F.avg(F.abs(F.col("y") - F.col("train.last"))).alias("LAST"),
        F.avg(F.abs(F.col("y") - F.col("seasonal"))).alias("SEASONAL"),
    )
    if skip:
        agg = agg.where("enough")
    longer = agg.select(
        *keys, "k", "cutoff",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("method"),
                     F.when(F.col("enough"), F.col(m)).alias("mae"))
            for m in METHODS
        ])).alias("s"),
    )
    return longer.select(*keys, "k", "s.method", "cutoff", "s.mae")


def rolling_naive_backtest(dense: DataFrame, keys=SERIES_KEYS, origins: int = 8,
                           min_train: int = 28) -> DataFrame:
    """Baseline MAE per series, weekly origin k = 1..origins and method; short origins skipped."""
    return _scores(_origin_rows(dense, keys, origins), keys, min_train, skip=True)


def holdout_naive_scores(dense: DataFrame, keys=SERIES_KEYS, min_train: int = 7) -> DataFrame:
    """Baseline MAE on the 7-day holdout; NULL when the series has fewer than 7 training days."""
    s = _scores(_origin_rows(dense, keys, 1), keys, min_train, skip=False)
    return s.select(*keys, "method", "mae")
