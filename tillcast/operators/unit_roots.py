"""How often a daily series must be differenced before a stationary model fits it.

Ordinary differences come from repeated KPSS tests, whose null hypothesis is a stationary series.
The seasonal difference comes from the OCSB test, whose null hypothesis is a weekly random walk.
Both work on sums over each series' days, so a series passes a single window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tillcast import SERIES_KEYS
from tillcast.operators.series import series_window
from tillcast.session import ship_package

#: 5% critical values of the KPSS test around a level, and of the OCSB test for seven seasons.
KPSS_CRITICAL, OCSB_CRITICAL = 0.463, -1.8452
#: Autocovariances that enter the long-run variance at most: 4 (n / 100) ** 0.25, reached at 8,100 days.
MOST_LAGS = 12
WEEK = 7


def _kpss(n: Column, squares: Column, lagged: list[Column], partial: Column) -> Column:
    """The statistic from the sums of squares, lagged products and squared partial sums of deviations."""
    lags = F.least(F.lit(MOST_LAGS), F.floor(4 * F.pow(n / 100, F.lit(0.25))))
    weighted = sum((F.when(s <= lags, (1 - s / (lags + 1)) * product).otherwise(0.0) for s, product in enumerate(lagged, 1)), F.lit(0.0))
    variance = (squares + 2 * weighted) / n
    return F.when(variance > 0, partial / (n * n * variance))


def differencing_order(dense: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series: n_days, the KPSS statistics of its values and of their differences, and the order 0 to 2.

    The order is the number of differences after which a test at 5% no longer rejects, or 2.  A
    constant series has no statistic and needs no difference.
    """
    days, whole = series_window(keys), Window.partitionBy(*keys)
    parts = dense.select(*keys, "ds", F.col("y").alias("y0"), (F.col("y") - F.lag("y").over(days)).alias("y1"))
    parts = parts.select(*keys, "ds", *[(F.col(f"y{d}") - F.avg(f"y{d}").over(whole)).alias(f"e{d}") for d in (0, 1)])
    columns, sums = [], [F.count("e0").alias("n0"), F.count("e1").alias("n1")]
    for d in (0, 1):
        e = F.col(f"e{d}")
        columns += [F.sum(e).over(days.rowsBetween(Window.unboundedPreceding, 0)).alias(f"partial{d}"),
                    *[(e * F.lag(e, s).over(days)).alias(f"p{d}_{s}") for s in range(1, MOST_LAGS + 1)]]
        sums += [F.sum(e * e).alias(f"squares{d}"), F.sum(F.when(e.isNotNull(), F.pow(f"partial{d}", F.lit(2)))).alias(f"partial{d}"),
                 *[F.coalesce(F.sum(f"p{d}_{s}"), F.lit(0.0)).alias(f"p{d}_{s}") for s in range(1, MOST_LAGS + 1)]]
    totals = parts.select("*", *columns).groupBy(*keys).agg(*sums)
    tests = [_kpss(F.col(f"n{d}"), F.col(f"squares{d}"), [F.col(f"p{d}_{s}") for s in range(1, MOST_LAGS + 1)], F.col(f"partial{d}")) for d in (0, 1)]
    needed = [F.coalesce(F.col(f"kpss_{d}") > KPSS_CRITICAL, F.lit(False)) for d in (0, 1)]
    return totals.select(*keys, F.col("n0").alias("n_days"), *[test.alias(f"kpss_{d}") for d, test in enumerate(tests)]).withColumn(
        "d", F.when(~needed[0], 0).when(~needed[1], 1).otherwise(2))


@pandas_udf(StructType().add("coefficients", ArrayType(DoubleType())).add("t_values", ArrayType(DoubleType())))
def least_squares(products: pd.Series, n: pd.Series) -> pd.DataFrame:
    """Coefficients and t values of regressions given as sums of products.

    `products` lists the upper triangle of the matrix of all products, row by row, the regressors
    first and the outcome last.  Both are null where the regressors determine each other or too few
    rows are left.
    """
    out = []
    for sums, rows in zip(products, n, strict=True):
        size = int((np.sqrt(8 * len(sums) + 1) - 1) / 2)
        whole = np.zeros((size, size))
        whole[np.triu_indices(size)] = sums
        whole = whole + np.triu(whole, 1).T
        gram, moments = whole[:-1, :-1], whole[:-1, -1]
        scale = np.sqrt(np.diag(gram))
        free = rows - len(moments)
        if free <= 0 or not (scale > 0).all() or np.linalg.cond(gram / np.outer(scale, scale)) > 1e10:
            out.append((None, None))
            continue
        inverse = np.linalg.inv(gram / np.outer(scale, scale)) / np.outer(scale, scale)
        found = inverse @ moments
        error = max(0.0, whole[-1, -1] - found @ moments) / free
        spread = np.sqrt(error * np.diag(inverse))
        out.append((found.tolist(), (found / spread).tolist() if (spread > 0).all() else None))
    return pd.DataFrame(out, columns=["coefficients", "t_values"])


def seasonal_differencing_order(dense: DataFrame, lags: int = 3, keys=SERIES_KEYS) -> DataFrame:
    """Per series: n_days, the regression's coefficients, the OCSB statistic and the order 0 or 1.

    The twice differenced series (by a day and by a week) is regressed on yesterday's weekly
    difference, last week's daily difference and `lags` of its own past values.  The statistic is the
    t value of the second; above its critical value a weekly difference is needed.  A series too
    short or too regular for the regression has no statistic and needs none.
    """
    ship_package(dense.sparkSession)
    days = series_window(keys)
    daily = dense.select(*keys, "ds", (F.col("y") - F.lag("y", WEEK).over(days)).alias("weekly"), (F.col("y") - F.lag("y").over(days)).alias("daily"))
    both = daily.select("*", (F.col("weekly") - F.lag("weekly").over(days)).alias("both"))
    regressors = [F.lag("weekly").over(days), F.lag("daily", WEEK).over(days), *[F.lag("both", i).over(days) for i in range(1, lags + 1)]]
    names = [f"x{i}" for i in range(len(regressors))] + ["both"]
    rows = both.select(*keys, *[c.alias(name) for c, name in zip(regressors, names)], "both")
    full = F.lit(True)
    for name in names:
        full = full & F.col(name).isNotNull()
    products = F.array(*[F.coalesce(F.sum(F.when(full, F.col(a) * F.col(b))), F.lit(0.0)) for i, a in enumerate(names) for b in names[i:]])
    fitted = rows.groupBy(*keys).agg(F.count("*").alias("n_days"), F.count_if(full).alias("n"), products.alias("products")).select(
        *keys, "n_days", least_squares("products", "n").alias("fit"))
    return fitted.select(*keys, "n_days", "fit.coefficients", F.get("fit.t_values", F.lit(1)).alias("ocsb")).withColumn(
        "d", F.when(F.col("ocsb") > OCSB_CRITICAL, 1).otherwise(0))
