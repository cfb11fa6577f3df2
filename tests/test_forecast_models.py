"""Forecast models and the tests before them, against plain versions on made-up series."""

import datetime as dt
import math

import numpy as np
import pytest

from tillcast.operators import  unit_roots
from tillcast.operators.series import dense_series

START = dt.date(2023, 1, 2)
SCHEMA = "store_id long, category string, ds date, y double"


def daily(spark, series):
    """Daily totals of the given series; the second key is always null, which is a series like any other."""
    rows = [(i, None, START + dt.timedelta(days=t), float(v)) for i, values in enumerate(series) for t, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_kpss_matches_a_plain_version(spark):
    rng = np.random.default_rng(1)
    noise, walk = rng.normal(size=300), np.cumsum(rng.normal(size=300))
    series = [noise, walk, np.cumsum(walk), np.full(50, 3.0), [1.0], noise[:30] + 5]

    def plain(y):
        e, n = np.asarray(y) - np.mean(y), len(y)
        lags = int(4 * (n / 100) ** 0.25)
        variance = (e @ e + 2 * sum((1 - s / (lags + 1)) * (e[s:] @ e[:-s]) for s in range(1, lags + 1))) / n
        return (np.cumsum(e) ** 2).sum() / n ** 2 / variance

    got = {r.store_id: r for r in unit_roots.differencing_order(daily(spark, series)).collect()}
    assert [got[i].d for i in range(6)] == [0, 1, 2, 0, 0, 0]
    for i in (0, 1, 2, 5):
        assert got[i].kpss_0 == pytest.approx(plain(series[i])) and got[i].kpss_1 == pytest.approx(plain(np.diff(series[i])))
    assert got[3].kpss_0 is None and got[4].kpss_0 is None and got[4].n_days == 1


def test_seasonal_test_matches_numpy(spark):
    rng = np.random.default_rng(2)
    walk = rng.normal(size=420).reshape(-1, 7).cumsum(axis=0).ravel()  # each weekday wanders by itself
    steady = np.tile([5, 1, 1, 2, 3, 8, 9], 60) + rng.normal(size=420)
    series = [walk, steady, np.tile([1.0, 2, 3, 4, 5, 6, 7], 10), [1.0] * 5]
    got = {r.store_id: r for r in unit_roots.seasonal_differencing_order(daily(spark, series)).collect()}
    assert [got[i].d for i in range(4)] == [1, 0, 0, 0]
    for i in (0, 1):
        y = np.asarray(series[i])
        weekly, day = y[7:] - y[:-7], np.diff(y)
        both = np.diff(weekly)  # both[t] belongs to day t + 8
        t = np.arange(3, len(both))
        x = np.column_stack([weekly[t], day[t], both[t - 1], both[t - 2], both[t - 3]])
        assert got[i].coefficients == pytest.approx(np.linalg.lstsq(x, both[t], rcond=None)[0].tolist())
    assert got[2].ocsb is None and got[3].n_days == 5
