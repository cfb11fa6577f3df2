"""Hand-computed cases: date forms, a six-row ledger, calendar arithmetic."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tillcast.functions.dates import parse_mixed_dates
from tillcast.operators import naive as NV
from tillcast.operators import sales as S
from tillcast.operators import orders as O
from tillcast.operators import recursion as RC
from tillcast.operators import series as R

D = dt.date


def test_date_forms(spark):
    cases = {
        "8/23/2022": D(2022, 8, 23), "2022-08-23": D(2022, 8, 23),
        "2022-08-23 10:11:12": D(2022, 8, 23), " 2022-08-23 ": D(2022, 8, 23),
        "8/23/2022 10:11": D(2022, 8, 23), "07-03-2022": D(2022, 7, 3),
        "23-08-2022": D(2022, 8, 23), "2022/8/3": D(2022, 8, 3), "": None,
        "02-30-2022": None, "2023-02-29": None, "junk": None, "n/a": None, "2023-13-05": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "raw STRING")
    got = {r.raw: r.d for r in df.select("raw", parse_mixed_dates("raw").alias("d")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def _ledger(spark):
    # A made-up six-row ledger: two lines on 1 March, a NULL amount on 5 March.
    rows = [("3/1/2023", 10.0), ("03-01-2023", 20.0), ("2023-03-04", 60.0), ("3/5/2023", None),
            ("03-06-2023", 10.0), ("13-03-2023", 80.0)]
    df = spark.createDataFrame(rows, "date STRING, transaction_amount DOUBLE")
    sales = df.select(parse_mixed_dates("date").alias("sale_date"), "transaction_amount",
                      F.lit("x").alias("series"))
    return S.daily_totals(sales, keys=["series"])


def test_naive_backtest_uses_only_earlier_days(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(70)]
    df = spark.createDataFrame([("s", d, float(i % 7)) for i, d in enumerate(days)],
                               "series STRING, ds DATE, y DOUBLE")
    dense = R.dense_series(df, "zero", keys=["series"])
    rows = NV.rolling_naive_backtest(dense, keys=["series"]).collect()
    seasonal = [r for r in rows if r.method == "SEASONAL"]
    assert seasonal and all(r.mae == 0.0 for r in seasonal)
    assert {r.k for r in rows} == set(range(1, 7))


def test_order_grid_and_labels(spark):
    series = spark.createDataFrame([("s",)], "series STRING")
    grid = O.order_grid(series, ["series"]).withColumn("label", O.order_label())
    got = {r.candidate_id: r for r in grid.collect()}
    assert len(got) == 242
    assert [got[i].label for i in (0, 11, 241)] == ["ARIMA(0,0,0)", "ARIMA(0,1,0)", "ARIMA(10,1,10)"]
    back = grid.select("p", "d", "q", F.struct(*O.order_from_label(F.col("label"))).alias("back"))
    assert back.where("back.p <> p OR back.d <> d OR back.q <> q OR back.p IS NULL").count() == 0
    other = spark.createDataFrame([("SARIMA(1,0,0)",), (None,)], "label STRING")
    assert all(r.p is None for r in other.select(*O.order_from_label(F.col("label"))).collect())


def test_failed_candidate_never_wins(spark):
    rows = [("s", 0, 0, 0, 0, None, "failed"), ("s", 1, 0, 0, 1, 2.0, "ok"),
            ("s", 2, 0, 0, 2, 2.0, "ok"), ("s", 3, 0, 0, 3, 9.0, "ok"),
            ("t", 0, 0, 0, 0, None, "failed")]
    df = spark.createDataFrame(rows, "series STRING, candidate_id INT, p INT, d INT, q INT, "
                                     "mae DOUBLE, status STRING")
    got = {r.series: r for r in O.select_best_order(df, keys=["series"]).collect()}
    assert got["s"].candidate_id == 1 and got["s"].status == "ok"
    assert got["t"].candidate_id is None and got["t"].status == "no_candidate"


def test_linear_models_one_step_and_recursive(spark):
    state = spark.createDataFrame([("s", D(2024, 1, 7), [7.0, 6.0, 5.0, 4.0, 3.0, 2.0, 1.0])],
                                  "series STRING, last_ds DATE, state ARRAY<DOUBLE>")
    models = state.select("series", F.lit(0.0).alias("intercept"),
                          F.array(*[F.lit(v) for v in [0.0] * 6 + [1.0]]).alias("weights"))
    out = RC.forecast_recursive(models, state, keys=["series"], horizon=14).orderBy("step")
    assert [r.yhat for r in out.collect()] == [1, 2, 3, 4, 5, 6, 7] * 2
    lags = state.select("series", F.lit(D(2024, 1, 8)).alias("ds"), F.lit(9.0).alias("y"),
                        *[F.lit(float(i)).alias(f"lag_{i}") for i in range(1, 8)])
    half = models.withColumn("intercept", F.lit(1.0)).withColumn("weights", F.array(*[F.lit(0.5)] * 7))
    assert RC.predict_one_step(half, lags, keys=["series"]).first().yhat == 15.0


def test_approx_distinct_sales(spark):
    # made-up sales: a small group with copies, counted exactly, and one larger than a sketch
    small = spark.range(60).select((F.col("id") % 50).alias("txn_id"), F.lit(1).alias("store_id"), F.lit(D(2024, 1, 5)).alias("sale_date"))
    large = spark.range(400_000).select((F.col("id") % 300_000 + 1000).alias("txn_id"), F.lit(2), F.lit(D(2024, 2, 5)))
    undated = spark.range(5).select("id", F.lit(1), F.lit(None).cast("date"))
    got = {r.store_id: r for r in S.approx_distinct_sales(small.union(large).union(undated)).collect()}
    assert got[1].approx_sales == 50 and got[1].month == D(2024, 1, 1)
    assert abs(got[2].approx_sales - 300_000) < 6000
