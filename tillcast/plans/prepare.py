"""Data preparation jobs: each takes (spark, folder of tables) and returns a DataFrame.

These are the views a forecaster inspects before and around modelling: clean
sales, rejected rows, daily totals, series bounds, dense series under both gap
policies, splits, features and baseline scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import SERIES_KEYS as K
from tillcast.functions.dates import normalize_date_separators as _norm
from tillcast.functions.dates import parse_mixed_dates as _parse
from tillcast.operators import features as FE
from tillcast.operators import naive as NV
from tillcast.operators import sales as S
from tillcast.operators import series as R
from tillcast.operators import splits as SP
from tillcast.plans import prep
from tillcast.session import work_dir
from tillcast.sources import sales_table
from tillcast.sources.tables import read_feed, read_table


def ingest_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean sales table and return it; `transactions_quarantine` lists the rejected rows."""
    return prep.saved(S.ingest_transactions(read_feed(spark, base)), "sales")


def upsert_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Merge all feed batches into a sales table, one row per transaction."""
    table = work_dir(spark, "sales-table")
    sales_table.apply_batches(read_feed(spark, base), table, load=0)
    return sales_table.read_sales(spark, table)


def suspect_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Sales of 20 times their category's typical amount or more, with their day's totals."""
    return S.suspect_amounts(prep.sales(spark, base, dealt=True))


def transactions_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return S.transactions_quarantine(read_feed(spark, base))


def normalize_date_separators(spark: SparkSession, base: str) -> DataFrame:
    texts = S.distinct_date_texts(read_feed(spark, base))
    return texts.select("raw_date", _norm("raw_date").alias("normalized"))


def parse_mixed_dates(spark: SparkSession, base: str) -> DataFrame:
    texts = S.distinct_date_texts(read_feed(spark, base))
    return texts.select("raw_date", _parse("raw_date").alias("parsed"))


def daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return prep.daily(spark, base)


def daily_totals_by_level(spark: SparkSession, base: str) -> DataFrame:
    return S.daily_totals_by_level(prep.daily(spark, base))


def series_bounds(spark: SparkSession, base: str) -> DataFrame:
    return R.series_bounds(prep.daily(spark, base)).select(
        *K, "first_ds", "last_ds", "n_days", "n_sales", "span_days")


def date_spine(spark: SparkSession, base: str) -> DataFrame:
    return R.date_spine(prep.daily(spark, base))


def densify_daily(spark: SparkSession, base: str) -> DataFrame:
    return R.densify_daily(prep.daily(spark, base))


def fill_zero(spark: SparkSession, base: str) -> DataFrame:
    return R.fill_zero(prep.daily(spark, base))


def interpolate_linear(spark: SparkSession, base: str) -> DataFrame:
    return R.interpolate_linear(prep.daily(spark, base))


def order_series(spark: SparkSession, base: str) -> DataFrame:
    return R.order_series(prep.daily(spark, base))


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    return SP.holdout_split(R.series_bounds(prep.daily(spark, base)))


def validation_split(spark: SparkSession, base: str) -> DataFrame:
    return SP.validation_split(prep.dense(spark, base, "zero"))


def training_window(spark: SparkSession, base: str) -> DataFrame:
    return SP.training_windows(prep.dense(spark, base, "zero"))


def recent_days(spark: SparkSession, base: str) -> DataFrame:
    return SP.recent_days(prep.dense(spark, base, "zero"))


def tail_rows(spark: SparkSession, base: str) -> DataFrame:
    return SP.tail_rows(prep.dense(spark, base, "zero"))


def transactions_overview(spark: SparkSession, base: str) -> DataFrame:
    """Write the zero-filled daily series, each day labelled train or test, and return it."""
    d = SP.with_split(prep.dense(spark, base, "zero"))
    return prep.saved(d.select(*K, "ds", "y", "is_gap", "split"), "overview")


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    return FE.calendar_features(R.date_spine(prep.daily(spark, base)))


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    return FE.lag_features(prep.dense(spark, base, "linear"), 7)


def lagged_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    return FE.lagged_feature_matrix(prep.dense(spark, base, "linear"), 7)


def lag_state(spark: SparkSession, base: str) -> DataFrame:
    return FE.lag_state(prep.dense(spark, base, "linear"), 7)


def future_calendar(spark: SparkSession, base: str) -> DataFrame:
    return FE.future_calendar(R.series_bounds(prep.daily(spark, base)), 30)


def holdout_naive_scores(spark: SparkSession, base: str) -> DataFrame:
    return NV.holdout_naive_scores(prep.dense(spark, base, "zero"))


def rolling_naive_backtest(spark: SparkSession, base: str) -> DataFrame:
    return NV.rolling_naive_backtest(prep.dense(spark, base, "zero"))


def store_series_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Series bounds with their store's attributes; active = open and recently selling."""
    b = R.series_bounds(prep.daily(spark, base))
    stores = read_table(spark, base, "stores").select(
        "store_id", "store_code", "store_format", "opened_on", "closed_on")
    # The latest sale date of all series, as a scalar subquery evaluated once.
    latest = b.select(F.max("last_ds")).scalar()
    # stores is a fixed-size dimension (one row per store), so broadcasting it is bounded.
    j = b.join(F.broadcast(stores), "store_id", "left")
    return j.select(
        *K, "first_ds", "last_ds", "n_days", "store_code", "store_format", "opened_on",
        "closed_on",
        (F.col("closed_on").isNull()
         & (F.col("last_ds") >= F.date_sub(latest, 7))).alias("active"),
    )
