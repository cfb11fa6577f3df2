"""Shared preparation: raw feed -> clean sales -> daily totals -> dense series.

Each function takes the folder holding the tables and returns a lazy
DataFrame; Spark plans the whole chain together with what consumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import sales as S
from tillcast.operators import series as R
from tillcast.session import work_dir
from tillcast.sources.tables import read_feed


def sales(spark: SparkSession, base: str, dealt: bool = False) -> DataFrame:
    return S.clean_sales(read_feed(spark, base), dealt)


def daily(spark: SparkSession, base: str) -> DataFrame:
    return S.feed_daily_totals(read_feed(spark, base))


def dense(spark: SparkSession, base: str, policy: str = "zero") -> DataFrame:
    """Dense daily series per (store_id, category) under a gap policy, with first_ds/last_ds."""
    return R.dense_series(daily(spark, base), policy)


def business_daily(spark: SparkSession, base: str) -> DataFrame:
    """The whole business as one sparse daily series (no keys)."""
    return S.add_up(daily(spark, base), keys=[])


def saved(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a job's table to a new folder, `path` or one of the shared checkpoint folder, and read it back."""
    path = path or work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
