"""Streaming jobs: each runs its stream over everything available and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast import SERIES_KEYS as K
from tillcast.operators.matching import same
from tillcast.operators.series import dense_series, fill_zero
from tillcast.operators.smoothing import smoothing_next
from tillcast.session import ship_package, work_dir
from tillcast.streaming import daily as SD


def maintain_daily_totals(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Take in what is new in the feed folder `base`; `root` holds tables and the checkpoint.

    Call it again with the same `root` to go on after a stop or when files have arrived.  Rows
    without a valid date go to `root`/quarantine.
    """
    ship_package(spark)
    SD.take_in(SD.read_feed_stream(spark, base), root)
    return SD.read_days(spark, root).select(*SD.DAY_KEYS, "y", "n_sales")


def streaming_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return maintain_daily_totals(spark, base, work_dir(spark, "stream-daily"))


def maintain_on_time_totals(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Per day, totals of the sales that arrived within two days after it ended, and the late ones' number.

    Rows that arrive later go to `root`/late.  A sale counts as on time if any copy of it was, so
    its first arrival decides, in whatever order a batch holds the copies.  A day's on-time totals
    are final once the feed has passed those two days; it is then added to `root`/closed, once.
    """
    ship_package(spark)
    SD.take_in(SD.read_feed_stream(spark, base), root)
    return SD.read_days(spark, root).select(
        *SD.DAY_KEYS, "y_on_time", F.col("n_sales_on_time").alias("n_on_time"),
        (F.col("n_sales") - F.col("n_sales_on_time")).alias("n_late"))


def streaming_on_time_totals(spark: SparkSession, base: str) -> DataFrame:
    return maintain_on_time_totals(spark, base, work_dir(spark, "stream-on-time"))


def refresh_forecasts(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Take in what is new in the feed and forecast the week after its last closed day for every series with one.

    A series is refitted on all its closed days whenever one more of them closes; others keep their
    forecast.  `root` holds the closed days, all forecasts and the checkpoint; call again with the same
    one to go on.  Returns the latest forecast of each series: closed_ds, ds, step and yhat.
    """
    ship_package(spark)

    def refit(closed: DataFrame, batch_id: int) -> None:
        days = spark.read.parquet(f"{root}/closed").where(F.col("batch") <= batch_id)
        touched = closed.select(*[F.col(k).alias(f"_{k}") for k in K]).distinct()
        series = days.join(touched, same(K, [f"_{k}" for k in K]), "left_semi").select(*K, "ds", "y")
        week = smoothing_next(dense_series(series))
        week.select(*K, F.date_sub("ds", F.col("step")).alias("closed_ds"), "ds", "step", "yhat").write.mode("overwrite").parquet(
            f"{root}/forecasts/batch={batch_id}")

    SD.take_in(SD.read_feed_stream(spark, base), root, refit)
    forecasts = spark.read.parquet(f"{root}/forecasts")
    latest = forecasts.groupBy(*K).agg(F.max("batch").alias("last"), F.collect_list(F.struct("batch", "closed_ds", "ds", "step", "yhat")).alias("all"))
    return latest.select(*K, F.explode(F.filter("all", lambda f: f["batch"] == F.col("last"))).alias("f")).select(
        *K, "f.closed_ds", "f.ds", "f.step", "f.yhat")


def streaming_forecast_refresh(spark: SparkSession, base: str) -> DataFrame:
    return refresh_forecasts(spark, base, work_dir(spark, "stream-forecasts"))


def streaming_rolling_week_totals(spark: SparkSession, base: str) -> DataFrame:
    """Trailing seven-day totals on every day of each series, from the streamed daily totals."""
    days = fill_zero(streaming_daily_totals(spark, base))
    week = Window.partitionBy(*K).orderBy("ds").rowsBetween(-6, 0)
    return days.select(*K, "ds", F.sum("y").over(week).alias("y7"), F.count_if(~F.col("is_gap")).over(week).cast("int").alias("n_days7"))
