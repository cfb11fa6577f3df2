"""Fitted smoothing models kept in a table, so that daily forecasts need no refit.

The first fit and every later update write a folder of their own, with the models that changed; the
latest day a model has taken in counts.  An update starts from the folders before its own, so one
that is repeated after a stop replaces what it had written, and days that arrive again change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import SERIES_KEYS
from tillcast.operators.smoothing import advance_models


def write_models(models: DataFrame, table: str, update: int = 0) -> None:
    """Write models as update number `update`, replacing only what that update wrote before."""
    models.write.mode("overwrite").parquet(f"{table}/update={update}")


def read_models(spark: SparkSession, table: str, before: int | None = None, keys=SERIES_KEYS) -> DataFrame:
    """The latest model of every series, from all updates or those `before` a number."""
    models = spark.read.parquet(table)
    if before is not None:
        models = models.where(F.col("update") < before)
    latest = F.max_by(F.struct("last_ds", "a", "g", "level", "effects"), F.struct("last_ds", "update"))
    return models.groupBy(*keys).agg(latest.alias("m")).select(*keys, "m.*")


def update_models(days: DataFrame, table: str, update: int, keys=SERIES_KEYS) -> None:
    """Carry the table's models forward by the new ones among `days`, as update number `update` (from 1)."""
    write_models(advance_models(read_models(days.sparkSession, table, update, keys), days, keys), table, update)
