"""Dense daily series: bounds, calendar spine, gap marking and gap filling.

A dense series has one row per day from its first to its last sale date.  It is
built in a single pass over the sparse totals: each observed day looks ahead
to the next observed day of its series (``lead`` over one window) and emits
itself plus the missing days up to it with ``posexplode(sequence(...))``.  No
spine-to-totals join is needed, and the same pass gives the linear
interpolation between the two observed neighbours.

All windows partition by the series keys; NULL keys form their own series.
A series holds at most one row per calendar day, so a window partition stays
small however large the feed grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast import SERIES_KEYS


def series_window(keys=SERIES_KEYS):
    return Window.partitionBy(*keys).orderBy("ds")


def series_bounds(daily: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """First and last sale date, sale-day count, sale count and day span per series."""
    agg = [F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"),
           F.count(F.lit(1)).alias("n_days")]
    if "n_sales" in daily.columns:
        agg.append(F.sum("n_sales").alias("n_sales"))
    return daily.groupBy(*keys).agg(*agg).withColumn(
        "span_days", (F.date_diff("last_ds", "first_ds") + 1).cast("int")
    )


def date_spine(daily: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Every calendar day between each series' first and last sale date, inclusive."""
    b = daily.groupBy(*keys).agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))
    return b.select(*keys, F.explode(F.sequence("first_ds", "last_ds")).alias("ds"))


def _expand(daily: DataFrame, keys, end: str | None = None) -> DataFrame:
    """Dense rows from sparse totals; with `end`, the last observed day is carried to that day."""
    w = series_window(keys)
    extra = [end] if end else []
    nxt = daily.select(
        *keys, "ds", "y", *extra,
        F.lead("ds").over(w).alias("next_ds"),
        F.lead("y").over(w).alias("next_y"),
        F.min("ds").over(Window.partitionBy(*keys)).alias("first_ds"),
        F.max("ds").over(Window.partitionBy(*keys)).alias("last_ds"),
    )
    # Days from this observed day up to (not including) the next observed day.
    tail = F.date_diff(end, "ds") + 1 if end else F.lit(1)
    span = F.coalesce(F.date_diff("next_ds", "ds"), tail)
    exploded = nxt.select(
        "*", F.posexplode(F.sequence(F.lit(0), span - 1)).alias("offset", "_v")
    )
    return exploded.select(
        *keys,
        F.date_add("ds", F.col("offset")).alias("ds"),
        F.when(F.col("offset") == 0, F.col("y")).alias("y"),
        (F.col("offset") > 0).alias("is_gap"),
        F.when((F.col("offset") == 0) | F.col("next_y").isNull(), F.col("y"))
        .otherwise(F.col("y") + (F.col("next_y") - F.col("y")) * F.col("offset") / span)
        .alias("y_linear"),
        "first_ds",
        F.col(end).alias("last_ds") if end else "last_ds",
    )


def densify_daily(daily: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Daily totals on each series' full day range; days without sales have y NULL, is_gap true."""
    return _expand(daily, keys).select(*keys, "ds", "y", "is_gap")


def fill_zero(daily: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Dense series with gap days set to 0 (the statistical models' gap policy)."""
    return _expand(daily, keys).select(
        *keys, "ds", F.coalesce("y", F.lit(0.0)).alias("y"), "is_gap"
    )


def interpolate_linear(daily: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Dense series with each gap on the straight line between its observed neighbours."""
    return _expand(daily, keys).select(*keys, "ds", F.col("y_linear").alias("y"), "is_gap")


def dense_series(daily: DataFrame, policy: str = "zero", keys=SERIES_KEYS,
                 end: str | None = None) -> DataFrame:
    """Dense series under a gap policy ('zero' or 'linear'), with each series' first and last day.

    With `end` (a column of `daily`), each series runs to that day: days after
    its last observed day are gaps, zero-filled or carrying the last value.
    """
    e = _expand(daily, keys, end)
    y = F.coalesce("y", F.lit(0.0)) if policy == "zero" else F.col("y_linear")
    return e.select(*keys, "ds", y.alias("y"), "is_gap", "first_ds", "last_ds")


def order_series(daily: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Number each series' days from 0 in date order; n is the series' day span.

    A dense series has no holes, so the index is the day distance from the
    first day and needs no sort.
    """
    b = series_bounds(daily, keys).select(*keys, "first_ds", "span_days")
    spine = b.select(
        *keys,
        F.posexplode(F.sequence(F.lit(0), F.col("span_days") - 1)).alias("idx", "_v"),
        "first_ds", "span_days",
    )
    return spine.select(
        *keys,
        F.date_add("first_ds", F.col("idx")).alias("ds"),
        F.col("idx").cast("int").alias("idx"),
        F.col("span_days").cast("int").alias("n"),
    )

