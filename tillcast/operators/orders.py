"""Candidate ARIMA orders: the grid, its labels, and picking a series' winner from scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast import SERIES_KEYS

LABEL = r"^ARIMA\(([0-9]+),([0-9]+),([0-9]+)\)$"


def order_grid(series: DataFrame, keys=SERIES_KEYS, p: int = 10, d: int = 1, q: int = 10) -> DataFrame:
    """Every (p, d, q) up to the given limits for every series; q varies fastest.

    With the default limits a series has 242 candidates and candidate_id = 22p + 11d + q.
    """
    ids = F.sequence(F.lit(0), F.lit((p + 1) * (d + 1) * (q + 1) - 1))
    number = F.col("candidate_id")
    return series.select(*keys, F.explode(ids).alias("candidate_id")).select(
        *keys, "candidate_id",
        F.floor(number / ((d + 1) * (q + 1))).cast("int").alias("p"),
        (F.floor(number / (q + 1)) % (d + 1)).cast("int").alias("d"),
        (number % (q + 1)).cast("int").alias("q"))


def order_label() -> Column:
    """The label of the columns p, d and q, such as ``ARIMA(0,1,0)``."""
    return F.concat(F.lit("ARIMA("), F.concat_ws(",", "p", "d", "q"), F.lit(")"))


def order_from_label(label: Column) -> list[Column]:
    """Columns p, d and q read back from a label; null for any other text."""
    return [F.when(label.rlike(LABEL), F.regexp_extract(label, LABEL, i + 1)).cast("int").alias(name)
            for i, name in enumerate("pdq")]


def select_best_order(scores: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Winning order per series: lowest MAE among 'ok' candidates, ties to the lower id.

    Failed candidates (NULL mae) are excluded before ``min_by``, where a NULL
    inside the ordering struct would otherwise sort first.
    """
    ok = F.col("status") == "ok"
    best = F.min_by(
        F.when(ok, F.struct("candidate_id", "p", "d", "q", "mae")),
        F.when(ok, F.struct("mae", "candidate_id")),
    )
    agg = scores.groupBy(*keys).agg(best.alias("b"))
    return agg.select(
        *keys, "b.candidate_id", "b.p", "b.d", "b.q", "b.mae",
        F.when(F.col("b").isNull(), "no_candidate").otherwise("ok").alias("status"),
    )
