"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable, for each node of ``edges``.

    ``edges`` has two columns of ids; rows with a null are ignored.  Large-star and small-star
    steps alternate until nothing changes, which takes about the logarithm of the longest
    path.  Each node's smallest neighbour is found with map-side aggregation and written
    before it is joined, so that Spark can split the partition of a node with very many edges.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    pairs = keep(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where((a != b) & a.isNotNull() & b.isNotNull()).distinct())
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        both = pairs.union(pairs.select("v", "u"))
        low = keep(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        large = keep(both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = keep(large.groupBy("u").agg(F.min("v").alias("m")))
        pairs = keep(large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .union(low).distinct())
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(pairs.select("v", "v").distinct()))


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
