"""Mix sources to target weights with whole copies and Pareto order sampling.

Each source gets a share of all words by its weight, at most ``most_copies`` times what it
has; what it cannot take goes to the others by weight.  A source's target over its size is
the number of copies that its documents get on average.  The whole part is certain.  For the
rest, documents are ranked by random odds over inclusion odds and taken in that order until
the source's remaining words are filled, which draws a sample of fixed size with unequal
probabilities: preferred documents, by default longer ones, have higher inclusion odds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import keep, small

#: Ranks are counted in this many steps per source, so that only one step needs sorting.
STEPS = 4096
#: Times that the words still missing are filled with further documents that fit.
FILLS = 5


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Per source its ``source_size`` and ``target`` in words; sources in code-point order, null last.

    ``weights`` repeat along that order.  The table has one row per source, which the windows
    here put in order.
    """
    cycle = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    most, before = F.col("most"), (Window.unboundedPreceding, -1)
    by_limit = Window.orderBy("limit", "place")
    everything = Window.partitionBy()
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
            .withColumn("weight", cycle).withColumn("most", F.col("source_size") * float(most_copies))
            .withColumn("limit", most / F.col("weight"))
            # what a unit of weight gets if all sources with lower limits are full
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(by_limit.rowsBetween(*before)), F.lit(0.0)))
                        / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("limit"), F.struct("limit", "place", "level"))).over(everything)["level"])
            .select("source", "source_size", F.least(most, F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                preference_col: str | None = None) -> DataFrame:
    """One row per row of ``docs``: id, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    Beyond its certain copies, a document's inclusion odds grow with ``preference_col``; one whose
    preference is null, 0 or less gets no more than those.  Without that column the logarithm of the
    size is used, as longer texts have more context to learn from.  Null, empty and blank texts have size 0 and take nothing; null sources form one source.  The draw is a
    hash of id and ``seed``: reruns agree, and rows that repeat an id rank alike.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    liking = F.greatest(F.coalesce(F.col(preference_col).cast("double"), F.lit(0.0)), F.lit(0.0)) if preference_col else F.log1p(size)
    sizes = keep(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), liking.alias("liking")))
    targets = source_targets(sizes, weights, most_copies)
    liked = sizes.groupBy("source").agg(F.avg(F.when((F.col("size") > 0) & (F.col("liking") > 0), F.col("liking"))).alias("liked"))
    # tables of a row per source go to the documents, so that a source with very many stays spread out
    targets = small(keep(targets.alias("t").join(liked.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source"))).select("t.*", "liked")))

    chance = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    expected = F.when(F.col("size") > 0, F.least(F.lit(float(most_copies)), F.col("target") / F.nullif("source_size", F.lit(0)))).otherwise(0.0)
    part = F.col("expected") - F.col("copies")
    odds = part / (1 - part) * F.col("liking") / F.col("liked")
    drawn = (sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("id", "d.source", "size", "source_size", "target", "liking", "liked", F.coalesce(expected, F.lit(0.0)).alias("expected"), chance.alias("chance"))
             .withColumn("copies", F.floor("expected"))
             .withColumn("rank", F.when((part > 1e-9) & (F.col("liking") > 0), F.col("chance") / (1 - F.col("chance")) / odds)))
    drawn = keep(drawn.select("id", "source", "size", "source_size", "target", "copies", (F.col("rank") / (1 + F.col("rank"))).alias("rank")))
    for _ in range(FILLS):
        drawn = keep(_fill(drawn))
    return drawn.select(F.col("id").alias(id_col), "size", "source_size", "target", F.col("copies").cast("long").alias("copies"),
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def _fill(drawn: DataFrame) -> DataFrame:
    """Give one copy more to the lowest-ranked documents that fit into each source's missing words.

    A document that got its copy, or never had a chance of one, has a null rank.
    """
    missing = small(keep(drawn.groupBy("source").agg((F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("missing"))))
    open_ = F.col("rank").isNotNull() & (F.col("size") <= F.col("missing")) & (F.col("size") > 0)
    rows = (drawn.alias("d").join(missing.alias("m"), F.col("d.source").eqNullSafe(F.col("m.source"))).select("d.*", "missing")
            .withColumn("step", F.when(open_, F.floor(F.col("rank") * STEPS).cast("int"))))
    steps = rows.where("step IS NOT NULL").groupBy("source", "step").agg(F.sum("size").alias("words"), F.max("missing").alias("missing"))
    run = Window.partitionBy("source").orderBy("step")
    last = (steps.withColumn("until", F.sum("words").over(run)).where("until > missing")
            .groupBy("source").agg(F.min(F.struct("step", (F.col("until") - F.col("words")).alias("before"))).alias("last")))
    rows = rows.alias("r").join(small(keep(last)).alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")), "left").select("r.*", "last")
    whole = F.col("step").isNotNull() & (F.col("last").isNull() | (F.col("step") < F.col("last.step")))
    edge = F.coalesce(F.col("step") == F.col("last.step"), F.lit(False))
    run = Window.partitionBy("source").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.col("last.before") + F.sum("size").over(run) <= F.col("missing")
    kept = ["id", "source", "size", "source_size", "target"]
    sure = rows.where(~edge).withColumn("more", whole)
    near = rows.where(edge).withColumn("more", fits)
    return sure.union(near).select(*kept, (F.col("copies") + F.col("more").cast("int")).alias("copies"),
                                   F.when(~F.col("more"), F.col("rank")).alias("rank"))


def take_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that a mix takes, with all their columns and ``copies``, how often each is to be used."""
    mix = mix_sources(docs, weights, most_copies, id_col=id_col, **options)
    mix = small(keep(mix.groupBy(F.col(id_col).alias("_taken_id")).agg(F.max("copies").alias("copies")).where("copies > 0")))
    return (docs.join(mix, docs[id_col].eqNullSafe(mix["_taken_id"]))
            .select(*[docs[c] for c in docs.columns if c != "copies"], mix["copies"]))
