"""The rows with the highest inner products for each of many query vectors, exactly.

Rows are compared from the longest to the shortest.  A first round takes only the longest 64th and
gives every query a floor, the k-th best score so far.  In the second round, a query meets a band of
shorter rows only if its length times theirs can still reach that floor.

Within a task, an SVD turns the vectors so that few directions hold most of their length.  The sum
over these, plus the lengths of what is left of both vectors, bounds their inner product by
Cauchy-Schwarz; only pairs whose bound reaches the floor are multiplied in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import keep, small
from tillcast.session import ship_package

#: Numbers held by a block of rows or queries, rows compared at once, and the share of length in the leading directions.
BLOCK, CHUNK, LEADING = 1 << 19, 1024, 0.9
#: Shares of all rows that are longer than each band's shortest.
BANDS = (1 / 64, 1 / 8, 1 / 2)
NONE = np.iinfo(np.int64).min


def whole_vectors(values: pa.Array, scale: float) -> list[np.ndarray | None]:
    """``floor(scale * x)`` of each component; None for vectors that are null, empty or hold a null or non-finite number."""
    out = []
    for value in values:
        vector = np.array(value.values.to_numpy(zero_copy_only=False), float) if value.is_valid else np.empty(0)
        with np.errstate(over="ignore", invalid="ignore"):
            vector = np.floor(scale * vector)
        out.append(vector if len(vector) and np.isfinite(vector).all() else None)
    return out


def products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of all rows of two arrays of whole numbers, none beyond ``largest``; cut to 64 bits."""
    if largest < 2 ** 53:  # so is every sum on the way, whatever its order
        return (a @ b.T).astype(np.int64)
    if largest < 2 ** 62:
        return a.astype(np.int64) @ b.astype(np.int64).T
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, NONE + 1, np.iinfo(np.int64).max).astype(np.int64)


def best_products(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of query, id of row and score of the up to ``k`` best rows of each query that reach its ``floor``.

    Equal scores go to the smaller ids; a row never matches the query of its own id.
    """
    lengths = np.linalg.norm(rows, axis=1)
    order = np.argsort(-lengths, kind="stable")
    rows, row_ids, lengths = rows[order], row_ids[order], lengths[order]
    own = np.linalg.norm(queries, axis=1)
    strengths, directions = np.linalg.svd(rows, full_matrices=False)[1:]
    held = np.cumsum(strengths ** 2)
    lead = directions[:int(np.searchsorted(held, LEADING * held[-1])) + 1].T
    query_lead, row_lead = queries @ lead, rows @ lead
    query_rest, row_rest = (np.sqrt(np.maximum(0, n ** 2 - (part ** 2).sum(axis=1))) + 1e-6 * n for n, part in ((own, query_lead), (lengths, row_lead)))
    floor = floor.astype(np.int64).copy()
    best = (np.empty(0, np.int64),) * 3
    for at in range(0, len(rows), CHUNK):
        reach = own * lengths[at] * (1 + 1e-9) >= floor
        some = np.flatnonzero(reach)
        if not len(some):
            break  # later rows are no longer, and floors only rise
        to = at + CHUNK
        bound = query_lead[some] @ row_lead[at:to].T + np.outer(query_rest[some], row_rest[at:to])
        likely = bound + 1e-9 * np.outer(own[some], lengths[at:to]) >= floor[some, None]
        some, likely = some[likely.any(axis=1)], likely[likely.any(axis=1)]
        columns = np.flatnonzero(likely.any(axis=0))
        if not len(some):
            continue
        scores = products(queries[some], rows[at:to][columns], own[some].max() * lengths[at])
        scores[query_ids[some][:, None] == row_ids[at:to][columns]] = NONE
        if len(columns) > k:
            floor[some] = np.maximum(floor[some], np.partition(scores, -k, axis=1)[:, -k])
        i, j = np.nonzero((scores >= floor[some, None]) & (scores > NONE))
        best = tuple(np.concatenate(both) for both in zip(best, (some[i], row_ids[at:to][columns][j], scores[i, j]), strict=True))
        ranked = np.lexsort((best[1], -best[2], best[0]))
        best = tuple(part[ranked] for part in best)
        rank = np.arange(len(best[0])) - np.searchsorted(best[0], best[0])
        last = rank == k - 1
        floor[best[0][last]] = np.maximum(floor[best[0][last]], best[2][last])
        best = tuple(part[rank < k] for part in best)
    return best


def top_products(rows: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024.0, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, id and ``score`` of the ``k`` rows that score highest for each query.

    A score is the inner product of both vectors after each component became ``floor(scale * x)``, as
    a whole number.  Equal scores rank by id.  A query never matches rows of its own id.  Vectors that
    are null, empty or hold nulls or non-finite numbers take no part, nor do rows without an id, and
    vectors of different lengths never match.  Of rows that repeat an id one counts, the greatest.
    Scores beyond 64 bits are cut to its limits.
    """
    ship_package(rows.sparkSession)

    def convert(batches):
        for batch in batches:
            vectors = whole_vectors(batch.column("vector"), scale)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([None if v is None else len(v) for v in vectors], pa.int32()),
                pa.array([None if v is None else float(np.linalg.norm(v)) for v in vectors], pa.float64()),
                pa.array([None if v is None else v.tobytes() for v in vectors], pa.binary())], names=["id", "width", "length", "numbers"])

    def whole(df):
        plain = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id IS NOT NULL")
        found = plain.mapInArrow(convert, "id long, width int, length double, numbers binary").where("width IS NOT NULL")
        return found.groupBy("id").agg(F.max(F.struct("width", "length", "numbers")).alias("v")).select("id", "v.*")

    kept, asked = keep(whole(rows)), keep(whole(queries))
    cuts = small(keep(kept.groupBy("width").agg(F.percentile_approx("length", [1 - share for share in BANDS], 10_000).alias("cuts"))))
    band = F.size(F.filter("cuts", lambda cut: F.col("length") < cut))
    kept = keep(kept.join(cuts, "width").withColumn("band", band).drop("cuts"))
    per_block = F.greatest(F.lit(1), F.floor(BLOCK / F.col("width")))
    bands = keep(kept.groupBy("width", "band").agg(F.max("length").alias("longest"), F.ceil(F.count("*") / per_block).cast("int").alias("blocks")))
    groups = keep(asked.groupBy("width").agg(F.ceil(F.count("*") / per_block).cast("int").alias("groups")))

    def compare(table):
        side, ids = table.column("asked").to_numpy(zero_copy_only=False), table.column("id").to_numpy()
        vectors = np.frombuffer(b"".join(table.column("numbers").to_pylist())).reshape(len(ids), -1)
        if side.all() or not side.any():
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        floor = table.column("floor").to_numpy()[side]
        number, matches, scores = best_products(vectors[side], ids[side], floor, vectors[~side], ids[~side], k)
        return pa.table({"query_id": ids[side][number], "id": matches, "score": scores})

    def meet(asked, which):
        some = small(bands.where(which))
        tasks = asked.join(some, "width").where(F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("floor")).select(
            "width", F.pmod(F.xxhash64("id"), "groups").cast("int").alias("group"), "band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            F.lit(True).alias("asked"), "id", "numbers", "floor")
        others = kept.where(which).join(some.drop("longest"), ["width", "band"]).join(small(groups), "width").select(
            "width", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), "band", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"),
            F.lit(False), "id", "numbers", F.lit(0).cast("long"))
        found = tasks.union(others).groupBy("width", "group", "band", "block").applyInArrow(compare, "query_id long, id long, score long")
        return found

    def best(found):
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asked = asked.join(small(groups), "width")
    first = keep(best(meet(asked.withColumn("floor", F.lit(NONE)), "band = 0")))
    floors = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
    later = asked.join(floors, F.col("id") == F.col("query_id"), "left").drop("query_id").fillna(NONE, "floor")
    return best(first.drop("rank").union(meet(later, "band > 0"))).select("query_id", "rank", F.col("id").alias(id_col), "score")
