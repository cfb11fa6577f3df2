"""Exact pairs of similar vectors by dual traversal of cover trees.

On unit vectors a cosine threshold is a distance.  The tree's top level is a set of pivots
chosen farthest first, as many as the largest label needs.  Each vector joins its nearest
pivot, and the cells become blocks of bounded size.  Two blocks meet in a task only if their
pivots are near enough for their radii; there, nested levels with halving radii prune pairs of
nodes by the same bound until single pairs are left, which are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.graph import connected_components
from tillcast.llm.tables import keep, lowest_hashes
from tillcast.session import ship_package

#: Vectors in a block, vectors per pivot in the largest label, most pivots, and vectors to choose them from.
BLOCK, PER_PIVOT, MOST_PIVOTS, SAMPLE = 1024, 4096, 512, 8192
#: Distances and cosines of float64 vectors are off by less than this.
SLACK = 1e-9


def unit_vectors(values: pa.Array) -> list[np.ndarray | None]:
    """Each list as a float64 vector of length 1; None for null, empty, zero and non-finite ones or those holding nulls."""
    out = []
    for value in values:
        vector = np.array(value.values.to_numpy(zero_copy_only=False), float) if value.is_valid else np.empty(0)
        with np.errstate(over="ignore", invalid="ignore"):
            largest = np.abs(vector).max(initial=0.0)
            vector = vector / largest if largest else vector  # keeps squares in range
            length = np.sqrt(vector @ vector)
        out.append(vector / length if np.isfinite(length) and length > 0 else None)
    return out


def farthest_first(points: np.ndarray, most: int, radius: float = 0.0) -> np.ndarray:
    """Numbers of unit vectors, each the farthest from those before, until all lie within ``radius`` of one."""
    chosen = [0]
    near = points @ points[0]  # the highest cosine with a chosen one tells the distance
    while len(chosen) < most and 2 - 2 * near.min() > max(radius ** 2, SLACK):
        chosen.append(int(near.argmin()))
        np.maximum(near, points @ points[chosen[-1]], out=near)
    return np.array(chosen)


class CoverTree:
    """Nested nodes over an array of points: centres, exact covering radii and children by level.

    The last level's nodes hold the points themselves, ``order[start:end]``.
    """

    def __init__(self, points: np.ndarray, smallest: float):
        self.points, self.levels = points, []
        nodes, radius = [np.arange(len(points))], 2.0
        while True:
            centres = np.array([node[0] for node in nodes])
            reach = np.array([np.linalg.norm(points[node] - points[node[0]], axis=1).max() for node in nodes])
            parts = [self._split(node, radius / 2) if r > smallest and len(node) > 8 else [node] for node, r in zip(nodes, reach, strict=True)]
            self.levels.append((centres, reach, np.concatenate(([0], np.cumsum([len(p) for p in parts])))))
            if all(len(p) == 1 for p in parts):
                break
            nodes, radius = [node for part in parts for node in part], radius / 2
        self.order = np.concatenate(nodes)
        self.starts = np.concatenate(([0], np.cumsum([len(node) for node in nodes])))

    def _split(self, node: np.ndarray, radius: float) -> list[np.ndarray]:
        own = self.points[node]
        centres = farthest_first(own, len(own), radius)
        nearest = (own @ own[centres].T).argmax(axis=1)
        nearest[centres] = np.arange(len(centres))
        return [np.concatenate(([node[c]], node[(nearest == i) & (np.arange(len(node)) != c)])) for i, c in enumerate(centres)]


def _children(numbers: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All children of the given nodes, with the place in ``numbers`` of each one's parent."""
    count = starts[numbers + 1] - starts[numbers]
    parent = np.repeat(np.arange(len(numbers)), count)
    return starts[numbers][parent] + np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count), parent


def close_pairs(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all points of ``a`` and ``b`` with at least this cosine, by dual traversal."""
    limit = np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-7
    left, right = np.zeros(1, int), np.zeros(1, int)
    last_a, last_b = len(a.levels) - 1, len(b.levels) - 1
    for level in range(max(last_a, last_b) + 1):
        if level:  # go down a level in both trees; a tree that has ended stays at its last level
            if level <= last_a:
                left, parent = _children(left, a.levels[level - 1][2])
                right = right[parent]
            if level <= last_b:
                right, parent = _children(right, b.levels[level - 1][2])
                left = left[parent]
        (ca, ra, _), (cb, rb, _) = a.levels[min(level, last_a)], b.levels[min(level, last_b)]
        gap = np.sqrt(np.maximum(0, 2 - 2 * _cosines(a.points, b.points, ca, cb, left, right)))
        near = gap <= limit + ra[left] + rb[right]
        left, right = left[near], right[near]
    i, parent = _children(left, a.starts)
    right = right[parent]
    j, parent = _children(right, b.starts)
    i = i[parent]
    close = _cosines(a.points, b.points, a.order, b.order, i, j) >= cosine
    return a.order[i[close]], b.order[j[close]]


def _cosines(a: np.ndarray, b: np.ndarray, rows: np.ndarray, columns: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Cosines of ``a[rows[i]]`` and ``b[columns[j]]``; of all rows and columns at once if a good part is asked for."""
    if 32 * len(i) >= len(rows) * len(columns):
        return (a[rows] @ b[columns].T)[i, j]
    return np.concatenate([np.einsum("ij,ij->i", a[rows[i[at:at + (1 << 16)]]], b[columns[j[at:at + (1 << 16)]]])
                           for at in range(0, max(1, len(i)), 1 << 16)])


def similar_vectors(rows: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """One row per row of ``rows``: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their labels are equal and their cosine is at least ``cosine``.  Null, empty and
    zero vectors, those holding nulls or non-finite numbers, and rows without a label link with
    nothing; vectors of different lengths don't link with each other.  ``component_id`` is the
    smallest id reachable by links.  Ids should be unique: rows that repeat one count as one.
    """
    spark = rows.sparkSession
    ship_package(spark)
    plain = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))

    def normalise(batches):
        for batch in batches:
            units = unit_vectors(batch.column("vector"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array([None if u is None else len(u) for u in units], pa.int32()),
                                              pa.array([None if u is None else u.tobytes() for u in units], pa.binary())], names=["id", "label", "width", "unit"])

    units = keep(plain.where("id IS NOT NULL AND label IS NOT NULL").mapInArrow(normalise, "id long, label string, width int, unit binary")
                 .where("unit IS NOT NULL").dropDuplicates(["id"]))
    most = units.groupBy("label", "width").count().agg(F.max("count")).first()[0] or 0
    pivots = _pivots(units, min(MOST_PIVOTS, -(-most // PER_PIVOT)))
    shared = spark.sparkContext.broadcast(pivots)

    def place(batches):
        for batch in batches:
            cells, far = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows)
            for i, (width, unit) in enumerate(zip(batch.column("width").to_pylist(), batch.column("unit").to_pylist(), strict=True)):
                gaps = np.linalg.norm(shared.value[width] - np.frombuffer(unit), axis=1) if width in shared.value else np.full(1, 2.0)
                cells[i], far[i] = gaps.argmin(), gaps.min()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(far)], names=[*batch.schema.names, "cell", "far"])

    placed = keep(units.mapInArrow(place, "id long, label string, width int, unit binary, cell long, far double"))
    cells = placed.groupBy("label", "width", "cell").agg(F.max("far").alias("reach"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    gaps = spark.createDataFrame([(w, i, j, float(np.linalg.norm(p[i] - p[j]))) for w, p in pivots.items() for i in range(len(p)) for j in range(i, len(p))]
                                 or [(0, 0, 0, 0.0)], "width int, cell long, other long, gap double")
    cells = keep(cells)
    limit = float(np.sqrt(2 - 2 * cosine)) + 1e-7
    others = cells.select("label", "width", F.col("cell").alias("other"), F.col("reach").alias("other_reach"), F.col("blocks").alias("other_blocks"))
    # an unknown width has no pivots and stays one cell
    meet = (cells.join(F.broadcast(gaps), ["width", "cell"], "left").withColumn("other", F.coalesce("other", "cell"))
            .join(others, ["label", "width", "other"]).where(F.coalesce("gap", F.lit(0.0)) <= F.col("reach") + F.col("other_reach") + limit)
            .select("label", "width", "cell", "other", "blocks", "other_blocks",
                    F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"))
            .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))).where("cell <> other OR i <= j")
            .withColumn("task", F.xxhash64("label", "width", "cell", "other", "i", "j")))
    sides = keep(meet.select("task", "label", "width", "cell", F.col("blocks"), F.col("i").alias("block"), F.lit(0).alias("side"))
                 .union(meet.where("cell <> other OR i <> j").select("task", "label", "width", "other", "other_blocks", "j", F.lit(1))))
    blocks = cells.select("label", "width", "cell", "blocks")
    own = placed.join(blocks, ["label", "width", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("blocks", "far")

    def compare(table):
        side, ids = table.column("side").to_numpy(), table.column("id").to_numpy()
        points = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(len(ids), -1)
        smallest = limit / 4
        trees = [(ids[side == s], CoverTree(points[side == s], smallest)) for s in np.unique(side)]
        (ids_a, a), (ids_b, b) = trees[0], trees[-1]
        i, j = close_pairs(a, b, cosine)
        if a is b:
            different = i != j
            i, j = i[different], j[different]
            links = np.bincount(i, minlength=len(ids_a))
            return _summary(ids_a, links, ids_a[i], ids_a[j])
        return _summary(np.concatenate([ids_a, ids_b]), np.concatenate([np.bincount(i, minlength=len(ids_a)), np.bincount(j, minlength=len(ids_b))]), ids_a[i], ids_b[j])

    found = keep(own.join(sides.drop("blocks"), ["label", "width", "cell", "block"]).select("task", "side", "id", "unit")
                 .groupBy("task").applyInArrow(compare, "id long, links long, class long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select("id", "class"))
    return (rows.select(F.col(id_col).alias("_id")).join(links, F.col("_id") == links["id"], "left")
            .join(classes, F.col("_id") == classes["node"], "left")
            .select(F.col("_id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "_id").alias("component_id"),
                    (F.coalesce("component", "_id") == F.col("_id")).alias("kept")))


def _pivots(units: DataFrame, most: int) -> dict[int, np.ndarray]:
    """Per vector width, up to ``most`` pivots from the SAMPLE vectors whose ids have the lowest hashes."""
    sample = lowest_hashes(units, "id", SAMPLE if most > 1 else 64, units.count()).select("width", "unit").collect()
    by_width: dict[int, list] = {}
    for width, unit in sample:
        by_width.setdefault(width, []).append(np.frombuffer(unit))
    return {width: (points := np.stack(found))[farthest_first(points, most)] for width, found in by_width.items()}


def _summary(ids: np.ndarray, links: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Each linked vector once, with its number of links here and the smallest id it reaches by them."""
    order = np.argsort(ids)
    ids, links = ids[order], links[order]
    a, b = np.searchsorted(ids, a), np.searchsorted(ids, b)
    label = np.arange(len(ids))
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = low[low]
        if (low == label).all():
            break
        label = low
    some = links > 0
    return pa.table({"id": pa.array(ids[some]), "links": pa.array(links[some].astype(np.int64)), "class": pa.array(ids[label[some]])})
