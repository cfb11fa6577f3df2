"""Small shared steps of the text jobs: cutting lineage, naming columns, reading tables."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import work_dir


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder.

    Later steps read the files, so they survive lost executors and start from a short plan.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(work_dir(df.sparkSession, "text-jobs"))
    return df.checkpoint()


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the tables of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which its owner sizes to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has few rows; larger ones are joined by a shuffle.

    Meant for kept tables of ids and a few numbers, whose rows take some tens of bytes.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def lowest_hashes(rows: DataFrame, id_col: str, most: int, among: int, ties: tuple[str, ...] = ()) -> DataFrame:
    """The ``most`` rows whose ids have the lowest hashes, for gathering a bounded sample on the driver.

    ``among`` is about how many rows there are.  Only hashes below four times the share needed are
    sorted, so the tasks together send a few times ``most`` rows, however many tasks there are.
    """
    bound = -(1 << 63) + min((1 << 64) - 1, ((4 * most + 100) << 64) // max(1, among))
    return rows.where(F.xxhash64(id_col) <= F.lit(bound)).orderBy(F.xxhash64(id_col), *ties).limit(most)


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``docs`` less the rows whose id is in the one column of ``ids``; rows without an id stay."""
    ids = small(keep(ids.toDF("_gone").where("_gone IS NOT NULL").distinct()))
    return docs.join(ids, docs[id_col] == ids["_gone"], "left_anti")


def without_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One of each set of rows that repeat both id and text; only such rows are shuffled."""
    key = [F.col(id_col), F.xxhash64(text_col)]
    repeated = keep(docs.groupBy(key[0].alias("_id"), key[1].alias("_text")).count().where("count > 1").drop("count"))
    if repeated.isEmpty():
        return docs
    same = docs[id_col].eqNullSafe(repeated["_id"]) & (F.xxhash64(docs[text_col]) == repeated["_text"])
    rows = docs.join(repeated, same, "left_semi").select(F.struct(*docs.columns).alias("row"), *key).toDF("row", "_id", "_text")
    once = rows.dropDuplicates(["_id", "_text"]).select("row.*")
    return docs.join(repeated, same, "left_anti").union(once)


def frugal(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, after which its Python worker returns unused memory to the system.

    Spark keeps idle workers for the next tasks, and what they hold counts against the executor.
    """
    @wraps(work)
    def run(batches):
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only GNU's C library has it
            trim(0)

    return run
