"""Daily totals maintained from the till feed read as a stream.

Each run takes in all new files as one micro-batch.  It keeps their rows, by month of sale, and from
the kept rows works out anew the days that it touched, each transaction counted once however far
apart its copies arrive.  Months without new sales are not read.  Every table has a folder per
micro-batch, named by its number, and the latest row of a day counts.  A batch repeated after a
restart replaces its own folders, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import SERIES_KEYS
from tillcast.functions.text import clean_category
from tillcast.operators.sales import deal_by_day, dated, type_feed
from tillcast.sources.tables import FEED_SCHEMA

DAY_KEYS = [*SERIES_KEYS, "ds"]
GRACE_DAYS = 2


def read_feed_stream(spark: SparkSession, folder: str, name: str = "food_transactions") -> DataFrame:
    """Stream the feed's parquet files (`name`.parquet and any later parts) from `folder`."""
    pattern = f"{folder.rstrip('/')}/{name}*.parque[t]*"
    return spark.readStream.schema(FEED_SCHEMA).option("basePath", folder).parquet(pattern)


def is_on_time(arrival: str) -> Column:
    """Whether a time of arrival is within two days after the sale day ended."""
    return F.col(arrival) <= F.to_timestamp_ntz(F.date_add("sale_date", GRACE_DAYS + 1))


def day_totals(rows: DataFrame) -> DataFrame:
    """Totals per series and day of all sales, of those on time, and of those that count when the day closes.

    A sale's first arrival decides.  Sales dated after they arrived don't count when a day closes, as
    one mistyped year would close everything.
    """
    in_order = F.when(F.to_date("ingested_at") >= F.col("sale_date"), F.col("ingested_at"))
    sales = deal_by_day(dated(rows)).groupBy("txn_id", "sale_date", "transaction_amount", *SERIES_KEYS).agg(
        F.min("ingested_at").alias("first"), F.min(in_order).alias("first_in_order"))
    kinds = {"": F.lit(True), "_on_time": is_on_time("first"), "_closing": is_on_time("first_in_order")}
    sums = [column for kind, holds in kinds.items() for column in (
        F.sum(F.when(holds, F.col("transaction_amount"))).alias(f"y{kind}"), F.count_if(holds).alias(f"n_sales{kind}"))]
    # categories are cleaned once the sales are summed by category as keyed
    keyed = sales.groupBy(*SERIES_KEYS, F.col("sale_date").alias("ds")).agg(*sums).withColumn("category", clean_category("category"))
    return keyed.groupBy(*DAY_KEYS).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in keyed.columns if c not in DAY_KEYS])


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """The latest totals of every series and day."""
    days = spark.read.parquet(f"{root}/days")
    values = [c for c in days.columns if c not in [*DAY_KEYS, "batch"]]
    latest = days.groupBy(*DAY_KEYS).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select(*DAY_KEYS, "latest.*")


def newly_closed(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The days that batch `batch_id` closed, with the totals of the sales that arrived in time.

    A day is closed once the feed holds sales of a day four days later.  It takes no more sales then.
    """
    def closed_until(batches: Column) -> Column:
        return F.date_sub(F.max(F.when(batches, F.col("ds"))), GRACE_DAYS + 2)

    counted = spark.read.parquet(f"{root}/days").where("n_sales_closing > 0")
    before, now = counted.select(closed_until(F.col("batch") < batch_id), closed_until(F.col("batch") <= batch_id)).first()
    new = (F.col("ds") <= F.lit(now)) & (F.lit(True) if before is None else F.col("ds") > F.lit(before))
    return read_days(spark, root).where(new & (F.col("n_sales_closing") > 0)).select(
        *DAY_KEYS, F.col("y_closing").alias("y"), F.col("n_sales_closing").alias("n_sales"))


def take_in(feed: DataFrame, root: str, then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Bring the tables in `root` up to date with everything the feed's stream has now.

    `rows` holds the feed, `days` the totals, `quarantine` rows without a valid date, `late` rows that
    arrived too late, and `closed` each day once, when it is closed.  `then` is called with the newly
    closed days and the batch's number; it should replace what it wrote under that number.
    """
    def write_batch(delivered: DataFrame, batch_id: int) -> None:
        spark, part = delivered.sparkSession, f"batch={batch_id}"

        def write(table: DataFrame, name: str) -> DataFrame:
            table.write.mode("overwrite").parquet(f"{root}/{name}/{part}")
            return spark.read.schema(table.schema).parquet(f"{root}/{name}/{part}")

        typed = type_feed(delivered).withColumn("month", F.trunc("sale_date", "month"))
        typed.write.mode("overwrite").partitionBy("month").parquet(f"{root}/rows/{part}")
        new = spark.read.schema(typed.schema).parquet(f"{root}/rows/{part}")
        write(new.where("month IS NULL").select("txn_id", "raw_date", "source_file", "ingested_at"), "quarantine")
        late = new.where(F.col("month").isNotNull() & ~is_on_time("ingested_at")).drop("month")
        write(late.withColumn("category", clean_category("category")).withColumn("ds", F.col("sale_date")), "late")
        months = [r.month for r in new.where("month IS NOT NULL").select("month").distinct().collect()]
        kept = spark.read.schema(typed.schema.add("batch", "long")).parquet(f"{root}/rows").where(
            (F.col("batch") <= batch_id) & F.col("month").isin(months))
        # there are no more dates than days in the calendar
        touched = F.broadcast(new.select("sale_date").distinct())
        write(day_totals(kept.join(touched, "sale_date", "left_semi")), "days")
        closed = write(newly_closed(spark, root, batch_id), "closed")
        if then:
            then(closed, batch_id)

    feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
