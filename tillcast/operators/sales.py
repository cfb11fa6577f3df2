"""From raw till lines to clean sales and sparse daily totals.

A sale is one ``txn_id``: re-sent batches repeat rows as exact copies, so the
feed is collapsed on ``txn_id`` (one hash shuffle on a high-cardinality key,
which spreads evenly even when one store holds a large share of the rows).
The first arrival of a sale is kept, which makes the result independent of
arrival order and of how often a batch was re-sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast import SERIES_KEYS
from tillcast.functions.dates import date_reject_reason, parse_mixed_dates
from tillcast.functions.text import clean_category


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def type_feed(feed: DataFrame) -> DataFrame:
    """Type each delivered row: parsed sale date, NaN amounts as NULL, the category as keyed."""
    return feed.select(
        "txn_id",
        F.col("date").alias("raw_date"),
        parse_mixed_dates("date").alias("sale_date"),
        nan_to_null(F.col("transaction_amount")).alias("transaction_amount"),
        "store_id",
        "category",
        "channel",
        "source_file",
        "ingested_at",
    )


def dated(rows: DataFrame) -> DataFrame:
    """The typed rows that have a sale date."""
    return rows.where(F.col("sale_date").isNotNull())


def deal_by_day(rows: DataFrame) -> DataFrame:
    """Bring the rows of a store's sale date together, where copies can be dropped and days summed without moving rows again."""
    return rows.repartition("store_id", "sale_date")


def deal_by_sale(rows: DataFrame) -> DataFrame:
    """Bring the copies of each sale together before any are dropped, in many small parts.

    Copies come in different files, so grouping the rows of one file holds nearly all of them in memory for nothing.
    There are as many parts as Spark writes without keeping rows in memory, or as shuffles have if that is more.
    """
    conf = rows.sparkSession.conf
    unbuffered = conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    return rows.repartition(max(int(unbuffered), int(conf.get("spark.sql.shuffle.partitions"))), "txn_id")


def prepare_feed(feed: DataFrame) -> DataFrame:
    """Type each delivered row and clean its category."""
    return type_feed(feed).withColumn("category", clean_category("category"))


def collapse_copies(rows: DataFrame) -> DataFrame:
    """One row per txn_id: its values, arrival bounds and copy count.

    Copies of a transaction agree in all but their arrival, so the values are grouping columns,
    which leaves sums of plain numbers and lets Spark aggregate by hash.  Rows without a date have no copies.
    """
    values = ["txn_id", "sale_date", "transaction_amount", "store_id", "category", "channel"]
    return rows.groupBy(*values).agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count("sale_date").cast("int").alias("n_copies"),
    )


def clean_sales(feed: DataFrame, dealt: bool = False) -> DataFrame:
    """Sales with a valid date, one row per txn_id, with arrival bounds and copy counts.

    `dealt` deals the rows by sale first; a job that uses the sales twice then reads and moves them once.

    Columns: txn_id, sale_date, transaction_amount, store_id, category, channel,
    first_ingested_at, last_ingested_at, n_copies.
    """
    rows = deal_by_sale(type_feed(feed)) if dealt else type_feed(feed)
    return collapse_copies(rows).where("n_copies > 0").withColumn("category", clean_category("category"))


def ingest_transactions(feed: DataFrame) -> DataFrame:
    """Clean typed sales, one per txn_id whose date parses; ingested_at is the first arrival."""
    return clean_sales(feed).select(
        "txn_id", "sale_date", "transaction_amount", "store_id", "category", "channel",
        F.col("first_ingested_at").alias("ingested_at"),
    )


def transactions_quarantine(feed: DataFrame) -> DataFrame:
    """Feed transactions whose date text is missing or not a date, with the reason."""
    rejected = feed.select(
        "txn_id", F.col("date").alias("raw_date"), parse_mixed_dates("date").alias("parsed")
    ).where(F.col("parsed").isNull())
    return (
        rejected.groupBy("txn_id")
        .agg(F.min("raw_date").alias("raw_date"))
        .select("txn_id", "raw_date", date_reject_reason("raw_date", F.lit(None)).alias("reason"))
    )


def distinct_date_texts(feed: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw date text (compared exactly)."""
    return feed.select(F.col("date").alias("raw_date")).where(F.col("raw_date").isNotNull()).distinct()


def daily_totals(sales: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Sparse daily series: per series and sale date, the summed amount and sale counts.

    NULL amounts are skipped; a day whose amounts are all NULL still totals 0.  Rows without a date
    count as no sales.
    """
    return sales.groupBy(*keys, F.col("sale_date").alias("ds")).agg(
        F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("y"),
        F.count("sale_date").alias("n_sales"),
        F.count_if(F.col("transaction_amount").isNull()).alias("n_null"),
    )


def feed_daily_totals(feed: DataFrame) -> DataFrame:
    """The sparse daily series of a feed, as `daily_totals` of its clean sales.

    Sales are summed by category as keyed; only those few totals have their categories cleaned
    and are summed again, so no single sale passes through Python.  Rows without a date go by their
    count of sales, as Spark would parse every date twice to filter on it.
    """
    sales = deal_by_day(type_feed(feed).select("txn_id", "sale_date", "transaction_amount", *SERIES_KEYS)).distinct()
    return clean_totals(daily_totals(sales).where("n_sales > 0"))


def clean_totals(daily: DataFrame) -> DataFrame:
    """Daily totals by category as keyed, summed into those by clean category."""
    return add_up(daily.withColumn("category", clean_category("category")))


def add_up(daily: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Daily totals summed into those of coarser series."""
    return daily.groupBy(*keys, "ds").agg(*[F.sum(c).alias(c) for c in ("y", "n_sales", "n_null")])


def by_level(rows: DataFrame, days: list[str], sums: list[str]) -> DataFrame:
    """Sums per day at four levels at once: store and category, store, category, and all.

    Rolling up rows that are already one per series and day with GROUPING SETS reads them once.
    A NULL category within a level is a real group; the level column tells the rolled-up NULLs
    apart from it.
    """
    g_store, g_cat = F.col("g_store"), F.col("g_cat")
    level = (
        F.when((g_store == 0) & (g_cat == 0), "store_category").when(g_store == 0, "store")
        .when(g_cat == 0, "category").otherwise("all")
    )
    return (
        rows.groupingSets(
            [["store_id", "category", *days], ["store_id", *days], ["category", *days], days],
            "store_id", "category", *days,
        )
        .agg(*[F.sum(c).alias(c) for c in sums],
             F.grouping("store_id").alias("g_store"), F.grouping("category").alias("g_cat"))
        .select(level.alias("level"), "store_id", "category", *days, *sums)
    )


def daily_totals_by_level(daily: DataFrame) -> DataFrame:
    """Daily totals per store and category, store, category, and the whole business."""
    return by_level(daily, ["ds"], ["y", "n_sales"])


def typical_amounts(sales: DataFrame) -> DataFrame:
    """The exact median of the absolute amounts of each category's sales, over all stores; NULL if none has an amount.

    Amounts are counted first, so a category's median is taken over its distinct amounts.
    """
    amounts = sales.groupBy("category", F.abs("transaction_amount").alias("amount")).count()
    return amounts.groupBy("category").agg(F.percentile("amount", 0.5, F.col("count")).alias("typical"))


def suspect_amounts(sales: DataFrame, times: float = 20.0) -> DataFrame:
    """Sales of at least `times` their category's typical amount, with their day's totals.

    day_total sums the amounts of the sale's store, category and date; clean_total leaves the
    suspect ones out.
    """
    # One row per category, however many sales there are.
    typical = F.broadcast(typical_amounts(sales).withColumnRenamed("category", "of_category"))
    amount = F.col("transaction_amount")
    suspect = (F.col("typical") > 0) & (F.abs(amount) >= times * F.col("typical"))
    judged = sales.join(typical, sales["category"].eqNullSafe(F.col("of_category")), "left")
    # A day's other sales share the row without a sale, so only sums are kept and sorted.
    sums = judged.groupBy(
        *SERIES_KEYS, "sale_date", F.when(suspect, F.struct("txn_id", "transaction_amount", "typical")).alias("sale"),
    ).agg(F.sum(amount).alias("total"), F.count("*").cast("int").alias("n"))
    day = Window.partitionBy(*SERIES_KEYS, "sale_date")
    days = sums.withColumns({
        "day_total": F.sum("total").over(day),
        "clean_total": F.coalesce(F.sum(F.when(F.col("sale").isNull(), F.col("total"))).over(day), F.lit(0.0)),
    }).where(F.col("sale").isNotNull())
    return days.select("*", F.explode(F.array_repeat("sale", F.col("n"))).alias("one")).select(
        "one.txn_id", *SERIES_KEYS, "sale_date", "one.transaction_amount", "one.typical",
        "day_total", "clean_total")


def approx_distinct_sales(feed: DataFrame, log2_kept: int = 16) -> DataFrame:
    """Estimated distinct transactions per store and sale month, in one pass over the prepared feed.

    A theta sketch keeps up to 2**log2_kept hashes of transaction ids per group.  Smaller groups
    are counted exactly, larger ones with a standard error of about 0.4%.  Copies hash alike.
    """
    return (dated(feed)
            .groupBy("store_id", F.trunc("sale_date", "month").alias("month"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("txn_id", log2_kept)).alias("approx_sales")))
