"""Explicit schemas and readers for the raw input tables.

Every reader declares its schema instead of inferring it, so a changed file
fails loudly rather than silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = (
    "txn_id BIGINT, date STRING, transaction_amount DOUBLE, store_id BIGINT, "
    "category STRING, channel STRING, note STRING, source_file STRING, "
    "ingested_at TIMESTAMP_NTZ"
)
STORES_SCHEMA = (
    "store_id BIGINT, store_code STRING, store_name STRING, city STRING, "
    "store_format STRING, opened_on DATE, closed_on DATE"
)
LEDGER_SCHEMA = "file_name STRING, line_no INT, line STRING"
SCORE_LOG_SCHEMA = (
    "run_id BIGINT, model STRING, mae DOUBLE, store_id BIGINT, category STRING, "
    "logged_at TIMESTAMP_NTZ"
)
PARAM_SUMMARY_SCHEMA = (
    "run_id BIGINT, model STRING, params_json STRING, written_at TIMESTAMP_NTZ"
)
SAVED_FORECAST_SCHEMA = (
    "run_id BIGINT, store_id BIGINT, category STRING, ds DATE, year INT, month INT, "
    "day INT, weekday INT, transaction_amount FLOAT, written_at TIMESTAMP_NTZ"
)

SCHEMAS = {
    "food_transactions": FEED_SCHEMA,
    "stores": STORES_SCHEMA,
    "ledger_lines": LEDGER_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "param_summaries": PARAM_SUMMARY_SCHEMA,
    "saved_forecasts": SAVED_FORECAST_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the project's parquet tables from folder `base` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "food_transactions")


#: Quotes are doubled inside quoted fields, which may hold line breaks; blanks belong to the text.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def scan_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read transaction CSV files, each with a header naming all feed columns, into typed rows.

    Empty fields and NaN amounts are NULL; other text stays as it is.  A file whose header names
    other columns fails the job.  One task reads one file, so deliver large feeds in many files.
    """
    rows = spark.read.schema(FEED_SCHEMA).options(**CSV_OPTIONS, enforceSchema="false").csv(path)
    texts = {f.name for f in rows.schema if f.dataType.typeName() == "string"}
    return rows.select([F.nullif(c, F.lit("")).alias(c) if c in texts else c for c in rows.columns]).withColumn(
        "transaction_amount", F.nullif("transaction_amount", F.lit(float("nan"))))
