"""Uploaded CSV ledgers, read line by line.

Each physical line is prepared (byte-order mark, trailing carriage returns and
blanks removed), classified as blank, header or data, and data lines are
split on commas outside double quotes.  A file's first header fixes its field
names; data lines are checked against it and either kept as typed sales or
rejected with the first reason they fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import parse_mixed_dates

#: Marks commas between fields; ledgers hold no such character.
BREAK = "\x1f"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _fields(text):
    """The text's fields without their quotes.

    Pieces between quotes are outside and inside a quoted part in turn; only commas outside part
    fields.  If the quotes don't pair up, the last one opens no quoted part, so pieces are counted from the end.
    """
    backwards = F.reverse(F.split(text, '"', -1))
    marked = F.transform(backwards, lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", BREAK)).otherwise(piece))
    return F.split(F.array_join(F.reverse(marked), ""), BREAK, -1)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Prepared data lines with their fields, the file's header fields and a reject reason."""
    clean = F.regexp_replace(F.regexp_replace("line", "^\ufeff", ""), r"[\r\s]+$", "")
    prepared = lines.select("file_name", "line_no", "line", clean.alias("text"))
    is_header = F.col("text").startswith("date,")
    headers = (prepared.where(is_header).groupBy("file_name")
               .agg(F.min_by("text", "line_no").alias("header")))
    data = prepared.where((F.col("text") != "") & ~is_header)
    j = data.join(headers, "file_name", "left")
    fields = _fields(F.col("text"))
    hdr = F.split(F.coalesce(F.col("header"), F.lit("date,transaction_amount")), ",", -1)
    j = j.select("file_name", "line_no", "line", fields.alias("fields"), hdr.alias("hdr"))

    def field(name):
        pos = F.array_position("hdr", name).cast("int")
        return F.when(pos > 0, F.element_at("fields", pos))

    amount_text = F.regexp_replace(field("transaction_amount"), ",", "")
    sale_date = parse_mixed_dates(field("date"))
    amount_ok = amount_text.isNull() | (amount_text == "") | (amount_text == "NaN") | amount_text.rlike(NUMBER)
    reason = (
        F.when(F.size("fields") != F.size("hdr"), "field_count")
        .when(sale_date.isNull(), "bad_date")
        .when(~amount_ok, "bad_amount")
    )
    amount = F.when(amount_text.rlike(NUMBER), amount_text.cast("double"))
    return j.select(
        "file_name", "line_no", "line", sale_date.alias("sale_date"),
        amount.alias("transaction_amount"), field("store_code").alias("store_code"),
        field("category").alias("category"), reason.alias("reason"))


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    c = classify_lines(lines)
    return c.where(F.col("reason").isNull()).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "sale_date",
        "transaction_amount", "store_code", "category")


def ledger_quarantine(lines: DataFrame) -> DataFrame:
    c = classify_lines(lines)
    return c.where(F.col("reason").isNotNull()).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "line", "reason")
