"""Text cleaning for category labels.

Spark SQL has no Unicode normalization, so composing decomposed accents
(NFC) is the one step done in Python.  Only values containing a non-ASCII
character are sent to the Arrow UDF (ASCII values travel as NULL), and each
batch normalizes its distinct values once, so the Python cost stays tiny even
on a very large feed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tillcast.functions.dates import _col, strip_blanks


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    uniques = values.dropna().unique()
    mapping = {v: unicodedata.normalize("NFC", v) for v in uniques}
    return values.map(mapping).astype(object)  # a batch without any value would else have no text type


def nfc(c) -> Column:
    """Unicode NFC form of a string column; ASCII text is passed through JVM-side."""
    c = _col(c)
    non_ascii = c.rlike(r"[^\x00-\x7F]")
    return F.coalesce(_nfc(F.when(non_ascii, c)), c)


def clean_category(c) -> Column:
    """NFC, trimmed, lower-cased category; empty becomes NULL."""
    s = F.lower(strip_blanks(nfc(c)))
    return F.when(s != "", s)
