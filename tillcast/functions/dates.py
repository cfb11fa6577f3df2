"""Parsing of hand-keyed sale dates and calendar fields, as JVM column expressions.

Sale dates arrive in mixed forms (``8/23/2022``, ``2022-08-23``, ``08-23-2022``,
``23-08-2022``, ``2022/8/23``, optionally followed by a time of day).  A text is
trimmed, every ``/`` becomes ``-``, and three layouts are tried in order:
year-month-day, month-day-year, day-month-year.  The first layout that gives a
real calendar date wins, so an ambiguous text is read month first; the time of
day is dropped.  Anything else is not a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day, day-month-year with a day above 12, and month-day-year, in groups of three; then an
# optional time of day, H:mm or H:mm:ss.  Any other text matches without groups.
MIXED_DATE = (
    r"(?s)^\s*(?:(\d{4})[-/](\d{1,2})[-/](\d{1,2})"
    r"|(1[3-9]|[2-9]\d)[-/](\d{1,2})[-/](\d{4})"
    r"|(\d{1,2})[-/](\d{1,2})[-/](\d{4}))"
    r"(?: \d{1,2}:\d{2}(?::\d{2})?)?\s*$|^.*$"
)
YEAR_MONTH_DAY = "$1$6$9-$2$5$7-$3$4$8"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_date_separators(c) -> Column:
    """Replace every '/' with '-' and change nothing else."""
    return F.translate(_col(c), "/", "-")


def parse_mixed_dates(c) -> Column:
    """Parse a raw date text into a DATE, month first when ambiguous; NULL when not a date.

    One replacement puts the parts in order, as this runs on every row of a feed.  A first number above
    12 can only be the day, so no text needs a second try.
    """
    # try_cast yields NULL for impossible dates such as 2023-02-29.
    return F.regexp_replace(_col(c), MIXED_DATE, YEAR_MONTH_DAY).try_cast("date")


def date_reject_reason(raw, parsed) -> Column:
    """Why a raw date text gave no date: 'missing_date' for NULL or blank text, else 'bad_date'."""
    raw = _col(raw)
    return (
        F.when(_col(parsed).isNotNull(), F.lit(None).cast("string"))
        .when(raw.isNull() | (strip_blanks(raw) == ""), F.lit("missing_date"))
        .otherwise(F.lit("bad_date"))
    )


def weekday_monday0(c) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(c))


def calendar_columns(ds="ds") -> list[Column]:
    """year, month, day of month and weekday (Monday = 0) of a date column, as INT."""
    d = _col(ds)
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        weekday_monday0(d).cast("int").alias("weekday"),
    ]
