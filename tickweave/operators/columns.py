"""Finding the date and rate columns of scraped tables and statistical files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.functions.dates import STAT_TABLE_DATE_FORMAT, parse_date
from tickweave.functions.numbers import coerce_numeric, extract_number
from tickweave.sources.pages import normalize_headers

# Header keywords of decision tables and their positional fallbacks.
DATE_KEYWORDS = ("date", "effective")
RATE_KEYWORD = "rate"
RATE_EXCLUDE = "change"
DATE_FALLBACK = 0
RATE_FALLBACK = 2

# Statistical files: header marker and the default target-rate series code.
SERIES_MARKER = "Series ID"
TARGET_SERIES_CODE = "RMCRT"
STAT_RATE_FALLBACK = 1


def _first_position(arr: Column, predicate) -> Column:
    """0-based position of the first element matching ``predicate``; null when none does."""
    p = F.array_position(F.transform(arr, predicate), True)
    return F.when(p > 0, (p - 1).cast("int"))


def resolve_rate_columns(tables: DataFrame, headers: str = "headers") -> DataFrame:
    """Add ``date_index``, ``rate_index`` and whether each came from the positional fallback.

    Date: first header containing a date keyword, else column 0. Rate: first
    header containing 'rate' but not 'change', else column 2. The fallback is
    only taken when no header matches, so a two-column table with matching
    headers resolves without error.
    """
    h = normalize_headers(F.col(headers))
    date_hit = _first_position(h, lambda x: F.exists(F.array(*[F.lit(k) for k in DATE_KEYWORDS]),
                                                     lambda k: F.contains(x, k)))
    rate_hit = _first_position(h, lambda x: F.contains(x, F.lit(RATE_KEYWORD)) & ~F.contains(x, F.lit(RATE_EXCLUDE)))
    return tables.select(
        "*",
        F.coalesce(date_hit, F.lit(DATE_FALLBACK)).alias("date_index"),
        F.coalesce(rate_hit, F.lit(RATE_FALLBACK)).alias("rate_index"),
        date_hit.isNull().alias("date_fallback"),
        rate_hit.isNull().alias("rate_fallback"),
    )


def read_decision_cells(rows: DataFrame, signed: bool = False) -> DataFrame:
    """Add ``date_text``, ``rate_text`` (null for short rows), parsed ``date`` and ``rate``."""
    date_text = F.get(F.col("cells"), F.col("date_index"))
    rate_text = F.get(F.col("cells"), F.col("rate_index"))
    return rows.withColumn("date_text", date_text).withColumn("rate_text", rate_text) \
               .withColumn("date", parse_date("date_text")) \
               .withColumn("rate", extract_number("rate_text", signed=signed))


def resolve_stat_columns(tables: DataFrame, code: str = TARGET_SERIES_CODE, marker: str = SERIES_MARKER,
                         header: str = "header") -> DataFrame:
    """Add ``has_marker`` and ``rate_index`` for statistical files.

    With the marker in header field 0, the target column is the position of
    ``code`` (null if absent); without it the second column is used and the
    file is flagged for a ``SCHEMA_CHANGE`` event. The date is always field 0.
    """
    h = F.col(header)
    has_marker = F.get(h, 0) == F.lit(marker)
    pos = F.array_position(h, F.lit(code))
    return tables.withColumn("has_marker", F.coalesce(has_marker, F.lit(False))).withColumn(
        "rate_index", F.when(F.col("has_marker"), F.when(pos > 0, (pos - 1).cast("int")))
                       .otherwise(F.lit(STAT_RATE_FALLBACK)))


def stat_date(field) -> Column:
    return parse_date(field, (STAT_TABLE_DATE_FORMAT,))


def coerce_stat_cells(rows: DataFrame) -> DataFrame:
    """One row per data row and series column p >= 1: ``code``, ``date``, ``value`` (junk -> null)."""
    exploded = rows.select("*", F.posexplode(F.slice("header", 2, F.size("header"))).alias("_p", "code"))
    return exploded.select(
        *[c for c in rows.columns], "code",
        stat_date(F.get(F.col("fields"), 0)).alias("date"),
        coerce_numeric(F.get(F.col("fields"), (F.col("_p") + 1).cast("int"))).alias("value"),
    )
