"""Declared schemas of the landed, raw, curated and log tables, and the event vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, TS, L, I, B = (T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType(),
                         T.LongType(), T.IntegerType(), T.BooleanType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- landed tables (as the ingest jobs receive them) --------------------------------
FEED_BARS = _schema(("series_id", S), ("fetch_id", L), ("row_no", I), ("fetched_at", TS), ("ts", TS),
                    ("open", D), ("high", D), ("low", D), ("close", D), ("adj_close", D), ("volume", L))
INSTRUMENTS = _schema(("series_id", S), ("name", S), ("asset_class", S), ("exchange", S), ("tz", S),
                      ("currency", S), ("rate_id", S), ("listed_on", DT), ("delisted_on", DT))
FETCH_ATTEMPTS = _schema(("attempt_id", L), ("source", S), ("source_kind", S), ("target", S), ("url", S),
                         ("started_at", TS), ("elapsed_ms", I), ("status_code", I), ("error_kind", S),
                         ("error_text", S), ("rows_returned", I))
RATE_PAGES = _schema(("page_id", L), ("rate_id", S), ("url", S), ("fetched_at", TS), ("html", S))
STAT_FILES = _schema(("file_id", L), ("rate_id", S), ("url", S), ("fetched_at", TS), ("content", S))
EXCHANGE_HOLIDAYS = _schema(("holiday_id", L), ("exchange", S), ("date", DT), ("name", S), ("session", S))

LANDED = {
    "feed_bars": FEED_BARS,
    "instruments": INSTRUMENTS,
    "fetch_attempts": FETCH_ATTEMPTS,
    "rate_pages": RATE_PAGES,
    "stat_files": STAT_FILES,
    "exchange_holidays": EXCHANGE_HOLIDAYS,
}

# ---- typed layers ---------------------------------------------------------------------
PRICE_COLUMNS = ["open", "high", "low", "close"]
REQUIRED_BAR_COLUMNS = ["open", "high", "low", "close", "volume"]
DELIVERY_ORDER = ["fetched_at", "fetch_id", "row_no"]

TYPED_BAR_COLUMNS = ["series_id", "rate_id", "date", "open", "high", "low", "close", "adj_close",
                     "volume", "fetch_id", "row_no", "fetched_at"]
CURRENT_BAR_COLUMNS = ["series_id", "date", "open", "high", "low", "close", "adj_close", "volume",
                       "fetch_id", "row_no", "fetched_at"]
RAW_BAR_COLUMNS = ["series_id", "rate_id", "date", "open", "high", "low", "close", "volume", "ingest_seq"]
DECISION_COLUMNS = ["rate_id", "date", "rate"]
CURATED_COLUMNS = ["series_id", "date", "open", "high", "low", "close", "volume", "rolling_avg_20d",
                   "volatility_14d_ann", "rate", "rate_mom_change_bps"]

# ---- quality log ----------------------------------------------------------------------
EVENT_COLUMNS = ["series_key", "source", "event_type", "detail", "disposition"]
EVENT = _schema(("series_key", S), ("source", S), ("event_type", S), ("detail", S), ("disposition", S))
QUALITY_LOG = _schema(("timestamp_utc", TS), ("source", S), ("event_type", S), ("detail", S),
                      ("disposition", S), ("series_key", S))
QUALITY_LOG_COLUMNS = [f.name for f in QUALITY_LOG.fields]

# Sources named in events.
SOURCE_MARKET_FEED = "market_feed"
SOURCE_RATE_PAGE = "rate_page"
SOURCE_STAT_TABLE = "stat_table"

# Event types.
API_ERROR = "API_ERROR"
API_TIMEOUT = "API_TIMEOUT"
HTTP_ERROR = "HTTP_ERROR"
SCRAPE_ERROR = "SCRAPE_ERROR"
PARSE_ERROR = "PARSE_ERROR"
EMPTY_RESPONSE = "EMPTY_RESPONSE"
SCHEMA_CHANGE = "SCHEMA_CHANGE"
NULL_VALUES = "NULL_VALUES"
DUPLICATE_INDEX = "DUPLICATE_INDEX"
INCOMPLETE_SERIES = "INCOMPLETE_SERIES"

# Dispositions.
PIPELINE_HALTED = "PIPELINE_HALTED"
RETAINED_FOR_REVIEW = "RETAINED_FOR_REVIEW"
DEDUPLICATED_KEEP_LAST = "DEDUPLICATED_KEEP_LAST"
SCHEMA_FALLBACK_APPLIED = "SCHEMA_FALLBACK_APPLIED"
SERIES_SKIPPED = "SERIES_SKIPPED"
QUARANTINED = "QUARANTINED"
