"""Jobs over the landed feed: typing, lookback, adjustment, checks, dedup, metrics and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas as S
from tickweave.functions import dates
from tickweave.jobs.common import AS_OF, BUFFER_DAYS, LOOKBACK_DAYS, LOGGED_AT, Tables, folder
from tickweave.operators import quality as Q
from tickweave.operators.approx import bar_coverage
from tickweave.operators.bars import (adjust_prices as scale_prices, lookback_bounds, prefilter_lookback,
                                     select_lookback as in_lookback)
from tickweave.operators.dedup import surplus_per_key
from tickweave.operators.windows import series_window, log_return, rolling_mean, rolling_volatility
from tickweave.plans import audit, curate, incremental, ingest
from tickweave.sources.landed import distinct_deliveries, landed_columns, read_feed_bars as typed_feed_bars, type_bars
from tickweave.sources.sinks import append_quality_events, read_quality_log, write_archive, write_table

# ---- reference SQL (DuckDB, tables registered as views under their names) -------------------

TYPED_BARS_SQL = """
SELECT f.series_id, i.rate_id, CAST(timezone(i.tz, f.ts) AS DATE) AS date,
       CASE WHEN isnan(f.open) THEN NULL ELSE f.open END AS open,
       CASE WHEN isnan(f.high) THEN NULL ELSE f.high END AS high,
       CASE WHEN isnan(f.low) THEN NULL ELSE f.low END AS low,
       CASE WHEN isnan(f.close) THEN NULL ELSE f.close END AS close,
       CASE WHEN isnan(f.adj_close) THEN NULL ELSE f.adj_close END AS adj_close,
       f.volume, f.fetch_id, f.row_no, timezone('UTC', f.fetched_at) AS fetched_at
FROM (SELECT DISTINCT ON (fetch_id, row_no) * FROM feed_bars) f
JOIN instruments i ON i.series_id = f.series_id
"""

CURRENT_BARS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, date
                               ORDER BY fetched_at DESC, fetch_id DESC, row_no DESC) AS rn
  FROM ({TYPED_BARS_SQL})) WHERE rn = 1
"""

CURRENT_BARS_COLUMNS_SQL = f"""
SELECT series_id, date, open, high, low, close, adj_close, volume, fetch_id, row_no, fetched_at
FROM ({CURRENT_BARS_SQL})
"""

LOOKBACK_BARS_SQL = f"""
SELECT * FROM ({TYPED_BARS_SQL}) WHERE date >= DATE '2026-03-04' AND date < DATE '2026-06-12'
"""

TRADING_DATES_SQL = """
SELECT f.fetch_id, f.row_no, f.series_id, timezone('UTC', f.ts) AS ts, i.tz,
       CAST(timezone(i.tz, f.ts) AS DATE) AS date, CAST(timezone('UTC', f.ts) AS DATE) AS utc_date
FROM (SELECT DISTINCT ON (fetch_id, row_no) * FROM feed_bars) f
JOIN instruments i ON i.series_id = f.series_id
"""

ADJUSTED_PRICES_SQL = f"""
SELECT fetch_id, row_no, series_id, date,
       open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close, volume
FROM (SELECT *, CASE WHEN close <> 0 THEN adj_close / close END AS factor FROM ({TYPED_BARS_SQL}))
"""

EMPTY_SERIES_SQL = f"""
SELECT i.series_id AS series_key, 'market_feed' AS source, 'EMPTY_RESPONSE' AS event_type,
       'No data returned for ticker ' || i.series_id AS detail, 'PIPELINE_HALTED' AS disposition
FROM instruments i
WHERE i.listed_on < DATE '2026-06-12' AND (i.delisted_on IS NULL OR i.delisted_on >= DATE '2026-03-04')
  AND i.series_id NOT IN (SELECT series_id FROM ({LOOKBACK_BARS_SQL}))
"""

NULL_CLOSES_SQL = f"""
SELECT series_id AS series_key, count(*) FILTER (WHERE close IS NULL) AS n, 'market_feed' AS source,
       'NULL_VALUES' AS event_type,
       CAST(count(*) FILTER (WHERE close IS NULL) AS VARCHAR) || ' null Close values detected' AS detail,
       'RETAINED_FOR_REVIEW' AS disposition
FROM ({TYPED_BARS_SQL}) GROUP BY series_id HAVING count(*) FILTER (WHERE close IS NULL) > 0
"""

DUPLICATE_BARS_SQL = f"""
SELECT series_id AS series_key, count(*) - count(DISTINCT date) AS surplus, 'market_feed' AS source,
       'DUPLICATE_INDEX' AS event_type,
       CAST(count(*) - count(DISTINCT date) AS VARCHAR)
         || ' duplicate date entries found; keeping last (most recent intraday)' AS detail,
       'DEDUPLICATED_KEEP_LAST' AS disposition
FROM ({TYPED_BARS_SQL}) GROUP BY series_id HAVING count(*) - count(DISTINCT date) > 0
"""

ANNOUNCED_TOTALS_SQL = f"""
SELECT series_key, source, event_type, n AS total, detail, disposition FROM ({NULL_CLOSES_SQL})
UNION ALL SELECT series_key, source, event_type, surplus, detail, disposition FROM ({DUPLICATE_BARS_SQL})
"""

LOG_RETURNS_SQL = f"""
SELECT series_id, date, close,
       CASE WHEN prev <> 0 AND close / prev > 0 THEN ln(close / prev) END AS log_return
FROM (SELECT series_id, date, close, lag(close) OVER (PARTITION BY series_id ORDER BY date) AS prev
      FROM ({CURRENT_BARS_SQL}))
"""

ROLLING_MEAN_SQL = f"""
SELECT series_id, date,
       CASE WHEN count(close) OVER w >= 10 THEN avg(close) OVER w END AS rolling_avg_20d
FROM ({CURRENT_BARS_SQL})
WINDOW w AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT series_id, date,
       CASE WHEN count(log_return) OVER w >= 7 THEN stddev_samp(log_return) OVER w * sqrt(252) END
         AS volatility_14d_ann
FROM ({LOG_RETURNS_SQL})
WINDOW w AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

TRADING_CALENDAR_SQL = f"""
SELECT DISTINCT rate_id, date FROM ({CURRENT_BARS_SQL}) WHERE rate_id IS NOT NULL
"""

BAR_REVISIONS_SQL = f"""
SELECT series_id, date, count(*) AS deliveries, count(DISTINCT close) AS distinct_closes,
       arg_min(close, (fetched_at, fetch_id, row_no)) FILTER (WHERE close IS NOT NULL) AS first_close,
       arg_max(close, (fetched_at, fetch_id, row_no)) FILTER (WHERE close IS NOT NULL) AS last_close,
       CASE WHEN first_close <> 0 THEN (last_close - first_close) / first_close * 100 END AS change_pct
FROM ({TYPED_BARS_SQL}) GROUP BY series_id, date HAVING count(DISTINCT close) >= 2
"""

LATEST_BAR_SQL = f"""
SELECT series_id, date, close, volume, fetch_id, fetched_at FROM ({CURRENT_BARS_SQL})
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY date DESC) = 1
"""

QUALITY_COUNTS_SQL = f"""
SELECT series_id, count(*) AS records, count(*) FILTER (WHERE close IS NULL) AS null_closes,
       count(*) - count(DISTINCT date) AS surplus
FROM ({TYPED_BARS_SQL}) GROUP BY series_id
"""

INGEST_BARS_SQL = f"""
SELECT b.series_id, b.rate_id, b.date, b.open * f AS open, b.high * f AS high, b.low * f AS low, b.close * f AS close,
       b.volume,
       row_number() OVER (PARTITION BY b.series_id, b.date ORDER BY b.fetched_at, b.fetch_id, b.row_no) AS ingest_seq
FROM (SELECT *, CASE WHEN close <> 0 THEN adj_close / close END AS f FROM ({LOOKBACK_BARS_SQL})) b
JOIN instruments i ON i.series_id = b.series_id
WHERE i.listed_on < DATE '2026-06-12' AND (i.delisted_on IS NULL OR i.delisted_on >= DATE '2026-03-04')
"""

STAGE_COUNTS_BASE_SQL = f"""
SELECT 'landed' AS stage, series_id, count(*) AS rows FROM ({TYPED_BARS_SQL}) GROUP BY series_id
UNION ALL SELECT 'lookback', series_id, count(*) FROM ({LOOKBACK_BARS_SQL}) GROUP BY series_id
UNION ALL SELECT 'deduplicated', series_id, count(*) FROM ({CURRENT_BARS_SQL}) GROUP BY series_id
"""


# ---- jobs -------------------------------------------------------------------------------------

def read_feed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Typed bars: one row per distinct delivered record of a series with an instruments row."""
    t = Tables(spark, root)
    return typed_feed_bars(t.feed_bars, t.instruments).select(*S.TYPED_BAR_COLUMNS)


def select_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Typed bars of the 100-day lookback window ending before the run date."""
    t = Tables(spark, root)
    feed = prefilter_lookback(t.feed_bars, AS_OF, LOOKBACK_DAYS, BUFFER_DAYS)
    return in_lookback(typed_feed_bars(feed, t.instruments), AS_OF, LOOKBACK_DAYS, BUFFER_DAYS) \
        .select(*S.TYPED_BAR_COLUMNS)


def to_trading_date(spark: SparkSession, root: str) -> DataFrame:
    """Trading date (exchange wall clock) of every delivered record, with its UTC date for comparison."""
    t = Tables(spark, root)
    f = distinct_deliveries(t.feed_bars).join(t.instruments.select("series_id", "tz"), "series_id")
    return f.select("fetch_id", "row_no", "series_id", "ts", "tz", dates.to_trading_date("ts", "tz").alias("date"),
                    dates.utc_date("ts").alias("utc_date"))


def adjust_prices(spark: SparkSession, root: str) -> DataFrame:
    """Dividend-adjusted open, high, low and close of every typed bar."""
    return scale_prices(read_feed_bars(spark, root)).select(
        "fetch_id", "row_no", "series_id", "date", "open", "high", "low", "close", "volume")


def check_empty_series(spark: SparkSession, root: str) -> DataFrame:
    """Requested series for which the lookback window returned no bar at all."""
    t = Tables(spark, root)
    start, end = lookback_bounds(AS_OF, LOOKBACK_DAYS, BUFFER_DAYS)
    requested = Q.requested_series(t.instruments, start, end)
    return Q.events_only(Q.check_empty_series(requested, select_lookback(spark, root)))


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Schema guard on the landed feed's columns (no rows when all are present)."""
    return Q.check_required_columns(spark, landed_columns(spark, root, "feed_bars")).drop("series_key")


def check_null_closes(spark: SparkSession, root: str) -> DataFrame:
    """Null closing prices per series, counted and retained for review."""
    return Q.check_nulls(read_feed_bars(spark, root)).select("series_key", "n", "source", "event_type",
                                                             "detail", "disposition")


def check_duplicate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Surplus deliveries per series that the keep-last dedup drops."""
    surplus = surplus_per_key(read_feed_bars(spark, root), ["series_id"])
    return Q.check_duplicates(surplus).select("series_key", "surplus", "source", "event_type", "detail",
                                              "disposition")


def dedupe_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """Current bar per series and trading date: the latest delivery wins, whole row."""
    t = Tables(spark, root)
    return curate.current_bars(t.feed_bars, t.instruments)


def log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily log return of the close per series over the current bars."""
    bars = dedupe_keep_last(spark, root)
    return bars.select("series_id", "date", "close",
                       log_return(F.col("close"), series_window(["series_id"])).alias("log_return"))


def rolling_mean_20d(spark: SparkSession, root: str) -> DataFrame:
    """20-row trailing mean of the close per series (at least 10 values)."""
    bars = dedupe_keep_last(spark, root)
    return bars.select("series_id", "date",
                       rolling_mean(F.col("close"), series_window(["series_id"])).alias("rolling_avg_20d"))


def rolling_volatility_14d(spark: SparkSession, root: str) -> DataFrame:
    """14-row annualised volatility of daily log returns per series (at least 7 returns)."""
    w = series_window(["series_id"])
    r = log_returns(spark, root)
    return r.select("series_id", "date", rolling_volatility(F.col("log_return"), w).alias("volatility_14d_ann"))


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Trading days per policy rate: dates on which some series following it has a bar."""
    t = Tables(spark, root)
    return curate.delivered_calendar(t.feed_bars, t.instruments)


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Trading days whose delivered close was revised, with first and last close."""
    return audit.bar_revisions(read_feed_bars(spark, root)).select(
        "series_id", "date", "deliveries", "distinct_closes", "first_close", "last_close", "change_pct")


def approx_bar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct series-days per exchange and year, with exact deliveries and series."""
    t = Tables(spark, root)
    bars = read_feed_bars(spark, root).join(t.instruments.select("series_id", "exchange"), "series_id")
    return bar_coverage(bars).select("exchange", F.col("year").cast("int").alias("year"), "series_days",
                                     "deliveries", "series")


def ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bar ingest: window, trading dates, adjusted prices, events logged, raw layer overwritten."""
    t = Tables(spark, root)
    out = folder(spark, "ingest_bars")
    result = ingest.ingest_bars(t.feed_bars, t.instruments, AS_OF, LOOKBACK_DAYS, BUFFER_DAYS, t.columns("feed_bars"))
    append_quality_events(result.events, f"{out}/quality_log", LOGGED_AT)
    # The log is this run's own, so it decides without running the checks again.
    Q.raise_if_halting(read_quality_log(spark, f"{out}/quality_log"))
    write_table(result.raw_bars, f"{out}/raw_bars", sort_within=["series_id", "date"])
    return spark.read.parquet(f"{out}/raw_bars")


def upsert_raw_bars(spark: SparkSession, root: str) -> DataFrame:
    """Replay the feed into a keyed raw-bar table in yearly batches of fetch time, oldest first."""
    t = Tables(spark, root)
    path = f"{folder(spark, 'upsert_raw_bars')}/current_bars"
    # Copies of a record need no step of their own: the merge keeps one row of a day. So a batch reads its year alone.
    typed = type_bars(t.feed_bars, t.instruments)
    table = incremental.current_bar_table(spark, path)
    year = F.year("fetched_at")
    # Batch ids only (one value per year) reach the driver; the rows stay distributed.
    years = sorted(r[0] for r in typed.select(year).distinct().collect())
    table.reset(typed.select(*S.CURRENT_BAR_COLUMNS, "rate_id").schema)
    incremental.upsert_batches(table, typed, year, years)
    return table.read().select(*S.CURRENT_BAR_COLUMNS)


def archived_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Archive every delivered bar by month and series, and read the lookback window back from the archive."""
    path = f"{folder(spark, 'archived_lookback')}/bars"
    write_archive(read_feed_bars(spark, root), path)
    return in_lookback(spark.read.parquet(path), AS_OF, LOOKBACK_DAYS, BUFFER_DAYS)
