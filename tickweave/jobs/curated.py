"""Jobs over the curated layer: curate, report, refresh, incremental refresh and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas as S
from tickweave.jobs import bars as bar_jobs
from tickweave.jobs import rates as rate_jobs
from tickweave.jobs.common import (AS_OF, BUFFER_DAYS, CATCH_UP_DATES, CATCH_UP_DAYS, INCREMENTAL_CUTOFF, LOGGED_AT,
                                   LOOKBACK_DAYS, Tables, folder)
from tickweave.operators import quality as Q
from tickweave.operators import report as R
from tickweave.operators.approx import volatility_quantiles
from tickweave.operators.bars import lookback_bounds
from tickweave.operators.dedup import surplus_per_key
from tickweave.plans import audit, catch_up, curate, incremental, rates, refresh
from tickweave.plans.report import market_report as build_report
from tickweave.sources.landed import read_feed_bars as typed_feed_bars, type_bars
from tickweave.sources.pages import page_table_status
from tickweave.sources.preamble import read_preamble_tables
from tickweave.sources.sinks import append_quality_events, read_quality_log, write_curated, write_table


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

def curated_sql(rates_sql: str, changes_sql: str, bars_sql: str = bar_jobs.CURRENT_BARS_SQL) -> str:
    """Curated rows: window metrics on the current bars, as-of rate and as-of monthly change."""
    calendar = f"SELECT DISTINCT rate_id, date FROM ({bars_sql}) WHERE rate_id IS NOT NULL"
    return f"""
WITH b AS ({bars_sql}),
lr AS (SELECT *, CASE WHEN prev <> 0 AND close / prev > 0 THEN ln(close / prev) END AS r
       FROM (SELECT *, lag(close) OVER (PARTITION BY series_id ORDER BY date) AS prev FROM b)),
m AS (SELECT *, CASE WHEN count(close) OVER w20 >= 10 THEN avg(close) OVER w20 END AS rolling_avg_20d,
             CASE WHEN count(r) OVER w14 >= 7 THEN stddev_samp(r) OVER w14 * sqrt(252) END AS volatility_14d_ann
      FROM lr
      WINDOW w20 AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
             w14 AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
cal AS ({calendar}),
a AS (SELECT c.rate_id, c.date, d.rate FROM cal c ASOF LEFT JOIN ({rates_sql}) d
      ON c.rate_id = d.rate_id AND c.date >= d.date),
al AS (SELECT c.rate_id, c.date, x.change_bps FROM cal c ASOF LEFT JOIN ({changes_sql}) x
       ON c.rate_id = x.rate_id AND c.date >= x.month_end)
SELECT m.series_id, m.date, m.open, m.high, m.low, m.close, m.volume, m.rolling_avg_20d, m.volatility_14d_ann,
       a.rate, al.change_bps AS rate_mom_change_bps
FROM m LEFT JOIN a ON a.rate_id = m.rate_id AND a.date = m.date
       LEFT JOIN al ON al.rate_id = m.rate_id AND al.date = m.date
"""


CURATED_SQL = curated_sql(rate_jobs.DECISIONS_SQL, rate_jobs.RATE_CHANGE_SQL)
CURATED_FILLED_SQL = curated_sql(rate_jobs.DECISIONS_SQL, rate_jobs.RATE_CHANGE_FILLED_SQL)
CURATED_STAT_RATES_SQL = curated_sql(rate_jobs.STAT_OBSERVATIONS_SQL, rate_jobs.MONTHLY_CHANGES_FROM_TABLES_SQL)

# The daily run sees only pages fetched before its run date and only its lookback window of bars.
_PAGES_BEFORE_RUN = "FROM (SELECT * FROM rate_pages WHERE fetched_at < TIMESTAMPTZ '2026-06-12 00:00:00+00') AS rate_pages"
_RUN_DECISIONS_SQL = rate_jobs.DECISIONS_SQL.replace("FROM rate_pages", _PAGES_BEFORE_RUN)
DAILY_REFRESH_SQL = curated_sql(
    _RUN_DECISIONS_SQL, rate_jobs.change_bps_sql(rate_jobs.month_last_sql(_RUN_DECISIONS_SQL)),
    f"SELECT * FROM ({bar_jobs.INGEST_BARS_SQL}) QUALIFY row_number() OVER "
    f"(PARTITION BY series_id, date ORDER BY ingest_seq DESC) = 1")

RUN_EVENTS_SQL = f"""
SELECT series_key, source, event_type, detail, disposition FROM ({bar_jobs.EMPTY_SERIES_SQL})
UNION ALL SELECT series_key, source, event_type, detail, disposition FROM ({bar_jobs.NULL_CLOSES_SQL})
UNION ALL SELECT series_key, source, event_type, detail, disposition FROM ({bar_jobs.DUPLICATE_BARS_SQL})
UNION ALL SELECT CAST(payload_id AS VARCHAR), source, event_type, detail, disposition
          FROM ({rate_jobs.PARSE_FAILURES_SQL})
UNION ALL SELECT CASE WHEN source = 'market_feed' THEN target END, source, event_type, detail, disposition FROM ({rate_jobs.FETCH_FAILURES_SQL})
"""

HALTING_EVENTS_SQL = f"""
SELECT series_key, source, event_type, detail, disposition FROM ({bar_jobs.EMPTY_SERIES_SQL})
UNION ALL SELECT NULL, source, event_type, detail, disposition FROM ({rate_jobs.PARSE_FAILURES_SQL})
UNION ALL SELECT NULL, source, event_type, detail, disposition FROM ({rate_jobs.FETCH_FAILURES_SQL})
"""

QUALITY_EVENTS_SQL = f"""
SELECT TIMESTAMP '2026-06-12 02:00:00' AS timestamp_utc, source, event_type, detail, disposition, series_key
FROM ({RUN_EVENTS_SQL} UNION ALL {rate_jobs.STAT_FALLBACK_EVENTS_SQL})
"""

TRAILING_DAYS_SQL = f"""
SELECT * FROM ({CURATED_SQL}) QUALIFY date >= max(date) OVER (PARTITION BY series_id) - INTERVAL 90 DAY
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT series_id, date AS as_at, close, rate, volatility_14d_ann FROM ({CURATED_SQL})
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY date DESC) = 1
"""

LAST_NON_NULL_CHANGE_SQL = f"""
SELECT series_id, date, rate, rate_mom_change_bps AS change_bps FROM ({TRAILING_DAYS_SQL})
WHERE rate_mom_change_bps IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY date DESC) = 1
"""

RAG_CASE_SQL = """CASE WHEN v IS NULL OR isnan(v) THEN ['NO_DATA', 'No Data', '#999999']
     WHEN v >= 0.25 THEN ['RED', 'RED — High market stress', '#E63946']
     WHEN v >= 0.15 THEN ['AMBER', 'AMBER — Elevated volatility', '#F4A261']
     ELSE ['GREEN', 'GREEN — Normal conditions', '#2A9D8F'] END"""

RAG_STATUS_SQL = f"""
SELECT series_id, date, s[1] AS status, s[2] AS label, s[3] AS colour
FROM (SELECT *, {RAG_CASE_SQL.replace("v ", "volatility_14d_ann ").replace("(v)", "(volatility_14d_ann)")} AS s
      FROM ({CURATED_SQL}))
"""

MATERIAL_RATE_MOVE_SQL = f"""
SELECT series_id, date, rate, change_bps, CASE WHEN change_bps < 0 THEN 'Cut' ELSE 'Hike' END AS move,
       CASE WHEN change_bps < 0 THEN 'Cut' ELSE 'Hike' END || ' ' || CAST(CAST(round(abs(change_bps)) AS BIGINT) AS VARCHAR)
         || 'bps' AS text
FROM ({LAST_NON_NULL_CHANGE_SQL}) WHERE abs(change_bps) >= 25
"""

def standing_sql(as_of) -> str:
    """Latest row of every series in one run of the longer window."""
    start, _ = lookback_bounds(as_of, CATCH_UP_DAYS, BUFFER_DAYS)
    run = DAILY_REFRESH_SQL.replace("2026-03-04", str(start)).replace("2026-06-12", str(as_of))
    return f"""
SELECT DATE '{as_of}' AS as_of, series_id, bars, date AS as_at, close, rate, volatility_14d_ann, s[1] AS status
FROM (SELECT *, {RAG_CASE_SQL.replace("v ", "volatility_14d_ann ").replace("(v)", "(volatility_14d_ann)")} AS s,
             count(*) OVER (PARTITION BY series_id) AS bars FROM ({run}))
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY date DESC) = 1
"""


CATCH_UP_SQL = " UNION ALL ".join(f"({standing_sql(day)})" for day in CATCH_UP_DATES)

STATUS_SUMMARY_SQL = f"""
SELECT series_id, as_at, close, rate, volatility_14d_ann, s[1] AS status, s[2] AS label, s[3] AS colour,
       'Data as at ' || coalesce(strftime(as_at, '%d %b %Y'), 'n/a') || '  |  ' || series_id || ': '
       || coalesce(format('{{:,.0f}}', close), 'n/a') || '  |  Policy rate: '
       || coalesce(printf('%.2f%%', rate), 'n/a') AS headline
FROM (SELECT *, {RAG_CASE_SQL.replace("v ", "volatility_14d_ann ").replace("(v)", "(volatility_14d_ann)")} AS s
      FROM ({LATEST_SNAPSHOT_SQL}))
"""

FORMAT_METRICS_SQL = f"""
SELECT series_id, strftime(as_at, '%d %b %Y') AS date_text, format('{{:,.0f}}', close) AS close_text,
       printf('%.1f%%', volatility_14d_ann * 100) AS vol_text, printf('%.2f%%', rate) AS rate_text
FROM ({LATEST_SNAPSHOT_SQL})
"""

CHART_SERIES_SQL = f"""
WITH t AS ({TRAILING_DAYS_SQL})
SELECT series_id, date, 'price' AS panel, 'close' AS metric, close AS value,
       NULL::DOUBLE AS amber_level, NULL::DOUBLE AS red_level FROM t
UNION ALL SELECT series_id, date, 'price', 'rolling_avg_20d', rolling_avg_20d, NULL, NULL FROM t
UNION ALL SELECT series_id, date, 'volatility', 'volatility_pct', volatility_14d_ann * 100, 15.0, 25.0 FROM t
UNION ALL SELECT series_id, date, 'rate', 'rate', rate, NULL, NULL FROM t
"""

RAG_STATUS_HISTORY_SQL = f"""
SELECT series_id, CAST(year(date) AS INTEGER) AS year, status, count(*) AS days FROM ({RAG_STATUS_SQL})
GROUP BY ALL
"""

WATCH_LIST_SQL = f"""
SELECT s.series_id, s.as_at, s.status, m.move, m.change_bps
FROM ({STATUS_SUMMARY_SQL}) s LEFT JOIN ({MATERIAL_RATE_MOVE_SQL}) m USING (series_id)
WHERE s.status IN ('AMBER', 'RED') OR m.move IS NOT NULL
"""

STAGE_ROW_COUNTS_SQL = f"""
{bar_jobs.STAGE_COUNTS_BASE_SQL}
UNION ALL SELECT 'curated', series_id, count(*) FROM ({CURATED_SQL}) GROUP BY series_id
UNION ALL SELECT 'report', series_id, count(*) FROM ({TRAILING_DAYS_SQL}) GROUP BY series_id
"""


def curated_rows(spark: SparkSession, root: str, fill_gaps: bool = False) -> DataFrame:
    t = Tables(spark, root)
    bars = curate.current_bars(t.feed_bars, t.instruments)
    return curate.curate(bars, rates.decisions_from_pages(t.rate_pages), fill_gaps=fill_gaps,
                         calendar=curate.delivered_calendar(t.feed_bars, t.instruments))


def curate_market_series(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: curated table with rolling mean, volatility, as-of rate and monthly change.

    Logs ``DUPLICATE_INDEX`` per series with surplus deliveries and overwrites
    the curated table (a rerun writes the same table).
    """
    t = Tables(spark, root)
    out = folder(spark, "curate_market_series")
    dup = Q.check_duplicates(surplus_per_key(typed_feed_bars(t.feed_bars, t.instruments), ["series_id"]))
    append_quality_events(Q.events_only(dup), f"{out}/quality_log", LOGGED_AT)
    write_curated(curated_rows(spark, root), f"{out}/curated")
    return spark.read.parquet(f"{out}/curated")


def curate_market_series_filled(spark: SparkSession, root: str) -> DataFrame:
    """Curated table with the rate carried through empty months (a hold reads 0, past rows stable)."""
    return curated_rows(spark, root, fill_gaps=True)


def curate_with_stat_rates(spark: SparkSession, root: str) -> DataFrame:
    """Curated table with the policy rate from the monthly statistical files."""
    t = Tables(spark, root)
    bars = curate.current_bars(t.feed_bars, t.instruments)
    obs = rates.ingest_stat_tables(t.stat_files).observations
    return curate.curate(bars, obs, monthly=rates.monthly_changes(obs))


def trailing_days(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows of the last 90 calendar days of each series (metrics from the full history)."""
    return R.trailing_days(curated_rows(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest curated row per series: date, close, rate, volatility (nulls not skipped)."""
    return R.latest_snapshot(curated_rows(spark, root))


def last_non_null_change(spark: SparkSession, root: str) -> DataFrame:
    """Latest day of each series' trailing window with a non-null monthly rate change."""
    return R.last_non_null_change(trailing_days(spark, root))


def rag_status(spark: SparkSession, root: str) -> DataFrame:
    """Red, amber or green status of every curated day's volatility."""
    return R.with_rag_status(curated_rows(spark, root)).select("series_id", "date", "status", "label", "colour")


def format_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Display texts of each series' latest snapshot."""
    return R.format_snapshot(latest_snapshot(spark, root))


def material_rate_move(spark: SparkSession, root: str) -> DataFrame:
    """Material policy move (at least 25 bps) per series in its trailing window."""
    return R.material_rate_move(last_non_null_change(spark, root))


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline per series: as-at date, close, rate and status of the latest volatility."""
    return R.status_summary(latest_snapshot(spark, root))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Long chart data of each series' trailing window."""
    return R.chart_series(trailing_days(spark, root)).select(
        "series_id", "date", "panel", "metric", "value", "amber_level", "red_level")


def market_report(spark: SparkSession, root: str) -> DataFrame:
    """Report job: writes status, rate-move and chart tables; returns the status rows."""
    out = folder(spark, "market_report")
    # The curated input is written once and read back, so the three report tables do not recompute it.
    write_table(curated_rows(spark, root), f"{out}/curated", sort_within=["series_id", "date"])
    report = build_report(spark.read.parquet(f"{out}/curated"), LOOKBACK_DAYS)
    write_table(report.summary, f"{out}/status")
    write_table(report.moves, f"{out}/material_rate_move")
    write_table(report.chart, f"{out}/chart_series")
    return spark.read.parquet(f"{out}/status").select(
        "series_id", "as_at", "close", "rate", "volatility_14d_ann", "status", "label", "colour", "headline")


def watch_list(spark: SparkSession, root: str) -> DataFrame:
    """Series to watch: latest status AMBER or RED, or a material rate move in the window."""
    cur = curated_rows(spark, root)
    summary = R.status_summary(R.latest_snapshot(cur))
    moves = R.material_rate_move(R.last_non_null_change(R.trailing_days(cur)))
    return R.watch_list(summary, moves)


def rag_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Trading days per series, year and status over the whole history."""
    return R.status_history(curated_rows(spark, root)).select(
        "series_id", F.col("year").cast("int").alias("year"), "status", "days")


def approx_volatility_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the latest volatility across series, per exchange."""
    t = Tables(spark, root)
    snap = latest_snapshot(spark, root).join(t.instruments.select("series_id", "exchange"), "series_id")
    return volatility_quantiles(snap)


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per series after each stage of the flow."""
    t = Tables(spark, root)
    start, end = lookback_bounds(AS_OF, LOOKBACK_DAYS, BUFFER_DAYS)
    return R.stage_row_counts(typed_feed_bars(t.feed_bars, t.instruments),
                              (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))


def run_events(spark: SparkSession, root: str, series_only: bool = False) -> DataFrame:
    """All check events of one run (every disposition), series or payload id as key.

    With ``series_only``, events about a payload or a fetch have no key.
    """
    t = Tables(spark, root)
    typed = typed_feed_bars(t.feed_bars, t.instruments)
    start, end = lookback_bounds(AS_OF, LOOKBACK_DAYS, BUFFER_DAYS)
    requested = Q.requested_series(t.instruments, start, end)
    payload_events = [
        Q.events_only(Q.check_parse_failures(page_table_status(t.rate_pages), t.stat_files,
                                             read_preamble_tables(t.stat_files, ("file_id",)))),
        Q.fetch_failure_events(Q.classify_fetch_failures(t.fetch_attempts)),
    ]
    if series_only:
        payload_events = [p.withColumn("series_key", F.lit(None).cast("string")) for p in payload_events]
    parts = [
        Q.events_only(Q.check_empty_series(requested, bar_jobs.select_lookback(spark, root))),
        Q.check_required_columns(spark, t.columns("feed_bars")),
        Q.events_only(Q.check_nulls(typed)),
        Q.events_only(Q.check_duplicates(surplus_per_key(typed, ["series_id"]))),
        *payload_events,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def halt_on_fatal(spark: SparkSession, root: str) -> DataFrame:
    """Log all check events, then stop before any data write on a halting event.

    Returns the halting events (the run stops; no data table is written).
    """
    out = folder(spark, "halt_on_fatal")
    append_quality_events(run_events(spark, root, series_only=True), f"{out}/quality_log", LOGGED_AT)
    # The log is this run's own, so it decides without running the checks again.
    events = read_quality_log(spark, f"{out}/quality_log").select(*S.EVENT_COLUMNS)
    try:
        Q.raise_if_halting(events)
    except Q.PipelineHalted as halt:
        return halt.events
    write_table(curated_rows(spark, root), f"{out}/curated")
    return Q.halting(events)


def quality_events(spark: SparkSession, root: str) -> DataFrame:
    """All events of one run stamped with the run time and appended to the quality log."""
    t = Tables(spark, root)
    out = f"{folder(spark, 'quality_events')}/quality_log"
    fallback = Q.stat_fallback_events(rates.stat_table_rows(t.stat_files))
    stamped = append_quality_events(run_events(spark, root).unionByName(fallback), out, LOGGED_AT)
    return stamped.select(*S.QUALITY_LOG_COLUMNS)


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily entry point: ingest bars and pages, curate, report; checks halt before any write."""
    t = Tables(spark, root)
    paths = refresh.RefreshPaths.under(folder(spark, "daily_refresh"))
    return refresh.daily_refresh(t.feed_bars, t.instruments, t.rate_pages, t.fetch_attempts, AS_OF, paths,
                                 LOOKBACK_DAYS, BUFFER_DAYS, logged_at=LOGGED_AT, landed_columns=t.columns("feed_bars"))


def daily_refresh_quality_log(spark: SparkSession, root: str) -> DataFrame:
    """What one daily refresh appends to an empty quality log, also when it halts."""
    t = Tables(spark, root)
    paths = refresh.RefreshPaths.under(folder(spark, "daily_refresh"))
    try:
        refresh.daily_refresh(t.feed_bars, t.instruments, t.rate_pages, t.fetch_attempts, AS_OF, paths,
                              LOOKBACK_DAYS, BUFFER_DAYS, logged_at=LOGGED_AT, landed_columns=t.columns("feed_bars"))
    except Q.PipelineHalted:
        pass  # the log tells why
    return read_quality_log(spark, paths.quality_log)


def catch_up_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh several missed run dates in one pass, each with its own tables, and show where every series stood."""
    t = Tables(spark, root)
    out = folder(spark, "catch_up_refresh")
    return catch_up.catch_up(t.feed_bars, t.instruments, t.rate_pages, t.fetch_attempts, CATCH_UP_DATES,
                             refresh.RefreshPaths.under(out), f"{out}/coverage", CATCH_UP_DAYS, BUFFER_DAYS,
                             t.columns("feed_bars"))


def incremental_curate(spark: SparkSession, root: str) -> DataFrame:
    """Build the gap-filled curated table from deliveries before the cutoff, then refresh it incrementally."""
    t = Tables(spark, root)
    base = folder(spark, "incremental_curate")
    bars_table = incremental.current_bar_table(spark, f"{base}/current_bars")
    cur_table = incremental.curated_table(spark, f"{base}/curated")
    typed = type_bars(t.feed_bars, t.instruments).select(*S.CURRENT_BAR_COLUMNS, "rate_id")
    cutoff = F.lit(INCREMENTAL_CUTOFF)
    decisions = rates.decisions_from_pages(t.rate_pages)
    bars_table.reset(typed.schema)
    cur_table.reset(spark.createDataFrame([], curate.curate(curate.current_bars(t.feed_bars, t.instruments),
                                                            decisions).schema).schema)
    # Initial build from the older deliveries.
    bars_table.merge(typed.filter(F.col("fetched_at") < cutoff))
    days = bars_table.read_all()
    initial = curate.curate(bars_table.read(), decisions, fill_gaps=True, calendar=curate.trading_calendar(days),
                            latest=curate.latest_bar_date(days), rates_path=f"{base}/initial_rates")
    cur_table.merge(initial)
    # Incremental refresh with the newer deliveries.
    new = typed.filter(F.col("fetched_at") >= cutoff)
    bars_table.merge(new)
    affected = incremental.affected_from(new, None, None)
    cur_table.merge(incremental.recompute_curated(bars_table.read(), affected, decisions, fill_gaps=True,
                                                  days=bars_table.read_all(), rates_path=f"{base}/rates"))
    return cur_table.read().select(*S.CURATED_COLUMNS)


def restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Values of the 2025 month-end curated runs that a later run changed."""
    t = Tables(spark, root)
    return audit.restatement_audit(t.feed_bars, t.instruments, t.rate_pages,
                                   rates_path=f"{folder(spark, 'restatement_audit')}/rates")
