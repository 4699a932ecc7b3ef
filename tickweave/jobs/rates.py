"""Jobs over rate pages, statistical files and the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas as S
from tickweave.functions.dates import utc_date
from tickweave.jobs.common import Tables, folder
from tickweave.jobs import bars as bar_jobs
from tickweave.jobs.bars import dedupe_keep_last
from tickweave.operators import quality as Q
from tickweave.operators.resample import resample_month_last as month_grid_last
from tickweave.operators.windows import change_bps
from tickweave.plans import curate, rates
from tickweave.sources import pages as page_tables
from tickweave.sources.payloads import land_raw_payloads as payload_rows
from tickweave.sources.preamble import read_preamble_tables as preamble_rows
from tickweave.sources.sinks import append_quality_events, write_table

# ---- reference SQL (DuckDB) --------------------------------------------------------------------

FETCH_EVENT_TYPE_SQL = """
CASE WHEN source_kind = 'api' THEN
       CASE WHEN error_kind IS NOT NULL THEN 'API_ERROR' WHEN rows_returned = 0 THEN 'EMPTY_RESPONSE' END
     WHEN error_kind = 'timeout' THEN 'API_TIMEOUT'
     WHEN error_kind IS NOT NULL AND status_code >= 400 THEN 'HTTP_ERROR'
     WHEN error_kind IS NOT NULL THEN 'SCRAPE_ERROR' END
"""

FETCH_FAILURES_SQL = f"""
SELECT attempt_id, source, target, timezone('UTC', started_at) AS started_at, event_type,
       CASE WHEN error_kind IS NOT NULL THEN error_text END AS detail, 'PIPELINE_HALTED' AS disposition
FROM (SELECT *, {FETCH_EVENT_TYPE_SQL} AS event_type FROM fetch_attempts) WHERE event_type IS NOT NULL
"""

HOURLY_FETCH_FAILURES_SQL = f"""
SELECT source, event_type, date_trunc('hour', started_at) AS window_start, count(*) AS failures
FROM ({FETCH_FAILURES_SQL}) GROUP BY ALL
"""

FETCH_HEALTH_SQL = f"""
SELECT source, CAST(timezone('UTC', started_at) AS DATE) AS day, coalesce({FETCH_EVENT_TYPE_SQL}, 'OK') AS outcome,
       count(*) AS attempts, sum(elapsed_ms) AS elapsed_ms_total, max(elapsed_ms) AS max_elapsed_ms
FROM fetch_attempts GROUP BY ALL
"""

RAW_PAYLOADS_SQL = """
SELECT page_id AS payload_id, 'html' AS kind, rate_id, url, timezone('UTC', fetched_at) AS fetched_at,
       octet_length(encode(html)) AS length, encode(html) AS body FROM rate_pages
UNION ALL
SELECT file_id, 'file', rate_id, url, timezone('UTC', fetched_at), octet_length(encode(content)), encode(content)
FROM stat_files
"""

STAT_LINES_SQL = """
SELECT file_id, rate_id, fetched_at, list_transform(string_split(regexp_replace(content, '^\\x{FEFF}', ''), chr(10)),
                                                     lambda l: regexp_replace(l, '\\r$', '')) AS lines
FROM stat_files
"""

PREAMBLE_ROWS_SQL = f"""
SELECT file_id, rate_id, CAST(i AS INTEGER) AS line_no, string_split(lines[11], ',') AS header,
       string_split(lines[i], ',') AS fields
FROM ({STAT_LINES_SQL}), range(12, len(lines) + 1) AS t(i)
WHERE len(lines) >= 11 AND len(string_split(lines[11], ',')) >= 2 AND lines[i] <> ''
"""

STAT_OBSERVATIONS_SQL = f"""
SELECT rate_id, date, rate FROM (
  SELECT p.rate_id, try_strptime(fields[1], '%d/%m/%Y')::DATE AS date,
         CASE WHEN isnan(TRY_CAST(fields[2] AS DOUBLE)) THEN NULL ELSE TRY_CAST(fields[2] AS DOUBLE) END AS rate,
         row_number() OVER (PARTITION BY p.rate_id, try_strptime(fields[1], '%d/%m/%Y')::DATE
                            ORDER BY s.fetched_at DESC, p.file_id DESC) AS rn
  FROM ({PREAMBLE_ROWS_SQL}) p JOIN stat_files s USING (file_id)
  WHERE try_strptime(fields[1], '%d/%m/%Y') IS NOT NULL) WHERE rn = 1
"""


CELL_TEXT_SQL = r"""regexp_replace(replace(replace(replace(replace(replace(regexp_replace(CELL, '<[^>]*>', '', 'g'),
  '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '^[\s\xa0]+|[\s\xa0]+$', '', 'g')"""

PAGE_TABLES_SQL = r"""
WITH p AS (
  SELECT page_id, rate_id, timezone('UTC', fetched_at) AS fetched_at,
         regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table\s*>', 1) AS body
  FROM rate_pages WHERE regexp_matches(html, '(?is)<table\b[^>]*>(.*?)</table\s*>')),
ok AS (SELECT *, regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1) AS rs
       FROM p WHERE NOT regexp_matches(body, '(?is)<table\b')),
h AS (SELECT *, coalesce(list_position(list_transform(rs, lambda r: regexp_matches(r, '(?is)<th\b')), true), 0) AS hpos
      FROM ok)
SELECT page_id, rate_id, fetched_at, CAST(i - hpos AS INTEGER) AS row_no,
       CASE WHEN hpos > 0 THEN list_transform(regexp_extract_all(rs[hpos], '(?is)<th\b[^>]*>(.*?)</th\s*>', 1),
                                              lambda cell: HEADER_TEXT) ELSE [] END AS headers,
       list_transform(regexp_extract_all(rs[i], '(?is)<td\b[^>]*>(.*?)</td\s*>', 1), lambda cell: DATA_TEXT) AS cells
FROM h, range(hpos + 1, len(rs) + 1) AS t(i)
""".replace("HEADER_TEXT", CELL_TEXT_SQL.replace("CELL", "cell")).replace("DATA_TEXT", CELL_TEXT_SQL.replace("CELL", "cell"))

RESOLVED_ROWS_SQL = f"""
SELECT *, coalesce(dpos - 1, 0) AS date_index, coalesce(rpos - 1, 2) AS rate_index,
       dpos IS NULL AS date_fallback, rpos IS NULL AS rate_fallback,
       cells[coalesce(dpos, 1)] AS date_text, cells[coalesce(rpos, 3)] AS rate_text
FROM (SELECT *,
        list_position(list_transform(headers, lambda h: contains(lower(trim(h)), 'date')
                                                  OR contains(lower(trim(h)), 'effective')), true) AS dpos,
        list_position(list_transform(headers, lambda h: contains(lower(trim(h)), 'rate')
                                                  AND NOT contains(lower(trim(h)), 'change')), true) AS rpos
      FROM ({PAGE_TABLES_SQL}))
"""

PARSED_ROWS_SQL = f"""
SELECT *, coalesce(try_strptime(trim(date_text), '%d %b %Y'), try_strptime(trim(date_text), '%d %B %Y'),
                   try_strptime(trim(date_text), '%d/%m/%Y'), try_strptime(trim(date_text), '%d-%b-%Y'),
                   try_strptime(trim(date_text), '%Y-%m-%d'))::DATE AS date,
       TRY_CAST(nullif(regexp_extract(rate_text, '([0-9.]+)', 1), '') AS DOUBLE) AS rate
FROM ({RESOLVED_ROWS_SQL})
"""

DECISIONS_SQL = f"""
SELECT rate_id, date, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY rate_id, date ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM ({PARSED_ROWS_SQL}) WHERE date IS NOT NULL AND rate IS NOT NULL) WHERE rn = 1
"""

EXTRACT_PAGE_TABLES_SQL = f"SELECT page_id, rate_id, row_no, headers, cells FROM ({PAGE_TABLES_SQL})"

NORMALIZE_PAGE_HEADERS_SQL = f"""
SELECT page_id, CAST(p - 1 AS INTEGER) AS position, lower(trim(headers[p])) AS header
FROM ({PAGE_TABLES_SQL}), range(1, len(headers) + 1) AS t(p) WHERE row_no = 1
"""

RESOLVE_RATE_COLUMNS_SQL = f"""
SELECT page_id, CAST(date_index AS INTEGER) AS date_index, CAST(rate_index AS INTEGER) AS rate_index,
       date_fallback, rate_fallback FROM ({RESOLVED_ROWS_SQL}) WHERE row_no = 1
"""

PARSE_RATE_DATES_SQL = f"SELECT page_id, row_no, date_text, date FROM ({PARSED_ROWS_SQL})"

EXTRACT_RATE_NUMBER_SQL = f"SELECT page_id, row_no, rate_text, rate FROM ({PARSED_ROWS_SQL})"

QUARANTINE_SQL = f"""
SELECT page_id, row_no, rate_id, date_text, rate_text FROM ({PARSED_ROWS_SQL}) WHERE date IS NULL OR rate IS NULL
"""


def month_last_sql(observations: str, filled_until: str | None = None) -> str:
    """Monthly grid SQL over (rate_id, date, rate) rows; with ``filled_until`` the gap-filled variant."""
    last = "l" if filled_until is None else f"greatest(l, date_trunc('month', ({filled_until}))::DATE)"
    value = ("mo.rate" if filled_until is None else
             "last_value(mo.rate IGNORE NULLS) OVER (PARTITION BY g.rate_id ORDER BY g.m "
             "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    return f"""
WITH o AS ({observations}),
b AS (SELECT rate_id, date_trunc('month', min(date))::DATE AS f, date_trunc('month', max(date))::DATE AS l
      FROM o GROUP BY rate_id),
g AS (SELECT rate_id, CAST(unnest(generate_series(f, {last}, INTERVAL 1 MONTH)) AS DATE) AS m FROM b),
mo AS (SELECT rate_id, date_trunc('month', date)::DATE AS m, arg_max(rate, date) AS rate
       FROM o WHERE rate IS NOT NULL GROUP BY 1, 2)
SELECT g.rate_id, last_day(g.m) AS month_end, {value} AS rate FROM g LEFT JOIN mo USING (rate_id, m)
"""


def change_bps_sql(grid: str) -> str:
    return f"""
SELECT rate_id, month_end, rate,
       round((rate - lag(rate) OVER (PARTITION BY rate_id ORDER BY month_end)) * 100, 6) AS change_bps
FROM ({grid})
"""


RESAMPLE_MONTH_LAST_SQL = month_last_sql(DECISIONS_SQL)
RESAMPLE_MONTH_LAST_FILLED_SQL = month_last_sql(DECISIONS_SQL, f"SELECT max(date) FROM ({bar_jobs.CURRENT_BARS_SQL})")
RATE_CHANGE_SQL = change_bps_sql(RESAMPLE_MONTH_LAST_SQL)
RATE_CHANGE_FILLED_SQL = change_bps_sql(RESAMPLE_MONTH_LAST_FILLED_SQL)
MONTHLY_CHANGES_FROM_TABLES_SQL = change_bps_sql(month_last_sql(STAT_OBSERVATIONS_SQL))

ASOF_RATE_SQL = f"""
SELECT c.rate_id, c.date, d.date AS decision_date, d.rate
FROM ({bar_jobs.TRADING_CALENDAR_SQL}) c ASOF LEFT JOIN ({DECISIONS_SQL}) d
  ON c.rate_id = d.rate_id AND c.date >= d.date
"""

ALIGN_MONTHLY_SQL = f"""
SELECT c.rate_id, c.date, m.month_end, m.change_bps
FROM ({bar_jobs.TRADING_CALENDAR_SQL}) c ASOF LEFT JOIN ({RATE_CHANGE_SQL}) m
  ON c.rate_id = m.rate_id AND c.date >= m.month_end
"""

ATTACH_RATES_SQL = f"""
SELECT b.series_id, b.date, b.rate_id, a.rate, m.change_bps AS rate_mom_change_bps
FROM ({bar_jobs.CURRENT_BARS_SQL}) b
LEFT JOIN ({ASOF_RATE_SQL}) a ON a.rate_id = b.rate_id AND a.date = b.date
LEFT JOIN ({ALIGN_MONTHLY_SQL}) m ON m.rate_id = b.rate_id AND m.date = b.date
"""


RESOLVE_STAT_COLUMNS_SQL = f"""
SELECT file_id, coalesce(header[1] = 'Series ID', false) AS has_marker,
       CAST(CASE WHEN header[1] = 'Series ID' THEN list_position(header, 'RMCRT') - 1 ELSE 1 END AS INTEGER)
         AS rate_index,
       CASE WHEN header[1] = 'Series ID' THEN NULL ELSE 'SCHEMA_CHANGE' END AS event_type,
       CASE WHEN header[1] = 'Series ID' THEN NULL ELSE 'SCHEMA_FALLBACK_APPLIED' END AS disposition
FROM (SELECT DISTINCT file_id, header FROM ({PREAMBLE_ROWS_SQL}))
"""

COERCE_STAT_VALUES_SQL = f"""
SELECT file_id, line_no, header[p] AS code, try_strptime(fields[1], '%d/%m/%Y')::DATE AS date,
       CASE WHEN isnan(TRY_CAST(fields[p] AS DOUBLE)) THEN NULL ELSE TRY_CAST(fields[p] AS DOUBLE) END AS value
FROM ({PREAMBLE_ROWS_SQL}), range(2, len(header) + 1) AS t(p)
"""

PARSE_FAILURES_SQL = f"""
SELECT page_id AS payload_id, 'rate_page' AS source, 'EMPTY_RESPONSE' AS event_type,
       'No tables found on page ' || url AS detail, 'PIPELINE_HALTED' AS disposition
FROM rate_pages WHERE NOT regexp_matches(html, '(?is)<table\\b[^>]*>(.*?)</table\\s*>')
UNION ALL
SELECT page_id, 'rate_page', 'PARSE_ERROR', 'First table on page nests another table: ' || url, 'PIPELINE_HALTED'
FROM rate_pages WHERE regexp_matches(regexp_extract(html, '(?is)<table\\b[^>]*>(.*?)</table\\s*>', 1),
                                     '(?is)<table\\b')
UNION ALL
SELECT file_id, 'stat_table', 'PARSE_ERROR', 'No readable header on line 11 of ' || url, 'PIPELINE_HALTED'
FROM stat_files WHERE file_id NOT IN (SELECT file_id FROM ({PREAMBLE_ROWS_SQL}))
"""

STAT_FALLBACK_EVENTS_SQL = f"""
SELECT CAST(file_id AS VARCHAR) AS series_key, 'stat_table' AS source, 'SCHEMA_CHANGE' AS event_type,
       'Expected ''Series ID'' header not found; using first two columns of ' || url AS detail,
       'SCHEMA_FALLBACK_APPLIED' AS disposition
FROM stat_files WHERE file_id IN (SELECT file_id FROM ({RESOLVE_STAT_COLUMNS_SQL}) WHERE NOT has_marker)
"""


# ---- page jobs ------------------------------------------------------------------------------------

def extract_page_tables(spark: SparkSession, root: str) -> DataFrame:
    """First HTML table of each rate page: header texts and one row of cell texts per later row."""
    t = Tables(spark, root)
    return page_tables.extract_page_tables(t.rate_pages).select("page_id", "rate_id", "row_no", "headers", "cells")


def normalize_page_headers(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, lower-cased header names of each page table, by position."""
    return rates.page_headers(Tables(spark, root).rate_pages)


def resolve_rate_columns(spark: SparkSession, root: str) -> DataFrame:
    """Date and rate column of each page table, by keyword with positional fallback."""
    return rates.page_columns(Tables(spark, root).rate_pages).drop("rate_id")


def parse_rate_dates(spark: SparkSession, root: str) -> DataFrame:
    """Decision date text and parsed date of every extracted page row."""
    return rates.decision_rows(Tables(spark, root).rate_pages).select("page_id", "row_no", "date_text", "date")


def extract_rate_number(spark: SparkSession, root: str) -> DataFrame:
    """Rate text and the first run of digits and dots read as a number, per extracted row."""
    return rates.decision_rows(Tables(spark, root).rate_pages).select("page_id", "row_no", "rate_text", "rate")


def quarantine_invalid_rates(spark: SparkSession, root: str) -> DataFrame:
    """Extracted page rows that cannot become a decision (no date or no rate)."""
    return rates.ingest_rate_pages(Tables(spark, root).rate_pages).rejects


def decisions(spark: SparkSession, root: str) -> DataFrame:
    return rates.decisions_from_pages(Tables(spark, root).rate_pages)


def ingest_rate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Typed policy decisions per rate from the scraped pages; rejects quarantined, events logged."""
    out = folder(spark, "ingest_rate_pages")
    result = rates.ingest_rate_pages(Tables(spark, root).rate_pages)
    append_quality_events(result.events, f"{out}/quality_log")
    write_table(result.rejects, f"{out}/quarantine")
    write_table(result.decisions, f"{out}/raw_rates")
    return spark.read.parquet(f"{out}/raw_rates")


def resample_month_last(spark: SparkSession, root: str) -> DataFrame:
    """Monthly grid of each policy rate: last decision in the month, empty months null."""
    return month_grid_last(decisions(spark, root), ["rate_id"], "rate")


def resample_month_last_filled(spark: SparkSession, root: str) -> DataFrame:
    """Monthly grid with the rate carried through empty months, up to the latest bar's month."""
    horizon = curate.latest_bar_date(dedupe_keep_last(spark, root))
    return month_grid_last(decisions(spark, root), ["rate_id"], "rate", fill_gaps=True, extend_to=horizon)


def rate_change_bps(spark: SparkSession, root: str) -> DataFrame:
    """Month-on-month change of each policy rate in basis points."""
    return change_bps(resample_month_last(spark, root), ["rate_id"], "rate", "month_end")


def asof_rate_join(spark: SparkSession, root: str) -> DataFrame:
    """Latest decision on or before each trading day of each rate."""
    return curate.asof_rates(curate.trading_calendar(dedupe_keep_last(spark, root)), decisions(spark, root))


def align_monthly_to_daily(spark: SparkSession, root: str) -> DataFrame:
    """Monthly change of the latest month-end label on or before each trading day."""
    return curate.align_monthly(curate.trading_calendar(dedupe_keep_last(spark, root)), rate_change_bps(spark, root))


def attach_rates_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Aligned rate and monthly change attached to every current bar."""
    bars = dedupe_keep_last(spark, root)
    dec = decisions(spark, root)
    aligned = curate.aligned_rates(curate.trading_calendar(bars), dec, rates.monthly_changes(dec))
    return curate.attach_rates(bars.select("series_id", "date", "rate_id"), aligned) \
        .select("series_id", "date", "rate_id", "rate", "rate_mom_change_bps")


# ---- statistical file jobs ----------------------------------------------------------------------

def read_preamble_tables(spark: SparkSession, root: str) -> DataFrame:
    """Header and data rows of each statistical file past its preamble."""
    return preamble_rows(Tables(spark, root).stat_files, ("file_id", "rate_id")) \
        .select("file_id", "rate_id", "line_no", "header", "fields")


def resolve_stat_columns(spark: SparkSession, root: str) -> DataFrame:
    """Marker check and target-rate column of each readable statistical file."""
    rows = rates.stat_table_rows(Tables(spark, root).stat_files)
    files = rows.select("file_id", "has_marker", "rate_index").dropDuplicates(["file_id"])
    fallback = ~F.col("has_marker")
    return files.select("file_id", "has_marker", "rate_index",
                        F.when(fallback, F.lit(S.SCHEMA_CHANGE)).alias("event_type"),
                        F.when(fallback, F.lit(S.SCHEMA_FALLBACK_APPLIED)).alias("disposition"))


def coerce_stat_values(spark: SparkSession, root: str) -> DataFrame:
    """Every statistical table cell typed: month-end date and number per series code."""
    return rates.stat_cells(Tables(spark, root).stat_files)


def stat_observations(spark: SparkSession, root: str) -> DataFrame:
    return rates.ingest_stat_tables(Tables(spark, root).stat_files).observations


def ingest_stat_tables(spark: SparkSession, root: str) -> DataFrame:
    """Monthly target-rate observations per rate from the statistical files, null rates kept."""
    t = Tables(spark, root)
    out = folder(spark, "ingest_stat_tables")
    write_table(payload_rows(t.rate_pages.limit(0), t.stat_files), f"{out}/payloads")
    result = rates.ingest_stat_tables(spark.read.parquet(f"{out}/payloads")
                                      .select(F.col("payload_id").alias("file_id"), "rate_id", "url", "fetched_at",
                                              F.decode("body", "UTF-8").alias("content")))
    append_quality_events(result.events, f"{out}/quality_log")
    write_table(result.observations, f"{out}/raw_monthly_rates")
    return spark.read.parquet(f"{out}/raw_monthly_rates")


def monthly_rate_changes_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Month-on-month change in basis points of the target rate from the statistical files."""
    return rates.monthly_changes(stat_observations(spark, root))


def land_raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every downloaded page and file body stored unchanged with its byte length."""
    t = Tables(spark, root)
    out = f"{folder(spark, 'land_raw_payloads')}/payloads"
    write_table(payload_rows(t.rate_pages, t.stat_files), out)
    return spark.read.parquet(out)


# ---- fetch log jobs ------------------------------------------------------------------------------

def classify_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed or empty fetch attempts mapped to event types (timeouts first)."""
    return Q.classify_fetch_failures(Tables(spark, root).fetch_attempts)


def fetch_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, outcomes and time spent per source and UTC day."""
    fa = Tables(spark, root).fetch_attempts
    outcome = F.coalesce(Q.failure_event_type(), F.lit("OK"))
    return fa.groupBy("source", utc_date("started_at").alias("day"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("elapsed_ms").cast("long").alias("elapsed_ms_total"),
        F.max("elapsed_ms").alias("max_elapsed_ms"))


def check_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """One halting event per page or statistical file without a readable table."""
    t = Tables(spark, root)
    status = page_tables.page_table_status(t.rate_pages)
    rows = preamble_rows(t.stat_files, ("file_id",))
    return Q.check_parse_failures(status, t.stat_files, rows).select(
        "payload_id", "source", "event_type", "detail", "disposition")
