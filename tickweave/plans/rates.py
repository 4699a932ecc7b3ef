"""Policy rates: decisions from scraped pages and monthly observations from statistical files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave import schemas as S
from tickweave.operators import quality as Q
from tickweave.operators.columns import (TARGET_SERIES_CODE, coerce_stat_cells, read_decision_cells,
                                         resolve_rate_columns, resolve_stat_columns, stat_date)
from tickweave.operators.dedup import keep_last
from tickweave.operators.resample import resample_month_last
from tickweave.operators.windows import change_bps
from tickweave.functions.numbers import coerce_numeric
from tickweave.sources.pages import extract_page_tables, normalize_headers, page_table_status
from tickweave.sources.preamble import read_preamble_tables


@dataclass
class RateIngest:
    decisions: DataFrame
    rejects: DataFrame
    events: DataFrame


def decision_rows(rate_pages: DataFrame, signed: bool = False) -> DataFrame:
    """Every extracted page row with its resolved columns, cell texts and parsed date and rate."""
    return read_decision_cells(resolve_rate_columns(extract_page_tables(rate_pages)), signed=signed)


def decisions_from_pages(rate_pages: DataFrame, signed: bool = False) -> DataFrame:
    """Typed decisions (rate_id, date, rate): valid rows of all pages, latest page per (rate_id, date)."""
    valid = decision_rows(rate_pages, signed=signed).filter(F.col("date").isNotNull() & F.col("rate").isNotNull())
    return keep_last(valid.select("rate_id", "date", "rate", "fetched_at", "page_id"),
                     ["rate_id", "date"], ["fetched_at", "page_id"]).select(*S.DECISION_COLUMNS)


def page_headers(rate_pages: DataFrame) -> DataFrame:
    """One row per page table header position: trimmed, lower-cased names."""
    tables = extract_page_tables(rate_pages).filter(F.col("row_no") == 1)
    return tables.select("page_id", F.posexplode(normalize_headers("headers")).alias("position", "header")) \
                 .withColumn("position", F.col("position").cast("int"))


def page_columns(rate_pages: DataFrame) -> DataFrame:
    tables = extract_page_tables(rate_pages).filter(F.col("row_no") == 1)
    return resolve_rate_columns(tables).select("page_id", "rate_id", "date_index", "rate_index",
                                               "date_fallback", "rate_fallback")


def ingest_rate_pages(rate_pages: DataFrame, signed: bool = False) -> RateIngest:
    """Typed decisions per rate, the rejected rows, and the events of the ingest.

    Valid rows of all pages are merged: per (rate_id, date) the page fetched
    last (then the greatest page id) wins. Rows whose date or rate cannot be
    read are returned as rejects with their page id and counted in a
    ``NULL_VALUES`` event (disposition ``QUARANTINED``) per page.
    """
    rows = decision_rows(rate_pages, signed=signed)
    rejects = rows.filter(F.col("date").isNull() | F.col("rate").isNull()).select(
        "page_id", "row_no", "rate_id", "date_text", "rate_text")
    decisions = decisions_from_pages(rate_pages, signed=signed)
    status = page_table_status(rate_pages)
    spark = rate_pages.sparkSession
    parse = Q.check_parse_failures(status, spark.createDataFrame([], S.STAT_FILES),
                                   spark.createDataFrame([], "file_id bigint"))
    cols = page_columns(rate_pages)
    fallback = cols.filter(F.col("date_fallback") | F.col("rate_fallback"))
    fb_detail = F.concat(F.lit("Header keywords not found; using column positions date="),
                         F.col("date_index").cast("string"), F.lit(", rate="), F.col("rate_index").cast("string"))
    fallback_events = Q.as_events(fallback, S.SOURCE_RATE_PAGE, S.SCHEMA_CHANGE, fb_detail,
                                  S.SCHEMA_FALLBACK_APPLIED, F.col("page_id"))
    per_page = rejects.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
    quarantine = Q.as_events(per_page, S.SOURCE_RATE_PAGE, S.NULL_VALUES,
                             F.concat(F.col("n").cast("string"), F.lit(" rows without a readable date or rate quarantined")),
                             S.QUARANTINED, F.col("page_id"))
    events = Q.events_only(parse).unionByName(fallback_events).unionByName(quarantine)
    return RateIngest(decisions, rejects, events)


@dataclass
class StatIngest:
    observations: DataFrame
    events: DataFrame


def stat_table_rows(stat_files: DataFrame, code: str = TARGET_SERIES_CODE) -> DataFrame:
    """Data rows of the statistical files with the marker check and target column resolved."""
    return resolve_stat_columns(read_preamble_tables(stat_files, ("file_id", "rate_id", "fetched_at", "url")),
                                code=code)


def stat_cells(stat_files: DataFrame) -> DataFrame:
    rows = read_preamble_tables(stat_files)
    return coerce_stat_cells(rows).select("file_id", "line_no", "code", "date", "value")


def ingest_stat_tables(stat_files: DataFrame, code: str = TARGET_SERIES_CODE) -> StatIngest:
    """Monthly target-rate observations per rate, null rates kept.

    The date is field 1 (rows without a valid date are dropped); the rate is
    the column of ``code``, or field 2 in files without the 'Series ID' marker. A
    file with the marker but not the code gives an event and no rows. Per
    (rate_id, date) the file fetched last, then the greatest file id, wins.
    """
    rows = stat_table_rows(stat_files, code)
    obs = rows.filter(F.col("rate_index").isNotNull()).select("rate_id", "fetched_at", "file_id",
                      stat_date(F.get(F.col("fields"), 0)).alias("date"),
                      coerce_numeric(F.get(F.col("fields"), F.col("rate_index"))).alias("rate")).filter(F.col("date").isNotNull())
    observations = keep_last(obs, ["rate_id", "date"], ["fetched_at", "file_id"]).select(*S.DECISION_COLUMNS)
    spark = stat_files.sparkSession
    empty_status = spark.createDataFrame([], "page_id bigint, url string, has_table boolean, nested_table boolean")
    parse = Q.events_only(Q.check_parse_failures(empty_status, stat_files, rows))
    lacking = rows.filter(F.col("rate_index").isNull()).select("file_id", "url").distinct()
    lacking = Q.as_events(lacking, S.SOURCE_STAT_TABLE, S.SCHEMA_CHANGE,
                          F.concat(F.lit(f"No column {code} in "), F.col("url")), S.SERIES_SKIPPED, F.col("file_id"))
    fallback = Q.stat_fallback_events(rows).unionByName(lacking)
    nulls = Q.events_only(Q.check_nulls(observations, col="rate", key="rate_id", source=S.SOURCE_STAT_TABLE,
                                        label="rate"))
    return StatIngest(observations, parse.unionByName(fallback).unionByName(nulls))


def monthly_changes(observations: DataFrame, fill_gaps: bool = False, extend_to=None, by=()) -> DataFrame:
    """Month-end grid of each rate with its month-on-month change in basis points."""
    keys = [*by, "rate_id"]
    grid = resample_month_last(observations, keys, "rate", fill_gaps=fill_gaps, extend_to=extend_to)
    return change_bps(grid, keys, "rate", "month_end")
