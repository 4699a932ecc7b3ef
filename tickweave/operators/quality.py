"""Data-quality checks. Each returns event rows and returns none when the data is clean.

Event rows have the columns ``series_key, source, event_type, detail,
disposition``; :func:`tickweave.sources.sinks.append_quality_events` stamps
and stores them. Checks are grouped aggregates (partial before the shuffle)
or anti-joins against small tables; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas as S


class PipelineHalted(RuntimeError):
    """Raised after logging when a run produced a halting event; carries those events."""

    def __init__(self, events: DataFrame, message: str = "pipeline halted by a data-quality event"):
        super().__init__(message)
        self.events = events


def as_events(df: DataFrame, source, event_type, detail: Column, disposition,
              series_key: Column | None = None, extra=()) -> DataFrame:
    lit = lambda v: v if isinstance(v, Column) else F.lit(v)
    key = series_key.cast("string") if series_key is not None else F.lit(None).cast("string")
    return df.select(*extra, key.alias("series_key"), lit(source).alias("source"),
                     lit(event_type).alias("event_type"), detail.cast("string").alias("detail"),
                     lit(disposition).alias("disposition"))


def events_only(df: DataFrame) -> DataFrame:
    return df.select(*S.EVENT_COLUMNS)


def no_events(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], S.EVENT)


def requested_series(instruments: DataFrame, window_start, as_of) -> DataFrame:
    """Series a scheduled fetch asks for: listed before ``as_of`` and not delisted before the window."""
    return instruments.filter(
        (F.col("listed_on") < F.lit(as_of).cast("date"))
        & (F.col("delisted_on").isNull() | (F.col("delisted_on") >= F.lit(window_start).cast("date"))))


def split_valid(df: DataFrame, required) -> tuple[DataFrame, DataFrame]:
    """Rows with every required column set, and the complementary rejects; together they are the input."""
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return df.filter(ok), df.filter(~ok)


def check_empty_series(requested: DataFrame, bars: DataFrame, source: str = S.SOURCE_MARKET_FEED,
                       disposition: str = S.PIPELINE_HALTED, key: str = "series_id") -> DataFrame:
    """``EMPTY_RESPONSE`` for each requested series with no row at all (null prices still count)."""
    missing = requested.select(key).join(bars.select(key), key, "left_anti")
    return as_events(missing, source, S.EMPTY_RESPONSE,
                     F.concat(F.lit("No data returned for ticker "), F.col(key)), disposition, F.col(key))


def check_required_columns(spark: SparkSession, columns, required=S.REQUIRED_BAR_COLUMNS,
                           source: str = S.SOURCE_MARKET_FEED) -> DataFrame:
    """One ``SCHEMA_CHANGE`` halt when required columns are missing (exact, case-sensitive names).

    Works on the schema alone and runs no Spark job.
    """
    missing = sorted(set(required) - set(columns))
    rows = [(None, source, S.SCHEMA_CHANGE, "Missing expected columns: " + ", ".join(missing),
             S.PIPELINE_HALTED)] if missing else []
    return spark.createDataFrame(rows, S.EVENT)


def check_nulls(bars: DataFrame, col: str = "close", key: str = "series_id", source: str = S.SOURCE_MARKET_FEED,
                disposition: str = S.RETAINED_FOR_REVIEW, label: str = "Close") -> DataFrame:
    """``NULL_VALUES`` per key with null values in ``col``, counted; the rows are kept."""
    counts = bars.groupBy(key).agg(F.count_if(F.col(col).isNull()).alias("n")).filter(F.col("n") > 0)
    return null_events(counts, key, source, disposition, label)


def null_events(counts: DataFrame, key: str = "series_id", source: str = S.SOURCE_MARKET_FEED,
                disposition: str = S.RETAINED_FOR_REVIEW, label: str = "Close") -> DataFrame:
    """``NULL_VALUES`` per key from its number ``n`` of null values."""
    return as_events(counts, source, S.NULL_VALUES,
                     F.concat(F.col("n").cast("string"), F.lit(f" null {label} values detected")),
                     disposition, F.col(key), extra=[F.col("n").cast("long").alias("n")])


def check_duplicates(surplus: DataFrame, key: str = "series_id", source: str = S.SOURCE_MARKET_FEED) -> DataFrame:
    """``DUPLICATE_INDEX`` per key with surplus deliveries (from ``dedup.surplus_per_key``)."""
    dup = surplus.filter(F.col("surplus") > 0)
    return as_events(dup, source, S.DUPLICATE_INDEX,
                     F.concat(F.col("surplus").cast("string"),
                              F.lit(" duplicate date entries found; keeping last (most recent intraday)")),
                     S.DEDUPLICATED_KEEP_LAST, F.col(key), extra=[F.col("surplus")])


def failure_event_type() -> Column:
    """Event type of a fetch attempt, null for a clean one. Timeouts are tested first."""
    kind, err = F.col("source_kind"), F.col("error_kind")
    api = F.when(err.isNotNull(), F.lit(S.API_ERROR)).when(F.col("rows_returned") == 0, F.lit(S.EMPTY_RESPONSE))
    other = (F.when(err == "timeout", F.lit(S.API_TIMEOUT))
             .when(err.isNotNull() & (F.col("status_code") >= 400), F.lit(S.HTTP_ERROR))
             .when(err.isNotNull(), F.lit(S.SCRAPE_ERROR)))
    return F.when(kind == "api", api).otherwise(other)


def classify_fetch_failures(attempts: DataFrame) -> DataFrame:
    """One halting event per failed attempt, or per API fetch that returned no rows without error."""
    typed = attempts.withColumn("event_type", failure_event_type()).filter(F.col("event_type").isNotNull())
    return typed.select("attempt_id", "source", "target", "started_at", "event_type",
                        F.when(F.col("error_kind").isNotNull(), F.col("error_text")).alias("detail"),
                        F.lit(S.PIPELINE_HALTED).alias("disposition"))


def fetch_failure_events(failures: DataFrame) -> DataFrame:
    """Failures as events; only a market fetch asks for a series."""
    series = F.when(F.col("source") == S.SOURCE_MARKET_FEED, F.col("target"))
    return failures.select(series.alias("series_key"), "source", "event_type", "detail", "disposition")


def check_parse_failures(page_status: DataFrame, stat_files: DataFrame, stat_rows: DataFrame) -> DataFrame:
    """One halting event per page without a table, page with a nested table, or unreadable stat file."""
    no_table = page_status.filter(~F.col("has_table"))
    nested = page_status.filter(F.col("nested_table"))
    pages = as_events(no_table, S.SOURCE_RATE_PAGE, S.EMPTY_RESPONSE,
                      F.concat(F.lit("No tables found on page "), F.col("url")), S.PIPELINE_HALTED,
                      F.col("page_id"), extra=[F.col("page_id").alias("payload_id")]).unionByName(
        as_events(nested, S.SOURCE_RATE_PAGE, S.PARSE_ERROR,
                  F.concat(F.lit("First table on page nests another table: "), F.col("url")),
                  S.PIPELINE_HALTED, F.col("page_id"), extra=[F.col("page_id").alias("payload_id")]))
    unreadable = stat_files.select("file_id", "url").join(stat_rows.select("file_id").distinct(), "file_id",
                                                          "left_anti")
    files = as_events(unreadable, S.SOURCE_STAT_TABLE, S.PARSE_ERROR,
                      F.concat(F.lit("No readable header on line 11 of "), F.col("url")), S.PIPELINE_HALTED,
                      F.col("file_id"), extra=[F.col("file_id").alias("payload_id")])
    return pages.unionByName(files)


def stat_fallback_events(resolved: DataFrame) -> DataFrame:
    """``SCHEMA_CHANGE`` (fallback applied) per statistical file without the 'Series ID' marker."""
    fb = resolved.filter(~F.col("has_marker")).select("file_id", "url").distinct()
    return as_events(fb, S.SOURCE_STAT_TABLE, S.SCHEMA_CHANGE,
                     F.concat(F.lit("Expected 'Series ID' header not found; using first two columns of "),
                              F.col("url")), S.SCHEMA_FALLBACK_APPLIED, F.col("file_id"))


def halting(events: DataFrame) -> DataFrame:
    return events.filter(F.col("disposition") == S.PIPELINE_HALTED)


def raise_if_halting(events: DataFrame) -> None:
    """Raise :class:`PipelineHalted` when a halting event exists (one cheap ``isEmpty`` job)."""
    halts = halting(events)
    if not halts.isEmpty():
        raise PipelineHalted(halts)
