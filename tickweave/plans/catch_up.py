"""Catching up missed daily runs in one pass, with a partition of its own for each run in every table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave import schemas as S
from tickweave.operators import quality as Q
from tickweave.operators.bars import adjust_prices, lookback_bounds, prefilter_lookback
from tickweave.operators.dedup import keep_last
from tickweave.plans.audit import decisions_by_run
from tickweave.plans.curate import curate
from tickweave.plans.ingest import ingest_seq
from tickweave.plans.rates import ingest_rate_pages
from tickweave.plans.refresh import RefreshPaths, failure_events
from tickweave.plans.report import market_report
from tickweave.sources.landed import read_feed_bars
from tickweave.sources.sinks import append_new_events, replace_parts

RUN = "as_of"


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def requested_by_run(instruments: DataFrame, runs: list[dt.date], days: int, buffer_days: int) -> DataFrame:
    """The series that each run asks for, with the first date of the run's window."""
    asked = []
    for run in runs:
        start, end = lookback_bounds(run, days, buffer_days)
        asked.append(Q.requested_series(instruments, start, end).select(
            F.lit(end).alias(RUN), F.lit(start).alias("_start"), "series_id"))
    return reduce(DataFrame.unionByName, asked)


def in_windows(rows: DataFrame, asked: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with a series and date, once for each run whose window holds them."""
    a, r = asked.alias("a"), rows.alias("r")
    held = (F.col("a.series_id") == F.col("r.series_id")) & (F.col("date") >= F.col("_start")) & (F.col("date") < F.col(RUN))
    return a.join(r, held, how).select(RUN, "a.series_id", *[F.col(f"r.{c}") for c in rows.columns if c != "series_id"])


def window_coverage(bars: DataFrame, asked: DataFrame) -> DataFrame:
    """Records, surplus deliveries and null closes of every requested series in each run's window.

    Deliveries are counted by day before they meet the runs. A series without a bar has zero records.
    """
    days = bars.groupBy("series_id", "date").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("close").isNull()).alias("null_closes"))
    return in_windows(days, asked, "left").groupBy(RUN, "series_id").agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.coalesce(F.sum(F.col("records") - 1), F.lit(0)).alias("surplus"),
        F.coalesce(F.sum("null_closes"), F.lit(0)).alias("n"))


def coverage_events(coverage: DataFrame) -> DataFrame:
    """What one run's checks of its bars have to say."""
    empty = Q.check_empty_series(coverage, coverage.filter("records > 0"), disposition=S.SERIES_SKIPPED)
    no_bars = Q.as_events(coverage.agg(F.coalesce(F.sum("records"), F.lit(0)).alias("all")).filter("all = 0"),
                          S.SOURCE_MARKET_FEED, S.EMPTY_RESPONSE, F.lit("No bars in the lookback window"), S.PIPELINE_HALTED)
    found = [empty, Q.null_events(coverage.filter("n > 0")), Q.check_duplicates(coverage), no_bars]
    return reduce(DataFrame.unionByName, [Q.events_only(f) for f in found])


def catch_up(feed: DataFrame, instruments: DataFrame, rate_pages: DataFrame, fetch_attempts: DataFrame, run_dates,
             paths: RefreshPaths, coverage_path: str, days: int = 180, buffer_days: int = 10,
             landed_columns: list[str] | None = None) -> DataFrame:
    """Run the daily refresh for several run dates at once and return where every series stood on each.

    Every run sees its own window of bars, whenever they were delivered, and the rate pages fetched before its
    date, so its rows don't depend on the other dates given. All tables are partitioned by ``as_of``; only the
    partitions of the given dates are replaced, so other runs stay readable and a rerun changes nothing.

    Fetch failures are logged but halt nothing: the data has arrived since. A missing bar column halts all runs
    before any data write. A run without any bar is logged as halted and leaves its tables empty; the others go on.
    Returns one row per run and series with a bar: ``as_of, series_id, bars``, the latest row's ``as_at, close,
    rate, volatility_14d_ann``, and its ``status``.
    """
    spark = feed.sparkSession
    runs = sorted(set(run_dates))
    first, last = runs[0], runs[-1]
    asked = requested_by_run(instruments, runs, days, buffer_days)
    schema_events = Q.check_required_columns(spark, landed_columns or feed.columns)
    # One scan serves all runs: it covers the days from the first run's window to the last run.
    landed = prefilter_lookback(feed, last, days + (last - first).days, buffer_days)
    bars = read_feed_bars(landed, instruments)

    pages = rate_pages.filter(F.col("fetched_at") < F.lit(midnight(last)))
    past = fetch_attempts.filter(F.col("started_at") < F.lit(midnight(last)))
    page_events = ingest_rate_pages(pages).events
    lasting = failure_events(past, pages, page_events, [], midnight(last)).unionByName(
        page_events.filter(F.col("disposition") != S.PIPELINE_HALTED))
    append_new_events(lasting, schema_events, paths.quality_log, midnight(last))
    Q.raise_if_halting(schema_events)

    coverage = replace_parts(window_coverage(bars, asked), coverage_path, RUN, runs)
    for run in runs:
        append_new_events(Q.no_events(spark), coverage_events(coverage.filter(F.col(RUN) == F.lit(run))),
                          paths.quality_log, midnight(run))

    keys = [RUN, "series_id"]
    raw = adjust_prices(bars).withColumn("ingest_seq", ingest_seq()).select(*S.RAW_BAR_COLUMNS)
    raw = replace_parts(in_windows(raw, asked), paths.raw_bars, RUN, runs, sort_within=["series_id", "date"])
    decisions = decisions_by_run(pages, runs).withColumn(RUN, F.element_at(F.array(*map(F.lit, runs)), F.col("run")))
    decisions = replace_parts(decisions.select(RUN, *S.DECISION_COLUMNS), paths.raw_rates, RUN, runs)
    kept = keep_last(raw, [*keys, "date"], ["ingest_seq"])
    curated = replace_parts(curate(kept, decisions, by=[RUN]), paths.curated, RUN, runs, sort_within=["series_id", "date"])
    report = market_report(curated, days, keys=keys)
    counts = curated.groupBy(*keys).agg(F.count(F.lit(1)).alias("bars"))
    status = replace_parts(report.summary.join(counts, keys), paths.report_status, RUN, runs)
    replace_parts(report.moves, paths.report_moves, RUN, runs)
    replace_parts(report.chart, paths.report_chart, RUN, runs)
    return status.select(*keys, "bars", "as_at", "close", "rate", "volatility_14d_ann", "status")
