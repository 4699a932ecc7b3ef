"""Streaming jobs: the landed tables are read as streams and the maintained tables returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas as S
from tickweave.jobs.common import Tables
from tickweave.plans.incremental import current_bar_table
from tickweave.session import job_folder
from tickweave.sources.keyed import KeyedTable
from tickweave.sources.landed import landed_path
from tickweave.sources.sinks import read_quality_log
from tickweave.streaming import bars as bar_streams
from tickweave.streaming.curate import CuratedStreams
from tickweave.streaming.fetch import maintain_hourly_failures
from tickweave.streaming.sources import landed_stream, run_to_end


def _fresh(spark: SparkSession, job: str) -> str:
    # Each run starts from an empty maintained table and checkpoint.
    return job_folder(spark, job, fresh=True)


def stream_ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current bar per series and trading day, maintained from the feed read as a stream."""
    t = Tables(spark, root)
    base = _fresh(spark, "stream_ingest_bars")
    q = bar_streams.maintain_current_bars(landed_stream(spark, landed_path(root, "feed_bars"), "feed_bars"),
                                          t.instruments, f"{base}/current_bars", f"{base}/checkpoint")
    run_to_end(q)
    return current_bar_table(spark, f"{base}/current_bars").read().select(*S.CURRENT_BAR_COLUMNS)


def stream_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest bar of every series, maintained from the feed read as a stream."""
    t = Tables(spark, root)
    base = _fresh(spark, "stream_latest_snapshot")
    q = bar_streams.maintain_latest_bar(landed_stream(spark, landed_path(root, "feed_bars"), "feed_bars"),
                                        t.instruments, f"{base}/latest", f"{base}/checkpoint")
    run_to_end(q)
    return KeyedTable(spark, f"{base}/latest", ["series_id"], order_by=bar_streams.LATEST_ORDER).read().select(
        "series_id", "date", "close", "volume", "fetch_id", "fetched_at")


def stream_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running records, null closes and surplus deliveries per series over the streamed feed."""
    t = Tables(spark, root)
    base = _fresh(spark, "stream_quality_counts")
    q = bar_streams.maintain_quality_counts(landed_stream(spark, landed_path(root, "feed_bars"), "feed_bars"),
                                            t.instruments, base, f"{base}/checkpoint")
    run_to_end(q)
    return bar_streams.quality_counts_table(spark, base)


def stream_quality_events(spark: SparkSession, root: str) -> DataFrame:
    """Null closes and surplus deliveries as last announced for every series while the feed streamed in."""
    t = Tables(spark, root)
    base = _fresh(spark, "stream_quality_events")
    run_to_end(bar_streams.maintain_quality_counts(
        landed_stream(spark, landed_path(root, "feed_bars"), "feed_bars"), t.instruments, base, f"{base}/checkpoint"))
    events = bar_streams.announced_totals(read_quality_log(spark, f"{base}/quality_log"))
    return events.groupBy("series_key", "source", "event_type").agg(
        F.max("total").alias("total"), F.max_by("detail", "total").alias("detail"), F.max_by("disposition", "total").alias("disposition"))


def stream_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """Hourly fetch failures by source and event type over the streamed fetch log."""
    base = _fresh(spark, "stream_fetch_failures")
    q = maintain_hourly_failures(landed_stream(spark, landed_path(root, "fetch_attempts"), "fetch_attempts"),
                                 f"{base}/hourly", f"{base}/checkpoint")
    run_to_end(q)
    return KeyedTable(spark, f"{base}/hourly", ["source", "event_type", "window_start"]).read().select(
        "source", "event_type", "window_start", F.col("failures").cast("long").alias("failures"))


def stream_curate(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled curated table maintained from the bar and rate-page streams."""
    t = Tables(spark, root)
    base = _fresh(spark, "stream_curate")
    streams = CuratedStreams(spark, base, t.instruments)
    run_to_end(streams.start_bars(landed_stream(spark, landed_path(root, "feed_bars"), "feed_bars"),
                                  f"{base}/checkpoint_bars"))
    run_to_end(streams.start_pages(landed_stream(spark, landed_path(root, "rate_pages"), "rate_pages"),
                                   f"{base}/checkpoint_pages"))
    return streams.table()
