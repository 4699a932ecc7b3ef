"""Landed tables as they arrive: missing columns, folders of part files, repeated calls."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tickweave.jobs import bars, curated, streams
from tickweave.operators import quality as Q


@pytest.fixture()
def landed(spark, tmp_path):
    """A copy of the small tables whose feed can be replaced."""
    source = tables_dir("sf0.001")
    for name in ("instruments", "fetch_attempts", "rate_pages", "stat_files", "exchange_holidays"):
        shutil.copy(f"{source}/{name}.parquet", tmp_path)
    return str(tmp_path), spark.read.parquet(f"{source}/feed_bars.parquet")


def test_a_feed_without_volume_halts_every_flow(spark, landed):
    root, feed = landed
    feed.drop("volume").write.parquet(f"{root}/feed_bars.parquet")
    for job in (bars.ingest_bars, curated.daily_refresh):
        with pytest.raises(Q.PipelineHalted):
            job(spark, root)
    missing = F.col("detail") == "Missing expected columns: volume"
    assert curated.halt_on_fatal(spark, root).filter(missing).count() == 1
    assert curated.quality_events(spark, root).filter(missing).count() == 1


def test_streams_read_a_folder_of_part_files(spark, landed):
    root, feed = landed
    feed.repartition(3).write.parquet(f"{root}/feed_bars.parquet")
    streamed, batch = streams.stream_ingest_bars(spark, root), bars.dedupe_keep_last(spark, root)
    key = ["series_id", "date", "fetch_id", "row_no"]
    assert streamed.count() == batch.count() and streamed.select(key).exceptAll(batch.select(key)).isEmpty()


def test_an_earlier_report_stays_readable(spark, landed):
    root, feed = landed
    feed.limit(2000).write.parquet(f"{root}/feed_bars.parquet")
    first = curated.market_report(spark, tables_dir("sf0.001"))
    n = first.count()
    curated.market_report(spark, root)
    assert first.count() == n
