"""Maintained tables fed by streams in shuffled order, small batches and a restart equal the batch results."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir
from tickweave import schemas as S
from tickweave.jobs import bars as bar_jobs
from tickweave.jobs import curated
from tickweave.plans.incremental import current_bar_table
from tickweave.sources import keyed
from tickweave.sources.keyed import KeyedTable
from tickweave.sources.landed import read_landed
from tickweave.streaming.curate import CuratedStreams
from tickweave.streaming.sources import landed_stream, run_to_end


def _split(spark, root, table, parts, seed):
    """Land a table as many small files; a second folder receives them in shuffled order."""
    src = read_landed(spark, root, table).withColumn("_part", F.pmod(F.xxhash64(*read_landed(spark, root, table)
                                                                                .columns), F.lit(parts)))
    staged = tempfile.mkdtemp(prefix="tickweave-split-") + "/files"
    src.write.partitionBy("_part").parquet(staged)
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    return staged, order


def _feed(spark, staged, landing, batch):
    for p in batch:
        spark.read.parquet(f"{staged}/_part={p}").write.mode("append").parquet(landing)


def test_keyed_merge_ignores_batch_order_and_replays(spark):
    root = tables_dir("odd")
    typed = bar_jobs.read_feed_bars(spark, root).select(*S.CURRENT_BAR_COLUMNS, "rate_id")
    work = tempfile.mkdtemp(prefix="tickweave-keyed-")
    table = current_bar_table(spark, f"{work}/t")
    years = [r[0] for r in typed.select(F.year("fetched_at")).distinct().collect()]
    random.Random(3).shuffle(years)
    for y in years + years[:2]:  # the last two batches are replays
        table.merge(typed.filter(F.year("fetched_at") == y))
    _, got = spark_rows(table.read().select(*S.CURRENT_BAR_COLUMNS))
    _, want = spark_rows(bar_jobs.dedupe_keep_last(spark, root).select(*S.CURRENT_BAR_COLUMNS))
    assert_same_rows(got, want)


def test_streamed_curated_table_equals_gap_filled_rebuild(spark):
    root = tables_dir("sf0.001")
    staged_bars, bar_order = _split(spark, root, "feed_bars", 4, seed=11)
    staged_pages, page_order = _split(spark, root, "rate_pages", 3, seed=5)
    bars_in, pages_in = tempfile.mkdtemp(prefix="tickweave-bars-"), tempfile.mkdtemp(prefix="tickweave-pages-")
    work = tempfile.mkdtemp(prefix="tickweave-cur-")
    streams = CuratedStreams(spark, work, read_landed(spark, root, "instruments"))
    # Pages partly first, then bars, then the remaining pages: a late decision rewrites later rows.
    for kind, batch in (("p", page_order[:1]), ("b", bar_order[:2]), ("b", bar_order[2:]), ("p", page_order[1:])):
        if kind == "b":
            _feed(spark, staged_bars, bars_in, batch)
            run_to_end(streams.start_bars(landed_stream(spark, bars_in, "feed_bars", max_files_per_trigger=1),
                                          f"{work}/ck_bars"))
        else:
            _feed(spark, staged_pages, pages_in, batch)
            run_to_end(streams.start_pages(landed_stream(spark, pages_in, "rate_pages"), f"{work}/ck_pages"))
    _, got = spark_rows(streams.table())
    _, want = spark_rows(curated.curate_market_series_filled(spark, root))
    assert_same_rows(got, want)


def test_a_merge_that_stops_midway_changes_nothing(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="tickweave-keyed-")

    def rows(*days):
        return spark.createDataFrame([(k, dt.date(2026, m, 5), v) for k, m, v in days], "k string, date date, v int")

    table = KeyedTable(spark, f"{work}/t", ["k", "date"], dated_by="date", period="yyyy-MM")
    table.merge(rows(("a", 1, 1), ("a", 2, 2), ("b", 2, 3)))
    before = table.read()
    january = {f for f in before.inputFiles() if "2026-01" in f}
    publish = KeyedTable._publish
    monkeypatch.setattr(KeyedTable, "_publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.merge(rows(("a", 2, 9)))
    monkeypatch.setattr(KeyedTable, "_publish", publish)
    assert sorted((r.k, r.v) for r in KeyedTable(spark, f"{work}/t", ["k", "date"]).read().collect()) == [("a", 1), ("a", 2), ("b", 3)]
    table.merge(rows(("a", 2, 9), ("c", 3, 4)))
    assert sorted((r.k, r.v) for r in table.read().collect()) == [("a", 1), ("a", 9), ("b", 3), ("c", 4)]
    assert january == {f for f in table.read().inputFiles() if "2026-01" in f}  # untouched months are not rewritten
    assert before.count() == 3


def test_a_merge_adds_files_until_a_part_has_many(spark, monkeypatch):
    monkeypatch.setattr(keyed, "GATHERED", 3)
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="tickweave-keyed-") + "/t", ["k", "date"], dated_by="date")
    before = set()
    for v in range(6):
        table.merge(spark.createDataFrame([("a", dt.date(2026, 1, 5), v)], "k string, date date, v int").coalesce(1))
        assert [r.v for r in table.read().collect()] == [v]
        files = set(table.read().inputFiles())
        assert (before <= files) == (v != 3) and len(files) <= 3  # the fourth merge writes the part anew
        before = files
