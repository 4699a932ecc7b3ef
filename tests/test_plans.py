"""Physical-plan properties that matter at scale, and results that ignore input order and partitioning."""

import datetime as dt
import re
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir
from tickweave import schemas as S
from tickweave.jobs import bars as bar_jobs
from tickweave.jobs import curated
from tickweave.plans import curate, rates
from tickweave.plans.incremental import current_bar_table, recompute_curated
from tickweave.sources.landed import read_landed, type_bars


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 1000)  # filters are otherwise cut off after 100 characters
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm_and_never_pairs_rows(spark):
    plan = _plan(curated.curated_rows(spark, tables_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node
    # Every window is partitioned: no frame spans the whole table.
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\]", plan):
        assert spec.strip(), "unpartitioned window"


def test_dedup_reduces_before_the_shuffle(spark):
    plan = _plan(bar_jobs.dedupe_keep_last(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert re.search(r"Exchange hashpartitioning\(series_id#\d+, date#\d+", plan)


def test_lookback_bounds_reach_the_scan_and_columns_are_pruned(spark):
    root = tables_dir("sf0.01")
    plan = _plan(bar_jobs.select_lookback(spark, root))
    pushed = [p for p in re.findall(r"PushedFilters: \[(.*?)\]", plan) if "ts" in p]
    assert any("GreaterThanOrEqual(ts" in p and "LessThan(ts" in p for p in pushed), plan
    null_checks = _plan(bar_jobs.check_null_closes(spark, root))
    read_schema = re.findall(r"ReadSchema: (struct<[^>]*>)", null_checks)
    assert any("open" not in s for s in read_schema if "close" in s)


def test_curated_rows_ignore_input_order_and_partitioning(spark):
    root = tables_dir("odd")
    feed = read_landed(spark, root, "feed_bars")
    inst = read_landed(spark, root, "instruments")
    pages = read_landed(spark, root, "rate_pages")
    shuffled = feed.orderBy(F.rand(7)).repartition(13)
    a = curate.curate(curate.current_bars(feed, inst), rates.decisions_from_pages(pages))
    b = curate.curate(curate.current_bars(shuffled, inst), rates.decisions_from_pages(pages.repartition(5)))
    _, ra = spark_rows(a)
    _, rb = spark_rows(b)
    assert_same_rows(ra, rb)


def test_series_do_not_affect_each_other(spark):
    root = tables_dir("sf0.001")
    feed = read_landed(spark, root, "feed_bars")
    inst = read_landed(spark, root, "instruments")
    dec = rates.decisions_from_pages(read_landed(spark, root, "rate_pages"))
    one = feed.select("series_id").distinct().orderBy("series_id").first()[0]
    alone = curate.curate(curate.current_bars(feed.filter(F.col("series_id") == one), inst), dec)
    together = curate.curate(curate.current_bars(feed, inst), dec).filter(F.col("series_id") == one)
    _, ra = spark_rows(alone.select(*S.CURATED_COLUMNS))
    _, rb = spark_rows(together.select(*S.CURATED_COLUMNS))
    assert_same_rows(ra, rb)


def test_stage_counts_scan_the_feed_once_and_equal_the_stages(spark):
    root = tables_dir("odd")
    counts = curated.stage_row_counts(spark, root)
    assert _plan(counts).count("fetched_at") == 0 and len(re.findall(r"Scan parquet", _plan(counts))) == 2  # feed, instruments
    stages = {"landed": bar_jobs.read_feed_bars, "lookback": bar_jobs.select_lookback, "deduplicated": bar_jobs.dedupe_keep_last,
              "curated": curated.curate_market_series, "report": curated.trailing_days}
    expected = [(name, r.series_id, r["count"]) for name, job in stages.items() for r in job(spark, root).groupBy("series_id").count().collect()]
    assert sorted(map(tuple, counts.collect())) == sorted(expected)


def test_copies_are_removed_without_sorting_the_feed(spark):
    assert "SortAggregate" not in _plan(bar_jobs.read_feed_bars(spark, tables_dir("sf0.001")))


def test_a_refresh_shuffles_stored_bars_once(spark):
    root = tables_dir("sf0.001")
    table = current_bar_table(spark, tempfile.mkdtemp(prefix="tickweave-keyed-") + "/t")
    table.merge(type_bars(read_landed(spark, root, "feed_bars"), read_landed(spark, root, "instruments")))
    decisions = rates.decisions_from_pages(read_landed(spark, root, "rate_pages"))
    affected = spark.createDataFrame([("X", dt.date(2026, 1, 1))], "series_id string, from_date date")
    path = tempfile.mkdtemp(prefix="tickweave-rates-") + "/rates"
    plan = _plan(recompute_curated(table.read(), affected, decisions, days=table.read_all(), rates_path=path))
    assert len(re.findall(r"REPARTITION_BY_COL", plan)) == 1 and not re.search(r"Exchange hashpartitioning\(rate_id", plan), plan
