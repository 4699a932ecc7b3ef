"""Approximate statistics stay within their stated error against exact computations."""

import math

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tickweave.jobs import bars as bar_jobs
from tickweave.jobs import curated
from tickweave.sources.landed import read_landed


def test_volatility_quantiles_rank_error(spark):
    root = tables_dir("sf0.01")
    inst = read_landed(spark, root, "instruments").select("series_id", "exchange")
    values = curated.latest_snapshot(spark, root).join(inst, "series_id") \
        .filter(F.col("volatility_14d_ann").isNotNull()).toPandas()
    got = {r.exchange: r for r in curated.approx_volatility_quantiles(spark, root).collect()}
    assert set(got) == set(values["exchange"])
    for ex, g in values.groupby("exchange"):
        v = sorted(g["volatility_14d_ann"])
        n = len(v)
        row = got[ex]
        assert row.n == n
        assert math.isclose(row.share_red, sum(x >= 0.25 for x in v) / n)
        for p, q in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n), (ex, p)


def test_bar_coverage_error_within_five_percent(spark):
    root = tables_dir("sf0.01")
    inst = read_landed(spark, root, "instruments").select("series_id", "exchange")
    exact = bar_jobs.read_feed_bars(spark, root).join(inst, "series_id").groupBy(
        "exchange", F.year("date").cast("int").alias("year")).agg(
        F.count_distinct("series_id", "date").alias("sd"), F.count(F.lit(1)).alias("d"),
        F.count_distinct("series_id").alias("s"))
    want = {(r.exchange, r.year): r for r in exact.collect()}
    got = {(r.exchange, r.year): r for r in bar_jobs.approx_bar_coverage(spark, root).collect()}
    assert set(got) == set(want)
    for k, r in got.items():
        assert abs(r.series_days - want[k].sd) <= 0.05 * want[k].sd
        assert r.deliveries == want[k].d and r.series == want[k].s
