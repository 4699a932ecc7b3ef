"""Approximate cross-sectional statistics with bounded error (sketches, no global sort)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def volatility_quantiles(values: DataFrame, group: str = "exchange", col: str = "volatility_14d_ann",
                         quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000, red_level: float = 0.25) -> DataFrame:
    """Per group: exact count, approximate quantiles (rank error <= n / accuracy), exact share >= red.

    ``percentile_approx`` keeps a mergeable sketch per task, so no group is
    ever sorted or collected in one place.
    """
    v = values.filter(F.col(col).isNotNull())
    agg = v.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, list(quantiles), accuracy).alias("_q"),
        F.avg(F.when(F.col(col) >= red_level, 1.0).otherwise(0.0)).alias("share_red"))
    names = [f"q{int(round(q * 100))}" for q in quantiles]
    return agg.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "share_red")


def bar_coverage(bars: DataFrame, group=("exchange",), rsd: float = 0.01) -> DataFrame:
    """Per group and year: approximate distinct series-days (HyperLogLog++), exact deliveries and series.

    Series are counted apart: in one aggregate with the sketches, every series would send a sketch of its own.
    """
    keys = [*group, "year"]
    dated = bars.withColumn("year", F.year("date"))
    days = dated.groupBy(*keys).agg(
        F.approx_count_distinct(F.xxhash64("series_id", "date"), rsd).alias("series_days"),
        F.count(F.lit(1)).alias("deliveries"))
    series = dated.select(*keys, "series_id").distinct().groupBy(*keys).agg(F.count("series_id").alias("series"))
    d, s = days.alias("d"), series.alias("s")
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    return d.join(s, same).select("d.*", "s.series")
