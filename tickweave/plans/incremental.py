"""Keyed raw-bar upserts and incremental refresh of the curated table.

The current-bar table is keyed by (series_id, date) with the delivery order
as merge key, so merges commute: any batch split or order gives the same
table. A refresh recomputes, per affected series, every day from its first
affected day onward, reading just enough earlier rows to fill the 20-row
mean and 14-return volatility windows, and replaces those curated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave import schemas as S
from tickweave.operators.windows import with_rolling_metrics
from tickweave.plans.curate import aligned_rates, attach_rates, trading_calendar
from tickweave.plans.rates import monthly_changes
from tickweave.sources.keyed import KeyedTable
from tickweave.sources.sinks import write_and_read

# Rows before the first affected day needed by the widest window (20-row mean: 19 earlier rows;
# 14 returns need 14 earlier closes).
WARMUP_ROWS = 19


def current_bar_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["series_id", "date"], bucket_by=["series_id"], dated_by="date",
                      order_by=S.DELIVERY_ORDER)


def curated_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["series_id", "date"], bucket_by=["series_id"], dated_by="date")


def upsert_batches(table: KeyedTable, typed_bars: DataFrame, batch_of, batch_ids) -> None:
    """Merge typed bars into the keyed table batch by batch (oldest first)."""
    for b in batch_ids:
        table.merge(typed_bars.filter(batch_of == F.lit(b)).select(*S.CURRENT_BAR_COLUMNS, "rate_id"))


def affected_from(changed_bars: DataFrame, changed_decisions: DataFrame | None, series_rates: DataFrame) -> DataFrame:
    """First affected day per series: its earliest changed bar, or the earliest changed decision of its rate."""
    bars = changed_bars.groupBy("series_id").agg(F.min("date").alias("from_date"))
    if changed_decisions is not None:
        per_rate = changed_decisions.groupBy("rate_id").agg(F.min("date").alias("from_date"))
        bars = bars.unionByName(series_rates.join(per_rate, "rate_id").select("series_id", "from_date"))
    return bars.groupBy("series_id").agg(F.min("from_date").alias("from_date"))


def recompute_curated(bars: DataFrame, affected: DataFrame, decisions: DataFrame, fill_gaps: bool = True,
                      warmup: int = WARMUP_ROWS, days: DataFrame | None = None, rates_path: str | None = None) -> DataFrame:
    """Curated rows of each affected series from its first affected day onward.

    ``bars`` are the current bars of all series (series_id, rate_id, date,
    OHLCV); only affected series are read. The gap-filled grid runs to the
    latest bar of the whole table, as a full rebuild would. ``days`` may give the same
    trading days more cheaply (replaced rows do no harm); with ``rates_path`` the aligned
    rates are written there first, so that the bars need no shuffle to meet them.
    """
    b = bars.join(affected, "series_id", "inner")
    w = Window.partitionBy("series_id").orderBy("date")
    b = b.withColumn("_rn", F.row_number().over(w))
    first = F.min(F.when(F.col("date") >= F.col("from_date"), F.col("_rn"))).over(Window.partitionBy("series_id"))
    part = b.withColumn("_first", first).filter(F.col("_rn") >= F.col("_first") - warmup)
    metrics = with_rolling_metrics(part, ["series_id"], "close").filter(F.col("date") >= F.col("from_date"))
    days = bars if days is None else days
    horizon = days.select(F.max("date")).scalar()
    monthly = monthly_changes(decisions, fill_gaps=fill_gaps, extend_to=horizon if fill_gaps else None)
    aligned = aligned_rates(trading_calendar(days), decisions, monthly)
    out = attach_rates(metrics, write_and_read(aligned, rates_path) if rates_path else aligned)
    return out.select(*S.CURATED_COLUMNS)
