"""Report tables over the curated layer: trailing window, snapshots, status, rate moves, charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.formatting import format_change_bps, format_date, format_level, format_percent, format_rate
from tickweave.functions.status import AMBER_LEVEL, RED_LEVEL, rag_status
from tickweave.schemas import CURATED_COLUMNS


def project_curated(df: DataFrame) -> DataFrame:
    """The curated columns in their fixed order (log returns and keys other than the series are dropped)."""
    return df.select(*CURATED_COLUMNS)


def sort_by_date(df: DataFrame, keys=("series_id",), date_col: str = "date") -> DataFrame:
    """Ascending order by series and date (a global sort; sinks use ``write_curated`` instead)."""
    return df.orderBy(*keys, date_col)


def trailing_days(df: DataFrame, keys=("series_id",), days: int = 90, date_col: str = "date") -> DataFrame:
    """Rows within ``days`` calendar days of each series' own latest date (inclusive bound).

    Apply after the metrics so warm-up rows still feed them. The window is
    partitioned like the metric windows, so no extra exchange is needed.
    """
    latest = F.max(date_col).over(Window.partitionBy(*keys))
    return df.withColumn("_latest", latest).filter(F.col(date_col) >= F.date_sub("_latest", days)).drop("_latest")


def latest_snapshot(df: DataFrame, keys=("series_id",), cols=("close", "rate", "volatility_14d_ann"),
                    date_col: str = "date") -> DataFrame:
    """The latest row per series; its values are taken even when null."""
    payload = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(*keys).agg(F.max(date_col).alias("as_at"), F.max_by(payload, F.col(date_col)).alias("_s"))
    return agg.select(*keys, "as_at", *[F.col("_s")[c].alias(c) for c in cols])


def last_non_null_change(df: DataFrame, keys=("series_id",), col: str = "rate_mom_change_bps",
                         date_col: str = "date") -> DataFrame:
    """Per series, the latest row with a non-null ``col``: its date, rate and change."""
    nn = df.filter(F.col(col).isNotNull())
    agg = nn.groupBy(*keys).agg(F.max_by(F.struct(F.col(date_col).alias("date"), F.col("rate"),
                                                  F.col(col).alias("change_bps")), F.col(date_col)).alias("_s"))
    return agg.select(*keys, "_s.date", "_s.rate", "_s.change_bps")


def material_rate_move(last_change: DataFrame, threshold_bps: float = 25) -> DataFrame:
    """Keep the last non-null change only if ``abs >= threshold``; Cut when negative, else Hike."""
    moved = last_change.filter(F.abs("change_bps") >= threshold_bps)
    move = F.when(F.col("change_bps") < 0, F.lit("Cut")).otherwise(F.lit("Hike"))
    return moved.withColumn("move", move).withColumn(
        "text", F.concat(F.col("move"), F.lit(" "), format_change_bps("change_bps")))


def with_rag_status(df: DataFrame, vol: str = "volatility_14d_ann") -> DataFrame:
    s = rag_status(vol)
    return df.withColumn("_rag", s).select("*", "_rag.status", "_rag.label", "_rag.colour").drop("_rag")


def format_snapshot(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("series_id", format_date("as_at").alias("date_text"),
                           format_level("close").alias("close_text"),
                           format_percent("volatility_14d_ann").alias("vol_text"),
                           format_rate("rate").alias("rate_text"))


def status_summary(snapshot: DataFrame) -> DataFrame:
    """Headline per series from its latest snapshot; a null text reads 'n/a'."""
    na = lambda c: F.coalesce(c, F.lit("n/a"))
    headline = F.concat(F.lit("Data as at "), na(format_date("as_at")), F.lit("  |  "), F.col("series_id"),
                        F.lit(": "), na(format_level("close")), F.lit("  |  Policy rate: "), na(format_rate("rate")))
    return with_rag_status(snapshot).withColumn("headline", headline)


def chart_series(window_rows: DataFrame, keys=("series_id",)) -> DataFrame:
    """Long chart data: four rows per day (close, its mean, volatility in per cent, rate); nulls kept."""
    def point(panel, metric, value):
        return F.struct(F.lit(panel).alias("panel"), F.lit(metric).alias("metric"),
                        value.cast("double").alias("value"))

    stacked = window_rows.select(*keys, "date", F.inline(F.array(
        point("price", "close", F.col("close")),
        point("price", "rolling_avg_20d", F.col("rolling_avg_20d")),
        point("volatility", "volatility_pct", F.col("volatility_14d_ann") * 100),
        point("rate", "rate", F.col("rate")),
    )))
    vol = F.col("panel") == "volatility"
    return stacked.withColumn("amber_level", F.when(vol, F.lit(AMBER_LEVEL * 100))) \
                  .withColumn("red_level", F.when(vol, F.lit(RED_LEVEL * 100)))


def watch_list(summary: DataFrame, moves: DataFrame) -> DataFrame:
    """Series whose latest status is AMBER or RED, or that show a material rate move."""
    s = summary.select("series_id", "as_at", "status")
    m = moves.select("series_id", "move", "change_bps")
    both = s.join(m, "series_id", "left")
    return both.filter(F.col("status").isin("AMBER", "RED") | F.col("move").isNotNull())


def status_history(curated: DataFrame, keys=("series_id",)) -> DataFrame:
    """Trading days per series, calendar year and status."""
    st = with_rag_status(curated.select(*keys, "date", "volatility_14d_ann"))
    return st.groupBy(*keys, F.year("date").alias("year"), "status").agg(F.count(F.lit(1)).alias("days"))


def stage_row_counts(bars: DataFrame, in_lookback: Column, days: int = 90, key: str = "series_id") -> DataFrame:
    """Rows per series after each stage of the flow, from one pass over all delivered bars.

    Deliveries are counted by day before they are shuffled. A day with deliveries gives one current bar; the
    curated table only adds columns to these, and the report keeps the last ``days`` calendar days of them.
    Stages without rows for a series are left out.
    """
    by_day = bars.groupBy(key, "date").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(in_lookback).alias("lookback"))
    recent = F.col("date") >= F.date_sub(F.max("date").over(Window.partitionBy(key)), days)
    counts = by_day.withColumn("recent", recent).groupBy(key).agg(
        F.sum("landed").alias("landed"), F.sum("lookback").alias("lookback"), F.count(F.lit(1)).alias("current"),
        F.count_if("recent").alias("report"))
    stages = {"landed": "landed", "lookback": "lookback", "deduplicated": "current", "curated": "current", "report": "report"}
    rows = F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(c).alias("rows")) for stage, c in stages.items()])
    return counts.select(key, F.inline(rows)).filter("rows > 0").select("stage", key, "rows")
