"""Per-series window metrics over rows (trading days), not calendar days."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRADING_DAYS_PER_YEAR = 252


def series_window(keys, order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def log_return(close: Column, w) -> Column:
    """``ln(close / previous close)``; null on the first row, after a null, or for a non-positive ratio."""
    ratio = F.try_divide(close, F.lag(close).over(w))
    return F.when(ratio > 0, F.ln(ratio))


def rolling_mean(col: Column, w, window: int = 20, min_periods: int = 10) -> Column:
    """Mean of the non-null values in the current and ``window - 1`` preceding rows."""
    f = w.rowsBetween(-(window - 1), 0)
    return F.when(F.count(col).over(f) >= min_periods, F.avg(col).over(f))


def rolling_volatility(returns: Column, w, window: int = 14, min_periods: int = 7,
                       periods_per_year: int = TRADING_DAYS_PER_YEAR) -> Column:
    """Sample standard deviation of the returns in the frame, annualised by sqrt(periods)."""
    f = w.rowsBetween(-(window - 1), 0)
    return F.when(F.count(returns).over(f) >= min_periods,
                  F.stddev_samp(returns).over(f) * F.lit(math.sqrt(periods_per_year)))


def with_log_returns(df: DataFrame, keys=("series_id",), col: str = "close",
                     out: str = "log_return") -> DataFrame:
    return df.withColumn(out, log_return(F.col(col), series_window(keys)))


def with_rolling_metrics(df: DataFrame, keys=("series_id",), col: str = "close",
                         mean_window: int = 20, mean_min: int = 10, vol_window: int = 14,
                         vol_min: int = 7, keep_returns: bool = False) -> DataFrame:
    """Add ``rolling_avg_20d`` and ``volatility_14d_ann`` in one pass.

    Both metrics share one window specification, so Spark plans a single
    exchange on the series key and a single sort for all of them.
    """
    w = series_window(keys)
    out = df.withColumn("log_return", log_return(F.col(col), w))
    out = out.withColumn("rolling_avg_20d", rolling_mean(F.col(col), w, mean_window, mean_min)) \
             .withColumn("volatility_14d_ann", rolling_volatility(F.col("log_return"), w, vol_window, vol_min))
    return out if keep_returns else out.drop("log_return")


def change_bps(df: DataFrame, keys=("rate_id",), col: str = "rate", order: str = "month_end",
               out: str = "change_bps") -> DataFrame:
    """First difference on a gap-free grid, per cent to basis points, rounded to 6 places.

    Rounding makes a 3.85 -> 4.10 move exactly 25 (the raw double is 24.99999...).
    Null on the first row or when either value is null.
    """
    w = series_window(keys, order)
    return df.withColumn(out, F.round((F.col(col) - F.lag(col).over(w)) * 100, 6))
