"""Monthly grids of sparse observations (policy decisions, monthly table rows)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_grid(bounds: DataFrame, keys, first: str = "_first", last: str = "_last") -> DataFrame:
    """One row per key and calendar month between two month starts, inclusive (``month`` column)."""
    return bounds.select(*keys, F.explode(F.sequence(F.col(first), F.col(last),
                                                     F.expr("INTERVAL 1 MONTH"))).alias("month"))


def resample_month_last(df: DataFrame, keys=("rate_id",), value: str = "rate", date_col: str = "date",
                        fill_gaps: bool = False, extend_to: Column | None = None) -> DataFrame:
    """Last non-null value per calendar month, labelled by month end.

    Every month from the first to the last observation appears. By default
    a month without an observation is null. With ``fill_gaps`` the value is
    the latest observation on or before the month end (carried through empty
    months) and the grid runs to the later of the last observation's month
    and the month of ``extend_to`` (a date literal or scalar column), so rows
    already published never change when later data arrives.

    Output: ``keys..., month_end, <value>``. The inputs are small (one row per
    decision or month), the grid is bounded by months of history per key.
    """
    keys = list(keys)
    month = F.trunc(F.col(date_col), "month")
    bounds = df.groupBy(*keys).agg(F.min(month).alias("_first"), F.max(month).alias("_last"))
    if fill_gaps and extend_to is not None:
        bounds = bounds.withColumn("_last", F.greatest("_last", F.trunc(extend_to, "month")))
    obs = df.filter(F.col(value).isNotNull())
    monthly = obs.groupBy(*keys, month.alias("month")).agg(F.max_by(F.col(value), F.col(date_col)).alias(value))
    grid = month_grid(bounds, keys).join(monthly, [*keys, "month"], "left")
    if fill_gaps:
        w = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
        grid = grid.withColumn(value, F.last(value, ignorenulls=True).over(w))
    return grid.select(*keys, F.last_day("month").alias("month_end"), value)
