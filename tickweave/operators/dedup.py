"""Keep-last deduplication of bars per series and trading date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.schemas import DELIVERY_ORDER


def keep_last(df: DataFrame, keys, order_by=DELIVERY_ORDER) -> DataFrame:
    """One whole row per key: the row with the greatest ordering key.

    Values are kept as they are, nulls included (a later correction that
    nulls a price wins). Written as ``row_number() = 1`` over the key ordered
    by the ordering columns descending; Spark plans it with a partial
    ``WindowGroupLimit`` before the shuffle, so a key delivered thousands of
    times (the index re-delivered by every fetch) is cut to one row in each
    task before anything moves. Exact copies carry equal ordering keys and
    equal values, so any one of them is kept.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedupe_keep_last(bars: DataFrame, keys=("series_id",), date_col: str = "date",
                     order_by=DELIVERY_ORDER) -> DataFrame:
    """Latest arrival per series and trading date; file order plays no part."""
    return keep_last(bars, [*keys, date_col], order_by)


def surplus_per_key(df: DataFrame, keys, date_col: str = "date") -> DataFrame:
    """Records beyond the first per (keys, date), summed per key: three rows on a date add 2.

    Two grouped aggregates, both partial (map-side) before their shuffle.
    """
    per_day = df.groupBy(*keys, date_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy(*keys).agg(F.sum(F.col("_n") - 1).cast("long").alias("surplus"),
                                      F.sum("_n").cast("long").alias("records"))
