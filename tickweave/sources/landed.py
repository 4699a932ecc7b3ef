"""Landed tables read with their declared schemas, and the typed bar layer built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave import schemas
from tickweave.functions.dates import to_trading_date
from tickweave.functions.numbers import nan_to_null


def landed_path(root: str, name: str) -> str:
    """Location of a landed table: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table by name with its declared schema (columns bound by name).

    A column that the files lack reads as null; ``landed_columns`` tells which they have.
    """
    return spark.read.schema(schemas.LANDED[name]).parquet(landed_path(root, name))


def landed_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    """Columns that the files of a landed table really have."""
    return spark.read.parquet(landed_path(root, name)).columns


def distinct_deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivered record: copies of a batch landed twice (same fetch_id, row_no) count once.

    Copies also share their series. With this text column among the keys, Spark can aggregate by hash instead of
    sorting the feed; copies collapse map-side before the shuffle.
    """
    return feed.dropDuplicates(["fetch_id", "row_no", "series_id"])


def type_bars(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Typed bars: trading date in the exchange's zone, rate series, NaN prices as null.

    Series without an instruments row are left out (inner join). The
    instruments side is one row per series; Spark broadcasts it when its
    estimated size is under the broadcast threshold and sort-merges otherwise
    (adaptive execution then splits the hot index partition).
    """
    inst = instruments.select("series_id", "rate_id", "tz")
    bars = feed.join(inst, "series_id", "inner")
    return bars.select(
        "series_id", "rate_id",
        to_trading_date("ts", "tz").alias("date"),
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close", "adj_close"]],
        "volume", "fetch_id", "row_no", "fetched_at",
    )


def read_feed_bars(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """One typed row per distinct delivered record of a series that has an instruments row."""
    return type_bars(distinct_deliveries(feed), instruments)
