"""Hourly fetch-failure counts over the fetch log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.operators import quality as Q
from tickweave.sources.keyed import KeyedTable


def maintain_hourly_failures(attempts: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Failures per (source, event type, UTC hour), kept in streaming aggregation state.

    There is no watermark: an attempt arriving late still counts in its hour.
    Updated windows are upserted into a keyed table every micro-batch.
    """
    spark = attempts.sparkSession
    table = KeyedTable(spark, table_path, ["source", "event_type", "window_start"])
    failed = attempts.withColumn("event_type", Q.failure_event_type()).filter(F.col("event_type").isNotNull())
    hourly = failed.groupBy("source", "event_type", F.window("started_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("failures")).select("source", "event_type", F.col("w.start").alias("window_start"),
                                                   "failures")

    def upsert(batch: DataFrame, _epoch: int) -> None:
        table.merge(batch)

    return hourly.writeStream.outputMode("update").foreachBatch(upsert) \
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
