"""The gap-filled curated table maintained from bar and rate-page streams.

Each micro-batch first updates its keyed input table (current bars, or
decisions), then recomputes, for every affected series, the curated rows
from the first affected day onward (with window warm-up rows) against the
current state of both inputs, and upserts them. A late bar affects its
series from its date; a late decision affects every series of that rate
from the decision date. The result equals a full gap-filled rebuild.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas as S
from tickweave.plans import incremental
from tickweave.plans.rates import decision_rows
from tickweave.sources.keyed import KeyedTable
from tickweave.sources.landed import type_bars


class CuratedStreams:
    def __init__(self, spark: SparkSession, folder: str, instruments: DataFrame):
        self.spark = spark
        self.folder = folder
        self.instruments = instruments
        self.bars = incremental.current_bar_table(spark, f"{folder}/current_bars")
        self.decisions = KeyedTable(spark, f"{folder}/decisions", ["rate_id", "date"],
                                    bucket_by=["rate_id"], buckets=8, order_by=["fetched_at", "page_id"])
        self.curated = incremental.curated_table(spark, f"{folder}/curated")

    def _decisions(self) -> DataFrame:
        if self.decisions.exists():
            return self.decisions.read().select(*S.DECISION_COLUMNS)
        return self.spark.createDataFrame([], "rate_id string, date date, rate double")

    def _refresh(self, affected: DataFrame) -> None:
        if not self.bars.exists():
            return
        rows = incremental.recompute_curated(self.bars.read(), affected, self._decisions(), fill_gaps=True,
                                             days=self.bars.read_all(), rates_path=f"{self.folder}/rates/{uuid.uuid4().hex}")
        self.curated.merge(rows)

    def on_bars(self, batch: DataFrame, _epoch: int) -> None:
        self.bars.merge(batch)
        self._refresh(incremental.affected_from(batch, None, None))

    def on_pages(self, batch: DataFrame, _epoch: int) -> None:
        valid = decision_rows(batch).filter(F.col("date").isNotNull() & F.col("rate").isNotNull()) \
            .select("rate_id", "date", "rate", "fetched_at", "page_id")
        self.decisions.merge(valid)
        series_rates = self.instruments.select("series_id", "rate_id")
        empty = self.spark.createDataFrame([], "series_id string, date date")
        self._refresh(incremental.affected_from(empty, valid, series_rates))

    def start_bars(self, deliveries: DataFrame, checkpoint: str, trigger: dict | None = None):
        typed = type_bars(deliveries, self.instruments).select(*S.CURRENT_BAR_COLUMNS, "rate_id")
        return typed.writeStream.foreachBatch(self.on_bars).option("checkpointLocation", checkpoint) \
            .trigger(**(trigger or {"availableNow": True})).start()

    def start_pages(self, pages: DataFrame, checkpoint: str, trigger: dict | None = None):
        return pages.writeStream.foreachBatch(self.on_pages).option("checkpointLocation", checkpoint) \
            .trigger(**(trigger or {"availableNow": True})).start()

    def table(self) -> DataFrame:
        return self.curated.read().select(*S.CURATED_COLUMNS)
