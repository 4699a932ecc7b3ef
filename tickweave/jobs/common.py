"""Shared job parameters and table access."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickweave.session import apply_job_settings, job_folder
from tickweave.sources.landed import landed_columns, read_landed

# Run date of the scheduled daily job and its lookback.
AS_OF = dt.date(2026, 6, 12)
LOOKBACK_DAYS = 90
BUFFER_DAYS = 10
# Missed runs that are caught up together, each with a longer window.
CATCH_UP_DATES = [AS_OF - dt.timedelta(days=n) for n in (4, 3, 2, 1, 0)]
CATCH_UP_DAYS = 180
# Run time stamped on logged events.
LOGGED_AT = dt.datetime(2026, 6, 12, 2, 0, 0, tzinfo=dt.timezone.utc)
# Split between the initial build and the incremental refresh.
INCREMENTAL_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


class Tables:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        apply_job_settings(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_landed(self.spark, self.root, name)

    def columns(self, name: str) -> list[str]:
        return landed_columns(self.spark, self.root, name)


def folder(spark: SparkSession, job: str) -> str:
    """A new folder for one call's tables, so an earlier call's result stays readable."""
    return job_folder(spark, job, fresh=True)
