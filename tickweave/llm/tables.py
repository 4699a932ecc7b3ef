"""Intermediate tables kept in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.session import storage_root


class Scratch:
    """Writes intermediate tables under a folder of its own, so that a lost executor costs a reread only.

    Tables stay until ``drop`` is called with them: a returned DataFrame may still read them.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{storage_root(spark)}/tickweave/{job}/{uuid.uuid4().hex}"
        self._saved: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._saved):03d}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._saved.append((saved, path))
        return saved

    def drop(self, *saved: DataFrame) -> None:
        """Delete tables that this object has written and nothing reads any more."""
        for own, name in self._saved:
            if any(own is df for df in saved):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack(df: DataFrame) -> DataFrame:
    """All columns as one struct ``row``, so that columns added later can't clash with them."""
    return df.select(F.struct("*").alias("row"))
