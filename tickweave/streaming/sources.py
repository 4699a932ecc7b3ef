"""Streaming readers for landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave import schemas


def landed_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table with its declared schema.

    ``path`` is the table's folder, to which files are added, or its only file.
    """
    reader = spark.readStream.schema(schemas.LANDED[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Written as a pattern: a plain path would have to be a folder.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
