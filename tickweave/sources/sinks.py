"""Writers for the raw, curated, report and log tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas

CSV_OPTIONS = {"header": "true", "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by=None, sort_within=None) -> None:
    """Write a table; ``overwrite`` makes reruns idempotent.

    ``sort_within`` orders rows inside each output file (for example by series
    and date) without a global sort.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and return it as read back: Spark then knows its size, and sends a small one to the rows it joins."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_parts(df: DataFrame, path: str, key: str, values, sort_within=()) -> DataFrame:
    """Replace the partitions of ``key`` for the given values, leave all others, and return the new ones.

    Every row's ``key`` must be one of ``values``. A value without rows gets an empty partition, so that nothing of
    an earlier write is left there.
    """
    rows = Observation()
    counted = df.observe(rows, *[F.count_if(F.col(key) == F.lit(v)).alias(str(v)) for v in values])
    # Sorted by key as well, so that each task writes one file at a time.
    counted.sortWithinPartitions(key, *sort_within).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path)
    for v in values:
        if not rows.get[str(v)]:
            write_table(df.sparkSession.createDataFrame([], df.drop(key).schema), f"{path}/{key}={v}")
    return df.sparkSession.read.schema(df.schema).parquet(path).filter(F.col(key).isin(list(values)))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def stamp_events(events: DataFrame, logged_at: dt.datetime | None = None) -> DataFrame:
    """Quality-log rows: the events stamped with one run time, in log column order.

    Pass an aware datetime (UTC); a naive one is read in the driver's local zone by PySpark.
    """
    ts = F.lit(logged_at).cast("timestamp") if logged_at is not None else F.current_timestamp()
    cols = events.columns
    key = F.col("series_key").cast("string") if "series_key" in cols else F.lit(None).cast("string")
    return events.select(ts.alias("timestamp_utc"), "source", "event_type", "detail", "disposition",
                         key.alias("series_key"))


def append_quality_events(events: DataFrame, path: str, logged_at: dt.datetime | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """Append stamped events to the append-only quality log and return the stamped rows.

    The log is only ever appended to. Parquet carries its schema in every file;
    for CSV every part file starts with the header and quotes are escaped by
    doubling, so commas and quotes in ``detail`` survive a round trip.
    """
    stamped = stamp_events(events, logged_at)
    write_table(stamped, path, fmt=fmt, mode="append")
    return stamped


def log_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def append_new_events(lasting: DataFrame, of_run: DataFrame, path: str, logged_at: dt.datetime) -> None:
    """Append the events that the log doesn't have yet, so that repeating a run adds nothing.

    ``lasting`` events belong to one fetch or page, named by ``series_key``, and are logged once however many runs see
    them. ``of_run`` events are logged once for each ``logged_at``. A run that failed midway is completed by the next one.
    """
    stamped = stamp_events(lasting, logged_at).withColumn("lasts", F.lit(True)).unionByName(
        stamp_events(of_run, logged_at).withColumn("lasts", F.lit(False)))
    if log_exists(stamped.sparkSession, path):
        logged = read_quality_log(stamped.sparkSession, path).alias("old")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("source", "event_type", "series_key")]
        stamped = stamped.alias("new").join(logged, [*same, F.expr("new.lasts or new.timestamp_utc = old.timestamp_utc")], "left_anti")
    write_table(stamped.drop("lasts"), path, mode="append")


def read_quality_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, fmt=fmt, schema=schemas.QUALITY_LOG)


def write_curated(df: DataFrame, path: str, fmt: str = "parquet", keys=("series_id",)) -> None:
    """Overwrite the curated table: rows clustered by series and sorted by date inside each file.

    The repartition by series gives each file whole series, and the sort within
    partitions replaces a global sort; reruns on the same input write the same rows.
    """
    out = df.select(*schemas.CURATED_COLUMNS).repartition(*keys).sortWithinPartitions(*keys, "date")
    write_table(out, path, fmt=fmt)


def write_archive(df: DataFrame, path: str, row_group_bytes: int = 128 * 1024 * 1024) -> None:
    """Overwrite a table of dated rows so that scans of a few months or series skip most of it.

    Rows are ranged by month and series together: each file holds few months and, of a large month, few series. Their
    bounds in the file footers let a scan with a literal date or series filter leave out whole files and row groups.
    """
    order = [F.trunc("date", "month"), F.col("series_id")]
    out = df.repartitionByRange(*order).sortWithinPartitions(*order, "date")
    out.write.mode("overwrite").option("parquet.block.size", row_group_bytes).parquet(path)


def write_observed(df: DataFrame, path: str, name: str = "rows", fmt: str = "parquet") -> dict:
    """Overwrite a table and return its row count, gathered during the write itself (no second job)."""
    obs = Observation(name)
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, fmt=fmt)
    return obs.get
