"""Raw payload landing: page and file bodies stored byte for byte before any parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAYLOAD_COLUMNS = ["payload_id", "kind", "rate_id", "url", "fetched_at", "length", "body"]


def payloads_from_text(df: DataFrame, id_col: str, text_col: str, kind: str) -> DataFrame:
    """UTF-8 bytes of a text column, with their byte count; no trimming or line-ending change."""
    body = F.encode(F.col(text_col), "UTF-8")
    return df.select(F.col(id_col).alias("payload_id"), F.lit(kind).alias("kind"), "rate_id", "url",
                     "fetched_at", F.octet_length(body).cast("long").alias("length"), body.alias("body"))


def land_raw_payloads(rate_pages: DataFrame, stat_files: DataFrame) -> DataFrame:
    """All downloaded page and file bodies as one payload table."""
    return payloads_from_text(rate_pages, "page_id", "html", "html").unionByName(
        payloads_from_text(stat_files, "file_id", "content", "file"))


def read_landed_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files of a landing folder as ``(path, modificationTime, length, content)`` binary rows."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)
