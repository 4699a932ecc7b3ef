"""A keyed Parquet table that supports upserts (merge by key) without a table format.

Rows lie in parts: one for each period of a date column (a year, or yyyy-MM for months), or a number of hash buckets.
A merge writes the incoming rows beside those of earlier merges, without shuffling or rereading anything, and readers take
the latest row of every key. A part that has gathered rows of many merges is written anew, with one row for each key. A
small list names the folders of every part; readers follow the newest complete list, so a merge that stops midway changes
nothing and can be repeated.

Merges are idempotent: with an ordering key the greater key wins, so a replayed batch changes nothing; without one
the incoming rows replace stored rows of the same key, so replaying the same rows gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.operators.dedup import keep_last

PART = "_part"
EMPTY = "none"  # a part without rows, which keeps the columns of a new table
MERGE = "_merge"  # number of the merge that wrote a row
GATHERED = 20  # folders of a part before it is written anew


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys, bucket_by=None, buckets: int = 64,
                 order_by=None, dated_by: str | None = None, period: str = "yyyy"):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.bucket_by = list(bucket_by or keys)
        self.buckets = buckets
        self.order_by = list(order_by) if order_by else None
        self.dated_by = dated_by
        self.period = period
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def _part(self) -> "F.Column":
        if self.dated_by:
            return F.coalesce(F.date_format(self.dated_by, self.period), F.lit("undated"))
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("string")

    def _hadoop(self, path: str):
        """A path with the file system it belongs to."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _parts(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the newest complete list, and the folders of every part in it."""
        pattern, files = self._hadoop(f"{self.path}/lists/*/_SUCCESS")
        newest = max((int(f.getPath().getParent().getName()) for f in files.globStatus(pattern) or []), default=0)
        parts: dict[str, list[str]] = {}
        if newest:
            # A few rows for each part: parts are as many as there are periods or buckets.
            for r in self.spark.read.parquet(f"{self.path}/lists/{newest}").collect():
                parts.setdefault(r.part, []).append(r.folder)
        return newest, parts

    def _publish(self, number: int, parts: dict[str, list[str]]) -> None:
        rows = self.spark.createDataFrame([(p, f) for p in sorted(parts) for f in parts[p]], "part string, folder string")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/lists/{number}")

    def _read(self, parts: dict[str, list[str]]) -> DataFrame:
        return self.spark.read.parquet(*[
            f"{self.path}/data/{folder}/{PART}={part}" for part, folders in parts.items() for folder in folders])

    def exists(self) -> bool:
        return bool(self._parts()[0])

    def read(self) -> DataFrame:
        """Current rows, those of equal ``bucket_by`` in one partition. They stay readable during the next merge."""
        return self._latest_per_key(self._stored()).drop(MERGE)

    def read_all(self) -> DataFrame:
        """Rows of all merges, those replaced since included: the keys of ``read`` without its shuffle."""
        return self._stored().drop(MERGE)

    def _stored(self) -> DataFrame:
        number, parts = self._parts()
        if not number:
            raise FileNotFoundError(self.path)
        return self._read(parts)

    def reset(self, schema) -> None:
        """Create (or empty) the table with the given row schema."""
        folder, number = uuid.uuid4().hex, self._parts()[0] + 1
        rows = self.spark.createDataFrame([], schema).withColumn(MERGE, F.lit(number))
        rows.write.parquet(f"{self.path}/data/{folder}/{PART}={EMPTY}")
        self._publish(number, {EMPTY: [folder]})

    def _latest_per_key(self, df: DataFrame) -> DataFrame:
        return keep_last(df.repartition(*self.bucket_by), self.keys, self.order_by or [MERGE])

    def _write(self, rows: DataFrame, number: int) -> tuple[str, list[str]]:
        """Write rows into a new folder and return it with its parts."""
        folder = uuid.uuid4().hex
        rows = rows if self.dated_by else rows.hint("rebalance", PART)  # or every task would write into every bucket
        rows.withColumn(MERGE, F.lit(number)).write.partitionBy(PART).parquet(f"{self.path}/data/{folder}")
        self._made.add(folder)
        path, files = self._hadoop(f"{self.path}/data/{folder}")
        names = [f.getPath().getName() for f in files.listStatus(path)]
        return folder, [name.removeprefix(f"{PART}=") for name in names if name.startswith(PART)]

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``changes`` into the table (creating it on first use)."""
        number, parts = self._parts()
        incoming, touched = self._write(changes.withColumn(PART, self._part()), number + 1)
        if not touched:
            if not number:
                self.reset(changes.schema)
            return
        now = parts | {part: [*parts.get(part, []), incoming] for part in touched}
        full = {part: folders for part, folders in now.items() if len(folders) > GATHERED}
        if full:
            # A large part is written by many tasks.
            rows = self._latest_per_key(self._read(full)).withColumn(PART, self._part()).hint("rebalance", PART)
            now |= dict.fromkeys(full, [self._write(rows, number + 1)[0]])
        self._publish(number + 1, now)
        self._forget(full)

    def _forget(self, replaced: dict[str, list[str]]) -> None:
        """Delete what the merge before this one replaced, as far as this object wrote it; readers may still use the rest."""
        for path in self._replaced:
            files = self._hadoop(path)
            files[1].delete(files[0], True)
        self._replaced = [f"{self.path}/data/{folder}/{PART}={part}" for part, folders in replaced.items()
                          for folder in folders if folder in self._made]
