"""Cuts passages that stand earlier in the corpus, by sorting suffixes bucket by bucket.

Every string of 100 bytes (a window) belongs to the bucket of the lowest-hashed 32 bytes in it, so equal
windows always meet, wherever they stand. Neighbouring windows of a bucket form a run. A run that stands
word for word in an earlier document goes as a whole. Only buckets with different runs are sorted, one at a
time, and those with too many for that are reduced to the first document of every window. Sorting goes by the first and last bytes of a window, and between windows alike in these by the ranks of a sample
of positions, a difference cover, which holds a common position for any two windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.tables import Scratch, pack

GRAM = 32
PERIOD, COVER = 7, (0, 1, 3)  # every difference modulo 7 is one of two numbers of the cover
CROWDED = 10_000  # different runs in a bucket; windows of larger buckets are compared by their hashes


def cut_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, first window, number of windows and place of the lowest 32 bytes, for every run of a text."""
    if len(text) < length:
        return (np.empty(0, np.int64),) * 4
    parts = []
    span = length - GRAM + 1
    step = 1 << 22  # windows at a time; places fit in 24 bits beside 40 bits of hash
    for base in range(0, len(text) - length + 1, step):
        h = np.frombuffer(text, np.uint8)[base:base + step + length - 1].astype(np.uint64) + np.uint64(1)
        size = 1
        while size < GRAM:
            h = h[:-size] * np.uint64(0xD6E8FEB86659FD93 + 2 * size) + h[size:]
            h ^= h >> np.uint64(29)
            h *= np.uint64(0x9E3779B97F4A7C15)
            size *= 2
        low = (h >> np.uint64(24) << np.uint64(24)) | np.arange(len(h), dtype=np.uint64)
        size = 1
        while 2 * size <= span:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        if size < span:
            low = np.minimum(low[:size - span], low[span - size:])
        first = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
        parts.append(((low[first] >> np.uint64(24)).astype(np.int64), first + base, np.diff(first, append=len(low)),
                      (low[first] & np.uint64(0xFFFFFF)).astype(np.int64) + base))
    return tuple(np.concatenate(x) for x in zip(*parts))


def seen_before(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows at ``at``, given in corpus order, equal one before them."""
    text = np.concatenate((text, np.zeros(length + 8, np.uint8)))
    lead = np.zeros(len(text) - 7, dtype=np.uint64)
    for i in range(8):
        lead = lead << np.uint64(8) | text[i:len(text) - 7 + i]
    _, group, count = np.unique(_joined(_named(lead[at]), _named(lead[at + length - 8])),
                                return_inverse=True, return_counts=True)
    tied = np.flatnonzero(count[group] > 1)
    repeated = np.zeros(len(at), dtype=bool)
    if not len(tied):
        return repeated
    # Ranks of all sampled strings of up to length - 9 bytes, by doubling from 7 bytes.
    sample = np.flatnonzero(np.isin(np.arange(len(lead)) % PERIOD, COVER))
    rank = np.zeros(len(lead) + length, dtype=np.int64)
    rank[sample] = _named(lead[sample] >> np.uint64(8)) + 1
    size, full = PERIOD, (length - 8) // PERIOD * PERIOD
    while size < full:
        step = min(size, full - size)
        rank[sample] = _named(_joined(rank[sample], rank[sample + step])) + 1
        size += step
    at, group = at[tied], group[tied]
    for shift in range(1, PERIOD + 1):
        own = np.flatnonzero(np.isin((at + shift) % PERIOD, COVER))
        key = _joined(group[own], rank[at[own] + shift])
        order = np.argsort(key, kind="stable")
        later = order[1:][key[order[1:]] == key[order[:-1]]]
        repeated[tied[own[later]]] = True
    return repeated


def _named(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a * (b.max(initial=0) + 1) + b


def cut_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte of a text that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one. Strings are judged on
    the texts as given, and never cross documents. ``length`` is 100 or more. Returns ``row`` (the columns of
    ``docs``), ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept`` (the bytes left).

    A null text counts as empty. Rows without an id are returned whole and count for no other. Rows that repeat
    an id are one document: each gets the cuts of all. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter("doc_id is not null")

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                out = []
                for doc_id, text in zip(*[c.to_pylist() for c in batch.slice(first, 200).columns]):
                    text = text.encode()
                    bucket, at, n, low = cut_runs(text, length)
                    content = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(
                        at.tolist(), (at + n + length - 1).tolist())], dtype=np.uint64).view(np.int64)
                    again = np.ones(len(at), dtype=bool)
                    again[np.unique(content, return_index=True)[1]] = False
                    place = at << 16 | n << 8 | low - at
                    out.append((np.full(len(at), doc_id), place, bucket, content, again))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 ["doc_id", "place", "bucket", "content", "again"])

    runs = texts.mapInArrow(runs_of, "doc_id bigint, place bigint, bucket bigint, content bigint, again boolean")
    # One row per bucket tells most apart: a single text there, in one document or more.
    buckets = runs.filter("not again").groupBy("bucket").agg(
        F.min("content").alias("low"), F.max("content").alias("high"), F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
    buckets = buckets.filter("n > 1").select("bucket", "first_doc", "n", F.expr("low < high").alias("mixed"))
    saved = scratch.save(runs.join(buckets, "bucket", "left").filter("again or (n > 1 and (mixed or doc_id > first_doc))"))
    # In mixed buckets, the first document of each text.
    firsts = saved.filter("mixed and not again").groupBy("bucket", "content").agg(F.min("doc_id").alias("first_of_text"))
    met = saved.join(firsts, ["bucket", "content"], "left")
    # Whole runs that stand earlier, and first ones in buckets that hold others too.
    met = met.withColumn("whole", F.expr("again or doc_id > if(mixed, first_of_text, first_doc)")).filter("whole or mixed")
    parted = met.filter("not whole")

    def by_doc(runs: DataFrame) -> DataFrame:
        return runs.groupBy("doc_id").agg(F.collect_set(F.struct("place", "bucket")).alias("runs"))

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_id, text, runs = (c[i].as_py() for c in batch.columns)
                text, out = text.encode(), []
                for run in runs:
                    at, n = run["place"] >> 16, run["place"] >> 8 & 255
                    out.append((run["bucket"], doc_id, at, n, text[at:at + n + length - 1]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["bucket", "doc_id", "at", "n", "text"])

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash of every window, and whether it stands further up in its document."""
        for batch in batches:
            for i in range(batch.num_rows):
                doc_id, text, runs = (c[i].as_py() for c in batch.columns)
                text, seen, out = text.encode(), set(), []
                for run in sorted(runs, key=lambda r: r["place"]):
                    first = run["place"] >> 16
                    for at in range(first, first + (run["place"] >> 8 & 255)):
                        window = xxhash.xxh3_64_intdigest(text[at:at + length]) - (1 << 63)
                        out.append((run["bucket"], window, doc_id, at, window in seen))
                        seen.add(window)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["bucket", "window", "doc_id", "at", "again"])

    shown = texts.join(by_doc(parted.filter(F.col("n") <= CROWDED)), "doc_id").mapInArrow(
        texts_of, "bucket bigint, doc_id bigint, at bigint, n bigint, text binary")

    def sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole buckets, gathered into blocks of some megabytes."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            bucket = batch.column(0)
            last = np.flatnonzero(np.diff(bucket.to_numpy())) if batch.num_rows > 1 else []
            size = sum(b.nbytes for b in held) + batch.nbytes
            cut = int(last[-1]) + 1 if len(last) and size > 4_000_000 else 0
            if cut:
                yield judged(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield judged(pa.Table.from_batches(held))

    def judged(block: pa.Table) -> pa.RecordBatch:
        block = block.sort_by([("doc_id", "ascending"), ("at", "ascending")])
        doc_id, at, n = (block.column(c).to_numpy() for c in ("doc_id", "at", "n"))
        once = np.concatenate(([True], (np.diff(doc_id) != 0) | (np.diff(at) != 0)))  # rows may repeat an id
        block, doc_id, at, n = block.filter(pa.array(once)), doc_id[once], at[once], n[once]
        text = np.frombuffer(b"".join(block.column("text").to_pylist()), np.uint8)
        start = np.cumsum(n + length - 1) - (n + length - 1)
        run = np.repeat(np.arange(len(n)), n)
        inside = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
        found = np.flatnonzero(seen_before(text, start[run] + inside, length))
        run, inside = run[found], inside[found]
        begins = np.flatnonzero(np.concatenate(([True], (np.diff(run) != 0) | (np.diff(inside) != 1)))[:len(run)])
        ends = np.append(begins[1:], len(run))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id[run[begins]]), pa.array(at[run[begins]] + inside[begins]), pa.array(ends - begins)], ["doc_id", "at", "n"])

    parts = shown.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        sorted_blocks, "doc_id bigint, at bigint, n bigint")
    whole = met.filter("whole").select(
        "doc_id", F.shiftright("place", 16).alias("at"), F.expr("shiftright(place, 8) & 255").alias("n"))
    found = parts.union(whole)
    crowded = saved.filter(F.col("mixed") & (F.col("n") > CROWDED))
    if not crowded.isEmpty():
        windows = scratch.save(texts.join(by_doc(parted.filter(F.col("n") > CROWDED)), "doc_id").mapInArrow(
            windows_of, "bucket bigint, window bigint, doc_id bigint, at bigint, again boolean"))
        # Combined before the shuffle, so a window of many documents is no load for one task.
        first = windows.groupBy("bucket", "window").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).filter("n > 1")
        repeated = windows.join(first, ["bucket", "window"]).filter("again or doc_id > first_doc")
        found = found.union(repeated.select("doc_id", "at", F.lit(1).cast("bigint").alias("n")))
    found = scratch.save(found)
    scratch.drop(saved)
    cuts = found.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("cuts"))

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def cut(text, cuts):
        return pd.DataFrame([without(t.encode(), c, length) for t, c in zip(text, cuts)],
                            columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = pack(docs).join(cuts, F.col("row.doc_id") == cuts["doc_id"], "left")
    return joined.withColumn("out", cut(F.coalesce("row.text", F.lit("")), "cuts")).select("row", "out.*")


def without(text: bytes, cuts, length: int) -> tuple[int, int, int, bytes]:
    """Size, removed bytes, removed stretches and the rest of a text."""
    edges = np.zeros(len(text) + 1, dtype=np.int64)
    for c in cuts if cuts is not None else ():
        edges[min(c["at"], len(text))] += 1
        edges[min(c["at"] + c["n"] + length - 1, len(text))] -= 1
    gone = np.cumsum(edges)[:-1] > 0
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
    return len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()
