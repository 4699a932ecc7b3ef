"""Near-duplicate texts by SimHash, found where balls around the fingerprints meet."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.components import connected_components
from tickweave.llm.forest import smallest_linked
from tickweave.llm.tables import Scratch, pack

SEED = 42
# Fingerprints that a meeting place gets on average, at most.
AT_PLACE = 20_000


def fingerprint(text: str, shingle: int) -> int:
    """64 bits, each set if it is set in over half the hashes of the word shingles; 0 without words."""
    words = text.encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle + 1)
    last = (ends[shingle - 1:] if len(words) >= shingle else ends[-1:]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())], dtype=np.uint64)
    set_in = np.zeros(64, dtype=np.int64)
    for first in range(0, n, 65536):  # bounds memory for very long texts
        set_in += np.unpackbits(hashes[first:first + 65536].view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > n, bitorder="little").view(np.uint64)[0])


class Ball:
    """All ways to flip up to ``radius`` of 64 bits, grouped by the meeting place they lead to.

    Bits are dealt to ``groups``; a place is the parity of every group. One row per fingerprint and
    place is shuffled instead of one per variant; the variants of that place are made again there.
    """

    def __init__(self, radius: int, groups: int):
        self.groups = groups
        places: dict[int, list[int]] = {}
        for size in range(radius + 1):
            for bits in combinations(range(64), size):
                place = mask = 0
                for b in bits:
                    place ^= 1 << b % groups
                    mask |= 1 << b
                places.setdefault(place, []).append(mask)
        self.flips = {place: np.array(masks, dtype=np.uint64) for place, masks in places.items()}

    def home(self, prints: np.ndarray) -> np.ndarray:
        place = np.zeros(len(prints), dtype=np.int64)
        for g in range(self.groups):
            members = np.uint64(sum(1 << b for b in range(g, 64, self.groups)))
            place |= (np.bitwise_count(prints & members) & 1).astype(np.int64) << g
        return place


def meet(prints: np.ndarray, place: int, ball: Ball, distance: int, at_once: int = 4_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a variant at a place, reduced to one tree per component.

    Variants are made and sorted in passes of about ``at_once``, dealt by their hash, which bounds memory.
    """
    way = ball.home(prints) ^ place
    parts = [(np.flatnonzero(way == w), ball.flips[w]) for w in np.unique(way).tolist() if w in ball.flips]
    passes = 1 + sum(len(own) * len(flips) for own, flips in parts) // at_once
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for turn in range(passes):
        variants, owners = [], []
        for own, flips in parts:
            step = max(1, at_once // len(flips))
            for first in range(0, len(own), step):
                some = own[first:first + step]
                made = (prints[some, None] ^ flips[None, :]).ravel()
                owner = np.repeat(some, len(flips))
                if passes > 1:
                    mine = (made * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(passes) == turn
                    made, owner = made[mine], owner[mine]
                variants.append(made)
                owners.append(owner)
        made, owner = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(made)
        made, owner = made[order], owner[order]
        same = np.flatnonzero(made[1:] == made[:-1])
        pairs = np.unique(np.sort(np.stack([owner[same], owner[same + 1]], axis=1), axis=1), axis=0)
        near = np.bitwise_count(prints[pairs[:, 0]] ^ prints[pairs[:, 1]]) <= distance
        a.append(pairs[near, 0])
        b.append(pairs[near, 1])
    label = smallest_linked(np.concatenate(a), np.concatenate(b), len(prints))
    child = np.flatnonzero(label != np.arange(len(prints)))
    return prints[child].view(np.int64), prints[label[child]].view(np.int64)


def parity_groups(prints: int, radius: int) -> int:
    """Groups of bits that make enough meeting places for a number of fingerprints, 12 at least."""
    groups = 12
    while prints * sum(comb(groups, k) for k in range(radius + 1)) > AT_PLACE << groups:
        groups += 1
    return groups


def _components(packed: DataFrame, scratch: Scratch, distance: int) -> DataFrame:
    """Component and its smallest ``doc_id`` of every fingerprint, as (``print``, ``component``, ``component_id``)."""
    prints = scratch.save(packed.groupBy("print").agg(F.min("row.doc_id").alias("first_id")))
    ball = Ball(distance // 2, parity_groups(prints.count(), distance // 2))

    def send(batches):
        ways = np.array(list(ball.flips), dtype=np.int64)
        for batch in batches:
            own = batch.column(0).to_numpy()
            for first in range(0, len(own), 20_000):
                some = own[first:first + 20_000]
                places = ball.home(some.view(np.uint64))[:, None] ^ ways[None, :]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places.ravel()), pa.array(np.repeat(some, len(ways)))], ["place", "print"])

    def gather(key, table):
        own = table.column("print").to_numpy()
        a, b = meet(own.view(np.uint64), key[0].as_py(), ball, distance)
        return pa.table({"a": a, "b": b})

    links = (prints.select("print").mapInArrow(send, "place bigint, print bigint")
             .groupBy("place").applyInArrow(gather, "a bigint, b bigint"))
    labels = connected_components(links, scratch)
    grouped = prints.join(labels, prints["print"] == labels["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    # Written first, so that Spark knows its size and can split large components on the other side of the join.
    least = scratch.save(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")))
    return grouped.join(least, "component").select("print", "component", "component_id")


def _printed(docs: DataFrame, scratch: Scratch, shingle: int, keep_text: bool = True) -> DataFrame:
    """Write the documents as ``row`` with their fingerprint (``print``) and a number of their own (``at``)."""
    @F.pandas_udf("bigint")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    packed = pack(docs).withColumn("print", printed(F.coalesce("row.text", F.lit(""))))
    if not keep_text:
        packed = packed.withColumn("row", F.col("row").dropFields("text"))
    return scratch.save(packed.withColumn("at", F.monotonically_increasing_id()))


def group_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, keep_text: bool = True) -> DataFrame:
    """Give every document its fingerprint and the component of near-duplicates it belongs to.

    Fingerprints link if at most ``distance`` (an even number) of 64 bits differ. Every fingerprint emits all
    variants within half that distance, so two that link always share one. Returns ``row`` (the columns of
    ``docs``), ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` reachable. Without
    ``keep_text`` the texts are read once and neither stored nor shuffled; ``docs`` then needs a column beside them.

    Texts with fewer words than a shingle count as one shingle; null, empty and blank texts have fingerprint
    zero and link like any other. Exact copies are one fingerprint, so large groups of copies cost nothing
    more. Null ids are never the smallest unless a component has no other. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    packed = _printed(docs, scratch, shingle, keep_text)
    grouped = _components(packed, scratch, distance)
    return packed.join(grouped, "print").select(
        "row", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Exactly one document of every group of near-duplicates: one with the smallest ``doc_id``.

    Of rows that share this id, and of groups without any id, the first row as read stays.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    packed = _printed(docs, scratch, shingle)
    grouped = packed.select("at", "print", F.col("row.doc_id").alias("doc_id")).join(
        _components(packed, scratch, distance), "print")
    # Chosen by number, so that texts are shuffled once at most.
    first = grouped.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(F.min("at").alias("at"))
    return packed.join(first, "at", "left_semi").select("row.*")
