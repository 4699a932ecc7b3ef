"""Groups spelling variants: words one edit apart, found through rare pairs of letters.

Every word picks two disjoint rare bigrams, its pivots, out of its rarest ones, its prefix. One edit spares one of
them, and the other word has that pivot in its own prefix (or the two words swap roles), in the same place counted
from the end that the edit left alone. That place is an equality of the whole untouched side and of one half of the
other side, so words meet in small groups however common their bigrams are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.tables import Scratch

LETTERS = "A-Za-zÀ-ÿ"
CLASSES = 1 << 16  # of bigrams, counted together: the table of counts has a fixed size
PREFIX = 3  # bigrams, of which two never overlap


def read_words(docs: DataFrame, letters: str = LETTERS, least_chars: int = 1) -> DataFrame:
    """Every run of letters as (``doc_id``, ``word``), with A to Z in lower case; null texts have none."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"[{letters}]{{{least_chars},}}"), F.lit(0)))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", capitals, capitals.lower()))


def _bigram_class(gram: str) -> int:
    return xxhash.xxh32_intdigest(gram) % CLASSES


def prefix_of(word: str, count) -> list[tuple[tuple[int, str], int]]:
    """The rarest bigrams as ((count, bigram), place); all places of the last one are in."""
    grams = sorted(((int(count[_bigram_class(g)]), g), i) for i, g in enumerate(map("".join, zip(word, word[1:]))))
    last = grams[:PREFIX][-1][0]
    return [g for g in grams if g[0] <= last]


def pivots_of(prefix: list[tuple[tuple[int, str], int]]) -> tuple[int, int]:
    """Places of the two disjoint bigrams with the least counts together, by dynamic programming over places."""
    costs = sorted((place, count) for (count, _), place in prefix)
    best, before, waiting = None, None, []
    for place, count in costs:
        while waiting and waiting[0][1] <= place - 2:  # ends before this one starts
            before = min(filter(None, (before, waiting.pop(0))))
        if before and (best is None or before[0] + count < best[0]):
            best = (before[0] + count, before[1], place)
        waiting.append((count, place))
    return best[1:]


def meeting_keys(word: str, place: int, left: bool) -> set[int]:
    """Hashes that the word shares with every word one edit away on the other side of the bigram at a place.

    The other sides differ in at most one character of length. Cut in halves by the shorter length, they agree
    in the first half or in the last one.
    """
    known, rest = (word[:place + 2], word[place + 2:]) if left else (word[place:], word[:place])
    keys = set()
    for n in {len(rest), max(len(rest) - 1, 0)}:
        keys.add(f"{left}<{n // 2}<{known}<{rest[:n // 2]}")
        keys.add(f"{left}>{n - n // 2}>{known}>{rest[len(rest) - (n - n // 2):]}")
    return {xxhash.xxh3_64_intdigest(k) - (1 << 63) for k in keys}


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words one inserted, deleted or replaced code point apart, in both orders.

    ``words`` has distinct ``word`` of four characters or more and a long ``n``. Returns ``word``, ``near`` and ``near_n``.
    """
    spark = words.sparkSession

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(CLASSES, dtype=np.int64)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                for gram in map("".join, zip(word, word[1:])):
                    count[_bigram_class(gram)] += 1
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used])], ["class", "n"])

    counts = np.zeros(CLASSES, dtype=np.int64)
    for row in words.select("word").mapInArrow(classes, "class bigint, n bigint").groupBy("class").agg(F.sum("n").alias("n")).collect():
        counts[row["class"]] = row["n"]
    shared = spark.sparkContext.broadcast(counts)

    def keys_of(pivots: bool):
        def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, owners = [], []
                for i, word in enumerate(batch.column(0).to_pylist()):
                    prefix = prefix_of(word, shared.value)
                    if pivots:  # an edit spares all up to the end of the first one, or all from the second one on
                        first, second = pivots_of(prefix)
                        own = meeting_keys(word, first, True) | meeting_keys(word, second, False)
                    else:
                        own = set().union(*[meeting_keys(word, place, left) for _, place in prefix for left in (True, False)])
                    keys.extend(own)
                    owners.extend([i] * len(own))
                rows = batch.take(pa.array(owners, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *rows.columns], ["key", "word", "n"])

        return words.select("word", "n").mapInArrow(keyed, "key bigint, word string, n bigint")

    met = keys_of(True).alias("a").join(keys_of(False).alias("b"), F.expr(
        "a.key = b.key and a.word <> b.word and levenshtein(a.word, b.word, 1) = 1"))
    both = F.explode(F.expr("array(struct(a.word as word, b.word as near, b.n as near_n), struct(b.word as word, a.word as near, a.n as near_n))"))
    return met.select(both.alias("pair")).select("pair.*").distinct()


def group_variants(words: DataFrame, least_chars: int = 7, least_count: int = 2, dominance: int = 10) -> DataFrame:
    """Give every word the more frequent form that it is probably a variant of.

    ``words`` has a row for each occurrence of a ``word``; other columns are not read. Words of ``least_chars`` code
    points (four or more) that occur ``least_count`` times count. Two are near if they differ by one inserted, deleted
    or replaced code point. Returns ``word``, ``n``, ``n_near`` (near words), ``form`` (the most frequent near word, the
    first in code-point order among equals, if it occurs at least ``dominance`` times as often; else null), ``form_n`` and
    ``root``, where following forms ends: the word itself if it has none. Null words are left out; an empty table gives an
    empty result.
    """
    if least_chars < 4 or dominance < 2:
        raise ValueError("words need four characters and forms must occur at least twice as often")
    scratch = Scratch(words.sparkSession, "spelling")
    counted = scratch.save(words.filter(F.char_length("word") >= least_chars).groupBy("word").agg(
        F.count("*").alias("n")).filter(F.col("n") >= least_count))
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    out = scratch.save(counted.join(best, "word", "left").withColumn("large", F.expr(f"-best.less >= {dominance} * n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.expr("if(large, best.near, null)").alias("form"), F.expr("if(large, -best.less, null)").alias("form_n")))
    # Each step doubles how far forms are followed; counts grow with every form, so a few steps reach the end.
    roots = scratch.save(out.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.join(roots.toDF("via", "next"), F.col("root") == F.col("via"))
        if further.isEmpty():
            break
        roots = scratch.save(roots.join(roots.toDF("via", "next"), F.col("root") == F.col("via"), "left").select(
            "word", F.coalesce("next", "root").alias("root")))
    return out.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
