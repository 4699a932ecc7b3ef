"""Token ids on disk as directly addressable codes.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every id; each further level
holds the next chunk of those ids that are longer, in the same order. A bitmap per level tells which ids
go on, and a directory counts the set bits before every block of 512, so the place of an id's next chunk
is one lookup and a short count away: any id can be read without decoding those before it.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickweave.llm.bpe import FRAGMENT, SEPARATORS

BLOCK = 512
MAGIC = b"DAC1"
# Letters in every Unicode version: a row of them, with a space before it or not, is one match of the split pattern. Longer
# ones are rare and left to the tokenizer.
WORD = re.compile(" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02AF\u0400-\u0481\u3041-\u3096\u4E00-\u9FA5\uAC00-\uD7A3]{1,64}")


def pack_ids(ids: np.ndarray) -> bytes:
    """Magic, number of levels, then for each level its length, chunks, and (but for the last) bitmap and ranks."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        chunks, rest = (rest & 255).astype(np.uint8), rest >> 8
        more = rest > 0
        if not more.any():
            levels.append(struct.pack("<I", len(chunks)) + chunks.tobytes())
            return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)
        bits = np.packbits(more, bitorder="little")
        padded = np.pad(bits, (0, -len(bits) % (BLOCK // 8)))
        counts = np.bitwise_count(padded).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
        ranks = np.concatenate(([0], np.cumsum(counts)[:-1])).astype("<u4")
        levels.append(struct.pack("<I", len(chunks)) + chunks.tobytes() + padded.tobytes() + ranks.tobytes())
        rest = rest[more]


class PackedIds:
    """Reads ids from ``pack_ids`` bytes: one by position, or a range."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("these bytes hold no packed ids")
        (n_levels,), at = struct.unpack_from("<I", data, 4), 8
        self._levels = []
        for level in range(n_levels):
            (n,) = struct.unpack_from("<I", data, at)
            chunks = np.frombuffer(data, np.uint8, n, at + 4)
            at += 4 + n
            bits = ranks = None
            if level < n_levels - 1:
                blocks = -(-n // BLOCK)
                bits = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at)
                at += len(bits)
                ranks = np.frombuffer(data, "<u4", blocks, at)
                at += 4 * blocks
            self._levels.append((chunks, bits, ranks))

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def _rank(self, level: int, i: int) -> int:
        """Ids before position i of a level that go on to the next."""
        _, bits, ranks = self._levels[level]
        if i // BLOCK >= len(ranks):
            return len(self._levels[level + 1][0])
        first = i // BLOCK * BLOCK // 8
        whole = int(np.bitwise_count(bits[first:i // 8]).sum())
        return int(ranks[i // BLOCK]) + whole + (int(bits[i // 8]) & ((1 << i % 8) - 1)).bit_count()

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, _) in enumerate(self._levels):
            value |= int(chunks[i]) << 8 * level
            if bits is None or not bits[i // 8] >> i % 8 & 1:
                return value
            i = self._rank(level, i)
        return value

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids from start to end, found by rank on every level."""
        out = np.zeros(end - start, dtype=np.uint32)
        where = np.arange(end - start)
        for level, (chunks, bits, _) in enumerate(self._levels):
            out[where] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            if bits is None or start == end:
                return out
            more = np.unpackbits(bits[start // 8:-(-end // 8)], bitorder="little")[start % 8:start % 8 + end - start] > 0
            where, start, end = where[more], self._rank(level, start), self._rank(level, end)
        return out


class Memory(dict):
    """Results for distinct texts, made when first asked for and kept while they are in use.

    ``tidy`` keeps it at about twice ``remember`` of them: when the newer half is full, it replaces the older one, and
    what is asked for again moves on.
    """

    def __init__(self, make: Callable[[str], bytes], remember: int):
        super().__init__()
        self._make, self._remember, self._older = make, remember, {}

    def __missing__(self, text: str) -> bytes:
        found = self._older.get(text)
        self[text] = found = self._make(text) if found is None else found
        return found

    def tidy(self) -> None:
        if len(self) > self._remember:
            self._older = dict(self)
            self.clear()


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class FragmentEncoder:
    """Byte-level tokenizer that encodes every distinct fragment of a text once.

    Most fragments are a word of letters. The tokenizer would not split it, so its merges are applied directly, which
    takes a third of the time.
    """

    def __init__(self, tokenizer_json: str, remember: int = 150_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._model, self._characters = self._tokenizer.model, byte_characters()
        splitter = self._tokenizer.pre_tokenizer
        self._whole_words = (isinstance(splitter, ByteLevel) and not splitter.add_prefix_space and self._tokenizer.normalizer is None
                             and all(t.special for t in self._tokenizer.get_added_tokens_decoder().values()))
        self._memory = Memory(self.encode_new, remember)

    def encode_new(self, fragment: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self._whole_words and WORD.fullmatch(fragment):
            characters = fragment.encode().decode("latin-1").translate(self._characters)
            return array("I", [t.id for t in self._model.tokenize(characters)]).tobytes()
        return array("I", self._tokenizer.encode_batch_fast([fragment], add_special_tokens=False)[0].ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        self._memory.tidy()
        ids_of = self._memory.__getitem__
        return [b"".join(map(ids_of, [t] if SEPARATORS.search(t) else FRAGMENT.findall(t))) for t in texts]


_encoders: dict[str, FragmentEncoder] = {}


def write_token_store(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0,
                      shard_ids: int = 1_000_000) -> DataFrame:
    """Write the token ids of all texts in ascending ``doc_id`` order and return the shards as stored.

    Every row of the Parquet files at ``path`` is a shard of neighbouring documents, closed once it holds
    ``shard_ids`` ids: ``part`` and ``part_start`` (its range of documents, and the ids before it in there),
    ``doc_ids``, ``lengths`` (ids per document, the end id included) and ``codes`` (``pack_ids`` bytes, stored
    without compression). A null text counts as empty and yields the end id alone. Null ids come first; rows
    that repeat an id stand side by side. An empty table gives no shards. Other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer_path) or _encoders.setdefault(tokenizer_path, FragmentEncoder(model.value))
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "part_start": pa.array([start], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([[len(e) // 4 for e in encoded]], pa.list_(pa.int64())),
                "codes": pa.array([pack_ids(np.frombuffer(b"".join(encoded), "<u4"))], pa.binary())})

        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                some = batch.slice(first, 200)
                doc_ids += some.column(0).to_pylist()
                encoded += [ids + end for ids in encoder.encode(some.column(1).to_pylist())]
                size = sum(map(len, encoded)) // 4
                if size >= shard_ids:
                    yield closed()
                    start, doc_ids, encoded = start + size, [], []
        if encoded:
            yield closed()

    # Texts are put in order before they are encoded: finding the ranges then reads the table, and encodes nothing.
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    found = ordered.mapInArrow(
        shards, "part int, part_start bigint, doc_ids array<bigint>, lengths array<bigint>, codes binary")
    found.write.option("compression", "none").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def read_token_store(shards: DataFrame) -> DataFrame:
    """Every document of a token store: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    parts = shards.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (n, x) -> n + x)")).alias("n"))
    # One row per task that wrote, however much text there is; small enough to send to all.
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                codes, at = PackedIds(row["codes"]), 0
                starts, sums = [], []
                for n in row["lengths"]:
                    starts.append(row["before"] + row["part_start"] + at)
                    sums.append(zlib.crc32(codes.read(at, at + n).astype("<u4").tobytes()))
                    at += n
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    return shards.join(F.broadcast(before), "part").mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
