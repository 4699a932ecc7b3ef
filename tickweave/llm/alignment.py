"""Aligns the tokens of two tokenizers and counts which of their ids stand for the same text.

Both tokenizers encode the whole text, and the ends of both rows of tokens are merged. Documents travel
in packs with a table of their id pairs, so that corpus-wide counts are shuffled once a pack, not once a document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickweave.llm.tables import Scratch
from tickweave.llm.token_store import FragmentEncoder, byte_characters

EDGE = re.compile("(?<=[^ ])(?= .)", re.DOTALL)


def byte_level_tokens(tokenizer_json: str) -> dict[int, bytes]:
    """Bytes of every id of a byte-level vocabulary, whose characters stand for one byte each."""
    byte_of = {c: b for b, c in byte_characters().items()}
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
    return {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if all(c in byte_of for c in token)}


class PieceEncoder:
    """Sentencepiece model whose long texts are encoded block by block."""

    def __init__(self, model: bytes, block_chars: int = 50_000):
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = {i: bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)}
        # Blocks are safe if no piece goes on past the end of a word.
        self.safe = not any(re.search("[^▁]▁", p) for p in pieces)
        self._block = block_chars

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._long(t) if self.safe and len(t) > self._block else self._model.encode(t, num_threads=1) for t in texts]

    def _long(self, text: str) -> list[int]:
        ids, start = [], 0
        while start < len(text):
            edge = EDGE.search(text, start + self._block)
            end = edge.start() if edge else len(text)
            ids += self._model.encode(text[start:end], num_threads=1)
            start = end + 1  # the model puts a space before each block itself
        return ids


class Aligner:
    """Aligns rows of ids of the same bytes, many rows at once; a row of more than ``most`` ids is aligned in stretches."""

    def __init__(self, a_tokens: dict[int, bytes], b_tokens: dict[int, bytes], most: int = 500_000):
        self._sizes = []
        for tokens in (a_tokens, b_tokens):
            size = np.zeros(max(tokens) + 1, dtype=np.int64)
            size[list(tokens)] = [len(token) for token in tokens.values()]
            self._sizes.append(size)
        self._n_ids = max(map(len, self._sizes))
        self._names = np.array([f"{i}{end}" for end in ",|;" for i in range(self._n_ids)], dtype=object)
        self._most = most

    def align(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, str]]:
        """For each row its linked id pairs (``a << 32 | b``), one for each overlap of two tokens, and its groups as text."""
        if sum(len(a) for a, _ in rows) <= self._most:
            return self._align(rows) if rows else []
        found = []
        for a, b in rows:
            links, groups = zip(*[self._align([part])[0] for part in self._stretches(a, b)])
            found.append((np.concatenate(links), ";".join(groups)))
        return found

    def _ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])

    def _stretches(self, a: np.ndarray, b: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """A row cut where both sides end a token."""
        a_ends, b_ends = self._ends(a, b)
        at = np.searchsorted(b_ends, a_ends)
        both = np.flatnonzero(b_ends[at] == a_ends)  # the last token is always among them
        cuts = np.unique(both[np.searchsorted(both, np.arange(self._most, len(a), self._most))])
        cuts = cuts[cuts < len(a) - 1]
        return list(zip(np.split(a, cuts + 1), np.split(b, at[cuts] + 1)))

    def _align(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, str]]:
        """Rows are laid end to end, as their sides end together."""
        a, b = (np.concatenate(side) for side in zip(*rows))
        ends = np.concatenate(self._ends(a, b))
        order = np.argsort(ends, kind="stable")  # where both sides end a token, that of A comes first
        of_a, ends = order < len(a), ends[order]
        again = np.append(False, ends[1:] == ends[:-1])
        # Up to each different end, one token of A overlaps one of B.
        overlaps = np.flatnonzero(~again)
        a_place = (np.cumsum(of_a) - of_a)[overlaps]
        links = a[a_place] << 32 | b[overlaps - a_place]
        # Tokens by group, those of A first; each is followed by what separates it from the next one.
        part = np.empty(len(order), dtype=np.int64)
        part[order] = 2 * (np.cumsum(np.append(again[1:], False)) - np.append(again[1:], False)) + ~of_a
        part[order[again]] -= 2  # the second token of a shared end still belongs to the group that ends there
        by_group = np.argsort(part, kind="stable")
        part = part[by_group]
        step = np.diff(part, append=part[-1] + 1)
        kind = np.where(step == 0, 0, np.where(part % 2 == 0, 1, 2))
        names = self._names[np.concatenate((a, b))[by_group] + kind * self._n_ids].tolist()
        n_tokens = np.cumsum([len(x) + len(y) for x, y in rows]).tolist()
        row_ends = self._ends(a, b)[0][np.cumsum([len(x) for x, _ in rows]) - 1]
        n_links = (np.searchsorted(ends[overlaps], row_ends) + 1).tolist()
        return [(links[k:m], "".join(names[i:j])[:-1]) for i, j, k, m in zip([0, *n_tokens], n_tokens, [0, *n_links], n_links)]


_aligners: dict[tuple[str, str], tuple[FragmentEncoder, PieceEncoder, dict, Aligner]] = {}
PACK = ("pack bigint, doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, digests array<string>, "
        "groups array<string>, n_different array<int>, links binary, pairs array<bigint>, n_docs array<int>")
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
           "groups_sha256 string, groups string")


def align_texts(docs: DataFrame, byte_level_path: str, piece_path: str, with_groups: bool = True,
                pack_links: int = 2_000_000) -> DataFrame:
    """Align the tokens of every text under a byte-level tokenizer (A, a .json file) and a sentencepiece model (B).

    Both read a space before the text. Returns for each row of ``docs`` its ``doc_id`` with ``n_a`` and ``n_b`` tokens;
    ``n_groups``, the stretches between bytes at which both end a token; ``n_links``, the overlaps of an A with a B token;
    ``n_best``, those whose pair of ids is linked in as many documents as any pair of its A id; ``count_sum``, the documents that hold each
    link's pair, added up; ``groups``, the ids of all groups as ``a1,a2|b1;a3|b2,b3`` (null unless wanted), and their digest.

    Texts that are null or empty, or that a tokenizer changes (their tokens don't add up to the text), have no tokens:
    zeros and empty strings. Rows that repeat an id are documents of their own. An empty table gives an empty result. Other
    columns are not read. A pack of documents has about ``pack_links`` links, which bounds the memory of a task.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "alignment")
    with open(byte_level_path, encoding="utf-8") as a_file, open(piece_path, "rb") as b_file:
        models = spark.sparkContext.broadcast((a_file.read(), b_file.read()))

    def tools():
        key = byte_level_path, piece_path
        if key not in _aligners:
            a_json, b_model = models.value
            a_tokens, pieces = byte_level_tokens(a_json), PieceEncoder(b_model)
            _aligners[key] = FragmentEncoder(a_json), pieces, a_tokens, Aligner(a_tokens, pieces.tokens)
        return _aligners[key]

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_encoder, pieces, a_tokens, aligner = tools()
        base, n_packs, held, size = TaskContext.get().partitionId() << 32, 0, [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                ids, texts = (c.to_pylist() for c in batch.slice(first, 100).columns)
                spaced = [f" {t}" if t else "" for t in texts]
                rows = []
                for text, a, b in zip(spaced, a_encoder.encode(spaced), pieces.encode([t or "" for t in texts])):
                    a, raw = np.frombuffer(a, "<u4").astype(np.int64), text.encode()
                    same = text and b"".join([a_tokens.get(i, b"") for i in a.tolist()]) == raw == b"".join([pieces.tokens[i] for i in b])
                    rows.append((a, np.array(b, np.int64)) if same else None)
                aligned = iter(aligner.align([r for r in rows if r]))
                for doc_id, row in zip(ids, rows):
                    links, groups = next(aligned) if row else (np.empty(0, np.int64), "")
                    held.append((doc_id, *map(len, row or ((), ())), groups, *np.unique(links, return_counts=True)))
                    size += len(links)
            if size >= pack_links:
                    yield packed(base + n_packs, held, with_groups)
                    n_packs, held, size = n_packs + 1, [], 0
        if held:
            yield packed(base + n_packs, held, with_groups)

    packed_docs = scratch.save(docs.select("doc_id", "text").mapInArrow(packs, PACK))
    pairs = packed_docs.select("pack", F.posexplode(F.arrays_zip("pairs", "n_docs")).alias("place", "of")).select("pack", "place", "of.*")
    counts = pairs.groupBy("pairs").agg(F.sum("n_docs").alias("n"))
    counts = scratch.save(counts.withColumn("a", F.shiftright("pairs", 32)))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # at most one row for each id of the vocabulary
    rated = counts.join(F.broadcast(most), "a").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    rated = pairs.select("pack", "place", "pairs").join(rated, "pairs").select(F.col("pack").alias("of_pack"), "place", "n", "best")
    return packed_docs.drop("pairs", "n_docs").groupBy("pack").cogroup(rated.groupBy("of_pack")).applyInArrow(unpacked, ALIGNED)


def packed(number: int, held: list[tuple], with_groups: bool) -> pa.RecordBatch:
    """One row of PACK: every document's different pairs as steps through the pack's sorted ones, with their repeats."""
    doc_ids, n_a, n_b, groups, links, repeats = zip(*held)
    pairs, place, n_docs = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
    data = np.concatenate([place, *repeats]).astype("<u4").tobytes()
    values = [number, doc_ids, n_a, n_b, [g.count("|") for g in groups],
              [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups], groups if with_groups else None,
              [len(x) for x in links], zstandard.compress(data, 1), pairs, n_docs.astype(np.int32)]
    types = [pa.int64(), *[pa.list_(pa.int64())] * 4, *[pa.list_(pa.string())] * 2, pa.list_(pa.int32()), pa.binary(),
             pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = [column.split()[0] for column in PACK.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)


def unpacked(packs: pa.Table, rated: pa.Table) -> pa.Table:
    """Documents of one pack with the sums over their links."""
    row = packs.to_pylist()[0]
    n = np.zeros(rated.num_rows, dtype=np.int64)
    best = np.zeros(rated.num_rows, dtype=np.int64)
    place = rated.column("place").to_numpy()
    n[place], best[place] = rated.column("n").to_numpy(), rated.column("best").to_numpy(zero_copy_only=False)
    links, repeats = np.frombuffer(zstandard.decompress(row["links"]), "<u4").astype(np.int64).reshape(2, -1)
    ends = np.cumsum(row["n_different"])

    def per_doc(values: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values)))
        return total[ends] - total[ends - row["n_different"]]

    sums = [per_doc(x) for x in (repeats, repeats * best[links], repeats * n[links])]
    columns = [row["doc_ids"], row["n_a"], row["n_b"], row["n_groups"], *sums, row["digests"], row["groups"] or [None] * len(ends)]
    types = [*[pa.int64()] * 7, pa.string(), pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], [column.split()[0] for column in ALIGNED.split(", ")])
