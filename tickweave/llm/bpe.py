"""Byte-level BPE of long texts as a tree: halves are encoded on their own, then joined.

Two facts make joining safe. First, no token spans a place where white space follows something else,
so text between two such places is encoded alike wherever it stands. Second, inside one piece of the
split pattern, a row of tokens is its encoding if every two neighbours are the encoding of their own
bytes; a window whose outer tokens come out unchanged therefore leaves all tokens outside as they are.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.tables import pack

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Python also counts these four as white space; the split pattern doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")
# Neither does a token span a place where letters or digits end, so most words come without their punctuation.
FRAGMENT = re.compile(r"\s*[^\W_]+|\s*\S+|\s+")
EDGE = re.compile(r"(?<=\S)(?=\s)")
# Places where the split pattern always ends a piece, whatever counts as a letter or digit beyond ASCII: between ASCII
# letters, digits and signs, but for an apostrophe before letters.
CERTAIN = re.compile(r"""(?<=[A-Za-z])(?=[!-@\[-`{-~])|(?<=[0-9])(?=[!-/:-~])|(?<=[!-&(-/:-@\[-`{-~])(?=[A-Za-z0-9])|(?<=')(?=[0-9])""")
ONE_PIECE = re.compile(r" ?(?:[A-Za-z]+|[0-9]+|[!-/:-@\[-`{-~]+)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a .tiktoken file: base64 bytes and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class TreeEncoder:
    """Encodes and decodes texts of any length; work grows with n log n, memory with n."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = 4096, leaf_bytes: int = 512, remember: int = 300_000):
        self._bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._leaf_chars, self._leaf_bytes, self._remember = leaf_chars, leaf_bytes, remember
        self._known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        return self._fragment(text) if SEPARATORS.search(text) else self._tree(text)

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf_chars:
            return self._bpe.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def _tree(self, text: str) -> list[int]:
        if len(text) <= self._leaf_chars:
            return self._leaf(text)
        half = len(text) // 2
        return self._join(text[:half], self._tree(text[:half]), text[half:], self._tree(text[half:]))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Encode a window around the seam anew; it grows until both its ends lie at safe places."""
        start, size = 0, 32
        while size < 2 * len(left):
            tail = max(0, len(left) - size)
            if edges := [m.start() for m in EDGE.finditer(left, tail)]:
                start = edges[-1]
                break
            size *= 2
        end = edge.start() if (edge := EDGE.search(right)) else len(right)
        before, after = self._leaf(left[start:]), self._leaf(right[:end])
        seam = self._leaf(left[start:] + right[:end])
        return left_ids[:len(left_ids) - len(before)] + seam + right_ids[len(after):]

    def _leaf(self, text: str) -> list[int]:
        ids: list[int] = []
        known = self._known
        for fragment in FRAGMENT.findall(text):
            found = known.get(fragment)
            if found is None:
                found = self._fragment(fragment)
                if len(fragment) <= 32:
                    if len(known) >= self._remember:
                        known.clear()
                    known[fragment] = tuple(found)
            ids.extend(found)
        return ids

    def _fragment(self, text: str) -> list[int]:
        if len(text) <= self._leaf_bytes:
            return self._bpe.encode_ordinary(text)
        ids: list[int] = []
        for part in CERTAIN.split(text):
            ids.extend(self._piece(part.encode()) if ONE_PIECE.fullmatch(part) else self._bpe.encode_ordinary(part))
        return ids

    def _piece(self, piece: bytes) -> list[int]:
        """One match of the split pattern: a row of merges from single bytes up."""
        if len(piece) <= self._leaf_bytes:
            return self._bpe._encode_single_piece(piece)
        half = len(piece) // 2
        left, right = self._piece(piece[:half]), self._piece(piece[half:])
        size = 4
        while True:
            i, j = max(0, len(left) - size), min(len(right), size)
            seam = self._bpe._encode_single_piece(self._bpe.decode_bytes(left[i:] + right[:j]))
            if (i == 0 or seam[0] == left[i]) and (j == len(right) or seam[-1] == right[j - 1]):
                return left[:i] + seam + right[j:]
            size *= 2


_encoders: dict[str, TreeEncoder] = {}


def encode_texts(docs: DataFrame, ranks_path: str, with_ids: bool = True) -> DataFrame:
    """Encode every text, decode its ids again, and return both as digests beside the document's columns.

    Returns ``row`` (the columns of ``docs``) with ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas), ``decoded_sha256`` (of the decoded bytes) and, if wanted, the token ``ids``. A null text counts
    as empty. Rows come back one for one, repeated ones too. The vocabulary, of fixed size, is sent to the
    executors, who need not see its file.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    columns = ["n_tokens", "ids_sha256", "decoded_sha256", "ids"][:3 + with_ids]

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoders.get(ranks_path) or _encoders.setdefault(ranks_path, TreeEncoder(ranks.value))
        for batch in texts:
            yield pd.DataFrame([summary(encoder, text)[:len(columns)] for text in batch], columns=columns)

    packed = pack(docs)
    return packed.withColumn("out", encoded(F.coalesce("row.text", F.lit("")))).select("row", "out.*")


def summary(encoder: TreeEncoder, text: str) -> tuple[int, str, str, np.ndarray]:
    ids = encoder.encode(text)
    return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(encoder.decode(ids)).hexdigest(), np.array(ids, dtype=np.int32))
