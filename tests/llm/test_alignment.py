"""Aligned tokens against a plain comparison of all token ranges."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, frame, prose
from tickweave.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_alignment(texts):
    a_model, b_model = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a_model.encode_special_tokens = True
    a_tokens = alignment.byte_level_tokens(open(A, encoding="utf-8").read())

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    def ranges(ids, tokens):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at := at + len(tokens(i))))
        return out

    found = []
    for text in texts:
        a = ranges(a_model.encode(" " + (text or ""), add_special_tokens=False).ids, a_tokens.get)
        b = ranges(b_model.encode(text or ""), b_bytes)
        raw = (" " + (text or "")).encode()
        if not text or b"".join(a_tokens[i] for i, _, _ in a) != raw or b"".join(b_bytes(i) for i, _, _ in b) != raw:
            found.append(([], [], [], ""))
            continue
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))) for low, high in zip([0, *ends], ends)]
        found.append((a, b, links, ";".join(groups)))
    count = Counter(pair for _, _, links, _ in found for pair in set(links))
    most = {}
    for (i, _), n in count.items():
        most[i] = max(most.get(i, 0), n)
    return [(k, len(a), len(b), groups.count("|"), len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "", groups) for k, (a, b, links, groups) in enumerate(found)]


def test_alignment_equals_all_pairs(spark):
    odd = [t[:700] if t else t for t in ODD_TEXTS]
    texts = [*odd, "<s> </s> <|endoftext|> <0x41> <unk>", "a▁b", "  two  spaces   here ", "漢字テスト、です。 \U0001255c'll", "été ﬁn ½", "\x00\x01 end",
             *[prose(i % 20, 40 + i) for i in range(40)]]
    want = plain_alignment(texts)
    for links in (2_000_000, 150):
        got = alignment.align_texts(frame(spark, texts), A, B, pack_links=links).collect()
        assert sorted(map(tuple, got)) == want
    assert sum(w[1] == 0 for w in want) >= 3
    assert alignment.align_texts(frame(spark, []), A, B).count() == 0
    bare = alignment.align_texts(frame(spark, texts).selectExpr("cast(null as long) as doc_id", "text"), A, B, with_groups=False).collect()
    assert len(bare) == len(texts) and {r.groups for r in bare} == {None} and Counter(r.groups_sha256 for r in bare) == Counter(w[7] for w in want)


def test_blocks_of_long_texts_change_nothing():
    with open(B, "rb") as file:
        model = file.read()
    small, whole = alignment.PieceEncoder(model, 7), alignment.PieceEncoder(model)
    texts = [t for t in ODD_TEXTS if t] + [prose(i, 60) + "   \n x  " * (i % 4) for i in range(30)] + ["word  " * 9, " a b c d e f g h ", "漢字 テスト です    "]
    assert small.encode(texts) == whole.encode(texts)


def test_long_rows_are_aligned_in_stretches():
    a = {0: b"ab", 1: b"c", 2: b" d", 3: b"a"}
    b = {0: b"a", 1: b"bc", 2: b" ", 3: b"d"}
    row = np.array([0, 1, 2, 3] * 50), np.array([0, 1, 2, 3, 0] * 50)
    rows = [row, (row[0][:4], row[1][:5])]
    whole = alignment.Aligner(a, b).align(rows)
    assert whole[1][1] == "0,1|0,1;2|2,3;3|0" and (whole[1][0] & 3).tolist() == [0, 1, 1, 2, 3, 0]
    for most in (1, 7, 120):
        parts = alignment.Aligner(a, b, most).align(rows)
        assert [(x.tolist(), groups) for x, groups in parts] == [(x.tolist(), groups) for x, groups in whole]
