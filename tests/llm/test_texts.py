"""Encoding, stored ids, personal data, licenses, rules and mixtures against plain Python on small rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, frame, prose
from tickweave.llm import bpe, licenses, mixing, private_data, quality, token_store

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
SPACE = re.compile("[\x20\x09-\x0d]+")


def test_encoding_equals_the_library(spark):
    whole = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    texts = [*ODD_TEXTS, prose(1, 4000), prose(2, 4000).replace(" ", ""), "ab'll" * 900, "漢字、" * 3000, " " * 9000 + "a" * 9000, prose(3, 50),
             "!ab" * 300 + "!\U0001255c'll", "漢" * 4000, "12ab'll3'" * 200 + "\U0001255c9é's", "'" * 700 + "s1" + "é" * 900]
    rows = bpe.encode_texts(frame(spark, texts), RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.row.doc_id] or ""
        ids = whole.encode_ordinary(text)
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_joining_small_leaves_changes_nothing():
    ranks = bpe.read_ranks(RANKS)
    whole = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    small = bpe.TreeEncoder(ranks, leaf_chars=5, leaf_bytes=3)
    for text in [t or "" for t in ODD_TEXTS] + [prose(i, 60) + "\n'll  " * (i % 3) + "  12,5!!\t" + prose(i, 9) for i in range(60)]:
        assert small.encode(text) == whole.encode_ordinary(text)


def test_stored_ids_come_back(spark, tmp_path):
    model = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(model)
    tokenizer.encode_special_tokens = True
    texts = [*ODD_TEXTS, *[prose(i, 30) for i in range(80)], "<|endoftext|>"]
    shards = token_store.write_token_store(frame(spark, texts).repartition(5), model, str(tmp_path / "ids"), shard_ids=700)
    got = {r.doc_id: r for r in token_store.read_token_store(shards).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(got) == len(texts)
    assert token_store.read_token_store(token_store.write_token_store(
        frame(spark, []), model, str(tmp_path / "none"))).count() == 0


@pytest.mark.parametrize("high", [1, 256, 70_000, 2**31])
def test_packed_ids_are_read_at_any_place(high):
    ids = np.random.default_rng(high).integers(0, high, 3000).astype(np.uint32)
    packed = token_store.PackedIds(token_store.pack_ids(ids))
    assert [packed[i] for i in range(3000)] == ids.tolist()
    assert all((packed.read(a, b) == ids[a:b]).all() for a, b in [(0, 3000), (0, 0), (511, 513), (1000, 2999), (3000, 3000)])


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    found = []
    for kind, pattern, fits in [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]:
        found += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if fits(m[0])]
    return found


def test_private_data_equals_the_plain_search(spark):
    # All addresses and numbers are made up for the test.
    texts = [*ODD_TEXTS, "🎉 mail a.b@c.example.com.d@e.fr%x@y.zz, x@y or @z.com", "1.2.3.4.5.6.7.8 and 300.1.1.1 010.0.0.255",
             "4111 1111 1111 1111 or 4111-1111-1111-1112, 41111111111111111111111", "call +1 (555) 010-9999 now +49 30 1234567. +1",
             "my card 378282246310005 but 378282246310005", "bank DE89 3704 0044 0532 0130 00 or DE88370400440532013000",
             "phone 555-010-1234 and " + "z" * 50 + " 555-010-1234", "1 2 3 " * 5000, "a@b" + ".c" * 20000]
    rows = private_data.find_private_data(frame(spark, texts)).selectExpr(
        "row.doc_id", f"{private_data.joined_spans('base')} as base", f"{private_data.joined_spans('spans')} as spans").collect()
    got = {r.doc_id: r for r in rows}
    for i, text in enumerate(texts):
        assert got[i].base == ",".join(base_spans(text or "")), text[:80]
        assert set(filter(None, got[i].base.split(","))) <= set(got[i].spans.split(","))
    more = {i: set(got[i].spans.split(",")) - set(got[i].base.split(",")) for i in got}
    n = len(ODD_TEXTS)
    assert more[n + 4] == {"card:8:23", "card:28:43"} and more[n + 5] == {"iban:5:32"} and more[n + 6] == {"phone:6:18"}


def test_numbers_beside_others_are_found(spark):
    # All numbers are made up for the test.
    texts = {"call 555-010-1234, 555-010-5678": "phone:5:17,phone:19:31",
             "DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": "iban:0:27",
             "🎉 NO12 3456 789 DE89 3704 0044 0532 0130 00 1234, GB82 WEST 1234 5698 7654 32 EUR": "iban:16:43,iban:50:77",
             "DE89 3704 0044 0532 0130 0": "", "call " + "z" * 30 + " 555-010-1234 " + "z" * 30 + " 555-010-5678": "phone:36:48"}
    rows = private_data.find_private_data(frame(spark, texts)).selectExpr(
        "row.text", f"{private_data.joined_spans('spans')} as spans").collect()
    assert dict(rows) == texts


def test_many_matches_in_one_text_keep_their_places_and_context(spark, monkeypatch):
    # All addresses and numbers are made up for the test.
    text = " ".join(f"é{i}@b.org {'call ' * (i % 3 == 0)}555-010-{1000 + i} 🎉{'x' * (i % 50)} DE89370400440532013000" for i in range(500))
    spans = f"{private_data.joined_spans('spans')} as spans"
    found = []
    for block in (40, 256, 100_000):
        monkeypatch.setattr(private_data, "BLOCK", block)
        found.append(private_data.find_private_data(frame(spark, [text])).selectExpr("base", spans).head())
    assert found[0] == found[1] == found[2]
    assert len(found[0].base) == 500 and found[0].spans.count("iban") == 500 and found[0].spans.count("phone") >= 167


def plain_counts(text):
    words = [w for w in SPACE.split(text) if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if SPACE.sub("", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_limits(spark):
    texts = [*ODD_TEXTS, *[prose(i, 80) for i in range(40)], prose(9, 30) + " " + prose(8, 7) + " x " + prose(8, 7),
             prose(5, 80).replace(" ", "%%% "), "same line here\nsame line here\n" + prose(7, 60)]
    rows = quality.judge_quality(frame(spark, texts)).select("row.doc_id", "*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = plain_counts(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id for r in rows if r.kept}
    n = len(ODD_TEXTS)
    assert set(range(n, n + 40)) <= kept and n + 41 not in kept
    assert quality.keep_good_documents(frame(spark, texts)).columns == frame(spark, []).columns
    assert quality.keep_good_documents(frame(spark, [])).count() == 0


def test_mixture_reaches_its_weights(spark):
    docs = frame(spark, [prose(i, 12) for i in range(6000)], lambda i: "big" if i % 10 else None)
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("none", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights).select("row.*", "copy_no").collect()
    chars = Counter()
    for r in mixed:
        chars[r.source] += len(r.text)
    assert abs(chars[None] / sum(chars.values()) - 0.75) < 0.04
    copies = Counter(r.doc_id for r in mixed if r.source is None)
    rate = sum(copies.values()) / 600
    assert abs(np.var([copies.get(i, 0) for i in range(0, 6000, 10)]) / rate - 1) < 0.25  # Poisson: variance equals mean
    assert mixing.mix_sources(frame(spark, [])).count() == 0
    assert mixing.mix_sources(frame(spark, ODD_TEXTS)).select("row.*").columns == docs.columns


def test_large_poisson_rates_have_their_mean(spark):
    rates = spark.createDataFrame([("a", 0.0), ("b", 0.4), ("c", 2000.0)], "source string, rate double")
    for r in mixing.poisson_steps(rates).join(rates, "source").collect():
        steps = np.array([0.0, *r.steps])
        assert np.isclose(((np.arange(len(r.steps)) + r["first"]) * np.diff(steps)).sum(), r.rate, atol=1e-6)


def test_licenses_are_told_apart():
    index = licenses.LicenseIndex(licenses.all_templates())
    for notice, license_id in {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0", "Released under the GPLv3.": "GPL-3.0",
        "under the terms of the GNU Lesser General Public License version 2.1": "LGPL-2.1", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "distributed under the GNU Affero General Public License v3.0": "AGPL-3.0", "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "Released under the ISC License.": "ISC", "Licensed under the BSD 2-Clause License": "BSD-2-Clause", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "licensed under the GNU General Public License": "GPL",
        licenses.TEMPLATES["GPL-3.0"][1].replace("version 3", "version 2"): "GPL-2.0",
    }.items():
        assert [x[0] for x in index.find(f"Some words before. {notice} And some after.", 0.8)] == [license_id], notice
    for file in licenses.resources.files("tickweave.llm").joinpath("license_texts").iterdir():
        text = file.read_text(encoding="utf-8")
        best = max(index.find(f"{prose(1, 30)}\n{text}\n{prose(2, 30)}", 0.8), key=lambda x: x[3] - x[2])
        assert (best[0] + ".txt", best[1]) == (file.name, 1), best


def test_licenses_are_found_with_their_spans(spark):
    notice = licenses.TEMPLATES["GPL-3.0"][1]
    texts = [*ODD_TEXTS, f"🎉 {prose(1, 50)}\n{notice}\n{prose(2, 50)}", "Released under the MIT license", "released the version of a license",
             notice.replace("redistribute it", "share").upper() + " Licensed under the Apache License, Version 2.0."]
    rows = licenses.find_licenses(frame(spark, texts)).collect()
    n = len(ODD_TEXTS)
    assert [(r.doc_id, r.license) for r in rows] == [(n, "GPL-3.0"), (n + 1, "MIT"), (n + 3, "GPL-3.0"), (n + 3, "Apache-2.0")]
    assert texts[n][rows[0].start:rows[0].end] == notice.rstrip(".") and rows[0].coverage == 1


def test_empty_tables_give_empty_results(spark):
    empty = frame(spark, ["a"]).filter("false")
    assert private_data.find_private_data(empty).isEmpty()
    assert bpe.encode_texts(empty, RANKS).isEmpty()
    assert licenses.find_licenses(empty).isEmpty()
    assert mixing.mix_sources(empty).isEmpty()


def test_words_of_letters_are_encoded_without_splitting():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_store.FragmentEncoder(file.read())
    tokenizer = encoder._tokenizer
    letters = "".join(c for c in map(chr, range(0x10000)) if token_store.WORD.fullmatch(c) and c != " ")
    assert len(tokenizer.pre_tokenizer.pre_tokenize_str(f" {letters}")) == 1
    fragments = [" word", "Wörter", " слово", "文字", "한국어", " x1", "\n\nnext", " don't", "<|endoftext|>", " ", "", "a" * 65]
    assert [encoder.encode_new(f) for f in fragments] == [
        np.array(tokenizer.encode(f, add_special_tokens=False).ids, "<u4").tobytes() for f in fragments]
