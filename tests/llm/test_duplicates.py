"""Near-duplicate texts, vectors, lines and passages against comparisons of all pairs on small rows."""

import hashlib
import random

import numpy as np
import xxhash

from tests.llm.rows import ODD_TEXTS, frame, prose
from tickweave.llm import lines, passages, simhash, vectors
from tickweave.llm.components import connected_components
from tickweave.llm.tables import Scratch


def components(n, linked):
    label = list(range(n))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    return [root(i) for i in range(n)]


def test_components_of_chains_stars_and_noise(spark):
    rnd = random.Random(3)
    links = [(i, i + 1) for i in range(300)] + [(400, i) for i in range(401, 700)] + [(rnd.randint(700, 999), rnd.randint(700, 999)) for _ in range(150)]
    rnd.shuffle(links)
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint"), Scratch(spark, "test")).collect())
    want = components(1000, links)
    assert got == {i: want[i] for pair in links for i in pair if pair[0] != pair[1]}


def plain_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_equal_all_pairs(spark):
    texts = [*ODD_TEXTS, "One", "a b c", "A b\tc"]
    for i in range(60):
        words = prose(i // 6, 400).split()
        for k in range(i % 6):
            words[(k * 37 + i) % 400] = f"new{k}"
        texts.append(" ".join(words))
    prints = [plain_print(t or "") for t in texts]
    want = components(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4])
    rows = simhash.group_near_duplicates(frame(spark, texts)).select("row.doc_id", "fingerprint", "component_id").collect()
    assert sorted(rows) == [(i, f"{prints[i]:016x}", want[i]) for i in range(len(texts))]
    assert len(set(want)) < len(want) - 10
    kept = simhash.keep_one_of_each_group(frame(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(want) and kept.columns == frame(spark, []).columns
    assert simhash.group_near_duplicates(frame(spark, [])).count() == 0


def test_one_row_of_each_group_stays(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, a), (1, a), (2, a), (3, b), (None, b), (None, c), (None, c), (None, prose(4, 60)), (5, prose(5, 60)), (5, prose(6, 60))]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(kept, key=str) == sorted({rows[i] for i in (0, 3, 5, 7, 8, 9)}, key=str)


def test_meeting_places_grow_with_the_fingerprints():
    assert simhash.parity_groups(0, 2) == 12
    for prints in (10 ** 6, 10 ** 8, 10 ** 10):
        groups = simhash.parity_groups(prints, 2)
        sent = prints * len(simhash.Ball(2, groups).flips)
        assert sent / 2 ** groups <= simhash.AT_PLACE


def test_small_passes_meet_alike():
    rnd = np.random.default_rng(5)
    prints = rnd.integers(0, 2**63, 40).astype(np.uint64)
    prints = np.unique(np.concatenate([prints, prints ^ np.uint64(0b1011), prints ^ np.uint64(1 << 40)]))
    ball = simhash.Ball(2, 6)
    for place in range(64):
        whole, parts = simhash.meet(prints, place, ball, 4), simhash.meet(prints, place, ball, 4, at_once=500)
        assert [x.tolist() for x in whole] == [x.tolist() for x in parts]


def test_vector_links_equal_all_pairs(spark):
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(12, 24))
    rows = []
    for i in range(300):
        v = (centres[i % 12] + rnd.normal(size=24) * rnd.choice([0.05, 0.1, 0.15, 0.0])).astype(np.float32) * rnd.uniform(0.1, 9)
        rows.append((i, v.tolist(), int(i % 24 // 12)))
    rows += [(300, None, 1), (301, [0.0] * 24, 1), (302, [], 1), (303, [float("nan")] * 24, 0), (304, rows[0][1], None),
             (305, [1.0, None] * 12, 0), (306, rows[0][1], 0), (307, rows[0][1], 0), (308, [float("inf")] * 24, 0), (309, [1.0], 0)]
    usable = [i for i, v, lab in rows if lab is not None and v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)]
    m = np.array([rows[i][1] for i in usable], dtype=float)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    near = m @ m.T >= 0.98
    linked = [(a, b) for x, a in enumerate(usable) for y, b in enumerate(usable) if a != b and near[x, y] and rows[a][2] == rows[b][2]]
    want = components(len(rows), linked)
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = sorted(vectors.group_near_vectors(docs, tile=40).select("row.vec_id", "n_links", "component_id", "kept").collect())
    assert got == [(i, sum(a == i for a, _ in linked), want[i], want[i] == i) for i in range(len(rows))]
    assert vectors.group_near_vectors(docs.limit(0)).count() == 0


def plain_cut(texts, length=100):
    seen, out = set(), []
    for text in texts:
        b = (text or "").encode()
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if (w := b[i:i + length]) in seen:
                gone[i:i + length] = True
            seen.add(w)
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        out.append((len(b), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()))
    return out


def test_passages_equal_the_plain_cut(spark, monkeypatch):
    shared, line = prose(90, 60), prose(91, 16)[:80]
    texts = [*ODD_TEXTS, "x" * 5000 + "y", "ab" * 400]
    for i in range(60):
        own = prose(i, 70)
        texts.append([own, f"{own}\n{line}\n{prose(i + 200, 30)}", own[:200] + shared[i:] + own[200:], prose(i - 1, 70), own + own[:150]][i % 5])
    want = plain_cut(texts)
    for crowded in (passages.CROWDED, 1):
        monkeypatch.setattr(passages, "CROWDED", crowded)
        got = passages.cut_repeated_passages(frame(spark, texts)).selectExpr(
            "row.doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256)").collect()
        assert [tuple(r)[1:] for r in sorted(got)] == want
    assert sum(w[1] for w in want) > 10_000
    assert passages.cut_repeated_passages(frame(spark, [])).count() == 0


def test_crowded_buckets_are_never_gathered(spark, monkeypatch):
    def gathered(text, at, length):
        raise AssertionError("windows of a crowded bucket met in one task")

    shared = prose(90, 40)
    texts = [f"{prose(i, 20)} {shared} {prose(i + 100, 20)}" for i in range(40)]
    monkeypatch.setattr(passages, "CROWDED", 1)
    monkeypatch.setattr(passages, "seen_before", gathered)
    got = passages.cut_repeated_passages(frame(spark, texts)).selectExpr("row.doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256)")
    assert [tuple(r)[1:] for r in sorted(got.collect())] == plain_cut(texts)


def test_similar_lines_leave_one(spark):
    a, b, c = prose(1, 40), prose(2, 40), prose(3, 40)
    near = a.replace(a.split()[20], "changed", 1)
    texts = [None, "", f"{a}\n\n{b}\n", f"{near}\n{c}\n\n{b}", f"{c}\n{c}", "short", "short\nshirt", prose(4, 90)]
    rows = {r.row.doc_id: r for r in lines.drop_repeated_lines(frame(spark, texts)).collect()}
    assert [rows[i].kept for i in range(len(texts))] == [None, "", f"{a}\n\n{b}\n", f"{c}\n", "", "short", "shirt", prose(4, 90)]
    assert [rows[i].n_dropped for i in range(len(texts))] == [0, 0, 0, 2, 2, 0, 1, 0]
    kept = lines.without_repeated_lines(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 5, 6, 7] and kept.columns == frame(spark, []).columns
    assert lines.drop_repeated_lines(frame(spark, [])).count() == 0


def test_short_lines_with_one_changed_character_leave_one(spark):
    # Made-up lines; a character in the middle is changed for the test.
    texts = ["The quick brown fox jumps over a lazy dog", "Subscribe to our weekly newsletter for market updates",
             "All prices exclude taxes, shipping and handling unless noted", "Copying this page without written permission is forbidden by its owner",
             "Please read our privacy policy before you create an account on the website"]
    changed = [t[:len(t) // 2] + "#" + t[len(t) // 2 + 1:] for t in texts]
    assert all(40 <= len(t) <= 80 for t in texts)
    rows = lines.drop_repeated_lines(frame(spark, texts + changed)).collect()
    assert {r.row.doc_id for r in rows if r.n_dropped} == set(range(len(texts), 2 * len(texts)))


def test_large_groups_of_similar_lines_become_one_component(spark):
    words = prose(7, 60).split()
    texts = [" ".join([*words[:i % 60], f"w{i}", *words[i % 60 + 1:]]) for i in range(200)]
    dropped = lines.drop_repeated_lines(frame(spark, texts)).filter("n_dropped = 1").count()
    assert dropped == 199


def test_most_similar_lines_are_found_and_no_others(spark):
    # Short and long lines, each with a few versions whose characters are changed for the test.
    rnd = random.Random(11)
    texts = []
    for i in range(300):
        line = prose(1000 + i, 12 if i % 2 else 60)
        texts.append(line)
        for _ in range(2):
            chars = list(line)
            for _ in range(rnd.randint(1, max(1, len(line) // 45))):
                chars[rnd.randrange(len(chars))] = rnd.choice("#%&+=")
            texts.append("".join(chars))
    sets = [{t[i:i + 4] for i in range(len(t) - 3)} for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if 0.8 <= len(sets[i] & sets[j]) / len(sets[i] | sets[j])]
    label = components(len(texts), pairs)
    frame_of_lines = spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")
    got = {r.node: r.component for r in lines.line_components(frame_of_lines, Scratch(spark, "test"), 4, 0.8).collect()}
    assert all(label[node] == label[component] for node, component in got.items())
    for length in (range(0, 200), range(200, 2000)):
        near = [(i, j) for i, j in pairs if len(texts[i]) in length]
        assert len(near) > 150
        assert sum(i in got and got[i] == got.get(j) for i, j in near) >= 0.9 * len(near)


def test_lines_meet_in_few_places_whatever_their_number_of_words(spark):
    # Made-up lines of 8 to 17 words and one of 60; a space is put into each for the test.
    texts = [t for i in range(60) for line in [prose(3000 + i, 8 + i % 10)] if len(line) > 42 for t in (line, line[:20] + " " + line[20:])]
    rows = spark.createDataFrame(list(enumerate([*texts, prose(9, 60)])), "line_id bigint, line string")
    places = lines.meeting_places(lines.signatures(rows.filter(f"line_id = {len(texts)}")))
    assert 0 < places.count() <= lines.MINIMA
    got = {r.node: r.component for r in lines.line_components(rows, Scratch(spark, "test"), 4, 0.8).collect()}
    assert len(texts) > 60 and len(texts) not in got
    assert sum(got.get(i) == i == got.get(i + 1) for i in range(0, len(texts), 2)) >= 0.9 * len(texts) / 2


def test_unrelated_lines_do_not_meet_by_chance(spark):
    # Made-up signatures without a minimum in common but by chance.
    minima = [f"cast(xxhash64(id, {k}) & 2147483647L as int) as s{k}" for k in range(lines.MINIMA)]
    signed = spark.range(200_000).selectExpr("id as line_id", "cast(null as bigint) as head", "cast(null as bigint) as tail", *minima)
    assert lines.meeting_places(signed).groupBy("band").count().filter("count > 1").count() <= 2
