"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from tickweave.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(occurrences, least_chars, least_count, dominance):
    n = {w: c for w, c in Counter(occurrences).items() if w and len(w) >= least_chars and c >= least_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= dominance * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("letters,least_chars", [("abé🎉", 7), ("ab", 4), ("abcdefgh", 5)])
def test_variants_equal_all_pairs(spark, letters, least_chars):
    # Made-up words over few letters: repeated bigrams, long chains of variants, equal counts.
    rnd = random.Random(least_chars)
    words = {"".join(rnd.choice(letters) for _ in range(rnd.randint(least_chars - 1, least_chars + 3))) for _ in range(150)}
    for w in sorted(words)[:120]:
        i = rnd.randrange(len(w))
        words.add(rnd.choice([w[:i] + w[i + 1:], w[:i] + rnd.choice(letters) + w[i:], w[:i] + rnd.choice(letters) + w[i + 1:]]))
    occurrences = [w for w in sorted(words) for _ in range(rnd.choice([1, 2, 3, 7, 30, 400]))] + [None, "", "a"]
    chain = letters[:2] * 6
    occurrences += [chain] * 500 + [chain + letters[0]] * 50 + [chain + letters[0] * 2] * 5
    frame = spark.createDataFrame([(w, i) for i, w in enumerate(occurrences)], "word string, n long")
    got = spelling.group_variants(frame, least_chars, 2, 10).collect()
    want = plain_groups(occurrences, least_chars, 2, 10)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(w[1] and w[1] != w[2] for w in got)


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été-ÉTÉ naïve2go Ωmega"), (2, None), (3, ""), (None, "ab ab")], "doc_id long, text string")
    assert sorted(map(tuple, spelling.read_words(docs).collect()), key=str) == sorted(
        [(1, "Été"), (1, "ÉtÉ"), (1, "naïve"), (1, "go"), (1, "mega"), (None, "ab"), (None, "ab")], key=str)
    assert spelling.group_variants(docs.select("text").toDF("word").limit(0)).count() == 0
