"""Small made-up corpora for the tests of this folder."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string, n_words string"


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(["ta", "re", "no", "li", "mu", "es", "ko", "da"]) for _ in range(rnd.randint(1, 4)))
                    for _ in range(n))


def frame(spark, texts, source=lambda i: f"s{i % 2}"):
    """Documents with ids from 0 and extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "en", source(i), len(t or ""), "x", "y") for i, t in enumerate(texts)], SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "one", "a\x1cb \x1f c", "naïve 漢字テスト 🎉🎉 x", "'re 's\n\n\n  end  ", "x" * 5000, "word " * 3000]
