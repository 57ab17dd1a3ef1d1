from __future__ import annotations

import random

import pytest


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: copies, near copies, repeated lines, odd blanks, empty, null and long texts."""
    rng = random.Random(7)
    base = ["\n".join(sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 9))) for _ in range(40)]
    texts = [*base, *rng.sample(base, 12), None, "", " \t\n ", None, "one", "Two words", "\n\n\n", "a b c étÉ 日本 # *"]
    for text in rng.sample(base, 12):
        w = text.split(" ")
        w[rng.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
    texts += [base[0] + "\n" + base[1], base[2] + "\n\n" + base[2], "same again " * 60, " ".join(base), "X " + base[3].upper()]
    rows = [(i * 3 - 5, t, ("en", "de", None)[i % 3], f"s{i % 4}" if i % 7 else None, 1, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string").repartition(3)
