"""Operations built on shared hash tables: repeated passages and the language model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tests.llm import plain
from trendlog.llm import hash_tables, language_model, substrings


def texts(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


@pytest.mark.parametrize("size", [5, 6, 20])
def test_repeated_passages_go_after_their_first_copy(odd_documents, size, monkeypatch):
    monkeypatch.setattr(hash_tables, "BLOCK_ROWS", 500)
    got = {r["doc_id"]: tuple(r)[1:] for r in substrings.drop_repeated_passages(odd_documents, size).collect()}
    assert got == plain.substring_dedup(texts(odd_documents), size)


def test_repeated_passages_of_stored_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in substrings.drop_repeated_passages(docs).collect()}
    assert got == plain.substring_dedup(texts(docs))


def plain_kneser_ney(train, discount_pairs, discount_words):
    """Probability function of a word after another, from plain dictionaries."""
    pairs = Counter(p for t in train for p in zip(["<start>", *t], t))
    count, before, after = Counter(), Counter(), defaultdict(list)
    for (h, w), c in pairs.items():
        count[h] += c
        before[w] += 1
        after[h].append(min(c, 3))
    rest = sum(discount_words[min(n, 3)] for n in before.values()) / len(pairs)

    def chance(h, w):
        alone = max(0, before[w] - discount_words[min(before[w], 3)]) / len(pairs) + rest / (len(before) + 1)
        if not count[h]:
            return alone
        taken = sum(discount_pairs[c] for c in after[h])
        return (max(0, pairs[h, w] - discount_pairs[min(pairs[h, w], 3)]) + taken * alone) / count[h]

    return chance, before


def test_scores_equal_plain_kneser_ney(odd_documents):
    tokens = {d: [*plain.words((t or "").translate(plain.LOWER)), "<end>"] for d, t in texts(odd_documents).items()}
    train = odd_documents.where("doc_id % 2 = 0")
    model = language_model.train(train)
    known = [t for d, t in tokens.items() if d % 2 == 0]
    chance, before = plain_kneser_ney(known, model.pair_discounts, model.word_discounts)
    counts = Counter(w for t in known for w in t)
    assert (model.tokens, model.vocabulary) == (sum(counts.values()), len(counts))
    assert math.isclose(sum(chance("a", w) for w in [*before, "<unknown>"]), 1)
    got = language_model.score(odd_documents, model).collect()
    assert len(got) == len(tokens)
    for r in got:
        t = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(t), sum(counts[w] > 0 for w in t))
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (model.tokens + model.vocabulary + 1)) for w in t))
        assert math.isclose(r["score"], sum(math.log10(chance(h, w)) for h, w in zip(["<start>", *t], t)), rel_tol=1e-5)


def test_model_without_texts(odd_documents):
    model = language_model.train(odd_documents.limit(0))
    scores = language_model.score(odd_documents, model).collect()
    assert all(math.isfinite(r["score"]) for r in scores) and language_model.score(odd_documents.limit(0), model).count() == 0
