"""Ranked search against scoring every document with every query."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm import plain
from trendlog.llm import search


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with frequent and rare words, copies, repeated and missing ids, and a very long text."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choice(words[: rng.choice([3, 10, 60])]) for _ in range(n))
    texts = [text(rng.randint(1, 60)) for _ in range(400)]
    texts += [texts[0]] * 90 + [None, "", " ,. ", "É日本 w1-W2", "w5 " * 40_000]
    return [(None if i % 97 == 5 else i - i % 50 // 49, t, "own") for i, t in enumerate(texts)]


ITEMS = [(1, "w0 w1 W2 w40 unknown"), (2, None), (3, ""), (4, "w59, w58; w59"), (5, "日本 É日本"), (None, "w5"), (7, " ".join(f"w{i}" for i in range(60)))]


@pytest.mark.parametrize("shard,query_bytes", [(6_000_000, 4_000_000), (3_000, 40)])
@pytest.mark.parametrize("kind", ["long", "string"])
def test_search_finds_the_best_documents(spark, rows, monkeypatch, shard, query_bytes, kind):
    monkeypatch.setattr(search, "SHARD_BYTES", shard)
    convert = (lambda x: x) if kind == "long" else (lambda x: None if x is None else str(x))
    rows = [(convert(d), t, x) for d, t, x in rows]
    docs = spark.createDataFrame(rows, f"doc_id {kind}, text string, score string").repartition(3)
    items = spark.createDataFrame([(*x, 1) for x in ITEMS], "item_id int, text string, rank int")
    got = Counter(tuple(r) for r in search.search(search.build_index(docs), items, query_bytes=query_bytes).collect())
    assert got == Counter(plain.search([r[:2] for r in rows], ITEMS))


def test_search_of_nothing(spark, rows):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    some = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    assert search.search(search.build_index(none), items).collect() == []
    assert search.search(search.build_index(some), items.limit(0)).collect() == []


def test_blocks_hold_what_was_put_in():
    import numpy as np

    rng = np.random.default_rng(5)
    docs = np.sort(rng.integers(0, 50_000, 200_000))
    words = rng.zipf(1.3, 200_000).astype(np.uint64) % np.uint64(500)
    lengths = np.bincount(docs, minlength=50_000)
    order, arrays = search.Shard.build(words, docs, lengths)
    shard = search.Shard({c: np.ascontiguousarray(arrays[c], kind) for c, kind in search._ARRAYS.items()})
    want = Counter(zip(words.tolist(), docs.tolist()))
    got = Counter()
    for i, term in enumerate(shard.terms.tolist()):
        own, counts = shard.decompress(np.arange(shard.blocks[i], shard.blocks[i + 1]))
        got.update({(term, int(order[d])): n for d, n in zip(own.tolist(), counts.tolist())})
    assert got == want
