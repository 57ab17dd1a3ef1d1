"""Fingerprints by weighted sampling: equal texts, edits, and agreement with the true similarity."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

from tests.llm import plain
from trendlog.llm import fingerprints


def test_fingerprints_follow_the_similarity(spark, odd_documents):
    """Samples agree as often as the texts' generalised Jaccard similarity says, within five standard errors."""
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    samples = 256
    rows = fingerprints.compare_edited(odd_documents, samples).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    by_text, errors = {}, []
    for r in rows:
        own, new, after = plain.edited(texts)[r["doc_id"]]
        assert (r["n_chars"], r["edited_sha256"]) == (len(own), sha256(new.encode()).hexdigest())
        assert len(r["fingerprint"]) == 8 * samples
        assert by_text.setdefault(own, r["fingerprint"]) == r["fingerprint"]
        for near, other in ((r["near_edited"], new), (r["near_next"], after)):
            true = plain.jaccard(own, other)
            assert abs(near - true) <= 5 * (true * (1 - true) / samples) ** 0.5 + 1e-9
            errors.append(near - true)
    assert abs(sum(errors) / len(errors)) < 0.01
    for r in rows:
        new = plain.edited(texts)[r["doc_id"]][1]
        assert by_text.get(new, r["edited_fingerprint"]) == r["edited_fingerprint"]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_repeated_missing_and_text_ids(spark, kind):
    """Repeated rows get equal results and count once in the order; rows without an id come first."""
    rows = [(None, "x y"), (1, "a b c d"), (1, "a b c d"), (1, "other words"), (2, None), (2, None), (3, "c d e f g")]
    rows = [(d if d is None or kind == "long" else str(d), t, "own") for d, t in rows]
    got = fingerprints.compare_edited(spark.createDataFrame(rows, f"doc_id {kind}, text string, key1 string"), 4).collect()
    assert len(got) == len(rows)
    assert len({tuple(r) for r in got}) == 5
    last = next(r for r in got if r["n_chars"] == 9)
    assert last["edited_sha256"] == sha256(b"c d ex y").hexdigest()


def test_one_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.compare_edited(none, 4).collect() == []
    row = fingerprints.compare_edited(spark.createDataFrame([(1, "ab cd")], "doc_id long, text string"), 4).first()
    assert row["near_next"] == 1 and row["edited_sha256"] == sha256(b"ab ab").hexdigest()


def test_words_are_counted_inside_their_row(spark):
    """No step gathers the words of many documents; made-up lists, some empty."""
    lists = [([3, 1, 3, -7], [3, 5]), ([], [2, 2]), ([9], []), ([], []), ([4] * 500 + [0], [0, 4, 4])]
    texts = spark.createDataFrame([(i, -i, *both) for i, both in enumerate(lists)], "key1 long, key2 long, own array<long>, new array<long>")
    counted = fingerprints.count_words(texts)
    want = {(i, -i, w, Counter(own)[w], Counter(new)[w]) for i, (own, new) in enumerate(lists) for w in {*own, *new}}
    got = [tuple(r) for r in counted.collect()]
    assert len(got) == len(want) and set(got) == want
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Aggregate", "Exchange", "Sort ", "Window"))
