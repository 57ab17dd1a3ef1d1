"""Influence compared with the solution of its equations, over posts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from trendlog.operators.influence import influential_authors


def test_influence_solves_its_equations(spark):
    """One person mentioned by most, a closed pair, people who mention nobody or only themselves, and copies."""
    rng = random.Random(9)
    posts = [(f"p{i}", " ".join(f"@p{rng.randrange(60)}" for _ in range(rng.randrange(4))) + " @star" * (i % 3 > 0)) for i in range(40)]
    posts += [("a", "@b @b x@c @"), ("b", "@a"), ("self", "@self"), ("quiet", ""), ("A", "@a, hi"), *posts[:10]]
    links = {(a, t[1:]) for a, text in posts for t in text.split() if t[0] == "@" and t != "@"}
    people = sorted({a for a, _ in posts} | {b for _, b in links})
    links = {(a, b) for a, b in links if a != b}
    n, at = len(people), {p: i for i, p in enumerate(people)}
    passing = np.full((n, n), 1 / n)
    for a in {a for a, _ in links}:
        named = [b for x, b in links if x == a]
        passing[:, at[a]] = 0
        passing[[at[b] for b in named], at[a]] = 1 / len(named)
    want = np.linalg.solve(np.eye(n) - 0.85 * passing, np.full(n, 0.15 / n))
    got = {r[0]: r for r in influential_authors(spark.createDataFrame(posts, "author string, text string").repartition(3)).collect()}
    assert sorted(got) == people
    assert [got[p]["influence"] for p in people] == pytest.approx(list(want), rel=1e-6)
    assert [got[p]["n_mentioned_by"] for p in people] == [sum(b == p for _, b in links) for p in people]


def test_influence_without_posts(spark):
    assert influential_authors(spark.createDataFrame([], "author string, text string")).collect() == []
