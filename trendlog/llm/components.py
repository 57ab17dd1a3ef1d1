"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlog.llm.storage import Rounds


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and its neighbours ``b``."""
    return pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is its component's smallest node.

    Each round links every node's larger neighbours to its smallest one, then every node and its
    smaller neighbours to the smallest of them, until only stars are left. Only sums over a node's
    links are gathered by node, so a node with very many links is no burden to one task. Links of
    a node to itself and repeated links change nothing; those with a null end are left out.
    """
    rounds = Rounds("components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state, before = rounds.store(links.distinct()), None
    while True:
        both = state.unionAll(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_towards_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = _towards_smallest(large)
        small = (
            large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(smallest.select("a", F.col("m").alias("b")))
            .where("a <> b").distinct()
        )
        state = rounds.store(small)
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            break
        before = now
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, root) of the components of a few links held in arrays."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new
