"""Pack documents into training sequences of fixed length by conflict-constrained best fit.

A sequence holds at most one document of each source and one of each cluster of duplicates. Open
sequences are ordered by the room left in them and carry a bitmap of the sources and clusters they
hold. A document goes to the sequence with the least room that fits it and whose bitmap it does not
touch: the search starts at its own length and goes on to the next larger room until it finds one.
A tree over the rooms holds the bits that all sequences below a node share, so rooms where every
sequence conflicts are passed over at once.

Documents are dealt by hash to slices of bounded size that are packed apart from each other, largest
documents first. Every document ends with a marker of length one, so an empty or null text takes up
one place. One longer than a sequence fills whole sequences; its rest is packed. Documents without a
source or cluster conflict with none there. Bits are shared by hash: two sources may be kept apart
without need, never put together. Repeated rows are packed like others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_WORDS = 2048
SLICE_ROWS = 20_000

_SOURCE_BITS, _CLUSTER_BITS = 64, 192
_WORD = r"[^\x20\x09-\x0D]+"


class OpenSequences:
    """Sequences by the room left, with the tree of bits shared by all sequences of a range of rooms."""

    NONE = (1 << (_SOURCE_BITS + _CLUSTER_BITS)) - 1  # no sequence: conflicts with everything

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.shared = [self.NONE] * (2 * self.leaves)
        self.by_room: dict[int, list[tuple[int, int]]] = {}

    def _update(self, room: int) -> None:
        shared = self.NONE
        for _, bits in self.by_room.get(room, ()):
            shared &= bits
        node = room + self.leaves
        self.shared[node] = shared
        while node > 1:
            node //= 2
            both = self.shared[2 * node] & self.shared[2 * node + 1]
            if both == self.shared[node]:
                break
            self.shared[node] = both

    def add(self, room: int, sequence: int, bits: int) -> None:
        self.by_room.setdefault(room, []).append((sequence, bits))
        self._update(room)

    def take(self, length: int, bits: int) -> tuple[int, int, int] | None:
        """Remove and return (room, sequence, bits) of the tightest compatible sequence."""
        room = length
        while (room := self._next(room, bits)) is not None:
            held = self.by_room[room]
            for i, (sequence, taken) in enumerate(held):
                if not taken & bits:
                    del held[i]
                    self._update(room)
                    return room, sequence, taken
            room += 1
        return None

    def _next(self, room: int, bits: int) -> int | None:
        """The smallest room from ``room`` on where no bit asked for is shared by all sequences."""
        if room >= self.leaves:
            return None
        node = room + self.leaves
        while self._closed(node, bits) or node < self.leaves:
            if not self._closed(node, bits):
                node *= 2
                continue
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        return node - self.leaves

    def _closed(self, node: int, bits: int) -> bool:
        shared = self.shared[node]
        return shared == self.NONE or bool(shared & bits)


def best_fit(lengths: list[int], bits: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """(sequence, offset) of each item, given in the order of packing; no item exceeds ``capacity``."""
    opened, sequences, offsets, n = OpenSequences(capacity), [], [], 0
    for length, own in zip(lengths, bits):
        room, sequence, taken = opened.take(length, own) or (capacity, n, 0)
        n += sequence == n
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            opened.add(room - length, sequence, taken | own)
    return sequences, offsets


def _pack(slice_rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    slice_rows = slice_rows.sort_values(["length", "doc_id"], ascending=[False, True], kind="stable")
    lengths = slice_rows["length"].to_numpy()
    full, rest = lengths // capacity, lengths % capacity
    row = np.repeat(np.arange(len(lengths)), full)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full)
    left = np.flatnonzero(rest)
    left = left[np.argsort(-rest[left], kind="stable")]
    source = [0 if pd.isna(x) else 1 << int(x) for x in slice_rows["source_bit"].to_numpy()[left]]
    cluster = [0 if pd.isna(x) else 1 << _SOURCE_BITS + int(x) for x in slice_rows["cluster_bit"].to_numpy()[left]]
    sequences, offsets = best_fit(rest[left].tolist(), [a | b for a, b in zip(source, cluster)], capacity)
    rows = np.concatenate([row, left])
    return pd.DataFrame({
        "doc_id": slice_rows["doc_id"].array[rows],
        "sequence": (int(slice_rows["slice"].iloc[0]) << 32) + np.concatenate([np.arange(len(row)), len(row) + np.array(sequences, np.int64)]),
        "offset": np.concatenate([np.zeros(len(row), np.int64), np.array(offsets, np.int64)]),
        "first_word": np.concatenate([piece * capacity, full[left] * capacity]),
        "length": np.concatenate([np.full(len(row), capacity), rest[left]]),
    })


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_WORDS, cluster: F.Column | None = None,
                   slice_rows: int = SLICE_ROWS) -> DataFrame:
    """(doc_id, sequence, offset, first_word, length) of every document or piece of a longer one.

    ``length`` counts words and, at a document's end, the marker. ``cluster`` names each document's
    cluster of duplicates; equal texts form one by default.
    """
    cluster = F.xxhash64("text") if cluster is None else cluster
    items = docs.select(
        "doc_id",
        (F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)) + 1).cast("long").alias("length"),
        F.when(F.col("source").isNotNull(), F.pmod(F.xxhash64("source"), F.lit(_SOURCE_BITS))).alias("source_bit"),
        F.when(F.col("text").isNotNull(), F.pmod(F.xxhash64(cluster), F.lit(_CLUSTER_BITS))).alias("cluster_bit"),
    )
    n = max(1, -(-docs.count() // slice_rows))
    items = items.withColumn("slice", F.pmod(F.xxhash64("doc_id", "length", "cluster_bit"), F.lit(n)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return items.groupBy("slice").applyInPandas(
        lambda rows: _pack(rows, capacity), f"doc_id {kind}, sequence long, offset long, first_word long, length long"
    )
