"""Words, word hashes and word n-grams of whole Arrow batches, as numpy arrays.

A batch of texts is read as the one byte buffer that Arrow holds, so no Python string is made.
Hashes are 64 bits wide and depend only on a word's bytes, never on its place or its batch, so
they can be shuffled and compared over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())

# Texts are worked on in slices of about this many bytes, however many rows Spark puts in a batch.
SLICE_BYTES = 250_000

# The C library maps and clears fresh pages for every large array until one of this size has been
# freed; from then on it keeps and reuses them, which makes the array code twice as fast.
np.empty(32_000_000, np.uint8)

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_BYTE_CODES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.pairs = [(base, np.ones(1, np.uint64)), (pow(base, -1, 1 << 64), np.ones(1, np.uint64))]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        for i, (base, table) in enumerate(self.pairs):
            while len(table) < n:
                table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
            self.pairs[i] = (base, table)
        return self.pairs[0][1][:n], self.pairs[1][1][:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _runs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Hash of codes[start:end] for each pair, from one running sum."""
    up, down = powers.upto(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """The words of some texts: word i is data[starts[i]:ends[i]] in text doc[i]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # text t has the words first[t] to first[t + 1] - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return _runs(_BYTE_CODES[self.data], self.starts, self.ends, _BYTE_POWERS)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's offsets; a null text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A to Z lower-cased and all others kept."""
    return data + ((data >= 65) & (data <= 90)).view(np.uint8) * np.uint8(32)


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = BLANKS) -> Words:
    """Split texts at runs of separator bytes (all below 128, so characters stay whole)."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, starts, ends, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def grams(hashes: np.ndarray, size: int | np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of the ``size`` words from each place in ``at`` (every place that has so many by default)."""
    if at is None:
        at = np.arange(max(0, len(hashes) - int(size) + 1))
    return _runs(hashes, at, at + size, _WORD_POWERS)


def inside_texts(words: Words, size: int) -> np.ndarray:
    """Whether the ``size`` words from each place that has so many lie in one text."""
    n = len(words.doc) - size + 1
    return words.doc[:n] == words.doc[size - 1 :] if n > 0 else np.zeros(0, bool)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each take ``size`` bytes or are a single text."""
    for batch in batches:
        lengths = np.diff(text_bytes(batch.column(column))[1])
        start, held = 0, 0
        for i, n in enumerate(lengths.tolist()):
            if held and held + n > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)
