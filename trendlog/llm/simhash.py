"""SimHash fingerprints and the groups of texts whose fingerprints differ in few bits.

Fingerprints are compared by anchor-point covering. The 64 bits are cut into six blocks. If two
fingerprints differ in at most four bits, then one of six chosen triples of blocks holds at most one
of them: the triples cover every pair of blocks. Inside a triple (about 32 bits) the code words of a
Hamming code serve as anchors. They cover the space with radius 1, so a fingerprint is copied to
every anchor within 2, the covering radius plus the one bit left, and two fingerprints that differ
in one bit there share an anchor. Fingerprints are compared only with others at the same anchor, on
all their 64 bits.

Equal fingerprints are merged before. What an anchor finds is passed on as links to the smallest
member of each group found there, not as all pairs. An anchor with very many fingerprints is cut
into parts and every two parts are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlog.llm.components import connected_components, local_roots
from trendlog.llm.storage import stored
from trendlog.llm.words import find_words, lower, slices, text_bytes

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

_BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
_TRIPLES = ((0, 1, 2), (0, 1, 3), (2, 3, 4), (2, 3, 5), (0, 4, 5), (1, 4, 5))
_CODE_BITS = 31

# An anchor is cut into parts of about so many of the fingerprints that lie closest to it.
ANCHOR_ROWS = 5_000


def _fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    """The fingerprint of every text: a bit is set if it is set in over half the shingle hashes."""
    data, offsets = text_bytes(texts)
    words = find_words(lower(data), offsets)
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
    inside = np.ones(len(joined), bool)
    inside[ends] = False
    taken = np.zeros(len(data) + 1, np.int8)
    np.add.at(taken, words.starts, 1)
    np.add.at(taken, words.ends, -1)
    joined[inside] = words.data[np.cumsum(taken[:-1], dtype=np.int8).view(bool)]
    starts = ends - lengths
    counts = words.counts
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(first[-1]) - np.repeat(first[:-1], shingles) + np.repeat(words.first[:-1], shingles)
    last = at + np.repeat(np.minimum(counts, size), shingles) - 1
    digest, view = xxhash.xxh64_intdigest, joined.tobytes()
    hashes = np.array([digest(view[a:b], HASH_SEED) for a, b in zip(starts[at].tolist(), ends[last].tolist())], np.uint64)
    out = np.zeros(len(counts), np.uint64)
    for t in np.flatnonzero(shingles).tolist():
        own = hashes[first[t] : first[t + 1]]
        bits = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        more = 2 * np.add.reduce(bits, axis=0, dtype=np.int32) > len(own)
        out[t] = np.packbits(more, bitorder="little").view(np.uint64)[0]
    return out


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row; a text without words, or null, has fingerprint zero."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = _fingerprints(batch.column("text"), size).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def _flips() -> np.ndarray:
    """Row s: what to flip in 31 bits with syndrome s to reach each code word within two bits.

    The syndrome is the exclusive or of the numbers, from 1, of the bits that are set. A code word
    has syndrome 0, so flipping bit s, or two bits whose numbers combine to s, leads to one.
    """
    bit = lambda n: np.uint64(1 << (n - 1))
    rows = [[np.uint64(0)] * 16]
    for s in range(1, _CODE_BITS + 1):
        rows.append([bit(s), *(bit(i) | bit(i ^ s) for i in range(1, _CODE_BITS + 1) if i < i ^ s)])
    return np.array(rows, np.uint64)


def _anchors(prints: np.ndarray, closest: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) of every anchor within two bits of each fingerprint, or only the closest, per triple."""
    flips = _flips()
    rows, keys = [], []
    every = np.arange(len(prints))
    for t, triple in enumerate(_TRIPLES):
        value, width = np.zeros(len(prints), np.uint64), 0
        for start, length in (_BLOCKS[b] for b in triple):
            value |= ((prints >> np.uint64(start)) & np.uint64((1 << length) - 1)) << np.uint64(width)
            width += length
        rest = value >> np.uint64(_CODE_BITS)
        code = value & np.uint64((1 << _CODE_BITS) - 1)
        syndrome = np.zeros(len(prints), np.int64)
        for n in range(1, _CODE_BITS + 1):
            syndrome ^= np.where((code >> np.uint64(n - 1)) & np.uint64(1), n, 0)
        whole = lambda words, rest: words | (rest << np.uint64(_CODE_BITS)) | np.uint64(t << 40)
        if closest:
            rows.append(every)
            keys.append(whole(code ^ flips[syndrome, 0], rest))
            continue
        near = np.where(syndrome, 16, 1)
        row = np.repeat(every, near)
        place = np.arange(len(row)) - np.repeat(np.cumsum(near) - near, near)
        rows.append(row)
        keys.append(whole(code[row] ^ flips[syndrome[row], place], rest[row]))
        for n in range(width - _CODE_BITS):
            rows.append(every)
            keys.append(whole(code ^ flips[syndrome, 0], rest ^ np.uint64(1 << n)))
    return np.concatenate(rows), np.concatenate(keys)


def _links(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, smallest linked one) within each run of equal keys."""
    found_a, found_b = [], []
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    ends = np.append(starts[1:], len(keys))
    small = ends - starts <= 64
    last = np.repeat(np.where(small, ends, starts), ends - starts)
    at, lag = np.arange(len(keys)), 1
    while len(at := at[at + lag < last[at]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= bits]
        found_a.append(prints[near])
        found_b.append(prints[near + lag])
        lag += 1
    for start, end in zip(starts[~small].tolist(), ends[~small].tolist()):
        left = prints[start:end]
        while len(left):
            wave, left = left[:1], left[1:]
            while len(wave) and len(left):
                near = np.bitwise_count(left ^ wave[0]) <= bits
                found_a.append(left[near])
                found_b.append(np.full(int(near.sum()), wave[0]))
                wave, left = np.concatenate([wave[1:], left[near]]), left[~near]
    if not found_a:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return local_roots(np.concatenate(found_a), np.concatenate(found_b))


def near_links(prints: DataFrame, bits: int = MAX_BITS, anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints differing in at most ``bits`` (4 or fewer) bits."""
    if bits > MAX_BITS:
        raise ValueError(f"anchors are laid out for at most {MAX_BITS} bits")

    def copy(closest: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column(0).to_numpy().view(np.uint64)
                for part in np.array_split(own, len(own) // 5000 + 1):
                    row, anchor = _anchors(part, closest)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(part[row].view(np.int64))], ["anchor", "fingerprint"])

        return prints.select("fingerprint").mapInArrow(run, "anchor long, fingerprint long")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in _then_none(batches):
            if batch is not None:
                keys = np.concatenate([keys, _with_pair(batch.column("anchor").to_numpy(), batch.column("pair").to_numpy())])
                prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            done = len(keys) if batch is None else int(np.flatnonzero(keys != keys[-1:]).max(initial=-1)) + 1
            if done:
                a, b = _links(keys[:done], prints[:done], bits)
                new = a != b
                yield pa.RecordBatch.from_arrays([pa.array(a[new].view(np.int64)), pa.array(b[new].view(np.int64))], ["a", "b"])
                keys, prints = keys[done:], prints[done:]

    crowded = copy(closest=True).groupBy("anchor").count().where(F.col("count") > anchor_rows)
    crowded = stored(crowded.select("anchor", F.ceil(F.col("count") / anchor_rows).cast("int").alias("parts")), "crowded")
    copies = copy(closest=False).join(crowded, "anchor", "left")
    part = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.least(x, part) * F.col("parts") + F.greatest(x, part))
    copies = copies.select("anchor", "fingerprint", F.explode(F.coalesce(pairs, F.array(F.lit(0)))).alias("pair"))
    dealt = copies.repartition("anchor", "pair").sortWithinPartitions("anchor", "pair")
    return dealt.mapInArrow(compare, "a long, b long")


def _with_pair(anchors: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """One number that tells neighbouring runs of (anchor, pair) apart."""
    return (anchors << 20) ^ pairs


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``bits`` bits; ``component_id`` is
    the smallest id that links lead to, the document's own included. Texts without words all have
    fingerprint zero and are linked like others. Rows without an id get a fingerprint and the
    component of the documents they are linked to, if any.
    """
    prints = stored(fingerprints(docs, size), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, bits))
    classes = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are the first of their component, or have no id."""
    groups = near_duplicates(docs, size, bits).where("doc_id <> component_id")
    return docs.join(stored(groups.select("doc_id"), "near-copies"), "doc_id", "left_anti").select(docs.columns)
