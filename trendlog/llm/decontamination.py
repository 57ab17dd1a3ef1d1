"""Find benchmark items inside documents by a prefix-filtered set join.

An item is cut into windows of consecutive words. A document holds a window only if it holds the
window's rarest word, so that word alone is the window's prefix: documents are joined with windows
on it. The place of the rare word inside the window gives the only place where the window can lie
(positional bound), which must be inside the document (length bound); there all its words are
compared. Words are ranked by their count over all documents.

The benchmark is taken in blocks of bounded size, each of which is broadcast, so it may be of any
size. Null texts and texts without words hold nothing and match nothing. Repeated items count once
by their id. Windows of an item without an id count as hits but are listed under no item. Documents are
judged row by row, so repeated and missing ids change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlog.llm.storage import stored
from trendlog.llm.words import ASCII_NON_ALPHANUMERIC, Words, find_words, grams, lower, slices, text_bytes

WINDOW_WORDS = 13

# Text bytes of the items that are broadcast together.
BLOCK_BYTES = 16_000_000


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return find_words(lower(data), offsets, ASCII_NON_ALPHANUMERIC)


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """The items in blocks of about ``block_bytes`` of text, told apart by a hash of the row."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // block_bytes))
    for k in range(n):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).toArrow()


def _count_words(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each of the sorted word hashes occurs in all documents."""
    if not len(vocabulary):
        return np.zeros(0, np.int64)
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known.value), np.int64)
        for batch in slices(batches):
            hashes = _words(batch.column("text")).hashes()
            at = np.minimum(np.searchsorted(known.value, hashes), len(known.value) - 1)
            counts += np.bincount(at[known.value[at] == hashes], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary), np.int64)
    counts[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return counts


class WindowIndex:
    """The distinct windows of some items, sorted by the hash of their rarest word."""

    def __init__(self, items: pa.Table, size: int):
        words = _words(items["text"].combine_chunks())
        self.hashes = words.hashes()
        self.vocabulary = np.unique(self.hashes)
        lengths = np.minimum(words.counts, size)
        n = np.where(words.counts > 0, words.counts - lengths + 1, 0)
        self.item = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(self.item)) - np.repeat(np.cumsum(n) - n, n)
        self.at = words.first[:-1][self.item] + place
        self.length = lengths[self.item]
        self.ids = items["item_id"].cast(pa.string()).to_pylist()

    def arrange(self, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """(rare word, its offset, window length, window hash, number of the window) by rare word."""
        rarity = counts[np.searchsorted(self.vocabulary, self.hashes)]
        offset = np.zeros(len(self.at), np.int64)
        best = rarity[self.at]
        for k in range(1, int(self.length.max(initial=0))):
            own = np.flatnonzero(self.length > k)
            own = own[rarity[self.at[own] + k] < best[own]]
            offset[own], best[own] = k, rarity[self.at[own] + k]
        window = grams(self.hashes, self.length, self.at)
        rare = self.hashes[self.at + offset]
        _, first, self.number = np.unique(window, return_index=True, return_inverse=True)
        order = first[np.argsort(rare[first], kind="stable")]
        return rare[order], offset[order], self.length[order], window[order], self.number[order]

    def items_of_windows(self) -> list[list[str]]:
        """For each number of a window, the ids of the items that hold it."""
        held: list[set[str]] = [set() for _ in range(int(self.number.max(initial=-1)) + 1)]
        for number, item in zip(self.number.tolist(), self.item.tolist()):
            if self.ids[item] is not None:
                held[number].add(self.ids[item])
        return [sorted(x) for x in held]


def _places(words: Words, index: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """(first word, row of the index) of every occurrence of a window."""
    rare, offset, length, window, _ = index
    hashes = words.hashes()
    if not len(rare):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.searchsorted(rare, hashes)
    found = np.flatnonzero(rare[np.minimum(low, len(rare) - 1)] == hashes)
    low, high = low[found], np.searchsorted(rare, hashes[found], "right")
    n = high - low
    token = np.repeat(found, n)
    row = np.arange(len(token)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
    start = token - offset[row]
    doc = words.doc[token]
    fits = (start >= words.first[doc]) & (start + length[row] <= words.first[doc + 1])
    start, row = start[fits], row[fits]
    same = grams(hashes, length[row], start) == window[row]
    return start[same], row[same]


def _find(docs: DataFrame, block: pa.Table, size: int) -> DataFrame:
    """For each row: its columns but the text, its words, the places of those hit by windows of the block, the items found."""
    keep = [c for c in docs.columns if c != "text"]
    index = WindowIndex(block, size)
    arrays = index.arrange(_count_words(docs, index.vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast((arrays, index.items_of_windows()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, items = shared.value
        for batch in slices(batches):
            words = _words(batch.column("text"))
            start, row = _places(words, arrays)
            change = np.zeros(len(words.doc) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + arrays[2][row], -1)
            hit = np.flatnonzero(np.cumsum(change)[:-1])
            inside = hit - words.first[words.doc[hit]]
            bounds = np.searchsorted(words.doc[hit], np.arange(batch.num_rows + 1))
            names: list[set[str]] = [set() for _ in range(batch.num_rows)]
            for doc, number in np.unique(np.stack([words.doc[start], arrays[4][row]], 1), axis=0).tolist():
                names[doc].update(items[number])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in keep),
                    pa.array(words.counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(inside, pa.int64())),
                    pa.array([sorted(x) for x in names], pa.list_(pa.string())),
                ],
                [*keep, "n_words", "hit_words", "items"],
            )

    kinds = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.mapInArrow(find, f"{kinds}n_words long, hit_words array<long>, items array<string>")


def find_items(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_words, hit_words, items) of every document.

    ``hit_words`` are the places of the words inside any occurrence of a window, counted from zero;
    ``items`` are the ids of the items found, as text, sorted.
    """
    docs, blocks = docs.select("doc_id", "text"), _blocks(items.select("item_id", "text"), block_bytes)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return _find(docs, first, size)
    # Each row is told apart by a number of its own while the results of several blocks are merged.
    docs = stored(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered-documents")
    parts = [_find(docs, block, size) for block in chain((first, second), blocks)]
    return reduce(DataFrame.unionAll, parts).groupBy("row_number").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).drop("row_number")


def is_contaminated(hit: Column, words: Column) -> Column:
    """Whether a twentieth of a document's words or more lies in windows of items."""
    return (hit > 0) & (20 * hit >= words)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are not contaminated by ``items``."""
    number = "row_number"
    while number in docs.columns:
        number += "_"
    docs = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    found = find_items(docs.select(F.col(number).alias("doc_id"), "text"), items).where(is_contaminated(F.size("hit_words"), F.col("n_words")))
    return docs.join(stored(found.select(F.col("doc_id").alias(number)), "contaminated"), number, "left_anti").drop(number)
