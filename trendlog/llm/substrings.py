"""Delete passages that repeat an earlier one, word by word.

A passage of ``size`` words is a window. Windows that occur more than once are found in two steps.
Every window is marked by the smallest hash among the short phrases in it, so equal windows carry
equal marks, and marks that occur once rule out their windows. Of the windows left, the first start
(smallest document id, then place) of each word sequence is kept in a table. Documents are then
streamed past that table, and each word in a window that starts earlier elsewhere is deleted.

Windows are judged on the texts as they come in. Null and short texts have none. Rows without an id
come after all others; rows that share an id count as one document and never delete each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlog.llm.hash_tables import Columns, build_table, count_keys, range_bits
from trendlog.llm.words import Words, find_words, grams, inside_texts, slices, text_bytes

WINDOW_WORDS = 20
PHRASE_WORDS = 5
_LAST = np.iinfo(np.int64).max


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _marks(words: Words, hashes: np.ndarray, size: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phrase hashes, start of each window, mark of each window)."""
    phrases = grams(hashes, phrase)
    starts = np.flatnonzero(inside_texts(words, size))
    return phrases, starts, _sliding(phrases, size - phrase + 1, np.minimum)[starts] if len(starts) else phrases[:0]


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(_LAST).to_numpy()


def find_first_windows(docs: DataFrame, size: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS):
    """(marks that recur, first start of each window that recurs) as hash tables."""
    bits = range_bits(docs)

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Each place of a phrase that marks a window, once."""
        for batch in slices(batches):
            words = find_words(*text_bytes(batch.column("text")))
            phrases, starts, own = _marks(words, words.hashes(), size, phrase)
            if not len(starts):
                continue
            width = size - phrase + 1
            by_window = np.zeros(len(phrases) + width - 1, np.uint64)
            by_window[starts + width - 1] = own
            chosen = phrases[_sliding(by_window, width, np.maximum) == phrases]
            yield {"key": chosen, "n": np.ones(len(chosen), np.int32)}

    def count_to_two(columns: Columns) -> Columns:
        """Counts beyond two tell nothing more, and cannot outgrow their type."""
        columns = count_keys(columns)
        return columns | {"n": np.minimum(columns["n"], 2)}

    def recurring(columns: Columns) -> Columns:
        return {c: x[columns["n"] > 1] for c, x in columns.items()}

    table = build_table(docs, marks, {"key": "u8", "n": "i4"}, bits, count_to_two, recurring, "recurring-phrases")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches):
            words = find_words(*text_bytes(batch.column("text")))
            hashes = words.hashes()
            _, starts, own = _marks(words, hashes, size, phrase)
            starts = starts[table.has(own)]
            doc = words.doc[starts]
            yield {"key": grams(hashes, size, starts), "n": np.ones(len(starts), np.int32), "doc": _ids(batch.column("doc_id"))[doc],
                   "place": (starts - words.first[doc]).astype(np.int32)}

    def first(columns: Columns) -> Columns:
        order = np.lexsort((columns["place"], columns["doc"], columns["key"]))
        columns = {c: x[order] for c, x in columns.items()}
        keys = columns["key"]
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        return {c: x[new] for c, x in columns.items()} | {"n": np.minimum(np.add.reduceat(columns["n"], new), 2) if len(new) else columns["n"]}

    kinds = {"key": "u8", "n": "i4", "doc": "i8", "place": "i4"}
    return table, build_table(docs, windows, kinds, bits, first, recurring, "first-windows")


def drop_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every row, the text being the words left, joined by one space."""
    docs = docs.select("doc_id", "text")
    marks, firsts = find_first_windows(docs, size, phrase)
    shared = docs.sparkSession.sparkContext.broadcast((marks, firsts))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, firsts = shared.value
        for batch in slices(batches):
            words = find_words(*text_bytes(batch.column("text")))
            hashes = words.hashes()
            _, starts, own = _marks(words, hashes, size, phrase)
            starts = starts[marks.has(own)]
            doc = words.doc[starts]
            key = grams(hashes, size, starts)
            found, first_doc, first_place = firsts.find(key, "key", "doc", "place")
            ids, place = _ids(batch.column("doc_id"))[doc], starts - words.first[doc]
            later = starts[(found == key) & ((first_doc < ids) | (first_doc == ids) & (first_place < place))]
            change = np.zeros(len(words.doc) + 1, np.int32)
            change[later] += 1
            change[later + size] -= 1
            kept = np.cumsum(change)[:-1] == 0
            left = np.bincount(words.doc[kept], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(words.counts - left, pa.int64()), _joined(words, kept, left)],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text string")


def _joined(words: Words, kept: np.ndarray, left: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    starts, ends = words.starts[kept], words.ends[kept]
    change = np.zeros(len(words.data) + 1, np.int8)
    change[starts] += 1
    np.add.at(change, ends, -1)
    stops = np.cumsum(ends - starts + 1)
    out = np.full(int(stops[-1]) if len(stops) else 0, 32, np.uint8)
    inside = np.ones(len(out), bool)
    inside[stops - 1] = False
    out[inside] = words.data[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
    last = np.cumsum(left)
    texts = out.tobytes()
    edges = np.concatenate([[0], stops])[np.concatenate([[0], last])].tolist()
    return pa.array([texts[a : max(a, b - 1)].decode("utf-8", "replace") for a, b in zip(edges, edges[1:])], pa.string())
