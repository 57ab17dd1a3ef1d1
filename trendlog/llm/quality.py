"""Quality rules over whole documents, run as a short-circuit cascade.

Every rule looks at a few measures of a document and may reject it. A document is judged by one
rule after another and leaves the cascade at the first that rejects it, so the order changes only
the time taken, never the verdict. The order comes from a sample: the rule that rejects the most
documents per second of work goes first.

A null or empty text has no words and is rejected. Repeated rows are judged alike. Columns besides
the text are never looked at.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlog.llm.words import Words, find_words, grams, inside_texts, mix, slices, text_bytes

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50

# Rows on which cost and selectivity of the rules are measured.
SAMPLE_ROWS = 1000


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags between each two offsets."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[offsets[1:]] - total[offsets[:-1]]


class Measures:
    """Measures of some texts, each computed when a rule first asks for it."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        self.n = len(texts)

    @cached_property
    def words(self) -> Words:
        return find_words(self.data, self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Characters in words: bytes that start a character and are no blank."""
        table = np.ones(256, bool)
        table[list(b" \t\n\x0b\x0c\r")] = False
        table[128:192] = False
        return _per_text(table[self.data], self.offsets)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(SYMBOLS)] = True
        return _per_text(table[self.data], self.offsets)

    @cached_property
    def _lines(self) -> Words:
        """Lines that hold a word."""
        lines = find_words(self.data, self.offsets, b"\n")
        starts = self.words.starts
        full = np.searchsorted(starts, lines.ends) > np.searchsorted(starts, lines.starts)
        doc = lines.doc[full]
        first = np.searchsorted(doc, np.arange(self.n + 1))
        return Words(self.data, lines.starts[full], lines.ends[full], doc, first)

    @cached_property
    def n_lines(self) -> np.ndarray:
        return self._lines.counts

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        own = _with_text(self._lines.hashes(), self._lines.doc)
        _, first = np.unique(own, return_index=True)
        return self.n_lines - np.bincount(self._lines.doc[first], minlength=self.n)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside three-word windows that occur twice or more in their text."""
        words = self.words
        at = np.flatnonzero(inside_texts(words, 3))
        own = _with_text(grams(words.hashes(), 3, at), words.doc[at])
        order = np.argsort(own)
        same = own[order[1:]] == own[order[:-1]]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        covered = np.zeros(len(words.doc), bool)
        for k in range(3):
            covered[at[again] + k] = True
        return _per_text(covered, words.first)

    @cached_property
    def n_shouted(self) -> np.ndarray:
        """Exclamation marks, a sign of shouting when nearly every word has some."""
        return _per_text(self.data == 33, self.offsets)


def _with_text(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def too_few_words(m: Measures) -> np.ndarray:
    return m.n_words < MIN_WORDS


def repeated_phrases(m: Measures) -> np.ndarray:
    return 100 * m.n_repeat_words > 50 * m.n_words


def many_symbols(m: Measures) -> np.ndarray:
    return 4 * m.n_symbols > m.n_words


def repeated_lines(m: Measures) -> np.ndarray:
    return 2 * m.n_dup_lines > m.n_lines


def shouting(m: Measures) -> np.ndarray:
    return 2 * m.n_shouted > m.n_words


def odd_word_length(m: Measures) -> np.ndarray:
    return (m.word_chars < 2 * m.n_words) | (m.word_chars > 25 * m.n_words)


Rule = Callable[[Measures], np.ndarray]
BASE_RULES: tuple[Rule, ...] = (too_few_words, repeated_phrases)
RULES: tuple[Rule, ...] = (*BASE_RULES, many_symbols, repeated_lines, shouting, odd_word_length)


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by documents rejected per second, as measured on about ``sample_rows`` rows where they are read."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = int(rule(Measures(batch.column(0))).sum())
                rows.append((i, time.perf_counter() - began, rejected))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["rule", "seconds", "rejected"])

    sample, rows = docs.select(docs[column].alias("text")), docs.count()
    if rows > sample_rows:
        sample = sample.sample(sample_rows / rows, seed=1)
    seen = sample.mapInArrow(measure, "rule long, seconds double, rejected long").groupBy("rule").sum("seconds", "rejected")
    gain = {r[0]: r[2] / max(r[1], 1e-9) for r in seen.collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i)))


def _kept(texts: pa.Array, rules: tuple[Rule, ...]) -> np.ndarray:
    """Which texts pass every rule; each rule sees only those that passed the rules before it."""
    alive = np.arange(len(texts))
    measures = Measures(texts)
    for rule in rules:
        passed = ~rule(measures)
        if passed.all():
            continue
        alive = alive[passed]
        if not len(alive):
            break
        measures = Measures(texts.take(pa.array(alive)))
    kept = np.zeros(len(texts), bool)
    kept[alive] = True
    return kept


def filter_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes every rule."""
    ordered = cascade_order(docs, rules, column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            yield batch.filter(pa.array(_kept(batch.column(column), ordered)))

    return docs.mapInArrow(keep, docs.schema)


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", column: str = "text") -> DataFrame:
    """A row for each document with the measures of the base rules, their verdict and the cascade's.

    The base measures are reported for every document; the other rules run only on documents that
    passed the rules before them.
    """
    later = tuple(r for r in cascade_order(docs, rules, column) if r not in BASE_RULES)
    docs = docs.select(docs[key].alias("doc_id"), docs[column].alias("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            m = Measures(batch.column("text"))
            failed = np.logical_or.reduce([rule(m) for rule in BASE_RULES])
            kept = ~failed
            passed = np.flatnonzero(kept)
            kept[passed] = _kept(batch.column("text").take(pa.array(passed)), later)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(getattr(m, n), pa.int64()) for n in names), pa.array(failed), pa.array(kept)],
                ["doc_id", *names, "base_failed", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(judge, f"doc_id {kind}, {', '.join(f'{n} long' for n in names)}, base_failed boolean, kept boolean")
