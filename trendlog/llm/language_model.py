"""An interpolated modified Kneser-Ney model over pairs of words, counted in Spark.

Counts lie in sorted hash arrays that workers map into memory. How many different words follow or
precede a word is summed without another table of pairs: each of a pair's c occurrences adds 1/c.

A text is its words, with A to Z lower-cased, and one end. A null or empty text is only its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlog.llm.hash_tables import Columns, HashTable, build_table, count_keys, range_bits
from trendlog.llm.words import find_words, lower, mix, slices, text_bytes

_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token, token before it, first token of each text) as hashes; the end is each text's last token."""
    data, offsets = text_bytes(texts)
    words = find_words(lower(data), offsets)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], _END)
    inside = np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    tokens[inside] = words.hashes()
    before = np.concatenate([[_START], tokens[:-1]])[: len(tokens)]
    before[first[:-1]] = _START
    return tokens, before, first


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def discounts(counts: dict[int, int]) -> np.ndarray:
    """What to take off a count of 0, 1, 2, and 3 or more, from how many keys have count 1 to 4."""
    n1, n2, n3, n4 = (counts.get(i, 0) for i in range(1, 5))
    if not n1 or not n2 or not n3:
        return np.array([0, 0.5, 0.75, 1.0])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


@dataclass
class Model:
    """``words``: count n, words before it and kinds of words after it; ``pairs``: count n."""

    words: HashTable
    pairs: HashTable
    tokens: int
    vocabulary: int
    pair_kinds: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float  # probability left for the even distribution over the vocabulary and one unknown word

    def log10(self, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log10 probability after the token before, training count) of every token."""
        n, preceding = self.words.find(tokens, "n", "preceding")
        alone = (preceding - self.word_discounts[np.minimum(preceding, 3).astype(int)]) / max(self.pair_kinds, 1)
        alone += self.word_rest / (self.vocabulary + 1)
        total, *after = self.words.find(before, "n", "once", "twice", "more")
        pair = self.pairs.find(_pairs(before, tokens), "n")[0]
        rest = sum(d * x for d, x in zip(self.pair_discounts[1:], after))
        seen = np.maximum(total, 1)
        with_before = (pair - self.pair_discounts[np.minimum(pair, 3)] + rest * alone) / seen
        return np.log10(np.where(total > 0, with_before, alone)), n


def _count_counts(table: HashTable, name: str, docs: DataFrame) -> tuple[dict[int, int], int, int]:
    """(keys by count from 1 to 4, keys, sum) of a column, read range by range in tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                own = table.part(number)[name].astype(np.int64)
                few = np.bincount(np.minimum(own, 5), minlength=6)
                yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (*few[1:5], few[1:].sum(), own.sum())], list("abcdef"))

    spark = docs.sparkSession
    numbers = spark.createDataFrame([(k,) for k, n in table.rows.items() if n], "number int").repartition(max(1, len(table.rows)), "number")
    sums = numbers.mapInArrow(count, ", ".join(f"{c} long" for c in "abcdef")).agg(*(F.sum(c) for c in "abcdef")).first()
    return {i + 1: sums[i] or 0 for i in range(4)}, sums[4] or 0, sums[5] or 0


def train(docs: DataFrame) -> Model:
    """The model of all texts of ``docs``."""
    docs = docs.select("text")
    bits = range_bits(docs)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches):
            tokens, before, _ = _tokens(batch.column("text"))
            yield {"key": _pairs(before, tokens), "n": np.ones(len(tokens), np.int64)}

    pair_table = build_table(docs, pairs, {"key": "u8", "n": "i8"}, bits, count_keys, name="word-pairs")
    parts = ("n", "preceding", "once", "twice", "more")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Each token counts once itself; each pair adds its share to both of its tokens."""
        for batch in slices(batches):
            tokens, before, first = _tokens(batch.column("text"))
            c = pair_table.find(_pairs(before, tokens), "n")[0]
            none = np.zeros(len(tokens))
            starts = (before == _START).astype(float)
            yield {
                "key": np.concatenate([tokens, before]),
                "n": np.concatenate([none + 1, starts]),
                "preceding": np.concatenate([1 / c, none]),
                **{part: np.concatenate([none, np.where(own, 1 / c, 0)]) for part, own in zip(parts[2:], (c == 1, c == 2, c > 2))},
            }

    def add(columns: Columns) -> Columns:
        keys, back = np.unique(columns["key"], return_inverse=True)
        return {"key": keys, **{c: np.bincount(back, columns[c], len(keys)) for c in parts}}

    def whole(columns: Columns) -> Columns:
        return {"key": columns["key"], **{c: np.rint(columns[c]) for c in parts}}

    kinds = {"key": "u8", "n": "i8"} | dict.fromkeys(parts[1:], "f4")
    sums = build_table(docs, words, kinds, bits, add, whole, name="words")
    return _model(sums, pair_table, docs)


def _model(words: HashTable, pairs: HashTable, docs: DataFrame) -> Model:
    pair_counts, _, tokens = _count_counts(pairs, "n", docs)
    word_counts, vocabulary, pair_kinds = _count_counts(words, "preceding", docs)
    off = discounts(word_counts)
    more = vocabulary - word_counts[1] - word_counts[2]
    rest = (off[1] * word_counts[1] + off[2] * word_counts[2] + off[3] * more) / max(pair_kinds, 1) if vocabulary else 1.0
    return Model(words, pairs, tokens, vocabulary, pair_kinds, discounts(pair_counts), off, rest)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every text.

    ``score`` is the text's log10 probability by the model; the perplexity is 10 ** (-score / n_tokens).
    ``base_score`` is that of single tokens with one added to every count, for comparison, and
    ``n_known`` counts the tokens seen in training.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            tokens, before, first = _tokens(batch.column("text"))
            if not len(tokens):
                continue
            chance, n = model.log10(tokens, before)
            base = np.log10((n + 1) / (model.tokens + model.vocabulary + 1))
            known, base, chance = (np.add.reduceat(x, first[:-1]) for x in ((n > 0).astype(np.int64), base, chance))
            columns = [batch.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(known), pa.array(base), pa.array(chance)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
