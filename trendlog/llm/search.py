"""Ranked search of words in documents, by Block-Max MaxScore.

Documents are indexed in shards of bounded size. A shard's postings are cut into blocks of
compressed document numbers and counts, and each block states the highest count and the shortest document in it,
which bound what it can add to a score. Documents are numbered by length, so blocks hold similar ones. No
statistics of the whole collection are stored: shards can be added without a change to the old ones.

A task searches its shards one after the other and keeps each query's best documents. With
the score of the last of them as threshold, the words whose bounds together stay below it are set aside:
a document needs one of the other, essential words to get in. The words set aside are then looked up for the
documents found so far; where a block's bound shows that a document cannot reach the threshold, it is
dropped before the block is decompressed. Last, Spark merges the tasks' lists.

Words are runs of letters, digits and characters beyond ASCII, with A to Z lower-cased; equal 64-bit
hashes count as equal words. Null and empty texts have no words: such documents are not counted and such
queries find nothing. Equal scores are ranked by id, rows without an id last. Rows count each time they
occur, in documents and queries alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlog.llm.words import ASCII_NON_ALPHANUMERIC, find_words, lower, slices, text_bytes
from trendlog.operators.ranking import top_k_per_group
from trendlog.session import new_work_dir

TOP = 10

# Bytes of text and number of documents in a shard, postings in a block, bytes of queries searched together.
SHARD_BYTES = 6_000_000
SHARD_DOCUMENTS = 65_536
BLOCK_POSTINGS = 64
QUERY_BYTES = 4_000_000

_ARRAYS = {"lengths": "i8", "terms": "u8", "blocks": "i4", "postings": "i4", "first": "i4", "most": "i4", "shortest": "i8", "at": "i8", "widths": "i1", "data": "u1"}


def _firsts(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.diff(groups, prepend=groups[0] - 1)) if len(groups) else np.zeros(0, np.int64)


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(group, place in the group) of each member of groups of these sizes."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _write(data: np.ndarray, at: np.ndarray, values: np.ndarray, width: np.ndarray) -> None:
    """Put each value at its place in ``width`` bytes, the lowest first."""
    for k in range(int(width.max(initial=0))):
        own = width > k
        data[at[own] + k] = values[own] >> 8 * k & 255


def _read(data: np.ndarray, at: np.ndarray, width: np.ndarray) -> np.ndarray:
    values = np.zeros(len(at), np.int64)
    for k in range(int(width.max(initial=0))):
        own = width > k
        values[own] |= data[at[own] + k].astype(np.int64) << 8 * k
    return values


def _width(values: np.ndarray) -> np.ndarray:
    return 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)


class Shard:
    """The postings of some documents."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.__dict__.update(arrays)

    @staticmethod
    def build(words: np.ndarray, docs: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """(documents in their new order, arrays) for word hashes and the document of each."""
        order = np.argsort(lengths, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        terms, term = np.unique(words, return_inverse=True)
        pairs, counts = np.unique(term * len(lengths) + number[docs], return_counts=True)
        term, doc = np.divmod(pairs, max(1, len(lengths)))
        sizes = np.bincount(term, minlength=len(terms))
        place = _spread(sizes)[1]
        start = np.flatnonzero(place % BLOCK_POSTINGS == 0)
        block, inside = _spread(np.diff(start, append=len(doc)))
        if not len(start):
            return order, {"lengths": lengths[order], "terms": terms, "blocks": np.zeros(1), **{c: np.zeros(0) for c in list(_ARRAYS)[3:]}}
        gaps = np.where(inside > 0, np.diff(doc, prepend=0), 0)
        wide = np.stack([_width(np.maximum.reduceat(gaps, start)), _width(np.maximum.reduceat(counts, start))], 1)
        n = np.diff(start, append=len(doc))
        end = np.cumsum(n * wide.sum(1))
        at = end - n * wide.sum(1)
        data = np.zeros(int(end[-1]), np.uint8)
        _write(data, at[block] + inside * wide[block, 0], gaps, wide[block, 0])
        _write(data, at[block] + n[block] * wide[block, 0] + inside * wide[block, 1], counts, wide[block, 1])
        return order, {
            "lengths": lengths[order], "terms": terms, "blocks": np.concatenate([[0], np.cumsum(-(-sizes // BLOCK_POSTINGS))]), "postings": n,
            "first": doc[start], "most": np.maximum.reduceat(counts, start), "shortest": lengths[order][doc[start]], "at": at, "widths": wide.ravel(), "data": data,
        }

    def decompress(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(documents, counts) of some blocks of one word, in order."""
        n, wide = self.postings[blocks].astype(np.int64), self.widths.reshape(-1, 2)[blocks].astype(np.int64)
        block, inside = _spread(n)
        at = self.at[blocks][block]
        gaps = _read(self.data, at + inside * wide[block, 0], wide[block, 0])
        counts = _read(self.data, at + n[block] * wide[block, 0] + inside * wide[block, 1], wide[block, 1])
        total = np.cumsum(gaps)
        before = total[np.cumsum(n) - n]
        return total - before[block] + self.first[blocks][block], counts


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (``doc_id``, ``text``): a row for each shard."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def shard() -> pa.RecordBatch:
            ids = pa.chunked_array([x[0] for x in held]).combine_chunks()
            lengths = np.concatenate([x[2] for x in held])
            words = np.concatenate([x[1] for x in held])
            order, arrays = Shard.build(words, np.repeat(np.arange(len(lengths)), lengths), lengths)
            ids = ids.take(pa.array(order))
            packed = [pa.array([np.ascontiguousarray(arrays[c], kind).tobytes()], pa.large_binary()).cast(pa.binary()) for c, kind in _ARRAYS.items()]
            one_list = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            return pa.RecordBatch.from_arrays([one_list, pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]), *packed],
                                              ["ids", "n_docs", "n_words", *_ARRAYS])

        size = rows = 0
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            if held and (size + len(data) > SHARD_BYTES or rows + batch.num_rows > SHARD_DOCUMENTS):
                yield shard()
                held, size, rows = [], 0, 0
            words = find_words(lower(data), offsets, ASCII_NON_ALPHANUMERIC)
            held.append((batch.column("doc_id"), words.hashes(), words.counts.astype(np.int64)))
            size, rows = size + len(data), rows + batch.num_rows
        if held:
            yield shard()

    kind = docs.schema["doc_id"].dataType.simpleString()
    path = new_work_dir(docs.sparkSession, "search-index")
    found = docs.select("doc_id", "text").mapInArrow(index, f"ids array<{kind}>, n_docs long, n_words long, " + ", ".join(f"{c} binary" for c in _ARRAYS))
    found.write.option("parquet.block.size", 32 * 1024 * 1024).parquet(path)
    return docs.sparkSession.read.schema(found.schema).parquet(path)


class Queries:
    """Some queries as lists of places in their sorted vocabulary."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        words = find_words(lower(data), offsets, ASCII_NON_ALPHANUMERIC)
        self.vocabulary, at = np.unique(words.hashes(), return_inverse=True)
        self.words = [np.unique(at[a:b]) for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
        self.weights = np.zeros(len(self.vocabulary), np.int64)

    def weigh(self, index: DataFrame, n_docs: int) -> None:
        """Weigh each word by how few documents hold it."""
        known = index.sparkSession.sparkContext.broadcast(self.vocabulary)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(known.value), np.int64)
            for batch in batches:
                for row in batch.to_pylist():
                    shard = Shard({c: np.frombuffer(row[c], _ARRAYS[c]) for c in row})
                    if len(shard.terms):
                        at = np.minimum(np.searchsorted(shard.terms, known.value), len(shard.terms) - 1)
                        held = np.add.reduceat(shard.postings.astype(np.int64), shard.blocks[:-1])
                        total += np.where(shard.terms[at] == known.value, held[at], 0)
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

        rows = index.select("terms", "blocks", "postings").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
        for word, n in zip(rows["word"].to_pylist(), rows["n"].to_pylist()):
            self.weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))


def _search(shard: Shard, weights: np.ndarray, blocks: list[np.ndarray], bounds: list[np.ndarray], gain, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of all that score ``least`` or more and may be among the ``top`` best."""
    most = np.array([b.max() for b in bounds]) * weights
    order = np.argsort(most, kind="stable")
    together = np.cumsum(most[order])
    essential = int(np.searchsorted(together, least))
    scores = np.zeros(len(shard.lengths), np.int64)
    for i in order[essential:]:
        docs, counts = shard.decompress(blocks[i])
        scores[docs] += weights[i] * gain(counts, docs)
    found = np.flatnonzero(scores)
    for k in range(essential - 1, -1, -1):
        i = order[k]
        if len(found) > top:
            least = max(least, int(np.partition(scores[found], -top)[-top]))
        found = found[scores[found] + together[k] >= least]
        block = np.searchsorted(shard.first[blocks[i]], found, "right") - 1
        here = np.where(block >= 0, bounds[i][block], 0) * weights[i]
        possible = scores[found] + here + (together[k - 1] if k else 0) >= least
        found, block = found[possible], block[possible]
        needed = np.unique(block[block >= 0])
        if len(needed):
            docs, counts = shard.decompress(blocks[i][needed])
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            own = np.flatnonzero(docs[at] == found)
            scores[found[own]] += weights[i] * gain(counts[at[own]], found[own])
    found = found[scores[found] >= least]
    return found, scores[found]


def _search_block(index: DataFrame, texts: pa.Array, numbers: pa.Array, top: int) -> DataFrame:
    totals = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    n_docs, n_words = totals["docs"] or 0, totals["words"] or 0
    queries = Queries(texts)
    queries.weigh(index, n_docs)
    shared = index.sparkSession.sparkContext.broadcast((queries, numbers.to_pylist()))
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, numbers = shared.value
        best: list[list[tuple]] = [[] for _ in numbers]
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("ids")[row].values
                shard = Shard({c: np.frombuffer(batch.column(c)[row].as_buffer(), kind) for c, kind in _ARRAYS.items()})
                if not len(shard.terms):
                    continue
                long = lambda lengths: 10 + 90 * lengths * n_docs // n_words
                gain = lambda counts, docs: 1_000_000_000 * counts // (1000 * counts + 8 * long(shard.lengths[docs]))
                at = np.minimum(np.searchsorted(shard.terms, queries.vocabulary), len(shard.terms) - 1)
                held = shard.terms[at] == queries.vocabulary
                most = shard.most.astype(np.int64)
                bounds = 1_000_000_000 * most // (1000 * most + 8 * long(shard.shortest))
                by_id = np.empty(len(ids), np.int64)
                by_id[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
                for q, words in enumerate(queries.words):
                    words = words[held[words] & (queries.weights[words] > 0)]
                    if not len(words):
                        continue
                    blocks = [np.arange(shard.blocks[t], shard.blocks[t + 1]) for t in at[words]]
                    least = best[q][-1][0] if len(best[q]) == top else 1
                    docs, scores = _search(shard, queries.weights[words], blocks, [bounds[b] for b in blocks], gain, least, top)
                    first = np.lexsort((by_id[docs], -scores))[:top]
                    found = [(s, i is None, i) for s, i in zip(scores[first].tolist(), ids.take(pa.array(docs[first])).to_pylist())]
                    best[q] = sorted(best[q] + found, key=lambda x: (-x[0], x[1], x[2] if not x[1] else 0))[:top]
        rows = [(n, x[2], x[0]) for n, own in zip(numbers, best) for x in own]
        columns = [list(c) for c in zip(*rows)] or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], batch_type), pa.array(columns[2], pa.int64())], ["query", "doc_id", "score"]
        )

    batch_type = index.select("ids").limit(0).toArrow().schema.field("ids").type.value_type
    return index.select("ids", *_ARRAYS).mapInArrow(search, f"query long, doc_id {kind}, score long")


def search(index: DataFrame, queries: DataFrame, top: int = TOP, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the best documents for each row of ``queries`` (``item_id``, ``text``).

    Queries are searched in blocks of about ``query_bytes``, so there may be any number of them.
    """
    queries = queries.select("item_id", "text")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, n = [], max(1, -(-size // query_bytes))
    for k in range(n):
        block = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).toArrow()
        numbers = pa.array(range(len(block)), pa.int64())
        names = index.sparkSession.createDataFrame(block.select(["item_id"]).append_column("query", numbers))
        found = _search_block(index, block["text"].combine_chunks(), numbers, top)
        ranked = top_k_per_group(found, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], top)
        parts.append(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, parts)
