"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are cut into stretches of bytes. The network reads each stretch in both directions and gives
every position a probability for each language; a document's probabilities are the means over all
its positions. Gates are clipped lines instead of exponentials, which makes reading whole corpora
affordable. The network is trained in numpy, by backpropagation through time, on a sample of
labelled documents whose size is a parameter; the weights are a few thousand numbers.

A null text, or one without a letter, is of language ``und`` with score 0. So are all texts when no
labelled text with a letter is there to learn from. Rows without a language are never learned from, and
repeated texts are learned from once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlog.llm.words import slices, text_bytes

STRETCH = 64
HIDDEN = 12

# Labelled documents to learn from, for each language.
SAMPLE_DOCS = 300

STEPS = 400
BATCH = 256


class Reader:
    """One direction of the network: reads (time, row) bytes into (time, row, hidden) states."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.inputs = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
        self.inner = (rng.normal(0, 0.5, (hidden, 3 * hidden)) / np.sqrt(hidden)).astype(np.float32)

    def read(self, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        size = self.inner.shape[0]
        state = np.zeros((codes.shape[1], size), np.float32)
        states = np.empty((len(codes), *state.shape), np.float32)
        for t, now in enumerate(codes):
            given, own = self.inputs[now], state @ self.inner
            gates = given[:, : 2 * size] + own[:, : 2 * size]
            gates *= 0.25
            gates += 0.5
            np.clip(gates, 0, 1, gates)
            keep, reset = gates[:, :size], gates[:, size:]
            new = reset * own[:, 2 * size :]
            new += given[:, 2 * size :]
            np.clip(new, -1, 1, new)
            if trace is not None:
                trace.append((state, own[:, 2 * size :], gates, new))
            state = np.subtract(state, new, out=states[t])
            state *= keep
            state += new
        return states

    def gradients(self, codes: np.ndarray, trace: list, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``inner`` for those of the states, back through time."""
        size = self.inner.shape[0]
        d_given = np.empty((*codes.shape, 3 * size), self.inner.dtype)
        d_inner = np.zeros_like(self.inner)
        carried = np.zeros_like(out[0])
        for t in range(len(codes) - 1, -1, -1):
            before, own, gates, new = trace[t]
            keep, reset = gates[:, :size], gates[:, size:]
            d_state = out[t] + carried
            d_new = d_state * (1 - keep) * (np.abs(new) < 1)
            d_gates = np.concatenate([d_state * (before - new), d_new * own], 1) * (0.25 * ((gates > 0) & (gates < 1)))
            d_given[t, :, : 2 * size], d_given[t, :, 2 * size :] = d_gates, d_new
            d_own = np.concatenate([d_gates, d_new * reset], 1)
            d_inner += before.T @ d_own
            carried = d_state * keep + d_own @ self.inner.T
        return _sum_by_byte(codes, d_given), d_inner


def _sum_by_byte(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of the value rows of each of the 256 bytes."""
    order = np.argsort(codes, axis=None, kind="stable")
    found, first = np.unique(codes.ravel()[order], return_index=True)
    sums = np.zeros((256, values.shape[-1]), values.dtype)
    sums[found] = np.add.reduceat(values.reshape(-1, values.shape[-1])[order], first)
    return sums


@dataclass
class Network:
    languages: list[str]
    ahead: Reader
    back: Reader
    out: np.ndarray  # (2 * hidden + 1, languages); the last row is the bias

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each language at every position of (time, row) bytes."""
        return _softmax(_with_one(self.ahead.read(codes), self.back.read(codes[::-1])[::-1]) @ self.out)


def _with_one(ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    return np.concatenate([ahead, back, np.ones((*ahead.shape[:2], 1), np.float32)], 2)


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(-1, keepdims=True)
    np.exp(x, x)
    x /= x.sum(-1, keepdims=True)
    return x


def train(texts: list[bytes], labels: list[str], steps: int = STEPS, hidden: int = HIDDEN, seed: int = 5) -> Network:
    """A network fitted to labelled texts; each step takes as many stretches of every language."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    joined = [np.frombuffer(b" ".join(t for t, own in zip(texts, labels) if own == language) + b" " * (STRETCH + 1), np.uint8) for language in languages]
    net = Network(languages, Reader(rng, hidden), Reader(rng, hidden), rng.normal(0, 0.1, (2 * hidden + 1, len(languages))).astype(np.float32))
    weights = [net.ahead.inputs, net.ahead.inner, net.back.inputs, net.back.inner, net.out]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        target = (np.arange(BATCH) + step * BATCH) % len(languages)
        starts = [rng.integers(0, len(joined[k]) - STRETCH) for k in target]
        codes = np.stack([joined[k][s : s + STRETCH] for k, s in zip(target, starts)], 1)
        traces: tuple[list, list] = ([], [])
        both = _with_one(net.ahead.read(codes, traces[0]), net.back.read(codes[::-1], traces[1])[::-1])
        error = _softmax(both @ net.out)
        error[:, np.arange(BATCH), target] -= 1
        error /= error.shape[0] * BATCH
        states = error @ net.out[:-1].T
        grads = [
            *net.ahead.gradients(codes, traces[0], states[..., :hidden]),
            *net.back.gradients(codes[::-1], traces[1], states[::-1, :, hidden:]),
            np.tensordot(both, error, ([0, 1], [0, 1])),
        ]
        rate = 0.02 * (1 - step / (steps + 1))
        for w, g, m, v in zip(weights, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, steps: int = STEPS) -> Network | None:
    """A network learned from ``text`` and ``lang`` of about ``sample_docs`` different documents of each language.

    A hash of the text decides which are taken, whole; that with the lowest hash always is, so no language
    is left out. None if there is nothing to learn.
    """
    known = docs.where(F.col("lang").isNotNull() & _has_letter(F.col("text"))).select("lang", "text", F.xxhash64("text").alias("mixed"))
    found = known.groupBy("lang").agg(F.countDistinct("mixed").alias("n"), F.min("mixed").alias("lowest")).collect()
    if not found:
        return None
    share = F.create_map(*(F.lit(x) for r in found for x in (r["lang"], 1_000_000 * sample_docs / r["n"])))[F.col("lang")]
    lowest = F.create_map(*(F.lit(x).cast(kind) for r in found for x, kind in ((r["lang"], "string"), (r["lowest"], "long"))))[F.col("lang")]
    chosen = known.where((F.pmod("mixed", F.lit(1_000_000)) < share) | (F.col("mixed") == lowest))
    rows = chosen.select("lang", "text").distinct().orderBy("lang", "text").collect()
    return train([r["text"].encode() for r in rows], [r["lang"] for r in rows], steps)


def predict(docs: DataFrame, net: Network | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in slices(batches):
            named, scores = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            rows = np.flatnonzero(batch.column("has_letter").to_numpy(zero_copy_only=False))
            if net and len(rows):
                pooled = _pool(net, batch.column("text").take(pa.array(rows)))
                named[rows], scores[rows] = np.array(net.languages, object)[pooled.argmax(1)], pooled.max(1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(named, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", _has_letter(F.col("text")).alias("has_letter")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def _pool(net: Network, texts: pa.Array) -> np.ndarray:
    """Mean probability of each language over all positions of each text."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    n = -(-lengths // STRETCH)
    text = np.repeat(np.arange(len(n)), n)
    start = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STRETCH
    held = np.minimum(offsets[text + 1] - start, STRETCH)
    padded = np.concatenate([data, np.full(STRETCH, 32, np.uint8)])
    place = np.arange(STRETCH)[:, None]
    codes = np.where(place < held, padded[start + place], np.uint8(32))
    sums = np.einsum("trl,tr->rl", net.label(codes), (place < held).astype(np.float32))
    return np.add.reduceat(sums, np.cumsum(n) - n, 0) / lengths[:, None]
