"""The byte network: gradients, odd texts and accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from trendlog.llm import language_id, queries


def test_gradients_equal_small_differences():
    rng = np.random.default_rng(1)
    reader = language_id.Reader(rng, 4)
    reader.inputs, reader.inner = reader.inputs.astype(float), reader.inner.astype(float)
    codes, weight = rng.integers(0, 256, (6, 3)), rng.normal(size=(6, 3, 4)).astype(np.float32)
    trace = []
    reader.read(codes, trace)
    grads = reader.gradients(codes, trace, weight)
    for table, grad in zip((reader.inputs, reader.inner), grads):
        for place in [tuple(rng.integers(0, n) if table is reader.inner else (codes[2, 1] if k == 0 else rng.integers(0, n)) for k, n in enumerate(table.shape)) for _ in range(8)]:
            old, values = table[place], []
            for step in (0.01, -0.01):
                table[place] = old + step
                values.append(float((reader.read(codes) * weight).sum(dtype=float)))
            table[place] = old
            assert abs((values[0] - values[1]) / 0.02 - grad[place]) < 0.02 * max(1, abs(grad[place]))


def test_held_out_accuracy(spark, sf_dir):
    found = queries.predicted_languages(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
    assert found.where("score < 0 or score > 1").isEmpty()


def test_texts_without_letters_and_nothing_to_learn(odd_documents):
    got = {r["doc_id"]: r for r in language_id.predict(odd_documents, language_id.learn(odd_documents, steps=2)).collect()}
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    for d, text in texts.items():
        empty = not any(c.isalpha() for c in text or "")
        assert (got[d]["lang_pred"] == "und") == empty and (got[d]["score"] == 0) == empty
    assert language_id.learn(odd_documents.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r["lang_pred"] for r in language_id.predict(odd_documents, None).collect()} == {"und"}


def test_a_language_with_few_different_texts_is_learned(spark):
    """Made-up rows: thousands of copies of two texts, and many different ones of another language."""
    rows = [("aa", f"uno due {i % 2}") for i in range(3000)] + [("bb", f"xyz wvu {i}") for i in range(500)] + [(None, "none")]
    net = language_id.learn(spark.createDataFrame(rows, "lang string, text string"), sample_docs=1, steps=2)
    assert net.languages == ["aa", "bb"]
