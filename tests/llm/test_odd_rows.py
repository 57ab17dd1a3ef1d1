"""Missing and repeated ids, many languages, large counts, and the whole pipeline."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import plain
from trendlog.llm import decontamination, hash_tables, language_id, language_model

ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
ROWS = [(None, ITEM, 1), (None, "clean text", 2), (None, None, 3), (7, ITEM.upper(), 4), (7, "another clean text", 5), (7, "another clean text", 5), (8, "x y z", 6)]


@pytest.mark.parametrize("block_bytes", [1_000_000, 20])
@pytest.mark.parametrize("kind", ["long", "string"])
def test_contamination_is_judged_row_by_row(spark, block_bytes, kind):
    """An item made up for the test, in rows without an id and in rows that share one."""
    rows = [(d if d is None or kind == "long" else str(d), t, n) for d, t, n in ROWS]
    docs = spark.createDataFrame(rows, f"doc_id {kind}, text string, row_number int").repartition(3)
    items = spark.createDataFrame([(1, ITEM), (2, "x y z"), (3, "nowhere"), (4, None)], "item_id int, text string")
    got = Counter((r["doc_id"], r["n_words"], len(r["hit_words"]), tuple(r["items"])) for r in decontamination.find_items(docs, items, block_bytes=block_bytes).collect())
    want = [(d, *plain.contamination(t, [(1, ITEM), (2, "x y z")])[:2], ("1",) if t and t.lower() == ITEM else ("2",) if t == "x y z" else ()) for d, t, _ in rows]
    assert got == Counter(want)
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r["row_number"] for r in kept.collect()) == [2, 3, 5, 5]


def test_every_one_of_many_languages_is_learned():
    """300 made-up languages, each with a byte pair of its own."""
    names = [f"{k:03d}" for k in range(300)]
    texts = [bytes([65 + k % 20, 97 + k // 20]) * 60 for k in range(300)]
    before, after = (language_id.train(texts, names, steps) for steps in (0, 150))
    codes = np.stack([np.frombuffer(t[:64], np.uint8) for t in texts], 1)
    own = [net.label(codes).mean(0)[np.arange(300), np.arange(300)] for net in (before, after)]
    assert np.mean(own[1][256:] > 3 * own[0][256:]) > 0.9


def test_large_counts_do_not_wrap(spark):
    merged = hash_tables.count_keys({"key": np.array([5, 5], np.uint64), "n": np.array([2**31, 2**31])})
    assert merged["n"].tolist() == [2**32]
    model = language_model.train(spark.createDataFrame([("a b a b",)], "text string"))
    assert {model.pairs.kinds["n"], model.words.kinds["n"]} == {"i8"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pipeline_keeps_whole_documents_in_sequences(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    good = corpus_pipeline.quality_rules(spark, docs, folder)
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r["doc_id"]: r["text"] for r in good.collect()}
    assert packed and packed <= set(texts)
    # Copies lose all their lines; one of the empty documents left over stands for all of them.
    assert len({texts[d] for d in packed}) >= len(packed) - 1
    whole = [d for d in packed if plain.contamination(texts[d], items)[4]]
    assert len(whole) <= len(packed) // 100
