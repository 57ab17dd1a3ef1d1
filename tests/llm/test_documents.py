"""Corpus operations on documents against plain versions, on small and odd rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm import plain
from trendlog.llm import decontamination, lines, packing, quality, queries, simhash


def texts(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_fingerprints_and_components(odd_documents):
    want = {d: plain.fingerprint(t) for d, t in texts(odd_documents).items()}
    got = simhash.near_duplicates(odd_documents).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == want
    assert {r["doc_id"]: r["component_id"] for r in got} == plain.components(want.items())
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r["doc_id"] for r in kept.collect()} == set(plain.components(want.items()).values())


def test_crowded_anchors_keep_every_link(spark):
    prints = [(0x0123456789ABCDEF ^ (1 << a) ^ (1 << b)) for a in range(0, 63, 2) for b in range(a + 1, 63, 3)]
    table = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "first_id long, fingerprint long").distinct()
    links = simhash.near_links(table, anchor_rows=20)
    from trendlog.llm.components import connected_components

    assert connected_components(links).select("root").distinct().count() == 1
    assert connected_components(links).count() == len(set(prints))


@pytest.mark.parametrize("n", [1, 40])
def test_components_of_a_chain(spark, n):
    from trendlog.llm.components import connected_components

    links = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(100, 101), (101, 101), (5, None)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(n + 1)}, 100: 100, 101: 100}


def test_quality_measures_and_cascade(odd_documents):
    got = quality.judge_quality(odd_documents).collect()
    want = {d: plain.quality(t) for d, t in texts(odd_documents).items()}
    assert {r["doc_id"]: tuple(r)[1:7] for r in got} == want
    kept = {r["doc_id"] for r in got if r["kept"]}
    assert kept and not any(r["kept"] and r["base_failed"] for r in got)
    filtered = quality.filter_quality(odd_documents)
    assert filtered.columns == odd_documents.columns and {r["doc_id"] for r in filtered.collect()} == kept


def test_order_of_rules_does_not_change_the_verdict(odd_documents, monkeypatch):
    want = {r["doc_id"] for r in quality.filter_quality(odd_documents).collect()}
    monkeypatch.setattr(quality, "cascade_order", lambda docs, rules, column: rules[::-1])
    assert {r["doc_id"] for r in quality.filter_quality(odd_documents).collect()} == want


@pytest.mark.parametrize("block_bytes", [200, 10_000_000])
def test_benchmark_windows(spark, odd_documents, block_bytes):
    found = texts(odd_documents)
    long = [t for t in found.values() if t and len(t) > 400]
    items = [(1, long[0][:200]), (2, long[1][50:350]), (3, "Two, words!"), (4, None), (None, long[2][:150]), (5, "..."), (1, long[0][:200]), (10, "one")]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = {d: plain.contamination(t, items) for d, t in found.items()}
    rows = decontamination.find_items(odd_documents, table, block_bytes=block_bytes).collect()
    assert {r["doc_id"]: (r["n_words"], len(r["hit_words"]), len(r["items"])) for r in rows} == {d: w[:3] for d, w in want.items()}
    clean = decontamination.drop_contaminated(odd_documents, table)
    assert clean.columns == odd_documents.columns
    assert {r["doc_id"] for r in clean.collect()} == {d for d, w in want.items() if not w[4]}


def test_benchmark_without_items(spark, odd_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(odd_documents, none).count() == odd_documents.count()


def plain_line_dedup(found, min_words):
    """Lines left per document when every run of lines is compared with all earlier ones."""
    split = {d: t.split("\n") for d, t in sorted(found.items()) if t is not None}
    gone, length = defaultdict(set), 1
    while length <= max(map(len, split.values())):
        seen = {}
        for d, own in split.items():
            for i in range(len(own) - length + 1):
                run = tuple(own[i : i + length])
                if seen.setdefault(run, (d, i)) != (d, i) and sum(len(plain.words(x)) for x in run) >= min_words:
                    gone[d].update(range(i, i + length))
        length += 1
    return {d: None if t is None else "\n".join(x for i, x in enumerate(split[d]) if i not in gone[d]) for d, t in found.items()}


@pytest.mark.parametrize("min_words", [1, 8, 30])
def test_repeated_lines_go_after_their_first_copy(odd_documents, min_words):
    got = lines.drop_repeated_lines(odd_documents, min_words)
    assert got.columns == odd_documents.columns
    assert texts(got) == plain_line_dedup(texts(odd_documents), min_words)


def test_repeated_runs_of_short_lines_go_as_a_whole(spark):
    """Made-up runs: three lines of three words, lines of 30, 1 and 1 words, and one with blank lines inside."""
    runs = ["a b c\nd e f\ng h i", " ".join(map(str, range(30))) + "\nx\ny", "\n\nk l m n\n\n\n\n\no p q r\n", "too few\nwords"]
    rows = [(i + 10 * n, f"start {i} {n}\n{run}\nend {i} {n}") for i, run in enumerate(runs) for n in range(2)]
    got = texts(lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == {d: t if d < 10 or d == 13 else f"start {d - 10} 1\nend {d - 10} 1" for d, t in rows}


def test_packing_places_every_word_once_without_conflicts(odd_documents):
    rows = packing.pack_documents(odd_documents, capacity=128, slice_rows=30).collect()
    found = {r["doc_id"]: r for r in odd_documents.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["first_word"], r["length"]))
        sequences[r["sequence"]].append(r)
    for d, r in found.items():
        at = 0
        for first, length in sorted(pieces[d]):
            assert first == at
            at += length
        assert at == len(plain.words(r["text"])) + 1
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 128
        sources = [found[r["doc_id"]]["source"] for r in held if found[r["doc_id"]]["source"]]
        copies = [found[r["doc_id"]]["text"] for r in held if found[r["doc_id"]]["text"] is not None]
        assert len(sources) == len(set(sources)) and len(copies) == len(set(copies))


def test_best_fit_takes_the_tightest_compatible_sequence():
    import random

    rng = random.Random(3)
    items = sorted(((rng.randint(1, 60), 1 << rng.randrange(5) | 1 << rng.randrange(64, 90)) for _ in range(400)), reverse=True)
    got = packing.best_fit([n for n, _ in items], [b for _, b in items], 100)
    open_ones = []
    for (n, bits), sequence in zip(items, got[0]):
        fitting = [s for s in open_ones if s[0] >= n and not s[1] & bits]
        if fitting:
            best = min(s[0] for s in fitting)
            assert open_ones[sequence][0] == best and not open_ones[sequence][1] & bits
        else:
            assert sequence == len(open_ones)
            open_ones.append([100, 0])
        open_ones[sequence][0] -= n
        open_ones[sequence][1] |= bits


def test_operations_accept_an_empty_table(odd_documents):
    none = odd_documents.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert quality.judge_quality(none).count() == quality.filter_quality(none).count() == 0
    assert lines.drop_repeated_lines(none).count() == packing.pack_documents(none).count() == 0


def test_stored_tables_against_plain_versions(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = texts(spark.read.parquet(f"{folder}/documents.parquet"))
        items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
        got = {r["doc_id"]: tuple(r)[1:] for r in queries.benchmark_contamination(spark, folder).collect()}
        assert got == {d: plain.contamination(t, items) for d, t in docs.items()}
        got = {r["doc_id"]: tuple(r)[1:7] for r in queries.quality_verdicts(spark, folder).collect()}
        assert got == {d: plain.quality(t) for d, t in docs.items()}
