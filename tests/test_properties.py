"""Laws that hold for any input, checked on generated rows."""

from __future__ import annotations

import datetime
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendlog.operators import delivery, events, text

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Text made of words, hashtags and every kind of blank the tokenizers treat differently.
PIECES = st.sampled_from(["a", "B", "#t", "#", "x#y", "é", " ", "  ", "\t", "\n", "\r", "\f", "\u000b", " ", ""])
LINES = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=1, max_size=30)


def _python_tokens(line: str, how: str) -> list[str]:
    import re

    if how == "delimiters":
        return re.findall(r"[^ \t\n\r\f]+", line)
    sep = " " if how == "space" else r"[ \t\n\x0b\f\r]+"
    if line == "":
        return [""]
    parts = re.split(sep, line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(lines=LINES, parts=st.integers(min_value=1, max_value=5))
def test_counts_sum_to_tokens_for_any_partitioning(spark, lines, parts):
    df = spark.createDataFrame([(s,) for s in lines], "text string").repartition(parts)
    for how in ("delimiters", "space", "whitespace"):
        counts = {r.word: r["count"] for r in text.word_count(df, "text", how).collect()}
        want: dict = {}
        for line in lines:
            for tok in _python_tokens(line, how):
                want[tok] = want.get(tok, 0) + 1
        assert counts == want, how


PROPS = st.dictionaries(st.sampled_from(["a", "b", "node", "", " ", "É"]),
                        st.one_of(st.none(), st.integers(-5, 5), st.text(max_size=3), st.booleans()), max_size=4)


@SETTINGS
@given(rows=st.lists(st.one_of(st.none(), PROPS), min_size=1, max_size=10))
def test_enrichment_is_idempotent(spark, rows):
    data = [(i, None if p is None else json.dumps(p)) for i, p in enumerate(rows)]
    df = spark.createDataFrame(data, "event_id long, properties_json string")
    extra = {"a": "x", "Environment": "prod"}
    once = {r.event_id: json.loads(r.properties_json) for r in events.enrich_events(df, extra).collect()}
    twice = {r.event_id: json.loads(r.properties_json)
             for r in events.enrich_events(events.enrich_events(df, extra), extra).collect()}
    assert once == twice
    for i, p in enumerate(rows):
        want = dict(p or {})
        for k, v in extra.items():
            want.setdefault(k, v)
        assert once[i] == want


@SETTINGS
@given(offsets=st.lists(st.integers(min_value=0, max_value=9_000_000), min_size=1, max_size=60),
       size=st.integers(min_value=1, max_value=7))
def test_batches_hold_every_event_once(spark, offsets, size):
    t0 = datetime.datetime(2024, 1, 1)
    rows = [(i, t0 + datetime.timedelta(microseconds=us)) for i, us in enumerate(offsets)]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp").repartition(3)
    assigned = delivery.assign_batches(df, size=size).collect()
    assert sorted(r.event_id for r in assigned) == list(range(len(offsets)))
    by_batch: dict = {}
    for r in assigned:
        by_batch.setdefault((r.bucket_start, r.batch_no), []).append((r.ts, r.event_id, r.row_no))
    for (bucket, batch_no), members in by_batch.items():
        assert 1 <= len(members) <= size
        assert all((ts - datetime.datetime(1970, 1, 1)).total_seconds() // 2 * 2
                   == (bucket - datetime.datetime(1970, 1, 1)).total_seconds() for ts, _, _ in members)
        assert all((n - 1) // size == batch_no for _, _, n in members)
