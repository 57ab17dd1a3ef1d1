"""Small cases, one per rule, on rows the tests build themselves."""

from __future__ import annotations

import datetime
import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlog.functions.json import canonical_json_text, limit_json_depth_text
from trendlog.operators import capture, delivery, events, export, telemetry, templates, text
from trendlog.operators.ranking import global_rank, neighbour_values, row_numbers
from trendlog.plans import reports

TOKENIZER_CASES = [
    (" a  b  ", ["a", "b"], ["", "a", "", "b"], ["", "a", "b"]),
    ("", [], [""], [""]),
    ("  ", [], [], []),
    ("a\tb", ["a", "b"], ["a\tb"], ["a", "b"]),
    ("a \n", ["a"], ["a", "\n"], ["a"]),
    ("a\u000bb", ["a\u000bb"], ["a\u000bb"], ["a", "b"]),
    ("x y z", ["x y", "z"], ["x y", "z"], ["x y", "z"]),
    ("\ta", ["a"], ["\ta"], ["", "a"]),
]


@pytest.mark.parametrize("line,delims,spaces,whites", TOKENIZER_CASES)
def test_tokenizers(spark, line, delims, spaces, whites):
    df = spark.createDataFrame([(1, line)], "line_id long, text string")
    for how, want in (("delimiters", delims), ("space", spaces), ("whitespace", whites)):
        rows = text.tokenize(df, "text", how, keep=["line_id"]).orderBy("pos").collect()
        assert [r.token for r in rows] == want, how
        assert [r.pos for r in rows] == list(range(len(want)))


def test_hashtags_are_raw_tokens(spark):
    posts = spark.createDataFrame([("#a #A #a, # x#a ＃a #a",)], "text string")
    tags = [r.hashtag for r in text.extract_hashtags(posts).orderBy("pos").collect()]
    assert tags == ["#a", "#A", "#a,", "#", "#a"]


def test_counts_do_not_depend_on_partitioning(spark):
    rows = [(f"w{i % 7} w{i % 3} #t{i % 5}",) for i in range(500)] + [("",), ("   ",)]
    one = spark.createDataFrame(rows, "text string").coalesce(1)
    many = one.repartition(13)
    a = sorted(tuple(r) for r in text.word_count(one, "text", "delimiters").collect())
    b = sorted(tuple(r) for r in text.word_count(many, "text", "delimiters").collect())
    assert a == b and sum(c for _, c in a) == 500 * 3


def test_leaderboard_threshold_and_ties(spark):
    counts = spark.createDataFrame([("#a", 11), ("#b", 10), ("#c", 12), ("#d", 12)], "hashtag string, count long")
    top = [(r.hashtag, r["count"], r["rank"]) for r in text.leaderboard(counts).orderBy("rank").collect()]
    assert top == [("#c", 12, 1), ("#d", 12, 2), ("#a", 11, 3)]


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(f"k{i}", i % 17) for i in range(1000)], "word string, count long").repartition(9)
    ranked = global_rank(df, [F.col("count").desc(), F.col("word").asc()]).collect()
    want = sorted(((-r["count"], r.word) for r in ranked))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 1001))
    assert [(-r["count"], r.word) for r in got] == want


@pytest.mark.parametrize("ahead", [False, True])
def test_neighbours_across_ranges(spark, ahead):
    rows = [(None if i % 9 == 0 else "hot" if i % 3 else "b", i or None, i % 5 or None) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, i int, v int").repartition(5)
    got = {(r.g, r.i): r.near for r in neighbour_values(df, ["g"], ["i"], F.col("v"), "near", ahead, 7).collect()}
    want = {}
    for group in (None, "hot", "b"):
        own = sorted((r for r in rows if r[0] == group), key=lambda r: r[1] or -1)
        near = [r[2] for r in own[1:]] + [None] if ahead else [None] + [r[2] for r in own[:-1]]
        want |= {r[:2]: v for r, v in zip(own, near)}
    assert got == want


def test_row_numbers_split_a_hot_group(spark):
    rows = [("hot", i) for i in range(3000)] + [(f"g{i % 5}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, i long")
    got = {(r.g, r.i): r.n for r in row_numbers(df, ["g"], [F.col("i")], "n", partitions=7).collect()}
    assert all(got[("hot", i)] == i + 1 for i in range(3000))
    for g in range(5):
        ids = sorted(i for (k, i) in got if k == f"g{g}")
        assert [got[(f"g{g}", i)] for i in ids] == list(range(1, len(ids) + 1))


def test_task_span_and_keys(spark):
    t0 = datetime.datetime(2024, 3, 1, 0, 0, 0)
    rows = [("n1", 1, 0, "b", t0 + datetime.timedelta(milliseconds=250)), ("n1", 1, 0, "a", t0),
            ("n1", 1, 0, "a", t0), ("n1", 2, 0, "z", None), ("n2", 3, 0, "k", t0)]
    keys = spark.createDataFrame(rows, "node string, task_id long, attempt int, key string, ts timestamp")
    spans = {(r.node, r.task_id): (r.duration_ms, r.n_keys) for r in telemetry.task_spans(keys).collect()}
    assert spans == {("n1", 1): (250, 2), ("n2", 3): (0, 1)}
    listed = {(r.node, r.task_id): r["keys"] for r in telemetry.task_keys(keys).collect()}
    assert listed[("n1", 1)] == "a,b," and listed[("n1", 2)] == "z,"
    report = {(r.task_id, r.message_template): r.message for r in telemetry.reducer_report_events(keys).collect()}
    assert report[(1, telemetry.SPAN_TEMPLATE)] == "Reduced : 250 in milliseconds"
    assert report[(1, telemetry.KEYS_TEMPLATE)] == 'Reduced : "a,b,"'
    assert (2, telemetry.SPAN_TEMPLATE) not in report


def test_quantiles_within_one_percent_of_rank(spark):
    durations = [(f"n{i % 3}", (i * 7919) % 10007) for i in range(6000)]
    spans = spark.createDataFrame(durations, "node string, duration_ms long")
    for r in telemetry.duration_quantiles(spans).collect():
        values = sorted(d for n, d in durations if n == r.node)
        n = len(values)
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            exact = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, n // 100)


BIND_CASES = [
    ("Reduced : {duration} in milliseconds", "[42]", "Reduced : 42 in milliseconds"),
    ("Reduced : {keys}", '["a,b,"]', 'Reduced : "a,b,"'),
    ("Hello {world} {@user}", '["wereld", {"_typeTag": "User", "userName": "ann"}]',
     'Hello "wereld" User { userName: "ann" }'),
    ("{1} {0}", '["a", "b"]', '"b" "a"'),
    ("{1} {x}", '["a", "b"]', '"a" "b"'),
    ("{x} {x}", "[1, 2]", "2 2"),
    ("{x} {y}", "[null]", "null {y}"),
    ("[{x,4}][{y,-4:l}][{z,2}]", '[7, "ab", 12345]', "[   7][ab  ][12345]"),
    ("{x:0.00}", "[1.5]", "1.5"),
    ("{{x}}", "[1]", "{1}"),
    ("a}}b {x,0} {d:dd/MM} {open", "[1]", "a}b {x,0} {d:dd/MM} {open"),
]


@pytest.mark.parametrize("template,args,message", BIND_CASES)
def test_bind_then_render(spark, template, args, message):
    calls = spark.createDataFrame([(1, template, args)], "event_id long, message_template string, args_json string")
    bound = templates.bind_events(calls)
    rendered = templates.render_messages(bound).collect()[0]
    assert rendered.message == message


def test_stringified_hole_keeps_written_text(spark):
    calls = spark.createDataFrame([(1, "{$o} {$s} {$n}", '[{"b": 1.50, "a": 2}, "x", null]')],
                                  "event_id long, message_template string, args_json string")
    props = json.loads(templates.bind_events(calls).collect()[0].properties_json)
    # Compact JSON of the argument: key order kept, the number re-printed.
    assert props == {"o": '{"b":1.5,"a":2}', "s": "x", "n": None}


def test_null_template_gives_no_event(spark):
    calls = spark.createDataFrame([(1, None, "[1]"), (2, "{a}", None)],
                                  "event_id long, message_template string, args_json string")
    rows = templates.bind_events(calls).collect()
    assert [(r.event_id, json.loads(r.properties_json)) for r in rows] == [(2, {})]


def test_audit_issues(spark):
    calls = spark.createDataFrame(
        [("{a} {b}", None), ("{a} {b}", "[1]"), ("{0} {5}", "[1, 2]"), ("{0} {x}", "[1, 2]")],
        "message_template string, args_json string",
    )
    got = {(r.message_template, r.issue): r.n_calls for r in templates.audit_templates(calls).collect()}
    assert got == {("{a} {b}", "no_args"): 1, ("{a} {b}", "count_mismatch"): 1,
                   ("{0} {5}", "position_out_of_range"): 1, ("{0} {x}", "mixed_holes"): 1}


def _event_frame(spark, rows):
    schema = "event_id long, ts timestamp, level string, message_template string, exception string, " \
             "properties_json string, scopes_json string"
    return spark.createDataFrame(rows, schema)


def test_exports_of_one_event(spark):
    ts = datetime.datetime(2024, 1, 1, 0, 0, 7, 179000)
    df = _event_frame(spark, [(1, ts, "Information", "Reduced : {duration} in milliseconds", None,
                               '{"duration": 42}', None)])
    line = export.format_log_lines(df).collect()[0].line
    assert line == "2024-01-01 00:00:07.179 UTC [Information] Reduced : 42 in milliseconds"
    body = export.to_json_events(df).collect()[0].json
    assert body == ('{"Timestamp":"2024-01-01T00:00:07.179+0000","Level":"Information",'
                    '"MessageTemplate":"Reduced : {duration} in milliseconds","Properties":{"duration":42}}')


def test_json_text_is_exact():
    # Made-up property text with odd spacing, control characters and numbers.
    raw = '{"b": [1.50, -0, 1e5], "a": {"z": "q\\"\\u0001\\n é", "y": null}, "é": true}'
    assert canonical_json_text(raw) == '{"a":{"y":null,"z":"q\\"\\u0001\\n é"},"b":[1.50,-0,1e5],"é":true}'


def test_level_labels(spark):
    df = spark.createDataFrame([("Error",)], "level string")
    out = export.layout_line("{Level,3:u}|{Level,4}|{Level:u3}|{Level,8}|{Level,-8:w}|{Level,2:w}", F.lit(""),
                             F.create_map()).alias("l")
    assert df.select(out).collect()[0].l == "ERR|Eror|Error|   Error|error   |er"


def test_enrichment_precedence(spark):
    df = _event_frame(spark, [(1, None, "Debug", "t", None, '{"a": null}', '[{"blaat": "1"}, {"blaat": "2"}]'),
                              (2, None, "Debug", "t", None, None, None)])
    enriched = {r.event_id: json.loads(r.properties_json)
                for r in events.enrich_events(df, {"a": 2, "b": 3}).collect()}
    assert enriched == {1: {"a": None, "b": 3}, 2: {"a": 2, "b": 3}}
    twice = events.enrich_events(events.enrich_events(df, {"a": 2}), {"a": 2}).collect()
    assert {r.event_id: json.loads(r.properties_json) for r in twice} == {1: {"a": None}, 2: {"a": 2}}
    scoped = {r.event_id: json.loads(r.properties_json) for r in events.enrich_scoped(df).collect()}
    assert scoped == {1: {"a": None, "blaat": "2"}, 2: {}}


def test_depth_limits(spark):
    df = spark.createDataFrame([([[1, 2]],)], "nested array<array<int>>")
    dtype = df.schema["nested"].dataType
    got = [df.select(capture.limit_depth(F.col("nested"), dtype, n).alias("x")).collect()[0].x for n in (1, 2, 3)]
    assert got == [[None], [[None, None]], [[1, 2]]]
    assert json.loads(limit_json_depth_text('{"a": [[1]], "b": 1}', 2)) == {"a": [[None]], "b": 1}


def test_binary_summary(spark):
    df = spark.createDataFrame([(1, b"z" * 1024), (2, b"z" * 1025), (3, None)], "record_id long, blob binary")
    rows = {r.record_id: (r.kept, r.summary) for r in capture.summarize_binary(df).collect()}
    assert rows[1] == (bytearray(b"z" * 1024), None)
    assert rows[2] == (None, "7A" * 16 + "... (1025 bytes)")
    assert rows[3] == (None, None)


def test_capture_modes(spark):
    schema = T.StructType([
        T.StructField("user", T.StructType([T.StructField("userId", T.IntegerType()),
                                            T.StructField("userName", T.StringType())])),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("blob", T.BinaryType()),
    ])
    from decimal import Decimal

    df = spark.createDataFrame([((7, None), Decimal("-12.50"), float("nan"), b"\x00" * 100)], schema)
    out = capture.capture_properties(df, {"user": "destructure", "amount": "stringify"}).collect()[0]
    props = json.loads(out.properties_json)
    assert props["user"] == {"userId": 7, "userName": None}
    assert props["amount"] == "-12.50" and props["ratio"] == "NaN"
    assert props["blob"] == "A" * 132 + "=" * 2 or props["blob"].endswith("=")
    assert "\r" not in props["blob"] and "\n" not in props["blob"]


def test_batches_of_one_period(spark):
    t0 = datetime.datetime(2024, 1, 1, 0, 0, 0)
    rows = [(i, t0 + datetime.timedelta(microseconds=i)) for i in range(2001)]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp").repartition(5)
    sizes = [r.n_events for r in delivery.batch_summaries(delivery.assign_batches(df)).orderBy("batch_no").collect()]
    assert sizes == [1000, 1000, 1]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_batches_follow_time_then_id(spark, kind):
    """Ids run against the times, many events share an instant, some are repeated and some have no id."""
    t0 = datetime.datetime(2024, 1, 1)
    rng = random.Random(4)
    rows = [(5000 - i, t0 + datetime.timedelta(microseconds=3 * i)) for i in range(1500)]
    rows += [(rng.randint(1, 400) if i % 50 else None, t0 + datetime.timedelta(milliseconds=1)) for i in range(1500)]
    rows = [(d if d is None or kind == "long" else f"id-{d}", t) for d, t in rows]
    df = spark.createDataFrame(rows, f"event_id {kind}, ts timestamp").repartition(5)
    got = [(r.event_id, r.ts) for r in delivery.assign_batches(df).orderBy("row_no").collect()]
    assert got == sorted(rows, key=lambda r: (r[1], r[0] is not None, r[0] or (0 if kind == "long" else "")))


def test_oversize_split_edge(spark):
    df = _event_frame(spark, [(1, datetime.datetime(2024, 1, 1), "Debug", "x", None, None, None)])
    flagged, kept, rejected = delivery.split_oversize(df, limit=0)
    size = flagged.collect()[0].json_bytes
    _f, kept_at_limit, _r = delivery.split_oversize(df, limit=size)
    assert kept.count() == 0 and rejected.count() == 1 and kept_at_limit.count() == 1


def test_error_storms_split_runs_per_template(spark):
    base = datetime.datetime(2024, 3, 17, 9, 0, 0)
    rows = [(base, "Information", "start"), (base + datetime.timedelta(seconds=999), "Information", "end")]
    # Template a: storm seconds 10-11, a quiet second 12, another storm second 13.
    for sec, n in [(10, 6), (11, 7), (12, 1), (13, 5)]:
        rows += [(base + datetime.timedelta(seconds=sec, microseconds=i), "Error", "a") for i in range(n)]
    # A null template storms at Fatal; b stays under the floor; warnings never count.
    rows += [(base + datetime.timedelta(seconds=20), "Fatal", None)] * 5
    rows += [(base + datetime.timedelta(seconds=30), "Error", "b")] * 4
    rows += [(base + datetime.timedelta(seconds=40), "Warning", "c")] * 50
    rows += [(None, "Error", "a")] * 9
    events = spark.createDataFrame(rows, "ts timestamp, level string, message_template string").repartition(3)
    got = sorted(
        (r.message_template or "", r.started_at.second, r.ended_at.second, r.seconds, r.n_errors, r.peak_per_second)
        for r in reports.storm_runs(events, factor=100.0, min_errors=5).collect()
    )
    assert got == [("", 20, 21, 1, 5, 5), ("a", 10, 12, 2, 13, 7), ("a", 13, 14, 1, 5, 5)]


def test_level_in_force_matches_a_plain_scan_of_the_changes(spark):
    t0 = datetime.datetime(2024, 3, 1, 12, 0, 0)
    hours = datetime.timedelta(hours=1)
    changes = [
        (t0, "Warning"),
        (t0 + 50 * hours, "Debug"),
        (t0 + 50 * hours + datetime.timedelta(microseconds=1), "Error"),
        (t0 + 120 * hours, "Fatal"),
        (None, "Verbose"),
    ]
    stamps = [t0 - hours, t0, t0 + 5 * hours, t0 + 49 * hours, t0 + 50 * hours,
              t0 + 50 * hours + datetime.timedelta(microseconds=1), t0 + 90 * hours,
              t0 + 120 * hours, t0 + 400 * hours, None]
    events_rows = [(i, ts, "Information") for i, ts in enumerate(stamps)]

    def plain(ts):
        if ts is None:
            return "Information"
        before = [c for c in changes if c[0] is not None and c[0] <= ts]
        return max(before)[1] if before else "Information"

    ev = spark.createDataFrame(events_rows, "event_id long, ts timestamp, level string").repartition(3)
    ch = spark.createDataFrame(changes, "changed_at timestamp, min_level string").repartition(2)
    got = {r.event_id: r.min_level for r in events.level_in_force(ev, ch).collect()}
    assert got == {i: plain(ts) for i, ts, _ in events_rows}
