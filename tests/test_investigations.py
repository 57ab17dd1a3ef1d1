"""Requests, faults, hashtags and stalls on small rows made up for the tests, hot keys included."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

from trendlog.operators import hashtags, incidents, telemetry, templates

T0 = datetime.datetime(2024, 3, 1)


def at(ms):
    return T0 + datetime.timedelta(milliseconds=ms)


def test_fault_signatures(spark):
    traces = [
        ("A.Error: text: more\n\tat x.y(Z:1)\n\tat second\nCaused by: B: b\n\tat third\nCaused by: C.Root: c\n\t... 3 more", ("A.Error", "C.Root", "x.y(Z:1)")),
        ("no colon at all", ("no colon at all", "no colon at all", None)),
        ("", ("", "", None)),
        ("X: 1\n at x\n\tAt y\n  Caused by: Z: no", ("X", "X", None)),
        ("X\nCaused by: plain cause\n\tat ", ("X", "plain cause", "")),
        ("Caused by: A: x", ("Caused by", "A", None)),
        ("\tat first: line\nrest", ("\tat first", "\tat first", "first: line")),
        ("É日本: x\n\tat 日本.f", ("É日本", "É日本", "日本.f")),
    ]
    df = spark.createDataFrame([(i, t, "m", T0) for i, (t, _) in enumerate(traces)], "event_id int, exception string, message_template string, ts timestamp")
    got = df.select("event_id", *incidents.fault_signature()).orderBy("event_id").collect()
    assert [tuple(r)[1:] for r in got] == [want for _, want in traces]


def test_one_fault_in_most_events(spark):
    rows = [(i // 2, "Hot: x" if i % 3 else None if i % 2 else "Cold", f"m{i % 7}", at(i)) for i in range(900)]
    df = spark.createDataFrame([r for r in rows] * 2, "event_id int, exception string, message_template string, ts timestamp")
    want = defaultdict(list)
    for e, x, m, t in rows:
        if x:
            want[x.split(":")[0]].append((e, m, t))
    got = {r.error_type: (r.n_templates, r.first_ts, r.last_ts) for r in incidents.failure_groups(df).collect()}
    assert got == {x: (len({m for _, m, _ in v}), min(t for *_, t in v), max(t for *_, t in v)) for x, v in want.items()}


def test_request_timeline(spark):
    """The event's own property beats scopes, the innermost scope beats outer ones, and null counts as present."""
    scopes = '[{"RequestId":"outer","node":"n9"},{"RequestId":"r"}]'
    rows = [
        (1, at(0), "Debug", '{"node":"b"}', scopes), (1, at(0), "Debug", '{"node":"b"}', scopes),
        (2, at(2.9), "ERROR", '{"RequestId":"r","node":7}', None), (3, at(1), "Warning", '{"RequestId":"r","node":"a"}', "[]"),
        (4, at(9), "Fatal", '{"RequestId":null}', scopes), (5, at(9), "Fatal", '{"RequestId":5}', scopes), (6, at(9), "Fatal", None, None),
        (7, at(9), "odd", '{"RequestId":" r"}', "not json"), (8, at(9), "Fatal", "[1]", '[3, null, {"x":1}]'),
    ]
    hot = [(100 + i, at(i), "Information", f'{{"RequestId":"hot","node":"n{i % 4}"}}', None) for i in range(500)]
    df = spark.createDataFrame(rows + hot, "event_id int, ts timestamp, level string, properties_json string, scopes_json string").repartition(4)
    got = {r[0]: tuple(r)[1:] for r in incidents.request_timelines(df).collect()}
    assert got == {
        "r": (3, at(0), at(2.9), 2, ["a", "b"], "Warning"), " r": (1, at(9), at(9), 0, [], None),
        "hot": (500, at(0), at(499), 499, ["n0", "n1", "n2", "n3"], "Information"),
    }


def test_related_hashtags_with_a_hot_tag(spark):
    """One hashtag in a third of the posts, repeated deliveries, and one that is always alone."""
    rng = random.Random(2)
    posts = [(i, " ".join(["#hot"] * (i % 3 == 0) + rng.choices([f"#t{k}" for k in range(25)], k=rng.randint(0, 4)))) for i in range(600)]
    posts += [(i, "#alone") for i in range(1000, 1020)] + [(i, "#rare #t1") for i in range(2000, 2010)] + posts[:50] + [(1, "#hot #late")]
    held = defaultdict(set)
    for p, text in posts:
        held[p].update(t for t in text.split() if t)
    n = Counter(t for tags in held.values() for t in tags)
    shared = Counter((a, b) for tags in held.values() for a in tags for b in tags if a != b)
    want = set()
    for tag in n:
        best = sorted(((-c, b) for (a, b), c in shared.items() if a == tag))[:10] if n[tag] > 10 else []
        want |= {(tag, b, -c, n[tag], r) for r, (c, b) in enumerate(best, 1)}
    got = hashtags.related_hashtags(spark.createDataFrame(posts, "post_id int, text string").repartition(5)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_bursts_of_no_posts(spark):
    assert hashtags.hashtag_bursts(spark.createDataFrame([], "ts timestamp, text string")).collect() == []


def test_messages_with_values_baked_in(spark):
    texts = ["user 17 logged in", "user 9 logged in", "user 9 logged in", "id=a7  x", "id=b  x", "id=b1  x", "hole {x} 1", "hole {x} 2",
             "a\tb1 c", "a\tb2 c", "só 5", "x" * 100_000 + " 1", "x" * 100_000 + " 2"]
    df = spark.createDataFrame([(1 if i == 2 else i, t) for i, t in enumerate(texts)], "event_id int, message_template string")
    got = {r.pattern[:30]: tuple(r)[1:3] for r in templates.unstructured_messages(df).collect()}
    assert got == {"user <*> logged in": (2, 2), "<*>  x": (2, 2), "<*> c": (2, 2), "x" * 30: (2, 2)}


def test_stalled_keys_with_ties_and_one_large_attempt(spark):
    rows = [("n", 1, 0, k, at(ms)) for k, ms in (("b", 0), ("a", 0), ("c", 5), ("d", 10), ("e", 12))]
    rows += [("n", 1, 0, "c", at(5)), ("n", 1, 0, "z", None), ("n", 2, 0, "only", at(1)), ("n", 2, 0, "only", at(1)), ("n", 3, 0, "x", at(1)), ("n", 3, 0, "y", at(1))]
    large = [("m", 9, 1, f"k{i:05d}", at(i + (700 if i > 1234 else 0))) for i in range(3000)]
    df = spark.createDataFrame(rows + large, "node string, task_id long, attempt int, key string, ts timestamp").repartition(6)
    got = {r.task_id: tuple(r)[3:] for r in telemetry.stalled_keys(df).collect()}
    assert got == {1: (12, 5, "c", 5 / 12), 3: (0, 0, "y", None), 9: (3699, 701, "k01235", 701 / 3699)}


def test_numbers_of_templates(spark):
    """Repeated keys and holes, nested values that repeat keys, and all that is no number."""
    texts = ['{"a":1,"a":2.5,"b":7}', '{"a":"3"}', '{"a":1e400}', '{"a":4,"c":{"x":1,"x":2}}', '{"a":true}', '{"a":null}', '{"a":[1]}', '{"a":9} x', "[1]", None,
             '{"a":-1e2}', '{"a":6,"a":"six"}', '{"A":8}', '{"a":4}']
    rows = [(i, T0, "{a} {a} {@c}", t) for i, t in enumerate(texts)] + [(0, T0, "{a} {a} {@c}", texts[0]), (99, at(86_400_000), "{a} {a} {@c}", '{"a":0}')]
    got = templates.log_metrics(spark.createDataFrame(rows, "event_id int, ts timestamp, message_template string, properties_json string")).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [("a", T0.date(), 4, -100.0, 4.0, -22.375, 4.0), ("a", at(86_400_000).date(), 1, 0.0, 0.0, 0.0, 0.0)]


def test_precursors_at_the_borders_of_ten_minutes(spark):
    """Failures at the same time, just within and just beyond the limit, on a node with most events."""
    rng, limit = random.Random(4), 600_000
    rows = [(i, at(rng.choice([0, 1, limit, limit + 1]) + rng.randrange(9) * limit), rng.choice(["Error", "Fatal", "error"] + ["Debug"] * 30), f"m{i % 5}", rng.choice(["hot", "hot", "b"]))
            for i in range(300)]
    df = spark.createDataFrame([(i, t, level, m, f'{{"node":"x","node":"{n}"}}') for i, t, level, m, n in rows + rows[:50]] + [(999, T0, "Fatal", "m0", '{"node":5}')],
                               "event_id int, ts timestamp, level string, message_template string, properties_json string")
    followed = Counter(m for _, t, _, m, n in rows
                       if any(o == n and level in ("Error", "Fatal") and t < f <= t + datetime.timedelta(minutes=10) for _, f, level, _, o in rows))
    got = {r[0]: (r[1], r[2], round(r[4], 9)) for r in incidents.failure_precursors(df).collect()}
    assert got == {f"m{k}": (60, followed[f"m{k}"], round(followed[f"m{k}"] / 60 / (followed.total() / 300), 9)) for k in range(5)}
    assert {r[4] for r in incidents.failure_precursors(df.where("level = 'Debug'")).collect()} == {None}
