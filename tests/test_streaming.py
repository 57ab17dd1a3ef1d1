"""Streams replayed from files the tests write, with stops and restarts."""

from __future__ import annotations

import datetime
import json
import os
import tempfile

import pytest

from trendlog.plans import streams
from trendlog.sinks import http
from trendlog.sinks import routes as route_sinks
from trendlog.sources.tables import FEED_POSTS, LOG_EVENTS
from trendlog.streaming import logs, trending, windows
from trendlog.streaming.runner import DROPPED, ProgressTotals, run_to_end, start


class Recorder:
    """A transport that keeps every body it is given, answering 200."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, body, headers):
        name = f"{len(os.listdir(self.folder)):05d}.json"
        with open(os.path.join(self.folder, name), "wb") as out:
            out.write(body)
        return 200

    def bodies(self):
        return [open(os.path.join(self.folder, n), encoding="utf-8").read() for n in sorted(os.listdir(self.folder))]


def _write_posts(spark, folder, step, texts):
    t0 = datetime.datetime(2024, 3, 1)
    rows = [(step * 1000 + i, t0, t0, "en", "a", t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, FEED_POSTS).coalesce(1).write.mode("append").parquet(folder)


def _leaderboard_run(spark, feed, root, transport):
    publisher = trending.LeaderboardPublisher(f"{root}/snapshots", transport, show=False)
    rows = trending.hashtag_rows(trending.read_post_stream(spark, feed, max_files_per_trigger=1))
    run_to_end(trending.start_leaderboard(rows, "hashtag", f"{root}/checkpoint", publisher, available_now=True))
    return [(r.hashtag, r["count"]) for r in
            trending.latest_snapshot(spark, f"{root}/snapshots").orderBy("rank").collect()]


def test_trending_steps_with_restarts(spark):
    root = tempfile.mkdtemp(prefix="trend-")
    feed = os.path.join(root, "feed")
    sent = tempfile.mkdtemp(prefix="bodies-")
    recorder = Recorder(sent)
    _write_posts(spark, feed, 1, ["#a"] * 11 + ["#b"] * 10)
    assert _leaderboard_run(spark, feed, root, recorder) == [("#a", 11)]
    _write_posts(spark, feed, 2, ["#b #b #A x#a"])
    assert _leaderboard_run(spark, feed, root, recorder) == [("#b", 12), ("#a", 11)]
    before = len(recorder.bodies())
    assert _leaderboard_run(spark, feed, root, recorder) == [("#b", 12), ("#a", 11)]
    assert len(recorder.bodies()) == before, "an idle run posts nothing"
    _write_posts(spark, feed, 4, ["#a no tags"])
    assert _leaderboard_run(spark, feed, root, recorder) == [("#a", 12), ("#b", 12)]
    assert recorder.bodies()[-1] == '[{"Hashtag":"#a","Count":12},{"Hashtag":"#b","Count":12}]'


def test_failed_post_fails_the_batch(spark):
    root = tempfile.mkdtemp(prefix="trend-")
    feed = os.path.join(root, "feed")
    _write_posts(spark, feed, 1, ["#a"] * 12)

    def refuse(url, body, headers):
        return 503

    try:
        _leaderboard_run(spark, feed, root, refuse)
    except Exception as err:
        assert "503" in str(err)
    else:
        raise AssertionError("a 503 reply must fail the micro-batch")


def test_routes_try_every_sink(spark):
    rows = [(1, "Error"), (2, "Information"), (3, "Debug")]
    df = spark.createDataFrame(rows, "event_id long, level string")
    got = {}

    def keep(name):
        def sink(frame, _route):
            got[name] = sorted(r.event_id for r in frame.collect())
        return sink

    def broken(frame, _route):
        raise OSError("disk full")

    routes = [route_sinks.Route("server", "Warning", broken), route_sinks.Route("archive", "Information", keep("a")),
              route_sinks.Route("alerts", "Error", keep("e"))]
    try:
        route_sinks.route_events(df, routes)
    except route_sinks.RouteErrors as err:
        assert list(err.errors) == ["server"]
    else:
        raise AssertionError("the failing route must be reported")
    assert got == {"a": [1, 2], "e": [1]}


def test_windows_close_only_after_watermark(spark):
    root = tempfile.mkdtemp(prefix="win-")
    feed = os.path.join(root, "feed")
    t0 = datetime.datetime(2024, 3, 1, 10, 10)
    first = [(1, t0, t0, "en", "a", "#x #x #y")]
    spark.createDataFrame(first, FEED_POSTS).write.mode("append").parquet(feed)
    late = t0 + datetime.timedelta(hours=5)
    second = [(2, late, late, "en", "a", "#z"), (3, t0, late, "en", "a", "#late")]
    spark.createDataFrame(second, FEED_POSTS).write.mode("append").parquet(feed)
    posts = trending.read_post_stream(spark, feed, max_files_per_trigger=1)
    with ProgressTotals(spark) as progress:
        query = run_to_end(windows.start_windowed(posts, f"{root}/out", f"{root}/cp", "1 hour", None, "2 hours", 10,
                                                  available_now=True))
        totals = progress.of(query)
    closed = spark.read.parquet(f"{root}/out").collect() if os.path.exists(f"{root}/out") else []
    got = sorted((r.window_start, r.hashtag, r["count"]) for r in closed)
    assert got == [(datetime.datetime(2024, 3, 1, 10), "#x", 2), (datetime.datetime(2024, 3, 1, 10), "#y", 1)]
    assert (totals[f"{windows.LATE_METRICS}.late"], totals[f"{windows.LATE_METRICS}.seen"], totals[DROPPED]) == (1, 3, 0)


def test_late_posts_are_counted_over_all_batches(spark, tmp_path):
    """More micro-batches than a query remembers, each with one late post made up for the test."""
    remembered = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    t0 = datetime.datetime(2024, 3, 1)
    rows = [(i, t0 - datetime.timedelta(hours=3), t0, "en", "a", "#late") for i in range(6)]
    spark.createDataFrame(rows, FEED_POSTS).repartition(6, "post_id").write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/feed")
    posts = windows.on_time(trending.read_post_stream(spark, f"{tmp_path}/feed", max_files_per_trigger=1))
    with ProgressTotals(spark) as progress:
        query = run_to_end(start(posts.writeStream.format("noop"), f"{tmp_path}/cp", available_now=True))
        totals = progress.of(query)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", remembered)
    assert len(query.recentProgress) < 6 and totals[f"{windows.LATE_METRICS}.late"] == 6


def test_a_later_file_without_a_column_fails_the_stream(spark, tmp_path):
    t0 = datetime.datetime(2024, 3, 1)
    posts = spark.createDataFrame([(1, t0, t0, None, "a", "#x")], FEED_POSTS)
    posts.write.parquet(f"{tmp_path}/feed")
    posts.drop("text").write.mode("append").parquet(f"{tmp_path}/feed")
    read = trending.read_post_stream(spark, f"{tmp_path}/feed")
    with pytest.raises(Exception, match="no value of text in a row of .*feed"):
        run_to_end(start(read.writeStream.format("parquet").option("path", f"{tmp_path}/out"), f"{tmp_path}/cp", available_now=True))


def test_live_level_follows_changes(spark):
    root = tempfile.mkdtemp(prefix="live-")
    changes = os.path.join(root, "changes")
    t0 = datetime.datetime(2024, 3, 1)
    spark.createDataFrame([(t0, "Warning", None)], "changed_at timestamp, min_level string, changed_by string") \
        .write.parquet(changes)
    events_df = spark.createDataFrame(
        [(1, t0, "Information"), (2, t0, "Error"), (3, t0 - datetime.timedelta(days=1), "Information")],
        "event_id long, ts timestamp, level string",
    )
    running = logs.LiveLevelFilter(changes, f"{root}/out")
    running(events_df, 0)
    kept = sorted(r.event_id for r in spark.read.parquet(f"{root}/out").collect())
    assert kept == [2, 3]
    # Between two micro-batches the level is lowered; the running filter must see it.
    t1 = t0 + datetime.timedelta(hours=1)
    spark.createDataFrame([(t1, "Debug", None)], "changed_at timestamp, min_level string, changed_by string") \
        .write.mode("append").parquet(changes)
    later = spark.createDataFrame([(4, t1, "Debug"), (5, t0, "Information"), (6, t1, "Verbose")], events_df.schema)
    running(later, 1)
    assert sorted(r.event_id for r in spark.read.parquet(f"{root}/out").collect()) == [2, 3, 4]


def test_incremental_leaderboard_equals_batch_answer(spark):
    import random

    from trendlog.operators import text as text_ops

    rng = random.Random(7)
    root = tempfile.mkdtemp(prefix="trend-")
    feed = os.path.join(root, "feed")
    vocabulary = [f"#t{i}" for i in range(30)]
    everything = []
    for step in range(6):
        weights = [rng.random() ** 3 for _ in vocabulary]
        posts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 6))) for _ in range(80)]
        everything += posts
        _write_posts(spark, feed, step, posts)
    snapshots = []

    def keep(url, body, headers):
        snapshots.append(body.decode("utf-8"))
        return 200

    got = _leaderboard_run(spark, feed, root, keep)
    table = spark.createDataFrame([(p,) for p in everything], "text string")
    want = [(r.hashtag, r["count"]) for r in
            text_ops.leaderboard(text_ops.hashtag_counts(table)).orderBy("rank").collect()]
    assert got == want and len(snapshots) == 6


def test_running_totals_continue_after_a_stop_between_files(spark):
    data = tempfile.mkdtemp(prefix="feed-")
    root = tempfile.mkdtemp(prefix="totals-")
    _write_posts(spark, f"{data}/feed_posts.parquet", 1, ["#a #b", "#a"])
    first = streams.running_totals(spark, data, root, runs=1).collect()
    assert {r.hashtag: r["count"] for r in first} == {"#a": 2, "#b": 1}
    _write_posts(spark, f"{data}/feed_posts.parquet", 2, ["#a #c"])
    second = streams.running_totals(spark, data, root, runs=2).collect()
    assert {r.hashtag: r["count"] for r in second} == {"#a": 3, "#b": 1, "#c": 1}


def _write_events(spark, folder, ids):
    t0 = datetime.datetime(2024, 3, 1)
    made = {"event_id": None, "ts": t0, "level": "Error", "message_template": "made up", "properties_json": "{}"}
    rows = [tuple({**made, "event_id": i}.get(name) for name in LOG_EVENTS.names) for i in ids]
    spark.createDataFrame(rows, LOG_EVENTS).coalesce(1).write.mode("append").parquet(folder)


def test_copies_in_later_batches_are_dropped(spark):
    root = tempfile.mkdtemp(prefix="dedupe-")
    _write_events(spark, f"{root}/in", [1, 2, 2])
    _write_events(spark, f"{root}/in", [2, 3])
    unique = logs.dedupe_stream(logs.read_event_stream(spark, f"{root}/in", max_files_per_trigger=1))
    query = run_to_end(start(unique.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/cp", available_now=True))
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 2
    assert sorted(r.event_id for r in spark.read.parquet(f"{root}/out").collect()) == [1, 2, 3]


def test_refused_log_batch_is_sent_again_unchanged(spark):
    root = tempfile.mkdtemp(prefix="ship-")
    sent = tempfile.mkdtemp(prefix="posts-")
    _write_events(spark, f"{root}/in", range(1500))

    def server(status):
        def reply(url, body, headers):
            handle, _ = tempfile.mkstemp(dir=sent, prefix=f"{status}-")
            with os.fdopen(handle, "w", encoding="utf-8") as out:
                json.dump([headers, body.decode("utf-8")], out)
            return status
        return reply

    def ship(status):
        handler = logs.LogServerBatches(f"{root}/out", "http://log.example", server(status), api_key="made-up key")
        events = logs.read_event_stream(spark, f"{root}/in")
        run_to_end(start(events.writeStream.foreachBatch(handler), f"{root}/cp", available_now=True))

    try:
        ship(503)
    except Exception as err:
        assert "503" in str(err)
    else:
        raise AssertionError("a refused batch must fail the micro-batch")
    ship(202)
    posts = {202: {}, 503: {}}
    for name in os.listdir(sent):
        headers, body = json.load(open(os.path.join(sent, name), encoding="utf-8"))
        assert headers[http.API_KEY_HEADER] == "made-up key"
        posts[int(name[:3])][headers[http.BATCH_KEY_HEADER]] = body
    assert sorted(len(json.loads(b)["Events"]) for b in posts[202].values()) == [500, 1000]
    assert posts[503] and posts[503].items() <= posts[202].items()


def test_delivered_ids_are_read_from_the_posted_bodies(spark, tmp_path, monkeypatch):
    """Events are put into batches once. Made-up events: one comes twice, one has no time and so no JSON, one is too large."""
    t0, plans, write = datetime.datetime(2024, 3, 1), {}, logs.write_batch
    times = [(1, t0), (2, t0), (2, t0), (3, None), (4, t0)]
    events = [(i, ts, "Warning", "x" * 9000 if i == 4 else "made up", None, None, None) for i, ts in times]

    def recording(df, root, batch_id):
        plans[os.path.basename(root)] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, root, batch_id)

    monkeypatch.setattr(logs, "write_batch", recording)
    logs.LogServerBatches(str(tmp_path), "u", http.accept_all)(spark.createDataFrame(events, LOG_EVENTS), 0)
    delivered = spark.read.parquet(f"{tmp_path}/delivered")
    assert sorted(r.event_id for r in delivered.collect()) == [1, 2, 2]
    assert delivered.columns[:3] == ["event_id", "bucket_start", "batch_no"]
    assert "Window" in plans["bodies"] and "Window" not in plans["delivered"]
