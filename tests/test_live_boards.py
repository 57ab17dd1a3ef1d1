"""Leaderboards of fixed size, a replayed feed and live visits, over streams that the tests make up."""

from __future__ import annotations

import datetime
import random
import tempfile
from collections import Counter

from trendlog.sources.tables import CLICK_EVENTS, FEED_POSTS
from trendlog.streaming import replay, trending, visits
from trendlog.streaming.runner import run_to_end, start

T0 = datetime.datetime(2024, 3, 1)


def test_bounded_leaderboard_holds_its_error_after_every_batch_and_restart(spark):
    """Far more hashtags than the summary tracks, a third of them the same, in several files and runs."""
    root, rng, exact = tempfile.mkdtemp(prefix="bounded-"), random.Random(5), Counter()
    for run in range(4):
        tags = ["#hot"] * 9000 + rng.choices([f"#t{i}" for i in range(30)], range(1, 31), k=9000) + [f"#once{run}-{i}" for i in range(9000)]
        rng.shuffle(tags)
        rows = [(i, T0, T0, None, "a", " ".join(tags[i:i + 9])) for i in range(0, len(tags), 9)]
        spark.createDataFrame(rows, FEED_POSTS).repartition(2).write.mode("append").parquet(f"{root}/feed")
        exact.update(tags)
        publisher = trending.LeaderboardPublisher(f"{root}/snapshots", show=False, changes_only=False)
        posts = trending.hashtag_rows(trending.read_post_stream(spark, f"{root}/feed", max_files_per_trigger=1))
        run_to_end(trending.start_bounded_leaderboard(posts, "hashtag", f"{root}/checkpoint", publisher, available_now=True))
        got = trending.latest_snapshot(spark, f"{root}/snapshots").orderBy("rank").collect()
        slack, tenth = 0.001 * exact.total(), exact.most_common(10)[-1][1]
        assert len(got) == 10 and [r["rank"] for r in got] == list(range(1, 11))
        assert all(exact[r["hashtag"]] <= r["count"] <= exact[r["hashtag"]] + slack for r in got)
        assert [(-r["count"], r["hashtag"]) for r in got] == sorted((-r["count"], r["hashtag"]) for r in got)
        assert {t for t, n in exact.items() if n > tenth + slack} <= {r["hashtag"] for r in got}
        assert all(exact[r["hashtag"]] >= tenth - slack for r in got)
    assert len(trending.stored_batches(spark, f"{root}/snapshots")) >= 8


def boards_of(posts):
    totals, want, hours = Counter(), set(), {}
    for at, text in posts:
        hours.setdefault(at.replace(minute=0, second=0, microsecond=0), []).extend(t for t in text.split() if t[0] == "#")
    for hour in sorted(hours):
        totals.update(hours[hour])
        best = sorted((-n, t) for t, n in totals.items() if n > 10)[:10]
        want |= {(hour, t, -n, rank) for rank, (n, t) in enumerate(best, 1)}
    return want


def test_replay_of_a_shuffled_feed_resumes_where_it_was_stopped(spark):
    """A hashtag in a third of the posts, hours without posts or hashtags, and files in no order."""
    rng, root = random.Random(8), tempfile.mkdtemp(prefix="replay-")
    posts = [(T0 + datetime.timedelta(seconds=rng.randrange(40 * 3600)), " ".join(rng.choices([f"#t{i}" for i in range(20)], k=2)) + " #hot" * (i % 3 == 0))
             for i in range(400)]
    posts += [(T0 + datetime.timedelta(hours=60), "no tags"), (T0 + datetime.timedelta(hours=61), "#new " * 99), (T0 + datetime.timedelta(hours=62), "#hot")] + posts[:40]
    rng.shuffle(posts)
    feed = spark.createDataFrame(posts, "arrived_at timestamp, text string").repartition(5)
    query, finished = replay.start_replay(feed, root, hours=7)
    while not query.lastProgress or query.lastProgress["batchId"] < 1:
        query.awaitTermination(0.05)
    query.stop()
    assert not finished.is_set()
    replay.run_replay(replay.start_replay(feed, root, hours=7))
    got = [tuple(r) for r in replay.hourly_leaderboards(spark, root).collect()]
    assert set(got) == boards_of(posts) and len(got) == len(set(got))


def test_replay_of_no_posts(spark):
    root = tempfile.mkdtemp(prefix="replay-")
    replay.run_replay(replay.start_replay(spark.createDataFrame([], "arrived_at timestamp, text string"), root))
    assert replay.hourly_leaderboards(spark, root).collect() == []


def visits_by_hand(events):
    found = set()
    for user in {u for _, t, u, _ in events if u is not None and t}:
        own = sorted((t, e, kind or "") for e, t, u, kind in events if u == user and t)
        group = own[:1]
        for click in own[1:] + [(datetime.datetime.max, 0, "")]:
            if click[0] - group[-1][0] > datetime.timedelta(minutes=30):
                found.add((user, group[0][0], group[-1][0], len({e for _, e, _ in group}), any(k == "purchase" for *_, k in group)))
                group = []
            group.append(click)
    return found


def test_visits_are_right_after_every_batch_and_restart(spark):
    """Late clicks that join visits, pauses of exactly 30 minutes, copies, and one user with half of all clicks."""
    root, rng, seen = tempfile.mkdtemp(prefix="visits-"), random.Random(6), []
    for run in range(3):
        new = [(rng.randrange(400), T0 + datetime.timedelta(minutes=10 * rng.randrange(150), microseconds=rng.choice([0, 0, 1])),
                rng.choice([1, 1, 1, 2, 3, 4 + run, None]), rng.choice(["purchase", "view", "Purchase", "click", None])) for _ in range(60)]
        seen += new + seen[:9] + [(1, None, 1, "purchase")]
        spark.createDataFrame(new + seen[:9], CLICK_EVENTS).coalesce(1).write.mode("append").parquet(f"{root}/in")
        clicks = spark.readStream.schema(CLICK_EVENTS).parquet(f"{root}/in")
        run_to_end(start(clicks.writeStream.foreachBatch(visits.VisitTable(root)), f"{root}/checkpoint", available_now=True))
        got = [tuple(r) for r in visits.current_visits(spark, root).collect()]
        assert set(got) == visits_by_hand(seen) and len(got) == len(set(got))
