"""Odd property texts, refused deliveries, rare hashtags and feeds of another layout."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from trendlog.operators import delivery, events, heavy_hitters, ranking
from trendlog.operators.templates import render_messages
from trendlog.plans import streams, telemetry
from trendlog.sinks import http

# Property texts made up for these tests, and whether each is one JSON object with usable keys.
TEXTS = {
    '{"a":1}': True,
    '{"a":1,"a":2}': True,
    "{}": True,
    None: True,
    '{"a":1} x': False,
    '{"a":1},{"b":2}': False,
    '{"a":1}] }': False,
    '{"a":1': False,
    '{" ":1}': False,
    "{'a':1}": False,
    "[1]": False,
    "": False,
}


@pytest.fixture(scope="module")
def odd_events(spark):
    rows = [(i, "Error", "t", text, "[]") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "event_id long, level string, message_template string, properties_json string, scopes_json string")


def test_ingestion_takes_whole_objects_only(odd_events):
    got = {r["properties_json"]: r["valid"] for r in events.validate_events(odd_events).collect()}
    assert got == TEXTS


@pytest.mark.parametrize("change", [
    lambda df: events.enrich_events(df, {"E": "prod"}),
    lambda df: events.edit_properties(df, {"E": "prod"}),
    lambda df: events.enrich_scoped(df.withColumn("scopes_json", F.lit('[{"E":"prod"},null,3]'))),
])
def test_enrichment_keeps_text_it_cannot_read(odd_events, change):
    got = {r["event_id"]: r["properties_json"] for r in change(odd_events).collect()}
    for i, text in enumerate(TEXTS):
        if text in ('{"a":1}', "{}", None, '{" ":1}'):
            assert json.loads(got[i]) == json.loads(text or "{}") | {"E": "prod"}
        elif text in ('{"a":1,"a":2}', '{"a":1', "{'a':1}", "[1]", ""):
            assert got[i] == text
        else:
            assert '"a":1' in got[i]


def test_scopes_that_cannot_be_read_add_nothing(odd_events):
    scoped = odd_events.where(F.col("properties_json") == F.lit('{"a":1}')).withColumn("scopes_json", F.lit('[{"x":1,"x":2}]'))
    assert [r["properties_json"] for r in events.enrich_scoped(scoped).collect()] == ['{"a":1}']


def test_node_context_keeps_text_it_cannot_read(spark, odd_events):
    nodes = spark.createDataFrame([("n", "r", "z")], "node string, rack string, zone string")
    got = {r["event_id"]: r["properties_json"] for r in events.enrich_node_context(odd_events, nodes).collect()}
    assert [got[i] for i, text in enumerate(TEXTS) if text == '{"a":1'] == ['{"a":1'] and len(got) == len(TEXTS)


def test_frequent_items_stay_within_their_bound(spark):
    rare = spark.range(150_000).select(F.concat(F.lit("#rare"), "id").alias("tag"))
    common = spark.range(30).select(F.explode(F.sequence(F.lit(1), 200 + 50 * F.col("id"))), F.concat(F.lit("#top"), "id").alias("tag"))
    tags = rare.unionByName(common.select("tag")).repartition(7)
    true = Counter({f"#top{i}": 200 + 50 * i for i in range(30)})
    n = 150_000 + sum(true.values())
    got = {r["item"]: r["estimate"] for r in heavy_hitters.frequent_items(tags, "tag").collect()}
    assert {tag for tag, count in true.items() if count > n / 1000} <= set(got)
    assert all(true.get(tag, 1) <= estimate <= true.get(tag, 1) + n / 1000 for tag, estimate in got.items())
    assert heavy_hitters.frequent_items(tags.limit(0), "tag").isEmpty()


def test_top_of_groups_is_cut_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), "id")
    top = ranking.top_k_per_group(df, ["g"], [F.col("id").desc()], 2)
    assert sorted(map(tuple, top.collect())) == [(0, 996, 2), (0, 999, 1), (1, 994, 2), (1, 997, 1), (2, 995, 2), (2, 998, 1)]
    plan = top._jdf.queryExecution().toString()
    assert plan.count("WindowGroupLimit") >= 2


def _recorder(folder: Path, status: int):
    """A transport that writes what it is given to ``folder`` and answers ``status``."""
    def post(url: str, body: bytes, headers: dict) -> int:
        Path(folder, uuid.uuid4().hex).write_text(json.dumps([headers, body.decode()]))
        return status

    return post


def _recorded(folder: Path) -> list:
    return sorted((json.loads(f.read_text()) for f in folder.iterdir()), key=lambda x: x[0][http.BATCH_KEY_HEADER])


def test_refused_batch_is_sent_again_under_the_same_key(spark, tmp_path):
    rows = spark.range(5).select(F.col("id").alias("event_id"), F.timestamp_seconds(F.lit(10)).alias("ts"), F.lit("{}").alias("json"))
    bodies = delivery.batch_bodies(delivery.assign_batches(rows, 10))
    refused, accepted = tmp_path / "refused", tmp_path / "accepted"
    refused.mkdir(), accepted.mkdir()
    with pytest.raises(Exception, match="answered 503"):
        http.deliver_and_record(bodies, "u", str(tmp_path / "r1"), _recorder(refused, 503), "made-up-key")
    receipts = http.deliver_and_record(bodies, "u", str(tmp_path / "r2"), _recorder(accepted, 202), "made-up-key")
    assert receipts.count() == 1
    assert _recorded(refused)[0] == _recorded(accepted)[0]
    assert _recorded(accepted)[0][0][http.API_KEY_HEADER] == "made-up-key"


def test_reducer_report_is_delivered(spark, small_dir, tmp_path):
    events = telemetry.reducer_telemetry_report(spark, small_dir, _recorder(tmp_path, 202))
    sent = [e for _headers, body in _recorded(tmp_path) for e in json.loads(body)["Events"]]
    assert Counter(e["MessageTemplate"] for e in sent) == Counter(r["message_template"] for r in events.collect())
    assert all(len(json.loads(body)["Events"]) <= 1000 for _headers, body in _recorded(tmp_path))


def test_feed_without_its_text_column_is_refused(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/feed_posts.parquet").drop("text").write.parquet(str(tmp_path / "feed_posts.parquet"))
    with pytest.raises(ValueError, match="no column text"):
        streams.read_post_stream(spark, str(tmp_path))


@pytest.mark.parametrize("hole, value, text", [
    ("{v}", [1, [2, "a"]], '[1, [2, "a"]]'),
    ("{v:l}", [1, [2, "a"]], "[1, [2, a]]"),
    ("{v}", {"_typeTag": "User", "id": 7, "tags": ["x", None]}, 'User { id: 7, tags: ["x", null] }'),
    ("{v}", {"k": {"_typeTag": "P", "on": True}}, '[("k": P { on: true })]'),
    ("{v:l}", {"k": {"m": ["q"]}}, '[("k": [("m": ["q"])])]'),
    ("{v,12}", [[1.5]], "     [[1.5]]"),
    ("{v}", [1, "a"], '[1, "a"]'),
])
def test_nested_values_in_messages(spark, hole, value, text):
    df = spark.createDataFrame([(f"is {hole}.", json.dumps({"v": value, "w": 1}))], "message_template string, properties_json string")
    assert render_messages(df).first()["message"] == f"is {text}."


def test_very_deep_values_do_not_stop_rendering(spark):
    deep = json.dumps({"v": 1})[:-2] + "[" * 600 + "]" * 600 + "}"
    df = spark.createDataFrame([("{v}", deep)], "message_template string, properties_json string")
    assert render_messages(df).first()["message"]
