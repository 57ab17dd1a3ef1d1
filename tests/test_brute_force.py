"""Jobs whose results SQL cannot state, checked row by row against plain Python.

Each test reads the same table with DuckDB, applies the rule in
``plain_rules`` (or an obvious loop) and compares with the Spark job.
"""

from __future__ import annotations

import collections
import datetime
import json
import math
import os
import re

import pytest

import plain_rules as R
from conftest import data_root, duck
from trendlog.plans import calls, capture, delivery, events, streams, templates

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return os.path.join(data_root(), folder)


def _rows(folder, sql):
    return duck(_dir(folder)).execute(sql).fetchall()


def _props(text_):
    return None if text_ is None else json.loads(text_)


def _value_key(value) -> str:
    """A text form of a JSON value where number spelling does not matter."""
    return json.dumps(json.loads(json.dumps(value), parse_int=float, parse_float=float), sort_keys=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bind_events(spark, folder):
    got = {r.event_id: json.loads(r.properties_json) for r in templates.bind_events(spark, _dir(folder)).collect()}
    want = {cid: R.bind(t, a) for cid, t, a in _rows(folder, "SELECT call_id, message_template, args_json FROM log_calls")
            if t is not None}
    assert got.keys() == want.keys()
    assert [k for k in want if not R.same_json(got[k], want[k])] == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_log_call_processing(spark, folder):
    got = {r.event_id: json.loads(r.properties_json) for r in calls.log_call_processing(spark, _dir(folder)).collect()}
    want = {}
    for cid, lv, logger, t, a in _rows(folder, "SELECT call_id, level, logger, message_template, args_json FROM log_calls"):
        if t is None or lv not in ("Information", "Warning", "Error", "Fatal"):
            continue
        p = R.bind(t, a)
        if logger is not None and "SourceContext" not in p:
            p["SourceContext"] = logger
        want[cid] = p
    assert got.keys() == want.keys()
    assert [k for k in want if not R.same_json(got[k], want[k])] == []


EVENT_RULES = {
    "enrich_events": lambda p, s, n: R.add_absent(R.props_of(p), {"Environment": "prod", "SourceContext": "unknown"}),
    "edit_properties": lambda p, s, n: {**{k: v for k, v in R.props_of(p).items() if k != "ThreadId"},
                                        "Environment": "prod"},
    "enrich_scoped": lambda p, s, n: R.scoped(p, s),
    "limit_property_depth": lambda p, s, n: None if p is None else {k: R.cap_depth(v, 1, 10)
                                                                     for k, v in json.loads(p).items()},
    "enrich_node_context": lambda p, s, n: (
        R.add_absent(R.props_of(p), n[R.props_of(p)["node"]])
        if isinstance(R.props_of(p).get("node"), str) and R.props_of(p)["node"] in n else R.props_of(p)
    ),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(EVENT_RULES))
def test_property_rewrites(spark, folder, name):
    nodes = {n: {"rack": r, "zone": z} for n, r, z in _rows(folder, "SELECT node, rack, zone FROM cluster_nodes")}
    got = collections.Counter()
    for r in getattr(events, name)(spark, _dir(folder)).collect():
        got[(r.event_id, _value_key(_props(r.properties_json)))] += 1
    want = collections.Counter()
    for e, p, s in _rows(folder, "SELECT event_id, properties_json, scopes_json FROM log_events"):
        want[(e, _value_key(EVENT_RULES[name](p, s, nodes)))] += 1
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_reasons(spark, folder):
    def reason(level, template, props, scopes):
        if level not in R.LEVELS:
            return "bad_level"
        if template is None:
            return "bad_template"
        if props is not None:
            try:
                p = json.loads(props)
            except ValueError:
                return "bad_properties"
            if not isinstance(p, dict) or any(k.strip(" ") == "" for k in p):
                return "bad_properties"
        if scopes is not None:
            try:
                s = json.loads(scopes)
            except ValueError:
                return "bad_scopes"
            if not isinstance(s, list) or not all(isinstance(x, dict) for x in s):
                return "bad_scopes"
        return None

    rows = _rows(folder, "SELECT event_id, level, message_template, properties_json, scopes_json FROM log_events")
    want = collections.Counter((e, reason(lv, t, p, s) is None, reason(lv, t, p, s)) for e, lv, t, p, s in rows)
    got = collections.Counter((r.event_id, r.valid, r.reason) for r in events.ingest_log_events(spark, _dir(folder)).collect())
    assert got == want


def _capture_expected(row, redacted):
    rid, user, blob, nested, tags, attrs, amount, day, seen, ratio, flag, status = row
    if redacted:
        user = None if user is None else {"_typeTag": "User", "userName": user["userName"]}
        nested = None if nested is None else [None if x is None else [None] * len(x) for x in nested]
        if blob is not None and len(blob) > 1024:
            blob = "".join(f"{b:02X}" for b in blob[:16]) + f"... ({len(blob)} bytes)"
        else:
            blob = R.b64(blob)
    else:
        user = None if user is None else dict(user)
        blob = R.b64(blob)
    seen_text = seen.astimezone(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f") + "+0000"
    return {
        "app_user": user, "blob": blob, "nested": nested, "tags": tags,
        "attrs": None if attrs is None else dict(attrs),
        "amount": None if amount is None else f"{amount:.2f}", "happened_on": day.isoformat(),
        "seen_at": seen_text, "ratio": "NaN" if math.isnan(ratio) else ratio, "flag": flag, "status": status,
    }


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,redacted", [(capture.capture_properties, False),
                                          (capture.capture_records_to_events, True)])
def test_capture(spark, folder, job, redacted):
    rows = _rows(folder, "SELECT record_id, app_user, blob, nested, tags, attrs, amount, happened_on, seen_at, "
                         "ratio, flag, status FROM capture_records")
    want = {r[0]: _capture_expected(r, redacted) for r in rows}
    got = {r.record_id: json.loads(r.properties_json) for r in job(spark, _dir(folder)).collect()}
    assert got.keys() == want.keys()
    assert [k for k in want if not R.same_json(got[k], want[k])] == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_policies(spark, folder):
    rows = {r[0]: r for r in _rows(folder, "SELECT record_id, app_user, blob, nested FROM capture_records")}
    for r in capture.redact_structs(spark, _dir(folder)).collect():
        user = rows[r.record_id][1]
        assert (r.app_user is None) == (user is None)
        if user is not None:
            assert r.app_user.asDict() == {"_typeTag": "User", "userName": user["userName"]}
    for r in capture.limit_depth(spark, _dir(folder)).collect():
        nested = rows[r.record_id][3]
        want = None if nested is None else [None if x is None else [None] * len(x) for x in nested]
        assert r.nested == want
    for r in capture.summarize_binary(spark, _dir(folder)).collect():
        blob = rows[r.record_id][2]
        if blob is None:
            assert (r.kept, r.summary) == (None, None)
        elif len(blob) > 1024:
            assert r.kept is None and r.summary == blob[:16].hex().upper() + f"... ({len(blob)} bytes)"
        else:
            assert bytes(r.kept) == blob and r.summary is None


STRING = re.compile(r'"(?:[^"\\]|\\.)*"')


def _sorted_deep(value):
    if isinstance(value, dict):
        return {k: _sorted_deep(value[k]) for k in sorted(value)}
    if isinstance(value, list):
        return [_sorted_deep(v) for v in value]
    return value


def _pairs_sorted(pairs):
    keys = [k for k, _ in pairs]
    assert keys == sorted(keys), keys
    return dict(pairs)


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_export_text(spark, folder):
    rows = _rows(folder, "SELECT event_id, ts, level, message_template, exception, properties_json FROM log_events")
    want = collections.Counter()
    for e, ts, lv, t, exc, p in rows:
        utc = ts.astimezone(datetime.timezone.utc)
        head = {"Timestamp": utc.strftime("%Y-%m-%dT%H:%M:%S.") + f"{utc.microsecond // 1000:03d}+0000",
                "Level": lv, "MessageTemplate": t}
        if exc is not None:
            head["Exception"] = exc
        props = _sorted_deep(json.loads(p, parse_float=str, parse_int=str)) if p is not None else {}
        if props:
            head["Properties"] = props
        want[(e, json.dumps(head, sort_keys=False))] += 1
    got = collections.Counter()
    for r in delivery.to_json_events(spark, _dir(folder)).collect():
        body = r.json
        # Compact: no whitespace outside string literals.
        assert not re.search(r"\s", STRING.sub("", body))
        # Escapes: only control characters as \u00xx, lower-case hex.
        for code in re.findall(r"\\u([0-9a-fA-F]{4})", body):
            assert int(code, 16) < 0x20 and code == code.lower() and chr(int(code, 16)) not in "\b\f\n\r\t"
        top = json.loads(body, object_pairs_hook=list)
        assert [k for k, _ in top] == [k for k in ("Timestamp", "Level", "MessageTemplate", "Exception", "Properties")
                                       if k in dict(top)]
        value = json.loads(body, parse_float=str, parse_int=str,
                           object_pairs_hook=lambda pairs: _pairs_sorted(pairs) if pairs and pairs[0][0] != "Timestamp"
                           else dict(pairs))
        got[(r.event_id, json.dumps(value, sort_keys=False))] += 1
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_oversize_sizes(spark, folder):
    sizes = {r.event_id: len(r.json.encode("utf-8")) for r in delivery.to_json_events(spark, _dir(folder)).collect()}
    for r in delivery.split_oversize(spark, _dir(folder)).collect():
        assert r.json_bytes == sizes[r.event_id] and r.kept == (r.json_bytes <= 8192)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_server_batches_hold_every_kept_event_once(spark, folder):
    batches = delivery.log_server_delivery(spark, _dir(folder)).collect()
    kept = sum(1 for r in delivery.split_oversize(spark, _dir(folder)).collect() if r.kept)
    assert sum(b.n_events for b in batches) == kept
    assert all(1 <= b.n_events <= 1000 for b in batches)
    receipts = delivery.deliver_log_batches(spark, _dir(folder)).collect()
    assert sum(r.n_events for r in receipts) == len(_rows(folder, "SELECT 1 FROM log_events"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_templates(spark, folder):
    want = collections.Counter()
    for t, a in _rows(folder, "SELECT message_template, args_json FROM log_calls"):
        if t is None:
            continue
        names = [n for _, n in R.holes(t)]
        n_args = len(json.loads(a)) if a is not None else 0
        pos = R.positional(names)
        digit = any(re.fullmatch(r"[0-9]+", n) for n in names)
        other = any(not re.fullmatch(r"[0-9]+", n) for n in names)
        if names and n_args == 0:
            want[(t, "no_args")] += 1
        if n_args > 0 and names and n_args != len(names):
            want[(t, "count_mismatch")] += 1
        if pos and n_args > 0 and any(int(n) >= n_args for n in names):
            want[(t, "position_out_of_range")] += 1
        if digit and other:
            want[(t, "mixed_holes")] += 1
    got = {(r.message_template, r.issue): r.n_calls for r in templates.audit_templates(spark, _dir(folder)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_leaderboard_bounds(spark, folder):
    exact = {r.hashtag: r["count"] for r in streams.running_counts(spark, _dir(folder)).collect()}
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9] if len(exact) >= 10 else 0
    got = streams.approx_trending_hashtags(spark, _dir(folder)).collect()
    assert len(got) <= 10
    for r in got:
        assert exact[r.hashtag] <= r["count"] <= exact[r.hashtag] + 0.001 * total and r["count"] > 10
    shown = {r.hashtag for r in got}
    assert all(h in shown for h, c in exact.items() if c > tenth + 0.001 * total)


def test_payload_matches_leaderboard(spark):
    d = _dir("sf0.01")
    row = streams.push_leaderboard(spark, d).collect()[0]
    items = json.loads(row.payload)
    top = sorted(streams.trending_hashtags(spark, d).collect(), key=lambda r: r["rank"])
    assert items == [{"Hashtag": r.hashtag, "Count": r["count"]} for r in top] and row.n_items == len(top)
    assert [list(i) for i in items] == [["Hashtag", "Count"]] * len(items)


# Templates made only of text and plain named holes, where rendering has one obvious reading.
SIMPLE_TEMPLATE = re.compile(r"(?:[^{}]|\{[A-Za-z0-9_]+\})*")
SIMPLE_HOLE = re.compile(r"\{([A-Za-z0-9_]+)\}")


def _plain_value(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return '"' + v.replace('"', '\\"') + '"'
    return str(v)


def _simple_case(template, text_):
    """The properties of a row whose message has one obvious text, else None."""
    if template is None or not SIMPLE_TEMPLATE.fullmatch(template):
        return None
    pairs = json.loads(text_, object_pairs_hook=lambda p: p) if text_ is not None else []
    if not isinstance(pairs, list) or len({k for k, _ in pairs}) != len(pairs):
        return None
    props = dict(pairs)
    for name in SIMPLE_HOLE.findall(template):
        v = props.get(name)
        if name in props and not (v is None or isinstance(v, (bool, str))
                                  or (isinstance(v, int) and abs(v) < 2**63)):
            return None
    return props


@pytest.mark.parametrize("folder", FOLDERS)
def test_render_plain_holes(spark, folder):
    want = {}
    for event_id, template, text_ in _rows(folder, "SELECT event_id, message_template, properties_json FROM log_events"):
        props = _simple_case(template, text_)
        if props is not None:
            want[event_id] = SIMPLE_HOLE.sub(
                lambda m: _plain_value(props[m.group(1)]) if m.group(1) in props else m.group(0), template
            )
    assert len(want) > 100
    got = {r.event_id: r.message for r in templates.render_messages(spark, _dir(folder)).collect() if r.event_id in want}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_with_message_is_plain_json_plus_rendered_message(spark, folder):
    d = _dir(folder)

    def pairs(text_):
        return json.loads(text_, object_pairs_hook=lambda p: p, parse_float=str, parse_int=str)

    plain = {r.event_id: pairs(r.json) for r in delivery.to_json_events(spark, d).collect()}
    messages = {r.event_id: r.message for r in templates.render_messages(spark, d).collect()}
    with_message = {r.event_id: pairs(r.json) for r in delivery.to_json_with_message(spark, d).collect()}
    assert with_message.keys() == plain.keys()
    for event_id, got in with_message.items():
        assert got[3] == ("Message", messages[event_id])
        assert got[:3] + got[4:] == plain[event_id]


@pytest.mark.parametrize("folder", FOLDERS)
def test_console_lines_compose_time_level_and_message(spark, folder):
    d = _dir(folder)
    messages = {r.event_id: r.message for r in templates.render_messages(spark, d).collect()}
    rows = delivery.console_log_view(spark, d).collect()
    checked = 0
    for r in rows:
        if r.ts is None or r.level is None:
            continue
        stamp = r.ts.astimezone(datetime.timezone.utc) if r.ts.tzinfo else r.ts
        want = re.sub(r"\n\Z", "", f"{stamp:%Y-%m-%d %H:%M:%S} [{r.level}] {messages[r.event_id]}")
        assert r.line == want
        checked += 1
    assert checked > 0.9 * len(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_lines_compose_time_level_message_and_exception(spark, folder):
    d = _dir(folder)
    messages = {r.event_id: r.message for r in templates.render_messages(spark, d).collect()}
    exceptions = {row[0]: row[1] for row in _rows(folder, "SELECT event_id, exception FROM log_events")}
    rows = delivery.format_log_lines(spark, d).collect()
    stamps = {row[0]: (row[1], row[2]) for row in _rows(folder, "SELECT event_id, ts, level FROM log_events")}
    checked = 0
    for event_id, line in rows:
        ts, level = stamps[event_id]
        if ts is None or level is None:
            continue
        stamp = ts.astimezone(datetime.timezone.utc)
        head = f"{stamp:%Y-%m-%d %H:%M:%S}.{stamp.microsecond // 1000:03d} UTC [{level}] "
        want = re.sub(r"\n\Z", "", head + messages[event_id] + "\n" + (exceptions[event_id] or ""))
        assert line == want
        checked += 1
    assert checked > 0.9 * len(rows)


ENTRY_LINE = re.compile(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) UTC \[(Verbose|Debug|Information|Warning|Error|Fatal)\] (.*)",
                        re.DOTALL)


def _entry_start(line):
    m = ENTRY_LINE.fullmatch(line or "")
    if not m:
        return None
    try:
        ts = datetime.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None
    return ts, m.group(2), m.group(3)


def _parse_file(file_path, lines):
    entries, current, tail = [], None, []

    def close():
        if current is not None:
            while tail and tail[-1] == "":
                tail.pop()
            entries.append((*current, "\n".join(tail) if tail else None))

    for line_no, line in sorted(lines):
        start = _entry_start(line)
        if start:
            close()
            current, tail = (file_path, line_no, *start), []
        elif current is not None:
            tail.append(line)
    close()
    return entries
