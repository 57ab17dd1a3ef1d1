"""JSON values of any depth, broken texts and odd spellings, printed for exports and messages."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trendlog.functions import json as J
from trendlog.functions.templates import value_text
from trendlog.operators import events

DEPTH = 100_000
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(st.characters(exclude_categories=["Cs"])),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(st.characters(exclude_categories=["Cs"])), inner, max_size=4), max_leaves=20,
)


@settings(max_examples=200, deadline=None)
@given(VALUES, st.sampled_from([None, 1]), st.booleans())
def test_own_parser_reads_what_the_library_reads(value, indent, ascii_only):
    text = json.dumps(value, indent=indent, ensure_ascii=ascii_only)
    assert J._load_deep(text) == json.loads(text, parse_int=J.WrittenNumber, parse_float=J.WrittenNumber)
    assert json.loads(J.canonical_json_text(text)) == value


@pytest.mark.parametrize("text", ["", " ", "[", "]", "[1", "[1,]", "[,1]", "[1 2]", "{", '{"a"}', '{"a":}', '{"a":1,}', '{a:1}', "[}", '{"a":1]', "1 2", "[1]]", "[1],[2]",
                                  '"a', "nul", "[01]", '["\t"]', ":", ",", '{"a" "b"}', '{"a"::1}', '{1:2}'])
def test_broken_texts_stay_as_they_are(text):
    with pytest.raises(ValueError):
        J._load_deep(text)
    assert J.canonical_json_text(text) == text == J.limit_json_depth_text(text, 3)


def test_very_deep_values():
    lists, objects = "[" * DEPTH + "1.50" + "]" * DEPTH, '{"a":' * DEPTH + "null" + "}" * DEPTH
    assert J.canonical_json_text(lists) == lists and J.canonical_json_text(objects) == objects
    assert value_text(J.load_json(lists)) == lists
    assert value_text(J.load_json(objects)) == '[("a": ' * DEPTH + "null" + ")]" * DEPTH
    assert J.limit_json_depth_text(f'{{"x":{lists}}}', 2) == '{"x":[[null]]}'
    assert J.canonical_json_text(lists[:-1]) == lists[:-1]


def test_expanded_properties(spark):
    """Each property of made-up events as readable text."""
    rows = [
        (1, '{"b":"say \\"hi\\" \\\\ \\n","a":1.50,"n":null,"t":true,"a":-0}'), (1, '{"e":[],"l":[1,"a",[2,{"z":1e5,"b":"x"}]]}'),
        (2, '{"u":{"name":"x","_typeTag":"User","id":1},"v":{"_typeTag":"User"},"w":{"_typeTag":3,"q\\"":[]},"o":{}}'),
        (3, None), (4, "[1]"), (5, "broken {"), (6, "{}"), (7, '{"":"\\ud800","日本":"é"}'), (8, '{"deep":' + "[" * DEPTH + "]" * DEPTH + "}"),
    ]
    df = spark.createDataFrame(rows, "event_id long, properties_json string")
    got = {(r.event_id, r.name): r.value for r in events.expand_properties(df, ["event_id"]).collect()}
    assert got == {
        (1, "b"): '"say \\"hi\\" \\ \n"', (1, "a"): "-0", (1, "n"): "null", (1, "t"): "true", (1, "e"): "[]", (1, "l"): '[1, "a", [2, [("b": "x"), ("z": 1e5)]]]',
        (2, "u"): 'User { id: 1, name: "x" }', (2, "v"): "User {  }", (2, "w"): '[("_typeTag": 3), ("q\\"": [])]', (2, "o"): "[]",
        (7, ""): '"?"', (7, "日本"): '"é"', (8, "deep"): "[" * DEPTH + "]" * DEPTH,
    }
