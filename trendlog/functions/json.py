"""JSON helpers for log-event properties.

Properties travel as JSON text. Inside a job they are parsed once into a
``MAP<STRING, VARIANT>``: keys stay queryable with the built-in map
functions, a key holding JSON null stays distinct from an absent key, and
the map turns back into JSON with ``to_json``. Variants normalise number
spelling (``1.50`` prints as ``1.5``), which is harmless wherever properties
are compared as JSON values.

The exact export text (sorted keys at every depth, numbers spelled as they
came in, a fixed escape set) cannot be produced from a variant, so that one
step runs as an Arrow-batched pandas UDF. Its parser and printer keep what is open in a list of
their own, so values may be nested to any depth.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

PROPS_TYPE = "map<string,variant>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_props(text: Column | str) -> Column:
    """JSON object text as ``MAP<STRING, VARIANT>``.

    Null for null, for anything but an object, for text that breaks off, and for an object that
    repeats a key; no text makes the query fail.
    """
    return F.try_variant_get(F.try_parse_json(_col(text)), "$", PROPS_TYPE)


def _is_one_object(t: Column) -> Column:
    """True when the text is one object in braces and nothing after it; its values are not checked.

    Put in brackets, a single value makes an array of one, and of two with another value behind it;
    text that goes on after the object, or closes the bracket itself, fails one of the two.
    """
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2
    return F.coalesce(t.rlike(r"^\s*\{") & alone & followed, F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """True when ``text`` is one JSON object and nothing after it; repeated keys are allowed."""
    t = _col(text)
    keys = F.json_object_keys(t)
    strict = F.try_parse_json(t).isNotNull() | (F.size(F.array_distinct(keys)) < F.size(keys))
    return _is_one_object(t) & F.coalesce(strict, F.lit(False))


def props_or_empty(text: Column | str) -> Column:
    """As ``parse_props``, with a null column read as an empty object."""
    return F.coalesce(parse_props(text), F.create_map().cast(PROPS_TYPE))


def props_json(props: Column | str) -> Column:
    """A properties map back to JSON object text."""
    return F.to_json(_col(props))


def variant_of(value) -> Column:
    """A literal or column as a variant value."""
    c = value if isinstance(value, Column) else F.lit(value)
    return c.cast("variant")


def json_kind(v: Column) -> Column:
    """The JSON kind of a variant: array, boolean, null, number, object or string."""
    first = F.substring(F.to_json(v), 1, 1)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit("null"))
        .when(first == F.lit('"'), F.lit("string"))
        .when(first == F.lit("{"), F.lit("object"))
        .when(first == F.lit("["), F.lit("array"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def is_json_string(v: Column, value: str) -> Column:
    """True when variant ``v`` is the JSON string ``value`` exactly."""
    return (json_kind(v) == F.lit("string")) & (F.try_variant_get(v, "$", "string") == F.lit(value))


def without_blank_keys(text: Column | str) -> Column:
    """True when every key of a JSON object has a character other than a space."""
    return ~F.exists(F.json_object_keys(_col(text)), lambda k: F.trim(k) == F.lit(""))


def add_absent(props: Column, extra: Column) -> Column:
    """``props`` plus the entries of ``extra`` whose keys ``props`` lacks.

    A key already present keeps its value, JSON null included.
    """
    return F.map_concat(props, F.map_filter(extra, lambda k, _v: ~F.map_contains_key(props, k)))


def fixed_props(values: dict) -> Column:
    """A properties map of literal values."""
    if not values:
        return F.create_map().cast(PROPS_TYPE)
    parts = []
    for k, v in values.items():
        parts += [F.lit(k), variant_of(v)]
    return F.create_map(*parts)


# Control characters other than the five with short escapes, as \u00xx.
_SHORT_ESCAPES = {"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def json_string(text: Column | str) -> Column:
    """``text`` as a JSON string literal, escaping only quote, backslash and U+0000-U+001F.

    Built from nested ``replace`` calls so it stays a JVM expression.
    """
    raw = _col(text)
    c = F.replace(raw, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit('"'), F.lit('\\"'))
    for code in range(0x20):
        ch = chr(code)
        c = F.replace(c, F.lit(ch), F.lit(_SHORT_ESCAPES.get(ch, f"\\u{code:04x}")))
    # Most strings need no escape at all; skip the replace chain for them.
    needs_escape = raw.rlike(r'[\x00-\x1f"\\]')
    return F.concat(F.lit('"'), F.when(needs_escape, c).otherwise(raw), F.lit('"'))


class WrittenNumber(str):
    """A JSON number kept as the text it was written with."""


_NUMBERS = {"parse_int": WrittenNumber, "parse_float": WrittenNumber, "parse_constant": WrittenNumber}

# A bracket, comma or colon, a string, or a number or word.
_PIECE = re.compile(r'[ \t\n\r]*([\[\]{},:]|"(?:[^"\\]|\\.)*"|[^\[\]{},:" \t\n\r]+)', re.S)


def _load_deep(text: str):
    """Parse JSON with a stack of its own: what is open is a list of containers, not of calls."""
    root: list = []
    open_, keys, wants, at = [root], [None], "value", 0
    end = len(text.rstrip(" \t\n\r"))
    while at < end:
        piece = _PIECE.match(text, at, end)
        if not piece:
            raise ValueError(f"no JSON at {at}")
        at, token, inside = piece.end(), piece[1], open_[-1]
        if token in "]}" and wants in ("next", "first", "first key") and len(open_) > 1 and (token == "}") == isinstance(inside, dict):
            open_.pop(), keys.pop()
            wants = "next"
        elif token == "," and wants == "next" and inside is not root:
            wants = "key" if isinstance(inside, dict) else "value"
        elif token == ":" and wants == "colon":
            wants = "value"
        elif wants in ("key", "first key") and token[0] == '"':
            keys[-1], wants = json.loads(token), "colon"
        elif wants in ("value", "first") and token not in ("]", "}", ",", ":"):
            value = {} if token == "{" else [] if token == "[" else json.loads(token, **_NUMBERS)
            if isinstance(inside, dict):
                inside[keys[-1]] = value
            else:
                inside.append(value)
            wants = "next"
            if token in "{[":
                open_.append(value), keys.append(None)
                wants = "first key" if token == "{" else "first"
        else:
            raise ValueError(f"unexpected {token[:20]} at {at}")
    if len(open_) > 1 or wants != "next":
        raise ValueError("the text breaks off")
    return root[0]


def load_json(text: str):
    """The value of a JSON text of any depth, numbers as written; of a repeated key the last value counts."""
    try:
        return json.loads(text, **_NUMBERS)
    except RecursionError:
        return _load_deep(text)


def spell(parts: Iterator) -> str:
    """Join texts and, in their place, those of nested iterators, however deep they go."""
    out, waiting = [], [parts]
    while waiting:
        for part in waiting[-1]:
            if not isinstance(part, str):
                waiting.append(part)
                break
            out.append(part)
        else:
            waiting.pop()
    text = "".join(out)
    # An escape may stand for half a character, which no text column can hold.
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def _json_parts(value, depth: int = 0, deepest: float = math.inf) -> Iterator:
    """Compact JSON with keys sorted; values deeper than ``deepest`` give null."""
    if isinstance(value, (dict, list)):
        named = isinstance(value, dict)
        yield "{" if named else "["
        for i, item in enumerate(sorted(value) if named else value):
            yield ("," if i else "") + (json.dumps(item, ensure_ascii=False) + ":" if named else "")
            yield _json_parts(value[item] if named else item, depth + 1, deepest) if depth < deepest else "null"
        yield "}" if named else "]"
    else:
        yield str.__str__(value) if isinstance(value, WrittenNumber) else json.dumps(value, ensure_ascii=False)


def canonical_json_text(text: str | None) -> str | None:
    """Compact JSON with keys sorted at every depth and numbers as written; text that is no JSON stays as it is."""
    if text is None:
        return None
    try:
        return spell(_json_parts(load_json(text)))
    except ValueError:
        return text


@pandas_udf(T.StringType())
def canonical_json(texts: pd.Series) -> pd.Series:
    """Arrow-batched ``canonical_json_text`` over a column of JSON text."""
    return texts.map(canonical_json_text, na_action="ignore")


def limit_json_depth_text(text: str | None, max_depth: int) -> str | None:
    """Null every value of a JSON object nested deeper than ``max_depth``.

    The object's own values are depth 1; containers keep their keys and
    lengths; numbers keep their spelling. Text that is no JSON stays as it is.
    """
    if text is None:
        return None
    try:
        value = load_json(text)
    except ValueError:
        return text
    return spell(_json_parts(value, 0, max_depth if isinstance(value, dict) else math.inf))


def limit_json_depth(max_depth: int = 10):
    """An Arrow-batched UDF applying ``limit_json_depth_text`` with ``max_depth``."""
    if max_depth < 1:
        raise ValueError("max_depth must be at least 1")

    @pandas_udf(T.StringType())
    def capped(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: limit_json_depth_text(t, max_depth), na_action="ignore")

    return capped


def top_level_values(text: Column | str) -> Column:
    """The members of a JSON object as ``array<struct<key, value variant>>``, repeated keys kept in order.

    Null for text that is no JSON object. Where a nested value repeats a key, which no variant can
    hold, nested values are read as nulls; only such rows go through Python.
    """
    members = "map<string,variant>"
    t = F.when(_is_one_object(_col(text)), _col(text))
    parsed = F.from_json(t, members)
    flat = limit_json_depth(1)(F.when(parsed.isNull(), t))
    return F.map_entries(F.coalesce(parsed, F.from_json(flat, members)))


def last_value(members: Column, key: Column | str) -> Column:
    """The last value of ``key`` among ``top_level_values``; null if there is none."""
    wanted = F.lit(key) if isinstance(key, str) else key
    return F.try_element_at(F.filter(members, lambda m: m["key"] == wanted), F.lit(-1))["value"]


# Property text whose variant form would print differently from the exact
# export: numbers ending in a zero decimal, exponents, negative zero, very
# long digit runs, \u escapes, and characters from U+E000 up (variant keys
# sort by UTF-16 units, which differs from code-point order only there).
NEEDS_EXACT_TEXT = r"\\u|[0-9]\.[0-9]*0(?![0-9])|[0-9][eE]|-0(?![.0-9])|[0-9.]{30}|[\x{E000}-\x{10FFFF}]"


def export_json(text: Column | str) -> Column:
    """Exact export text of a JSON object column: keys sorted at every depth,
    compact, numbers as written, only quote, backslash and control characters
    escaped.

    Most objects print exactly so from Spark's own variant type, which sorts
    object keys; only rows matching ``NEEDS_EXACT_TEXT`` go through the
    Python printer (the UDF receives null for every other row).
    """
    t = _col(text)
    exact = t.rlike(NEEDS_EXACT_TEXT)
    parsed = F.try_parse_json(t)
    slow = canonical_json(F.when(exact | parsed.isNull(), t))
    return F.when(t.isNull(), F.lit(None).cast("string")).when(exact | parsed.isNull(), slow).otherwise(
        F.to_json(parsed)
    )
