"""Message templates: splitting into text and holes, binding and rendering.

A hole is ``{[@$]name[,[-]width][:format]}``. Names use letters, digits and
'_'; formats use letters, digits, space and ``,.!?:;-``. Anything else that
looks like a hole (unclosed, invalid, width 0) stays text. In text, ``}}``
reads as ``}``; ``{{`` is not an escape.

Templates are split with one regular expression per row, inside the JVM.
That is cheaper than a shuffle to a catalog of distinct templates, and it
stays cheap when callers bake values into templates and make each one
unique.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from trendlog.functions.json import WrittenNumber, load_json, props_json, spell

# Token and hole patterns of the template grammar (Java regex syntax).
TOKEN_PATTERN = r"\{[\p{L}\p{Nd}_@$,.!?:; -]*\}|\}\}|[^{}]+|[{}]"
HOLE_PATTERN = r"^\{([@$]?)([\p{L}\p{Nd}_]+)(?:,(-?0*[1-9][0-9]*))?(?::([\p{L}\p{Nd},.!?:; -]*))?\}$"
DIGITS = r"^[0-9]+$"

TOKEN_TYPE = "array<struct<text:string,is_hole:boolean,mark:string,name:string,width:int,format:string>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(template: Column | str) -> Column:
    """Array of ``struct(text, is_hole, mark, name, width, format)`` tokens, left to right."""
    raw = F.regexp_extract_all(_col(template), F.lit(TOKEN_PATTERN), 0)

    def token(t: Column) -> Column:
        is_hole = t.rlike(HOLE_PATTERN)
        width = F.regexp_extract(t, HOLE_PATTERN, 3)
        fmt = F.regexp_extract(t, HOLE_PATTERN, 4)
        return F.struct(
            t.alias("text"),
            is_hole.alias("is_hole"),
            F.when(is_hole, F.regexp_extract(t, HOLE_PATTERN, 1)).alias("mark"),
            F.when(is_hole, F.regexp_extract(t, HOLE_PATTERN, 2)).alias("name"),
            F.when(is_hole & (width != F.lit("")), width.try_cast("int")).alias("width"),
            F.when(is_hole & t.contains(":"), fmt).alias("format"),
        )

    return F.transform(raw, token)


def holes(toks: Column) -> Column:
    """Only the hole tokens of a token array."""
    return F.filter(toks, lambda t: t["is_hole"])


def hole_names(toks: Column) -> Column:
    """Hole names in template order, repeats kept."""
    return F.transform(holes(toks), lambda t: t["name"])


def is_positional(names: Column) -> Column:
    """True when there is a hole and every name is only ASCII digits."""
    return (F.size(names) > 0) & F.forall(names, lambda n: n.rlike(DIGITS))


def bind_steps(toks: str, args: str, out: str, args_text: str | None = None):
    """Column steps binding an argument array to a template's holes.

    ``toks`` names a token column and ``args`` an ``array<variant>`` column;
    ``args_text``, if given, names the same arguments as ``array<string>``
    holding each non-string argument's JSON text as written (key order and
    number spelling kept), which ``$`` holes then store.
    Positional templates bind hole ``k`` to argument ``k``; others bind holes
    left to right. Extra arguments are dropped and extra holes stay absent.
    A repeated name keeps its last bound value. A ``$`` hole stores the
    argument's text. ``out`` receives a ``map<string, variant>``.

    Returned as ``(name, Column)`` steps to add one after another, so every
    intermediate array is computed once per row instead of once per element
    of the lambdas that read it.
    """
    holes_c = F.filter(F.col(toks), lambda t: t["is_hole"])
    n_args = F.size(F.col(args))

    def index(h: Column, i: Column) -> Column:
        return F.when(F.col("_positional"), h["name"].try_cast("int")).otherwise(i)

    bound = F.filter(
        F.transform(
            F.col("_holes"),
            lambda h, i: F.struct(h["name"].alias("name"), h["mark"].alias("mark"), index(h, i).alias("idx")),
        ),
        lambda e: e["idx"].isNotNull() & (e["idx"] >= F.lit(0)) & (e["idx"] < n_args),
    )
    # Keep only the last binding of each name, so map keys stay unique.
    last = F.filter(
        F.col("_bound"),
        lambda e, i: ~F.exists(
            F.slice(F.col("_bound"), i + 2, F.greatest(F.size(F.col("_bound")), F.lit(1))),
            lambda later: later["name"] == e["name"],
        ),
    )

    def stored(e: Column) -> Column:
        v = F.get(F.col(args), e["idx"])
        first = F.substring(F.to_json(v), 1, 1)
        written = F.get(F.col(args_text), e["idx"]) if args_text else F.to_json(v)
        as_text = F.when(v.isNull() | F.is_variant_null(v) | (first == F.lit('"')), v).otherwise(
            written.cast("variant")
        )
        return F.struct(e["name"].alias("key"), F.when(e["mark"] == F.lit("$"), as_text).otherwise(v).alias("value"))

    return [
        ("_holes", holes_c),
        ("_positional", is_positional(F.transform(F.col("_holes"), lambda h: h["name"]))),
        ("_bound", bound),
        (out, F.map_from_entries(F.transform(last, stored))),
    ], ["_holes", "_positional", "_bound"]


def _scalar_text(x: Column, j: Column, fmt: Column) -> Column:
    # ``j`` is the compact JSON of ``x``; its first character gives the kind.
    first = F.substring(j, 1, 1)
    s = F.try_variant_get(x, "$", "string")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('\\"')), F.lit('"'))
    return (
        F.when(j.isNull() | (j == F.lit("null")), F.lit("null"))
        .when(first == F.lit('"'), F.when(F.coalesce(fmt, F.lit("")) == F.lit("l"), s).otherwise(quoted))
        .otherwise(j)
    )


def render_value(v: Column, fmt: Column, j: Column | None = None) -> Column:
    """Text of a property value inside a message.

    Null prints as ``null``; strings are double-quoted with ``"`` escaped,
    bare under format ``l``; numbers and booleans print plainly (the format
    is ignored). Sequences print as ``[a, b]`` and objects with a
    ``_typeTag`` as ``Tag { k: v }``, other objects as ``[("k": v)]``, one
    level deep; deeper values print as compact JSON here and in full through
    ``nested_texts``. ``j``, the value's compact JSON, may be passed in when
    already computed.
    """
    j = F.to_json(v) if j is None else j
    first = F.substring(j, 1, 1)

    def scalar(x: Column, f: Column) -> Column:
        return _scalar_text(x, F.to_json(x), f)

    arr = F.try_variant_get(v, "$", "array<variant>")
    seq = F.concat(F.lit("["), F.array_join(F.transform(arr, lambda x: scalar(x, fmt)), ", "), F.lit("]"))
    obj = F.try_variant_get(v, "$", "map<string,variant>")
    tag = F.try_variant_get(v, "$._typeTag", "string")
    fields = F.map_filter(obj, lambda k, _x: k != F.lit("_typeTag"))
    structure = F.concat(
        F.coalesce(tag, F.lit("")),
        F.lit(" { "),
        F.array_join(F.transform(F.map_entries(fields), lambda e: F.concat(e["key"], F.lit(": "),
                                                                            scalar(e["value"], fmt))), ", "),
        F.lit(" }"),
    )
    dictionary = F.concat(
        F.lit("["),
        F.array_join(
            F.transform(F.map_entries(obj), lambda e: F.concat(F.lit('("'), e["key"], F.lit('": '),
                                                               scalar(e["value"], F.lit(None)), F.lit(")"))),
            ", ",
        ),
        F.lit("]"),
    )
    return (
        F.when(first == F.lit("["), seq)
        .when(first == F.lit("{"), F.when(tag.isNotNull(), structure).otherwise(dictionary))
        .otherwise(_scalar_text(v, j, fmt))
    )


def _quoted(text: str) -> str:
    return '"' + text.replace('"', '\\"') + '"'


def _value_parts(value, bare: bool) -> Iterator:
    if isinstance(value, dict) and isinstance(tag := value.get("_typeTag"), str) and not isinstance(tag, WrittenNumber):
        yield tag + " { "
        for i, key in enumerate(sorted(value.keys() - {"_typeTag"})):
            yield f"{', ' if i else ''}{key}: "
            yield _value_parts(value[key], bare)
        yield " }"
    elif isinstance(value, dict):
        yield "["
        for i, key in enumerate(sorted(value)):
            yield f"{', ' if i else ''}({_quoted(key)}: "
            yield _value_parts(value[key], False)
            yield ")"
        yield "]"
    elif isinstance(value, list):
        yield "["
        for i, item in enumerate(value):
            yield ", " if i else ""
            yield _value_parts(item, bare)
        yield "]"
    elif isinstance(value, str):
        yield str.__str__(value) if bare or isinstance(value, WrittenNumber) else _quoted(value)
    else:
        yield json.dumps(value)


def value_text(value, bare: bool = False) -> str:
    """Message text of a parsed JSON value at every depth; ``bare`` strings have no quotes."""
    return spell(_value_parts(value, bare))


def _is_nested(value) -> bool:
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return any(isinstance(v, (dict, list)) for v in inner)


def _nested_texts(text: str) -> dict[str, list[str]]:
    return {k: [value_text(v), value_text(v, True)] for k, v in load_json(text).items() if _is_nested(v)}


def _property_texts(text: str) -> dict[str, str]:
    try:
        props = load_json(text)
    except ValueError:
        return {}
    return {spell(iter([k])): value_text(v) for k, v in props.items()} if isinstance(props, dict) else {}


@pandas_udf(T.MapType(T.StringType(), T.StringType()))
def property_texts(texts: pd.Series) -> pd.Series:
    """Name to readable value for each JSON object, as in messages; no names where there is no object."""
    return texts.map(_property_texts, na_action="ignore")


@pandas_udf(T.MapType(T.StringType(), T.ArrayType(T.StringType())))
def _nested_texts_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_nested_texts, na_action="ignore")


def nested_texts(props: Column) -> Column:
    """Texts of the properties that hold containers within containers: name to (quoted, bare).

    Only rows with at least three opening brackets can hold one; the Python
    printer receives null for all others.
    """
    text = props_json(props)
    return _nested_texts_udf(F.when(text.rlike(r"[\[{][^\[{]*[\[{][^\[{]*[\[{]"), text))


def pad(text: Column, width: Column) -> Column:
    """Pad on the left for a positive width, on the right for a negative one; never cut."""
    n = F.char_length(text)
    w = F.abs(width)
    target = F.greatest(w, n)
    return (
        F.when(width.isNull(), text)
        .when(width > F.lit(0), F.lpad(text, target, " "))
        .otherwise(F.rpad(text, target, " "))
    )


def render(toks: Column, props: Column, nested: Column) -> Column:
    """The message of a template's tokens filled from a properties map and its ``nested_texts``.

    Absent properties leave the hole's raw text, unpadded. Each hole's value
    is looked up and serialised once, in an inner pass over the tokens; the
    outer pass only formats.
    """
    looked_up = F.transform(
        toks,
        lambda t: F.struct(
            t.alias("t"),
            F.when(t["is_hole"], F.try_element_at(props, t["name"])).alias("v"),
            F.coalesce(t["is_hole"] & F.map_contains_key(props, F.coalesce(t["name"], F.lit(""))),
                       F.lit(False)).alias("present"),
        ),
    )
    with_json = F.transform(looked_up, lambda x: F.struct(x["t"].alias("t"), x["v"].alias("v"),
                                                          x["present"].alias("present"),
                                                          F.to_json(x["v"]).alias("j")))

    def piece(x: Column) -> Column:
        t = x["t"]
        in_full = F.try_element_at(nested, t["name"])
        deep = F.when(t["format"] == F.lit("l"), F.get(in_full, F.lit(1))).otherwise(F.get(in_full, F.lit(0)))
        filled = pad(F.coalesce(deep, render_value(x["v"], t["format"], x["j"])), t["width"])
        text = F.when(t["text"] == F.lit("}}"), F.lit("}")).otherwise(t["text"])
        return F.when(x["present"], filled).otherwise(text)

    return F.array_join(F.transform(with_json, piece), "")


__all__ = [
    "TOKEN_PATTERN",
    "HOLE_PATTERN",
    "tokens",
    "holes",
    "hole_names",
    "nested_texts",
    "is_positional",
    "bind_steps",
    "render",
    "render_value",
    "pad",
]
