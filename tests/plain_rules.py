"""Plain-Python statements of the log rules, used as brute-force checks.

Each function handles one row the slow, obvious way; the tests run them over
the same table and compare with the Spark jobs.
"""

from __future__ import annotations

import base64
import json
import math

import regex

TOKEN = regex.compile(r"\{[\p{L}\p{Nd}_@$,.!?:; -]*\}|\}\}|[^{}]+|[{}]")
HOLE = regex.compile(r"\{([@$]?)([\p{L}\p{Nd}_]+)(?:,(-?0*[1-9][0-9]*))?(?::([\p{L}\p{Nd},.!?:; -]*))?\}")
LEVELS = ["Verbose", "Debug", "Information", "Warning", "Error", "Fatal"]


def holes(template: str):
    out = []
    for tok in TOKEN.findall(template):
        m = HOLE.fullmatch(tok)
        if m:
            out.append((m.group(1), m.group(2)))
    return out


def positional(names) -> bool:
    return bool(names) and all(regex.fullmatch(r"[0-9]+", n) for n in names)


def bind(template: str, args_json: str | None) -> dict:
    args = json.loads(args_json) if args_json is not None else []
    hs = holes(template)
    names = [n for _, n in hs]
    props = {}
    pos = positional(names)
    for i, (mark, name) in enumerate(hs):
        k = int(name) if pos else i
        if k >= len(args):
            continue
        v = args[k]
        if mark == "$" and v is not None and not isinstance(v, str):
            v = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        props[name] = v
    return props


def props_of(text: str | None) -> dict:
    return {} if text is None else json.loads(text)


def add_absent(props: dict, extra: dict) -> dict:
    out = dict(props)
    for k, v in extra.items():
        if k not in out:
            out[k] = v
    return out


def scoped(props_json: str | None, scopes_json: str | None) -> dict:
    out = props_of(props_json)
    scopes = json.loads(scopes_json) if scopes_json else []
    for scope in reversed(scopes):
        out = add_absent(out, scope or {})
    return out


def cap_depth(value, depth: int, max_depth: int):
    if depth > max_depth:
        return None
    if isinstance(value, dict):
        return {k: cap_depth(v, depth + 1, max_depth) for k, v in value.items()}
    if isinstance(value, list):
        return [cap_depth(v, depth + 1, max_depth) for v in value]
    return value


def b64(b: bytes | None):
    return None if b is None else base64.b64encode(b).decode()


def same_json(a, b) -> bool:
    """JSON values equal, numbers compared by value (NaN strings as strings)."""
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_json(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_json(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=0)
    return a == b
