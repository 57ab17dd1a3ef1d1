"""Plain, slow versions of the corpus operations, to compare results with."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall(text or "")


def fingerprint(text, size=4):
    w = words((text or "").translate(LOWER))
    shingles = [" ".join(w[i : i + size]) for i in range(max(1, len(w) - size + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(rows, bits=4):
    """doc_id -> smallest doc_id reachable, from (doc_id, fingerprint)."""
    left, out = dict(rows), {}
    for start in sorted(left):
        wave = [start] if start in left else []
        while wave:
            d = wave.pop()
            if d in left:
                f = left.pop(d)
                out[d] = start
                wave += [o for o, g in left.items() if (f ^ g).bit_count() <= bits]
    return out


def quality(text):
    w = words(text)
    lines = [x for x in (text or "").split("\n") if words(x)]
    windows = Counter(zip(w, w[1:], w[2:]))
    covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed


def contamination(text, items, size=13):
    w = ITEM_WORD.findall((text or "").translate(LOWER))
    places = {}
    for length in range(1, size + 1):
        for i in range(len(w) - length + 1):
            places.setdefault(tuple(w[i : i + length]), []).append(i)
    hit, found = set(), set()
    for item, item_text in items:
        v = ITEM_WORD.findall((item_text or "").translate(LOWER))
        length = min(size, len(v))
        for i in range(len(v) - length + 1 if v else 0):
            for at in places.get(tuple(v[i : i + length]), ()):
                hit.update(range(at, at + length))
                if item is not None:
                    found.add(str(item))
    digest = sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)


def substring_dedup(docs, size=20):
    """doc_id -> (n_words, n_removed, words left) from {doc_id: text}."""
    seen, out = set(), {}
    for d in sorted(docs):
        w, gone = words(docs[d]), set()
        for i in range(len(w) - size + 1):
            window = tuple(w[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[d] = len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)
    return out


def search(docs, items, top=10):
    """(item, rank, doc_id, score) from (doc_id, text) and (item, text) pairs; rows without an id come last."""
    counts = [(d, Counter(ITEM_WORD.findall((t or "").translate(LOWER)))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total
            own = set(ITEM_WORD.findall((text or "").translate(LOWER))) & set(c)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in own)
            if score:
                scores.append((-score, d is None, d or type(d)(), d))
        out += [(item, r, x[3], -x[0]) for r, x in enumerate(sorted(scores, key=lambda x: x[:2] + ((x[2],) if not x[1] else (0,)))[:top], 1)]
    return out


def edited(docs):
    """{doc_id: (own text, text with its last half replaced by the next one's start, next text)}."""
    order = sorted(docs)
    out = {}
    for i, d in enumerate(order):
        own, after = docs[d] or "", docs[order[(i + 1) % len(order)]] or ""
        half = len(own) // 2
        out[d] = own, own[: len(own) - half] + after[:half], after
    return out


def jaccard(a, b):
    """Generalised Jaccard similarity of the words of two texts; two texts without words are alike."""
    a, b = Counter(words(a)), Counter(words(b))
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0
