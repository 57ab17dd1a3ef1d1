"""Whitening of embeddings: projections on the strongest directions, scaled to variance 1.

Vectors are put on a grid of whole numbers first, so their count and sums are exact and do not depend on
the order of rows. The centred rows are reduced to one triangular matrix R, block by block: a task
keeps only the R of the rows it has seen, and the tasks' matrices are reduced in turn. What reaches
the driver is as wide as the vectors, however many there are. There R becomes bidiagonal by Householder
reflections, dqds finds its singular values, and twisted factorisations give their directions.

Vectors that are null, or that hold null or non-finite entries, are dropped; so are those whose length
is not the most common one (of equally common lengths, the greatest counts). Directions in which
the vectors do not vary are left out, so a table of equal vectors, or an empty one, gives no rows. Repeated
rows and ids count each time and each get their result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8

# Rows of a block that is reduced at once, and how many matrices each step of the reduction leaves.
BLOCK_ROWS = 4096
FAN_IN = (64, 8)

_EPS = float(np.finfo(float).eps)


def on_grid(vectors: DataFrame, column: str, scale: int = 1024, offset: int = 0) -> DataFrame:
    """Turn each entry c into the whole number floor(scale * c) + offset; drop vectors that cannot be."""
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    entry = lambda c: F.floor(c.cast("double") * F.lit(float(scale))) + F.lit(offset).cast("long")
    usable = vectors.where(F.col(column).isNotNull() & ~bad).withColumn(column, F.transform(column, entry))
    length = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size(column) == F.lit(length["length"] if length else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Directions:
    """The ``n`` fitted vectors' ``sums`` per dimension, total variance, and strongest directions with their variance."""

    n: int
    sums: np.ndarray
    total: float
    variances: np.ndarray
    vectors: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """n * x - S, exact."""
        return self.n * x - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) / self.n @ (self.vectors / np.sqrt(self.variances))


def _sums(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + _matrix(batch.column(0)).sum(0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(np.full(len(total), n)), pa.array(total)], ["at", "n", "total"])

    parts = vectors.select(column).mapInArrow(add, "at long, n long, total long")
    rows = parts.groupBy("at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("at").collect()
    return (rows[0]["n"] if rows else 0), np.array([r["total"] for r in rows], np.int64)


def _triangle(vectors: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """R of a QR factorisation of all centred rows."""
    width = len(sums)

    def reduce_blocks(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for block in blocks:
            for at in range(0, len(block), max(BLOCK_ROWS, width)):
                r = np.linalg.qr(np.concatenate([r, block[at : at + max(BLOCK_ROWS, width)]]), "r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_blocks((n * _matrix(b.column(0)) - sums) / n for b in batches if b.num_rows)

    def triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_blocks(np.frombuffer(r.as_py()).reshape(-1, width) for b in batches for r in b.column("r"))

    parts = vectors.select(column).mapInArrow(rows, "r binary")
    for groups in FAN_IN:
        parts = parts.repartition(groups, F.pmod(F.xxhash64("r"), F.lit(groups))).mapInArrow(triangles, "r binary")
    held = [np.frombuffer(r["r"]).reshape(-1, width) for r in parts.collect()]
    return np.linalg.qr(np.concatenate([*held, np.zeros((width, width))]), "r")


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector u for which x - 2 u (u x) has a single entry, the first."""
    u = x.copy()
    u[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(u)
    return u / size if size else u


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, P) of B with r = Q B P^T."""
    a, p = r.copy(), np.eye(len(r))
    for k in range(len(a)):
        u = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k + 2 < len(a):
            u = _reflector(a[k, k + 1 :])
            for m in (a[k:, k + 1 :], p[:, k + 1 :]):
                m -= 2 * np.outer(m @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), p


def _dqds(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One transform: the new q and e, whose squared singular values are less by ``shift``, and its remainders."""
    q, e = q.tolist(), e.tolist()
    new_q, new_e, left = [], [], [q[0] - shift]
    for i in range(len(e)):
        new_q.append(left[i] + e[i])
        ratio = q[i + 1] / new_q[i] if new_q[i] else float("inf")
        new_e.append(e[i] * ratio)
        left.append(left[i] * ratio - shift)
    return np.array([*new_q, left[-1]]), np.array(new_e), np.array(left)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Of a bidiagonal matrix, from the greatest to the least.

    The remainders of a transform without shift are the inverse diagonal of (B B^T)^-1, so the inverse
    of their inverses' sum is a shift that never passes the least value.
    """
    top = max(float(np.max(diagonal**2, initial=0)), float(np.max(above**2, initial=0)))
    if not top:
        return np.zeros(len(diagonal))
    found: list[float] = []
    waiting = [(np.maximum(diagonal**2 / top, _EPS**3), above**2 / top, 0.0)]
    while waiting:
        q, e, shift = waiting.pop()
        cut = np.flatnonzero(e <= np.maximum(_EPS**2 * (shift + np.minimum(q[:-1], q[1:])), _EPS**3))
        if len(q) == 1:
            found.append(shift + q[0])
        elif len(cut):
            at = cut[-1] + 1
            waiting += [(q[:at], e[: at - 1], shift), (q[at:], e[at:], shift)]
        else:
            plain = _dqds(q, e, 0.0)
            step = 1 / np.sum(1 / np.maximum(plain[2], _EPS**3))
            moved = _dqds(q, e, step)
            if np.all(moved[2] > 0):
                waiting.append((*moved[:2], shift + step))
            else:
                waiting.append((*plain[:2], shift))
    return np.sort(found)[::-1] * top


def _twisted(d: np.ndarray, l: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of L D L^T - value: multipliers from the top, from the bottom, and the twist at each place."""
    n, tiny = len(d), _EPS**4 * max(value, 1e-300)
    down, up, s, p = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):
        pivot = s[i] + d[i] or tiny
        down[i] = d[i] * l[i] / pivot
        s[i + 1] = down[i] * l[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        p[i + 1] = p[i + 1] or tiny
        ratio = d[i] / (d[i] * l[i] * l[i] + p[i + 1] or tiny)
        up[i] = l[i] * ratio
        p[i] = p[i + 1] * ratio - value
    return down, up, s + p + value


def singular_directions(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The right singular vectors of a bidiagonal matrix for the given squared singular values, in columns.

    Each comes from the twisted factorisation with the least twist. Where values lie close together it
    is made orthogonal to its neighbours; if little is left of it, the next best twist is taken.
    """
    top = max(np.max(np.abs(diagonal)), np.max(np.abs(above), initial=0))
    diagonal = np.where(np.abs(diagonal) < _EPS**2 * top, _EPS**2 * top, diagonal)
    d, l = diagonal**2, above / diagonal[:-1]
    found = np.zeros((len(d), 0))
    for j, value in enumerate(squares):
        down, up, twist = _twisted(d, l, value)
        near = found[:, np.abs(squares[:j] - value) < 1e-3 * value]
        best, left = np.zeros(len(d)), 0.0
        for k in np.argsort(np.abs(np.nan_to_num(twist, nan=np.inf))):
            z = np.zeros(len(d))
            z[k] = 1
            for i in range(k - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(k, len(d) - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            z -= near @ (near.T @ z)
            if np.linalg.norm(z) > left:
                best, left = z, np.linalg.norm(z)
            if left > 0.1:
                break
        best = best / left
        best -= near @ (near.T @ best)
        found = np.column_stack([found, best / np.linalg.norm(best)])
    return found


def fit(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Directions:
    """The strongest directions of vectors of whole numbers."""
    n, sums = _sums(vectors, column)
    if not n:
        return Directions(0, sums, 0.0, np.zeros(0), np.zeros((len(sums), 0)))
    r = _triangle(vectors, column, n, sums)
    diagonal, above, p = bidiagonal(r)
    squares = squared_singular_values(diagonal, above)
    strong = squares[:components][squares[:components] > (len(sums) * _EPS) ** 2 * max(squares[0], float(np.max(np.abs(sums))) ** 2 / n)]
    return Directions(n, sums, float(np.sum(r * r)) / n, strong / n, p @ singular_directions(diagonal, above, strong))


def identity_error(vectors: DataFrame, column: str, found: Directions) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, measured on all of them."""
    k = len(found.variances)
    if not k:
        return 0.0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            if batch.num_rows:
                z = found.whiten(_matrix(batch.column(0)))
                total += np.concatenate([z.T @ z, z.sum(0, keepdims=True)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    rows = vectors.select(column).mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    total = np.array([r["total"] for r in rows]).reshape(-1, k) / found.n
    return float(np.max(np.abs(total[:k] - np.outer(total[k:], total[k:]) - np.eye(k))))


def _square_sums(y: np.ndarray) -> pa.Array:
    """The sum of squares of each row, exact at any size."""
    if len(y) and max(int(y.max()), -int(y.min())) ** 2 * y.shape[1] >= 2**63:
        return pa.array([sum(v * v for v in row) for row in y.tolist()], pa.decimal128(38, 0))
    return pa.array((y * y).sum(1)).cast(pa.decimal128(38, 0))


def whiten(vectors: DataFrame, key: str, column: str, found: Directions) -> DataFrame:
    """(key, component, deviation, whitened, explained): a row for each vector and direction.

    ``deviation`` is the sum over the dimensions of (n * x - S)^2 for ``n`` vectors with the sums S.
    """
    k = len(found.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                x = _matrix(batch.column(1))
                at = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), _square_sums(found.scaled(x)).take(at),
                     pa.array(found.whiten(x).ravel()), pa.array(np.tile(found.variances / found.total, len(x)))],
                    ["key", "component", "deviation", "whitened", "explained"],
                )

    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(key, column).mapInArrow(project, f"key {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return rows.withColumnRenamed("key", key)
