"""Tables of 64-bit hashes as sorted arrays in the shared work folder, memory-mapped by workers.

Tasks send their hashes as packed blocks, one for each range of hashes; Spark brings the blocks of a
range together and one task sorts, merges and writes it. Ranges are sized by the input, so a task
holds a bounded part of the table. Workers map the files and the system loads only what they look
up, so a table may be larger than memory. Files are written aside and renamed: a task that runs
twice, or whose executor is lost, leaves a whole file or none.
"""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlog.session import new_work_dir

Columns = dict[str, np.ndarray]
Merge = Callable[[Columns], Columns]

# Bytes of text behind one range of hashes, and rows merged in a task before they are sent.
RANGE_BYTES = 24_000_000
BLOCK_ROWS = 1_000_000


def range_bits(docs: DataFrame) -> int:
    """How many leading bits tell the ranges of a table over these texts apart."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, int(size // RANGE_BYTES).bit_length())


def count_keys(columns: Columns) -> Columns:
    """Merge rows of equal ``key`` by adding up ``n``."""
    order = np.argsort(columns["key"])
    keys = columns["key"][order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return {"key": keys[first], "n": np.add.reduceat(columns["n"][order], first) if len(first) else columns["n"]}


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


@dataclass
class HashTable:
    """Sorted ``key`` columns by range of hashes, each with its other columns beside it."""

    folder: str
    bits: int
    kinds: dict[str, str]
    rows: dict[int, int]
    _parts: dict[int, Columns] = field(default_factory=dict)

    def __getstate__(self):
        return {**self.__dict__, "_parts": {}}

    def part(self, number: int) -> Columns:
        if number not in self._parts:
            self._parts[number] = {c: self._map(f"{self.folder}/{number}.{c}", kind) for c, kind in self.kinds.items()}
        return self._parts[number]

    def _map(self, uri: str, kind: str) -> np.ndarray:
        system, path = _open(uri)
        if isinstance(system, pafs.LocalFileSystem):
            return np.memmap(path, kind, "r")
        with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:  # gone once unmapped
            shutil.copyfileobj(source, copy)
            return np.memmap(copy, kind, "r")

    def find(self, keys: np.ndarray, *names: str) -> list[np.ndarray]:
        """The named columns for each key, zero where it is not in the table; ``key`` itself tells which are."""
        own, back = np.unique(keys, return_inverse=True)
        out = [np.zeros(len(own), self.kinds[name]) for name in names]
        numbers = (own >> np.uint64(64 - self.bits)).astype(np.int64)
        edges = np.flatnonzero(np.diff(numbers, prepend=-1, append=1 << self.bits))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if self.rows.get(number := int(numbers[start])):
                part = self.part(number)
                at = np.minimum(np.searchsorted(part["key"], own[start:end]), len(part["key"]) - 1)
                known = part["key"][at] == own[start:end]
                for name, column in zip(names, out):
                    column[start:end][known] = part[name][at[known]]
        return [column[back] for column in out]

    def has(self, keys: np.ndarray) -> np.ndarray:
        return self.find(keys, "key")[0] == keys


def build_table(docs: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]], kinds: dict[str, str],
                bits: int, merge: Merge, finish: Merge | None = None, name: str = "hashes") -> HashTable:
    """The table of the rows that ``rows`` makes of batches of ``docs``.

    ``merge`` joins rows of equal key and leaves them sorted by it; it runs on parts and again on
    their results. ``finish`` has the last word on each range, for example to leave out rare keys.
    """
    folder = new_work_dir(docs.sparkSession, name)

    def pack(columns: Columns) -> Iterator[pa.RecordBatch]:
        columns = merge(columns)
        edges = np.searchsorted(columns["key"], np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        edges = [0, *edges.tolist(), len(columns["key"])]
        for number, (start, end) in enumerate(zip(edges, edges[1:])):
            if end > start:
                packed = [pa.array([np.ascontiguousarray(columns[c][start:end], kind).tobytes()], pa.binary()) for c, kind in kinds.items()]
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *packed], ["number", *kinds])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for columns in rows(batches):
            held.append(columns)
            n += len(columns["key"])
            if n >= BLOCK_ROWS:
                yield from pack({c: np.concatenate([x[c] for x in held]) for c in kinds})
                held, n = [], 0
        if n:
            yield from pack({c: np.concatenate([x[c] for x in held]) for c in kinds})

    def write(number: int, held: list[Columns]) -> pa.RecordBatch:
        columns = merge({c: np.concatenate([x[c] for x in held]) for c in kinds})
        columns = finish(columns) if finish else columns
        system, path = _open(folder)
        system.create_dir(path)
        for c in kinds if len(columns["key"]) else ():
            aside = f"{path}/.{uuid.uuid4().hex}"
            with system.open_output_stream(aside) as out:
                out.write(np.ascontiguousarray(columns[c], kinds[c]))
            system.move(aside, f"{path}/{number}.{c}")
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([len(columns["key"])])], ["number", "n"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = -1, []
        for batch in batches:
            for number, *blocks in zip(*(batch.column(c).to_pylist() for c in ["number", *kinds])):
                if number != current and held:
                    yield write(current, held)
                    held = []
                current = number
                held.append({c: np.frombuffer(x, kind) for (c, kind), x in zip(kinds.items(), blocks)})
        if held:
            yield write(current, held)

    blocks = docs.mapInArrow(send, "number int, " + ", ".join(f"{c} binary" for c in kinds))
    written = blocks.repartitionById(1 << bits, "number").sortWithinPartitions("number").mapInArrow(gather, "number int, n long")
    return HashTable(folder, bits, kinds, {r["number"]: r["n"] for r in written.collect()})
