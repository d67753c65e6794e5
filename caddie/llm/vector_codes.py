"""Compresses integer vectors to short codes, one codebook entry for each part of a vector.

Finding the nearest entry of every part is nearly all the work.  Parts that
lie close together have few entries in question, so space is cut into a coarse
grid: the first part in a cell decides which entries can be the nearest
anywhere in that cell.  An entry cannot if another one is nearer even from its
worst corner.  The decision is remembered, and all later parts in the cell are
measured against those entries alone, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Cells remembered for one part position; they are forgotten when there are more.
_MOST_CELLS = 200_000
# Parts handled at a time.
_BLOCK = 8192


class NearestEntries:
    """Nearest codebook entries of parts at one position, remembering what is in question per grid cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.side = max(1, int(entries.std())) if entries.size else 1
        self._forget()

    def _forget(self) -> None:
        self._cells: dict[bytes, int] = {}
        self._able = np.empty(0, np.int64)
        self._first = np.zeros(1, np.int64)

    def _learn(self, cells: np.ndarray, names: list[bytes]) -> None:
        """Remember which entries can be nearest somewhere in each of the new ``cells``."""
        low = cells[:, None, :] * self.side
        high = low + self.side - 1
        nearest = np.square(self.entries - np.clip(self.entries, low, high)).sum(axis=2)
        farthest = np.square(np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))).sum(axis=2)
        able = nearest <= farthest.min(axis=1, keepdims=True)
        self._cells.update(zip(names, range(len(self._cells), len(self._cells) + len(names)), strict=True))
        self._first = np.append(self._first, self._first[-1] + np.cumsum(able.sum(axis=1)))
        self._able = np.append(self._able, np.nonzero(able)[1])

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest entry of each part, ties to the lower one, and its squared distance."""
        if not parts.size:
            return np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        if len(self._cells) > _MOST_CELLS:
            self._forget()
        cells = np.ascontiguousarray(np.floor_divide(parts, self.side))
        keys = cells.view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel()
        distinct, example, which = np.unique(keys, return_index=True, return_inverse=True)
        names = distinct.tolist()
        new = [i for i, name in enumerate(names) if name not in self._cells]
        if new:
            self._learn(cells[example[new]], [names[i] for i in new])
        cell = np.array([self._cells[name] for name in names])[which]
        first, count = self._first[cell], self._first[cell + 1] - self._first[cell]
        starts = np.cumsum(count) - count
        able = self._able[np.repeat(first - starts, count) + np.arange(count.sum())]
        distance = np.square(np.repeat(parts, count, axis=0) - self.entries[able]).sum(axis=1)
        least = np.minimum.reduceat(distance, starts)
        # Entries in question are in ascending order, so the first one at the least distance wins.
        ranked = np.where(distance == np.repeat(least, count), able, len(self.entries))
        return np.minimum.reduceat(ranked, starts), least


def _assigned(
    batches: Iterator[pa.RecordBatch], column: int, codebooks: list[np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray, np.ndarray]]:
    """Blocks of rows with their vectors' parts, and the entry and squared distance of every part."""
    nearest = [NearestEntries(entries) for entries in codebooks]
    cuts = np.cumsum([entries.shape[1] for entries in codebooks])[:-1]
    for whole in batches:
        for at in range(0, len(whole), _BLOCK):
            batch = whole.slice(at, _BLOCK)
            vectors = batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            parts = np.split(vectors, cuts, axis=1)
            found = [find(part) for find, part in zip(nearest, parts, strict=True)]
            yield batch, parts, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])


def learn_codebooks(
    vectors: DataFrame, id: str = "vec_id", vector: str = "vector", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> list[np.ndarray]:
    """One array of entries for each part position; no arrays if there are no vectors.

    The codebooks start as the parts of the ``entries`` vectors of smallest id
    (repeated ids in order of their vectors).  Each round gives every part to
    its nearest entry and moves the entries to the floor of their parts' mean;
    an entry without parts stays.  Only sums per entry reach the driver.
    Vectors that are not as long as the first are not used.  If the length is
    no multiple of ``parts``, the first parts have one component more.
    """
    first = [r[0] for r in vectors.orderBy(id, vector).select(vector).limit(entries).collect()]
    if not first:
        return []
    vectors = vectors.where(F.size(vector) == len(first[0])).select(vector)
    start = np.array([v for v in first if len(v) == len(first[0])], np.int64)
    codebooks = [np.ascontiguousarray(part) for part in np.array_split(start, parts, axis=1)]
    for _ in range(rounds):

        def totals(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray] = codebooks) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
            for _, parts, chosen, _ in _assigned(batches, 0, codebooks):
                for total, part, entry in zip(sums, parts, chosen, strict=True):
                    np.add.at(total, entry, np.column_stack((part, np.ones(len(part), np.int64))))
            flat = np.concatenate([s.ravel() for s in sums])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["slot", "total"])

        rows = vectors.mapInArrow(totals, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect()
        flat = np.zeros(sum(c.size + len(c) for c in codebooks), np.int64)
        for slot, total in rows:
            flat[slot] = total
        sums = np.split(flat, np.cumsum([c.size + len(c) for c in codebooks])[:-1])
        moved = []
        for old, total in zip(codebooks, sums, strict=True):
            total = total.reshape(len(old), -1)
            count = total[:, -1:]
            moved.append(np.where(count > 0, total[:, :-1] // np.maximum(count, 1), old))
        codebooks = moved
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray], vector: str = "vector") -> DataFrame:
    """``vectors`` with ``code`` and ``error`` in place of the vector.

    ``code`` has two hex digits for each part, the index of its nearest entry
    (ties to the lower one); ``error`` is the sum of the squared distances.
    Both are exact while squared distances stay below 2**63.  Vectors of
    another length than the codebooks' are left out.
    """
    whole = vectors.where(F.size(vector) == sum(c.shape[1] for c in codebooks))
    at = vectors.columns.index(vector)
    kept = [i for i, c in enumerate(vectors.columns) if c.lower() not in (vector.lower(), "code", "error")]
    schema = T.StructType(
        [*(vectors.schema[i] for i in kept), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, chosen, distance in _assigned(batches, at, codebooks):
            digits = np.ascontiguousarray(chosen.T.astype(np.uint8)).tobytes().hex()
            width = 2 * len(codebooks)
            codes = pa.array([digits[i : i + width] for i in range(0, len(digits), width)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), codes, pa.array(distance.sum(axis=0))], schema.names
            )

    return whole.mapInArrow(encode, schema)


def decode_vectors(codes: DataFrame, codebooks: list[np.ndarray], code: str = "code") -> DataFrame:
    """``codes`` with the ``vector`` that each code stands for: its entries, one after the other."""
    entry = lambda i: F.conv(F.substring(code, 2 * i + 1, 2), 16, 10).cast("int")
    parts = [F.get(F.lit(c.tolist()), entry(i)) for i, c in enumerate(codebooks)]
    return codes.withColumn("vector", F.concat(*parts).cast("array<long>"))
