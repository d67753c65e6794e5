"""Cuts Arrow batches so that working memory follows text size, not row counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_bytes(batches: Iterable[pa.RecordBatch], column: int, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts in ``column`` have about ``limit`` bytes; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = done = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, end - start)
            start, done = end, int(ends[end - 1])
