"""Word shingles of whole texts as sets of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from caddie.llm.batches import by_bytes

_BREAKS = np.zeros(256, bool)
_BREAKS[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**64, 256, np.uint64)[_LOWER]
_STEP, _SHINGLE_STEP = (np.uint64(x | 1) for x in _random.integers(2**62, 2**63, 2).tolist())
# Words hashed at a time, which bounds the working memory of one very long text.
_BLOCK = 200_000
# Bytes of text hashed at a time; working memory is some twenty times as much.
_BYTES = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in UTF-8 ``data``, and where each text's words begin among them.

    ``bounds`` are the byte offsets of the texts.  A to Z count as lower case.
    """
    inside = ~_BREAKS[data]
    edges = np.unique(bounds[bounds < len(data)])
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), _BLOCK):
        s, e = starts[i : i + _BLOCK], ends[i : i + _BLOCK]
        codes = np.where(inside[s[0] : e[-1]], _BYTE_CODES[data[s[0] : e[-1]]], np.uint64(0))
        place = np.arange(s[0], e[-1]) - np.repeat(s, np.diff(np.append(s, e[-1])))
        codes *= _powers(_STEP, int(place.max()) + 1)[place]
        hashes[i : i + _BLOCK] = mix(np.add.reduceat(codes, s - s[0]) + (e - s).astype(np.uint64))
    return hashes, np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has its whole sequence as one element; a text
    without words, or NULL, has the empty set.
    """
    whole = pa.RecordBatch.from_arrays([texts.cast(pa.large_string()).fill_null("")], ["text"])
    for part in (cut.column(0) for cut in by_bytes([whole], 0, _BYTES)):
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        raw = part.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
        words, first = word_hashes(data, offsets - offsets[0])
        steps = _powers(_SHINGLE_STEP, width)
        runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            runs += words[k : k + len(runs)] * steps[k]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                yield mix(np.sum(words[a:b] * steps[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit id of a set of hashes: equal for equal sets."""
    total = np.sum(mix(shingles), keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def parity_bits(shingles: np.ndarray, bits: int = 1024) -> np.ndarray:
    """A bitmap in which each bit is the parity of the elements hashed to it.

    Two bitmaps differ in at most as many bits as their sets differ in
    elements.  ``bits`` is a power of two; the two halves of a bitmap, added
    without carry, are the bitmap of half the size.
    """
    place = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(place, minlength=bits).astype(np.uint8) & 1).view(np.int64)


def enough_bits(size: int) -> int:
    """The size of a bitmap that still tells sets of ``size`` elements apart."""
    return max(1024, 1 << (size - 1).bit_length())
