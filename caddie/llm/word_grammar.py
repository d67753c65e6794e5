"""Recompression of a sequence of numbers into a run-length grammar that tells how far two places agree.

Turn by turn, runs of one symbol are replaced by a new symbol for that run,
then pairs of neighbours by a new symbol for that pair.  The symbols are
halved at random, and a pair is one of the first half before one of the second,
so pairs never overlap and equal stretches are replaced alike but for their
edges.  Two places are then compared by climbing to the largest symbols in
which they agree, in about as many steps as there are levels.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from caddie.llm.shingles import mix


def _starts_of_runs(symbols: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], symbols[1:] != symbols[:-1]))


class Grammar:
    """The levels of one sequence, flattened: a node is one symbol at one place of one level.

    The sequence must begin and end with numbers that stand nowhere else.
    """

    def __init__(self, sequence: np.ndarray):
        symbols = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
        sizes = np.ones(len(symbols), np.int64)
        fresh, base = int(symbols.max()) + 1, 0
        levels: list[dict[str, np.ndarray]] = []
        for turn in count():
            n = len(symbols)
            runs = _starts_of_runs(symbols)
            edges = np.append(np.flatnonzero(runs), n)
            length = np.diff(edges)
            run = np.cumsum(runs) - 1
            at = np.arange(n)
            level = {
                "symbol": symbols,
                "size": sizes,
                "ahead": edges[run + 1] - at,
                "behind": at - edges[run] + 1,
                "up": np.full(n, -1),
                "first": np.full(n, -1),
                "last": np.full(n, -1),
            }
            if levels:
                level["first"], level["last"] = below
            levels.append(level)
            if n <= 4:
                break
            # What the next level joins: runs in even turns, pairs in odd ones.
            if turn % 2 == 0:
                starts, other = edges[:-1], length
                joined = length > 1
            else:
                side = (mix(symbols.view(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(bool)
                pair = ~side[:-1] & side[1:]
                starts = np.flatnonzero(~np.concatenate(([False], pair)))
                joined = np.append(pair, False)[starts]
                other = symbols[np.minimum(starts + 1, n - 1)]
            if not joined.any():
                levels.pop()
                continue
            new, new_sizes = symbols[starts], np.add.reduceat(sizes, starts)
            order = np.lexsort((other[joined], new[joined]))
            first, second = new[joined][order], other[joined][order]
            differs = np.concatenate(([False], (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
            names = np.empty(len(order), np.int64)
            names[order] = fresh + np.cumsum(differs)
            new[joined] = names
            fresh = int(names.max()) + 1
            ends = np.append(starts[1:], n) - 1
            level["up"] = base + n + np.repeat(np.arange(len(starts)), ends - starts + 1)
            below = (base + starts, base + ends)
            base += n
            symbols, sizes = new, new_sizes
        joined_levels = {k: np.concatenate([level[k] for level in levels]) for k in levels[0]}
        # Numbers of nodes and symbols fit 32 bits for any sequence that fits in memory.
        self._nodes = {k: v.astype(np.int32) for k, v in joined_levels.items()}

    def agreement(self, a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
        """For how many numbers the sequence reads alike from places ``a`` and ``b`` (never equal).

        Reads forwards with ``ahead``, else backwards; both include the places themselves.
        """
        symbol, size, up = self._nodes["symbol"], self._nodes["size"], self._nodes["up"]
        run, down, sign = (self._nodes["ahead"], self._nodes["first"], 1) if ahead else (self._nodes["behind"], self._nodes["last"], -1)
        total = np.zeros(len(a), np.int64)
        todo, a, b = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        while len(todo):
            same = symbol[a] == symbol[b]
            above_a, above_b = up[a], up[b]
            # Only the outermost part of a larger symbol may be swapped for it.
            rise = same & (above_a >= 0) & (above_b >= 0) & (down[above_a] == a) & (down[above_b] == b)
            rise &= symbol[above_a] == symbol[above_b]
            steps = np.where(same & ~rise, np.minimum(run[a], run[b]), 0).astype(np.int64)
            total[todo] += steps * size[a]
            a = np.where(rise, above_a, np.where(same, a + sign * steps, down[a]))
            b = np.where(rise, above_b, np.where(same, b + sign * steps, down[b]))
            going = a >= 0
            todo, a, b = todo[going], a[going], b[going]
        return total
