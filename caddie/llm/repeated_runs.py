"""Finds where a text repeats itself word for word, back to back.

A run is a stretch of words in which every word equals the one a period
earlier, at least two periods long, and not extendable on either side.  A run
of a given period must hold one place of a grid about as coarse as the period
itself, so few places have to be tried: for all periods together, about n log n
for a text of n words.  Where a few words agree across a period, a grammar of
the text (:mod:`caddie.llm.word_grammar`) tells exactly how far they agree in
both directions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caddie.llm.batches import by_bytes
from caddie.llm.word_grammar import Grammar

# Shortest run, in words.  Shorter ones, such as "very very", are ordinary speech.
MIN_WORDS = 12
# Words that must agree across a period before the grammar is asked.
_ANCHOR = 3
_WORD = re.compile("[^\x20\x09-\x0d]+")
_RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
_FOUND = T.StructType([T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())])


def _anchors(sequence: np.ndarray) -> np.ndarray:
    """One number for the words from each place on; different words may share one."""
    wide = sequence.view(np.uint64)
    key = np.zeros(max(len(wide) - _ANCHOR + 1, 0), np.uint64)
    for k in range(_ANCHOR):
        key = key * np.uint64(0x9E3779B97F4A7C15) + wide[k : k + len(key)]
    return key


def _grid_places(anchors: np.ndarray, period: int) -> np.ndarray:
    """Places of the period's grid whose words agree with those one period later."""
    agreeing = max(MIN_WORDS - period, period)  # words of the shortest run that have a partner a period later
    step = agreeing - _ANCHOR + 1
    return np.flatnonzero(anchors[:-period:step] == anchors[period::step]) * step


def _sequence(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one row with a different negative number around each, and where each begins."""
    parts = [np.array([-1])]
    for k, words in enumerate(texts):
        parts += [words, np.array([-2 - k])]
    return np.concatenate(parts), np.cumsum([1, *(len(words) + 1 for words in texts)])[:-1]


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Rows of start, length and smallest period for each text, given as the numbers of its words."""
    none = np.empty((0, 3), np.int64)
    found = [none] * len(texts)
    longest = max(map(len, texts), default=0) // 2
    sequence, begins = _sequence(texts)
    anchors = _anchors(sequence)
    hits = [_grid_places(anchors, p) for p in range(1, longest + 1)]
    able = np.unique(np.searchsorted(begins, np.concatenate(hits), "right") - 1) if hits else np.empty(0, int)
    if not len(able):
        return found

    # Most texts repeat nothing; the others get a grammar.
    texts = [texts[k] for k in able]
    sequence, begins = _sequence(texts)
    anchors, grammar = _anchors(sequence), Grammar(sequence)
    longest = max(map(len, texts)) // 2
    period_at, end_at = np.ones(len(sequence), np.int64), np.zeros(len(sequence), np.int64)
    runs = [none]
    low = 1
    while low <= longest:
        periods = range(low, min(2 * low, longest + 1))
        places = [_grid_places(anchors, p) for p in periods]
        period = np.repeat(np.array(periods), [len(x) for x in places])
        at = np.concatenate(places)
        # A known run answers for all multiples of its period.
        known = (end_at[at] >= at + period) & (period % period_at[at] == 0)
        at, period = at[~known], period[~known]
        ahead = grammar.agreement(at, at + period, ahead=True)
        behind = grammar.agreement(at, at + period, ahead=False) - 1
        stretch = np.stack((at - behind, period + ahead + behind, period), axis=1)
        stretch = stretch[(ahead > 0) & (stretch[:, 1] >= np.maximum(MIN_WORDS, 2 * period))]
        stretch = np.unique(stretch, axis=0)
        runs.append(stretch)
        for start, length, p in stretch[stretch[:, 1] >= 4 * stretch[:, 2]].tolist():
            if start + length > end_at[start]:
                period_at[start : start + length], end_at[start : start + length] = p, start + length
        low *= 2
    rows = np.unique(np.concatenate(runs), axis=0)
    # The same stretch also has multiples of its period; rows are sorted, so the smallest comes first.
    again = np.concatenate(([False], (rows[1:, :2] == rows[:-1, :2]).all(axis=1)))[: len(rows)]
    rows = rows[~again]
    owner = np.searchsorted(begins, rows[:, 0], "right") - 1
    rows[:, 0] -= begins[owner]
    for k in np.unique(owner):
        mine = rows[owner == k]
        found[able[k]] = mine[np.lexsort((mine[:, 2], mine[:, 0]))]
    return found


def without_repeats(words: list[str], runs: np.ndarray) -> list[str]:
    """The words outside of all runs, and the first period of each that no other run repeats."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]


def with_repeated_runs(docs: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """``docs`` with a column ``into``: the text's ``runs`` and the text ``collapsed`` to one period of each.

    A run has its ``start`` (number of its first word), ``length`` and smallest
    ``period``, all in words; runs are sorted by start, then period, and have at
    least 12 words and two periods.  Words are what stands between spaces, tabs
    and line ends, compared exactly.  ``collapsed`` joins the words that stay
    by single spaces.  A NULL text, like one without words, has no runs and
    collapses to the empty text.  A column already named ``into`` is replaced.
    """
    at = docs.columns.index(text)
    kept = [i for i, c in enumerate(docs.columns) if c.lower() != into.lower()]
    schema = T.StructType([*(docs.schema[i] for i in kept), T.StructField(into, _FOUND)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, at):
            words = [_WORD.findall(t or "") for t in batch.column(at).to_pylist()]
            numbers: dict[str, int] = {}
            texts = [np.array([numbers.setdefault(w, len(numbers)) for w in ws], np.int64) for ws in words]
            runs = find_runs(texts)
            flat = np.concatenate([np.empty((0, 3), np.int64), *runs])
            listed = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, runs)]).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat.T], _RUN.names),
            )
            collapsed = pa.array([" ".join(without_repeats(*pair)) for pair in zip(words, runs, strict=True)], pa.string())
            result = pa.StructArray.from_arrays([listed, collapsed], _FOUND.names)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), result], schema.names)

    return docs.mapInArrow(search, schema)


def run_digests(found: DataFrame, id: str = "doc_id", repetition: str = "repetition") -> DataFrame:
    """Per text: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first is reported, then that of the smaller
    period.  ``exponent_milli`` is how many thousandths of its period it lasts.
    """
    runs = F.col(repetition)["runs"]
    order = lambda r: F.struct(-r["length"], r["start"], r["period"])
    longest = F.array_min(F.transform(runs, order))
    listed = F.transform(runs, lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    start, length, period = longest["start"], -longest["col1"], longest["period"]
    return found.select(
        id,
        F.size(runs).cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col(repetition)["collapsed"].cast("binary"), 256).alias("collapsed_sha256"),
    )
