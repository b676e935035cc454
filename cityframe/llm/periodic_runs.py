"""Stretches of text that repeat themselves word for word, and texts without the repetitions.

A run is a maximal stretch of words with a smallest period, say ``a b c a b c a b c a b c``.
Every run of period q that is long enough covers a point of a grid with steps of a few q, so the
grids of all periods together give about n log n places to look at in a text of n words.  How
far a repetition reaches from such a place is the longest common extension of two positions.  A
run-length grammar of the text answers that: rounds of replacing repeated symbols and rounds of
replacing pairs of symbols shrink the text to a single symbol, equal stretches turn into equal
symbols, and two positions are compared by climbing while their symbols agree and descending
where they differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityframe.llm.text import split_words, text_slices

#: Places of the grid that are looked at together.
_BLOCK = 1 << 20


class Grammar:
    """A sequence of non-negative integers, compressed for comparing its positions.

    The last element must occur nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        #: Per level: its symbols, the parent of each, the first child of each parent, and whether children repeat.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, bool]] = []
        symbols, free, salt = symbols.astype(np.int64), int(symbols.max(initial=0)) + 1, 0
        while len(symbols) > 1:
            begins = np.concatenate(([True], symbols[1:] != symbols[:-1]))
            if not begins.all():
                symbols, free = self._replace(symbols, begins, free, True)
            salt += 1
            left = (symbols + salt) * 0x9E3779B97F4A7C1 >> 33 & 1 == 1
            pairs, other = left[:-1] & ~left[1:], left[1:] & ~left[:-1]
            if other.sum() > pairs.sum():
                pairs = other
            if pairs.any():
                symbols, free = self._replace(symbols, np.concatenate(([True], ~pairs)), free, False)

    def _replace(self, symbols: np.ndarray, begins: np.ndarray, free: int, repeated: bool) -> tuple[np.ndarray, int]:
        """Join every symbol that doesn't begin a group to the one before; equal groups get equal new symbols."""
        first = np.flatnonzero(begins)
        length = np.diff(np.append(first, len(symbols)))
        above, joined = symbols[first], np.flatnonzero(length > 1)
        second = length[joined] if repeated else symbols[first[joined] + 1]
        names, name = np.unique(above[joined] << 32 | second, return_inverse=True)
        above[joined] = free + name
        self.levels.append((symbols, np.cumsum(begins) - 1, np.append(first, len(symbols)), repeated))
        return above, free + len(names)

    def extension(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many elements from each ``i`` on equal those from the other position ``j`` on."""
        a, b = i.astype(np.int64), j.astype(np.int64)
        top = np.zeros(len(a), dtype=np.int64)

        def advance(at: np.ndarray, level: int) -> None:
            _, parent, first, repeated = self.levels[level]
            x, y = a[at], b[at]
            step = np.minimum(first[parent[x] + 1] - x, first[parent[y] + 1] - y) if repeated else 1
            a[at], b[at] = x + step, y + step

        rising = np.arange(len(a))
        for level, (symbols, parent, first, _) in enumerate(self.levels):
            top[rising] = level
            ready = []
            while len(rising):
                rising = rising[symbols[a[rising]] == symbols[b[rising]]]
                x, y = a[rising], b[rising]
                aligned = (first[parent[x]] == x) & (first[parent[y]] == y)
                ready.append(rising[aligned])
                rising = rising[~aligned]
                advance(rising, level)
            rising = np.concatenate(ready) if ready else rising
            if not len(rising):
                break
            a[rising], b[rising] = parent[a[rising]], parent[b[rising]]
        order = np.argsort(-top, kind="stable")
        for level in range(int(top.max(initial=0)), -1, -1):
            here = order[:np.searchsorted(-top[order], -level, side="right")]
            if level < int(top.max(initial=0)):
                higher = order[:np.searchsorted(-top[order], -level, side="left")]
                first = self.levels[level][2]
                a[higher], b[higher] = first[a[higher]], first[b[higher]]
            symbols = self.levels[level][0]
            while len(here):
                here = here[symbols[a[here]] == symbols[b[here]]]
                advance(here, level)
        return a - i


def find_runs(words: np.ndarray, offsets: np.ndarray, exponent: int = 4, shortest: int = 6) -> np.ndarray:
    """Runs of each row as an array with the columns row, start, length and period, in that order.

    ``words`` are numbers from 0 that stand for the words of all rows, and row r has those from
    ``offsets[r]`` to ``offsets[r + 1]``.  A run has at least ``exponent`` periods (2 or more)
    and ``shortest`` words.
    """
    n_rows, lengths = len(offsets) - 1, np.diff(offsets)
    # A separator of its own before, between and after the rows ends every comparison there.
    marks = np.arange(n_rows + 1) + int(words.max(initial=0)) + 1
    text = np.insert(words.astype(np.int64), offsets, marks)
    begins = offsets[:-1] + np.arange(n_rows) + 1
    forward, backward = Grammar(text), Grammar(text[::-1])
    row = np.repeat(np.arange(n_rows), lengths // exponent)
    period = np.arange(len(row)) - np.searchsorted(row, row) + 1
    step = period * (exponent - 1)
    places = (lengths[row] - period - 1) // step + 1
    ends = np.cumsum(places)
    found, at = [np.zeros((0, 3), dtype=np.int64)], 0
    while at < len(row):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] - places[at] + _BLOCK, side="right")))
        which = np.repeat(np.arange(at, stop), places[at:stop])
        k = np.arange(len(which)) - np.repeat(ends[at:stop] - places[at:stop] - (ends[at] - places[at]), places[at:stop])
        i, q = begins[row[which]] + step[which] * k, period[which]
        same = text[i] == text[i + q]
        i, q = i[same], q[same]
        end = i + q + forward.extension(i, i + q)
        start = i - backward.extension(len(text) - i, len(text) - i - q)
        long = end - start >= np.maximum(shortest, exponent * q)
        found.append(np.unique(np.column_stack((start, end, q))[long], axis=0))
        at = stop
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch with period q has all multiples of q as periods too; the smallest comes first.
    runs = runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))] if len(runs) else runs
    row = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs = np.column_stack((row, runs[:, 0] - begins[row], runs[:, 1] - runs[:, 0], runs[:, 2]))
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _search(exponent: int, shortest: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, offsets = split_words(batch.column("text"))
            codes = words.dictionary_encode().indices.to_numpy()
            runs = find_runs(codes, offsets, exponent, shortest)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            begin = offsets[runs[:, 0]] + runs[:, 1]
            np.add.at(change, begin + runs[:, 3], 1)
            np.add.at(change, begin + runs[:, 2], -1)
            kept = np.cumsum(change[:-1]) == 0
            left = np.concatenate(([0], np.cumsum(kept)))[offsets]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.filter(pa.array(kept))), " ")
            of_row = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(of_row), fields), texts],
                names=["doc_id", "runs", "collapsed"])

    return search


def periodic_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """Runs of repeated words in each text of ``docs``, and the text with each run cut to its first period.

    Words are separated by ASCII white space and compared as they are written.  A run is a
    stretch of words with smallest period q, of at least ``exponent`` times q and ``shortest``
    words, that no neighbouring word extends.  Returns one row per input row: ``doc_id``, ``runs``
    (``start``, ``length`` and ``period`` in words, by start and period) and ``collapsed``, the
    words that are left, joined by single spaces.  A null, empty or blank text has no runs and
    collapses to an empty text.  Repeated rows come back repeated; other columns are ignored.
    Texts are searched where they lie, without a shuffle, in memory that grows with the longest one.
    """
    if exponent < 2:
        raise ValueError("a run has at least two periods")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(_search(exponent, shortest), "doc_id long, runs array<struct<start long, length long, period long>>, "
                                                          "collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One short row per document from ``periodic_runs``: its longest run, and digests of all runs and of the text left.

    The longest run is the first of those of greatest length.  Without a run its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("m"), listed.alias("listed"),
                        "collapsed").select(
        "doc_id", "n_runs", (-F.col("m.before")).alias("start"), F.col("m.length").alias("length"),
        (-F.col("m.finer")).alias("period"), F.expr("1000 * m.length div -m.finer").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
