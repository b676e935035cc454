"""Hashes of words and word windows, computed for a whole Arrow text column at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased; every other
character counts as it is.  All hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20240611))
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_WINDOW_FACTORS = _RANDOM.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {b: np.ones(1, dtype=np.uint64) for b in (_BASE, _BASE_INVERSE)}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1 modulo 2**64, kept for later calls."""
    if len(_powers[base]) < n:
        table = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


#: Most rows of a piece: row numbers and hashes share 64 bits while sets are sorted.
_ROW_BITS = 12


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``max_bytes`` of text, so that working memory stays small."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), start + (1 << _ROW_BITS), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of a text column as they are written, and where each row's words begin (one offset more than rows).

    Only ASCII white space separates words.  A null row has none.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    pieces = pc.ascii_split_whitespace(column.fill_null(""))
    words = pieces.flatten()  # white space at either end of a row leaves an empty piece there
    filled = pc.not_equal(words, "")
    before = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
    offsets = pieces.offsets.to_numpy()
    return words.filter(filled), before[offsets - offsets[0]]


#: Unicode white space beyond ASCII with ASCII white space after it, in UTF-8.
_MIXED_SPACE = re.compile(rb"(?:\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)"
                          rb"(?=[\t-\r ])")


def split_before_space(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """A text column cut where runs of white space begin, and where each row's pieces begin (one offset more than rows).

    The pieces of a row add up to its text.  Runs that begin with a character beyond ASCII don't cut it.
    """
    data, offsets = text_buffer(column)
    space = SPACE[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:-1] = space[1:] & ~space[:-1]
    begins[[m.end() for m in _MIXED_SPACE.finditer(data)]] = False
    begins[offsets] = True
    cuts = np.flatnonzero(begins)
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
    return pieces, np.searchsorted(cuts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE,
               window: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One hash per word of all rows, in order, and the word's first and last byte.

    ``space`` marks the bytes that separate words.  ``window`` bounds the working memory.
    """
    hashes = [np.zeros(0, dtype=np.uint64)]
    starts, ends = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    at, total = 0, len(data)
    while at < total:
        stop = min(at + window, total)
        while stop < total:  # cut where no word runs across
            breaks = np.flatnonzero(space[data[at:stop]])
            row = offsets[np.searchsorted(offsets, stop, side="right") - 1]
            cut = max(at + breaks[-1] + 1 if len(breaks) else at, row)
            if cut > at:
                stop = int(cut)
                break
            stop = min(stop + window, total)
        part = LOWER[data[at:stop]]
        is_space = space[part]
        first_in_row = np.zeros(len(part) + 1, dtype=bool)
        inner = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop, side="right")] - at
        first_in_row[inner] = True
        first_in_row[[0, -1]] = True
        gap_before = np.concatenate(([True], is_space[:-1])) | first_in_row[:-1]
        gap_after = np.concatenate((is_space[1:], [True])) | first_in_row[1:]
        begin = np.flatnonzero(~is_space & gap_before)
        last = np.flatnonzero(~is_space & gap_after)
        sums = np.concatenate((np.zeros(1, dtype=np.uint64),
                               np.cumsum(_BYTE_VALUES[part] * _power_table(_BASE, len(part)))))
        hashes.append(mix((sums[last + 1] - sums[begin]) * _power_table(_BASE_INVERSE, len(part))[begin]))
        starts.append(begin + at)
        ends.append(last + at)
        at = stop
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all rows, in order, and the row that each word belongs to."""
    hashes, starts, _ = word_spans(data, offsets)
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def window_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash per window of ``size`` consecutive words of one row, and the window's first word."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    n = len(words) - size + 1
    combined = words[:n] * _WINDOW_FACTORS[0]
    for k in range(1, size):
        combined += words[k:k + n] * _WINDOW_FACTORS[k]
    first = np.flatnonzero(rows[:n] == rows[size - 1:])
    return mix(combined[first]), first


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word windows of each row as ascending 52-bit hashes, and where each row's set begins.

    A row with fewer than ``size`` words has its whole word sequence as its only member; a row
    without words has none.  Takes the rows of one piece of ``text_slices``.
    """
    words, rows = word_hashes(data, offsets)
    n_rows = len(offsets) - 1
    shingles, first = window_hashes(words, rows, size)
    owner = rows[first]
    n_words = np.bincount(rows, minlength=n_rows)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        begins = np.cumsum(n_words) - n_words
        whole = n_words[short].astype(np.uint64) * _WINDOW_FACTORS[size]
        for k in range(size - 1):
            has = n_words[short] > k
            whole[has] += words[begins[short[has]] + k] * _WINDOW_FACTORS[k]
        shingles, owner = np.concatenate((shingles, mix(whole))), np.concatenate((owner, short))
    hash_bits = np.uint64(64 - _ROW_BITS)
    both = np.sort(owner.astype(np.uint64) << hash_bits | shingles >> np.uint64(_ROW_BITS))
    if len(both):
        both = both[np.concatenate(([True], both[1:] != both[:-1]))]
    counts = np.bincount((both >> hash_bits).astype(np.int64), minlength=n_rows)
    return both & np.uint64((1 << (64 - _ROW_BITS)) - 1), np.concatenate(([0], np.cumsum(counts)))


def ngram_cells(data: np.ndarray, size: int, cells: int) -> np.ndarray:
    """A table cell below ``cells`` (a power of two) for each run of ``size`` bytes, by its first byte."""
    n = max(0, len(data) - size + 1)
    code = np.full(n, size, dtype=np.uint32)
    for k in range(size):
        code *= np.uint32(0x01000193)
        code ^= data[k:k + n]
    code *= np.uint32(0x9E3779B1)
    return code >> np.uint32(32 - (cells.bit_length() - 1))
