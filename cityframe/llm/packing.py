"""Packing tokenised documents into training sequences of a fixed length.

Harmonic packing: a piece of more than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens
belongs to class ``k``, and a sequence of class ``k`` takes exactly ``k`` such pieces.  A worker
therefore fills its sequences without looking at any other worker.  A document whose length
would leave a gap is cut where the first part fills its class exactly.  Sequences that a worker
cannot complete are opened again and packed together with those of the others.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.llm.tables import read_table, stored
from cityframe.llm.text import text_slices
from cityframe.llm.tokens import WordEncoder, tokenizer_path

#: A piece stays whole if the gap it leaves is at most this share of the document's last tokens.
GAP = 1 / 64
#: Workers whose incomplete sequences meet in one task.
MEET = 64

_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
_NAMES = [c.split()[0] for c in _PIECES.split(", ")]
_TYPES = [pa.binary() if n == "ids" else pa.int64() for n in _NAMES]


@lru_cache(maxsize=1 << 16)
def cut(tokens: int, capacity: int) -> tuple[int, ...]:
    """Lengths of the pieces of a document's last ``tokens`` (fewer than ``capacity``)."""
    pieces, gap = [], GAP * tokens
    while tokens:
        per_sequence = capacity // tokens
        if capacity // per_sequence - tokens <= gap:
            pieces.append(tokens)
            break
        pieces.append(capacity // (per_sequence + 1))
        tokens -= pieces[-1]
    return tuple(pieces)


class Sequences:
    """Sequences being filled by one worker, a class at a time."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open = defaultdict(list)

    def add(self, piece: tuple) -> list[tuple]:
        """The rows of the sequence that ``piece`` completes, if it does."""
        per_sequence = self.capacity // piece[2]
        mine = self.open[per_sequence]
        mine.append(piece)
        return self._close(self.open.pop(per_sequence)) if len(mine) == per_sequence else []

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for piece in pieces:
            rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1
        return rows

    def rest(self) -> list[tuple]:
        """Pieces of incomplete sequences, without a place."""
        return [(*p, None, None) for pieces in self.open.values() for p in pieces]

    def best_fit(self, pieces: list[tuple]) -> list[tuple]:
        """Any pieces, longest first, each into the fullest sequence that has room."""
        room, sequences = [], []
        for piece in sorted(pieces, key=lambda p: -p[2]):
            at = bisect_left(room, (piece[2],))
            free, number = room.pop(at) if at < len(room) else (self.capacity, len(sequences))
            if number == len(sequences):
                sequences.append([])
            sequences[number].append(piece)
            if free > piece[2]:
                insort(room, (free - piece[2], number))
        return [row for s in sequences for row in self._close(s)]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(_NAMES), _TYPES)],
                                      names=_NAMES)


def _first_id(stage: int) -> int:
    """The first of 2**32 sequence ids that belong to this task alone."""
    return stage << 56 | TaskContext.get().partitionId() << 32


def _tokenise(tokenizer: str, end_id: int, capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequences, end = WordEncoder.load(tokenizer), Sequences(capacity, _first_id(0)), end_id.to_bytes(4, "little")
        for batch in text_slices(batches, max_bytes=8 << 20):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.ids(batch.column("text"))):
                ids += end
                tokens, start = len(ids) // 4, 0
                full = [capacity] * (tokens // capacity)
                for length in (*full, *cut(tokens % capacity, capacity)):
                    rows += sequences.add((doc_id, start, length, tokens, ids[4 * start:4 * (start + length)]))
                    start += length
            yield _batch(rows)
        yield _batch(sequences.rest())

    return pack


def _pack_rest(capacity: int, stage: int, last: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences(capacity, _first_id(stage))
        pieces = (p for batch in batches for p in zip(*(batch.column(c).to_pylist() for c in _NAMES[:5])))
        if last:
            yield _batch(sequences.best_fit(list(pieces)))
        else:
            yield _batch([row for p in pieces for row in sequences.add(p)] + sequences.rest())

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Token pieces of ``docs`` and their places in sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer`` is a
    tokenizers file that every worker can read; ``end_id`` follows each document.  Returns one row
    per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``ids`` (unsigned little-endian 32-bit integers), ``sequence_id`` and
    ``offset`` in that sequence.  A null or empty text is its ``end_id`` alone; repeated rows are
    packed as often as they occur; a null ``doc_id`` stays null.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(source.mapInArrow(_tokenise(tokenizer, end_id, capacity), _PIECES), "pieces")
    packed, rest, stage = pieces.where("sequence_id is not null"), pieces.where("sequence_id is null"), 1
    workers = max(1, len(pieces.inputFiles()))
    while True:
        workers = -(-workers // MEET)
        pieces = stored(rest.repartition(workers).mapInArrow(_pack_rest(capacity, stage, workers == 1), _PIECES), "pieces")
        packed = packed.unionByName(pieces.where("sequence_id is not null"))
        if workers == 1:
            return packed
        rest, stage = pieces.where("sequence_id is null"), stage + 1


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` in sequences of 4096 tokens, with a checksum in place of their ids."""
    packed = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed for training."""
    return packed_pieces(read_table(spark, folder, "documents"))
