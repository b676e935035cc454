"""Removing lines that nearly repeat another line of the corpus.

Lines are compared by their words, with A-Z lower-cased and white space ignored.  Each distinct
line gets a SimHash of its runs of three words, in blocks: two lines are compared if one block is
equal.  Equal weights would make nearly every bit depend on every run, and lines with a few edits
would seldom agree on a whole block.  So each block weighs the runs anew, a few much more than
the others; it stays as it is unless an edit hits one of those few.  Lines that meet become links
if the edit similarity of their word sequences is high enough.  Of each connected group of
lines the first occurrence stays, by ``doc_id`` and line number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.llm.tables import connected_components, read_table, stored
from cityframe.llm.text import mix, text_buffer, text_slices, window_hashes, word_hashes

#: Words of a run.
RUN = 3
#: Blocks of a line's SimHash.  More find more similar lines and cost more.
BLOCKS = 12
#: Odd numbers that give each block an order of its own.
_FACTORS = [pow(0x9E3779B97F4A7C15, 2 * k + 1, 2**64) for k in range(64)]
#: Runs that count in a block: the heaviest ones decide nearly all of its bits.
_HEAVIEST = 3
#: Groups of up to so many lines are compared pair by pair, all groups at once.
_SMALL = 8
#: Cells in which the words of a line are counted.
_CELLS = 64


def _edits(words: np.ndarray, similarity: float) -> np.ndarray:
    """Most edits between two similar lines of which the longer one has so many words."""
    return np.floor((1 - similarity) * words + 1e-9).astype(np.int64)


def simhash_blocks(words: np.ndarray, offsets: np.ndarray, blocks: int = BLOCKS) -> np.ndarray:
    """The 32-bit blocks of each line's SimHash, a row per line; ``offsets`` holds where lines begin.

    Lines of fewer than ``RUN`` words have zeros.
    """
    sizes = np.diff(offsets)
    runs, first = window_hashes(mix(words.astype(np.uint64) + np.uint64(1)), np.repeat(np.arange(len(sizes)), sizes), RUN)
    found = np.zeros((len(sizes), blocks), dtype=np.uint32)
    lines = np.flatnonzero(sizes >= RUN)
    if not len(lines):
        return found
    n_runs = sizes[lines] - RUN + 1
    begins = np.cumsum(n_runs) - n_runs
    for block in range(blocks):
        # A run's place between 0 and 1 in an order of the block's own; the first ones weigh most.
        place = (runs * np.uint64(_FACTORS[block]) >> np.uint64(32)).astype(np.uint32)
        total = np.zeros((len(lines), 32), dtype=np.float32)
        for k in range(_HEAVIEST):
            least = np.minimum.reduceat(place, begins)
            weight = (2.0**32 / (least + 1.0)).astype(np.float32) ** 2
            signs = np.unpackbits(mix(least.astype(np.uint64) + np.uint64(1)).astype(np.uint32).view(np.uint8).reshape(-1, 4), axis=1)
            total += (signs * np.float32(2) - np.float32(1)) * weight[:, None]
            if k + 1 < _HEAVIEST:
                place[place == np.repeat(least, n_runs)] = 2**32 - 1
        found[lines, block] = np.packbits(total > 0, axis=1).view(np.uint32).ravel()
    return found


def listed_blocks(words: np.ndarray, offsets: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Block values of the lines that allow an edit, each with the number of its block in the last byte, and their lines."""
    sizes = np.diff(offsets)
    lines = np.flatnonzero(_edits(np.floor(sizes / similarity + 1e-9), similarity) > 0)  # against the longest similar line
    lines = lines[sizes[lines] >= RUN]
    values = simhash_blocks(words, offsets)[lines].astype(np.int64)
    return (values << 8 | np.arange(BLOCKS)).ravel(), np.repeat(lines, BLOCKS)


def edit_distance(a: Sequence, b: Sequence) -> int:
    """Fewest insertions, deletions and replacements between two sequences (bit-parallel)."""
    if not len(a) or not len(b):
        return max(len(a), len(b))
    where: dict = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full, last, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    plus, minus = full, 0
    for y in b:
        same = where.get(y, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(diagonal | plus) & full, diagonal & plus
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 | 1, down << 1
        plus, minus = (down | ~(diagonal | up)) & full, diagonal & up & full
    return distance


def _similar(a: bytes, b: bytes, similarity: float) -> bool:
    a, b = np.frombuffer(a, dtype=np.uint16), np.frombuffer(b, dtype=np.uint16)
    longest, n = max(len(a), len(b)), min(len(a), len(b))
    most = (1 - similarity) * longest + 1e-9
    differ = np.flatnonzero(a[:n] != b[:n])
    if len(differ) + longest - n <= most:  # replacing these words and adding the rest is enough
        return True
    # Words that only one of the two holds need an edit each.
    _, word = np.unique(np.concatenate((a, b)), return_inverse=True)
    more = np.bincount(word[:len(a)], minlength=len(word)) - np.bincount(word[len(a):], minlength=len(word))
    if max(more[more > 0].sum(), -more[more < 0].sum()) > most:
        return False
    start = int(differ[0]) if len(differ) else n
    a, b, n = a[start:], b[start:], n - start
    differ = np.flatnonzero(a[len(a) - n:][::-1] != b[len(b) - n:][::-1])
    end = int(differ[0]) if len(differ) else n
    return edit_distance(a[:len(a) - end].tolist(), b[:len(b) - end].tolist()) <= most


_LINES = "doc_id long, text_key long, line int, key long, words binary"


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each line that has words: its place, its key and word sequence."""
    for batch in text_slices(batches):
        data, offsets = text_buffer(batch.column("text"))
        breaks = np.flatnonzero(data == 10) + 1
        begins = np.sort(np.concatenate((offsets[:-1], breaks)))  # of lines, in table order
        words, owner = word_hashes(data, np.append(begins, len(data)))
        if not len(words):
            continue
        first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        line = owner[first]
        row = np.searchsorted(offsets, begins[line], side="right") - 1
        number = line - np.searchsorted(begins, offsets[row], side="right") + 1
        place = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
        keys = np.add.reduceat(mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first)
        short = (words & np.uint64(0xFFFF)).astype(np.uint16)
        ends = np.append(first, len(words)).astype(np.int32) * 2
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), batch.column("text_key").take(pa.array(row)),
             pa.array(number.astype(np.int32)), pa.array((mix(keys) >> np.uint64(1)).astype(np.int64)),
             pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(short)])],
            names=["doc_id", "text_key", "line", "key", "words"])


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all lines of a column and where each line begins."""
    data, offsets = text_buffer(column)
    return np.frombuffer(data.tobytes(), dtype=np.uint16), offsets // 2


def _five_bytes(values: np.ndarray) -> bytes:
    """Block values with their block's number, without their empty upper bytes."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _deal_blocks(similarity: float, buckets: int):
    """The SimHash blocks of lines, dealt into buckets."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, line = listed_blocks(*_sequences(batch.column("words")), similarity)
            keys = batch.column("key").to_numpy()[line]
            bucket = (mix(values.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets))))
            used = np.flatnonzero(np.diff(ends))
            parts = [order[ends[b]:ends[b + 1]] for b in used]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), pa.array([_five_bytes(values[p]) for p in parts], pa.binary()),
                 pa.array([keys[p].tobytes() for p in parts], pa.binary())], names=["bucket", "value", "key"])

    return deal


def _meetings(table: pa.Table) -> pa.Table:
    """The groups of lines with an equal block in one bucket, each named by its lines."""
    packed, key = (np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=t) for c, t in (("value", np.uint8), ("key", np.int64)))
    value = np.zeros((len(key), 8), dtype=np.uint8)
    value[:, :5] = packed.reshape(-1, 5)
    value = value.view(np.int64).ravel()
    order = np.lexsort((key, value))
    value, key = value[order], key[order]
    begins = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
    ends = np.append(begins[1:], len(value))
    names = mix(np.add.reduceat(mix(key.view(np.uint64)), begins)).view(np.int64)
    shared = np.flatnonzero(ends - begins > 1)
    return pa.table({"meeting": pa.array(names[shared]), "block": pa.array((value[begins[shared]] & 255).astype(np.int32)),
                     "keys": pa.array([key[begins[i]:ends[i]] for i in shared], pa.list_(pa.int64()))})


def _link(similarity: float):
    """Links between similar lines of each meeting; rows come ordered by meeting.

    Any two similar lines of a meeting end up connected, directly or through others.  Two lines of
    a small meeting are left to the meeting of their first equal block if that is another one.
    """

    def compare(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        meeting, key, block = (table.column(c).to_numpy() for c in ("meeting", "key", "block"))
        column = table.column("words")
        words, offsets = _sequences(column)
        sizes = np.diff(offsets)
        cells = np.repeat(np.arange(len(sizes)), sizes) * _CELLS + words % _CELLS
        counts = np.bincount(cells, minlength=len(sizes) * _CELLS).astype(np.int32).reshape(-1, _CELLS)

        edits = _edits(sizes, similarity)

        def similar(a, b):
            """Positions in ``b`` of the lines similar to ``a``, which is one line or as many as ``b``."""
            # An edit changes the length by one and the counts by two at most.
            most = np.maximum(edits[a], edits[b])
            near = np.flatnonzero(np.abs(sizes[a] - sizes[b]) <= most)
            a = a if np.ndim(a) == 0 else a[near]
            close = np.abs(counts[a] - counts[b[near]]).sum(axis=1) <= 2 * most[near]
            near, a = near[close], a if np.ndim(a) == 0 else a[close]
            if not len(near):
                return near
            pairs = zip(np.broadcast_to(a, near.shape), b[near])
            return near[[_similar(column[int(i)].as_py(), column[int(j)].as_py(), similarity) for i, j in pairs]]

        begins = np.flatnonzero(np.concatenate(([True], meeting[1:] != meeting[:-1])))[:len(meeting)]
        ends = np.append(begins[1:], len(meeting))
        small = np.repeat(ends - begins <= _SMALL, ends - begins)
        links = [np.zeros((0, 2), dtype=np.int64)]
        blocks = simhash_blocks(words, offsets)
        for step in range(1, _SMALL):
            a = np.flatnonzero(small[step:] & (meeting[step:] == meeting[:-step]))
            a = a[(blocks[a] == blocks[a + step]).argmax(axis=1) == block[a]]
            a = a[similar(a, a + step)]
            links.append(np.column_stack((key[a], key[a + step])))
        for begin, end in zip(begins, ends):
            earlier = blocks[begin:end, :block[begin]]
            if end - begin <= _SMALL or (earlier == earlier[0]).all(axis=0).any():  # all of them meet under an earlier block
                continue
            # Lines linked to one that was compared are compared with the rest in turn.
            rest, linked = np.arange(begin, end), []
            while len(rest):
                if not linked:
                    linked, rest = [rest[0]], rest[1:]
                line = linked.pop()
                found = similar(line, rest)
                if len(found):
                    links.append(np.column_stack((np.full(len(found), key[line]), key[rest[found]])))
                    linked.extend(rest[found])
                    rest = np.delete(rest, found)
        links = np.concatenate(links)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None  # rows of the meeting that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            meeting = batch.column("meeting").to_numpy()
            begin = int(np.searchsorted(meeting, meeting[-1]))
            if meeting[-1] != last:
                yield compare([*held, batch.slice(0, begin)])
                held, last = [], meeting[-1]
            held.append(batch.slice(begin))
        if held:
            yield compare(held)

    return link


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """``docs`` without the lines that repeat or nearly repeat an earlier one.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row with every column
    kept, ``text`` reduced to its remaining lines and ``lines_dropped``, how many went (in place of
    a column of that name).  Two
    lines are alike if the edit distance of their word sequences is at most ``1 - similarity``
    of the longer one.  Lines without words stay.  A null text stays null, an empty one empty.
    Rows that repeat both ``doc_id`` and text are one document and all keep the same lines.
    Rows with a null ``doc_id`` come first in the order of occurrences.  A few similar lines can miss
    each other, the fewer the more they have in common.  The blocks are dealt into
    ``spark.sql.shuffle.partitions`` hash buckets, so that setting bounds the memory of a task.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_key = F.xxhash64("text").alias("text_key")
    lines = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key, "text").mapInArrow(_lines, _LINES), "lines")
    place = F.struct("doc_id", "text_key", "line")
    firsts = stored(lines.groupBy("key").agg(F.min(place).alias("place"), F.first("words").alias("words")), "first-lines")
    meetings = stored(firsts.select("key", "words")
                      .mapInArrow(_deal_blocks(similarity, buckets), "bucket int, value binary, key binary")
                      .groupBy("bucket").applyInArrow(_meetings, "meeting long, block int, keys array<long>")
                      .groupBy("meeting").agg(F.min("block").alias("block"), F.first("keys").alias("keys")), "line-meetings")
    links = (meetings.select("meeting", "block", F.explode("keys").alias("key")).join(firsts.select("key", "words"), "key")
             .repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_link(similarity), "a long, b long"))
    groups = connected_components(links, "line-groups")
    # Each group keeps the first place of its lines.  Documents then compare their own lines with those that
    # stay in them, so that all places of a common line never meet in one task.
    kept = (firsts.select("key", "place").join(groups, F.col("key") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "key")).agg(F.min("place").alias("place")).select("place.*"))
    dropped = (lines.select("doc_id", "text_key", "line", F.lit(None).cast("int").alias("stays"))
               .unionByName(kept.select("doc_id", "text_key", "line", F.col("line").alias("stays")))
               .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
               .agg(F.array_except(F.collect_set("line"), F.collect_set("stays")).alias("_dropped"))
               .where(F.size("_dropped") > 0))
    return _without_lines(docs, text_key, dropped)


def _without_lines(docs: DataFrame, text_key, dropped: DataFrame) -> DataFrame:
    """``docs`` without the line numbers that ``dropped`` lists for ``_id`` and ``_key``."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), text_key)
    text, lines = F.col("row.text"), F.split("row.text", "\n")
    remaining = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("_dropped", i)), "\n")
    joined = rows.join(dropped, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    text = F.when(F.col("_dropped").isNull(), text).otherwise(remaining)
    return joined.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c)
                           for c in docs.columns if c != "lines_dropped"],
                         F.coalesce(F.size("_dropped"), F.lit(0)).alias("lines_dropped"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table with each line once in the corpus."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))
