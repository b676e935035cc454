"""Finding benchmark questions in documents, also with other numbers, names or units.

Documents and benchmark items become templates: numbers, names and units are replaced by typed
placeholders, other words are lower-cased, punctuation is ignored.  Windows of five template
words are joined by hash, and so are windows of the words themselves, as a copy in other case
has no names to recognise.  An item counts as found in a document if the document holds enough
of its windows and, in one copy at least, its placeholders are filled consistently: one value of
the item always stands for one value of the copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.llm.tables import read_table, stored
from cityframe.llm.text import text_buffer, text_slices, window_hashes, word_spans

WINDOW = 5
#: Fewest words of a window that are no placeholders.
LITERALS = 2

#: Units of measure, money and time that a question may exchange.
UNITS = """mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer
kilometers kilometre kilometres mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons
ml cl l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours day days week weeks
month months year years dollar dollars cent cents euro euros usd eur gbp percent mph kmh degrees""".split()

#: Bytes outside words: everything in ASCII but letters and digits.
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[[ord(c) for c in ".!?:\n\""]] = True

_NUMBER, _NAME, _UNIT = (np.uint64(v) for v in (0x4E554D, 0x4E414D45, 0x554E4954))
_FILTER_BITS = 27
#: Sets hashes of plain words apart from those of templates.
_PLAIN = np.uint64(0x9E3779B97F4A7C15)


def _hashes_of(words: list[str]) -> np.ndarray:
    data, offsets = text_buffer(pa.array(words))
    return np.sort(word_spans(data, offsets, _BETWEEN)[0])


_UNIT_HASHES = _hashes_of(UNITS)


def _lowered(texts: pa.Array) -> pa.Array:
    """Lower case in place: texts whose length in bytes would change only have A-Z lowered."""
    lower = pc.utf8_lower(texts)
    return pc.if_else(pc.equal(pc.binary_length(lower), pc.binary_length(texts)), lower, pc.ascii_lower(texts))


def template(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words, original words, placeholder marks and rows of a text column.

    A number is a word of digits, a name a capitalised word inside a sentence, a unit one of
    ``UNITS`` after a number.
    """
    data, offsets = text_buffer(texts)
    lower, _ = text_buffer(_lowered(texts))
    words, starts, ends = word_spans(lower, offsets, _BETWEEN)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    digits = np.concatenate(([0], np.cumsum((data >= 48) & (data < 58), dtype=np.int64)))
    number = digits[ends + 1] - digits[starts] == ends + 1 - starts
    second = np.minimum(starts + (data[starts] >= 0xC0), ends)  # of a letter beyond ASCII
    capital = ((data[starts] != lower[starts]) | (data[second] != lower[second])) & (data[ends] == lower[ends])
    # Inside a sentence: the bytes since the word before end no sentence, and that word is of the same row.
    stops = np.concatenate(([0], np.cumsum(_SENTENCE_END[data], dtype=np.int64)))
    inside = np.zeros(len(words), dtype=bool)
    inside[1:] = (stops[starts[1:]] == stops[ends[:-1] + 1]) & (rows[1:] == rows[:-1])
    name = capital & inside & ~number
    at = np.minimum(np.searchsorted(_UNIT_HASHES, words), len(_UNIT_HASHES) - 1)
    unit = (_UNIT_HASHES[at] == words) & ~name
    unit[0:1] = False
    unit[1:] &= number[:-1] & inside[1:]
    shape = np.where(number, _NUMBER, np.where(name, _NAME, np.where(unit, _UNIT, words)))
    return shape, words, number | name | unit, rows


_WINDOWS = "hash long, window long, plain boolean, at long, slots array<bigint>"


def _windows(only_in: np.ndarray | None):
    """Windows of each row by template and by plain words, with their place and slots.

    ``window`` is the template's hash in both cases.  ``only_in`` is a filter of the hashes wanted;
    without it, windows of too few literals are left out in both forms.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shape, words, slot, rows = template(batch.column("text"))
            names, begins = window_hashes(shape, rows, WINDOW)
            filled = np.concatenate(([0], np.cumsum(slot, dtype=np.int64)))
            literal = filled[begins + WINDOW] - filled[begins] <= WINDOW - LITERALS
            for plain in (False, True):
                hashes = window_hashes(words, rows, WINDOW)[0] ^ _PLAIN if plain else names
                good = literal
                if only_in is not None:
                    cell = hashes >> np.uint64(64 - _FILTER_BITS)
                    good = (only_in[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    good &= plain | literal
                first = begins[good]
                if not len(first):
                    continue
                slots = [[int(v) for v in words[f:f + WINDOW][slot[f:f + WINDOW]].view(np.int64)] for f in first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(rows[first])), pa.array(hashes[good].view(np.int64)),
                     pa.array(names[good].view(np.int64)), pa.array(np.full(len(first), plain)),
                     pa.array(first - np.searchsorted(rows, rows[first])), pa.array(slots, pa.list_(pa.int64()))],
                    names=["row", "hash", "window", "plain", "at", "slots"])

    return windows


def _window_filter(windows: DataFrame) -> np.ndarray:
    """A bit for each leading ``_FILTER_BITS`` bits of a window's hash: 16 MB, however many windows there are."""
    words = (windows.withColumn("cell", F.shiftrightunsigned("hash", 64 - _FILTER_BITS))
             .select(F.shiftright("cell", 6).alias("word"), F.expr("shiftleft(1L, cast(cell & 63 as int))").alias("bit")))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.int64)
    table[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return table.view(np.uint8)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, percent: int = 75) -> DataFrame:
    """Benchmark items that documents contain.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns
    are ignored.  Returns ``doc_id``, ``item_id``, ``windows`` (different template windows of the
    item), ``found`` (how many of them the document holds, at least ``percent`` in 100) and
    ``same_values`` (true if so many agree in their numbers, names and units as well).  Items under five words cannot be
    told from chance and are never found; null and empty texts hold nothing.  Rows with the same
    ``doc_id`` count as one document, likewise items; null ids are ids of their own.
    """
    items = stored(benchmark.select(F.struct(F.col("item_id").alias("id")).alias("row"), "text")
                   .mapInArrow(_windows(None), f"row struct<id:{benchmark.schema['item_id'].dataType.simpleString()}>, {_WINDOWS}"),
                   "item-windows")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    hits = (docs.select(F.struct(F.col("doc_id").alias("id")).alias("row"), "text")
            .mapInArrow(_windows(_window_filter(items)), f"row struct<id:{id_type}>, {_WINDOWS}")
            .select(F.col("row").alias("doc"), "hash", F.col("at").alias("doc_at"), F.col("slots").alias("theirs")).distinct())
    sizes = items.groupBy("row").agg(F.count_distinct("window").alias("windows"), (F.max("at") + WINDOW).alias("length"))
    matches = stored(hits.join(items.distinct().withColumnsRenamed({"row": "item", "slots": "ours"}), "hash")
                     .withColumn("theirs", F.when(F.col("plain"), F.col("ours")).otherwise(F.col("theirs"))), "window-matches")
    verbatim = F.count_distinct(F.when(F.col("ours") == F.col("theirs"), F.col("window")))
    enough = (matches.groupBy("doc", "item").agg(F.count_distinct("window").alias("found"), verbatim.alias("verbatim"))
              .join(sizes.withColumnRenamed("row", "item"), "item").where(F.col("found") * 100 >= F.col("windows") * percent))
    same = F.col("verbatim") * 100 >= F.col("windows") * percent
    # Windows of one copy agree on where it begins, give or take a quarter of the item.  Place null is the whole document.
    step = F.floor((F.col("doc_at") - F.col("at")) / F.greatest(F.col("length") / 4, F.lit(1)))
    slot = F.col("slot")
    copies = (matches.join(enough.select("doc", "item", "windows", "length"), ["doc", "item"])
              .withColumn("place", F.explode(F.array(F.lit(None).cast("long"), step, step - 1)))
              .select("doc", "item", "windows", "place", "window", F.explode_outer(F.arrays_zip("ours", "theirs")).alias("slot"))
              .groupBy("doc", "item", "windows", "place")
              .agg(F.count_distinct("window").alias("held"), F.count_distinct(slot["ours"]).alias("values"),
                   F.count_distinct(F.when(slot["ours"].isNotNull(), slot)).alias("fillings")))
    # Each value of the item must stand for one value of the copy.
    consistent = (copies.where((F.col("held") * 100 >= F.col("windows") * percent) & (F.col("values") == F.col("fillings")))
                  .select("doc", "item", F.lit(True).alias("consistent")).distinct())
    return (enough.join(consistent, ["doc", "item"], "left").where(same | F.col("consistent"))
            .select(F.col("doc.id").alias("doc_id"), F.col("item.id").alias("item_id"), "windows", "found", same.alias("same_values")))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item of ``benchmark``, all columns kept."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    found = find_benchmark_items(docs.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark)
    return rows.join(found.select(F.col("doc_id").alias("text_key")).distinct(), "text_key", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table that the ``documents`` table contains."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
