"""How the vocabulary of each source differs from that of the other sources of its language.

Texts are cut at white space into chunks.  A corpus has far fewer distinct chunks than words, so
the chunks of each piece of the table are counted first.  All counts of a chunk meet in one hash
bucket, where it is taken apart into its terms once and the terms are joined back to the counts.

A term has to occur in enough documents.  To tell apart documents that hold several chunks with
the same term, ids travel with the counts, but of each chunk only as many as a term needs: a list
that was cut proves by itself that there are enough, and one that wasn't is complete.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityframe.llm.tables import read_table, stored
from cityframe.llm.text import split_words, text_buffer, text_slices

#: A term is a run of ASCII letters and of characters beyond ASCII; A-Z count as a-z.
_TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
_SCALE = 1_000_000_000


def _pieces(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.Table]:
    """Rows joined until they hold ``max_bytes`` of text, so that common chunks are counted together."""
    waiting, size = [], 0
    for batch in text_slices(batches, max_bytes=max_bytes // 4):
        waiting.append(batch)
        size += int(text_buffer(batch.column("text"))[1][-1])
        if size >= max_bytes:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if size:
        yield pa.Table.from_batches(waiting)


def _first_of_each(keys: np.ndarray, most: int) -> np.ndarray:
    """Marks the first ``most`` elements of each stretch of equal keys."""
    begins = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), dtype=bool), keys[1:] != keys[:-1])))
    return np.arange(len(keys)) - np.repeat(begins, np.diff(np.append(begins, len(keys)))) < most


def _lists(values, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values if isinstance(values, pa.Array) else pa.array(values))


_CHUNKS = ("bucket int, lang string, first int, names array<string>, chunks array<string>, of_count array<int>, "
           "sources array<int>, counts array<bigint>, of_id array<int>, ids array<bigint>")


class _Dealt:
    """Chunks of one language, numbered in the order of their hash buckets.

    ``place`` has the number of each.  What is counted by them is packed as one row per bucket.
    """

    def __init__(self, chunks: pa.Array, buckets: int):
        bucket = np.fromiter(map(zlib.crc32, chunks.cast(pa.binary()).to_pylist()), np.int64, len(chunks)) % buckets
        order = np.argsort(bucket, kind="stable")
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))
        self.chunks = chunks.take(pa.array(order))
        self.bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))

    def packed(self, lang: str, sources: list[str], used: np.ndarray, counts: np.ndarray, held: np.ndarray,
               ids: np.ndarray) -> pa.RecordBatch:
        """``used`` are ascending chunk * sources + source, each with a count; ``held`` ascending chunk * ids + id.

        In a row chunks are numbered from ``first`` on.  ``counts`` are the occurrences of the chunks
        ``of_count`` in the ``sources`` with those places in ``names``; ``ids`` are documents that
        hold the chunks ``of_id``.
        """
        buckets, n_sources, n_ids = len(self.bounds) - 1, max(1, len(sources)), max(1, len(ids))
        by_count, by_id = np.searchsorted(used // n_sources, self.bounds), np.searchsorted(held // n_ids, self.bounds)
        batch = pa.RecordBatch.from_arrays([
            pa.array(np.arange(buckets, dtype=np.int32)), pa.array([lang] * buckets, pa.string()),
            pa.array(self.bounds[:-1].astype(np.int32)), pa.array([sources] * buckets, pa.list_(pa.string())),
            _lists(self.chunks, self.bounds),
            _lists((used // n_sources).astype(np.int32), by_count), _lists((used % n_sources).astype(np.int32), by_count),
            _lists(counts.astype(np.int64), by_count), _lists((held // n_ids).astype(np.int32), by_id),
            _lists(ids[held % n_ids], by_id)], names=[c.split()[0] for c in _CHUNKS.split(", ")])
        return batch.filter(pa.array(np.diff(self.bounds) > 0))


def _count_chunks(buckets: int, enough: int, max_bytes: int):
    """Chunks of each piece and language by hash bucket, with at most ``enough`` ids for each."""

    def count_language(lang: str, rows: pa.Table) -> pa.RecordBatch:
        words, offsets = split_words(rows.column("text"))
        words = words.dictionary_encode()
        dealt, lengths = _Dealt(words.dictionary, buckets), np.diff(offsets)
        chunk = dealt.place[words.indices.to_numpy()]
        source = rows.column("source").combine_chunks().dictionary_encode()
        ids, doc = np.unique(rows.column("doc_id").to_numpy(), return_inverse=True)
        used, counts = np.unique(chunk * len(source.dictionary) + np.repeat(source.indices.to_numpy(), lengths), return_counts=True)
        held = np.unique(chunk * len(ids) + np.repeat(doc, lengths))
        return dealt.packed(lang, source.dictionary.to_pylist(), used, counts, held[_first_of_each(held // len(ids), enough)], ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches, max_bytes):
            langs = piece.column("lang").combine_chunks().dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                yield count_language(lang, piece.filter(pa.array(langs.indices.to_numpy() == code)))

    return count


def _joined(table: pa.Table, column: str) -> tuple[pa.Array, np.ndarray]:
    """All elements of a list column, and how many each row has."""
    lists = table.column(column).combine_chunks()
    return lists.flatten(), np.diff(lists.offsets.to_numpy())


def _meet(keys: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key k the places ``begins[k]`` to ``begins[k + 1]``, and which key each is for."""
    n = begins[keys + 1] - begins[keys]
    owner = np.repeat(np.arange(len(keys)), n)
    return np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + begins[keys][owner], owner


def _by_term(table: pa.Table, enough: int, buckets: int) -> tuple[_Dealt, list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Takes each distinct chunk of a bucket apart once and adds up its counts by term, as ``_Dealt.packed`` wants them."""
    texts, n = _joined(table, "chunks")
    coded = texts.dictionary_encode()
    code = coded.indices.to_numpy().astype(np.int64)
    shift = np.cumsum(n) - n - table.column("first").to_numpy()  # from a row's numbers to places in ``code``
    names, n_names = _joined(table, "names")
    names = names.dictionary_encode()

    terms, term_of, chunk_of = {}, [], []
    for chunk, text in enumerate(coded.dictionary.cast(pa.binary()).to_pylist()):
        for term in _TERM.findall(text):
            term_of.append(terms.setdefault(term.lower(), len(terms)))
            chunk_of.append(chunk)
    dealt = _Dealt(pa.array(list(terms), pa.binary()).cast(pa.string()), buckets)
    term_of, chunk_of = dealt.place[np.array(term_of, dtype=np.int64)], np.array(chunk_of, dtype=np.int64)

    def by_chunk(column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order of a column's elements by chunk, where each chunk's begin, and the row of each."""
        numbers, n = _joined(table, column)
        row = np.repeat(np.arange(len(n)), n)
        chunk = code[numbers.to_numpy() + shift[row]]
        order = np.argsort(chunk, kind="stable")
        return order, np.searchsorted(chunk[order], np.arange(len(coded.dictionary) + 1)), row

    order, begins, row = by_chunk("of_count")
    source = names.indices.to_numpy()[_joined(table, "sources")[0].to_numpy() + (np.cumsum(n_names) - n_names)[row]]
    at, owner = _meet(chunk_of, begins)
    used, group = np.unique(term_of[owner] * len(names.dictionary) + source[order][at], return_inverse=True)
    counts = np.zeros(len(used), dtype=np.int64)
    np.add.at(counts, group, _joined(table, "counts")[0].to_numpy()[order][at])

    order, begins, _ = by_chunk("of_id")
    at, owner = _meet(chunk_of, begins)
    ids, doc = np.unique(_joined(table, "ids")[0].to_numpy(), return_inverse=True)
    held = np.unique(term_of[owner] * len(ids) + doc[order][at])
    return dealt, names.dictionary.to_pylist(), used, counts, held[_first_of_each(held // max(1, len(ids)), enough)], ids


def _split_chunks(enough: int, buckets: int):
    """Chunks of a bucket and language to terms, dealt into buckets of their own."""

    def split(table: pa.Table) -> pa.Table:
        dealt, *counted = _by_term(table, enough, buckets)
        return pa.Table.from_batches([dealt.packed(table.column("lang")[0].as_py(), *counted)])

    return split


def _common_terms(enough: int):
    """Counts of the terms of a bucket and language that occur in ``enough`` documents."""

    def common(table: pa.Table) -> pa.Table:
        dealt, sources, used, counts, held, ids = _by_term(table, enough, 1)
        documents = np.bincount(held // max(1, len(ids)), minlength=len(dealt.chunks))
        term = used // max(1, len(sources))
        kept = documents[term] >= enough
        term, source = term[kept], used[kept] % max(1, len(sources))
        return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(term), pa.string()),
                         "source": pa.array(sources, pa.string()).take(pa.array(source)),
                         "term": dealt.chunks.take(pa.array(term)), "n": pa.array(counts[kept])})

    return common


def term_counts(docs: DataFrame, enough: int = 30, max_bytes: int = 16 << 20) -> DataFrame:
    """Occurrences (``lang``, ``source``, ``term``, ``n``) of the terms that ``enough`` documents of the language hold.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; nulls in the last three are empty
    texts.  Rows with the same ``doc_id`` are one document, those without one are another.  The
    chunks, and then their terms, are dealt into ``spark.sql.shuffle.partitions`` hash buckets, so
    that setting bounds the memory of a task; ``max_bytes`` of text are counted at a time.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filled = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc_id"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    chunks = filled.where(r"text rlike '\\S'").mapInArrow(_count_chunks(buckets, enough, max_bytes), _CHUNKS)
    terms = chunks.groupBy("bucket", "lang").applyInArrow(_split_chunks(enough, buckets), _CHUNKS)
    return terms.groupBy("bucket", "lang").applyInArrow(_common_terms(enough), "lang string, source string, term string, n long")


def _distances(groups: pa.Table, terms: pa.Table) -> pa.Table:
    """Sums over the given terms of the differences between all sources of one language."""
    names = groups.column("source").to_pylist()
    place = {name: i for i, name in enumerate(names)}
    absent = groups.column("absent").to_numpy()
    sums = np.zeros((len(names), len(names)), dtype=np.int64)
    if terms.num_rows:
        coded, source = terms.column("term").combine_chunks().dictionary_encode(), terms.column("source").combine_chunks().dictionary_encode()
        column = np.array([place[s] for s in source.dictionary.to_pylist()])[source.indices.to_numpy()]
        order = np.argsort(coded.indices.to_numpy(), kind="stable")
        row, column, shares = coded.indices.to_numpy()[order], column[order], terms.column("p").to_numpy()[order]
        step = max(1, (1 << 20) // len(names))
        for low in range(0, len(coded.dictionary), step):
            a, b = np.searchsorted(row, [low, low + step])
            dense = np.tile(absent, (min(step, len(coded.dictionary) - low), 1))
            dense[row[a:b] - low, column[a:b]] = shares[a:b]
            for i in range(len(names)):
                sums[i] += np.abs(dense - dense[:, i:i + 1]).sum(axis=0)
    i, j = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.array([groups.column("lang")[0].as_py()] * len(i), pa.string()),
                     "source": pa.array([names[k] for k in i], pa.string()), "item": pa.array([names[k] for k in j], pa.string()),
                     "value": pa.array(sums[i, j])})


def source_divergence(docs: DataFrame, enough: int = 30, smoothing: int = 5, most_terms: int = 50,
                      terms_at_once: int = 1 << 16) -> DataFrame:
    """How far the sources of each language lie apart, and which terms mark each of them.

    A term's share in a source is ``1 + floor(10**9 * (n + smoothing) / (N + smoothing * V))`` for n
    occurrences, N occurrences of all of the language's V terms (see ``term_counts``); its share in
    the language is taken in the same way.  Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank`` (from 1, greatest value first, ties by item):

    * part ``pair``: each other source of the language, with the sum over all terms of how much the shares differ;
    * part ``term``: the ``most_terms`` terms of the source whose share exceeds the language's most, and by how much.

    Every source of ``docs`` takes part, even without terms; a null ``lang`` or ``source`` is an empty
    text.  All arithmetic is on whole numbers.  Sources are compared over about ``terms_at_once`` terms in a task.  Other columns are ignored; see ``term_counts`` for repeated rows.
    """
    counts = stored(term_counts(docs, enough), "term-counts")
    kept = counts.groupBy("lang").agg(F.count_distinct("term").alias("v"), F.sum("n").alias("lang_total"))
    groups = stored(
        docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(kept, "lang", "left").na.fill(0, ["total", "v", "lang_total"]), "source-groups")

    def share(n: str, total: str) -> F.Column:
        """Decimals hold the product, which outgrows a long."""
        return F.expr(f"1 + (cast({n} + {smoothing} as decimal(28,0)) * {_SCALE}) div (cast({total} as decimal(28,0)) + {smoothing} * v)")

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share("n", "total"))
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    marks = (shares.join(in_lang, ["lang", "term"]).withColumn("value", F.col("p") - share("lang_n", "lang_total"))
             .where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))

    parts = F.ceil(F.greatest("v", F.lit(1)) / terms_at_once).cast("int")
    absent = F.when(F.col("v") > 0, share("0", "total")).otherwise(0)
    dealt = groups.select("lang", "source", absent.alias("absent"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    placed = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), parts).cast("int").alias("part"))
    pairs = (dealt.groupBy("lang", "part").cogroup(placed.groupBy("lang", "part"))
             .applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, marks)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= most_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between the sources of the ``documents`` table."""
    return source_divergence(read_table(spark, folder, "documents"))
