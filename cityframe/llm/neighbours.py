"""Approximate nearest neighbours by cross-polytope hashing.

A table's hash turns a unit vector by a pseudo-random rotation (three rounds of random signs and
a fast Hadamard transform) and takes the signed axis nearest to it.  A query looks into its few
nearest axes in each of several tables; everything found there is ranked by its exact inner
product.  Vectors are hashed in bands of similar length, and queries look into every band.  Within
a band vectors get one more coordinate that brings them all to the same length, so that the
largest inner product is the smallest angle.

Equal vectors are hashed once, and large buckets are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityframe.llm.tables import read_table, stored

#: Rows of a bucket that one task compares at a time, on either side.
BLOCK = 20_000
#: Bands per doubling of the length.
BANDS = 2


def hadamard(x: np.ndarray) -> np.ndarray:
    """Orthonormal Hadamard transform of each row; the row length is a power of two."""
    rows, n = x.shape
    half = 1
    while half < n:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(rows, n)
        half *= 2
    return x / np.sqrt(n)


def nearest_axes(unit: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each row after the rotation of ``table``, nearest first."""
    signs = np.random.default_rng(table).choice(np.array([-1.0, 1.0], dtype=np.float32), (3, unit.shape[1]))
    for s in signs:
        unit = hadamard(unit * s)
    both = np.concatenate((unit, -unit), axis=1)
    if probes == 1:
        return both.argmax(axis=1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _matrix(column: pa.Array, sizes: pa.Array) -> np.ndarray:
    """Vectors packed as bytes, as rows of doubles; ``sizes`` holds their number of components."""
    data = b"".join(column.to_pylist())
    size = sizes[0].as_py()
    kind = np.float32 if len(data) == 4 * size * len(column) else np.float64
    return np.frombuffer(data, dtype=kind).reshape(-1, size).astype(np.float64)


_HASHED = "key long, first long, vector binary, size int, band int, hash_table int, bucket int"


def _hash(tables: int, probes: int | None, bands: list[int] | None):
    """Bucket rows of each vector.  Queries have the ``bands`` to look into, the vectors searched have None.

    Without a number of ``probes`` a query looks into every bucket of its tables.
    """

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("embedding")])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                given = part.column("embedding").flatten().to_numpy().reshape(-1, size)
                x = given.astype(np.float64)
                length = np.linalg.norm(x, axis=1)
                band = np.floor(BANDS * np.log2(length)).astype(np.int64)
                scale = length if bands else 2.0 ** ((band + 1) / BANDS)
                unit = np.zeros((len(x), 1 << int(size).bit_length()), dtype=np.float32)
                unit[:, :size] = x / scale[:, None]
                if not bands:
                    unit[:, size] = np.sqrt(np.maximum(0, 1 - (length / scale) ** 2))
                packed = pa.array([v.tobytes() for v in given], pa.binary())
                for table in range(tables):
                    axes = nearest_axes(unit, table, probes or 2 * unit.shape[1])
                    for one in bands or [None]:
                        again = np.repeat(np.arange(len(x)), axes.shape[1])
                        n = axes.size
                        yield pa.RecordBatch.from_arrays(
                            [part.column("key").take(pa.array(again)), part.column("first").take(pa.array(again)), packed.take(pa.array(again)),
                             pa.array(np.full(n, size, dtype=np.int32)), pa.array((band[again] if one is None else np.full(n, one)).astype(np.int32)),
                             pa.array(np.full(n, table, dtype=np.int32)), pa.array(axes.ravel().astype(np.int32))],
                            names=[c.split()[0] for c in _HASHED.split(", ")])

    return hash_rows


def _best(count: int):
    """Of one block of a bucket: the ``count`` best vectors for each query, ties to the smallest id that has the vector."""

    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
        if queries.num_rows and vectors.num_rows:
            keys, first, x = vectors.column("key").to_numpy(), vectors.column("first").to_numpy(), _matrix(vectors.column("vector"), vectors.column("size"))
            names, y = queries.column("key").to_numpy(), _matrix(queries.column("vector"), queries.column("size"))
            n, widest = min(count, len(x)), np.linalg.norm(x, axis=1).max()
            for start in range(0, len(y), 256):
                part = y[start:start + 256]
                rough = part @ x.T
                last = np.partition(rough, len(x) - n, axis=1)[:, len(x) - n]
                # The quick product may be off in its last digits, so whatever comes close is worked out again.
                slack = 1e-12 * widest * np.linalg.norm(part, axis=1)
                query, near = np.nonzero(rough >= (last - slack)[:, None])
                score = np.concatenate([np.einsum("nd,nd->n", part[query[i:i + 65536]], x[near[i:i + 65536]])
                                        for i in range(0, len(query), 65536)])
                order = np.lexsort((first[near], -score, query))
                query, near, score = query[order], near[order], score[order]
                kept = np.arange(len(query)) - np.searchsorted(query, query) < n
                found.append((names[start + query[kept]], keys[near[kept]], score[kept]))
        return pa.table([np.concatenate(part) for part in zip(*found)], names=["query", "key", "score"])

    return best


def _in_blocks(vectors: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a block of vectors and a block of queries, so that each pair of a bucket meets once."""
    bucket = ["size", "band", "hash_table", "bucket"]
    blocks = lambda df, name: df.groupBy(bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = blocks(vectors, "v_blocks").join(blocks(queries, "q_blocks"), bucket)

    def side(df, own, own_blocks, other, other_blocks):
        return (df.join(sizes, bucket).withColumn(own, F.pmod(F.xxhash64("key"), F.col(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)))
                .select(*bucket, "v_block", "q_block", "key", "first", "vector"))

    return side(vectors, "v_block", "v_blocks", "q_block", "q_blocks"), side(queries, "q_block", "q_blocks", "v_block", "v_blocks")


def _distinct(rows: DataFrame, name: str, most: int | None) -> DataFrame:
    """One row per different vector with the ids that have it, the ``most`` smallest if given."""
    rows = rows.withColumn("key", F.xxhash64(F.col("embedding")))
    if most:
        rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("id"))).where(F.col("place") <= most)
    return stored(rows.select("key", "id", "embedding"), name)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, tables: int = 8, probes: int = 40) -> DataFrame:
    """The ``count`` vectors with the largest inner product found for each query.

    Both tables need ``vec_id`` (long) and ``embedding`` (floats); other columns are ignored.
    A query's own ``vec_id`` is no candidate.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the exact inner product; ties go to the smaller ``vec_id``.  Null ids and vectors
    that are null, zero or hold null or non-finite components take no part; vectors of different
    sizes are never compared.  Rows that repeat a ``vec_id`` and vector count once.  More
    ``tables`` or ``probes`` find more and cost more.  Queries that find fewer than ``count``
    look through all buckets, so they have fewer results only if there are no more vectors.
    """
    usable = (F.col("id").isNotNull() & ~F.coalesce(F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(True))
              & F.exists("embedding", lambda x: x != 0))
    kind = vectors.schema["embedding"].dataType  # vectors of floats travel as floats
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast(kind).alias("embedding")).where(usable).distinct()
    # Of equal vectors only the smallest ids can be among the nearest, one more for a query's own.
    members = _distinct(clean(vectors), "vectors", count + 1)
    asked = _distinct(clean(queries), "queries", None)
    once = lambda df: df.groupBy("key").agg(F.min("id").alias("first"), F.first("embedding").alias("embedding"))
    hashed = stored(once(members).mapInArrow(_hash(tables, 1, None), _HASHED), "hashed-vectors")
    bands = sorted(r["band"] for r in hashed.select("band").distinct().collect())  # as many as lengths have magnitudes
    group = ["size", "band", "hash_table", "bucket", "v_block", "q_block"]

    def search(asking: DataFrame, tables: int, probes: int | None) -> DataFrame:
        probing = stored(once(asking).mapInArrow(_hash(tables, probes, bands), _HASHED), "hashed-queries")
        left, right = _in_blocks(hashed.where(F.col("hash_table") < tables), probing)
        pairs = (right.groupBy(group).cogroup(left.groupBy(group))
                 .applyInArrow(_best(count + 1), "query long, key long, score double")
                 .groupBy("query", "key").agg(F.max("score").alias("score")))
        # A vector beyond the first count + 1 different scores cannot matter; equal scores all stay.
        best = pairs.withColumn("place", F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("place") <= count + 1)
        named = best.join(members.select("key", F.col("id").alias("vec_id")), "key")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return stored(named.join(asking.select(F.col("key").alias("query"), F.col("id").alias("query_id")), "query")
                      .where("vec_id != query_id").withColumn("rank", rank).where(F.col("rank") <= count)
                      .select("query_id", "rank", "vec_id", "score"), "neighbours")

    if not bands:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = search(asked, tables, probes)
    full = found.where(F.col("rank") == count).select(F.col("query_id").alias("id"))
    short = stored(asked.join(full, "id", "left_anti").select("key", "id", "embedding"), "short-queries")
    if short.isEmpty():
        return found
    return found.join(full, F.col("query_id") == F.col("id"), "left_semi").unionByName(search(short, 1, None))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every twentieth vector of the ``embeddings`` table among all the others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
