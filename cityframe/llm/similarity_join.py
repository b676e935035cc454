"""Documents linked by the Jaccard similarity of their five-word shingles.

The join is exact.  Each document is the set of its distinct shingles, held in one global
order, rare shingles first.  Two sets can only reach the threshold if they share one of their
first elements, so most documents leave the join early:

1. Shingles are dealt out by hash.  Those found in a single text are dropped, the others get
   their document frequency, which fixes the global order.
2. A text whose shared shingles are too few for any partner leaves.  The rest keep theirs.
3. Texts that share a leading shingle form clusters.  Within a cluster the ordered sets stand
   in a prefix tree; every set walks it once, sharing the overlap of common beginnings, and
   turns back where the remaining lengths cannot lead to the threshold.

Equal word sequences count as one text throughout, so copies never multiply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityframe.llm.tables import connected_components, read_table, stored
from cityframe.llm.text import mix, shingle_sets, text_buffer, text_slices

#: Rank of a shingle in the global order: frequency class, then its hash.  The hash times the number of
#: buckets never outgrows these bits: with few buckets 40 bits are kept beside the bucket, with many fewer are left.
_HASH_BITS = np.uint64(54)
_REST = np.uint64((1 << 40) - 1)


def needed_overlap(n_a, n_b, percent: int):
    """Fewest common elements for ``100 * |a & b| >= percent * |a | b|``."""
    return -(-percent * (n_a + n_b) // (100 + percent))


def _packed(values: np.ndarray) -> bytes:
    """40-bit values in five bytes each."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), dtype=np.uint8)
    wide[:, :5] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel().astype(np.uint64)


def _planes(values: np.ndarray) -> bytes:
    """Small 32-bit numbers, all lowest bytes first, so that the empty upper bytes lie together and compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(column) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(column.as_buffer(), dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int32)


def text_keys(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A positive 63-bit key of each row's shingle set; rows without shingles get 0."""
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))))
    keys = mix(sums[begins[1:]] - sums[begins[:-1]] + np.diff(begins).astype(np.uint64)) >> np.uint64(1)
    keys[np.diff(begins) == 0] = 0
    return keys.astype(np.int64)


_DEALT = "bucket int, tokens binary, counts binary, keys binary, sizes binary, doc_ids array<bigint>"


def _deal_shingles(size: int, buckets: int):
    """Each piece of the table as one row per hash bucket, and its documents in one more row."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, begins = shingle_sets(*text_buffer(batch.column("text")), size)
            keys, sizes = text_keys(shingles, begins), np.diff(begins)
            rows = [(int(keys[0] % buckets), None, None, keys.tobytes(), _planes(sizes),
                     batch.column("doc_id").to_pylist())]
            _, first = np.unique(keys, return_index=True)  # copies of a text are dealt once
            chosen = np.sort(first[sizes[first] > 0])
            owner = np.repeat(np.arange(len(chosen), dtype=np.uint16), sizes[chosen])
            kept = np.zeros(len(keys), dtype=bool)
            kept[chosen] = True
            mine = shingles[np.repeat(kept, sizes)]
            bucket = (mine % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")  # owners stay in order within a bucket
            rest, owner = (mine // np.uint64(buckets) & _REST)[order], owner[order]
            ends = np.cumsum(np.bincount(bucket, minlength=buckets))
            for b in np.flatnonzero(np.diff(ends, prepend=0)):
                low, high = (ends[b - 1] if b else 0), ends[b]
                new = np.concatenate(([True], owner[low + 1:high] != owner[low:high - 1]))
                here = chosen[owner[low:high][new]]
                counts = np.diff(np.append(np.flatnonzero(new), high - low))
                rows.append((int(b), _packed(rest[low:high]), _planes(counts), keys[here].tobytes(), _planes(sizes[here]), None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary(),
                                                            pa.binary(), pa.list_(pa.int64())))],
                names=["bucket", "tokens", "counts", "keys", "sizes", "doc_ids"])

    return deal


def _may_repeat(values: np.ndarray) -> np.ndarray:
    """Marks every value that occurs again, and a few others: a quick sieve before sorting."""
    cells = 1 << max(10, int(len(values) * 4).bit_length())
    cell, position = (values & np.uint64(cells - 1)).astype(np.int64), np.arange(len(values), dtype=np.int32)
    last = np.zeros(cells, dtype=np.int32)
    last[cell] = position
    crowded = np.zeros(cells, dtype=bool)
    crowded[cell[last[cell] != position]] = True
    return crowded[cell]


_SHARED = "part int, ranks binary, counts binary, keys binary, sizes binary, doc_ids array<bigint>"


def _keep_shared(parts: int):
    """Of one hash bucket: shingles that several texts hold, ranked by frequency, for each text."""

    def keep(table: pa.Table) -> pa.Table:
        rows, tokens, owners, sizes = [], [], [], []
        bucket = table.column("bucket")[0].as_py()
        for token, count, key, size, ids in zip(*(table.column(c) for c in
                                                  ("tokens", "counts", "keys", "sizes", "doc_ids"))):
            if not token.is_valid:
                rows.append((None, None, None, key.as_py(), size.as_py(), ids.as_py()))
                continue
            count = _from_planes(count)
            tokens.append(_unpacked(token.as_py()))
            owners.append(np.repeat(np.frombuffer(key.as_buffer(), dtype=np.int64), count))
            sizes.append(np.repeat(_from_planes(size), count))
        if tokens:
            tokens, owners, sizes = map(np.concatenate, (tokens, owners, sizes))
            again = _may_repeat(tokens)
            tokens, owners, sizes = tokens[again], owners[again], sizes[again]
            order = np.lexsort((owners, tokens))
            tokens, owners, sizes = tokens[order], owners[order], sizes[order]
            new = np.ones(len(tokens), dtype=bool)  # copies of a text count once
            new[1:] = (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])
            tokens, owners, sizes = tokens[new], owners[new], sizes[new]
            _, group, df = np.unique(tokens, return_inverse=True, return_counts=True)
            df = df[group]
            tokens, owners, sizes, df = tokens[df > 1], owners[df > 1], sizes[df > 1], df[df > 1]
            level = np.minimum(255, np.log2(np.maximum(df, 1)) * 8).astype(np.uint8)
            part = owners % parts
            order = np.lexsort((owners, part))
            tokens, level, owners, sizes, part = tokens[order], level[order], owners[order], sizes[order], part[order]
            for p in np.unique(part):
                lo, hi = np.searchsorted(part, [p, p + 1])
                key, first, count = np.unique(owners[lo:hi], return_index=True, return_counts=True)
                rows.append((int(p), _packed(tokens[lo:hi]) + level[lo:hi].tobytes(), _planes(count), key.tobytes(),
                             _planes(sizes[lo:hi][first]), None))
        columns = list(zip(*rows)) or [[]] * 6
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary(), pa.binary(),
                                                                  pa.binary(), pa.list_(pa.int64())))]
                        + [pa.array([bucket] * len(rows), pa.int32())],
                        names=["part", "ranks", "counts", "keys", "sizes", "doc_ids", "bucket"])

    return keep


def _gather_sets(percent: int, buckets: int):
    """Of one part of the texts: the ordered shared shingles of those that can have a partner."""

    def gather(table: pa.Table) -> pa.Table:
        ranks, keys, sizes = [], [], []
        for bucket, packed, count, key, size in zip(*(table.column(c) for c in
                                                      ("bucket", "ranks", "counts", "keys", "sizes"))):
            count = _from_planes(count)
            packed, n = packed.as_py(), int(count.sum())
            level = np.frombuffer(packed[5 * n:], dtype=np.uint8).astype(np.uint64)
            ranks.append(level << _HASH_BITS | _unpacked(packed[:5 * n]) * np.uint64(buckets) + np.uint64(bucket.as_py()))
            keys.append(np.repeat(np.frombuffer(key.as_buffer(), dtype=np.int64), count))
            sizes.append(np.repeat(_from_planes(size), count))
        ranks, keys, sizes = map(np.concatenate, (ranks, keys, sizes))
        order = np.lexsort((ranks, keys))
        ranks, keys, sizes = ranks[order].astype(np.int64), keys[order], sizes[order].astype(np.int64)
        key, first, shared = np.unique(keys, return_index=True, return_counts=True)
        n = sizes[first]
        fewest = -(-percent * n // 100)  # what any partner has to share with this text
        chosen = np.flatnonzero(shared >= fewest)
        mine = np.isin(keys, key[chosen], assume_unique=False)
        offsets = np.concatenate(([0], np.cumsum(shared[chosen]))).astype(np.int32)
        return pa.table({"key": pa.array(key[chosen]), "n": pa.array(n[chosen]),
                         "leading": pa.array(shared[chosen] - fewest[chosen] + 1),
                         "ranks": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ranks[mine]))})

    return gather


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges, one range after the other."""
    sizes = ends - begins
    return np.arange(sizes.sum()) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)


class PrefixTree:
    """Ordered sets with common beginnings stored once.

    ``rows`` are ascending integer arrays in lexicographic order, ``sizes`` the full sizes of the
    sets.  A node is a run of elements that all its sets share after the parent's; it covers the
    sets ``low`` to ``high``, of which those before ``stop`` end there.  Nodes are numbered by
    depth, so that a walk takes each level of the tree in one step.
    """

    def __init__(self, rows: list[np.ndarray], sizes: np.ndarray):
        values, places = np.unique(np.concatenate(rows), return_inverse=True)
        self.rows = rows = np.split(places, np.cumsum([len(r) for r in rows])[:-1])
        self.sizes, self.held = sizes, np.zeros(len(values), dtype=bool)
        lengths = np.array([len(r) for r in rows])
        runs, nodes, todo = [], [], [(0, len(rows), 0)]
        for low, high, depth in todo:  # grows by the children of each node
            first, last = rows[low], rows[high - 1]
            n = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:n] != last[depth:n])
            end = depth + int(differ[0]) if len(differ) else n
            at = low
            while at < high and lengths[at] == end:
                at += 1
            children, stop = len(todo), at
            while at < high:
                begin = at
                while at < high and rows[at][end] == rows[begin][end]:
                    at += 1
                todo.append((begin, at, end))
            runs.append(first[depth:end])
            nodes.append((low, stop, high, sizes[low:high].min(), lengths[low:high].max() - end, children, len(todo)))
        self.low, self.stop, self.high, self.fewest, self.longest, self.children, self.last_child = np.array(nodes).T
        self.elements = np.concatenate(runs)
        self.ends = np.cumsum([len(r) for r in runs])
        self.begins = np.append(0, self.ends[:-1])

    def partners(self, i: int, percent: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the ``wanted`` sets that reach the threshold with set ``i``, and their exact overlaps."""
        row, size = self.rows[i], self.sizes[i]
        before = np.concatenate(([0], np.cumsum(wanted)))
        self.held[row] = True
        node, overlap, found = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64), []
        while len(node):
            some = before[self.high[node]] > before[self.low[node]]
            node, overlap = node[some], overlap[some]
            begins, ends = self.begins[node], self.ends[node]
            common = np.concatenate(([0], np.cumsum(self.held[self.elements[_ranges(begins, ends)]])))
            last = np.cumsum(ends - begins)
            overlap = overlap + common[last] - common[last - (ends - begins)]
            # Elements of the row after the node's; only the root can have none of its own.
            rest = len(row) - np.where(ends > begins, np.searchsorted(row, self.elements[ends - 1], side="right"), 0)
            near = overlap + np.minimum(self.longest[node], rest) >= needed_overlap(size, self.fewest[node], percent)
            node, overlap = node[near], overlap[near]
            here = _ranges(self.low[node], self.stop[node])
            found.append((here, np.repeat(overlap, self.stop[node] - self.low[node])))
            overlap = np.repeat(overlap, self.last_child[node] - self.children[node])
            node = _ranges(self.children[node], self.last_child[node])
        self.held[row] = False
        sets, overlap = (np.concatenate(c) for c in zip(*found))
        good = wanted[sets] & (overlap >= needed_overlap(size, self.sizes[sets], percent))
        return sets[good], overlap[good]


def link_sets(keys: np.ndarray, sizes: np.ndarray, rows: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which chains of similar sets connect (a spanning forest)."""
    if not len(rows):
        return []
    order = sorted(range(len(rows)), key=lambda i: rows[i].astype(">i8").tobytes())
    keys, tree = keys[order], PrefixTree([rows[i] for i in order], sizes[order].astype(np.int64))
    group, links = np.arange(len(rows)), []
    for i in range(len(rows)):
        wanted = group != group[i]
        wanted[:i] = False  # compared when it was their turn
        for j in tree.partners(i, percent, wanted)[0]:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((int(keys[i]), int(keys[j])))
    return links


def _link_cluster(percent: int):
    def link(table: pa.Table) -> pa.Table:
        lists = table.column("ranks").combine_chunks()
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        links = link_sets(table.column("key").to_numpy(), table.column("n").to_numpy(),
                          [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])], percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def similar_documents(docs: DataFrame, percent: int = 75, shingle_words: int = 5, block: int = 4096) -> DataFrame:
    """Component of each document in the graph of similar documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two documents link if
    ``100 * |common shingles| >= percent * |all shingles|``.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.
    A null, empty or blank text has no shingles and links with nothing, so its component is its
    own ``doc_id``.  Repeated rows come back repeated; a null ``doc_id`` is ignored for the
    smallest one.  Clusters over ``block`` texts are compared block against block, in as many
    tasks.  The table is dealt into ``spark.sql.shuffle.partitions`` hash buckets, so that
    setting bounds the memory of a task.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dealt = source.mapInArrow(_deal_shingles(shingle_words, buckets), _DEALT)
    shared = stored(dealt.groupBy("bucket").applyInArrow(_keep_shared(buckets), _SHARED + ", bucket int"), "shared-shingles")
    members = shared.where("part is null").mapInArrow(_members, "doc_id long, n_shingles long, key long")
    sets = stored(shared.where("part is not null").drop("doc_ids").groupBy("part")
                  .applyInArrow(_gather_sets(percent, buckets), "key long, n long, leading long, ranks array<bigint>"), "shingle-sets")
    leading = sets.select("key", F.explode(F.slice("ranks", F.lit(1), F.col("leading").cast("int"))).alias("rank"))
    hubs = leading.groupBy("rank").agg(F.min("key").alias("hub"))
    clusters = connected_components(leading.join(hubs, "rank").select(F.col("key").alias("a"), F.col("hub").alias("b")),
                                    "shingle-clusters")
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = (clusters.join(blocks, "component")
              .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.col("node").alias("key"), "component", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))
    links = (sets.select("key", "n", "ranks").join(placed, "key").groupBy("component", "low", "high")
             .applyInArrow(_link_cluster(percent), "a long, b long"))
    linked = connected_components(links, "similar-documents")
    named = members.join(linked, F.col("key") == F.col("node"), "left").withColumn(
        "group", F.coalesce("component", "key"))
    smallest = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, all columns kept.

    Documents without words are similar to nothing and all stay.  Of equal texts the smallest
    ``doc_id`` stays, of rows that repeat it one.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"), F.col("doc_id").alias("id"))
    groups = similar_documents(docs.select(F.xxhash64("text").alias("doc_id"), "text")).distinct()
    chosen = groups.where("n_shingles = 0 or doc_id = component_id").select(
        F.col("doc_id").alias("text_key"), (F.col("n_shingles") == 0).alias("blank"))
    smallest = rows.groupBy("text_key").agg(F.min("id").alias("smallest"))
    kept = rows.join(chosen.join(smallest, "text_key"), "text_key").where(
        F.col("blank") | F.col("id").eqNullSafe(F.col("smallest")))
    copy = F.row_number().over(Window.partitionBy("text_key", "blank").orderBy("id"))
    once = kept.where("not blank").withColumn("copy", copy).where("copy = 1")
    return once.select("row.*").unionByName(kept.where("blank").select("row.*"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document from the packed document rows."""
    for batch in batches:
        for keys, sizes, ids in zip(batch.column("keys"), batch.column("sizes"), batch.column("doc_ids")):
            yield pa.RecordBatch.from_arrays(
                [ids.values.cast(pa.int64()), pa.array(_from_planes(sizes).astype(np.int64)),
                 pa.array(np.frombuffer(keys.as_buffer(), dtype=np.int64))], names=["doc_id", "n_shingles", "key"])


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Similar documents of the ``documents`` table."""
    return similar_documents(read_table(spark, folder, "documents"))
