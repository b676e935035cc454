"""Token counts with a cache that outlives the run.

The cache is a Parquet table of text digests, tokenizer digests and counts.  A run joins its
texts to it, encodes each distinct text that is missing once, and appends the new counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.llm.tables import read_table
from cityframe.llm.text import text_slices
from cityframe.llm.tokens import WordEncoder, tokenizer_path
from cityframe.session import scratch_path

_CACHE = "text_digest binary, tokenizer_digest string, n_tokens long"


def _encode(tokenizer: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.load(tokenizer)
        for batch in text_slices(batches, max_bytes=8 << 20):
            counts = encoder.counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("text_digest"), pa.array(counts, pa.int64())],
                                             names=["text_digest", "n_tokens"])

    return encode


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer`` is a tokenizers
    file that every worker can read, ``cache`` the folder of the cache table, made if absent.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).  No begin, end or padding tokens are counted.  A null text
    counts as an empty one.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    spark.createDataFrame([], _CACHE).write.mode("append").parquet(cache)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.unhex(F.md5(text)).alias("text_digest"), text.alias("text"))

    def known() -> DataFrame:
        return (spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer_digest") == version)
                .groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens")))

    missing = texts.join(known(), "text_digest", "left_anti").dropDuplicates(["text_digest"])
    (missing.mapInArrow(_encode(tokenizer), "text_digest binary, n_tokens long")
     .select("text_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache))
    return (docs.select("doc_id", F.unhex(F.md5(text)).alias("text_digest"), F.octet_length(text).cast("long").alias("n_bytes"))
            .join(known(), "text_digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the ``documents`` table, with a cache of its own."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                        scratch_path(spark, "token-counts"))
