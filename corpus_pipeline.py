"""From raw documents to packed training sequences, a stage at a time.

Each stage takes the documents that the one before it kept, and its result is written before the
next one starts, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.llm.decontamination import without_benchmark_items
from cityframe.llm.fuzzy_lines import drop_repeated_lines
from cityframe.llm.language import fit_languages, identify_languages
from cityframe.llm.packing import pack_documents
from cityframe.llm.similarity_join import one_of_each_group
from cityframe.llm.tables import read_table, stored
from cityframe.llm.tokens import tokenizer_path


#: How well a text must fit its language: nearly 1 is usual, and texts in other languages stay near 0.
KNOWN_LANGUAGE = 0.15


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names; a null ``lang`` is filled in with the one found.

    Null and empty texts, those without a letter and those that fit no language go.  If no document
    has a text and a ``lang`` to learn from, all stay.  Repeated rows stay repeated.
    """
    model = fit_languages(docs)
    if model is None:
        return docs
    rows = docs.select(F.struct("*").alias("document"), "text")
    known = identify_languages(rows, model, ["document"]).where((F.col("lang_pred") != "und") & (F.col("fit") >= KNOWN_LANGUAGE))
    return known.select(*[F.coalesce("document.lang", "lang_pred").alias(c) if c == "lang" else F.col("document").getField(c).alias(c)
                          for c in docs.columns])


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one, ``n_chars`` counted anew.

    Null texts and those left without text go.  Rows that repeat both id and text keep the same lines.
    """
    left = drop_repeated_lines(docs).where(r"text rlike '\\S'")
    return left.select(*[F.char_length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns])


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones; of repeated rows and copies one stays.

    Documents without words are similar to nothing and all stay.
    """
    return one_of_each_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item.  Null and empty texts contain none."""
    return without_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in training sequences.

    A null text counts as an empty one, which is a single end token.
    """
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", keep_languages),
    ("lines", drop_lines),
    ("similar documents", drop_similar),
    ("benchmark", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
