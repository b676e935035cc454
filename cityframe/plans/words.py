"""Word frequencies over text lines: exact, case-folded, per file, top and approximate.

Tokens are maximal runs of non-white-space characters (see
``cityframe.functions.text``); case, accents and punctuation are kept unless
an analysis folds them.  Lines are tokenised in the JVM and counted with
partial aggregation, so frequent words are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.functions.text import REDACTION, casefold_token, token_array
from cityframe.operators.rank import top_k
from cityframe.sources.files import read_lines, write_lines
from cityframe.sources.tables import read_table


def tokens(lines: DataFrame, text: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One ``word`` row per token of column ``text`` (plus the ``keep`` columns)."""
    return lines.select(*(keep or []), F.explode(token_array(F.col(text))).alias("word"))


def count_words(words: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Occurrences ``n`` per word (and per ``keys``)."""
    return words.groupBy(*(keys or []), "word").agg(F.count(F.lit(1)).alias("n"))


def count_folded_words(lines: DataFrame, text: str, keys: list[str] | None = None,
                       drop_redactions: bool = False) -> DataFrame:
    """Occurrences ``n`` per case-folded word without surrounding punctuation (and per ``keys``).

    Tokens are counted as written first, so that each distinct one is folded once.  Tokens of
    punctuation alone are left out.
    """
    counts = count_words(tokens(lines, text, keys), keys).withColumn("word", casefold_token(F.col("word")))
    cond: Column = F.col("word") != ""
    if drop_redactions:
        cond = cond & ~F.col("word").rlike(REDACTION)
    return counts.where(cond).groupBy(*(keys or []), "word").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- published results

def word_count(spark: SparkSession, base: str) -> DataFrame:
    """How often each token occurs in the book text, case-sensitive, punctuation kept."""
    return count_words(tokens(read_table(spark, base, "book_lines")))


def word_count_casefolded(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies ignoring case and surrounding punctuation."""
    return count_folded_words(read_table(spark, base, "book_lines"), "value")


def word_count_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies per source text file."""
    lines = read_table(spark, base, "book_lines")
    return count_words(tokens(lines, keep=["file_name"]), ["file_name"])


def top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k most frequent words, ties by word in binary order.

    Ranking without a partition key gathers candidates in one task; the window
    group limit keeps only each task's local top k first, so that task sees at
    most k rows per input partition.
    """
    counts = word_count(spark, base)
    ranked = top_k(counts, [], [F.desc("n"), F.asc("word")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "n")


def approx_distinct_words(spark: SparkSession, base: str, rsd: float = 0.005) -> DataFrame:
    """Exact token count and a HyperLogLog estimate of distinct tokens."""
    words = tokens(read_table(spark, base, "book_lines"))
    return words.agg(F.count(F.lit(1)).alias("tokens"),
                     F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def frequent_words(words: DataFrame, support: float = 0.001, error: float = 0.00025) -> DataFrame:
    """Words of frequency >= ``support``, found with Spark's frequent-items sketch.

    The sketch tracks a fixed number of words, whatever the vocabulary.  Its estimates
    are within ``error * N`` (N = tokens), so keeping those of at least
    ``(support - error) * N`` returns every word with frequency >= support and none
    below ``support - 2 * error``.
    """
    sketch = F.expr(f"approx_top_k(word, {round(2 / support)}, {round(5 / error)})")
    found = words.agg(F.count("word").alias("n"), sketch.alias("top"))
    return (found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= (support - error) * F.col("n"))
            .select(F.col("t.item").alias("word"), F.col("t.count").alias("n_est")))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Frequent words of the book text found approximately (frequency >= 0.1%)."""
    return frequent_words(tokens(read_table(spark, base, "book_lines")))


# ---------------------------------------------------------------- batch job

def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Word count job: text files in, one ``word<TAB>n`` line per word out."""
    result = count_words(tokens(read_lines(spark, input_path)))
    write_lines(result, output_path, ["word", "n"])
    return result
