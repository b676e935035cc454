"""Nearest names by edit distance, without comparing every name with every other.

Two names at most k edits apart become equal once up to k characters are deleted from each, so
names meet in an equality join on what is left of them after every choice of up to k deletions.
Only names that really are close share such a remainder: endings that half of all names have,
like `` street``, never bring them together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityframe.functions.text import WHITESPACE


def single_spaced(text: Column) -> Column:
    """Text with each run of white space as one space, and none at the ends."""
    return F.regexp_replace(F.regexp_replace(text, WHITESPACE, " "), "^ | $", "")


def _without_one(texts: Column) -> Column:
    """Every text that deleting one character from one of ``texts`` leaves."""
    def cuts(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    return F.array_distinct(F.flatten(F.transform(texts, cuts)))


def _remainders(names: DataFrame, keys: Sequence[str], name: str, max_edits: int) -> DataFrame:
    """One row per name and remainder, as a hash: ``levenshtein`` has the last word."""
    left = names.withColumn("__left0", F.array(name))
    for k in range(max_edits):
        left = left.withColumn(f"__left{k + 1}", _without_one(F.col(f"__left{k}")))
    every = F.concat(*[F.col(f"__left{k}") for k in range(max_edits + 1)])
    return left.select(*keys, name, F.explode(F.array_distinct(F.transform(every, lambda t: F.xxhash64(t)))).alias("__left"))


def nearest_names(texts: DataFrame, names: DataFrame, keys: Sequence[str], text: str, name: str, max_edits: int = 2) -> DataFrame:
    """The closest name for each distinct text, among names with equal ``keys``.

    Distance counts insertions, deletions and substitutions of code points, after white space is
    reduced to single spaces.  Returns ``keys``, ``text``, ``name`` and ``edits`` for texts with a
    name at most ``max_edits`` away; ties go to the first name in binary order.
    """
    texts = texts.select(*keys, text, single_spaced(F.col(text)).alias("__text")).distinct()
    names = names.select(*keys, name, single_spaced(F.col(name)).alias("__name")).distinct()
    # A text without a name of about its length has no remainders to offer.
    lengths = names.select(*keys, F.length("__name").alias("__n")).distinct().select(
        *keys, F.explode(F.sequence(F.col("__n") - max_edits, F.col("__n") + max_edits)).alias("__length")).distinct()
    probes = (texts.select(*keys, "__text", F.length("__text").alias("__length")).distinct()
              .join(lengths, [*keys, "__length"], "left_semi").drop("__length"))
    met = _remainders(probes, keys, "__text", max_edits).join(
        _remainders(names.select(*keys, "__name").distinct(), keys, "__name", max_edits), [*keys, "__left"])
    edits = F.levenshtein("__text", "__name", max_edits)
    close = met.select(*keys, "__text", "__name").distinct().withColumn("edits", edits).where("edits >= 0")
    best = close.join(names, [*keys, "__name"]).groupBy(*keys, "__text").agg(F.min(F.struct("edits", name)).alias("b"))
    return texts.join(best, [*keys, "__text"]).select(*keys, text, F.col("b")[name].alias(name), F.col("b.edits").alias("edits"))
