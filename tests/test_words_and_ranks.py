"""Tokenising, word counts, top-k ranking and its wide form on hand-built rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cityframe.functions.text import casefold_token
from cityframe.operators.rank import top_k, widen
from cityframe.plans.words import count_words, frequent_words, run_word_count, tokens
from cityframe.sources.files import read_lines


def test_tokens_split_on_unicode_white_space(spark):
    lines = spark.createDataFrame([("the cat\tThe  cat,",), ("",), (" the end ",), ("a　b c\x1fd",)],
                                  "value string")
    got = {r["word"]: r["n"] for r in count_words(tokens(lines)).collect()}
    assert got == {"the": 2, "cat": 1, "The": 1, "cat,": 1, "end": 1, "a": 1, "b": 1, "c": 1, "d": 1}


def test_casefold_keeps_inner_punctuation(spark):
    df = spark.createDataFrame([("The",), ("the,",), ("THE",), ("don't!",), ("--",), ("ΟΔΟΣ",)], "w string")
    assert [r[0] for r in df.select(casefold_token(F.col("w"))).collect()] == [
        "the", "the", "the", "don't", "", "οδοσ"]


def test_top_k_ties_and_padding(spark):
    counts = spark.createDataFrame(
        [("g", "b", 5), ("g", "a", 5), ("g", "d", 2), ("g", "c", 2), ("h", "a", 1)], "g string, name string, n long")
    ranked = top_k(counts, ["g"], [F.desc("n"), F.asc("name")], 3)
    wide = {r["g"]: tuple(r)[1:] for r in widen(ranked, ["g"], 3, {"name": "dest", "n": "trips"}).collect()}
    assert wide["g"] == ("a", 5, "b", 5, "c", 2)
    assert wide["h"] == ("a", 1, None, None, None, None)


def test_word_count_job_writes_lines(spark):
    folder = tempfile.mkdtemp(prefix="words-")
    src = os.path.join(folder, "book.txt")
    with open(src, "w") as f:
        f.write("a b a\n\nb c\n")
    out = os.path.join(folder, "out")
    run_word_count(spark, src, out)
    assert sorted(r["value"] for r in read_lines(spark, out).collect()) == ["a\t2", "b\t2", "c\t1"]


def test_frequent_words_bounds(spark):
    # Made-up token stream: a few heavy words and a long tail of singletons.
    words = [f"w{i}" for i in range(5000)] + ["hot"] * 300 + ["warm"] * 40 + ["rare"] * 2
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    n_total = len(words)
    got = {r["word"]: r["n_est"] for r in frequent_words(df, support=0.01, error=0.0025).collect()}
    exact = {"hot": 300, "warm": 40}
    for w, n in exact.items():
        if n >= 0.01 * n_total:
            assert w in got and abs(got[w] - n) <= 0.0025 * n_total
    assert all(exact.get(w, 1) >= 0.005 * n_total for w in got)


def test_ranked_list_is_ordered_and_bounded(spark):
    from cityframe.operators.rank import ranked_list
    counts = spark.createDataFrame(
        [("g", "b", 5), ("g", "a", 5), ("g", "d", 2), ("g", "c", 2)], "g string, name string, n long")
    ranked = top_k(counts, ["g"], [F.desc("n"), F.asc("name")], 3)
    row = ranked_list(ranked, ["g"], ["name", "n"]).first()
    assert [(e["name"], e["n"]) for e in row["ranked"]] == [("a", 5), ("b", 5), ("c", 2)]
