"""The corpus pipeline on small made-up documents: what each stage keeps, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, score double, row int, lines_dropped int"
WORDS = {"en": ["the", "river", "house", "morning", "with", "walked", "thing", "nothing", "through", "light"],
         "de": ["der", "straße", "haus", "morgen", "über", "ging", "nichts", "schön", "durch", "licht"]}


def text(lang: str, seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(50)) * (rng.random() < 0.3) for _ in range(n))


def documents(spark, rows):
    """Rows of id, text and language, with columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", 0, "x", 9.0, 1, 7) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    question = text("en", 999, 40)
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [(i, text(lang, i), lang) for i, lang in enumerate(["en", "de"] * 30)]
    rows += [(100, None, "en"), (101, "", "en"), (102, "12 !!", None), (103, "Вчера вечером жители городка собрались у старого моста. " * 4, None),
             (104, text("de", 104), None), (5, rows[5][1], "de"), (105, rows[5][1], "de"), (None, text("en", 105), "en"),
             (106, f"{text('en', 107)} {question} {text('en', 108)}", "en"), (107, rows[2][1] + "\n" + text("en", 110), "en")]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_do_their_work_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_languages(spark, docs, folder)
    assert kept.columns == docs.columns
    found = {r["doc_id"]: r for r in kept.collect()}
    assert found.keys() == {None, *range(60), 104, 105, 106, 107} and kept.count() == 66
    assert found[104]["lang"] == "de" and found[3]["lang_pred"] == "x"

    lines = corpus_pipeline.drop_lines(spark, kept, folder)
    left = {r["doc_id"]: r for r in lines.collect()}
    assert lines.columns == docs.columns and left.keys() == found.keys() - {105}
    assert left[107]["text"] == text("en", 110) and left[107]["n_chars"] == len(text("en", 110))

    once = corpus_pipeline.drop_similar(spark, lines, folder)
    assert once.columns == docs.columns and once.count() == len(left)

    clean = corpus_pipeline.drop_benchmark(spark, once, folder)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == left.keys() - {106}

    pieces = corpus_pipeline.pack(spark, clean, folder).collect()
    assert {r["doc_id"] for r in pieces} == left.keys() - {106}
    # Which documents share a sequence depends on how Spark deals them out.
    assert {(r["doc_id"], r["doc_tokens"]) for r in corpus_pipeline.run(spark, folder).collect()} == {(r["doc_id"], r["doc_tokens"]) for r in pieces}


def test_documents_without_a_known_language_all_stay(spark, folder):
    docs = documents(spark, [(1, text("en", 1), None), (2, None, None), (3, "12", None)])
    assert corpus_pipeline.keep_languages(spark, docs, folder).count() == 3


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = documents(spark, [(1, "x", "en")]).where("doc_id = 2")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
