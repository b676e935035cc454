"""Web archives, main text, neighbours and classifiers on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cityframe.llm.extraction import extract_text, main_text
from cityframe.llm.language import fit_languages, identify_languages
from cityframe.llm.neighbours import nearest_neighbours
from cityframe.llm.quality import fit_quality, score_quality
from cityframe.llm.warc import digest, read_archives, records, write_archives
from cityframe.session import scratch_path


@pytest.mark.parametrize("text", [
    "Wczoraj wieczorem mieszkańcy miasteczka spotkali się przy starym moście, żeby wspólnie posadzić kilkanaście młodych drzew. "
    "Burmistrz podziękował wszystkim uczestnikom.",
    "Вчера вечером жители городка собрались у старого моста, чтобы вместе посадить несколько молодых деревьев. Мэр поблагодарил всех.",
    "昨天晚上，小镇的居民聚集在老桥旁边，一起种下了十几棵小树。镇长感谢了所有参加活动的人，并邀请他们明年再来。"])
def test_text_in_other_languages_is_kept_without_an_article(text):
    page = f"<nav><a href='/'>Menu</a></nav><div><p>{text}</p></div><footer>2024</footer>"
    assert main_text(page) == text


STORY = ("The town council met on Monday to decide what will become of the old bridge, and it took them until late in the evening. "
         "In the end they agreed that it is to be repaired before the winter.")


@pytest.mark.parametrize("page, text", [
    (f"<div class='content has-sidebar'><p>{STORY}</p></div>", STORY),
    (f"<article class='post no-comments'><p>{STORY}</p></article>", STORY),
    (f"<div class='post sidebar-left'><p>{STORY}</p></div><div class='site-footer'><p>{STORY}</p></div>", STORY),
    (f"<div class='comments-area'><p>{STORY}</p></div><div><p>{STORY}</p></div>", STORY),
    (f"<div id='story'><p>{STORY}</p></div><article><h3>More</h3><p>A teaser.</p></article>", STORY),
    (f"<article><p>{STORY}</p></article><div><p>Some short text beside it.</p></div>", STORY),
    (f"<article><p>{STORY} Its length is <math><mi>l</mi><mo>=</mo><mn>40</mn><annotation encoding='tex'>l=40</annotation></math> feet.</p></article>",
     f"{STORY} Its length is l=40 feet."),
    ("", ""), ("<article></article>", ""), ("<p>Hi", "")])
def test_containers_and_formulas(page, text):
    assert main_text(f"<nav><a href='/'>Home</a></nav>{page}<footer>Contact</footer>") == text


def test_extraction_ignores_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", f"<article><p>{STORY}</p></article>", "x", 3), (1, "u", None, "x", 3), (None, None, "", None, None)],
                                  "page_id long, url string, html string, text string, n_chars int")
    assert sorted(extract_text(pages).select("text", "n_chars").collect()) == [("", 0), ("", 0), (STORY, len(STORY))]
    assert extract_text(pages.limit(0)).count() == 0


def test_archives_return_every_page(spark):
    rows = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "http://a/4", ""), (None, "u", "x" * 3_000_000),
            (5, "http://a/5", "<p>é</p>")]
    folder = scratch_path(spark, "pages")
    pages = spark.createDataFrame([(*r, "s") for r in rows], "page_id long, url string, html string, sha string")
    got = {r.page_id: r for r in read_archives(write_archives(pages, folder), folder).collect()}
    assert len(got) == len(rows)
    for page_id, url, html in rows:
        payload = (html or "").encode()
        r = got[page_id]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), digest(payload))
        assert r.payload is None or bytes(r.payload) == payload
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 5), 2: ("revisit", 5), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None)}


def test_a_cut_archive_is_an_error(tmp_path):
    from cityframe.llm.warc import record

    path = tmp_path / "a.warc.gz"
    path.write_bytes(record(1, "u", b"payload", None, False, "2024-01-01T00:00:00Z")[:-9])
    with pytest.raises(ValueError), path.open("rb") as file:
        list(records(file))


PROSE = "It was the best of the days that they had seen in the town, and all of them were at the house for the summer."


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (f"<html><head><title>T</title></head><body><header>Site</header><ul class='menu'><li><a href=x>Home</a></ul><div id=c><h1>Title &amp; more"
            f"</h1><p>{PROSE}<p>Short\n one.<script>var a='</p>';</script><p>{PROSE}</div><div class='comments'><p>{PROSE}</p></div>"
            "<form>Name</form><footer>Foot</footer>")
    assert main_text(page) == f"Title & more\n{PROSE}\nShort one.\n{PROSE}"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<" * 50_000)], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(pages).collect()}
    assert got[1][1] == len(got[1][0]) and got[2] == got[3] == ("", 0)


def test_neighbours_match_all_inner_products(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, size=(3000, 1))
    x[100:200] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9020, [1.0, 2.0]), (None, x[3].tolist())]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, rank int")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), count=5).collect()
    hits = 0
    for q in range(0, 3000, 20):
        scores = np.round(x @ x[q], 9)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:5]
        mine = sorted((r["rank"], r.vec_id) for r in got if r.query_id == q)
        assert [r for r, _ in mine] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in mine} & set(best.tolist()))
    assert hits >= 0.9 * 5 * 150
    few = vectors.where("vec_id < 4")
    assert nearest_neighbours(few, few, count=5).count() == 12
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_one_long_vector_hides_no_neighbours(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(40, 32))[rng.integers(0, 40, 3000)] + 0.7 * rng.normal(size=(3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= 100
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), count=10).collect()
    hits = 0
    for q in range(0, 3000, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & {r["vec_id"] for r in found if r["query_id"] == q})
    assert len(found) == 1500 and hits >= 0.9 * 1500


def test_ties_go_to_the_smallest_ids(spark):
    # Every vector has the same product with the first one.
    rows = [(i, [1.0, *np.roll([float(i % 7), 3.0, 0.0, 0.0, float(i)], i % 5).tolist()]) for i in range(1, 2000)]
    vectors = spark.createDataFrame([(0, [2.0] + [0.0] * 5), *rows], "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 0"), count=5, probes=16).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(i, 2.0) for i in range(1, 6)]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"aa": ["kato", "miru", "sano", "teki"], "bb": ["ströf", "grünt", "schalk", "pferd"]}
    rows = [(i, " ".join(rng.choices(words[k], k=rng.choice([3, 30, 2000]))), k) for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1000, None, None), (1001, "", None), (1002, "12 !!", None)], docs.schema)
    got = identify_languages(docs.union(odd), fit_languages(docs.where("doc_id < 80")), ["doc_id", "lang"]).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in got) and len(got) == 123
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(docs.limit(0)), ["doc_id"]).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter") for b in ("san", "vel", "dor", "ne")]
    texts = [(" ".join(rng.choices(words, k=60)) if i % 2 else "!!## ".join(rng.choices(words, k=60))) for i in range(200)]
    docs = spark.createDataFrame([(i, t, i >= 150) for i, t in enumerate(texts)] + [(500, None, True), (501, "", True)],
                                 "doc_id long, text string, held_out boolean")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(got) == 202 and all(0 <= r.score <= 1 for r in got.values())
    assert all(got[i].predicted == i % 2 for i in range(150, 200))
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
