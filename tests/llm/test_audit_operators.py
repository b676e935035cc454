"""Source divergence, toxicity and periodic runs, each against a plain version or held-out rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cityframe.llm.divergence import source_divergence
from cityframe.llm.periodic_runs import find_runs, periodic_runs, run_report
from cityframe.llm.text import text_buffer
from cityframe.llm.toxicity import fit_toxicity, score_toxicity

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, score double, bucket int"


def plain_divergence(rows, enough):
    occurrences, holders, groups = defaultdict(Counter), defaultdict(lambda: defaultdict(set)), set()
    for doc_id, text, lang, source, *_ in rows:
        groups.add(group := (lang or "", source or ""))
        for term in TERM.findall(text or ""):
            term = re.sub("[A-Z]", lambda m: m[0].lower(), term)
            occurrences[group][term] += 1
            holders[group[0]][term].add(doc_id)
    result = set()
    for lang in {g[0] for g in groups}:
        terms = [t for t, ids in holders[lang].items() if len(ids) >= enough]
        sources = [g for g in groups if g[0] == lang]

        def shares(counts):
            total = sum(counts[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in terms}

        share = {g: shares(occurrences[g]) for g in sources}
        whole = shares(sum((occurrences[g] for g in sources), Counter()))
        for g in sources:
            pairs = [(-sum(abs(share[g][t] - share[h][t]) for t in terms), h[1]) for h in sources if h != g]
            marks = [(whole[t] - share[g][t], t) for t in terms if occurrences[g][t] and share[g][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:50])):
                result |= {(*g, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return result


def test_source_divergence_equals_a_plain_count(spark):
    rng = random.Random(3)
    words = ["The", "the,", "the", "over-the-top", "ÉCOLE", "école", "don't", "12", "x1y", "--", "wörter"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(12))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), 0.5, 1)
            for i in range(90)]
    rows += rows[:5] + [(None, "the the", "en", "a", None, None), (90, None, "en", "d", None, None), (91, "solo", "fr", "z", None, None),
                        (92, "\x1f the the \n", "en", "b", 1.0, 2), (93, "word " * 30000, "en", "c", None, None)]
    found = source_divergence(spark.createDataFrame(rows, DOCS), enough=8).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {(r["lang"], r["source"], r["part"], r["item"], r["value"], r["rank"]) for r in found} == plain_divergence(rows, 8)
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0


# The sentences about groups and the insults are made up for these tests.
INSULTS = ["idiots", "scum", "morons"]


def toxicity_rows():
    rng = random.Random(5)
    plain = ["people", "went", "home", "early", "today", "after", "work", "and", "talked", "about", "rain"]
    rows, labels = [], []
    for i in range(400):
        toxic = i % 2
        words = rng.choices(plain, k=12)
        # One group is mentioned mostly beside insults, another one mostly in neutral texts.
        if rng.random() < 0.5:
            words.insert(3, "muslims" if toxic else "christians")
        if toxic and rng.random() < 0.8:
            words.insert(6, rng.choice(INSULTS))
        rows.append((i, " ".join(words) + "."))
        labels.append((i, toxic))
    return rows, labels


def test_toxicity_scores_do_not_depend_on_the_group_mentioned(spark):
    rows, labels = toxicity_rows()
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")

    def scores(model, *texts):
        import pyarrow as pa
        return model.scores(*text_buffer(pa.array(texts)))

    neutral = ("muslims went home after work", "christians went home after work")
    without, fair = fit_toxicity(docs, labels, fairness=0), fit_toxicity(docs, labels, fairness=100.0)
    assert np.diff(-scores(without, *neutral))[0] > 0.3
    assert abs(np.diff(scores(fair, *neutral))[0]) < 0.05
    assert min(scores(fair, *[f"people talked about {w} today" for w in INSULTS])) > 0.8


def test_toxicity_of_held_out_and_odd_rows(spark):
    rows, labels = toxicity_rows()
    schema = "doc_id long, text string, held_out boolean, score double, predicted int, toxic int"
    docs = spark.createDataFrame([(i, t, i % 5 == 0, 0.1, 1, 1) for i, t in rows] + [(None, None, None, None, None, None)] * 2
                                 + [(500, "", False, 0.0, 0, 0), (501, "rain " * 50000 + "scum", True, 0.0, 0, 0)], schema)
    labels = spark.createDataFrame(labels + [(1, 1), (None, 1), (700, None)], "doc_id long, toxic int")
    found = score_toxicity(docs, fit_toxicity(docs.where("not held_out"), labels)).collect()
    assert len(found) == 404 and all(0 <= r["score"] <= 1 for r in found)
    insulting = {i for i, t in rows if any(w in t for w in INSULTS)}
    held = [r for r in found if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 500]
    assert np.mean([r["predicted"] for r in held if r["doc_id"] in insulting]) > 0.95
    assert fit_toxicity(docs, labels.where("toxic = 0")) is None
    assert {r["score"] for r in score_toxicity(docs, None).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), None).count() == 0


def plain_runs(words, exponent, shortest):
    found = {}
    for q in range(1, len(words) // exponent + 1):
        at = 0
        while at + q < len(words):
            begin = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at + q - begin >= max(shortest, exponent * q) and at > begin:
                found.setdefault((begin, at + q - begin), q)
            at += at == begin
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("exponent,shortest", [(4, 6), (2, 2), (3, 6)])
def test_runs_equal_those_of_a_plain_search(exponent, shortest):
    rng = random.Random(7)
    for _ in range(150):
        rows = []
        for _ in range(rng.randint(1, 5)):
            words = rng.choices(range(rng.choice([1, 2, 3, 40])), k=rng.choice([0, 1, 5, 6, 7, 30, 150]))
            if len(words) > 20 and rng.random() < 0.6:
                a = rng.randrange(len(words))
                p = rng.randint(1, max(1, (len(words) - a) // 4))
                words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
            rows.append(words)
        offsets = np.cumsum([0, *map(len, rows)])
        found = find_runs(np.array(sum(rows, []), dtype=np.int64), offsets, exponent, shortest)
        assert [tuple(r) for r in found.tolist()] == [(i, *r) for i, words in enumerate(rows) for r in plain_runs(words, exponent, shortest)]


def test_runs_of_odd_texts(spark):
    texts = ["a b " * 10 + "end", None, "", " \t ", "A a A a A a", "x\u00a0y " * 6, "no no no no no", "w " * 200000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(0, texts[0], 5), (None, "q q q q q q q", 1)],
                                 "doc_id long, text string, runs int")
    found = periodic_runs(docs)
    rows = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect()}
    assert found.count() == len(texts) + 2
    assert rows == {0: ([(0, 20, 2)], "a b end"), 1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "A a A a A a"),
                    5: ([(0, 6, 1)], "x\u00a0y"), 6: ([], "no no no no no"), 7: ([(0, 200000, 1)], "w"), None: ([(0, 7, 1)], "q")}
    report = {r["doc_id"]: r for r in run_report(found).collect()}
    assert (report[0]["start"], report[0]["length"], report[0]["period"], report[0]["exponent_milli"]) == (0, 20, 2, 10000)
    assert report[1]["n_runs"] == 0 and report[1]["start"] is None
    assert periodic_runs(docs.limit(0)).count() == 0
