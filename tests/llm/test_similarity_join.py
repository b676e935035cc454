"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from cityframe.llm.similarity_join import link_sets, similar_documents


def all_pairs(rows, percent=75, size=5):
    """Components by comparing every document with every other one."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        known = [r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None]
        out.append((doc_id, len(sets[i]), min(known, default=None) if sets[i] else doc_id))
    return out


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v or 0) for v in r))


def made_documents(n=300, seed=3):
    """Random word sequences with copies, edited copies and shared passages, made up for the test."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=30))
    texts = []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.5:
            w = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 4)):
                w[rng.randrange(len(w))] = rng.choice(words)
            texts.append(" ".join(w))
        elif kind < 0.6:
            texts.append(passage + " " + " ".join(rng.choices(words, k=rng.randint(1, 40))))
        else:
            texts.append(" ".join(rng.choices(words, k=rng.choice([1, 3, 5, 20, 60, 150]))))
    return texts


def test_components_equal_those_of_all_pairs(spark):
    rows = list(enumerate(made_documents(), start=5))
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One two"), (1004, "one  TWO"), (1005, "one two three"),
             (1006, "é É"), (1007, "É é"), (None, rows[0][1]), (1008, rows[0][1].upper()), (1009, None), (7, rows[2][1])]
    docs = spark.createDataFrame([(r[0], r[1], 1, "x") for r in rows],
                                 "doc_id long, text string, key int, component string").repartition(5)
    got = [tuple(r) for r in similar_documents(docs).collect()]
    assert ordered(got) == ordered(all_pairs(rows))


def test_blocks_of_a_large_cluster_meet(spark):
    rng = random.Random(5)
    base = [f"b{i}" for i in range(120)]
    rows = []
    for i in range(60):
        w = list(base)
        w[rng.randrange(len(w))] = f"own{i}"
        rows.append((i, " ".join(w)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in similar_documents(docs, block=7).collect()]
    assert ordered(got) == ordered(all_pairs(rows))


def test_a_very_long_text_and_an_empty_table(spark):
    text = " ".join(f"t{i % 5000}x{i // 5000}" for i in range(300_000))
    docs = spark.createDataFrame([(1, text), (2, text + " end")], "doc_id long, text string")
    assert ordered(tuple(r) for r in similar_documents(docs).collect()) == [(1, 299_996, 1), (2, 299_997, 1)]
    assert similar_documents(docs.limit(0)).collect() == []


def _components(n, links):
    smallest = list(range(n))

    def find(x):
        while smallest[x] != x:
            x = smallest[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        smallest[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def test_links_connect_what_all_pairs_connect():
    draw = np.random.default_rng(1)
    for _ in range(100):
        n = int(draw.integers(1, 40))
        bases = [draw.choice(60, draw.integers(1, 30), replace=False) for _ in range(4)]
        changed = [set(bases[draw.integers(4)].tolist()) ^ set(draw.integers(60, size=draw.integers(5)).tolist()) for _ in range(n)]
        rows = [np.array(sorted(r or {1}), dtype=np.int64) for r in changed]
        sizes = np.array([len(r) for r in rows]) + draw.integers(0, 2, size=n)  # some hold an element of their own
        similar = []
        for i in range(n):
            for j in range(i):
                common = len(np.intersect1d(rows[i], rows[j]))
                if common * 100 >= 75 * (sizes[i] + sizes[j] - common):
                    similar.append((i, j))
        assert _components(n, link_sets(np.arange(n), sizes, rows, 75)) == _components(n, similar)
