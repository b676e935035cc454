"""Fuzzy line removal and benchmark search on small made-up texts."""

from __future__ import annotations

import random

from cityframe.llm.decontamination import find_benchmark_items, without_benchmark_items
from cityframe.llm.fuzzy_lines import drop_repeated_lines, edit_distance


def sentence(seed, n=60):
    return " ".join(random.Random(seed).choices([f"word{i}" for i in range(900)], k=n))


def test_edit_distance_equals_the_table_method():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert edit_distance(a, b) == row[-1]


def test_repeated_lines_go_and_others_stay(spark):
    long = sentence(1, 120)
    edited = long.replace(long.split()[60], "other", 1)
    rows = [(1, long + "\n\nOwn line one."), (2, edited + "\nown  LINE one.\n" + sentence(2)), (3, sentence(3)), (4, None), (5, ""),
            (6, " \n\t"), (3, sentence(3)), (None, sentence(4))]
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "doc_id long, text string, line int, key string")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "line", "key", "lines_dropped"]
    by_row = {r["line"]: (r["text"], r["lines_dropped"]) for r in got.collect()}
    assert by_row[0] == (long + "\n\nOwn line one.", 0)
    assert by_row[1] == (sentence(2), 2)
    assert by_row[3] == (None, 0) and by_row[4] == ("", 0) and by_row[5] == (" \n\t", 0)
    assert by_row[2] == by_row[6] == (sentence(3), 0)
    assert by_row[7] == (sentence(4), 0)
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def edited(words, edits, rng):
    """``words`` with so many words replaced, left out or put in."""
    words = list(words)
    for at in sorted(rng.sample(range(len(words)), edits), reverse=True):
        words[at:at + 1] = rng.choice(([f"new{rng.random()}"], [], [words[at], f"new{rng.random()}"]))
    return words


def test_lines_close_to_the_threshold_are_found(spark):
    rng, rows = random.Random(3), []
    for n in range(10, 61):
        for _ in range(12):
            line = sentence(rng.random(), n).split()
            rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(edited(line, int(0.15 * n), rng)))]
    alike = {i + 1 for i in range(0, len(rows), 2)
             if edit_distance(rows[i][1].split(), rows[i + 1][1].split()) <= 0.15 * max(len(t.split()) for _, t in rows[i:i + 2])}
    dropped = {r.doc_id for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
               .where("lines_dropped > 0").collect()}
    assert len(alike) > 500 and dropped <= alike
    assert len(dropped) >= 0.995 * len(alike)


def test_variants_of_one_form_are_compared_with_each_other(spark):
    frame, rows = sentence(8, 40).split(), []
    for form in range(20):  # a quarter of the words differ between forms, one word within a form
        filled = [f"value{form}x{i}" if i % 4 == 0 else w for i, w in enumerate(frame)]
        rows += [(2 * form, " ".join(filled)), (2 * form + 1, " ".join([*filled[:-1], "changed"]))]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in got.where("lines_dropped > 0").collect()} == set(range(1, 40, 2))


def test_benchmark_items_are_found_with_other_values(spark):
    question = ("a farmer named Alice sells 12 baskets of apples at the market for 3 dollars each and then "
                "gives 12 baskets to her neighbour who had 12 baskets of pears before how much money does she have left")
    other = question.replace("Alice", "Peter").replace("12", "47").replace("3 dollars", "9 euros")
    mixed = question.replace("12", "47", 2).replace("Alice", "Peter")
    rows = [(1, f"before it, {question.upper()}. after it"), (2, sentence(5) + " " + other), (3, sentence(6) + " " + mixed),
            (4, sentence(7)), (5, None), (6, ""), (7, " ".join(question.split()[:9]))]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, window int")
    items = spark.createDataFrame([(10, question, 1), (11, "too short", 1), (12, None, 1)], "item_id int, text string, slots int")
    found = {(r.doc_id, r.item_id): r.same_values for r in find_benchmark_items(docs, items).collect()}
    assert found == {(1, 10): True, (2, 10): False}
    assert sorted(r.doc_id for r in without_benchmark_items(docs, items).collect()) == [3, 4, 5, 6, 7]
    assert find_benchmark_items(docs, items.limit(0)).collect() == []


def test_benchmark_copies_in_other_case_or_repeated_with_other_values_are_found(spark):
    question = ("Last week Natalia sold clips to 48 of her friends in April, and then Natalia sold half as many clips to "
                "Weng in May. How many clips did Natalia sell to Weng and Betty altogether in April and May?")
    first = question.replace("48", "12").replace("Natalia", "Maria")
    second = question.replace("48", "30").replace("Natalia", "Joanna")
    rows = [(1, question.lower()), (2, question.upper()), (3, f"{first} {sentence(9)} {second}"), (4, f"{first} {second}"),
            (5, sentence(10))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, question)], "item_id int, text string")
    found = {r.doc_id: r.same_values for r in find_benchmark_items(docs, items).collect()}
    assert found == {1: True, 2: True, 3: False, 4: False}
