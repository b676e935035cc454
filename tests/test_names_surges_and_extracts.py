"""Street corrections, complaint surges and topics, and profiles of extracts, against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cityframe.operators.near_names import nearest_names
from cityframe.plans import complaints, segments
from cityframe.sources.files import read_csv, read_csv_positions
from cityframe.sources.profile import profile_extracts
from cityframe.sources.tables import COMPLAINTS, PARKING_TICKETS
from helpers import table


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_nearest_names_equal_comparing_all_pairs(spark, max_edits):
    rng = random.Random(max_edits)
    names = {(k, "".join(rng.choices("abé ", k=rng.randint(0, 7)))) for k in (1, 2) for _ in range(60)} | {(1, "x" * 300), (1, "𝒳yz")}
    texts = {(k, "".join(rng.choices("abé ", k=rng.randint(0, 7)))) for k in (1, 2, 3) for _ in range(60)} | {(1, "x" * 299), (1, "yz")}
    found = nearest_names(spark.createDataFrame(sorted(texts), "k int, text string"), spark.createDataFrame(sorted(names), "k int, name string"),
                          ["k"], "text", "name", max_edits)
    expected = set()
    for key, text in texts:
        near = min(((distance(" ".join(text.split()), " ".join(n.split())), n.encode(), n) for k, n in names if k == key), default=(99,))
        if near[0] <= max_edits:
            expected.add((key, text, near[2], near[0]))
    assert {tuple(r) for r in found.collect()} == expected


def test_street_corrections_cover_unknown_streets(spark, odd):
    names = {tuple(r) for r in segments.street_alias_expansion(spark, odd).select("borocode", "street").distinct().collect()}
    from cityframe.plans.tickets import ticket_ingest
    streets = Counter((r[0], r[1]) for r in ticket_ingest(spark, odd).select("borocode", "street").collect() if r[0] is not None)
    expected = set()
    for (borough, street), n in streets.items():
        if (borough, street) not in names:
            near = min((distance(" ".join(street.split()), " ".join(s.split())), s.encode(), s) for b, s in names if b == borough)
            expected.add((borough, street, *((near[2], near[0]) if near[0] <= 2 else (None, None)), n))
    assert {tuple(r) for r in segments.street_name_corrections(spark, odd).collect()} == expected


def test_surges_compare_with_the_twelve_months_before(spark, odd):
    counts = Counter((r["company"], r["received"].year * 12 + r["received"].month - 1) for r in complaints.complaint_ingest(spark, odd).collect())
    found = {(r["company"], r["month"].year * 12 + r["month"].month - 1): r for r in complaints.complaint_surges(spark, odd).collect()}
    assert found.keys() == counts.keys()
    for (company, month), r in found.items():
        before = [counts[company, m] for m in range(month - 12, month)]
        assert r["complaints"] == counts[company, month]
        np.testing.assert_allclose([r["prior_mean"], r["prior_sd"]], [np.mean(before), np.std(before)], atol=1e-12)
        assert (r["z_score"] is None) == (len(set(before)) == 1)
        if r["z_score"] is not None:
            np.testing.assert_allclose(r["z_score"], (r["complaints"] - np.mean(before)) / np.std(before))


def test_a_record_that_ends_after_an_empty_company_has_one(spark, tmp_path):
    header = ",".join(COMPLAINTS.fieldNames())
    records = ['2019-01-02,Loans', '2019-01-02,Loans,,,,,', '2019-01-02,Loans,,,,,,', '2019-01-02,"Loans, ""new""\nones",,,,"a,b",,,NY',
               '2019-01-02,Loans,,,,,,Acme', ",".join(["2019-01-02", "Loans"] + [""] * 16), ",".join(["2019-01-02", "Loans"] + [""] * 20)]
    (tmp_path / "c.csv").write_text("\n".join([header, *records]) + "\n")
    read = read_csv_positions(spark, str(tmp_path / "c.csv"), COMPLAINTS, multiline=True, keep_empty=["product", "company"])
    assert [r["company"] for r in read.collect()] == [None, None, "", "", "Acme", "", ""]


def test_profiles_tell_missing_fields_from_empty_ones(spark, tmp_path):
    (tmp_path / "t.csv").write_text('STREET NAME,Violation_County,house_number,issueDate\n" A  St",K,,01/02/2019\nA St,,"1\n2"\n,K,5,01/02/2019\n')
    (tmp_path / "c.csv").write_text("a,b,c,d,e,f,g,h\n2019-01-02,Loans,,,,,,\n2019-01-03,,,,,,,Acme\n2019-01-02,Loans\n")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in profile_extracts(spark, {"t": str(tmp_path / "t.csv")}, {"c": str(tmp_path / "c.csv")}).collect()}
    assert found == {("t", "issue_date"): (3, 1, 0, 1), ("t", "violation_county"): (3, 0, 1, 1), ("t", "house_number"): (3, 0, 1, 2),
                     ("t", "street_name"): (3, 0, 1, 2), ("c", "date_received"): (3, 0, 0, 2), ("c", "product"): (3, 0, 1, 1),
                     ("c", "company"): (3, 1, 1, 1)}
    (tmp_path / "bad.csv").write_text("Issue Date,County\nx,y\n")
    with pytest.raises(ValueError, match="house_number"):
        profile_extracts(spark, {"bad": str(tmp_path / "bad.csv")}, {})
    assert read_csv(spark, str(tmp_path / "t.csv"), PARKING_TICKETS, multiline=True).where("house_number is null").count() == 1
