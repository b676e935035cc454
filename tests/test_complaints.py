"""Complaint concentration on hand-built rows, and the CSV job end to end."""

from __future__ import annotations

import os
import tempfile

import pytest

from cityframe.plans import complaints
from cityframe.sources.files import read_lines
from cityframe.sources.tables import COMPLAINTS
from helpers import table


def rows_for(spark):
    # Made-up complaints for the test.
    rows = []
    for date, comp in [("2019-01-05", "A"), ("09/24/2019", "a"), ("2019-03-01", "B")]:
        rows.append(dict(date_received=date, product="Credit, REPAIR", company=comp))
    rows += [dict(date_received="2019-06-01", product="Mortgage", company=f"c{i}") for i in range(8)]
    rows += [dict(date_received="2020-06-01 10:15", product="Mortgage", company=c) for c in ("A", "")]
    rows += [dict(date_received="Date received", product="Mortgage", company="A"),
             dict(date_received="2019-02-30", product="Mortgage", company="A"),
             dict(date_received="2019/02/03", product="Mortgage", company="A"),
             dict(date_received="2019-02-03", product="Mortgage", company=None),
             dict(date_received="2019-02-03", product=None, company="A")]
    return table(spark, COMPLAINTS, rows)


def test_concentration(spark):
    out = complaints.concentration_by(complaints.accepted(rows_for(spark)), ["product", "year"])
    got = {(r["product"], r["year"]): (r["total_complaints"], r["companies"], r["top_share_pct"]) for r in out.collect()}
    assert got == {("credit, repair", 2019): (3, 2, 67), ("mortgage", 2019): (8, 8, 12), ("mortgage", 2020): (2, 2, 50)}


def test_rejects_partition_the_input(spark):
    raw = rows_for(spark)
    rejected = complaints.rejected(raw)
    assert sorted(r["reason"] for r in rejected.collect()) == [
        "bad_date", "bad_date", "bad_date", "no_product", "truncated"]
    assert rejected.count() + complaints.accepted(raw).count() == raw.count()


def test_csv_job_quotes_commas_and_orders(spark):
    folder = tempfile.mkdtemp(prefix="complaints-")
    src = os.path.join(folder, "in.csv")
    # A made-up complaints extract with quoted commas, doubled quotes and a multi-line field.
    header = ",".join(f.name for f in COMPLAINTS.fields)
    filler = "," * (len(COMPLAINTS.fields) - 8)
    lines = [header,
             '2019-01-05,"Credit, REPAIR",x,x,x,"narrative with ""quotes""\nand a new line",x,A' + filler,
             '09/24/2019,"Credit, repair",x,x,x,,x,a' + filler,
             '2019-03-01,"credit, repair",x,x,x,,x,B' + filler,
             '2019-02-30,Mortgage,x,x,x,,x,A' + filler,
             'short,row']
    with open(src, "w") as f:
        f.write("\n".join(lines) + "\n")
    out, rej = os.path.join(folder, "out"), os.path.join(folder, "rejects")
    complaints.run_complaint_concentration(spark, src, out, rej)
    assert [r["value"] for r in read_lines(spark, out).collect()] == ['"credit, repair",2019,3,2,67']
    assert spark.read.parquet(rej).count() == 2
    with pytest.raises(Exception):
        complaints.run_complaint_concentration(spark, src, out)
