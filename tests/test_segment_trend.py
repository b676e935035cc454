"""Segment trend on a hand-built street grid, in corrected and source-compatible modes."""

from __future__ import annotations

import pytest

from cityframe.plans.segments import segment_trend
from cityframe.sources.tables import PARKING_TICKETS, STREET_SEGMENTS
from helpers import table

# Made-up street segments and tickets for the test.
SEGMENTS = [
    dict(physicalid=10, borocode=1, l_low_hn="1", l_high_hn="99", r_low_hn="2", r_high_hn="100",
         st_label="MAIN ST", full_stree="MAIN ST"),
    dict(physicalid=20, borocode=4, l_low_hn="12-01", l_high_hn="12-99", r_low_hn="12-02", r_high_hn="12-98",
         st_label="OAK AVE", full_stree="OAK AVENUE"),
    dict(physicalid=30, borocode=2, l_low_hn="1", l_high_hn="9", r_low_hn="2", r_high_hn="10",
         st_label="ELM ST", full_stree="ELM STREET"),
    dict(physicalid=40, borocode=3, l_low_hn="1", l_high_hn="9", r_low_hn="2", r_high_hn="10",
         st_label="PINE ST", full_stree="PINE ST"),
]

TICKETS = [
    ("01/02/2015", "NY", "1", "Main St"),        # lower bound is inclusive
    ("01/02/2015", "MAN", "100", "MAIN ST"),     # upper bound; same counts as number 1
    ("01/02/2018", "NY", "12A", "Main St"),      # letter suffix
    ("01/02/2016", "NY", "101", "Main St"),      # out of range
    ("03/04/2018", "Q", "12-34", "Oak Avenue"),  # hyphen and full name
    ("03/04/2019", "QN", "12-35", "Oak Ave"),    # hyphen and label
    ("03/04/2019", "QUEENS", "12-35", "Oak Ave"),  # not an alias
    ("05/06/2013", "BX", "3", "Elm St"),         # year outside 2015-2019
    ("05/06/2017", None, "3", "Elm St"),         # null county
]


@pytest.fixture(scope="module")
def inputs(spark):
    tickets = table(spark, PARKING_TICKETS, [
        dict(summons_number=i, issue_date=d, violation_county=c, house_number=h, street_name=s)
        for i, (d, c, h, s) in enumerate(TICKETS)])
    return tickets, table(spark, STREET_SEGMENTS, SEGMENTS)


def rows(df):
    return {r["physicalid"]: (r["y2015"], r["y2016"], r["y2017"], r["y2018"], r["y2019"], round(r["ols_coef"], 9))
            for r in df.collect()}


def test_default_mode(inputs):
    assert rows(segment_trend(*inputs)) == {
        10: (2, 0, 0, 1, 0, -0.3), 20: (0, 0, 0, 1, 1, 0.3), 30: (0, 0, 0, 0, 0, 0.0)}


def test_compat_mode(inputs):
    assert rows(segment_trend(*inputs, compat=True)) == {
        10: (1, 0, 0, 0, 0, -0.2), 20: (0, 0, 0, 1, 1, 0.3), 30: (0, 0, 0, 0, 0, 0.0)}


def test_repeated_segment_rows_and_names_count_once(spark, inputs):
    tickets, segments = inputs
    doubled = segments.unionByName(segments)
    assert rows(segment_trend(tickets, doubled)) == rows(segment_trend(tickets, segments))


def test_plan_has_no_nested_loop_or_python(inputs):
    plan = segment_trend(*inputs)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
