"""Physical plans: no nested-loop or Cartesian joins, no Python in the hot path, pruned scans."""

from __future__ import annotations

import pytest

from cityframe.plans import complaints, segments, tickets, trips, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    segments.segment_violation_trend, segments.unmatched_addresses, trips.top_destinations,
    trips.hourly_zone_pickups, trips.od_matrix, complaints.complaint_concentration, words.word_count,
    tickets.top_plates_per_borough, tickets.ticket_latest_versions,
])
def test_no_nested_loops_or_python(spark, sf0001, query):
    text = plan(query(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in text, bad


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan(complaints.complaint_concentration(spark, sf0001))
    schema = text[text.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].split(">")[0]
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["company", "date_received", "product"]


def test_unmatched_addresses_reduce_tickets_once(spark, sf0001):
    assert "issue_date" not in plan(segments.unmatched_addresses(spark, sf0001))


def test_duplicate_reports_shuffle_no_whole_rows(spark, sf0001):
    above_the_shuffle = plan(complaints.complaint_duplicates(spark, sf0001)).rsplit("Exchange", 1)[0]
    assert "narrative" not in above_the_shuffle


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    text = plan(tickets.top_plates_per_borough(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_zone_index_is_broadcast_when_small(spark, sf0001):
    text = plan(trips.hourly_zone_pickups(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
