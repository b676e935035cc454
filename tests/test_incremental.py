"""Merging loads into the segment trend and ticket tables: equal to recomputing, idempotent, resumable."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from cityframe.plans.incremental import merge_segment_trend, upsert_latest_tickets
from cityframe.plans.segments import segment_trend
from cityframe.plans.tickets import latest_versions

CUTOFFS = [dt.datetime(2016, 1, 1), dt.datetime(2018, 6, 1), dt.datetime(9999, 1, 1)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_equals_full_recompute_and_resumes(spark, sf0001):
    tickets = spark.read.parquet(f"{sf0001}/parking_tickets.parquet")
    segments = spark.read.parquet(f"{sf0001}/street_segments.parquet")
    path = tempfile.mkdtemp(prefix="merge-")
    # Stop after the first batch, then resume; then rerun everything.
    first = merge_segment_trend(spark, tickets, segments, CUTOFFS, path, batches=[1])
    expected_first = segment_trend(tickets.where(tickets.loaded_at <= CUTOFFS[0]), segments)
    assert _rows(first) == _rows(expected_first)
    resumed = merge_segment_trend(spark, tickets, segments, CUTOFFS, path)
    again = merge_segment_trend(spark, tickets, segments, CUTOFFS, path)
    full = segment_trend(tickets, segments)
    assert _rows(resumed) == _rows(full) == _rows(again)


def test_ticket_upsert_is_idempotent(spark, odd):
    tickets = spark.read.parquet(f"{odd}/parking_tickets.parquet")
    path = tempfile.mkdtemp(prefix="upsert-")
    early = tickets.where(tickets.loaded_at <= dt.datetime(2017, 1, 1))
    upsert_latest_tickets(spark, path, early, 1)
    once = upsert_latest_tickets(spark, path, tickets, 2)
    twice = upsert_latest_tickets(spark, path, tickets, 3)
    assert _rows(once) == _rows(twice) == _rows(latest_versions(tickets))
    assert once.count() == tickets.select("summons_number").distinct().count()


def test_replayed_batches_never_double_count(spark):
    from cityframe.streaming.sink import BatchTable
    table = BatchTable(spark, f"{tempfile.mkdtemp(prefix='sink-')}/counts", "k string, n bigint")
    assert table.read().count() == 0
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    for batch_id in (0, 1, 1):  # batch 1 is replayed, as after a failure
        table.write(batch, batch_id)
    table.write(batch.limit(0), 2)
    assert sorted(map(tuple, table.sums(["k"]).collect())) == [("a", 2), ("b", 4)]
    assert table.read().count() == 4


def test_days_are_appended_once_final(spark, tmp_path):
    from cityframe.sources.tables import PARKING_TICKETS
    from cityframe.streaming.jobs import stream_ticket_late_split
    from cityframe.streaming.sink import BatchTable
    from helpers import table

    def land(*rows):
        table(spark, PARKING_TICKETS, [{"violation_county": "K", "issue_date": issued, "loaded_at": dt.datetime(*loaded)}
                                       for issued, loaded in rows]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        counts = stream_ticket_late_split(spark, f"{tmp_path}/landing", f"{tmp_path}/work").collect()
        appended = BatchTable(spark, f"{tmp_path}/work/daily_counts", "borocode int, issue_day date, tickets bigint").read().collect()
        return ({r["issue_day"].day: r["tickets"] for r in counts}, sorted((r["batch"], r["issue_day"].day, r["tickets"]) for r in appended))

    assert land(("01/01/2016", (2016, 1, 5)), ("2016-01-20", (2016, 1, 22))) == ({1: 1, 20: 1}, [])
    assert land(("01/01/2016", (2016, 1, 9)), ("01/20/2016", (2016, 2, 10))) == ({1: 2, 20: 2}, [(1, 1, 2)])
    # An on-time row of a final day adds to it; a row that was loaded too late doesn't.
    assert land(("01/01/2016", (2016, 1, 7)), ("01/01/2016", (2016, 2, 5))) == ({1: 3, 20: 2}, [(1, 1, 2), (2, 1, 1)])
    assert spark.read.parquet(f"{tmp_path}/work/late_rows").count() == 1


def test_batches_out_of_order_or_with_other_cutoffs_are_refused(spark, sf0001):
    tickets = spark.read.parquet(f"{sf0001}/parking_tickets.parquet").limit(50)
    segments = spark.read.parquet(f"{sf0001}/street_segments.parquet")
    path = tempfile.mkdtemp(prefix="merge-")
    with pytest.raises(ValueError, match="before batch 1"):
        merge_segment_trend(spark, tickets, segments, CUTOFFS, path, batches=[2])
    merge_segment_trend(spark, tickets, segments, CUTOFFS, path, batches=[1])
    with pytest.raises(ValueError, match="cutoffs"):
        merge_segment_trend(spark, tickets, segments, [dt.datetime(2015, 1, 1), *CUTOFFS[1:]], path)
