"""Incremental maintenance of published tables: merge new loads instead of recomputing.

Loads are merged in order, one at a time.  A load already merged is skipped, and
one that failed half-way is simply redone, so reruns and resumes never double count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.operators.aggregate import with_trend
from cityframe.plans import segments as segment_plans
from cityframe.plans.tickets import TREND_YEARS, latest_versions
from cityframe.session import scratch_path
from cityframe.sources.tables import PARKING_TICKETS, read_table
from cityframe.streaming.sink import BatchTable

# Default load cutoffs: the start of each year 2015-2021, then the end of time.
DEFAULT_CUTOFFS = [dt.datetime(y, 1, 1) for y in range(2015, 2022)] + [dt.datetime(9999, 12, 31, 23, 59, 59)]


def load_batch(tickets: DataFrame, cutoffs: Sequence[dt.datetime], k: int) -> DataFrame:
    """Rows of batch k (1-based): loaded after cutoff k-1 and up to cutoff k."""
    cond = F.col("loaded_at") <= F.lit(cutoffs[k - 1])
    if k > 1:
        cond = cond & (F.col("loaded_at") > F.lit(cutoffs[k - 2]))
    return tickets.where(cond)


def merge_segment_trend(spark: SparkSession, tickets: DataFrame, segments: DataFrame,
                        cutoffs: Sequence[dt.datetime], table_path: str,
                        batches: Sequence[int] | None = None) -> DataFrame:
    """Merge load batches into the segment counts kept at ``table_path``; returns their trend.

    A batch matches only its own addresses and adds their counts per segment.
    ``batches`` limits which batch numbers run (all by default).  Merged batches
    are skipped; a batch whose predecessor is missing, or cutoffs that differ
    from those of the merged batches, raise a ValueError.
    """
    counts = segment_plans.segment_count_table(spark, f"{table_path}/segment_counts")
    loads = BatchTable(spark, f"{table_path}/loads", "cutoff string")
    merged = [r.cutoff for r in loads.read().orderBy("batch").collect()]
    if merged != [c.isoformat() for c in cutoffs[:len(merged)]]:
        raise ValueError(f"batches were merged with the cutoffs {merged}")
    sides = segment_plans.segment_sides(segment_plans.normalize_segments(segments, distinct=False))
    done = len(merged)
    for k in (batches or range(1, len(cutoffs) + 1)):
        if k <= done:
            continue
        if k != done + 1:
            raise ValueError(f"batch {k} cannot be merged before batch {done + 1}")
        counts.write(segment_plans.counts_on_sides(load_batch(tickets, cutoffs, k), sides), k)
        # Written last: a batch that stops before this line is done again in full.
        loads.write(spark.createDataFrame([(cutoffs[k - 1].isoformat(),)], "cutoff string"), k)
        done = k
    return with_trend(counts.sums(["physicalid"]), TREND_YEARS)


def segment_trend_merge(spark: SparkSession, base: str, cutoffs: Sequence[dt.datetime] = DEFAULT_CUTOFFS,
                        table_path: str | None = None) -> DataFrame:
    """The segment trend table kept current by merging yearly loads."""
    path = table_path or scratch_path(spark, "segment-trend-merge")
    return merge_segment_trend(spark, read_table(spark, base, "parking_tickets"),
                               read_table(spark, base, "street_segments"), cutoffs, path)


def upsert_latest_tickets(spark: SparkSession, table_path: str, load: DataFrame, batch_id: int) -> DataFrame:
    """Add a load to the ticket table and return the latest version of each summons number.

    Rerunning a load, under the same or a new batch id, leaves the result
    unchanged: exact repeats collapse and the latest version is kept.
    """
    table = BatchTable(spark, table_path, PARKING_TICKETS)
    table.write(latest_versions(load.select(*PARKING_TICKETS.fieldNames())), batch_id)
    return latest_versions(table.read().drop("batch"))
