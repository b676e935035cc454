"""Interval join: match values to inclusive [low, high] ranges under equality keys.

Ranges are cut into fixed-width buckets of the value domain.  A range spanning
a few buckets is listed once per bucket it touches, so the join runs on
(keys, bucket) with an exact range test as residual condition: each value meets
only the ranges of its own bucket instead of every range of its key.  Ranges
spanning more than ``max_span`` buckets (rare, usually dirty data) are joined
on the keys alone, so no range is ever dropped and no bucket list grows without
bound.  Each (value row, range row) pair is produced exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_join(values: DataFrame, ranges: DataFrame, keys: Sequence[str], value: str,
               low: str = "low", high: str = "high", bucket_width: int = 100,
               max_span: int = 16) -> DataFrame:
    """Inner join of ``values`` to ``ranges`` where keys are equal and low <= value <= high.

    Null keys, null values, null bounds and reversed ranges never match.
    ``ranges`` must not share column names with ``values`` other than ``keys``.
    """
    w = F.lit(bucket_width)
    valid = ranges.where(F.col(low).isNotNull() & F.col(high).isNotNull() & (F.col(low) <= F.col(high)))
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    lo_b, hi_b = F.floor(F.col(low) / w), F.floor(F.col(high) / w)
    # Listing a range per bucket makes it several rows, which Spark's size estimate leaves out: without
    # the hint it would send ranges to every executor, by way of the driver, that are too many for that.
    narrow = valid.where(hi_b - lo_b < max_span).withColumn("__bucket", F.explode(F.sequence(lo_b, hi_b))).hint("merge")
    wide = valid.where(hi_b - lo_b >= max_span)
    v = values.where(F.col(value).isNotNull())
    in_range = (F.col(value) >= F.col(low)) & (F.col(value) <= F.col(high))
    by_bucket = (v.withColumn("__bucket", F.floor(F.col(value) / w))
                 .join(narrow, [*keys, "__bucket"]).where(in_range).drop("__bucket"))
    by_key = v.join(wide, list(keys)).where(in_range)
    return by_bucket.unionByName(by_key)
