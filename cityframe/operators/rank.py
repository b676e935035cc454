"""Top-k per group, long and wide.

Ranking uses ``row_number`` over a window partitioned by the group with a
``<= k`` filter, which Spark plans as a WindowGroupLimit: each task keeps only
its local top k per group before the shuffle, so a huge group never travels
whole.  Ties are broken by the listed order columns, never by arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (fewer if the group is smaller)."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def widen(ranked: DataFrame, group: Sequence[str], k: int, fields: dict[str, str], rank: str = "rank") -> DataFrame:
    """Flatten ranks 1..k into one row per group: ``{prefix}_{i}`` per field.

    ``fields`` maps a column of ``ranked`` to its output prefix.  Missing ranks
    give nulls.
    """
    aggs = []
    for i in range(1, k + 1):
        for col, prefix in fields.items():
            aggs.append(F.max(F.when(F.col(rank) == i, F.col(col))).alias(f"{prefix}_{i}"))
    return ranked.groupBy(*group).agg(*aggs)


def ranked_list(ranked: DataFrame, group: Sequence[str], fields: Sequence[str], rank: str = "rank",
                name: str = "ranked") -> DataFrame:
    """Gather each group's ranked rows into one array of structs ordered by rank.

    Applied after ``top_k``, so every list holds at most k entries.
    """
    entry = F.struct(F.col(rank).alias(rank), *[F.col(f) for f in fields])
    return ranked.groupBy(*group).agg(F.sort_array(F.collect_list(entry)).alias(name))
