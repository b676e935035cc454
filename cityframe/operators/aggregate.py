"""Grouped counts, concentration, listed-value pivots and trends.

All aggregates run with map-side partial aggregation, so a hot key (one
company with a fifth of the complaints, one street with a tenth of the tickets)
is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityframe.functions.stats import half_even_percent, ols_slope


def concentration(df: DataFrame, group: Sequence[str], member: str, total: str = "total",
                  members: str = "members", top_share: str = "top_share_pct") -> DataFrame:
    """How concentrated each group's rows are among its members.

    Per group: ``total`` rows, exact number of distinct ``members`` (null is
    not a member), and the largest member's share of the rows as a whole
    percentage rounded half to even.  Rows are first counted per (group,
    member), which bounds the second aggregate by distinct pairs.
    """
    per_member = df.groupBy(*group, member).agg(F.count(F.lit(1)).alias("__n"))
    return per_member.groupBy(*group).agg(
        F.sum("__n").alias(total),
        F.count(F.col(member)).alias(members),
        F.max("__n").alias("__top"),
    ).withColumn(top_share, half_even_percent(F.col("__top"), F.col(total))).drop("__top")


def year_column(year: int | str, prefix: str = "y") -> str:
    return f"{prefix}{year}"


def pivot_counts(df: DataFrame, keys: Sequence[str], value: Column, values: Sequence, prefix: str = "y",
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per key combination and one count column per listed value.

    Listing the values avoids the extra job Spark's ``pivot`` runs to find them,
    and keeps rows whose values are all unlisted (with zeros), so every group
    present appears.
    """
    aggs = [F.count_if(value == F.lit(v)).alias(year_column(v, prefix)) for v in values]
    for name, agg in (extra or {}).items():
        aggs.append(agg.alias(name))
    return df.groupBy(*keys).agg(*aggs)


def with_trend(df: DataFrame, years: Sequence[int], prefix: str = "y", name: str = "ols_coef") -> DataFrame:
    """Add the least-squares slope of the yearly count columns against the years."""
    return df.withColumn(name, ols_slope([F.col(year_column(y, prefix)) for y in years], years))


def row_hash(columns: Sequence[str]) -> Column:
    """64-bit hash of a row.  Spark's hash skips nulls, so which columns are null is hashed as well."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def duplicate_report(df: DataFrame, key: str, copies: str = "copies", versions: str = "versions") -> DataFrame:
    """Keys carried by two or more rows: how many rows, and how many distinct rows.

    Rows of a key are compared in all columns with nulls equal, by a 64-bit
    hash, so that only keys and hashes are shuffled, never whole rows.
    """
    distinct_rows = df.where(F.col(key).isNotNull()).groupBy(key, row_hash(df.columns).alias("__row")).agg(
        F.count(F.lit(1)).alias("__c"))
    return (distinct_rows.groupBy(key)
            .agg(F.sum("__c").alias(copies), F.count(F.lit(1)).alias(versions))
            .where(F.col(copies) >= 2))
