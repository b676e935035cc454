"""Parking tickets: ingest, county and house-number normalization, profiles, duplicates.

A ticket's borough comes from its county text through the alias dictionary, its
year from the last four characters of the issue date, and its house number from
the text with hyphens and letters removed.  Ticket tables are the largest
inputs, so every analysis aggregates before it joins or ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.functions.address import borocode, county_key, house_number, odd_flag, street_side
from cityframe.functions.dates import parse_ticket_date, violation_hour, year_suffix
from cityframe.operators.aggregate import concentration, duplicate_report, pivot_counts, with_trend
from cityframe.operators.rank import top_k
from cityframe.sources.tables import read_table

TREND_YEARS = [2015, 2016, 2017, 2018, 2019]
ADDRESS_FIELDS = ["issue_date", "violation_county", "house_number", "street_name"]


def normalize_tickets(tickets: DataFrame, strip_letters: bool = True) -> DataFrame:
    """Tickets with a full address, typed and normalized for address matching.

    Rows missing any of issue date, county, house number or street are dropped.
    ``strip_letters=False`` keeps the source-compatible house-number rule.
    """
    full = tickets.dropna(subset=ADDRESS_FIELDS)
    hn = house_number(F.col("house_number"), strip_letters)
    return full.select(
        "summons_number",
        year_suffix(F.col("issue_date")).alias("year"),
        county_key(F.col("violation_county")).alias("county"),
        borocode(F.col("violation_county")).alias("borocode"),
        F.lower("street_name").alias("street"),
        hn.alias("house_number"),
        odd_flag(hn).alias("odd"),
    )


def address_counts(normalized: DataFrame, years: list[int] = TREND_YEARS) -> DataFrame:
    """Ticket counts per address (borocode, street, house number): one column per year and in all."""
    return pivot_counts(normalized, ["borocode", "street", "house_number"], F.col("year"), years,
                        extra={"tickets": F.count(F.lit(1))})


def known_borough_rows(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("borocode", borocode(F.col("violation_county"))).where(F.col("borocode").isNotNull())


# ---------------------------------------------------------------- published results

def ticket_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed, normalized tickets that carry a full address."""
    return normalize_tickets(read_table(spark, base, "parking_tickets"))


def ticket_year_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Ticket counts per normalized address, one column per year 2015-2019."""
    return address_counts(ticket_ingest(spark, base)).drop("tickets")


def house_number_sides(spark: SparkSession, base: str) -> DataFrame:
    """How each raw house-number text normalizes under both rules, and its street side."""
    raw = read_table(spark, base, "parking_tickets").where(F.col("house_number").isNotNull())
    counts = raw.groupBy("house_number").agg(F.count(F.lit(1)).alias("tickets"))
    number = house_number(F.col("house_number"))
    return counts.select("house_number", number.alias("number"),
                         house_number(F.col("house_number"), strip_letters=False).alias("number_compat"),
                         street_side(number).alias("side"), "tickets")


def county_recode_report(spark: SparkSession, base: str) -> DataFrame:
    """Every raw county value with its lookup key, borough code and ticket count."""
    raw = read_table(spark, base, "parking_tickets")
    counts = raw.groupBy("violation_county").agg(F.count(F.lit(1)).alias("tickets"))
    return counts.select("violation_county", county_key(F.col("violation_county")).alias("county_key"),
                         borocode(F.col("violation_county")).alias("borocode"), "tickets")


def tickets_per_borough_year(spark: SparkSession, base: str) -> DataFrame:
    """Ticket volume per borough and year; unreadable county or year are groups of their own."""
    raw = read_table(spark, base, "parking_tickets")
    return raw.groupBy(borocode(F.col("violation_county")).alias("borocode"),
                       year_suffix(F.col("issue_date")).alias("year")).agg(F.count(F.lit(1)).alias("tickets"))


def violation_code_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Per borough and year: tickets, distinct violation codes and the top code's share."""
    rows = (known_borough_rows(read_table(spark, base, "parking_tickets"))
            .withColumn("year", year_suffix(F.col("issue_date")))
            .where(F.col("year").isNotNull() & F.col("violation_code").isNotNull()))
    return concentration(rows, ["borocode", "year"], "violation_code", total="total_tickets",
                         members="codes", top_share="top_share_pct")


def top_plates_per_borough(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k most-ticketed plates per borough, ties by plate text."""
    rows = known_borough_rows(read_table(spark, base, "parking_tickets")).where(F.col("plate_id").isNotNull())
    counts = rows.groupBy("borocode", "plate_id").agg(F.count(F.lit(1)).alias("tickets"))
    ranked = top_k(counts, ["borocode"], [F.desc("tickets"), F.asc("plate_id")], k)
    return ranked.select("borocode", F.col("rank").cast("int").alias("rank"), "plate_id", "tickets")


def approx_distinct_plates(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct plates per borough and year."""
    rows = (known_borough_rows(read_table(spark, base, "parking_tickets"))
            .withColumn("year", year_suffix(F.col("issue_date")))
            .where(F.col("year").isNotNull() & F.col("plate_id").isNotNull()))
    return rows.groupBy("borocode", "year").agg(
        F.approx_count_distinct("plate_id", rsd).cast("double").alias("distinct_plates"))


def ticket_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Summons numbers on several rows: copies, and distinct versions (corrections)."""
    return duplicate_report(read_table(spark, base, "parking_tickets"), "summons_number")


def latest_versions(tickets: DataFrame) -> DataFrame:
    """One row per summons number: the latest loaded version, then the smallest violation code.

    Few tickets have a second version, so reducing them before the shuffle would only
    sort the rows once more: they are dealt out by number first, then sorted and reduced.
    """
    cols = tickets.columns
    code_rank = F.coalesce(-F.col("violation_code").cast("bigint"), F.lit(-(2 ** 62)).cast("bigint"))
    key = F.struct(F.col("loaded_at"), code_rank)
    dealt = tickets.where(F.col("summons_number").isNotNull()).repartition("summons_number")
    best = dealt.groupBy("summons_number").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), key).alias("r"))
    return best.select(*[F.col("r")[c].alias(c) for c in cols])


def ticket_latest_versions(spark: SparkSession, base: str) -> DataFrame:
    """The most recently loaded version of each summons number."""
    return latest_versions(read_table(spark, base, "parking_tickets"))


def late_ticket_loads(spark: SparkSession, base: str, late_days: int = 30) -> DataFrame:
    """How many days after issue tickets are published, per issue year."""
    raw = read_table(spark, base, "parking_tickets")
    issued = parse_ticket_date(F.col("issue_date"))
    rows = raw.select(issued.alias("issued"), F.to_date("loaded_at").alias("loaded")).where(
        F.col("issued").isNotNull())
    lag = F.datediff("loaded", "issued")
    return rows.groupBy(F.year("issued").cast("int").alias("issue_year")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(lag > late_days).alias("late_tickets"),
        F.max(lag).cast("int").alias("max_lag_days"))


def ticket_hour_profile(spark: SparkSession, base: str) -> DataFrame:
    """Tickets per borough by hour of day from the raw violation time text."""
    rows = known_borough_rows(read_table(spark, base, "parking_tickets")).withColumn(
        "hour", violation_hour(F.col("violation_time"))).where(F.col("hour").isNotNull())
    return rows.groupBy("borocode", "hour").agg(F.count(F.lit(1)).alias("tickets"))


def street_ticket_trend(spark: SparkSession, base: str) -> DataFrame:
    """Yearly tickets per borough and street (no address matching) and their trend."""
    rows = ticket_ingest(spark, base).where(F.col("borocode").isNotNull() & F.col("year").isin(TREND_YEARS))
    return with_trend(pivot_counts(rows, ["borocode", "street"], F.col("year"), TREND_YEARS), TREND_YEARS)
