"""Ingest jobs: raw CSV extracts to typed Parquet tables, with rejected rows quarantined.

Each job reads its extract with a declared schema (by header name for tickets
and segments, by column position for complaints and trips), keeps the rows its
analyses can use, writes them as a typed table and, where rows are rejected,
writes those with their reason to a separate quarantine table.  Nothing is
overwritten: existing output folders are an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.plans import complaints, segments, tickets, trips
from cityframe.sources.files import read_csv, read_csv_positions, write_table
from cityframe.sources.tables import COMPLAINTS, GREEN_TRIPS, PARKING_TICKETS, STREET_SEGMENTS, YELLOW_TRIPS


def ingest_complaints(spark: SparkSession, input_path: str, output: str, rejects: str) -> DataFrame:
    """Complaints by position (quoted multi-line fields honoured) to typed rows and rejects."""
    raw = read_csv_positions(spark, input_path, COMPLAINTS, multiline=True, keep_empty=["product", "company"])
    kept = complaints.accepted(raw).select("complaint_id", "received", "year", "product", "company", "state")
    write_table(kept, output)
    write_table(complaints.rejected(raw), rejects)
    return spark.read.parquet(output)


def ingest_tickets(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Tickets by header name to normalized rows that carry a full address."""
    write_table(tickets.normalize_tickets(read_csv(spark, input_path, PARKING_TICKETS, required=tickets.ADDRESS_FIELDS)), output)
    return spark.read.parquet(output)


def ingest_segments(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Street segments (doubled-quote escaping) to typed, de-duplicated rows."""
    write_table(segments.normalize_segments(read_csv(spark, input_path, STREET_SEGMENTS, required=segments.SEGMENT_FIELDS)), output)
    return spark.read.parquet(output)


def ingest_yellow(spark: SparkSession, input_path: str, output: str, rejects: str) -> DataFrame:
    """Yellow trips by position to rows with usable coordinates; the rest quarantined with a reason."""
    raw = read_csv_positions(spark, input_path, YELLOW_TRIPS)
    write_table(trips.yellow_ingest(raw), output)
    write_table(raw.withColumn("reason", trips.yellow_reason()).where(F.col("reason").isNotNull()).select(
        "pickup_datetime", *trips.YELLOW_POINTS, "reason"), rejects)
    return spark.read.parquet(output)


def ingest_green(spark: SparkSession, input_path: str, output: str, rejects: str) -> DataFrame:
    """Green pickups by position (latitude first) to named lon/lat and hour; the rest quarantined."""
    raw = read_csv_positions(spark, input_path, GREEN_TRIPS)
    write_table(trips.green_ingest(raw), output)
    write_table(raw.withColumn("reason", trips.green_reason()).where(F.col("reason").isNotNull()).select(
        "lpep_pickup_datetime", "pickup_latitude", "pickup_longitude", "reason"), rejects)
    return spark.read.parquet(output)
