"""Streaming versions of the analyses: counts kept current as files land.

Every job takes a landing folder of Parquet files (new files are new rows), a
work folder for its checkpoint and tables, and any static reference tables.
Running a job processes all files available now and returns the current
result; running it again after more files land (or after a failure) resumes
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityframe.functions.address import borocode
from cityframe.functions.dates import parse_ticket_date
from cityframe.functions.stats import half_even_percent
from cityframe.operators.aggregate import with_trend
from cityframe.operators.spatial import assign_lonlat, lonlat_index
from cityframe.plans import complaints as complaint_plans
from cityframe.plans import segments as segment_plans
from cityframe.plans import trips as trip_plans
from cityframe.plans.tickets import TREND_YEARS
from cityframe.plans.words import count_words, tokens
from cityframe.sources.tables import BOOK_LINES, COMPLAINTS, GREEN_TRIPS, PARKING_TICKETS, YELLOW_TRIPS
from cityframe.streaming.sink import FILES_PER_BATCH, BatchTable, read_landing, run_until_caught_up


def _run(spark: SparkSession, landing: str, schema: T.StructType, work: str, handle, files_per_batch: int) -> None:
    run_until_caught_up(read_landing(spark, landing, schema, files_per_batch), handle, f"{work}/checkpoint")


def stream_word_count(spark: SparkSession, landing: str, work: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Word counts over text lines (``file_name``, ``value``) as they land."""
    counts = BatchTable(spark, f"{work}/word_counts", "word string, n bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts.write(count_words(tokens(batch)), batch_id)

    _run(spark, landing, BOOK_LINES, work, handle, files_per_batch)
    return counts.sums(["word"])


def _complaint_rejects(spark: SparkSession, work: str) -> BatchTable:
    return BatchTable(spark, f"{work}/rejects", "date_received string, product string, company string, reason string")


def stream_complaint_concentration(spark: SparkSession, landing: str, work: str,
                                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Complaint concentration per product and year; rejected rows go to ``work/rejects``."""
    counts = BatchTable(spark, f"{work}/company_counts", "product string, year int, company string, n bigint")
    rejects = _complaint_rejects(spark, work)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejects.write(complaint_plans.rejected(batch), batch_id)
        counts.write(complaint_plans.accepted(batch).groupBy("product", "year", "company").agg(F.count(F.lit(1)).alias("n")), batch_id)

    _run(spark, landing, COMPLAINTS, work, handle, files_per_batch)
    agg = counts.sums(["product", "year", "company"]).groupBy("product", "year").agg(
        F.sum("n").alias("total_complaints"), F.count(F.lit(1)).alias("companies"), F.max("n").alias("top"))
    return agg.select("product", "year", "total_complaints", "companies",
                      half_even_percent(F.col("top"), F.col("total_complaints")).alias("top_share_pct"))


def complaint_rejects_table(spark: SparkSession, work: str) -> DataFrame:
    """Rows diverted by ``stream_complaint_concentration``."""
    return _complaint_rejects(spark, work).read().drop("batch")


def stream_segment_counts(spark: SparkSession, landing: str, segments: DataFrame, work: str,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Segment yearly ticket counts and trend, kept per physicalid as tickets land.

    Counts add up over batches, so each batch matches its own addresses only.
    """
    counts = segment_plans.segment_count_table(spark, f"{work}/segment_counts")
    sides = segment_plans.segment_sides(segment_plans.normalize_segments(segments, distinct=False))

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts.write(segment_plans.counts_on_sides(batch, sides), batch_id)

    _run(spark, landing, PARKING_TICKETS, work, handle, files_per_batch)
    return with_trend(counts.sums(["physicalid"]), TREND_YEARS)


def stream_ticket_late_split(spark: SparkSession, landing: str, work: str, late_days: int = 30,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Daily on-time ticket counts per borough; rows loaded over ``late_days`` after issue go to ``work/late_rows``.

    A day is final once a row was read that was loaded more than ``late_days`` after it.  Its counts
    are appended to ``work/daily_counts`` then, and on-time rows that are read later as further counts
    of that day.  Returns those counts summed, with the days that aren't final yet.  Lateness
    depends only on a row's own dates, so the result does not depend on arrival order.
    """
    read = BatchTable(spark, f"{work}/read_counts", "borocode int, issue_day date, tickets bigint")
    seen = BatchTable(spark, f"{work}/last_loaded", "last_loaded timestamp_ntz")
    final = BatchTable(spark, f"{work}/daily_counts", "borocode int, issue_day date, tickets bigint")
    late = BatchTable(spark, f"{work}/late_rows", PARKING_TICKETS)

    def deadline(day: str) -> Column:
        return F.to_timestamp_ntz(F.col(day)) + F.make_dt_interval(days=F.lit(late_days))

    def passed(before: int) -> Column:
        """Whether a day was final after the batches before ``before``."""
        last = seen.read().where(F.col("batch") < before).agg(F.max("last_loaded")).first()[0]
        return F.coalesce(deadline("issue_day") < F.lit(last).cast("timestamp_ntz"), F.lit(False))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({
            "borocode": borocode(F.col("violation_county")),
            "issue_day": parse_ticket_date(F.col("issue_date"), allow_midnight_suffix=False),
        }).where(F.col("borocode").isNotNull() & F.col("issue_day").isNotNull())
        is_late = F.coalesce(F.col("loaded_at") > deadline("issue_day"), F.lit(False))
        late.write(rows.where(is_late), batch_id)
        read.write(rows.where(~is_late).groupBy("borocode", "issue_day").agg(F.count(F.lit(1)).alias("tickets")), batch_id)
        seen.write(batch.agg(F.max("loaded_at").alias("last_loaded")), batch_id)
        # Days that this batch made final bring all their counts, earlier ones only what is new.
        counts = read.read().where((F.col("batch") == batch_id) | ((F.col("batch") < batch_id) & ~passed(batch_id)))
        final.write(counts.where(passed(batch_id + 1)).groupBy("borocode", "issue_day").agg(F.sum("tickets").alias("tickets")), batch_id)

    _run(spark, landing, PARKING_TICKETS, work, handle, files_per_batch)
    still_open = read.read().where(~passed(1 << 62)).drop("batch")
    return final.read().drop("batch").unionByName(still_open).groupBy("borocode", "issue_day").agg(F.sum("tickets").alias("tickets"))


def stream_hourly_zone_pickups(spark: SparkSession, landing: str, zones: DataFrame, work: str,
                               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Green pickups per zone in one-hour event-time windows; late rows update old windows.

    No watermark is set: every row counts, however late.
    """
    index = lonlat_index(zones)
    counts = BatchTable(spark, f"{work}/window_counts", "window_start timestamp_ntz, zone_id bigint, pickups bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        assigned = assign_lonlat(batch, index, "pickup_longitude", "pickup_latitude", "zone_id")
        counts.write(assigned.where(F.col("zone_id").isNotNull()).groupBy(
            F.date_trunc("hour", F.col("lpep_pickup_datetime")).cast("timestamp_ntz").alias("window_start"),
            "zone_id").agg(F.count(F.lit(1)).alias("pickups")), batch_id)

    _run(spark, landing, GREEN_TRIPS, work, handle, files_per_batch)
    return counts.sums(["window_start", "zone_id"])


def stream_top_destinations(spark: SparkSession, landing: str, zones: DataFrame, work: str,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Top three drop-off neighborhoods per pickup borough, from trip counts kept per pair of zones."""
    index = lonlat_index(zones)
    pairs = BatchTable(spark, f"{work}/zone_pairs", "pickup_zone bigint, dropoff_zone bigint, trips bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs.write(trip_plans.zone_pair_counts(trip_plans.assign_trip_ends(batch, index)), batch_id)

    _run(spark, landing, YELLOW_TRIPS, work, handle, files_per_batch)
    return trip_plans.top_destinations_of(trip_plans.flows_from_pairs(pairs.sums(["pickup_zone", "dropoff_zone"]), zones))
