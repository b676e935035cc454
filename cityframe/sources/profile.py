"""A look at published extracts before jobs rely on them: which fields are there, filled and varied."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.sources.files import read_csv, read_csv_positions
from cityframe.sources.tables import COMPLAINTS, PARKING_TICKETS

TICKET_FIELDS = ["issue_date", "violation_county", "house_number", "street_name"]
COMPLAINT_FIELDS = ["date_received", "product", "company"]


def profile_fields(rows: DataFrame, fields: Sequence[str], extract: str) -> DataFrame:
    """Per field of an extract: records, how many lack it (null), how many leave it empty, and distinct texts.

    Records are counted per field and text first, so a very common text costs no more than a rare one.
    """
    texts = rows.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])).alias("f"))
    counts = texts.groupBy("f.field", "f.text").agg(F.count(F.lit(1)).alias("n"))

    def records(which: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    return counts.groupBy(F.lit(extract).alias("extract"), "field").agg(
        F.sum("n").alias("records"), records(F.col("text").isNull()).alias("missing"), records(F.col("text") == "").alias("empty"),
        F.count_if(F.col("text") != "").alias("distinct_values"))


def profile_extracts(spark: SparkSession, ticket_extracts: Mapping[str, str], complaint_extracts: Mapping[str, str]) -> DataFrame:
    """Profiles of the fields that the ticket and complaint jobs need, for CSV extracts by name and path.

    Ticket fields are found by header name, whatever its case, spaces, underscores and place; a
    ticket extract without one of them stops with a ValueError that names it.  Complaint fields
    are found by position.  Quoted fields may span lines.
    """
    tickets = [profile_fields(read_csv(spark, path, PARKING_TICKETS, multiline=True, required=TICKET_FIELDS, keep_empty=TICKET_FIELDS),
                              TICKET_FIELDS, name) for name, path in ticket_extracts.items()]
    complaints = [profile_fields(read_csv_positions(spark, path, COMPLAINTS, multiline=True, keep_empty=COMPLAINT_FIELDS),
                                 COMPLAINT_FIELDS, name) for name, path in complaint_extracts.items()]
    return reduce(DataFrame.unionByName, tickets + complaints)
