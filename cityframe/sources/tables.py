"""The published tables, with the column layout each source delivers.

Schemas are declared, never inferred: inference costs an extra pass over the
input and guesses differently as the data changes.  The same schemas serve the
Parquet copies and positional CSV extracts (``read_csv_positions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PARKING_TICKETS = _schema(
    ("summons_number", L), ("plate_id", S), ("registration_state", S), ("plate_type", S),
    ("issue_date", S), ("violation_code", I), ("vehicle_make", S), ("issuing_agency", S),
    ("violation_time", S), ("violation_county", S), ("house_number", S), ("street_name", S),
    ("violation_description", S), ("loaded_at", TS))

STREET_SEGMENTS = _schema(
    ("physicalid", L), ("st_label", S), ("full_stree", S), ("borocode", I),
    ("l_low_hn", S), ("l_high_hn", S), ("r_low_hn", S), ("r_high_hn", S),
    ("traffic_dir", S), ("shape_length", D))

# Complaints keep the source's column order: date at 0, product at 1, company at 7.
COMPLAINTS = _schema(
    ("date_received", S), ("product", S), ("sub_product", S), ("issue", S), ("sub_issue", S),
    ("narrative", S), ("company_public_response", S), ("company", S), ("state", S),
    ("zip_code", S), ("tags", S), ("consumer_consent", S), ("submitted_via", S),
    ("date_sent", S), ("company_response", S), ("timely", S), ("disputed", S),
    ("complaint_id", L))

# Yellow cabs list longitude before latitude (pickup at 5, 6; drop-off at 9, 10).
YELLOW_TRIPS = _schema(
    ("vendor_id", S), ("pickup_datetime", TS), ("dropoff_datetime", TS), ("passenger_count", I),
    ("trip_distance", D), ("pickup_longitude", D), ("pickup_latitude", D), ("rate_code", I),
    ("store_and_fwd_flag", S), ("dropoff_longitude", D), ("dropoff_latitude", D),
    ("payment_type", S), ("fare_amount", D), ("surcharge", D), ("mta_tax", D),
    ("tip_amount", D), ("tolls_amount", D), ("total_amount", D))

# Green cabs list latitude before longitude.
GREEN_TRIPS = _schema(
    ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS), ("pickup_latitude", D),
    ("pickup_longitude", D), ("dropoff_latitude", D), ("dropoff_longitude", D),
    ("passenger_count", I), ("trip_distance", D), ("fare_amount", D), ("payment_type", I))

NEIGHBORHOODS = _schema(
    ("feature_index", L), ("neighborhood", S), ("borough", S), ("borough_code", S),
    ("geometry", S), ("source", S))

BOOK_LINES = _schema(("file_name", S), ("value", S))

SCHEMAS: dict[str, T.StructType] = {
    "parking_tickets": PARKING_TICKETS,
    "street_segments": STREET_SEGMENTS,
    "complaints": COMPLAINTS,
    "yellow_trips": YELLOW_TRIPS,
    "green_trips": GREEN_TRIPS,
    "neighborhoods": NEIGHBORHOODS,
    "book_lines": BOOK_LINES,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder with its declared columns and types.

    Declaring the schema keeps downstream plans stable if a producer adds
    columns; the Parquet scan still prunes to the columns each query uses.
    """
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(base, name))
    # A declared schema also spares the footer-reading job that inference runs.
    return spark.read.schema(schema).parquet(table_path(base, name))
