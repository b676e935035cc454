"""Building small typed tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table(spark: SparkSession, schema: T.StructType, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``schema`` where each row gives some columns and the rest are null."""
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)
