"""CSV and text files: reading by header or position, writing headerless output.

CSV inputs are read with a declared schema and RFC 4180 quoting (a doubled
quote inside a quoted field is a quote).  Writers never overwrite: an existing
output folder is an error, so a rerun cannot silently replace published results.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``value`` row per line (line terminators removed)."""
    return spark.read.text(path)


def _plain_name(name: str) -> str:
    return re.sub(r"[\s_]", "", name).upper()


#: Text of a record that has more or fewer fields than the schema.
_RECORD = "_malformed"


def _read_text(spark: SparkSession, path: str, names: Sequence[str], multiline: bool, keep_empty: Sequence[str]) -> DataFrame:
    """CSV fields as text under ``names``, in order of position.  An empty field is null like a missing one.

    In the ``keep_empty`` columns an empty field is an empty text; only records that end before it have a null.
    """
    columns = [*names, *[_RECORD] * bool(keep_empty)]
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("multiLine", multiline).option("enforceSchema", True)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _RECORD)
           .schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).csv(path))
    if not keep_empty:
        return raw
    # Commas inside quotes separate nothing; a doubled quote splits a quoted text into two.
    fields = F.size(F.split(F.regexp_replace(_RECORD, '"[^"]*"', ""), ",", -1))
    return raw.select(*[
        F.when(F.col(_RECORD).isNull() | (fields > i), F.coalesce(F.col(f"`{c}`"), F.lit(""))).alias(c) if c in keep_empty
        else F.col(f"`{c}`") for i, c in enumerate(names)])


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False,
             required: Sequence[str] = (), keep_empty: Sequence[str] = ()) -> DataFrame:
    """CSV with a header row, columns taken by header name and cast to ``schema``.

    Names are compared without case, spaces and underscores, so ``Issue Date`` is
    ``issue_date``.  A ``required`` column that the header lacks stops the job;
    any other missing column is null.  Columns are read as text and cast with
    ``try_cast``, so a malformed value becomes null instead of failing the job.
    An empty field is null, but an empty text in the ``keep_empty`` columns.
    """
    header = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline).option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path).columns
    by_name = {_plain_name(c): c for c in header}
    missing = [c for c in required if _plain_name(c) not in by_name]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    raw = _read_text(spark, path, header, multiline, [by_name[_plain_name(c)] for c in keep_empty if _plain_name(c) in by_name])
    cols = []
    for f in schema.fields:
        src = by_name.get(_plain_name(f.name))
        value = F.col(f"`{src}`").try_cast(f.dataType) if src is not None else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return raw.select(*cols)


def read_csv_positions(spark: SparkSession, path: str, schema: T.StructType,
                       multiline: bool = False, keep_empty: Sequence[str] = ()) -> DataFrame:
    """CSV with a header row, columns taken by position and named by ``schema``.

    The header's own names are ignored, as positional sources rename columns
    between releases.  Fields are read as text and converted with ``try_cast``;
    a short row gives nulls in its missing trailing columns.  ``multiline``
    honours quoted fields that span lines (each file is then one split, so large
    extracts should come in many files).  An empty field is null like a missing
    one, but an empty text in the ``keep_empty`` columns.
    """
    raw = _read_text(spark, path, schema.fieldNames(), multiline, keep_empty)
    return raw.select(*[
        (F.col(f.name) if isinstance(f.dataType, T.StringType) else _cast_text(F.col(f.name), f.dataType)).alias(f.name)
        for f in schema.fields])


def _cast_text(c: Column, dtype: T.DataType) -> Column:
    """Text to ``dtype``; timestamps accept ISO forms with a space or ``T`` and fractions."""
    return F.trim(c).try_cast(dtype)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write standard CSV, quoting only fields that need it; fail if ``path`` exists.

    Leading and trailing spaces are kept: they are part of the keys.  Sorted
    input stays sorted across the part files (one range per file).
    """
    (df.write.mode("errorifexists").option("header", header).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .csv(path))


def write_lines(df: DataFrame, path: str, columns: Sequence[str] | None = None, sep: str = "\t") -> None:
    """Write one text line per row, the given columns joined by ``sep``."""
    columns = list(columns or df.columns)
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a typed Parquet table."""
    df.write.mode(mode).parquet(path)
