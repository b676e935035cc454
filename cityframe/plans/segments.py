"""Street segments: address-range geocoding of tickets and per-segment yearly trends.

Tickets are first reduced to addresses (borough, street, house number) with a
count per year, so the range join sees one row per address instead of one per
ticket and the hot street's millions of tickets collapse to its few thousand
addresses.  Segments are expanded to one row per (name, street side, range);
the two meet in a bucketed interval join (``operators.ranges``).  A segment is
matched by an address when the borough and one of its lower-cased names agree
and an odd number falls in its left range or an even one in its right range,
bounds inclusive.  A segment with several rows or names counts an address once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityframe.functions.address import range_bound
from cityframe.functions.stats import ols_slope
from cityframe.operators.aggregate import with_trend, year_column
from cityframe.operators.near_names import nearest_names
from cityframe.operators.rank import top_k
from cityframe.operators.ranges import range_join
from cityframe.plans.tickets import ADDRESS_FIELDS, TREND_YEARS, address_counts, normalize_tickets
from cityframe.session import cut_lineage
from cityframe.sources.files import read_csv, write_csv
from cityframe.sources.tables import PARKING_TICKETS, STREET_SEGMENTS, read_table
from cityframe.streaming.sink import BatchTable

ADDRESS = ["borocode", "street", "house_number"]
SEGMENT_FIELDS = ["physicalid", "st_label", "full_stree", "borocode", "l_low_hn", "l_high_hn", "r_low_hn", "r_high_hn"]


def normalize_segments(segments: DataFrame, distinct: bool = True) -> DataFrame:
    """Segment rows with lower-cased names and integer range bounds.

    ``distinct`` removes exact repeats first; matching skips it because the
    distinct sides it builds already absorb repeated rows.
    """
    if distinct:
        segments = segments.distinct()
    return segments.select(
        "physicalid", F.col("borocode").cast("int").alias("borocode"),
        F.lower("st_label").alias("st_label"), F.lower("full_stree").alias("full_stree"),
        range_bound(F.col("l_low_hn")).alias("l_low"), range_bound(F.col("l_high_hn")).alias("l_high"),
        range_bound(F.col("r_low_hn")).alias("r_low"), range_bound(F.col("r_high_hn")).alias("r_high"))


def street_aliases(segments: DataFrame) -> DataFrame:
    """One row per (physicalid, borocode, street) a segment can be matched under."""
    names = F.filter(F.array(F.lower("st_label"), F.lower("full_stree")), lambda n: n.isNotNull())
    return segments.select("physicalid", F.col("borocode").cast("int").alias("borocode"),
                           F.explode(F.array_distinct(names)).alias("street")).distinct()


def segment_sides(normalized: DataFrame) -> DataFrame:
    """Matchable ranges: (physicalid, borocode, street, odd, low, high), one per name and side."""
    names = F.array_distinct(F.filter(F.array("st_label", "full_stree"), lambda n: n.isNotNull()))
    sides = F.array(
        F.struct(F.lit(1).alias("odd"), F.col("l_low").alias("low"), F.col("l_high").alias("high")),
        F.struct(F.lit(0).alias("odd"), F.col("r_low").alias("low"), F.col("r_high").alias("high")))
    return (normalized
            .select("physicalid", "borocode", F.explode(names).alias("street"), F.explode(sides).alias("s"))
            .select("physicalid", "borocode", "street", "s.odd", "s.low", "s.high")
            .where(F.col("low").isNotNull() & F.col("high").isNotNull() & (F.col("low") <= F.col("high")))
            .distinct())


def match_addresses(addresses: DataFrame, sides: DataFrame) -> DataFrame:
    """Distinct (address, physicalid) matches, carrying the address's columns."""
    values = addresses.withColumn("odd", F.when(F.pmod("house_number", F.lit(2)) == 0, 0).otherwise(1))
    pairs = range_join(values, sides, ["borocode", "street", "odd"], "house_number")
    # Partition by segment once: the de-duplication and any per-segment
    # aggregate that follows then run without another shuffle.
    return (pairs.drop("odd", "low", "high")
            .repartition("physicalid")
            .dropDuplicates([*ADDRESS, "physicalid"]))


def segment_counts(tickets: DataFrame, segments: DataFrame, years: Sequence[int] = TREND_YEARS,
                   compat: bool = False) -> DataFrame:
    """Per matched segment, its ticket count for each year (``y<year>`` columns).

    ``compat=True`` reproduces the original job's two count-changing defects:
    house numbers with letters never match, and a segment sums the distinct
    count vectors of its matching addresses rather than the addresses.
    """
    years = list(years)
    addresses = address_counts(normalize_tickets(tickets, strip_letters=not compat), years)
    matches = match_addresses(addresses, segment_sides(normalize_segments(segments, distinct=False)))
    ycols = [year_column(y) for y in years]
    if compat:
        matches = matches.dropDuplicates(["physicalid", *ycols])
    return matches.groupBy("physicalid").agg(*[F.sum(c).alias(c) for c in ycols])


def counts_on_sides(tickets: DataFrame, sides: DataFrame) -> DataFrame:
    """Ticket counts for each of ``TREND_YEARS`` per segment of ``sides``; those of separate loads add up."""
    matches = match_addresses(address_counts(normalize_tickets(tickets), TREND_YEARS), sides)
    return matches.groupBy("physicalid").agg(*[F.sum(year_column(y)).alias(year_column(y)) for y in TREND_YEARS])


def segment_count_table(spark: SparkSession, path: str) -> BatchTable:
    """The table at ``path`` that keeps what ``counts_on_sides`` gives for each load."""
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ["physicalid", *map(year_column, TREND_YEARS)]])
    return BatchTable(spark, path, schema)


def segment_trend(tickets: DataFrame, segments: DataFrame, compat: bool = False) -> DataFrame:
    """Yearly 2015-2019 ticket counts per segment and their least-squares slope."""
    return with_trend(segment_counts(tickets, segments, TREND_YEARS, compat), TREND_YEARS)


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "parking_tickets"), read_table(spark, base, "street_segments")


# ---------------------------------------------------------------- published results

def segment_violation_trend(spark: SparkSession, base: str) -> DataFrame:
    """Tickets per street segment for each year 2015-2019, with the yearly trend."""
    return segment_trend(*_inputs(spark, base))


def segment_violation_trend_compat(spark: SparkSession, base: str) -> DataFrame:
    """The segment trend with the original job's count-changing defects reproduced."""
    return segment_trend(*_inputs(spark, base), compat=True)


def segment_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed segments with integer house-number bounds and lower-cased names."""
    return normalize_segments(read_table(spark, base, "street_segments"))


def street_alias_expansion(spark: SparkSession, base: str) -> DataFrame:
    """Every street name under which a segment can be matched."""
    return street_aliases(read_table(spark, base, "street_segments"))


def _address_matches(spark: SparkSession, base: str) -> DataFrame:
    tickets, segments = _inputs(spark, base)
    addresses = address_counts(normalize_tickets(tickets), TREND_YEARS)
    return match_addresses(addresses, segment_sides(normalize_segments(segments, distinct=False)))


def address_range_match(spark: SparkSession, base: str) -> DataFrame:
    """Which segments each normalized ticket address falls on, with its ticket count."""
    return _address_matches(spark, base).select(*ADDRESS, "physicalid", "tickets")


def ambiguous_address_matches(spark: SparkSession, base: str) -> DataFrame:
    """Addresses inside the ranges of two or more segments."""
    m = _address_matches(spark, base)
    return (m.groupBy(*ADDRESS).agg(F.count(F.lit(1)).alias("segments"), F.max("tickets").alias("tickets"))
            .where(F.col("segments") >= 2))


def unmatched_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Ticket addresses that fall on no segment, with the reason and their ticket count."""
    tickets, segments = _inputs(spark, base)
    # Both sides of the anti-join start from the addresses, so tickets are reduced to them once.
    addresses = cut_lineage(address_counts(normalize_tickets(tickets), []))
    matched = match_addresses(addresses, segment_sides(normalize_segments(segments, distinct=False))).select(*ADDRESS).distinct()
    # Addresses with a null borough or number never match, so a plain anti-join keeps them.
    unmatched = addresses.join(matched, ADDRESS, "left_anti")
    reason = (F.when(F.col("borocode").isNull(), "unknown_county")
              .when(F.col("house_number").isNull(), "bad_house_number").otherwise("no_segment"))
    return unmatched.select(*ADDRESS, reason.alias("reason"), "tickets")


def correct_streets(tickets: DataFrame, segments: DataFrame, max_edits: int = 2) -> DataFrame:
    """Ticket streets that no segment of their borough is named, each with the closest name there.

    ``tickets`` are normalized.  Streets without a name at most ``max_edits`` edits away keep a null
    ``suggestion``.  Tickets are counted per street first, so a misspelling is looked up once.
    """
    names = street_aliases(segments).select("borocode", "street").distinct()
    streets = (tickets.where(F.col("borocode").isNotNull()).groupBy("borocode", "street")
               .agg(F.count(F.lit(1)).alias("tickets")).join(names, ["borocode", "street"], "left_anti"))
    found = nearest_names(streets, names.withColumnRenamed("street", "suggestion"), ["borocode"], "street", "suggestion", max_edits)
    return streets.join(found, ["borocode", "street"], "left").select("borocode", "street", "suggestion", "edits", "tickets")


def street_name_corrections(spark: SparkSession, base: str, max_edits: int = 2) -> DataFrame:
    """The official street name that each unknown ticket street probably means, to place lost tickets."""
    tickets, segments = _inputs(spark, base)
    return correct_streets(normalize_tickets(tickets), segments, max_edits)


def segment_yearly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Long form of the segment trend: one row per segment and year, zeros included."""
    wide = segment_counts(*_inputs(spark, base))
    return to_long(wide, TREND_YEARS)


def to_long(wide: DataFrame, years: Sequence[int], keep: Sequence[str] = ()) -> DataFrame:
    """One row per segment and year from a column per year; ``keep`` columns are repeated."""
    pairs = F.array(*[F.struct(F.lit(int(y)).alias("year"), F.col(year_column(y)).alias("n")) for y in years])
    return wide.select("physicalid", *keep, F.explode(pairs).alias("p")).select(
        "physicalid", F.col("p.year").cast("int").alias("year"), F.col("p.n").cast("bigint").alias("n"), *keep)


def segment_trend_for_years(spark: SparkSession, base: str, years: Sequence[int] = TREND_YEARS) -> DataFrame:
    """Segment counts and slope for a chosen list of years; tickets of other years are left out."""
    years = sorted({int(y) for y in years})
    tickets, segments = _inputs(spark, base)
    from cityframe.functions.dates import year_suffix
    kept = tickets.where(year_suffix(F.col("issue_date")).isin(years))
    wide = segment_counts(kept, segments, years)
    wide = wide.withColumn("slope", ols_slope([F.col(year_column(y)) for y in years], years))
    return to_long(wide, years, keep=["slope"])


def segment_ticket_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each segment's 2015-2019 trend line evaluated at 2020."""
    trend = segment_violation_trend(spark, base)
    mean = sum((F.col(year_column(y)) for y in TREND_YEARS), F.lit(0)).cast("double") / len(TREND_YEARS)
    return trend.select("physicalid", "ols_coef", (mean + F.lit(3.0) * F.col("ols_coef")).alias("forecast_2020"))


def top_segments_per_borough(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k segments with most 2015-2019 tickets in each borough its rows carry."""
    tickets, segments = _inputs(spark, base)
    trend = segment_counts(tickets, segments)
    total = sum((F.col(year_column(y)) for y in TREND_YEARS), F.lit(0)).cast("bigint")
    boroughs = segments.select("physicalid", F.col("borocode").cast("int").alias("borocode")).distinct()
    per_borough = trend.select("physicalid", total.alias("total")).join(boroughs, "physicalid")
    ranked = top_k(per_borough, ["borocode"], [F.desc("total"), F.asc("physicalid")], k)
    return ranked.select("borocode", F.col("rank").cast("int").alias("rank"), "physicalid", "total")


def segment_ticket_density(spark: SparkSession, base: str) -> DataFrame:
    """Tickets per 1,000 feet of segment for 2015-2019, so long and short segments compare fairly.

    A segment's length is the largest finite ``shape_length`` among its rows; segments
    without a positive length get a null density.
    """
    tickets, segs = _inputs(spark, base)
    counts = segment_counts(tickets, segs)
    total = sum((F.col(year_column(y)) for y in TREND_YEARS), F.lit(0)).cast("bigint")
    lengths = segs.groupBy("physicalid").agg(F.max(F.when(F.abs("shape_length") < float("inf"), F.col("shape_length"))).alias("length_ft"))
    joined = counts.select("physicalid", total.alias("tickets")).join(lengths, "physicalid", "left")
    density = F.when(F.col("length_ft") > 0, F.col("tickets") * 1000.0 / F.col("length_ft"))
    return joined.select("physicalid", "tickets", "length_ft", density.alias("tickets_per_1000ft"))


def segment_range_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Segment sides whose range can never match: missing, unparsable, reversed or zero."""
    raw = read_table(spark, base, "street_segments")

    def issue(lo: str, hi: str) -> F.Column:
        lo_v, hi_v = range_bound(F.col(lo)), range_bound(F.col(hi))
        return (F.when(F.col(lo).isNull() | F.col(hi).isNull(), "missing")
                .when(lo_v.isNull() | hi_v.isNull(), "unparsable")
                .when(lo_v > hi_v, "reversed")
                .when((lo_v == 0) & (hi_v == 0), "zero"))

    sides = F.array(F.struct(F.lit("left").alias("side"), issue("l_low_hn", "l_high_hn").alias("issue")),
                    F.struct(F.lit("right").alias("side"), issue("r_low_hn", "r_high_hn").alias("issue")))
    return (raw.select("physicalid", F.explode(sides).alias("s"))
            .select("physicalid", "s.side", "s.issue").where(F.col("issue").isNotNull()).distinct())


# ---------------------------------------------------------------- batch job

def run_segment_trend(spark: SparkSession, tickets_path: str, segments_path: str, output_folder: str,
                      compat: bool = False) -> DataFrame:
    """Segment trend job: CSV extracts in, headerless CSV ordered by physicalid out.

    Ticket and segment columns are taken by header name and cast to their
    declared types.  The output folder must not exist yet.
    """
    tickets = read_csv(spark, tickets_path, PARKING_TICKETS, required=ADDRESS_FIELDS)
    segments = read_csv(spark, segments_path, STREET_SEGMENTS, required=SEGMENT_FIELDS)
    result = segment_trend(tickets, segments, compat).orderBy("physicalid")
    write_csv(result, output_folder)
    return result
