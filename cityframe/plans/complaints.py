"""Consumer complaints: ingest, concentration among companies, rankings and trends.

A complaint is kept when its product and company are present and its receipt
date is a real calendar date written ``yyyy-MM-dd`` or ``M/d/yyyy``
(optionally with a time).  Kept rows count every time they occur.  Product and
company keys are lower-cased but not trimmed, so case never matters while
white space does.  Rejected rows are kept apart with a reason, never dropped
silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityframe.functions.dates import parse_listed_date
from cityframe.functions.stats import half_even_percent
from cityframe.operators.aggregate import concentration, pivot_counts, with_trend
from cityframe.operators.rank import top_k, widen
from cityframe.sources.files import read_csv_positions, write_csv, write_table
from cityframe.sources.tables import COMPLAINTS, read_table

TREND_YEARS = [2015, 2016, 2017, 2018, 2019]
PIVOT_YEARS = list(range(2012, 2021))


def _reason() -> F.Column:
    received = parse_listed_date(F.col("date_received"))
    return (F.when(F.col("company").isNull(), F.lit("truncated"))
            .when(F.col("product").isNull(), F.lit("no_product"))
            .when(received.isNull(), F.lit("bad_date")))


def classify(complaints: DataFrame) -> DataFrame:
    """Complaints with ``received``, ``year``, lower-cased keys and a reject ``reason`` (null if kept)."""
    return complaints.withColumns({
        "received": parse_listed_date(F.col("date_received")),
        "product_key": F.lower("product"),
        "company_key": F.lower("company"),
    }).withColumns({
        "year": F.year("received"),
        "reason": _reason(),
    })


def accepted(complaints: DataFrame) -> DataFrame:
    """Kept complaints: typed date, year and normalized keys (``product``, ``company``)."""
    c = classify(complaints).where(F.col("reason").isNull())
    return c.select(
        "complaint_id", "received", F.col("year").cast("int").alias("year"),
        F.col("product_key").alias("product"), F.col("company_key").alias("company"),
        "state", "timely", "narrative")


def rejected(complaints: DataFrame) -> DataFrame:
    """Complaints the analyses cannot use, with the reason for each."""
    c = classify(complaints).where(F.col("reason").isNotNull())
    return c.select("date_received", "product", "company", "reason")


def concentration_by(kept: DataFrame, group: list[str]) -> DataFrame:
    """Per group: total complaints, distinct companies, top company's share (half-even %)."""
    return concentration(kept, group, "company", total="total_complaints",
                         members="companies", top_share="top_share_pct")


def company_ranking(kept: DataFrame, k: int = 3) -> DataFrame:
    """The k companies with most complaints per product, ties by company name."""
    counts = kept.groupBy("product", "company").agg(F.count(F.lit(1)).alias("complaints"))
    ranked = top_k(counts, ["product"], [F.desc("complaints"), F.asc("company")], k)
    return ranked.select("product", F.col("rank").cast("int").alias("rank"), "company", "complaints")


# ---------------------------------------------------------------- published results

def complaint_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed complaints the concentration analysis accepts."""
    return accepted(read_table(spark, base, "complaints")).select(
        "complaint_id", "received", "year", "product", "company", "state")


def complaint_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Complaint rows that cannot be used, with reason truncated, no_product or bad_date."""
    return rejected(read_table(spark, base, "complaints"))


def complaint_dates_parsed(spark: SparkSession, base: str) -> DataFrame:
    """How each distinct raw date text parses, with its row count."""
    raw = read_table(spark, base, "complaints")
    counts = raw.groupBy("date_received").agg(F.count(F.lit(1)).alias("rows"))
    received = parse_listed_date(F.col("date_received"))
    return counts.select("date_received", received.alias("received"),
                         F.year(received).cast("int").alias("year"), "rows")


def complaint_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Per product and year: complaints, distinct companies and the top company's share."""
    kept = accepted(read_table(spark, base, "complaints"))
    return concentration_by(kept, ["product", "year"]).select(
        "product", "year", "total_complaints", "companies", "top_share_pct")


def complaint_concentration_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Per consumer state (null is a state of its own) and year: concentration among companies."""
    kept = accepted(read_table(spark, base, "complaints"))
    return concentration_by(kept, ["state", "year"]).select(
        "state", "year", "total_complaints", "companies", "top_share_pct")


def approx_complaint_concentration(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Concentration with a HyperLogLog estimate of distinct companies.

    Totals and the top share stay exact.  They need a count per company, and the
    estimate is taken from those counts, so the complaints are read once;
    ``rsd`` is the estimator's relative standard deviation.
    """
    kept = accepted(read_table(spark, base, "complaints"))
    per_company = kept.groupBy("product", "year", "company").agg(F.count(F.lit(1)).alias("n"))
    return per_company.groupBy("product", "year").agg(
        F.sum("n").alias("total_complaints"), F.max("n").alias("top"),
        F.approx_count_distinct("company", rsd).cast("double").alias("companies_est")).select(
        "product", "year", "total_complaints", "companies_est",
        half_even_percent(F.col("top"), F.col("total_complaints")).alias("top_share_pct"))


def top_companies_per_product(spark: SparkSession, base: str) -> DataFrame:
    """The three companies with most complaints for each product, over all years."""
    return company_ranking(accepted(read_table(spark, base, "complaints")), 3)


def top_companies_per_product_wide(spark: SparkSession, base: str) -> DataFrame:
    """The three leading companies per product, one wide row per product."""
    ranked = company_ranking(accepted(read_table(spark, base, "complaints")), 3)
    wide = widen(ranked, ["product"], 3, {"company": "company", "complaints": "complaints"})
    return wide.select("product", "company_1", "complaints_1", "company_2", "complaints_2",
                       "company_3", "complaints_3")


def company_complaint_trend(spark: SparkSession, base: str) -> DataFrame:
    """Yearly complaints per company for 2015-2019 and their least-squares slope."""
    kept = accepted(read_table(spark, base, "complaints")).where(F.col("year").isin(TREND_YEARS))
    counts = pivot_counts(kept, ["company"], F.col("year"), TREND_YEARS)
    return with_trend(counts, TREND_YEARS)


def product_year_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per product with one column per year 2012-2020."""
    kept = accepted(read_table(spark, base, "complaints"))
    return pivot_counts(kept, ["product"], F.col("year"), PIVOT_YEARS)


def complaint_timely_response(spark: SparkSession, base: str) -> DataFrame:
    """Share of complaints each company answered on time, per year."""
    kept = accepted(read_table(spark, base, "complaints"))
    agg = kept.groupBy("company", "year").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("timely") == "Yes").alias("timely"),
        F.count_if(F.col("timely") == "No").alias("untimely"))
    answered = F.col("timely") + F.col("untimely")
    return agg.withColumn("timely_pct", F.when(answered > 0, F.col("timely") * 100.0 / answered))


def complaint_response_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per company and year, how the kept complaints were closed: count and share per response."""
    kept = classify(read_table(spark, base, "complaints")).where(F.col("reason").isNull())
    counts = kept.groupBy(F.col("company_key").alias("company"), F.col("year").cast("int").alias("year"),
                          "company_response").agg(F.count(F.lit(1)).alias("complaints"))
    # Groups hold one row per response type (a handful), so the window stays small.
    per_company_year = F.sum("complaints").over(Window.partitionBy("company", "year"))
    return counts.withColumn("share_pct", F.col("complaints") * 100.0 / per_company_year)


def monthly_surges(kept: DataFrame, months: int = 12) -> DataFrame:
    """Each company's complaints per month beside the mean and spread of the ``months`` before.

    Months without complaints count as 0: they add nothing to the sums, and the sums are divided
    by ``months`` whatever they hold.  Sums of whole numbers tell exactly when the spread is 0.
    """
    counts = kept.groupBy("company", F.trunc("received", "month").alias("month")).agg(F.count(F.lit(1)).alias("complaints"))
    number = (F.year("month") * 12 + F.month("month")).cast("int")
    before = Window.partitionBy("company").orderBy("__m").rangeBetween(-months, -1)  # a row per month at most

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value.cast("decimal(28,0)")).over(before), F.lit(0).cast("decimal(38,0)"))

    sums = counts.withColumn("__m", number).withColumns({
        "__sum": total(F.col("complaints")), "__squares": total(F.col("complaints") * F.col("complaints"))})
    spread = (F.lit(months) * F.col("__squares") - F.col("__sum") * F.col("__sum")).cast("double")
    return sums.select("company", "month", "complaints", (F.col("__sum").cast("double") / months).alias("prior_mean"),
                       (F.sqrt(spread) / months).alias("prior_sd")).withColumn(
        "z_score", F.when(F.col("prior_sd") > 0, (F.col("complaints") - F.col("prior_mean")) / F.col("prior_sd")))


def complaint_surges(spark: SparkSession, base: str) -> DataFrame:
    """How far each company's complaints of a month exceed those of its preceding year."""
    return monthly_surges(accepted(read_table(spark, base, "complaints")))


def complaint_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Complaint ids on several rows: copies, and distinct versions among them."""
    from cityframe.operators.aggregate import duplicate_report
    return duplicate_report(read_table(spark, base, "complaints"), "complaint_id")


def count_narrative_words(complaints: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Frequencies of case-folded narrative words, redaction markers (XXXX) left out."""
    from cityframe.plans.words import count_folded_words
    return count_folded_words(complaints.where(F.col("narrative").isNotNull()), "narrative", keys, drop_redactions=True)


def narrative_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies over all complaint narratives."""
    return count_narrative_words(read_table(spark, base, "complaints"))


def narrative_top_words_per_product(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most frequent narrative words per product (lower-cased), ties by word."""
    raw = read_table(spark, base, "complaints").where(F.col("product").isNotNull())
    counts = count_narrative_words(raw.withColumn("product", F.lower("product")), ["product"])
    ranked = top_k(counts, ["product"], [F.desc("n"), F.asc("word")], k)
    return ranked.select("product", F.col("rank").cast("int").alias("rank"), "word", "n")


# ---------------------------------------------------------------- batch job

def run_complaint_concentration(spark: SparkSession, input_path: str, output_path: str,
                                rejects_path: str | None = None, input_format: str = "csv") -> DataFrame:
    """Complaint concentration job: read, quarantine, aggregate and write CSV.

    ``input_format='csv'`` reads the raw extract by column position with quoted
    multi-line fields honoured; ``'parquet'`` reads a typed table.  Rejected rows
    go to ``rejects_path`` (Parquet; by default the output path with ``_rejects``)
    instead of failing the job.  The result is
    written as headerless CSV ordered by product then year, a field quoted when
    it holds a comma.  Existing output folders are never overwritten.
    """
    if input_format == "csv":
        raw = read_csv_positions(spark, input_path, COMPLAINTS, multiline=True, keep_empty=["product", "company"])
    else:
        raw = spark.read.parquet(input_path)
    write_table(rejected(raw), rejects_path or output_path.rstrip("/") + "_rejects")
    result = concentration_by(accepted(raw), ["product", "year"]).select(
        "product", "year", "total_complaints", "companies", "top_share_pct").orderBy("product", "year")
    write_csv(result, output_path)
    return result
