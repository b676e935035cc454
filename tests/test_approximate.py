"""Approximate queries stay inside their stated error bounds against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from cityframe.plans import complaints, tickets, trips, words


def test_distinct_words_within_two_percent(spark, sf001):
    row = words.approx_distinct_words(spark, sf001).first()
    toks = words.tokens(spark.read.parquet(f"{sf001}/book_lines.parquet"))
    assert row["tokens"] == toks.count()
    exact = toks.select("word").distinct().count()
    assert abs(row["distinct_words"] - exact) <= 0.02 * exact


def test_top_words_bounds(spark, sf001):
    exact = {r["word"]: r["n"] for r in words.word_count(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["n_est"] for r in words.approx_top_words(spark, sf001).collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0005 * total
        assert abs(est - exact[w]) <= 0.0005 * total


def test_distinct_plates_within_five_percent(spark, sf001):
    est = {(r[0], r[1]): r[2] for r in tickets.approx_distinct_plates(spark, sf001).collect()}
    raw = tickets.known_borough_rows(spark.read.parquet(f"{sf001}/parking_tickets.parquet"))
    from cityframe.functions.dates import year_suffix
    exact = {(r[0], r[1]): r[2] for r in raw.withColumn("year", year_suffix(F.col("issue_date")))
             .where("year is not null and plate_id is not null")
             .groupBy("borocode", "year").agg(F.countDistinct("plate_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_companies_estimate_within_five_percent(spark, sf001):
    approx = {(r[0], r[1]): r for r in complaints.approx_complaint_concentration(spark, sf001).collect()}
    exact = {(r[0], r[1]): r for r in complaints.complaint_concentration(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a["total_complaints"] == e["total_complaints"] and a["top_share_pct"] == e["top_share_pct"]
        assert abs(a["companies_est"] - e["companies"]) <= 0.05 * e["companies"]


def test_distance_quantiles_within_rank_error(spark, sf001):
    got = {r["borough"]: r for r in trips.approx_trip_distance_quantiles(spark, sf001).collect()}
    assigned, zones = trips._assigned_yellow(spark, sf001)
    rows = (assigned.where("pickup_zone is not null and trip_distance is not null")
            .join(zones.select(F.col("zone_id").alias("pickup_zone"), "borough"), "pickup_zone")
            .select("borough", "trip_distance").collect())
    by_borough: dict[str, list[float]] = {}
    for r in rows:
        by_borough.setdefault(r[0], []).append(r[1])
    assert got.keys() == by_borough.keys()
    for b, values in by_borough.items():
        values.sort()
        n = len(values)
        assert got[b]["trips"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= got[b][col] <= hi
