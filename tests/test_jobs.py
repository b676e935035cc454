"""The CSV batch jobs end to end: declared schemas in, ordered headerless CSV out."""

from __future__ import annotations

import json
import csv
import tempfile

import pytest
from pyspark.sql import functions as F

from cityframe.__main__ import main
from cityframe.sources.files import read_lines
from cityframe.sources.tables import GREEN_TRIPS, YELLOW_TRIPS


def _write_csv(spark, df, path):
    df.coalesce(1).write.option("header", True).option("escape", '"').csv(path)


def test_segment_trend_job(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="seg-job-")
    tickets = spark.read.parquet(f"{sf0001}/parking_tickets.parquet")
    segs = spark.read.parquet(f"{sf0001}/street_segments.parquet")
    _write_csv(spark, tickets, f"{folder}/tickets")
    _write_csv(spark, segs, f"{folder}/segments")
    main(["segment-trend", f"{folder}/tickets", f"{folder}/segments", f"{folder}/out"])
    lines = [r["value"] for r in read_lines(spark, f"{folder}/out").collect()]
    from cityframe.plans.segments import segment_trend
    expected = segment_trend(tickets, segs).orderBy("physicalid").collect()
    assert len(lines) == len(expected)
    assert [int(l.split(",")[0]) for l in lines] == [r["physicalid"] for r in expected]
    with pytest.raises(Exception):
        main(["segment-trend", f"{folder}/tickets", f"{folder}/segments", f"{folder}/out"])


def test_top_destinations_and_hourly_jobs(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="trip-job-")
    rows = spark.read.parquet(f"{sf0001}/neighborhoods.parquet").orderBy("feature_index").collect()
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"neighborhood": r["neighborhood"], "borough": r["borough"]},
         "geometry": json.loads(r["geometry"])} for r in rows]}
    with open(f"{folder}/zones.geojson", "w") as f:
        json.dump(doc, f)
    yellow = spark.read.parquet(f"{sf0001}/yellow_trips.parquet")
    green = spark.read.parquet(f"{sf0001}/green_trips.parquet")
    _write_csv(spark, yellow.select(*YELLOW_TRIPS.fieldNames()), f"{folder}/yellow")
    _write_csv(spark, green.select(*GREEN_TRIPS.fieldNames()), f"{folder}/green")
    main(["top-destinations", f"{folder}/yellow", f"{folder}/zones.geojson", f"{folder}/top",
          "--rejects", f"{folder}/rejects"])
    from cityframe.plans import trips
    expected = [",".join("" if v is None else str(v) for v in r)
                for r in trips.top_destinations(spark, sf0001).orderBy("borough").collect()]
    assert [r["value"] for r in read_lines(spark, f"{folder}/top").collect()] == expected
    assert spark.read.parquet(f"{folder}/rejects").count() == trips.yellow_trip_rejects(spark, sf0001).count()
    main(["hourly-pickups", f"{folder}/green", f"{folder}/zones.geojson", f"{folder}/hourly"])
    got = sorted(tuple(map(int, r["value"].split(","))) for r in read_lines(spark, f"{folder}/hourly").collect())
    assert got == sorted((r[0], r[1]) for r in trips.hourly_zone_pickups(spark, sf0001).collect())


def test_ingest_jobs_match_table_results(spark, sf0001):
    from cityframe.plans import complaints, segments, tickets, trips
    folder = tempfile.mkdtemp(prefix="ingest-")
    for table in ("parking_tickets", "street_segments", "yellow_trips", "green_trips"):
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        stamps = [f.name for f in df.schema.fields if f.dataType.typeName().startswith("timestamp")]
        df = df.withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") for c in stamps})
        (df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{table}"))
    # A truncated complaint is a short line in the extract, not a full one with empty fields.
    rows = spark.read.parquet(f"{sf0001}/complaints.parquet")
    cut = rows.columns.index("company")
    with open(f"{folder}/complaints.csv", "w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(rows.columns)
        writer.writerows(r[:cut] if r["company"] is None else r for r in rows.collect())
    main(["ingest", "complaints", f"{folder}/complaints.csv", f"{folder}/c_out", "--rejects", f"{folder}/c_rej"])
    main(["ingest", "tickets", f"{folder}/parking_tickets", f"{folder}/t_out"])
    main(["ingest", "segments", f"{folder}/street_segments", f"{folder}/s_out"])
    main(["ingest", "yellow", f"{folder}/yellow_trips", f"{folder}/y_out"])
    main(["ingest", "green", f"{folder}/green_trips", f"{folder}/g_out", "--rejects", f"{folder}/g_rej"])

    def same(path, expected):
        got = sorted(map(tuple, spark.read.parquet(path).collect()), key=str)
        assert got == sorted(map(tuple, expected.collect()), key=str)

    same(f"{folder}/c_out", complaints.complaint_ingest(spark, sf0001))
    same(f"{folder}/c_rej", complaints.complaint_rejects(spark, sf0001))
    same(f"{folder}/t_out", tickets.ticket_ingest(spark, sf0001))
    same(f"{folder}/s_out", segments.segment_ingest(spark, sf0001))
    same(f"{folder}/y_out", trips.yellow_trip_ingest(spark, sf0001))
    same(f"{folder}/y_out_rejects", trips.yellow_trip_rejects(spark, sf0001))
    same(f"{folder}/g_out", trips.green_trip_ingest(spark, sf0001))
    same(f"{folder}/g_rej", trips.green_trip_rejects(spark, sf0001))
