"""Command-line entry points for the batch jobs.

    python -m cityframe segment-trend TICKETS_CSV SEGMENTS_CSV OUTPUT_FOLDER [--compat]
    python -m cityframe complaints INPUT_CSV OUTPUT_FOLDER [--rejects FOLDER]
    python -m cityframe top-destinations TRIPS_CSV ZONES_GEOJSON OUTPUT_FOLDER [--rejects FOLDER] [--compat]
    python -m cityframe hourly-pickups TRIPS_CSV ZONES_GEOJSON OUTPUT_FOLDER [--hour 10] [--compat]
    python -m cityframe word-count TEXT_PATH OUTPUT_FOLDER
    python -m cityframe ingest {complaints,tickets,segments,yellow,green} INPUT_CSV OUTPUT [--rejects FOLDER]

Outputs are headerless CSV (text lines for word counts, Parquet for ingest) and must not exist yet.
The session comes from ``spark-submit`` or the local defaults.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cityframe.plans import complaints, ingest, segments, trips, words


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cityframe")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("segment-trend")
    p.add_argument("tickets"), p.add_argument("segments"), p.add_argument("output")
    p.add_argument("--compat", action="store_true")
    p = sub.add_parser("complaints")
    p.add_argument("input"), p.add_argument("output"), p.add_argument("--rejects")
    p = sub.add_parser("top-destinations")
    p.add_argument("trips"), p.add_argument("zones"), p.add_argument("output")
    p.add_argument("--rejects"), p.add_argument("--compat", action="store_true")
    p = sub.add_parser("hourly-pickups")
    p.add_argument("trips"), p.add_argument("zones"), p.add_argument("output")
    p.add_argument("--hour", type=int, default=10), p.add_argument("--compat", action="store_true")
    p = sub.add_parser("word-count")
    p.add_argument("input"), p.add_argument("output")
    p = sub.add_parser("ingest")
    p.add_argument("table", choices=["complaints", "tickets", "segments", "yellow", "green"])
    p.add_argument("input"), p.add_argument("output"), p.add_argument("--rejects")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cityframe-{args.job}").getOrCreate()
    if args.job == "segment-trend":
        segments.run_segment_trend(spark, args.tickets, args.segments, args.output, args.compat)
    elif args.job == "complaints":
        complaints.run_complaint_concentration(spark, args.input, args.output, args.rejects)
    elif args.job == "top-destinations":
        trips.run_top_destinations(spark, args.trips, args.zones, args.output, args.rejects, args.compat)
    elif args.job == "hourly-pickups":
        trips.run_hourly_pickups(spark, args.trips, args.zones, args.output, args.hour, args.compat)
    elif args.job == "word-count":
        words.run_word_count(spark, args.input, args.output)
    elif args.table in ("tickets", "segments"):
        getattr(ingest, f"ingest_{args.table}")(spark, args.input, args.output)
    else:
        rejects = args.rejects or args.output.rstrip("/") + "_rejects"
        getattr(ingest, f"ingest_{args.table}")(spark, args.input, args.output, rejects)


if __name__ == "__main__":
    main()
