"""Reading published extracts, and edge cases of their dates, coordinates and zones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cityframe.functions.dates import parse_listed_date, parse_ticket_date, violation_hour
from cityframe.functions.geo import project
from cityframe.plans import complaints, segments, trips
from cityframe.sources.files import read_csv
from cityframe.sources.geojson import parse_polygons
from cityframe.sources.tables import COMPLAINTS, PARKING_TICKETS, STREET_SEGMENTS


def _file(folder, name, lines):
    path = folder / name
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_segment_job_reads_headers_with_spaces(spark, tmp_path):
    # Made-up tickets and one made-up segment.
    tickets = _file(tmp_path, "tickets.csv", ["Summons Number,Issue Date,Violation County,House Number,Street Name",
                                              "1,01/02/2015,NY,11,ALDER ST", "2,01/02/2016,NY,13,Alder St"])
    header = ",".join(STREET_SEGMENTS.fieldNames())
    values = {"physicalid": "7", "st_label": "ALDER ST", "full_stree": "ALDER STREET", "borocode": "1",
              "l_low_hn": "1", "l_high_hn": "99", "r_low_hn": "2", "r_high_hn": "98"}
    streets = _file(tmp_path, "segments.csv", [header, ",".join(values.get(c, "") for c in STREET_SEGMENTS.fieldNames())])
    got = segments.run_segment_trend(spark, tickets, streets, str(tmp_path / "out")).first()
    assert tuple(got)[:4] == (7, 1, 1, 0)


def test_missing_column_stops_the_job_with_its_name(spark, tmp_path):
    path = _file(tmp_path, "tickets.csv", ["Issue Date,House Number", "01/02/2015,1"])
    with pytest.raises(ValueError, match="street_name"):
        read_csv(spark, path, PARKING_TICKETS, required=["issue_date", "street_name"])


def test_empty_company_counts_and_short_row_is_quarantined(spark, tmp_path):
    names = COMPLAINTS.fieldNames()
    full = dict.fromkeys(names, "") | {"date_received": "2015-03-04", "product": "Loan", "complaint_id": "1"}
    lines = [",".join(names), ",".join(full[c] for c in names), ",".join(full[c] for c in names) + ",more", "2015-03-04,Loan,x"]
    complaints.run_complaint_concentration(spark, _file(tmp_path, "c.csv", lines), str(tmp_path / "out"))
    assert [r.value for r in spark.read.text(str(tmp_path / "out")).collect()] == ["loan,2015,2,1,100"]
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "out_rejects")).collect()] == ["truncated"]


def test_dates_and_times_end_with_the_text(spark):
    row = spark.createDataFrame([("2015-03-04\n", "03/04/2015\n", "0930A\n")], "a string, b string, c string").select(
        parse_listed_date(F.col("a")), parse_ticket_date(F.col("b")), violation_hour(F.col("c"))).first()
    assert tuple(row) == (None, None, None)


def test_a_pole_is_in_range(spark):
    x, y = project(F.lit(-74.0), F.lit(90.0))
    assert None not in tuple(spark.range(1).select(x, y).first())


def test_altitude_of_a_vertex_is_dropped(spark):
    text = "[[[0,0,5],[1,0,5],[1,1,5],[0,0,5]]]"
    got = spark.range(1).select(parse_polygons(F.lit("Polygon"), F.lit(text))).first()[0]
    assert got == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]


def test_ranked_destinations_hold_the_flow_matrix(spark, sf0001):
    lists = trips.ranked_destinations(spark, sf0001).collect()
    flat = sorted((r.borough, d.neighborhood, d.trips) for r in lists for d in r.destinations)
    assert flat == sorted(map(tuple, trips.od_matrix(spark, sf0001).select("borough", "neighborhood", "trips").collect()))
    for r in lists:
        assert r.trips == sum(d.trips for d in r.destinations)
        assert [d["rank"] for d in r.destinations] == list(range(1, len(r.destinations) + 1))
        assert r.destinations == sorted(r.destinations, key=lambda d: (-d.trips, d.neighborhood))
