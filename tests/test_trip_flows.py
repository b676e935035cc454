"""Laws tying the trip-flow results together."""

from __future__ import annotations

from pyspark.sql import functions as F

from cityframe.plans import trips


def test_flows_and_top_destinations_agree(spark, sf001):
    assigned = trips.pickup_zone_assignment(spark, sf001)
    both = assigned.where("pickup_zone is not null and dropoff_zone is not null").count()
    od = trips.od_matrix(spark, sf001)
    assert od.agg(F.sum("trips")).first()[0] == both
    flows = sorted(((r["borough"], r["neighborhood"], r["trips"]) for r in od.collect()),
                   key=lambda t: (t[0], -t[2], t[1].encode()))
    expected = {}
    for b, n, t in flows:
        expected.setdefault(b, [])
        if len(expected[b]) < 3:
            expected[b].append((n, t))
    top = {r["borough"]: r for r in trips.top_destinations(spark, sf001).collect()}
    assert top.keys() == expected.keys()
    for b, ranks in expected.items():
        ranks = ranks + [(None, None)] * (3 - len(ranks))
        assert [(top[b][f"dest_{i}"], top[b][f"trips_{i}"]) for i in (1, 2, 3)] == ranks


def test_compat_only_loses_zone_zero(spark, sf001):
    normal = {r["zone_id"]: r["pickups"] for r in trips.hourly_zone_pickups(spark, sf001).collect()}
    compat = {r["zone_id"]: r["pickups"] for r in trips.hourly_zone_pickups_compat(spark, sf001).collect()}
    assert 0 not in compat
    assert compat == {z: n for z, n in normal.items() if z != 0}


def test_hourly_matches_hour_slice_of_all_hours(spark, sf001):
    by_hour = trips.zone_pickups_by_hour(spark, sf001).where("hour = 10")
    assert sorted((r["zone_id"], r["pickups"]) for r in by_hour.collect()) == sorted(
        (r["zone_id"], r["pickups"]) for r in trips.hourly_zone_pickups(spark, sf001).collect())


def test_borough_shares_sum_to_100(spark, sf001):
    shares = trips.borough_flow_matrix(spark, sf001).groupBy("pickup_borough").agg(F.sum("share_pct")).collect()
    assert all(abs(r[1] - 100.0) < 1e-9 for r in shares)
