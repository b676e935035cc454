"""Trips in time and demand forecasts, each against a plain version in Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from cityframe.plans import demand, journeys
from cityframe.plans.trips import assign_trip_ends, zone_index
from cityframe.sources.tables import read_table


def most_pairs(times, minutes):
    """The greatest matching, by trying every partner of the first trip."""
    @cache
    def best(left):
        if len(left) < 2:
            return 0
        first, rest = left[0], left[1:]
        return max([best(rest)] + [1 + best(rest[:i] + rest[i + 1:]) for i, t in enumerate(rest)
                                   if abs(t - first) <= dt.timedelta(minutes=minutes)])

    return best(tuple(sorted(times)))


def test_shared_rides_are_a_greatest_matching(spark):
    rng = random.Random(2)
    midnight = dt.datetime(2016, 1, 2)
    routes = {(z, z + 1): [midnight + dt.timedelta(seconds=rng.choice([60, 7200, 90000]) * rng.uniform(-3, 3)) for _ in range(rng.randint(1, 9))]
              for z in range(40)}
    routes[99, 99] = [midnight + dt.timedelta(days=d, minutes=m) for d in range(5) for m in (0, 4, 1438)]
    trips = spark.createDataFrame([(*route, t) for route, times in routes.items() for t in times],
                                  "pickup_zone long, dropoff_zone long, pickup_datetime timestamp_ntz")
    for minutes in (0, 5, 200, 3000):
        found = {(r["pickup_zone"], r["dropoff_zone"]): (r["trips"], r["pairs"]) for r in journeys.shared_rides(trips, minutes).collect()}
        small = {route: times for route, times in routes.items() if len(times) < 10}
        assert {route: found[route] for route in small} == {r: (len(t), most_pairs(t, minutes)) for r, t in small.items()}
    # Every midnight has neighbours four minutes after and two minutes before it, but for the first and last day.
    assert journeys.shared_rides(trips.where("pickup_zone = 99"), 5).first()["pairs"] == 1 + 4 * 1


def test_repeated_rows_share_nothing(spark, odd):
    once = {tuple(r) for r in journeys.shareable_trips(spark, odd).collect()}
    yellow = read_table(spark, odd, "yellow_trips").distinct()
    known = assign_trip_ends(yellow, zone_index(spark, odd)).where("pickup_zone is not null and dropoff_zone is not null")
    assert once == {tuple(r) for r in journeys.shared_rides(known).collect()}


def _ends(spark, base):
    trips = journeys.fleet_trips(read_table(spark, base, "yellow_trips"), read_table(spark, base, "green_trips"))
    return assign_trip_ends(trips, zone_index(spark, base)).select(
        "pickup_zone", "dropoff_zone", "pickup_datetime", "dropoff_datetime").collect()


def test_travel_times_are_exact_quantiles(spark, odd):
    minutes = defaultdict(list)
    for origin, destination, start, end in _ends(spark, odd):
        if origin is not None and destination is not None and end > start:
            minutes[origin, destination, start.hour].append((end - start).total_seconds() / 60)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in journeys.zone_travel_times(spark, odd).collect()}
    assert found.keys() == minutes.keys()
    for key, values in minutes.items():
        assert found[key][0] == len(values)
        np.testing.assert_allclose(found[key][1:], np.quantile(values, [0.5, 0.9]), rtol=1e-9)


def test_taxi_balance_counts_each_end(spark, odd):
    pickups, dropoffs = Counter(), Counter()
    for origin, destination, start, end in _ends(spark, odd):
        pickups[origin, start.hour] += 1
        dropoffs[destination, end.hour] += 1
    zones = {zone for zone, _ in [*pickups, *dropoffs]} - {None}
    expected = set()
    for zone in zones:
        running = 0
        for hour in range(24):
            p, d = pickups[zone, hour], dropoffs[zone, hour]
            running += d - p
            expected.add((zone, hour, p, d, d - p, running))
    assert {tuple(r) for r in journeys.zone_taxi_balance(spark, odd).collect()} == expected


def test_forecast_learns_from_the_past_only_and_beats_the_week_before(spark, sf001):
    start = dt.datetime(2016, 6, 1)
    errors = demand.zone_demand_errors(spark, sf001).selectExpr("sum(forecast_error)", "sum(week_earlier_error)").first()
    assert errors[0] < errors[1]
    found = demand.zone_demand_forecast(spark, sf001)
    zones = found.select("zone_id").distinct().count()
    assert found.count() == 672 * zones and found.where("not (predicted >= 0 and predicted < 1e9)").count() == 0
    pickups = demand._zone_pickups(spark, sf001)
    past = demand.fit_demand(pickups.where(pickups.pickup_datetime < start), start)
    assert past.exceptAll(demand.fit_demand(pickups, start)).count() == 0


def test_forecast_follows_a_weekly_rhythm(spark, tmp_path):
    start = dt.datetime(2016, 3, 7)
    rows = [(1, start - dt.timedelta(weeks=w, hours=-h)) for w in range(1, 9) for h in (8, 9, 32) for _ in range(20)]
    rows += [(2, start - dt.timedelta(days=3)), (None, start - dt.timedelta(days=2)), (3, start + dt.timedelta(days=1))]
    model = demand.fit_demand(spark.createDataFrame(rows, "zone_id long, pickup_datetime timestamp_ntz"), start)
    demand.save_demand_model(model, f"{tmp_path}/model")
    ahead = demand.forecast(demand.load_demand_model(spark, f"{tmp_path}/model"), start + dt.timedelta(weeks=5), 48).collect()
    assert {r["zone_id"] for r in ahead} == {1, 2}
    expected = {r["hour_start"].hour + 24 * (r["hour_start"].day - 11): r["predicted"] for r in ahead if r["zone_id"] == 1}
    assert min(expected[h] for h in (8, 9, 32)) > 15 and max(v for h, v in expected.items() if h not in (8, 9, 32)) < 1
    empty = demand.fit_demand(spark.createDataFrame([], "zone_id long, pickup_datetime timestamp_ntz"), start)
    assert demand.forecast(empty, start, 24).count() == 0
