"""Taxi trips in time: rides that could be shared, travel times, and where cabs pile up.

Zones are assigned as for every other analysis (``plans.trips``); times are wall-clock times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityframe.operators.aggregate import row_hash
from cityframe.operators.spatial import ZoneIndex, assign_lonlat
from cityframe.plans.trips import assign_trip_ends, zone_index
from cityframe.sources.tables import read_table

ROUTE = ["pickup_zone", "dropoff_zone"]


def fleet_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Trips of both fleets with the columns they share, under the yellow cabs' names."""
    places = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    return yellow.select("pickup_datetime", "dropoff_datetime", *places).unionByName(
        green.select(F.col("lpep_pickup_datetime").alias("pickup_datetime"),
                     F.col("lpep_dropoff_datetime").alias("dropoff_datetime"), *places))


def shared_rides(trips: DataFrame, minutes: int = 5) -> DataFrame:
    """The most pairs of trips between the same two zones that start at most ``minutes`` apart.

    ``trips`` has ``ROUTE`` and ``pickup_datetime``.  In order of time, a gap of more than
    ``minutes`` ends a series; neighbours within a series of n trips pair up, which gives n / 2
    pairs, rounded down, and no choice gives more.  One route may hold a third of all trips, so
    series are found day by day.  Only the first and the last series of a day can go on in another
    day; those alone are lined up per route.
    """
    def numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        """Adds the number of the series that each row belongs to."""
        order = Window.partitionBy(*keys).orderBy(start, end)
        gap = F.col(start) - F.lag(end).over(order) > F.make_dt_interval(mins=F.lit(minutes))
        return rows.withColumn("__gap", F.coalesce(gap.cast("int"), F.lit(0))).withColumn("__series", F.sum("__gap").over(order))

    daily = [*ROUTE, "__day"]
    timed = trips.select(*ROUTE, F.col("pickup_datetime").alias("start"), F.to_date("pickup_datetime").alias("__day"))
    series = numbered(timed.withColumn("end", F.col("start")), daily, "start", "end").groupBy(*daily, "__series").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("trips"))
    last = F.max("__series").over(Window.partitionBy(*daily))
    placed = series.withColumn("__open", (F.col("__series") == 0) | (F.col("__series") == last))
    joined = numbered(placed.where("__open").drop("__series"), ROUTE, "start", "end").groupBy(*ROUTE, "__series").agg(
        F.sum("trips").alias("trips"))
    whole = placed.where("not __open").select(*ROUTE, "trips").unionByName(joined.select(*ROUTE, "trips"))
    return whole.groupBy(*ROUTE).agg(F.sum("trips").alias("trips"), F.sum(F.expr("trips div 2")).alias("pairs")).withColumn(
        "saved_pct", F.col("pairs") * 100.0 / F.col("trips"))


def shareable_trips(spark: SparkSession, base: str, minutes: int = 5) -> DataFrame:
    """Yellow-cab trips per pair of zones that riders could have shared; repeated rows are one trip."""
    yellow = read_table(spark, base, "yellow_trips")
    assigned = assign_trip_ends(yellow.withColumn("__row", row_hash(yellow.columns)), zone_index(spark, base))
    known = assigned.where("pickup_zone is not null and dropoff_zone is not null")
    return shared_rides(known.select(*ROUTE, "pickup_datetime", "dropoff_datetime", "__row").distinct(), minutes)


def travel_times(trips: DataFrame) -> DataFrame:
    """Median and 90th percentile of the minutes between two zones, by hour of day of the pickup.

    ``percentile`` keeps one count per different duration, not a list of trips.
    """
    length = F.col("dropoff_datetime") - F.col("pickup_datetime")
    seconds = (F.extract(F.lit("DAY"), length) * 86400 + F.extract(F.lit("HOUR"), length) * 3600
               + F.extract(F.lit("MINUTE"), length) * 60 + F.extract(F.lit("SECOND"), length).cast("double"))
    ended = trips.where("pickup_zone is not null and dropoff_zone is not null and dropoff_datetime > pickup_datetime")
    timed = ended.select(*ROUTE, F.hour("pickup_datetime").cast("int").alias("hour"), seconds.alias("seconds"))
    return timed.groupBy(*ROUTE, "hour").agg(
        F.count(F.lit(1)).alias("trips"), F.percentile("seconds", [0.5, 0.9]).alias("q")).select(
        *ROUTE, "hour", "trips", (F.col("q")[0] / 60).alias("median_minutes"), (F.col("q")[1] / 60).alias("p90_minutes"))


def _both_fleets(spark: SparkSession, base: str) -> DataFrame:
    return fleet_trips(read_table(spark, base, "yellow_trips"), read_table(spark, base, "green_trips"))


def zone_travel_times(spark: SparkSession, base: str) -> DataFrame:
    """How long cab rides between two zones take at each hour of the day, both fleets together."""
    return travel_times(assign_trip_ends(_both_fleets(spark, base), zone_index(spark, base)))


def taxi_balance(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    """Pickups, drop-offs and their running difference per zone through the 24 hours of the day.

    Each end of a trip is placed on its own, so one without a zone doesn't hide the other.
    """
    ends = trips.select(F.explode(F.array(*[
        F.struct(F.col(f"{end}_longitude").alias("lon"), F.col(f"{end}_latitude").alias("lat"),
                 F.hour(f"{end}_datetime").cast("int").alias("hour"), F.lit(end == "pickup").alias("is_pickup"))
        for end in ("pickup", "dropoff")])).alias("e")).select("e.*")
    counts = (assign_lonlat(ends, index, "lon", "lat", "zone_id").where("zone_id is not null and hour is not null")
              .groupBy("zone_id", "hour").agg(F.count_if("is_pickup").alias("pickups"), F.count_if(~F.col("is_pickup")).alias("dropoffs")))
    by_hour = counts.groupBy("zone_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", F.struct("pickups", "dropoffs")))).alias("h"))
    grid = by_hour.select("zone_id", "h", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    filled = grid.select("zone_id", "hour", *[
        F.coalesce(F.try_element_at("h", F.col("hour"))[c], F.lit(0)).alias(c) for c in ("pickups", "dropoffs")])
    day = Window.partitionBy("zone_id").orderBy("hour")
    return filled.withColumn("net", F.col("dropoffs") - F.col("pickups")).withColumn("running_net", F.sum("net").over(day))


def zone_taxi_balance(spark: SparkSession, base: str) -> DataFrame:
    """Where and when cabs of both fleets pile up or run short."""
    return taxi_balance(_both_fleets(spark, base), zone_index(spark, base))
