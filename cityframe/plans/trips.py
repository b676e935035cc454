"""Taxi trips and neighborhood zones: ingest, zone assignment, flows and hourly pickups.

Points and zone vertices are compared in the state plane (EPSG:2263) unless an
analysis says otherwise.  The zone layer is prepared once per query into a
grid-cell index (``operators.spatial``); trips stream past it without being
shuffled, and every flow is aggregated by zone id before zone names are
attached, so name joins see at most zones x zones rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityframe.functions.dates import month_start
from cityframe.functions.geo import project, usable_lonlat
from cityframe.operators.aggregate import row_hash
from cityframe.operators.rank import ranked_list, top_k, widen
from cityframe.operators.spatial import ZoneIndex, assign_lonlat, lonlat_index, project_zones
from cityframe.sources.files import read_csv_positions, write_csv
from cityframe.sources.geojson import read_zones, zones_from_geometry_text
from cityframe.sources.tables import GREEN_TRIPS, YELLOW_TRIPS, read_table

YELLOW_POINTS = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")


# ---------------------------------------------------------------- zones

def zone_table(spark: SparkSession, base: str) -> DataFrame:
    return zones_from_geometry_text(read_table(spark, base, "neighborhoods"))


_INDEXES: dict[tuple, ZoneIndex] = {}


def zone_index(spark: SparkSession, base: str, projected: bool = True) -> ZoneIndex:
    """Grid index of the zone layer under ``base``, built once per session and layer version.

    The index is reference data materialised in the checkpoint folder; it is
    reused while the layer's files keep the same size and modification time,
    and rebuilt as soon as they change.
    """
    from cityframe.sources.tables import table_path
    path = table_path(base, "neighborhoods")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    version = (fs.getFileStatus(hpath).getModificationTime(), summary.getLength(), summary.getFileCount())
    key = (spark.sparkContext.applicationId, path, version, projected)
    if key not in _INDEXES:
        _INDEXES[key] = lonlat_index(zone_table(spark, base), projected)
    return _INDEXES[key]


def zone_layer(spark: SparkSession, base: str) -> DataFrame:
    """Neighborhood features as a zone table with ordinal ids and nested coordinates."""
    return zone_table(spark, base)


def projected_zones(spark: SparkSession, base: str) -> DataFrame:
    """Neighborhood polygons with every vertex in state-plane feet."""
    return project_zones(zone_table(spark, base))


# ---------------------------------------------------------------- ingest

def _reject_reason(cols: list[str], lon_lat_pairs: list[tuple[str, str]]) -> Column:
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    usable = F.lit(True)
    for lon, lat in lon_lat_pairs:
        usable = usable & usable_lonlat(F.col(lon), F.col(lat))
    return F.when(any_null, F.lit("null_coordinate")).when(~usable, F.lit("out_of_range"))


def yellow_reason() -> Column:
    return _reject_reason(list(YELLOW_POINTS), [("pickup_longitude", "pickup_latitude"),
                                                ("dropoff_longitude", "dropoff_latitude")])


def green_reason() -> Column:
    return _reject_reason(["pickup_latitude", "pickup_longitude"], [("pickup_longitude", "pickup_latitude")])


def yellow_ingest(trips: DataFrame) -> DataFrame:
    """Yellow trips with four usable coordinates, named for zone assignment."""
    return trips.where(yellow_reason().isNull()).select(
        "pickup_datetime", "dropoff_datetime",
        F.col("pickup_longitude").alias("pickup_lon"), F.col("pickup_latitude").alias("pickup_lat"),
        F.col("dropoff_longitude").alias("dropoff_lon"), F.col("dropoff_latitude").alias("dropoff_lat"),
        "passenger_count", "trip_distance", "fare_amount", "total_amount")


def yellow_trip_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Yellow trips with usable pickup and drop-off coordinates."""
    return yellow_ingest(read_table(spark, base, "yellow_trips"))


def yellow_trip_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Yellow rows whose coordinates cannot be used, with the reason."""
    raw = read_table(spark, base, "yellow_trips")
    return raw.withColumn("reason", yellow_reason()).where(F.col("reason").isNotNull()).select(
        "pickup_datetime", *YELLOW_POINTS, "reason")


def green_ingest(trips: DataFrame) -> DataFrame:
    """Green pickups with named lon/lat (the source lists latitude first) and the hour."""
    return trips.where(green_reason().isNull()).select(
        F.col("lpep_pickup_datetime").alias("pickup_ts"),
        F.hour("lpep_pickup_datetime").cast("int").alias("hour"),
        F.col("pickup_longitude").alias("lon"), F.col("pickup_latitude").alias("lat"))


def green_trip_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Green pickups with usable coordinates and their wall-clock hour."""
    return green_ingest(read_table(spark, base, "green_trips"))


def green_trip_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Green rows whose pickup coordinates cannot be used, with the reason."""
    raw = read_table(spark, base, "green_trips")
    return raw.withColumn("reason", green_reason()).where(F.col("reason").isNotNull()).select(
        "lpep_pickup_datetime", "pickup_latitude", "pickup_longitude", "reason")


def projected_points(spark: SparkSession, base: str) -> DataFrame:
    """Yellow pickup and drop-off points in state-plane feet."""
    raw = read_table(spark, base, "yellow_trips")
    px, py = project(F.col("pickup_longitude"), F.col("pickup_latitude"))
    dx, dy = project(F.col("dropoff_longitude"), F.col("dropoff_latitude"))
    return raw.select("pickup_datetime", px.alias("pickup_x"), py.alias("pickup_y"),
                      dx.alias("dropoff_x"), dy.alias("dropoff_y"))


# ---------------------------------------------------------------- assignment

TRIP_ENDS = ("pickup", "dropoff")


def assign_trip_ends(trips: DataFrame, index: ZoneIndex, projected: bool = True,
                     compat: bool = False, ends: tuple[str, ...] = TRIP_ENDS) -> DataFrame:
    """Add ``pickup_zone`` and ``dropoff_zone``, or one of them, to yellow trips (row count unchanged).

    ``compat=True`` treats zone 0 as no zone, as the original job did.  Name only the ``ends``
    that are needed: each one costs a join and a containment test per trip.
    """
    for end in ends:
        trips = assign_lonlat(trips, index, f"{end}_longitude", f"{end}_latitude", f"{end}_zone", projected)
    if compat:
        trips = trips.withColumns({f"{e}_zone": F.when(F.col(f"{e}_zone") != 0, F.col(f"{e}_zone")) for e in ends})
    return trips


def _assigned_yellow(spark: SparkSession, base: str, compat: bool = False,
                     ends: tuple[str, ...] = TRIP_ENDS) -> tuple[DataFrame, DataFrame]:
    zones = zone_table(spark, base)
    trips = assign_trip_ends(read_table(spark, base, "yellow_trips"), zone_index(spark, base), compat=compat, ends=ends)
    return trips, zones


def pickup_zone_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Every yellow trip with the zone of its pickup and of its drop-off, or null."""
    trips, _ = _assigned_yellow(spark, base)
    return trips.select("pickup_datetime", *YELLOW_POINTS, "pickup_zone", "dropoff_zone")


def zone_pair_counts(trips: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Trips per (pickup_zone, dropoff_zone) for trips with a zone at both ends."""
    both = trips.where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
    aggs = [F.count(F.lit(1)).alias("trips")] + [a.alias(n) for n, a in (extra or {}).items()]
    return both.groupBy("pickup_zone", "dropoff_zone").agg(*aggs)


def _attrs(zones: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return zones.select(F.col("zone_id").alias(f"{prefix}_zone"), *[F.col(c).alias(f"{prefix}_{c}") for c in cols])


def with_zone_names(pairs: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach pickup and drop-off borough and neighborhood to zone-id pairs."""
    cols = ["borough", "neighborhood"]
    return pairs.join(_attrs(zones, "pickup", cols), "pickup_zone").join(_attrs(zones, "dropoff", cols), "dropoff_zone")


def od_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (pickup borough, drop-off neighborhood name); shared names pool."""
    return flows_from_pairs(zone_pair_counts(trips), zones)


def flows_from_pairs(pairs: DataFrame, zones: DataFrame) -> DataFrame:
    """(pickup borough, drop-off neighborhood) flows from zone-pair ``trips`` counts."""
    named = with_zone_names(pairs, zones)
    return named.groupBy(F.col("pickup_borough").alias("borough"),
                         F.col("dropoff_neighborhood").alias("neighborhood")).agg(F.sum("trips").alias("trips"))


def top_destinations_of(flows: DataFrame, k: int = 3) -> DataFrame:
    """Per borough, the k neighborhoods with most trips; ties by name; missing ranks null."""
    ranked = top_k(flows, ["borough"], [F.desc("trips"), F.asc("neighborhood")], k)
    wide = widen(ranked, ["borough"], k, {"neighborhood": "dest", "trips": "trips"})
    cols = ["borough"] + [c for i in range(1, k + 1) for c in (f"dest_{i}", f"trips_{i}")]
    return wide.select(*cols)


def od_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Yellow trips from each pickup borough to each drop-off neighborhood name."""
    trips, zones = _assigned_yellow(spark, base)
    return od_flows(trips, zones)


def od_zone_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Yellow trips and mean distance between every pair of zones."""
    trips, _ = _assigned_yellow(spark, base)
    return zone_pair_counts(trips, {"mean_distance": F.avg("trip_distance")})


def borough_flow_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Trips between boroughs, with the share of the pickup borough's trips."""
    trips, zones = _assigned_yellow(spark, base)
    named = with_zone_names(zone_pair_counts(trips), zones)
    flows = named.groupBy("pickup_borough", F.col("dropoff_borough")).agg(F.sum("trips").alias("trips"))
    # At most (boroughs x boroughs) rows, grouped by pickup borough.
    per_origin = F.sum("trips").over(Window.partitionBy("pickup_borough"))
    return flows.withColumn("share_pct", F.col("trips") * 100.0 / per_origin)


def dropoff_zone_counts(spark: SparkSession, base: str) -> DataFrame:
    """Drop-offs per zone with the share of all drop-offs that found a zone."""
    trips, _ = _assigned_yellow(spark, base, ends=("dropoff",))
    counts = trips.where(F.col("dropoff_zone").isNotNull()).groupBy(
        F.col("dropoff_zone").alias("zone_id")).agg(F.count(F.lit(1)).alias("dropoffs"))
    # One row per zone: the global window sees at most the zone layer's size.
    return counts.withColumn("share_pct", F.col("dropoffs") * 100.0 / F.sum("dropoffs").over(Window.partitionBy()))


def od_fare_summary(spark: SparkSession, base: str) -> DataFrame:
    """Fare statistics between pickup borough and drop-off neighborhood."""
    trips, zones = _assigned_yellow(spark, base)
    tip_ok = (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull()
    pairs = zone_pair_counts(trips, {
        "fare_sum": F.sum("fare_amount"),
        "fare_n": F.count("fare_amount"),
        "tip_pct_sum": F.sum(F.when(tip_ok, F.col("tip_amount") * 100.0 / F.col("fare_amount"))),
        "tip_n": F.count_if(tip_ok),
    })
    named = with_zone_names(pairs, zones)
    agg = named.groupBy(F.col("pickup_borough").alias("borough"),
                        F.col("dropoff_neighborhood").alias("neighborhood")).agg(
        F.sum("trips").alias("trips"), F.sum("fare_sum").alias("fs"), F.sum("fare_n").alias("fn"),
        F.sum("tip_pct_sum").alias("ts"), F.sum("tip_n").alias("tn"))
    return agg.select("borough", "neighborhood", "trips",
                      F.coalesce(F.col("fs"), F.lit(0.0)).alias("fare_sum"),
                      F.when(F.col("fn") > 0, F.col("fs") / F.col("fn")).alias("mean_fare"),
                      F.when(F.col("tn") > 0, F.col("ts") / F.col("tn")).alias("mean_tip_pct"))


def top_destinations(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup borough, the three drop-off neighborhoods receiving most trips."""
    trips, zones = _assigned_yellow(spark, base)
    return top_destinations_of(od_flows(trips, zones))


def ranked_destinations(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup borough, all drop-off neighborhoods in one list, most trips first, ties by name.

    A list has one entry per neighborhood of the zone layer at most.
    """
    order = Window.partitionBy("borough").orderBy(F.desc("trips"), F.asc("neighborhood"))
    flows = od_matrix(spark, base).withColumn("rank", F.row_number().over(order))
    return ranked_list(flows, ["borough"], ["neighborhood", "trips"], name="destinations").select(
        "borough", F.aggregate("destinations", F.lit(0).cast("bigint"), lambda s, d: s + d["trips"]).alias("trips"), "destinations")


def top_destinations_compat(spark: SparkSession, base: str) -> DataFrame:
    """Top destinations with zone 0 treated as no zone, as the original job did."""
    trips, zones = _assigned_yellow(spark, base, compat=True)
    return top_destinations_of(od_flows(trips, zones))


def top_destinations_per_zone(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Per pickup neighborhood, the k drop-off neighborhoods receiving most trips."""
    trips, zones = _assigned_yellow(spark, base)
    named = with_zone_names(zone_pair_counts(trips), zones)
    flows = named.groupBy(F.col("pickup_neighborhood").alias("origin"),
                          F.col("dropoff_neighborhood").alias("destination")).agg(F.sum("trips").alias("trips"))
    ranked = top_k(flows, ["origin"], [F.desc("trips"), F.asc("destination")], k)
    return ranked.select("origin", F.col("rank").cast("int").alias("rank"), "destination", "trips")


def zone_monthly_pickups(spark: SparkSession, base: str) -> DataFrame:
    """Yellow pickups per zone and calendar month."""
    trips, _ = _assigned_yellow(spark, base, ends=("pickup",))
    return trips.where(F.col("pickup_zone").isNotNull()).groupBy(
        F.col("pickup_zone").alias("zone_id"), month_start(F.col("pickup_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("pickups"))


def zone_pickup_share_by_borough(spark: SparkSession, base: str) -> DataFrame:
    """Each zone's share of its borough's yellow pickups per calendar month.

    Monthly counts are computed per zone first; the share window then groups by
    (borough, month), which holds at most the borough's zones.
    """
    monthly = zone_monthly_pickups(spark, base)
    boroughs = zone_table(spark, base).select("zone_id", "borough")
    named = monthly.join(boroughs, "zone_id")
    total = F.sum("pickups").over(Window.partitionBy("borough", "month"))
    return named.select("zone_id", "borough", "month", "pickups",
                        (F.col("pickups") * 100.0 / total).alias("share_pct"))


def zone_pickup_trend(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares monthly trend of pickups per zone, empty months counting zero.

    With months numbered 0..M-1 over the whole table's span, absent months add
    nothing to the slope's numerator, so only (zone, month) counts are needed:
    slope = sum((m - (M-1)/2) * count_m) / (M (M^2 - 1) / 12).
    """
    raw = read_table(spark, base, "yellow_trips")
    span = raw.agg(F.min(month_start(F.col("pickup_datetime"))).alias("lo"),
                   F.max(month_start(F.col("pickup_datetime"))).alias("hi")).first()
    monthly = zone_monthly_pickups(spark, base)
    if span is None or span["lo"] is None:
        return monthly.select(F.col("zone_id"), F.lit(0).alias("months"), F.col("pickups").alias("total"),
                              F.lit(None).cast("double").alias("slope")).limit(0)
    lo, hi = span["lo"], span["hi"]
    months = (hi.year - lo.year) * 12 + (hi.month - lo.month) + 1
    mean = (months - 1) / 2.0
    sxx = months * (months * months - 1) / 12.0
    m = F.months_between(F.col("month"), F.lit(lo)).cast("int")
    agg = monthly.groupBy("zone_id").agg(
        F.sum("pickups").alias("total"),
        F.sum((m.cast("double") - F.lit(mean)) * F.col("pickups")).alias("num"))
    slope = F.col("num") / F.lit(sxx) if months >= 2 else F.lit(None).cast("double")
    return agg.select("zone_id", F.lit(months).cast("int").alias("months"), "total", slope.alias("slope"))


def approx_trip_distance_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of trip distance per pickup borough.

    ``percentile_approx`` keeps a bounded sketch per group and partition, so no
    borough's distances are gathered whole; rank error is at most 1/accuracy.
    """
    trips, zones = _assigned_yellow(spark, base, ends=("pickup",))
    rows = trips.where(F.col("pickup_zone").isNotNull() & F.col("trip_distance").isNotNull())
    named = rows.join(_attrs(zones, "pickup", ["borough"]), "pickup_zone")
    q = F.percentile_approx("trip_distance", [0.5, 0.9], accuracy)
    agg = named.groupBy(F.col("pickup_borough").alias("borough")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return agg.select("borough", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def trip_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Yellow records occurring more than once, with their number of copies."""
    raw = read_table(spark, base, "yellow_trips")
    shown = ["pickup_datetime", "dropoff_datetime", "pickup_longitude", "pickup_latitude", "total_amount"]
    counts = raw.groupBy(*shown, row_hash(raw.columns).alias("row")).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2).drop("row")


def trip_time_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Trips per fleet and month whose drop-off is not after the pickup."""
    y = read_table(spark, base, "yellow_trips").select(
        F.lit("yellow").alias("fleet"), F.col("pickup_datetime").alias("p"), F.col("dropoff_datetime").alias("d"))
    g = read_table(spark, base, "green_trips").select(
        F.lit("green").alias("fleet"), F.col("lpep_pickup_datetime").alias("p"),
        F.col("lpep_dropoff_datetime").alias("d"))
    rows = y.unionByName(g)
    return rows.groupBy("fleet", month_start(F.col("p")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("d") == F.col("p")).alias("zero_duration"),
        F.count_if(F.col("d") < F.col("p")).alias("negative_duration"))


# ---------------------------------------------------------------- green pickups

def green_zones(spark: SparkSession, base: str, projected: bool = True) -> DataFrame:
    """Green trips with the zone of their pickup point (``zone_id``), all rows kept."""
    raw = read_table(spark, base, "green_trips")
    return assign_lonlat(raw, zone_index(spark, base, projected), "pickup_longitude", "pickup_latitude",
                         "zone_id", projected)


def pickups_in_hour(green: DataFrame, zones: DataFrame | ZoneIndex, hour: int, projected: bool = True,
                    compat: bool = False) -> DataFrame:
    """Pickups per zone during one wall-clock hour of the day, over all dates.

    ``zones`` is a zone table or an index already built from one.
    """
    index = zones if isinstance(zones, ZoneIndex) else lonlat_index(zones, projected)
    in_hour = green.where(F.hour("lpep_pickup_datetime") == hour)
    assigned = assign_lonlat(in_hour, index, "pickup_longitude", "pickup_latitude", "zone_id", projected)
    hit = F.col("zone_id").isNotNull() & ((F.col("zone_id") != 0) if compat else F.lit(True))
    return assigned.where(hit).groupBy("zone_id").agg(F.count(F.lit(1)).alias("pickups"))


def hourly_zone_pickups(spark: SparkSession, base: str, hour: int = 10) -> DataFrame:
    """Green pickups per zone in one hour of the day (default 10:00-10:59)."""
    return pickups_in_hour(read_table(spark, base, "green_trips"), zone_index(spark, base), hour)


def hourly_zone_pickups_compat(spark: SparkSession, base: str, hour: int = 10) -> DataFrame:
    """Hourly pickups with zone 0 treated as no zone, as the original job did."""
    return pickups_in_hour(read_table(spark, base, "green_trips"), zone_index(spark, base), hour, compat=True)


def hourly_zone_pickups_unprojected(spark: SparkSession, base: str, hour: int = 10) -> DataFrame:
    """Hourly pickups with containment tested directly in longitude/latitude."""
    return pickups_in_hour(read_table(spark, base, "green_trips"), zone_index(spark, base, False), hour,
                           projected=False)


def projection_zone_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Pickups whose zone differs between projected and lon/lat containment."""
    raw = read_table(spark, base, "green_trips").select(
        "lpep_pickup_datetime", "pickup_longitude", "pickup_latitude")
    both = assign_lonlat(raw, zone_index(spark, base, True), "pickup_longitude", "pickup_latitude",
                         "zone_projected", True)
    both = assign_lonlat(both, zone_index(spark, base, False), "pickup_longitude", "pickup_latitude",
                         "zone_lonlat", False)
    return both.where(~F.col("zone_projected").eqNullSafe(F.col("zone_lonlat")))


def zone_pickups_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Green pickups per zone for every hour of the day."""
    g = green_zones(spark, base).where(F.col("zone_id").isNotNull())
    return g.groupBy("zone_id", F.hour("lpep_pickup_datetime").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("pickups"))


def top_pickup_zones_per_hour(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k busiest green pickup zones in each hour, with their names."""
    counts = zone_pickups_by_hour(spark, base)
    ranked = top_k(counts, ["hour"], [F.desc("pickups"), F.asc("zone_id")], k)
    names = zone_table(spark, base).select("zone_id", "neighborhood")
    return ranked.join(names, "zone_id").select(
        "hour", F.col("rank").cast("int").alias("rank"), "zone_id", "neighborhood", "pickups")


# ---------------------------------------------------------------- batch jobs

def run_top_destinations(spark: SparkSession, trips_path: str, zones_path: str, output_path: str,
                         rejects_path: str | None = None, compat: bool = False) -> DataFrame:
    """Top destinations job: yellow-trip CSV and GeoJSON zones in, headerless CSV out.

    Trips are read by column position with a declared schema.  Rows whose
    coordinates cannot be used are skipped and written to ``rejects_path`` (by
    default the output path with ``_rejects``); the result is ordered by borough.
    """
    trips = read_csv_positions(spark, trips_path, YELLOW_TRIPS)
    (trips.withColumn("reason", yellow_reason()).where(F.col("reason").isNotNull())
     .write.parquet(rejects_path or output_path.rstrip("/") + "_rejects"))
    zones = read_zones(spark, zones_path)
    assigned = assign_trip_ends(trips, lonlat_index(zones), compat=compat)
    result = top_destinations_of(od_flows(assigned, zones)).orderBy("borough")
    write_csv(result, output_path)
    return result


def run_hourly_pickups(spark: SparkSession, trips_path: str, zones_path: str, output_path: str,
                       hour: int = 10, compat: bool = False) -> DataFrame:
    """Hourly pickups job: green-trip CSV (latitude first) and GeoJSON zones in, CSV out."""
    trips = read_csv_positions(spark, trips_path, GREEN_TRIPS)
    result = pickups_in_hour(trips, read_zones(spark, zones_path), hour, compat=compat).orderBy("zone_id")
    write_csv(result, output_path)
    return result
