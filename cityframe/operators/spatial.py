"""Point-in-polygon assignment of points to zones, as an equi-join on grid cells.

A zone layer is small reference data; trip tables are huge.  The join therefore
prepares the zones once and streams points past them without shuffling points:

1. Every ring of every zone becomes a list of edges, and each zone's bounding
   box is cut into square grid cells.
2. For each (cell, zone) the index keeps only the edges a point of that cell
   can touch with a ray cast towards +x: edges whose y-range overlaps the
   cell's row of cells and which reach the cell's left side or beyond.
3. A point looks up its own cell with an equi-join (broadcast when the index is
   provably small, a shuffle join otherwise), then takes the first candidate
   zone, in ``zone_id`` order, that strictly contains it.

Containment counts ray crossings per polygon part (odd means inside the outer
ring and outside its holes) and rejects points lying on any edge or vertex.
The crossing test needs no division, so horizontal edges cannot raise an
arithmetic error.  Everything runs as JVM expressions; no Python per point.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityframe.functions.geo import NY_LONG_ISLAND_FTUS, LambertConic, plane_xy, polar, project
from cityframe.session import cut_lineage

# Grid cell sizes: state-plane feet, and degrees for unprojected layers.
FEET_CELL = 1200.0
DEGREE_CELL = 0.005

# Largest index, in cells and stored edges, that is broadcast to every executor
# (about 40 bytes each).  Larger indexes are joined with a shuffle instead.
BROADCAST_MAX_ENTRIES = 2_000_000


def project_zones(zones: DataFrame, proj: LambertConic = NY_LONG_ISLAND_FTUS) -> DataFrame:
    """Zone table with every vertex projected; a vertex that cannot be projected voids the geometry.

    Vertices are mapped in two passes (cone coordinates, then plane
    coordinates) so each transcendental function runs once per vertex.
    """
    def cone(v: Column) -> Column:
        rho, theta = polar(v[0], v[1], proj)
        return F.struct(rho.alias("rho"), theta.alias("theta"))

    def plane(p: Column) -> Column:
        x, y = plane_xy(p["rho"], p["theta"], proj)
        return F.when(p["rho"].isNotNull(), F.array(x, y))

    def each_vertex(polygons: Column, fn) -> Column:
        return F.transform(polygons, lambda part: F.transform(part, lambda ring: F.transform(ring, fn)))

    staged = zones.withColumn("polygons", each_vertex(F.col("polygons"), cone))
    staged = staged.withColumn("polygons", each_vertex(F.col("polygons"), plane))
    ok = F.forall("polygons", lambda part: F.forall(part, lambda ring: F.forall(ring, lambda v: v.isNotNull())))
    return staged.withColumn("polygons", F.when(ok, F.col("polygons")))


def _ring_edges(ring: Column) -> Column:
    """Edges (x1, y1, x2, y2) between consecutive vertices of a closed ring."""
    return F.transform(F.sequence(F.lit(1), F.size(ring) - 1), lambda i: F.struct(
        ring[i - 1][0].alias("x1"), ring[i - 1][1].alias("y1"),
        ring[i][0].alias("x2"), ring[i][1].alias("y2")))


def _part_edges(polygons: Column) -> Column:
    """Per polygon part, the edges of all its rings (outer ring and holes)."""
    return F.transform(polygons, lambda part: F.flatten(F.transform(part, _ring_edges)))


def zone_edges(zones: DataFrame) -> DataFrame:
    """One row per polygon edge: ``zone_id, part_no, x1, y1, x2, y2``."""
    parts = zones.where(F.col("polygons").isNotNull()).select(
        "zone_id", F.posexplode(_part_edges(F.col("polygons"))).alias("part_no", "edges"))
    return parts.select("zone_id", "part_no", F.explode("edges").alias("e")).select(
        "zone_id", "part_no", "e.x1", "e.y1", "e.x2", "e.y2")


@dataclass
class ZoneIndex:
    """Candidate zones per grid cell, and the cell size it was built with."""

    cells: DataFrame  # cell_x, cell_y, owner, crossed, candidates array<struct<zone_id, leftward, parts>>
    cell_size: float
    _entries: int | None = None

    def entries(self) -> int:
        """Cells of the index and edges stored in them (its size bound), measured once."""
        if self._entries is None:
            edges = F.aggregate("candidates", F.lit(0).cast("bigint"), lambda n, c: n + F.aggregate(
                c["parts"], F.lit(0).cast("bigint"), lambda m, part: m + F.size(part)))
            self._entries = int(self.cells.select(F.sum(edges + 1)).first()[0] or 0)
        return self._entries


def build_zone_index(zones: DataFrame, cell_size: float) -> ZoneIndex:
    """Grid-cell index of a zone table (``zone_id``, ``polygons`` in the target plane).

    Each zone row expands to the cells of its bounding box and keeps, per cell,
    the edges of each part whose y-range overlaps the cell's row and which
    reach the cell's left side; one shuffle then gathers the zones of each
    cell, sorted by ``zone_id``.  The result is small reference data and is
    materialised in the checkpoint folder so every join reuses one copy.
    """
    s = F.lit(float(cell_size))
    per_zone = zones.where(F.col("polygons").isNotNull()).select(
        "zone_id", _part_edges(F.col("polygons")).alias("parts"))
    all_edges = F.flatten("parts")
    per_zone = per_zone.select(
        "zone_id", "parts",
        F.floor(F.array_min(F.transform(all_edges, lambda e: F.least(e["x1"], e["x2"]))) / s).alias("cx_lo"),
        F.floor(F.array_max(F.transform(all_edges, lambda e: F.greatest(e["x1"], e["x2"]))) / s).alias("cx_hi"),
        F.floor(F.array_min(F.transform(all_edges, lambda e: F.least(e["y1"], e["y2"]))) / s).alias("cy_lo"),
        F.floor(F.array_max(F.transform(all_edges, lambda e: F.greatest(e["y1"], e["y2"]))) / s).alias("cy_hi"))
    rows = per_zone.select("zone_id", "parts", "cx_lo", "cx_hi", F.explode(F.sequence("cy_lo", "cy_hi")).alias("cell_y"))
    rows = rows.repartition("zone_id", "cell_y")  # a layer is one small file, its cells are work for all cores
    # Edges whose y-range overlaps this row of cells: the only ones a horizontal ray can meet.
    band_lo, band_hi = F.col("cell_y") * s, (F.col("cell_y") + 1) * s
    rows = rows.select("zone_id", "cell_y", "cx_lo", "cx_hi", F.transform("parts", lambda p: F.filter(
        p, lambda e: (F.least(e["y1"], e["y2"]) < band_hi) & (F.greatest(e["y1"], e["y2"]) >= band_lo)
    )).alias("parts"))
    cells = rows.select("zone_id", "cell_y", "parts", F.explode(F.sequence("cx_lo", "cx_hi")).alias("cell_x"))
    left, right = F.col("cell_x") * s, (F.col("cell_x") + 1) * s
    # A ray may run towards +x or -x (the parity is the same off the boundary);
    # keep whichever side's edges are fewer.  Either list holds every edge
    # that overlaps the cell, so the on-edge test is unaffected.
    cells = cells.select("zone_id", "cell_x", "cell_y",
                         F.transform("parts", lambda p: F.filter(
                             p, lambda e: F.greatest(e["x1"], e["x2"]) >= left)).alias("right_parts"),
                         F.transform("parts", lambda p: F.filter(
                             p, lambda e: F.least(e["x1"], e["x2"]) <= right)).alias("left_parts"))

    def edge_count(col: str) -> Column:
        return F.aggregate(col, F.lit(0), lambda acc, p: acc + F.size(p))

    cells = cells.withColumns({"n_right": edge_count("right_parts"), "n_left": edge_count("left_parts")})
    # With no edge on one side, no point of the cell lies inside the zone.
    cells = cells.where((F.col("n_right") > 0) & (F.col("n_left") > 0)).select(
        "zone_id", "cell_x", "cell_y", "right_parts",
        (F.col("n_left") < F.col("n_right")).alias("leftward"),
        F.when(F.col("n_left") < F.col("n_right"), F.col("left_parts")).otherwise(F.col("right_parts")).alias("parts"))
    # A cell no edge of this zone comes near is uniform for the zone: the
    # containment of its centre holds for every point in it.
    touches = F.exists("right_parts", lambda p: F.exists(p, lambda e: (F.least(e["x1"], e["x2"]) < right)))
    cx, cy = (F.col("cell_x") + 0.5) * s, (F.col("cell_y") + 0.5) * s
    cells = cells.select(
        "cell_x", "cell_y", "zone_id", "leftward", "parts", touches.alias("touches"),
        contains(F.struct("leftward", "parts"), cx, cy).alias("holds_centre"))
    grouped = cells.groupBy("cell_x", "cell_y").agg(
        F.sort_array(F.collect_list(F.struct("zone_id", "leftward", "parts"))).alias("all_candidates"),
        F.max("touches").alias("crossed"),
        F.min(F.when(F.col("holds_centre"), F.col("zone_id"))).alias("owner"))
    # Cells no boundary crosses keep only their owner; the others keep every candidate.
    index = grouped.select(
        "cell_x", "cell_y", F.when(F.col("crossed"), F.lit(None)).otherwise(F.col("owner")).alias("owner"),
        F.col("crossed"),
        F.when(F.col("crossed"), F.col("all_candidates")).otherwise(
            F.array().cast(grouped.schema["all_candidates"].dataType)).alias("candidates"))
    return ZoneIndex(cells=cut_lineage(index), cell_size=float(cell_size))


def _cross(e: Column, x: Column, y: Column) -> Column:
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])


def contains(candidate: Column, x: Column, y: Column) -> Column:
    """True when the candidate's polygon strictly contains the point (x, y)."""
    leftward = candidate["leftward"]

    def crosses(e: Column) -> Column:
        # Towards +x the crossing lies right of the point when the cross
        # product's sign matches the edge's direction; towards -x, the opposite.
        towards = F.when(leftward, _cross(e, x, y) < 0).otherwise(_cross(e, x, y) > 0)
        return ((e["y1"] > y) != (e["y2"] > y)) & (towards == (e["y2"] > e["y1"]))

    def on_edge(e: Column) -> Column:
        # Cheap range tests first: conjunctions stop at the first false term.
        return ((F.least(e["y1"], e["y2"]) <= y) & (y <= F.greatest(e["y1"], e["y2"]))
                & (F.least(e["x1"], e["x2"]) <= x) & (x <= F.greatest(e["x1"], e["x2"]))
                & (_cross(e, x, y) == 0))

    inside = F.exists(candidate["parts"], lambda part: F.pmod(F.size(F.filter(part, crosses)), F.lit(2)) == 1)
    boundary = F.exists(candidate["parts"], lambda part: F.exists(part, on_edge))
    return inside & ~boundary


def assign_zone(points: DataFrame, index: ZoneIndex, x: str, y: str, out: str,
                broadcast: bool | None = None) -> DataFrame:
    """Add column ``out``: the lowest ``zone_id`` strictly containing (x, y), or null.

    The row count never changes: each point has exactly one cell and each cell
    one index row.  ``broadcast=None`` broadcasts the index only after checking
    that it holds at most ``BROADCAST_MAX_ENTRIES`` cells and edges.
    """
    s = F.lit(index.cell_size)
    cx, cy = f"__{out}_cx", f"__{out}_cy"
    cand = f"__{out}_cand"
    finite = (F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y)
              & (F.abs(F.col(x)) < 1e15) & (F.abs(F.col(y)) < 1e15))
    keyed = points.withColumns({
        cx: F.when(finite, F.floor(F.col(x) / s)),
        cy: F.when(finite, F.floor(F.col(y) / s)),
    })
    cells = index.cells.select(F.col("cell_x").alias(cx), F.col("cell_y").alias(cy),
                               F.col("crossed").alias(f"{cand}_x"), F.col("owner").alias(f"{cand}_o"),
                               F.col("candidates").alias(cand))
    if broadcast is None:
        broadcast = index.entries() <= BROADCAST_MAX_ENTRIES
    if broadcast:
        cells = F.broadcast(cells)
    joined = keyed.join(cells, [cx, cy], "left")
    px, py = F.col(x), F.col(y)
    hit = F.get(F.filter(F.col(cand), lambda c: contains(c, px, py)), 0)["zone_id"]
    zone = F.when(F.col(f"{cand}_x"), hit).otherwise(F.col(f"{cand}_o"))
    return joined.withColumn(out, zone).drop(cx, cy, cand, f"{cand}_x", f"{cand}_o")


def lonlat_index(zones: DataFrame, projected: bool = True, cell_size: float | None = None,
                 proj: LambertConic = NY_LONG_ISLAND_FTUS) -> ZoneIndex:
    """Index of a lon/lat zone table, either projected to ``proj`` or left in degrees."""
    if projected:
        return build_zone_index(project_zones(zones, proj), cell_size or FEET_CELL)
    return build_zone_index(zones, cell_size or DEGREE_CELL)


def assign_lonlat(points: DataFrame, index: ZoneIndex, lon: str, lat: str, out: str,
                  projected: bool = True, proj: LambertConic = NY_LONG_ISLAND_FTUS,
                  broadcast: bool | None = None) -> DataFrame:
    """Assign lon/lat points to zones of ``index`` (built by ``lonlat_index``)."""
    if not projected:
        return assign_zone(points, index, lon, lat, out, broadcast)
    px, py = f"__{out}_px", f"__{out}_py"
    x, y = project(F.col(lon), F.col(lat), proj)
    with_xy = points.withColumns({px: x, py: y})
    return assign_zone(with_xy, index, px, py, out, broadcast).drop(px, py)
