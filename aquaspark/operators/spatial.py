"""Spatial operators: grid, datum harmonization, boxes, areas of interest on the sphere.

Areas of interest are small configuration tables of ordered vertices. Each area is turned into
a *shape*: its rings as arrays of great-circle edges plus a bounding cap (centre and angular
radius) that contains every edge. Stations meet shapes through an equi-join on the 2-degree
grid cells that cover the cap, then an exact test, so the work grows with the stations and not
with stations × areas.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaspark.functions import geo
from aquaspark.operators import area_index
from aquaspark.operators.common import cut_lineage

# ------------------------------------------------------------------ grid


def _check_grid(dx: float, dy: float) -> tuple[int, int]:
    nx = 360.0 / dx
    if abs(nx - round(nx)) > 1e-9:
        raise ValueError(f"cell width {dx} must divide 360 degrees")
    return int(round(nx)), int(math.ceil(180.0 / dy - 1e-9))


def global_grid(spark: SparkSession, dx: float = 2.0, dy: float = 2.0) -> DataFrame:
    """Cells tiling the globe from (-180, -90), west to east then south to north, ids from 1.
    The top row is clipped at 90 degrees."""
    nx, ny = _check_grid(dx, dy)
    i = F.col("id") % nx
    j = (F.col("id") / nx).cast("long")
    xmin = F.lit(-180.0) + i * F.lit(float(dx))
    ymin = F.lit(-90.0) + j * F.lit(float(dy))
    return spark.range(nx * ny).select(
        (F.col("id") + 1).cast("string").alias("grid_id"),
        xmin.alias("xmin"), ymin.alias("ymin"),
        (xmin + F.lit(float(dx))).alias("xmax"), F.least(ymin + F.lit(float(dy)), F.lit(90.0)).alias("ymax"),
    )


def cell_id(lon: str | Column, lat: str | Column, dx: float = 2.0, dy: float = 2.0) -> Column:
    """Grid cell of a point: cells include west and south edges; 180° and 90° fall in the last
    column and row. Null for null or out-of-range coordinates."""
    nx, ny = _check_grid(dx, dy)
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    i = F.least(F.floor((lon + F.lit(180.0)) / F.lit(float(dx))), F.lit(nx - 1))
    j = F.least(F.floor((lat + F.lit(90.0)) / F.lit(float(dy))), F.lit(ny - 1))
    valid = lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    return F.when(valid, (j * F.lit(nx) + i + F.lit(1)).cast("long").cast("string"))


def assign_cells(stations: DataFrame, dx: float = 2.0, dy: float = 2.0) -> DataFrame:
    return stations.select("site_id", "lon", "lat", cell_id("lon", "lat", dx, dy).alias("grid_id"))


# ------------------------------------------------------------------ datums


@dataclass(frozen=True)
class DatumRule:
    """How a stated datum reaches WGS84: relabel only, or a geocentric three-parameter shift
    from the source ellipsoid (semi-axes ``a`` and ``b`` in metres)."""

    name: str
    shift: tuple[float, float, float] | None = None
    a: float | None = None
    b: float | None = None


# Datums read as WGS84 directly (NAD83 agrees with WGS84 to a metre or two; unknown and other
# datums are taken as WGS84), and NAD27 with the mean shift for the contiguous US on Clarke 1866.
DEFAULT_DATUM_RULES = (
    DatumRule("NAD83"),
    DatumRule("WGS84"),
    DatumRule("UNKWN"),
    DatumRule("OTHER"),
    DatumRule("NAD27", shift=(-8.0, 160.0, 176.0), a=6378206.4, b=6356583.8),
)

WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563


def _shift_to_wgs84(lon: Column, lat: Column, rule: DatumRule) -> tuple[Column, Column]:
    a, b = rule.a, rule.b
    e2 = 1.0 - (b * b) / (a * a)
    phi, lam = F.radians(lat), F.radians(lon)
    n = F.lit(a) / F.sqrt(F.lit(1.0) - F.lit(e2) * F.sin(phi) * F.sin(phi))
    x = n * F.cos(phi) * F.cos(lam) + F.lit(rule.shift[0])
    y = n * F.cos(phi) * F.sin(lam) + F.lit(rule.shift[1])
    z = n * F.lit(1.0 - e2) * F.sin(phi) + F.lit(rule.shift[2])
    a2 = WGS84_A
    b2 = a2 * (1.0 - WGS84_F)
    e2w = WGS84_F * (2.0 - WGS84_F)
    ep2 = (a2 * a2 - b2 * b2) / (b2 * b2)
    p = F.sqrt(x * x + y * y)
    theta = F.atan2(z * F.lit(a2), p * F.lit(b2))
    new_lat = F.atan2(
        z + F.lit(ep2 * b2) * F.pow(F.sin(theta), 3), p - F.lit(e2w * a2) * F.pow(F.cos(theta), 3)
    )
    return F.degrees(F.atan2(y, x)), F.degrees(new_lat)


def harmonize_datum(
    stations: DataFrame, rules: tuple[DatumRule, ...] = DEFAULT_DATUM_RULES, target: str = "WGS84",
    null_datum: str = "keep",
) -> DataFrame:
    """Express coordinates in ``target`` where the stated datum has a rule; relabel the datum.

    Datum names compare exactly. Other datums and null datums keep their coordinates and label
    (``null_datum="drop"`` removes rows with a null datum instead). One projection, no join.
    """
    if target not in ("WGS84", "NAD83"):
        raise ValueError("target datum must be WGS84 or NAD83")
    lon, lat, datum = F.col("lon"), F.col("lat"), F.col("datum")
    new_lon, new_lat, new_datum = lon, lat, datum
    for rule in reversed(rules):
        hit = datum == F.lit(rule.name)
        if rule.shift is not None:
            # A shift needs both coordinates; a lone one stays as it is stored.
            lo, la = (F.coalesce(new, old) for new, old in zip(_shift_to_wgs84(lon, lat, rule), (lon, lat), strict=True))
        else:
            lo, la = lon, lat
        new_lon = F.when(hit, lo).otherwise(new_lon)
        new_lat = F.when(hit, la).otherwise(new_lat)
        new_datum = F.when(hit, F.lit(target)).otherwise(new_datum)
    out = stations.withColumns({"lon": new_lon, "lat": new_lat, "datum": new_datum})
    if null_datum == "drop":
        out = out.where(F.col("datum").isNotNull())
    return out


def site_bbox(
    stations: DataFrame, by: str = "org_id", pad_deg: float = 0.005, rules: tuple[DatumRule, ...] = DEFAULT_DATUM_RULES
) -> DataFrame:
    """Padded WGS84 box per group of stations; rows without both coordinates or not in WGS84
    after harmonizing are left out."""
    h = harmonize_datum(stations, rules).where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull() & (F.col("datum") == "WGS84")
    )
    return h.groupBy(by).agg(
        (F.min("lon") - F.lit(pad_deg)).alias("xmin"), (F.min("lat") - F.lit(pad_deg)).alias("ymin"),
        (F.max("lon") + F.lit(pad_deg)).alias("xmax"), (F.max("lat") + F.lit(pad_deg)).alias("ymax"),
        F.count(F.lit(1)).alias("n_sites"),
    )


# ------------------------------------------------------------------ areas of interest


def aoi_polygons(vertices: DataFrame) -> DataFrame:
    """One closed ring per (aoi_id, ring): points ordered by seq, first point appended unless
    the last already equals it."""
    grouped = vertices.groupBy("aoi_id", "ring").agg(
        F.array_sort(F.collect_list(F.struct("seq", "lon", "lat"))).alias("__pts"),
        F.count(F.lit(1)).alias("n_points"),
    )
    pts = F.transform("__pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")))
    closed = F.when(
        F.element_at(pts, 1) == F.element_at(pts, -1), pts
    ).otherwise(F.concat(pts, F.array(F.element_at(pts, 1))))
    return grouped.select("aoi_id", "ring", closed.alias("vertices"), "n_points")


SHAPE_SCHEMA = T.StructType([
    T.StructField("aoi_id", T.StringType()),
    T.StructField("cx", T.DoubleType()), T.StructField("cy", T.DoubleType()), T.StructField("cz", T.DoubleType()),
    T.StructField("cap_rad", T.DoubleType()),
    T.StructField("rings", T.ArrayType(T.ArrayType(T.StructType(
        [T.StructField(f, T.DoubleType()) for f in ["ax", "ay", "az", "bx", "by", "bz", "nx", "ny", "nz"]]
    )))),
])


def _unit(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    lam, phi = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=-1)


def aoi_shapes(vertices: DataFrame) -> DataFrame:
    """Per area: rings (outline first, then holes) as arrays of great-circle edges, and a bounding
    cap (unit centre and angular radius) holding every vertex, hence every edge of an area smaller
    than a hemisphere.

    The vertex table is configuration of a fixed size, so the shapes are built with numpy on
    the driver and enter the plan as a small local table that joins broadcast.
    """
    rows = vertices.select("aoi_id", "ring", "seq", "lon", "lat").distinct().collect()
    by_ring: dict[tuple[str, int], list] = {}
    for r in rows:
        by_ring.setdefault((r["aoi_id"], r["ring"]), []).append((r["seq"], r["lon"], r["lat"]))
    shapes = []
    for aoi_id in sorted({k[0] for k in by_ring}):
        rings, points = [], []
        for ring in sorted(k[1] for k in by_ring if k[0] == aoi_id):
            pts = sorted(by_ring[(aoi_id, ring)])
            lonlat = np.array([(p[1], p[2]) for p in pts], dtype=float)
            if len(lonlat) and not np.array_equal(lonlat[0], lonlat[-1]):
                lonlat = np.vstack([lonlat, lonlat[:1]])
            u = _unit(lonlat[:, 0], lonlat[:, 1])
            a, b = u[:-1], u[1:]
            n = np.cross(a, b)
            rings.append([tuple(float(x) for x in np.concatenate([a[i], b[i], n[i]])) for i in range(len(a))])
            points.append(u)
        outline = points[0] if points else np.zeros((0, 3))
        centre = outline.sum(axis=0)
        norm = float(np.linalg.norm(centre))
        if norm == 0.0:
            continue
        centre = centre / norm
        every = np.vstack(points)
        cap = float(np.max(np.arctan2(np.linalg.norm(np.cross(every, centre), axis=1), every @ centre)))
        shapes.append((aoi_id, float(centre[0]), float(centre[1]), float(centre[2]), cap, rings))
    return vertices.sparkSession.createDataFrame(shapes, SHAPE_SCHEMA)


def cap_cells(shapes: DataFrame, pad_rad: float = 0.0, dx: float = 2.0, dy: float = 2.0) -> list[tuple[str, int, int]]:
    """(aoi_id, i, j) of every grid cell overlapping the bounding box of an area's cap widened
    by ``pad_rad``; i counts columns from -180, j rows from -90. Computed from the small shape
    table, so the result is bounded by the areas' size, not by the data."""
    nx, ny = _check_grid(dx, dy)
    out = set()
    for row in shapes.select("aoi_id", "cx", "cy", "cz", "cap_rad").collect():
        r = row["cap_rad"] + pad_rad
        lat_c = math.degrees(math.asin(max(-1.0, min(1.0, row["cz"]))))
        lon_c = math.degrees(math.atan2(row["cy"], row["cx"]))
        lat_lo, lat_hi = max(lat_c - math.degrees(r), -90.0), min(lat_c + math.degrees(r), 90.0)
        polar = lat_c + math.degrees(r) >= 90.0 or lat_c - math.degrees(r) <= -90.0 or r >= math.pi / 2
        if polar:
            lon_lo, lon_hi = -180.0, 180.0
        else:
            dlon = math.degrees(math.asin(min(math.sin(r) / math.cos(math.radians(lat_c)), 1.0)))
            lon_lo, lon_hi = lon_c - dlon, lon_c + dlon
        i_lo, i_hi = math.floor((lon_lo + 180.0) / dx), math.floor((lon_hi + 180.0) / dx)
        j_lo = min(math.floor((lat_lo + 90.0) / dy), ny - 1)
        j_hi = min(math.floor((lat_hi + 90.0) / dy), ny - 1)
        for i in range(i_lo, i_hi + 1):
            for j in range(j_lo, j_hi + 1):
                out.add((row["aoi_id"], i % nx, j))
    return sorted(out)


def cap_cell_table(spark: SparkSession, cells: list[tuple[str, int, int]], dx: float = 2.0, dy: float = 2.0) -> DataFrame:
    """The cap cells as a table of aoi_id, grid_id and the cell bounds."""
    nx, _ = _check_grid(dx, dy)
    rows = [
        (a, str(j * nx + i + 1), -180.0 + i * dx, -90.0 + j * dy, -180.0 + (i + 1) * dx, min(-90.0 + (j + 1) * dy, 90.0))
        for a, i, j in cells
    ]
    return spark.createDataFrame(rows, "aoi_id string, grid_id string, xmin double, ymin double, xmax double, ymax double")


def _point(lon: str = "lon", lat: str = "lat") -> geo.Vec:
    return geo.unit_vector(F.col(lon), F.col(lat))


# Widens caps by about a metre, so that rounding never loses a point on an area's farthest corner.
CAP_SLACK_RAD = 2e-7


def stations_near_shapes(points: DataFrame, shapes: DataFrame, buffer_m: float = 0.0) -> DataFrame:
    """Pairs of point rows and shapes whose cap (widened by the buffer) holds the point, with
    ``distance_m`` to the region (0 inside). Meets points and shapes on grid cells."""
    pad = buffer_m / geo.EARTH_RADIUS_M
    spark = points.sparkSession
    cells = cap_cell_table(spark, cap_cells(shapes, pad + CAP_SLACK_RAD)).select("aoi_id", F.col("grid_id").alias("__cell"))
    keyed = points.withColumn("__cell", cell_id("lon", "lat"))
    # Both small tables are built on the driver from configuration, so their size is known:
    # points meet the cells of each area's cap, then the area's shape, through broadcasts.
    p = _point()
    c = (F.col("cx"), F.col("cy"), F.col("cz"))
    joined = keyed.join(F.broadcast(cells), "__cell").join(F.broadcast(shapes), "aoi_id").where(
        geo.dot(p, c) >= F.cos(F.least(F.col("cap_rad") + F.lit(pad + CAP_SLACK_RAD), F.lit(math.pi)))
    )
    return joined.withColumn("distance_m", geo.distance_to_region_m(p, F.col("rings"))).drop(
        "__cell", "cx", "cy", "cz", "cap_rad", "rings"
    )


#: Outlines of more vertices than this are neither collected nor broadcast.
MOST_BROADCAST_VERTICES = 5_000


def stations_near_coasts(points: DataFrame, vertices: DataFrame, buffer_m: float = 0.0) -> DataFrame:
    """As :func:`stations_near_shapes`, but only pairs within the buffer, for outlines of any number of vertices."""
    pad = buffer_m / geo.EARTH_RADIUS_M
    frames = cut_lineage(area_index.area_frames(vertices, pad))
    if not frames.where(F.col("cap_rad") + pad >= area_index.WIDEST).isEmpty():
        raise ValueError("an area with so many vertices may reach 80 degrees from its middle at most")
    cells = cap_cell_table(points.sparkSession, cap_cells(frames, pad + CAP_SLACK_RAD)).select("aoi_id", F.col("grid_id").alias("__cell"))
    caps = frames.select("aoi_id", "cx", "cy", "cz", "cap_rad")
    near = points.withColumn("__cell", cell_id("lon", "lat")).join(F.broadcast(cells), "__cell").join(F.broadcast(caps), "aoi_id").where(
        geo.dot(_point(), (F.col("cx"), F.col("cy"), F.col("cz"))) >= F.cos(F.col("cap_rad") + F.lit(pad + CAP_SLACK_RAD)))
    return area_index.stations_near_outlines(near.select("aoi_id", *points.columns), vertices, frames, buffer_m)


def _harmonized_points(stations: DataFrame, rules=DEFAULT_DATUM_RULES) -> DataFrame:
    return harmonize_datum(stations, rules).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def sites_near_aoi(
    stations: DataFrame, vertices: DataFrame, aoi_id: str | None, buffer_m: float = 0.0,
    keep_distance: bool = True, require_input: bool = True,
) -> DataFrame:
    """Stations (datum-harmonized, with both coordinates) inside an area or within ``buffer_m``.

    ``aoi_id=None`` tests every area and keeps ``aoi_id``. Fails on an empty station input.
    """
    points = _harmonized_points(stations)
    if require_input and points.isEmpty():
        raise ValueError("no stations with coordinates to test against the area")
    verts = vertices if aoi_id is None else vertices.where(F.col("aoi_id") == F.lit(aoi_id))
    if verts.count() <= MOST_BROADCAST_VERTICES:
        pairs = stations_near_shapes(points, aoi_shapes(verts), buffer_m).where(F.col("distance_m") <= F.lit(float(buffer_m)))
    else:
        pairs = stations_near_coasts(points, verts, buffer_m)
    if not keep_distance:
        pairs = pairs.drop("distance_m")
    if aoi_id is not None:
        pairs = pairs.drop("aoi_id")
    return pairs


def sites_in_aoi(stations: DataFrame, vertices: DataFrame, aoi_id: str | None) -> DataFrame:
    """Stations whose WGS84 point lies inside the area on the sphere, boundary included."""
    return sites_near_aoi(stations, vertices, aoi_id, 0.0, keep_distance=False)


def cells_in_aoi(
    spark: SparkSession, vertices: DataFrame, aoi_id: str | None, buffer_m: float = 0.0,
    dx: float = 2.0, dy: float = 2.0,
) -> DataFrame:
    """Grid cells sharing at least one point with the area (or within ``buffer_m`` of it).

    Cells are spherical quadrilaterals with great-circle edges. A cell touches the area when a
    corner lies in the area, an area vertex lies in the cell, or two edges touch; with a buffer,
    also when a corner or vertex lies within the buffer of the other's boundary.
    """
    verts = vertices if aoi_id is None else vertices.where(F.col("aoi_id") == F.lit(aoi_id))
    shapes = aoi_shapes(verts)
    pad = buffer_m / geo.EARTH_RADIUS_M + math.radians(max(dx, dy)) * 1.5
    candidates = cap_cell_table(spark, cap_cells(shapes, pad, dx, dy), dx, dy)
    cells = candidates.join(F.broadcast(shapes), "aoi_id")
    corners = [("xmin", "ymin"), ("xmax", "ymin"), ("xmax", "ymax"), ("xmin", "ymax")]
    cu = [geo.unit_vector(F.col(x), F.col(y)) for x, y in corners]
    cell_edges = F.array(*[geo.edge_struct(cu[k], cu[(k + 1) % 4]) for k in range(4)])
    cells = cells.withColumn("__cell_edges", cell_edges)
    rings = F.col("rings")
    flat = F.flatten(rings)
    eps = F.lit(geo.BOUNDARY_EPS + buffer_m / geo.EARTH_RADIUS_M)
    corner_in = None
    for v in cu:
        t = geo.inside_rings(v, rings) | (geo.boundary_angle(v, rings) <= eps)
        corner_in = t if corner_in is None else corner_in | t
    # area vertices (edge starts) inside the cell, or within the buffer of its boundary
    cell_ring = F.array(F.col("__cell_edges"))
    centre = geo.unit_vector((F.col("xmin") + F.col("xmax")) / 2, (F.col("ymin") + F.col("ymax")) / 2)
    vertex_in = F.exists(flat, lambda e: (
        (geo.inside_rings(geo.fields(e, "a"), cell_ring) & (geo.dot(geo.fields(e, "a"), centre) > 0))
        | (geo.boundary_angle(geo.fields(e, "a"), cell_ring) <= eps)
    ))
    crossing = F.exists(F.col("__cell_edges"), lambda ce: F.exists(flat, lambda pe: geo.arcs_touch(ce, pe)))
    kept = cells.where(corner_in | vertex_in | crossing)
    cols = ["grid_id", "xmin", "ymin", "xmax", "ymax"] + (["aoi_id"] if aoi_id is None else [])
    return kept.select(*cols)


def relocations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stations of both lists whose stored coordinates or datum differ, with the distance moved in metres.

    Positions are compared in WGS84, so a mere relabelling moves nothing. The distance is null unless
    all four coordinates are valid.
    """

    def side(stations: DataFrame, name: str) -> DataFrame:
        stored = [F.col(c).alias(f"{c}_{name}") for c in ("lon", "lat", "datum")]
        both = harmonize_datum(stations.select("site_id", "lon", "lat", "datum", *stored))
        return both.withColumnsRenamed({"lon": f"x_{name}", "lat": f"y_{name}"}).drop("datum")

    moved = side(old, "old").join(side(new, "new"), "site_id")
    same, valid = F.lit(True), F.lit(True)
    for c in ("lon", "lat", "datum"):
        same = same & F.col(f"{c}_old").eqNullSafe(F.col(f"{c}_new"))
    for c, most in (("lon", 180.0), ("lat", 90.0)):
        valid = valid & F.col(f"{c}_old").between(-most, most) & F.col(f"{c}_new").between(-most, most)
    distance = geo.haversine_m(F.col("x_old"), F.col("y_old"), F.col("x_new"), F.col("y_new"))
    return moved.where(~same).select(
        "site_id", "lon_old", "lat_old", "datum_old", "lon_new", "lat_new", "datum_new", F.when(valid, distance).alias("distance_m")
    )
