"""Areas with very many vertices, such as coastlines: their edges by small cells.

Each area is projected from the sphere's centre onto the plane that touches it in its middle. Great-circle arcs are
straight lines there, so tests are planar and exact. A grid of about as many cells as edges covers the area. For each
cell it is known which edges touch it, and on which side of each ring its reference point lies. A station is
then tested against the edges of its own cell only: it lies on the reference point's side if the line between them meets an
even number of edges. Nothing is collected or broadcast but one row for each area.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquaspark.functions import geo
from aquaspark.operators.common import cut_lineage

#: Wider areas get too distorted in the projection: the angle from the middle to the farthest vertex or buffer.
WIDEST = math.radians(80)
#: Where a cell's reference point lies. Off the middle, so that it is hardly ever on an edge.
REF_X, REF_Y = 0.4871, 0.5113


def _scaled(v: geo.Vec, by: Column) -> geo.Vec:
    return (v[0] / by, v[1] / by, v[2] / by)


def _plane(p: geo.Vec) -> tuple[Column, Column]:
    """Where ``p`` lies on the plane of the row's area (``cx`` to ``cz``)."""
    c = (F.col("cx"), F.col("cy"), F.col("cz"))
    flat = F.sqrt(c[0] * c[0] + c[1] * c[1])
    # East and north at the middle; at a pole any two directions serve.
    polar = flat < 1e-12
    east = (F.when(polar, 1.0).otherwise(-c[1] / flat), F.when(polar, 0.0).otherwise(c[0] / flat), F.lit(0.0))
    north = geo.cross(c, east)
    depth = geo.dot(p, c)
    return geo.dot(p, east) / depth, geo.dot(p, north) / depth


def _cell(at: Column, low: str) -> Column:
    return F.floor((at - F.col(low)) / F.col("size")).cast("long")


def area_frames(vertices: DataFrame, buffer_rad: float) -> DataFrame:
    """Per area its middle, the angle to its farthest vertex, and the origin, cell size and margin of its grid."""
    points = vertices.select("aoi_id", "ring", "seq", "lon", "lat").distinct()
    u = geo.unit_vector(F.col("lon"), F.col("lat"))
    placed = points.select("aoi_id", "ring", *[x.alias(n) for n, x in zip(("ux", "uy", "uz"), u)])
    first = placed.groupBy("aoi_id").agg(F.min("ring").alias("ring"))
    sums = placed.join(first, ["aoi_id", "ring"]).groupBy("aoi_id").agg(*[F.sum(f"u{k}").alias(f"c{k}") for k in "xyz"])
    c = (F.col("cx"), F.col("cy"), F.col("cz"))
    middle = sums.where(geo.norm(c) > 0).select("aoi_id", *[x.alias(n) for n, x in zip(("cx", "cy", "cz"), _scaled(c, geo.norm(c)))])
    p = (F.col("ux"), F.col("uy"), F.col("uz"))
    x, y = _plane(p)
    seen = placed.join(middle, "aoi_id").withColumns({"x": x, "y": y, "angle": geo.angle_between(p, c)})
    box = seen.groupBy("aoi_id", "cx", "cy", "cz").agg(
        F.max("angle").alias("cap_rad"), F.min("x").alias("x_low"), F.max("x").alias("x_high"), F.min("y").alias("y_low"), F.max("y").alias("y_high"), F.count(F.lit(1)).alias("n"))
    wide, high = F.col("x_high") - F.col("x_low"), F.col("y_high") - F.col("y_low")
    # About as many cells as edges, and not many more for long thin areas.
    size = F.greatest(F.sqrt(wide * high / F.col("n")), F.greatest(wide, high) / (4 * F.sqrt("n")), F.lit(1e-9))
    # The projection stretches the margin, most at the rim.
    rim = F.cos(F.col("cap_rad") + F.lit(buffer_rad))
    margin = F.lit(buffer_rad + 2 * geo.BOUNDARY_EPS) / (rim * rim)
    return box.select("aoi_id", "cx", "cy", "cz", "cap_rad", (F.col("x_low") - margin).alias("x_low"), (F.col("y_low") - margin).alias("y_low"), size.alias("size"), margin.alias("margin"))


def _edges(vertices: DataFrame, frames: DataFrame) -> DataFrame:
    """The edges of each ring as arcs and on the plane."""
    u = geo.unit_vector(F.col("lon"), F.col("lat"))
    x, y = _plane(u)
    point = F.struct(*[v.alias(k) for k, v in zip("xyz", u)], x.alias("px"), y.alias("py"))
    points = vertices.select("aoi_id", "ring", "seq", "lon", "lat").distinct().join(frames, "aoi_id").withColumn("a", point)
    along = Window.partitionBy("aoi_id", "ring").orderBy("seq")
    ends = points.withColumn("b", F.coalesce(F.lead("a").over(along), F.first("a").over(along)))
    a, b = ((F.col(f"{e}.x"), F.col(f"{e}.y"), F.col(f"{e}.z")) for e in "ab")
    return ends.select(*frames.columns, "ring", geo.edge_struct(a, b).alias("arc"), *[F.col(f"{e}.{p}").alias(f"{e}{p[1]}") for e in "ab" for p in ("px", "py")])


def _span(low: Column, high: Column) -> Column:
    return F.explode(F.sequence(low, F.greatest(low, high)))


def index_areas(vertices: DataFrame, frames: DataFrame) -> DataFrame:
    """Per area and cell the rings that matter there: ``side`` of the reference point (1 inside) and the edges that touch the cell."""
    edges = cut_lineage(_edges(vertices, frames))
    low = lambda c: F.least(f"a{c}", f"b{c}")
    high = lambda c: F.greatest(f"a{c}", f"b{c}")
    margin = F.col("margin")
    edge = F.struct("arc", "ax", "ay", "bx", "by")
    touching = (
        edges.withColumn("i", _span(_cell(low("x") - margin, "x_low"), _cell(high("x") + margin, "x_low")))
        .withColumn("j", _span(_cell(low("y") - margin, "y_low"), _cell(high("y") + margin, "y_low")))
        .groupBy("aoi_id", "ring", "i", "j").agg(F.collect_list(edge).alias("edges"))
    )
    # A reference point is inside a ring if an odd number of edges cross the line from it to the left.
    line = F.col("y_low") + (F.col("j") + REF_Y) * F.col("size")
    met = edges.withColumn("j", _span(_cell(low("y"), "y_low"), _cell(high("y"), "y_low"))).where((F.col("ay") <= line) != (F.col("by") <= line))
    where = F.col("ax") + (line - F.col("ay")) * (F.col("bx") - F.col("ax")) / (F.col("by") - F.col("ay"))
    turns = met.select("aoi_id", "ring", "j", (F.floor((where - F.col("x_low")) / F.col("size") - REF_X) + 1).cast("long").alias("i")).groupBy("aoi_id", "ring", "j", "i").agg(F.count(F.lit(1)).alias("n"))
    # From one turn to the next all cells of a row are on the same side.
    row = Window.partitionBy("aoi_id", "ring", "j").orderBy("i")
    runs = turns.withColumns({"side": F.sum("n").over(row) % 2, "last": F.lead("i").over(row) - 1}).where("side = 1 and last >= i")
    inside = runs.select("aoi_id", "ring", "j", _span(F.col("i"), F.col("last")).alias("i"), "side")
    rings = inside.join(touching, ["aoi_id", "ring", "i", "j"], "full").select(
        "aoi_id", "i", "j", F.struct("ring", F.coalesce("side", F.lit(0)).alias("side"), F.coalesce("edges", F.array()).alias("edges")).alias("r"))
    return rings.groupBy("aoi_id", "i", "j").agg(F.array_sort(F.collect_list("r"), lambda a, b: a["ring"] - b["ring"]).alias("rings"))


def _turned(a: tuple, b: tuple, p: tuple) -> Column:
    """Whether p lies to the left of the line from a to b."""
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) > 0


def stations_near_outlines(candidates: DataFrame, vertices: DataFrame, frames: DataFrame, buffer_m: float) -> DataFrame:
    """Of the pairs of points and areas ``candidates`` (``aoi_id``, ``lon``, ``lat``) those in or within ``buffer_m`` of the area, with ``distance_m``."""
    p = geo.unit_vector(F.col("lon"), F.col("lat"))
    x, y = _plane(p)
    # Only points near the area's cap come here, so none is behind the plane.
    placed = candidates.join(frames, "aoi_id").withColumns({"__x": x, "__y": y})
    placed = placed.withColumns({"i": _cell(F.col("__x"), "x_low"), "j": _cell(F.col("__y"), "y_low")})
    own = (F.col("__x"), F.col("__y"))
    ref = (F.col("x_low") + (F.col("i") + REF_X) * F.col("size"), F.col("y_low") + (F.col("j") + REF_Y) * F.col("size"))

    def crosses(e: Column) -> Column:
        a, b = (e["ax"], e["ay"]), (e["bx"], e["by"])
        return (_turned(own, ref, a) != _turned(own, ref, b)) & (_turned(a, b, own) != _turned(a, b, ref))

    within = lambda r: (r["side"] + F.size(F.filter(r["edges"], crosses))) % 2 == 1
    nearest = F.array_min(F.flatten(F.transform("rings", lambda r: F.transform(r["edges"], lambda e: geo.point_arc_angle(p, e["arc"])))))
    found = placed.join(index_areas(vertices, frames), ["aoi_id", "i", "j"]).join(vertices.groupBy("aoi_id").agg(F.min("ring").alias("__first")), "aoi_id")
    inside = F.exists("rings", lambda r: (r["ring"] == F.col("__first")) & within(r)) & ~F.exists("rings", lambda r: (r["ring"] != F.col("__first")) & within(r))
    angle = F.coalesce(nearest, F.lit(math.inf))
    distance = F.when(inside | (angle <= geo.BOUNDARY_EPS), F.lit(0.0)).otherwise(angle * geo.EARTH_RADIUS_M)
    return found.withColumn("distance_m", distance).where(F.col("distance_m") <= F.lit(float(buffer_m))).select(*candidates.columns, "distance_m")
