"""The nearest of many points on the sphere, at any distance, without comparing all pairs.

Points are unit vectors, sorted into cubes of several sizes, each an eighth of the side of the one before. The search
starts from the largest cubes and goes down: of the cubes that a location still considers, one point each is measured, and cubes that
must lie further away than the nearest such point are dropped. So a location meets only the few cubes around its nearest
points, however far these are and however many points there are elsewhere. Equal locations are searched for once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquaspark.functions import geo
from aquaspark.operators.common import cut_lineage
from aquaspark.operators.spatial import harmonize_datum

#: Cubes along an axis on each level: sides of about 3200, 400, 50 and 6 km.
LEVELS = (4, 32, 256, 2048)
#: Points so close to the smallest distance count as equally near.
TIE_M = 1.0
_PLACE = ["x", "y", "z"]


def site_positions(stations: DataFrame) -> DataFrame:
    """``site_id, x, y, z`` of the stations with usable WGS84 coordinates; (0, 0) stands for unknown. A repeated id has one position."""
    known = F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90) & ~((F.col("lon") == 0) & (F.col("lat") == 0))
    placed = harmonize_datum(stations).where(known).groupBy("site_id").agg(F.min(F.struct("lon", "lat")).alias("p"))
    return placed.select("site_id", *[c.alias(n) for c, n in zip(geo.unit_vector(F.col("p.lon"), F.col("p.lat")), _PLACE, strict=True)])


def _cube(level: int) -> Column:
    """The cube that holds ``x, y, z``; the last one of an axis includes its end."""
    n = LEVELS[level]
    return F.struct(*[F.least(F.floor((F.col(c) + 1) / 2 * n), F.lit(n - 1)).alias(c) for c in _PLACE])


def _vector(column: str) -> geo.Vec:
    return tuple(F.col(f"{column}.{c}") for c in _PLACE)


def nearest_points(wanted: DataFrame, points: DataFrame) -> DataFrame:
    """``site_id, nearest_site_id, distance_m`` for every row of ``wanted``; both tables as from :func:`site_positions`.

    Of points within ``TIE_M`` of the smallest distance, the one with the smallest id. Both are null if there are no points.
    """
    at = F.struct(*_PLACE)
    # Where several points share a location, the smallest id stands for them.
    places = cut_lineage(points.groupBy(at.alias("at"), *_PLACE).agg(F.min("site_id").alias("id")).withColumns({f"c{k}": _cube(k) for k in range(len(LEVELS))}))
    left = wanted.select(at.alias("q")).distinct()
    for level in range(len(LEVELS)):
        inside = [F.col(f"c{level - 1}").alias("cube")] if level else []
        cubes = places.groupBy(*inside, F.col(f"c{level}").alias("part")).agg(F.min("at").alias("at"))
        if level:
            met = left.join(cubes, "cube")
        else:
            # At most 64 cubes, whatever the number of points.
            top = cubes.agg(F.collect_list(F.struct("part", "at")).alias("top"))
            met = left.join(F.broadcast(top)).select("q", F.inline("top"))
        gap = F.sqrt(sum((a - b) * (a - b) for a, b in zip(_vector("q"), _vector("at"), strict=True)))
        # No point of a cube is further from its measured one than the cube's diagonal.
        reach = F.lit(math.sqrt(3) * 2 / LEVELS[level] + 2 * TIE_M / geo.EARTH_RADIUS_M)
        met = met.withColumn("gap", gap).withColumn("least", F.min("gap").over(Window.partitionBy("q")))
        left = cut_lineage(met.where(F.col("gap") - reach <= F.col("least")).select("q", F.col("part").alias("cube")))
    last = places.select(F.col(f"c{len(LEVELS) - 1}").alias("cube"), "at", "id")
    measured = left.join(last, "cube").select("q", "id", (geo.angle_between(_vector("q"), _vector("at")) * geo.EARTH_RADIUS_M).alias("m"))
    measured = measured.withColumn("distance_m", F.min("m").over(Window.partitionBy("q")))
    found = measured.where(F.col("m") <= F.col("distance_m") + TIE_M).groupBy("q").agg(F.min("id").alias("nearest_site_id"), F.first("distance_m").alias("distance_m"))
    return wanted.select("site_id", at.alias("q")).join(found, "q", "left").select("site_id", "nearest_site_id", "distance_m")
