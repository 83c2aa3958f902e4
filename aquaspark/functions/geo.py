"""Spherical geometry as column expressions.

Points are unit vectors; edges are great-circle arcs between vertices. Everything here builds
Spark ``Column`` arithmetic (``sin``, ``atan2``, higher-order ``aggregate``/``exists``), so the
tests run inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used for all distances, in metres.
EARTH_RADIUS_M = 6371010.0

# Points closer than this to a boundary (in radians, about 6 mm) count as on it.
BOUNDARY_EPS = 1e-9

Vec = tuple[Column, Column, Column]


def unit_vector(lon_deg: Column, lat_deg: Column) -> Vec:
    lam, phi = F.radians(lon_deg), F.radians(lat_deg)
    return (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))


def dot(u: Vec, v: Vec) -> Column:
    return u[0] * v[0] + u[1] * v[1] + u[2] * v[2]


def cross(u: Vec, v: Vec) -> Vec:
    return (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0])


def norm(u: Vec) -> Column:
    return F.sqrt(dot(u, u))


def angle_between(u: Vec, v: Vec) -> Column:
    """Central angle between two unit vectors, stable for tiny and large angles."""
    return F.atan2(norm(cross(u, v)), dot(u, v))


def fields(s: Column, prefix: str) -> Vec:
    return (s[f"{prefix}x"], s[f"{prefix}y"], s[f"{prefix}z"])


def edge_struct(a: Vec, b: Vec) -> Column:
    """An arc a→b with its endpoints and (unnormalized) pole n = a × b."""
    n = cross(a, b)
    return F.struct(
        a[0].alias("ax"), a[1].alias("ay"), a[2].alias("az"),
        b[0].alias("bx"), b[1].alias("by"), b[2].alias("bz"),
        n[0].alias("nx"), n[1].alias("ny"), n[2].alias("nz"),
    )


def edge_turn(p: Vec, e: Column) -> Column:
    """Signed angle the arc subtends as seen from p; summed over a ring it is ±2π around
    points enclosed by the ring (on p's side) and 0 otherwise."""
    a, b, n = fields(e, "a"), fields(e, "b"), fields(e, "n")
    return F.atan2(dot(p, n), dot(a, b) - dot(a, p) * dot(b, p))


def point_arc_angle(p: Vec, e: Column) -> Column:
    """Smallest central angle from p to the arc: cross-track when the foot lies on the arc,
    else the nearer endpoint."""
    a, b, n = fields(e, "a"), fields(e, "b"), fields(e, "n")
    nn = norm(n)
    within = (dot(cross(a, p), n) >= 0) & (dot(cross(p, b), n) >= 0)
    cross_track = F.abs(F.asin(F.least(F.greatest(dot(p, n) / nn, F.lit(-1.0)), F.lit(1.0))))
    ends = F.least(angle_between(p, a), angle_between(p, b))
    return F.when((nn > F.lit(1e-15)) & within, F.least(cross_track, ends)).otherwise(ends)


def arcs_touch(e: Column, f: Column) -> Column:
    """True when two short arcs intersect or touch."""
    a, b, n1 = fields(e, "a"), fields(e, "b"), fields(e, "n")
    c, d, n2 = fields(f, "a"), fields(f, "b"), fields(f, "n")
    ab = (a[0] + b[0], a[1] + b[1], a[2] + b[2])
    cd = (c[0] + d[0], c[1] + d[1], c[2] + d[2])
    return (
        (norm(n1) > F.lit(1e-15)) & (norm(n2) > F.lit(1e-15))
        & (dot(n1, c) * dot(n1, d) <= 0) & (dot(n2, a) * dot(n2, b) <= 0) & (dot(ab, cd) > 0)
    )


def ring_winding(p: Vec, ring: Column) -> Column:
    return F.aggregate(ring, F.lit(0.0), lambda acc, e: acc + edge_turn(p, e))


def inside_rings(p: Vec, rings: Column) -> Column:
    """Inside the outline (the first ring) and in none of the holes, which may overlap, of a region
    smaller than a hemisphere.

    The caller must keep p within the region's bounding cap, which rules out the antipodal
    points that the winding test alone would also accept.
    """
    def encloses(ring: Column) -> Column:
        return F.abs(ring_winding(p, ring)) > F.lit(math.pi)

    return encloses(F.get(rings, F.lit(0))) & ~F.exists(F.slice(rings, 2, F.greatest(F.size(rings), F.lit(1))), encloses)


def boundary_angle(p: Vec, rings: Column) -> Column:
    """Smallest central angle from p to any edge of any ring."""
    return F.array_min(F.transform(F.flatten(rings), lambda e: point_arc_angle(p, e)))


def distance_to_region_m(p: Vec, rings: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """0 inside the region (boundary included), else the great-circle distance to its boundary."""
    angle = boundary_angle(p, rings)
    return F.when(inside_rings(p, rings) | (angle <= F.lit(BOUNDARY_EPS)), F.lit(0.0)).otherwise(
        angle * F.lit(radius_m)
    )


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    return angle_between(unit_vector(lon1, lat1), unit_vector(lon2, lat2)) * F.lit(radius_m)
