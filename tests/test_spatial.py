"""Spatial jobs against independent brute-force geometry in numpy.

Containment is checked in a gnomonic projection centred on the area, where great-circle arcs
are straight lines, so a planar crossing test decides it. Distances are checked against points
sampled densely along each arc.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquaspark.operators import spatial
from aquaspark.plans import jobs
from aquaspark.sources.tables import read_table

R = 6371010.0


def unit(lon, lat):
    lon, lat = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1)


def rings_of(spark, base, aoi_id):
    rows = spatial.aoi_polygons(read_table(spark, base, "aoi_vertices")).where(F.col("aoi_id") == aoi_id).collect()
    return {r["ring"]: np.array([[p["lon"], p["lat"]] for p in r["vertices"]]) for r in rows}


def gnomonic(points, centre):
    c = centre / np.linalg.norm(centre)
    e1 = np.cross([0.0, 0.0, 1.0], c)
    e1 /= np.linalg.norm(e1)
    e2 = np.cross(c, e1)
    d = points @ c
    return np.stack([(points @ e1) / d, (points @ e2) / d], axis=-1)


def inside_ring(p2, ring2):
    x, y = p2
    inside = False
    for (x1, y1), (x2, y2) in zip(ring2[:-1], ring2[1:]):
        if (y1 > y) != (y2 > y):
            xc = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            if xc > x:
                inside = not inside
    return inside


def arc_distance_m(p, a, b, samples=4000):
    t = np.linspace(0.0, 1.0, samples)[:, None]
    omega = math.acos(np.clip(a @ b, -1, 1))
    if omega < 1e-12:
        pts = a[None, :]
    else:
        pts = (np.sin((1 - t) * omega) * a + np.sin(t * omega) * b) / math.sin(omega)
    return float(np.min(np.arccos(np.clip(pts @ p, -1, 1)))) * R


def brute(spark, base, aoi_id):
    rings = rings_of(spark, base, aoi_id)
    outer = unit(rings[0][:, 0], rings[0][:, 1])
    centre = outer.sum(axis=0)
    planar = {k: gnomonic(unit(v[:, 0], v[:, 1]), centre) for k, v in rings.items()}
    st = spatial.harmonize_datum(read_table(spark, base, "wq_stations")).where("lon is not null and lat is not null")
    out = {}
    for r in st.select("site_id", "lon", "lat").collect():
        p = unit(r["lon"], r["lat"])
        if p @ centre <= 0:
            out[r["site_id"]] = (False, float("inf"))
            continue
        p2 = gnomonic(p[None, :], centre)[0]
        inside = inside_ring(p2, planar[0]) and not any(inside_ring(p2, planar[k]) for k in planar if k != 0)
        dist = 0.0
        if not inside:
            dist = min(
                arc_distance_m(p, u[i], u[i + 1])
                for v in rings.values() for u in [unit(v[:, 0], v[:, 1])] for i in range(len(v) - 1)
            )
        out[r["site_id"]] = (inside, dist)
    return out


@pytest.mark.parametrize("aoi_id", ["aoi_piedmont", "aoi_sound", "aoi_islands"])
def test_sites_in_aoi_match_planar_test_in_gnomonic_projection(spark, base, aoi_id):
    expected = {k for k, (inside, _) in brute(spark, base, aoi_id).items() if inside}
    st = read_table(spark, base, "wq_stations").select("site_id", "lon", "lat", "datum")
    got = {r["site_id"] for r in spatial.sites_in_aoi(st, read_table(spark, base, "aoi_vertices"), aoi_id).collect()}
    assert got == expected
    assert expected, "the area should hold stations"


def test_sites_near_aoi_distances(spark, base):
    truth = brute(spark, base, "aoi_piedmont")
    got = {r["site_id"]: r["distance_m"] for r in jobs.sites_near_aoi(spark, base).collect()}
    for site, (inside, dist) in truth.items():
        if inside:
            assert got.get(site) == 0.0
        elif dist < 4990:
            assert got[site] == pytest.approx(dist, abs=2.0)
        elif dist > 5010:
            assert site not in got


def test_larger_buffer_never_loses_a_site(spark, base):
    st = read_table(spark, base, "wq_stations").select("site_id", "lon", "lat", "datum")
    v = read_table(spark, base, "aoi_vertices")
    small = {r[0] for r in spatial.sites_near_aoi(st, v, "aoi_sound", 1000.0).select("site_id").collect()}
    large = {r[0] for r in spatial.sites_near_aoi(st, v, "aoi_sound", 20000.0).select("site_id").collect()}
    assert small <= large


def test_sites_in_aoi_fails_on_empty_input(spark, base):
    st = read_table(spark, base, "wq_stations").select("site_id", "lon", "lat", "datum").limit(0)
    with pytest.raises(ValueError):
        spatial.sites_in_aoi(st, read_table(spark, base, "aoi_vertices"), "aoi_piedmont")


def test_nad27_shift_matches_the_published_example(spark):
    # A made-up station in NAD27.
    df = spark.createDataFrame([("S1", -76.0, 40.5, "NAD27"), ("S2", 1.0, 2.0, "nad83"), ("S3", None, 2.0, "NAD27")],
                               "site_id string, lon double, lat double, datum string")
    out = {r["site_id"]: r for r in spatial.harmonize_datum(df).collect()}
    assert out["S1"]["lon"] == pytest.approx(-75.999635, abs=2e-5)
    assert out["S1"]["lat"] == pytest.approx(40.500009, abs=2e-5)
    assert out["S1"]["datum"] == "WGS84"
    assert (out["S2"]["lon"], out["S2"]["datum"]) == (1.0, "nad83")
    assert out["S3"]["lon"] is None


def test_cells_in_aoi_cover_every_inside_point(spark, base):
    """Every cell holding a point of the area (sampled on a fine lattice) is reported, and every
    reported cell lies within reach of the area."""
    cells = {r["grid_id"]: r for r in jobs.cells_in_aoi(spark, base).collect()}
    rings = rings_of(spark, base, "aoi_piedmont")
    outer = unit(rings[0][:, 0], rings[0][:, 1])
    centre = outer.sum(axis=0)
    planar = gnomonic(outer, centre)
    lons = np.linspace(rings[0][:, 0].min() - 1, rings[0][:, 0].max() + 1, 120)
    lats = np.linspace(rings[0][:, 1].min() - 1, rings[0][:, 1].max() + 1, 120)
    needed = set()
    for lo in lons:
        for la in lats:
            p2 = gnomonic(unit(lo, la)[None, :], centre)[0]
            if inside_ring(p2, planar):
                i = min(int(math.floor((lo + 180) / 2)), 179)
                j = min(int(math.floor((la + 90) / 2)), 89)
                needed.add(str(j * 180 + i + 1))
    assert needed <= set(cells)
    for c in cells.values():
        assert c["xmin"] <= rings[0][:, 0].max() + 2 and c["xmax"] >= rings[0][:, 0].min() - 2


def test_assign_cells_edges(spark):
    df = spark.createDataFrame(
        [("a", -180.0, -90.0), ("b", 180.0, 90.0), ("c", 0.0, 0.0), ("d", 181.0, 0.0), ("e", None, 1.0), ("f", -0.5, 1.99)],
        "site_id string, lon double, lat double",
    )
    got = {r["site_id"]: r["grid_id"] for r in spatial.assign_cells(df).collect()}
    assert got == {"a": "1", "b": "16200", "c": str(45 * 180 + 90 + 1), "d": None, "e": None, "f": str(45 * 180 + 89 + 1)}
