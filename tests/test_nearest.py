"""The nearest point at any distance, against all pairs."""

import numpy as np
import pytest

from aquaspark.functions.geo import EARTH_RADIUS_M
from aquaspark.operators.harmonize import harmonize
from aquaspark.operators.nearest import nearest_points, site_positions
from aquaspark.operators.stats import discharge_rows, usable
from aquaspark.plans import analysis, inputs


def _all_pairs(wanted, points):
    """``{site: (nearest, metres)}`` by the haversine formula."""
    out = {}
    for site, lon, lat in wanted:
        metres = []
        for other, lon2, lat2 in points:
            a, b, c, d = np.radians([lon, lat, lon2, lat2])
            h = np.sin((d - b) / 2) ** 2 + np.cos(b) * np.cos(d) * np.sin((c - a) / 2) ** 2
            metres.append((2 * EARTH_RADIUS_M * np.arcsin(min(1.0, np.sqrt(h))), other))
        least = min(metres)[0] if metres else None
        out[site] = (min(o for m, o in metres if m <= least + 1), least) if metres else (None, None)
    return out


def _stations(spark, rows):
    return spark.createDataFrame([(s, x, y, "WGS84") for s, x, y in rows], "site_id string, lon double, lat double, datum string")


def _check(rows, expected):
    got = {r.site_id: (r.nearest_site_id, r.distance_m) for r in rows.collect()}
    assert {s: n for s, (n, _) in got.items()} == {s: n for s, (n, _) in expected.items()}
    assert all(m == pytest.approx(expected[s][1], abs=0.01) for s, (_, m) in got.items())


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(5)
    wanted = [(f"q{k}", float(x), float(y)) for k, (x, y) in enumerate(zip(rng.uniform(-180, 180, 60), rng.uniform(-90, 90, 60)))]
    wanted += [("east", 179.999, 10.0), ("pole", 12.0, 90.0), ("twin1", 50.0, 8.0), ("twin2", 50.0, 8.0)]
    points = [(f"p{k:03}", float(x), float(y)) for k, (x, y) in enumerate(zip(rng.normal(-95, 4, 150), rng.normal(40, 3, 150)))]
    # Across the 180th meridian, and three at one place.
    points += [("west", -179.999, 10.0), ("c", 50.1, 8.0), ("b", 50.1, 8.0), ("d", 50.1000001, 8.0)]
    _check(nearest_points(site_positions(_stations(spark, wanted)), site_positions(_stations(spark, points))), _all_pairs(wanted, points))


def test_without_points_and_positions(spark):
    odd = _stations(spark, [("zero", 0.0, 0.0), ("null", None, 4.0), ("far", 200.0, 4.0), ("kept", 0.0, 4.0)])
    rows = nearest_points(site_positions(odd), site_positions(odd.limit(0))).collect()
    assert [tuple(r) for r in rows] == [("kept", None, None)]


def test_sites_of_the_results(spark, base):
    table = harmonize(inputs.all_results(spark, base), inputs.crosswalk(spark, base), ["nitrate"])
    nitrate = {r[0] for r in usable(table).where("parameter = 'nitrate'").select("site_id").distinct().collect()}
    flow = {r[0] for r in discharge_rows(table).select("site_id").distinct().collect()}
    places = {r.site_id: np.array([r.x, r.y, r.z]) for r in site_positions(inputs.stations(spark, base)).collect()}
    lon_lat = {s: (float(np.degrees(np.arctan2(v[1], v[0]))), float(np.degrees(np.arcsin(v[2])))) for s, v in places.items()}
    wanted = [(s, *lon_lat[s]) for s in (nitrate - flow) & set(places)]
    points = [(s, *lon_lat[s]) for s in flow & set(places)]
    assert wanted and points
    _check(analysis.nearest_discharge_site(spark, base), _all_pairs(wanted, points))
