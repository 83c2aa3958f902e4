"""Areas with very many vertices give the same stations as plain tests of every edge."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquaspark.operators import spatial
from tests.oracle import rows_of, spark_rows


@pytest.mark.parametrize("buffer_m", [0.0, 25_000.0])
def test_indexed_areas_equal_broadcast_ones(spark, base, buffer_m):
    """All areas of the sample: with holes, and across the 180th meridian."""
    vertices = spark.read.parquet(f"{base}/aoi_vertices.parquet")
    corners = vertices.select(F.concat(F.lit("v"), "aoi_id", "ring", "seq").alias("site_id"), "lon", "lat")
    rng = np.random.default_rng(2)
    near = [(f"r{k}-{i}", float(lon), float(lat)) for k, r in enumerate(corners.collect())
            for i, (lon, lat) in enumerate(zip((r.lon + rng.normal(0, 1.5, 200) + 180) % 360 - 180, np.clip(r.lat + rng.normal(0, 1, 200), -90, 90)))]
    points = corners.union(spark.createDataFrame(near, "site_id string, lon double, lat double"))
    plain = spatial.stations_near_shapes(points, spatial.aoi_shapes(vertices), buffer_m).where(F.col("distance_m") <= buffer_m)
    indexed = spatial.stations_near_coasts(points, vertices, buffer_m)
    columns = ["aoi_id", "site_id", "distance_m"]
    assert rows_of(spark_rows(indexed.select(*columns))) == rows_of(spark_rows(plain.select(*columns)))
    assert plain.count() > 500


def test_a_coast_of_100_000_vertices(spark):
    rng = np.random.default_rng(3)
    n = 100_000
    turn = np.linspace(0, 2 * np.pi, n, endpoint=False)
    radius = 12 + sum(a * np.sin(k * turn + rng.uniform(0, 6)) for k, a in ((3, 2.0), (17, 0.8), (160, 0.3), (4000, 0.05)))
    # Drawn on the plane that touches the sphere at 20 degrees west, 0 north, where arcs are straight lines.
    to_plane = np.radians(radius)
    x, y = to_plane * np.cos(turn), to_plane * np.sin(turn)
    lonlat = lambda x, y: (-20 + np.degrees(np.arctan(x)), np.degrees(np.arctan2(y, np.hypot(1, x))))
    lon, lat = lonlat(x, y)
    vertices = spark.createDataFrame([("coast", 0, k, float(a), float(b)) for k, (a, b) in enumerate(zip(lon, lat))], "aoi_id string, ring int, seq int, lon double, lat double")

    # Near the shore, where it matters.
    at = rng.integers(0, n, 3000)
    px, py = x[at] * rng.normal(1, 0.02, 3000), y[at] * rng.normal(1, 0.02, 3000)
    x2, y2 = np.roll(x, -1), np.roll(y, -1)
    inside = [bool(np.count_nonzero(((y > b) != (y2 > b)) & (x + (b - y) * (x2 - x) / np.where(y2 == y, 1, y2 - y) > a)) % 2) for a, b in zip(px, py)]
    plon, plat = lonlat(px, py)
    stations = spark.createDataFrame([(str(k), float(a), float(b), "WGS84") for k, (a, b) in enumerate(zip(plon, plat))], "site_id string, lon double, lat double, datum string")
    got = {int(r.site_id) for r in spatial.sites_in_aoi(stations, vertices, "coast").collect()}
    assert got == {k for k, there in enumerate(inside) if there}
    assert 500 < len(got) < 2500
