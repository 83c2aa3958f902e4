"""Requests other than the default one, tables stored as folders, and points on the edges of areas."""

import os
from dataclasses import replace

from pyspark.sql import functions as F

from aquaspark.operators.spatial import harmonize_datum, relocations, sites_near_aoi
from aquaspark.plans import download, jobs
from aquaspark.plans.request import DEFAULT_REQUEST
from aquaspark.streaming import jobs as streaming


def as_folders(spark, base, tmp_path):
    """The tables of ``base``, with the results as a folder of several part files."""
    for name in os.listdir(base):
        if name != "wq_results.parquet":
            os.symlink(f"{base}/{name}", tmp_path / name)
    spark.read.parquet(f"{base}/wq_results.parquet").repartition(3).write.parquet(str(tmp_path / "wq_results.parquet"))
    return str(tmp_path)


def test_streams_read_tables_stored_as_folders(spark, base, tmp_path):
    folder = as_folders(spark, base, tmp_path)
    results = spark.read.parquet(f"{base}/wq_results.parquet")
    got = streaming.stream_results_ingest(spark, folder)
    assert got.count() == results.count() and got.exceptAll(results).isEmpty()


def test_reruns_with_other_requests_reconcile(spark, base, tmp_path):
    wide = replace(DEFAULT_REQUEST, start_date="1985-01-01", end_date="2024-12-31")
    for request in (wide, DEFAULT_REQUEST):
        run = download.run_request(spark, base, request, str(tmp_path / "out"))
        expected = run.inventory.agg(F.sum("result_count")).first()[0]
        assert run.records.count() == expected > 0
        assert run.reconciliation.where("status != 'match'").isEmpty()


SQUARE = [(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0)]


def ring(number, points):
    return [("square", number, k, float(x), float(y)) for k, (x, y) in enumerate(points)]


def test_corners_are_inside_and_overlapping_holes_are_not(spark):
    holes = ring(1, [(0.5, 0.5), (0.5, 1.2), (1.2, 1.2), (1.2, 0.5)]) + ring(2, [(0.8, 0.8), (0.8, 1.5), (1.5, 1.5), (1.5, 0.8)])
    vertices = spark.createDataFrame(ring(0, SQUARE) + holes, "aoi_id string, ring int, seq int, lon double, lat double")
    points = {f"corner{k}": p for k, p in enumerate(SQUARE)} | {"both holes": (1.0, 1.0), "one hole": (0.6, 0.6), "between": (1.8, 0.3), "outside": (2.1, 1.0)}
    template = spark.createDataFrame([(k, "org", *p, "WGS84") for k, p in points.items()], "site_id string, org_id string, lon double, lat double, datum string")
    got = {r.site_id for r in sites_near_aoi(template, vertices, "square").collect()}
    assert got == {"corner0", "corner1", "corner2", "corner3", "between"}


def test_a_lone_coordinate_stays_as_stored(spark):
    rows = spark.createDataFrame([("a", -90.0, None, "NAD27"), ("b", None, 40.0, "NAD27")], "site_id string, lon double, lat double, datum string")
    assert {tuple(r) for r in harmonize_datum(rows).select("lon", "lat").collect()} == {(-90.0, None), (None, 40.0)}


def test_quarantine_without_bad_rows(spark, base, tmp_path):
    good = spark.read.parquet(f"{base}/wq_results.parquet").where("characteristic is not null and start_date = '2015-06-01'")
    good.write.parquet(str(tmp_path / "wq_results.parquet"))
    assert jobs.quarantine_invalid_rows(spark, str(tmp_path)).count() == 0


def test_requests_without_an_area_find_sites_without_coordinates(spark, base, tmp_path):
    run = download.run_request(spark, base, download.WATERSHED_REQUEST, str(tmp_path / "out"))
    wanted = download.request_filter_by_watershed(spark, base).join(
        spark.createDataFrame([(n,) for n in download.valid_request_names(spark, base)], "characteristic string"), "characteristic", "left_semi")
    assert run.records.count() == wanted.count() > 0
    pairs = run.plan.select("site_id", "characteristic")
    assert pairs.count() == pairs.distinct().count() == wanted.select("site_id", "characteristic").distinct().count()
    assert run.plan.where("download_grp is null").isEmpty()
    # A second try finds nothing to do.
    again = download.resume_extract(spark, base, str(tmp_path / "out"), run.plan, download.WATERSHED_REQUEST)
    assert again.where("resumed").isEmpty() and again.count() == wanted.count()


def test_moves_between_station_lists(spark):
    schema = "site_id string, lon double, lat double, datum string"
    old = spark.createDataFrame([("still", 1.0, 1.0, "WGS84"), ("relabelled", 1.0, 1.0, "NAD83"), ("across", 179.5, 0.0, "WGS84"),
                                 ("lost", 5.0, 5.0, None), ("gone", 0.0, 0.0, None)], schema)
    new = spark.createDataFrame([("still", 1.0, 1.0, "WGS84"), ("relabelled", 1.0, 1.0, "WGS84"), ("across", -179.5, 0.0, "WGS84"),
                                 ("lost", None, 5.0, None), ("new", 0.0, 0.0, None)], schema)
    got = {r.site_id: r.distance_m for r in relocations(old, new).collect()}
    assert set(got) == {"relabelled", "across", "lost"} and got["lost"] is None
    assert abs(got["relabelled"]) < 1e-6 and abs(got["across"] - 6371010 * 3.141592653589793 / 180) < 0.01
