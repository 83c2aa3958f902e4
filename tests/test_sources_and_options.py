"""Sources, request filters and the strict options of the harmonization, datum and reconciliation steps."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from aquaspark.operators import extract, inventory, spatial, units
from aquaspark.operators import harmonize as hz
from aquaspark.plans.request import DEFAULT_REQUEST
from aquaspark.sources import tables


def test_vocabulary_from_xml(spark, tmp_path):
    # A made-up vocabulary listing with one entry lacking its value.
    path = tmp_path / "vocab.xml"
    path.write_text(
        "<Codes><Code value=\"Temperature, water\" providers=\"A\"/><Code value=\"pH\"/>"
        "<Code providers=\"B\"/><Code value=\"pH\"/></Codes>"
    )
    names = sorted(r[0] for r in tables.read_vocabulary_xml(spark, str(path), "Code").collect())
    assert names == ["Temperature, water", "pH"]


def test_area_vertices_from_csv(spark, tmp_path):
    path = tmp_path / "aoi.csv"
    path.write_text("aoi_id,ring,seq,lon,lat\na,0,2,-81.0,35.0\na,0,1,-82.0,35.0\na,0,3,-81.5,36.0\n")
    rings = spatial.aoi_polygons(tables.read_aoi_vertices(spark, str(path))).collect()
    assert [(p["lon"], p["lat"]) for p in rings[0]["vertices"]] == [(-82.0, 35.0), (-81.0, 35.0), (-81.5, 36.0), (-82.0, 35.0)]


def test_crosswalk_from_mapping_keeps_repeats(spark):
    cw = tables.crosswalk_from_mapping(spark, {"pH": ["pH", "pH"], "DO": ["Oxygen, dissolved"]})
    assert cw.count() == 3


def test_global_grid(spark):
    grid = spatial.global_grid(spark).orderBy(F.col("grid_id").cast("int"))
    rows = grid.collect()
    assert len(rows) == 16200
    assert tuple(rows[0]) == ("1", -180.0, -90.0, -178.0, -88.0)
    assert tuple(rows[-1]) == ("16200", 178.0, 88.0, 180.0, 90.0)
    with pytest.raises(ValueError):
        spatial.global_grid(spark, 7.0, 2.0)


def test_stack_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "value int, unit string")
    b = spark.createDataFrame([("2.5",)], "value string")
    stacked = tables.stack_batches([a, b])
    assert dict(stacked.dtypes) == {"value": "string", "unit": "string"}
    assert sorted((r["value"], r["unit"]) for r in stacked.collect()) == [("1", "x"), ("2.5", None)]


def test_request_station_filters(spark, base):
    results = tables.read_table(spark, base, "wq_results")
    stations = tables.read_table(spark, base, "wq_stations")
    names = [r[0] for r in tables.read_table(spark, base, "param_crosswalk").select("char_name").distinct().collect()]
    st = stations.where("site_type = 'Stream' and huc8 is not null").first()
    request = replace(DEFAULT_REQUEST, huc8_prefixes=(st["huc8"][:4],), state_codes=(st["state_code"],))
    kept = inventory.request_filter(results, stations, names, request)
    allowed = {
        r["site_id"] for r in stations.where(
            (F.col("site_type") == "Stream") & F.col("huc8").startswith(st["huc8"][:4]) & (F.col("state_code") == st["state_code"])
        ).collect()
    }
    got = {r[0] for r in kept.select("site_id").distinct().collect()}
    assert got and got <= allowed
    boxed = replace(DEFAULT_REQUEST, bbox=(st["lon"] - 0.01, st["lat"] - 0.01, st["lon"] + 0.01, st["lat"] + 0.01))
    assert {r[0] for r in inventory.request_filter(results, stations, names, boxed).select("site_id").distinct().collect()} <= {
        r["site_id"] for r in stations.where(
            F.col("lon").between(st["lon"] - 0.01, st["lon"] + 0.01) & F.col("lat").between(st["lat"] - 0.01, st["lat"] + 0.01)
        ).collect()
    }


def test_null_datum_drop_option(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0, None), ("b", 1.0, 2.0, "NAD83")], "site_id string, lon double, lat double, datum string")
    assert spatial.harmonize_datum(df).count() == 2
    assert [r["site_id"] for r in spatial.harmonize_datum(df, null_datum="drop").collect()] == ["b"]
    with pytest.raises(ValueError):
        spatial.harmonize_datum(df, target="NAD27")


def test_unregistered_parameter_error_option(spark):
    df = spark.createDataFrame([("pH", 7.0, None, None)], "parameter string, value double, unit string, limit_unit string")
    assert units.apply_cleaners(df).count() == 1
    with pytest.raises(Exception, match="no unit cleaner"):
        units.apply_cleaners(df, unregistered="error").collect()


def test_reconcile_left_option_starts_from_extracted(spark):
    expected = spark.createDataFrame([("a", 1, 1), ("b", 1, 5)], "characteristic string, n_sites bigint, n_records bigint")
    actual = spark.createDataFrame([("a", 1, 1)], "characteristic string, n_sites bigint, n_records bigint")
    assert [r["characteristic"] for r in extract.reconcile(expected, actual, how="left").collect()] == ["a"]


def test_retry_plan_holds_short_and_empty_batches(spark):
    plan = spark.createDataFrame(
        [("s1", "T", "1_1", 3), ("s2", "T", "1_2", 2), ("s3", "T", "1_3", 1)],
        "site_id string, characteristic string, download_grp string, results_count bigint",
    )
    got = spark.createDataFrame([("s1", "T", "1_1")] * 3 + [("s2", "T", "1_2")], "site_id string, characteristic string, download_grp string")
    status = {r["download_grp"]: r["status"] for r in extract.batch_completeness(plan, got).collect()}
    assert status == {"1_1": "complete", "1_2": "short", "1_3": "empty"}
    assert sorted(r["site_id"] for r in extract.retry_plan(plan, got).collect()) == ["s2", "s3"]


def test_map_parameters_fails_only_when_an_ambiguous_name_is_used(spark):
    cw = spark.createDataFrame([("a", "X"), ("b", "X"), ("a", "Y")], "parameter string, char_name string")
    used = spark.createDataFrame([("X",), ("Y",)], "characteristic string")
    unused = spark.createDataFrame([("Y",)], "characteristic string")
    with pytest.raises(Exception, match="several parameters"):
        hz.map_parameters(used, cw, ["a", "b"]).collect()
    assert [r["parameter"] for r in hz.map_parameters(unused, cw, ["a", "b"]).collect()] == ["a"]


def test_per_batch_csv_keeps_text_exactly(spark, tmp_path):
    from aquaspark.sources.storage import write_partitioned_csv

    # Made-up batch rows with awkward text.
    rows = [("g_1", " lead", 'q"x'), ("g_1", "trail ", "a,b"), ("g_2", "line\nbreak", None)]
    df = spark.createDataFrame(rows, "download_grp string, site_id string, note string")
    path = write_partitioned_csv(df, str(tmp_path / "batches"), ["download_grp"])
    assert sorted(p.name for p in (tmp_path / "batches").iterdir() if p.is_dir()) == ["download_grp=g_1", "download_grp=g_2"]
    back = spark.read.options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False).schema("site_id string, note string, download_grp string").csv(path)
    assert sorted(tuple(r) for r in back.collect()) == sorted((s, n, g) for g, s, n in rows)
