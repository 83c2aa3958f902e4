"""Unit rules, user cleaners, site boxes and area summaries against values worked out by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from aquaspark.operators import spatial, units
from aquaspark.plans import analysis, jobs

# parameter, value, unit, limit_unit, then value and unit afterwards.
CASES = [
    ("temperature", 212.0, "deg F", None, 100.0, "deg C"),
    ("temperature", -40.0, "DEG f water", "x", -40.0, "deg C"),
    ("temperature", 50.0, "degF", None, 50.0, "degF"),
    ("temperature", 50.0, None, "deg F", 50.0, None),
    ("temperature", None, "deg F", None, None, "deg F"),
    ("conductivity", 1.5, "mS/cm", None, 1500.0, "uS/cm"),
    ("conductivity", 1.5, "ms/cm", None, 1.5, "ms/cm"),
    ("conductivity", 7.0, "umho/cm", None, 7.0, "uS/cm"),
    ("conductivity", 7.0, "uS/cm @25C", None, 7.0, "uS/cm"),
    ("conductivity", 7.0, "uS/cm @ 25C", None, 7.0, "uS/cm @ 25C"),
    ("conductivity", None, None, "mS/cm", None, None),
    ("nitrate", 250.0, "ug/l as N", None, 0.25, "mg/L"),
    ("nitrate", 250.0, "UG/L", None, 0.25, "mg/L"),
    ("nitrate", 2.0, "mg/l", None, 2.0, "mg/l"),
    ("pH", 212.0, "deg F", "mS/cm", 212.0, "deg F"),
    (None, 212.0, "mS/cm", None, 212.0, "mS/cm"),
]
WITHOUT_UNIT = [("conductivity", 2.0, None, "mS/cm", 2000.0, "uS/cm"), ("conductivity", 2.0, None, "mg/l", 2.0, "mg/l"), ("conductivity", 2.0, None, None, 2.0, None)]


def frame(spark, cases):
    rows = [(k, *c[:4]) for k, c in enumerate(cases)]
    return spark.createDataFrame(rows, "k int, parameter string, value double, unit string, limit_unit string")


def after(df):
    return [(None if r.value is None else pytest.approx(r.value), r.unit) for r in sorted(df.collect(), key=lambda r: r.k)]


def test_each_parameter_gets_its_own_rules(spark):
    cases = CASES + WITHOUT_UNIT
    once = units.apply_cleaners(frame(spark, cases))
    assert after(once) == [c[4:] for c in cases]
    assert after(units.apply_cleaners(once)) == [c[4:] for c in cases]


def test_one_parameter_at_a_time(spark):
    for parameter, clean in (("temperature", units.clean_temperature), ("conductivity", units.clean_conductivity), ("nitrate", units.clean_nitrate)):
        want = [c[4:] if c[0] == parameter else c[1:3] for c in CASES]
        assert after(clean(frame(spark, CASES))) == want


def test_strict_conductivity_rules_erase_values_without_a_unit(spark):
    got = after(units.clean_conductivity(frame(spark, CASES + WITHOUT_UNIT), literal=True))
    assert got == [c[4:] if c[0] == "conductivity" else c[1:3] for c in CASES] + [(None, None)] * 3


def test_user_cleaners_see_and_change_only_their_own_rows(spark):
    seen = []

    def double_and_drop(rows):
        seen.append({r.parameter for r in rows.collect()})
        # In another column order, and with a row less.
        return rows.where("value < 100").withColumn("value", F.col("value") * 2).select(*reversed(rows.columns))

    got = units.apply_cleaners(frame(spark, CASES), {"nitrate": units.NITRATE_RULES, "temperature": double_and_drop})
    assert seen == [{"temperature"}]
    want = [(k, c) for k, c in enumerate(CASES) if c[0] != "temperature" or (c[1] or 100) < 100]
    assert [r.k for r in sorted(got.collect(), key=lambda r: r.k)] == [k for k, _ in want]
    assert after(got) == [(c[1] * 2, c[2]) if c[0] == "temperature" else c[4:] if c[0] == "nitrate" else c[1:3] for _, c in want]
    with pytest.raises(Exception, match="no unit cleaner for parameter"):
        units.apply_cleaners(frame(spark, CASES), {"nitrate": units.NITRATE_RULES}, unregistered="error").collect()


def test_harmonization_with_a_user_cleaner(spark, base):
    """The registered cleaner brings more spellings of one unit together; nothing else differs from usual."""
    usual, own = jobs.harmonize_records(spark, base), jobs.custom_cleaner(spark, base)
    other = F.col("parameter").isNull() | (F.col("parameter") != "conductivity")
    assert own.count() == usual.count()
    assert own.where(other).exceptAll(usual.where(other)).isEmpty()
    spellings = lambda df: {r.unit for r in df.where("parameter = 'conductivity' and value is not null").select("unit").distinct().collect()}
    assert spellings(own) < spellings(usual)


STATIONS = [
    ("a", "O1", "Stream", 1.0, 1.0, "WGS84"), ("b", "O1", "Well", 3.0, 2.0, "NAD83"), ("c", "O1", "Stream", None, 2.0, "WGS84"),
    ("d", "O1", "Stream", 50.0, 50.0, "WGS72"), ("e", "O2", "Stream", -179.9, 0.5, "WGS84"), ("f", "O2", "Stream", 179.9, 0.5, "WGS84"), ("g", "O3", "Stream", 1.0, 1.0, None),
]


def test_site_boxes(spark):
    stations = spark.createDataFrame(STATIONS, "site_id string, org_id string, site_type string, lon double, lat double, datum string")
    got = {r.org_id: r for r in spatial.site_bbox(stations).collect()}
    assert set(got) == {"O1", "O2"}
    assert (got["O1"].xmin, got["O1"].ymin, got["O1"].xmax, got["O1"].ymax, got["O1"].n_sites) == (pytest.approx(0.995), pytest.approx(0.995), pytest.approx(3.005), pytest.approx(2.005), 2)
    assert (got["O2"].xmin, got["O2"].xmax, got["O2"].n_sites) == (pytest.approx(-179.905), pytest.approx(179.905), 2)


def test_area_summary(spark, tmp_path):
    stations = spark.createDataFrame(STATIONS, "site_id string, org_id string, site_type string, lon double, lat double, datum string")
    stations.write.parquet(f"{tmp_path}/wq_stations.parquet")
    square = lambda name, x, y, size: [(name, 0, k, x + dx * size, y + dy * size) for k, (dx, dy) in enumerate([(0, 0), (1, 0), (1, 1), (0, 1)])]
    areas = square("both", 0.0, 0.0, 4.0) + square("empty", 20.0, 20.0, 1.0) + square("one", 2.5, 1.5, 1.0)
    spark.createDataFrame(areas, "aoi_id string, ring int, seq int, lon double, lat double").write.parquet(f"{tmp_path}/aoi_vertices.parquet")
    results = [(site, datetime(2020, 1, 1)) for site in "aaabgx"]
    spark.createDataFrame(results, "site_id string, loaded_at timestamp").write.parquet(f"{tmp_path}/wq_results.parquet")
    got = {r.aoi_id: (r.n_stations, r.n_stream, r.n_orgs, r.n_records) for r in analysis.aoi_site_summary(spark, str(tmp_path)).collect()}
    assert got == {"both": (3, 2, 2, 5), "one": (1, 0, 1, 1), "empty": (0, 0, 0, 0)}
