"""Nitrate results meet the discharge of their site or of its neighbours, from results that are harmonized once."""

import datetime

import pytest
from pyspark.sql import functions as F

from aquaspark.operators import stats
from aquaspark.plans import analysis, inputs

NITRATE, FLOW = "Nitrate as nitrogen", stats.STREAM_DISCHARGE


@pytest.fixture(scope="module")
def made_up(spark, base, tmp_path_factory):
    """A folder of tables whose results are made up: repeated, without a site, date, value or characteristic, or of another one."""
    rows = [
        ("n1", "a", "2020-01-05", NITRATE, "2", "mg/l"), ("n1", "a", "2020-01-05", NITRATE, "2", "mg/l"),
        ("n2", "a", "2020-01-05", NITRATE, "500", "ug/l"), ("n3", "b", "2020-01-05", NITRATE, "3", "mg/l"),
        ("n4", None, "2020-01-05", NITRATE, "4", "mg/l"), ("n5", "a", None, NITRATE, "5", "mg/l"), ("n6", "c", "2020-01-05", NITRATE, "ND", "mg/l"),
        ("x1", "a", "2020-01-05", None, "9", "ft3/s"), ("x2", "a", "2020-01-05", "<Blank>", "9", "ft3/s"), ("x3", "a", "2020-01-05", "Chloride", "9", "ft3/s"),
        ("f1", "a", "2020-01-03", FLOW, "10", "ft3/s"), ("f1", "a", "2020-01-03", FLOW, "10", "ft3/s"), ("f2", "a", "2020-01-03", FLOW, "40", "ft3/s"),
        ("f3", "a", "2020-01-07", FLOW, "70", "ft3/s"), ("f4", None, "2020-01-05", FLOW, "1", "ft3/s"), ("f5", "a", "2020-01-05", FLOW, "1", "m3/s"),
    ]
    folder = str(tmp_path_factory.mktemp("results"))
    results = inputs.results(spark, base)
    made = spark.createDataFrame(rows, "result_id string, site_id string, start_date string, characteristic string, value string, unit string")
    given = {**{c: F.col(c) for c in made.columns}, "loaded_at": F.lit(datetime.datetime(2024, 1, 1))}
    made.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in results.schema]).write.parquet(f"{folder}/wq_results.parquet")
    inputs.crosswalk(spark, base).write.parquet(f"{folder}/param_crosswalk.parquet")
    places = [("a", 10.0, 50.0), ("b", 11.0, 50.0), ("c", 12.0, 50.0), ("unused", 11.0, 50.0)]
    spark.createDataFrame([(*p, "WGS84") for p in places], "site_id string, lon double, lat double, datum string").write.parquet(f"{folder}/wq_stations.parquet")
    return folder


def _scans(df) -> int:
    """How often the plan reads the results."""
    return sum("FileScan" in line and "result_id#" in line for line in df._jdf.queryExecution().executedPlan().toString().splitlines())


def _scans_of(monkeypatch, job, spark, base) -> int:
    """The same for a job, including what it stores on the way."""
    stored, store = [], stats.cut_lineage
    monkeypatch.setattr(stats, "cut_lineage", lambda df: (stored.append(_scans(df)), store(df))[1])
    return _scans(job(spark, base)) + sum(stored)


@pytest.mark.parametrize("job", [analysis.nitrate_with_discharge, analysis.nearest_discharge_site])
def test_results_are_harmonized_once_for_nitrate_and_discharge(spark, base, monkeypatch, job):
    assert _scans_of(monkeypatch, job, spark, base) == _scans(inputs.harmonized(spark, base))


def test_odd_results_with_discharge(spark, made_up):
    got = {r.result_id: (r.site_id, r.value, r.unit, str(r.discharge_date), r.discharge_cfs, r.gap_days) for r in analysis.nitrate_with_discharge(spark, made_up).collect()}
    assert got == {
        "n1": ("a", 2.0, "mg/l", "2020-01-03", 25.0, -2), "n2": ("a", 0.5, "mg/L", "2020-01-03", 25.0, -2),
        "n3": ("b", 3.0, "mg/l", "None", None, None), "n4": (None, 4.0, "mg/l", "None", None, None),
    }


def test_odd_results_and_the_nearest_site_with_discharge(spark, made_up):
    assert [(r.site_id, r.nearest_site_id) for r in analysis.nearest_discharge_site(spark, made_up).collect()] == [("b", "a")]
