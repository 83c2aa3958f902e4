"""Merges, refreshes, resumed downloads and forced rebuilds that stop before they are done, and the runs after them."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from aquaspark.operators import batching, inventory, refresh, units
from aquaspark.plans import download, inputs
from aquaspark.plans.harmonize_phase import run_harmonize, update_parameter
from aquaspark.sources import versions
from aquaspark.sources.merge import latest_by, merge_into, read_merged
from tests.oracle import rows_of, spark_rows

LATEST = latest_by(["result_id"], "loaded_at")


class Stopped(Exception):
    pass


@pytest.fixture
def stopping(monkeypatch):
    """Runs a job that stops when its rows are written but not yet part of the table."""
    def run(job, after=0):
        left, publish = [after], versions.publish

        def stop(*args):
            if not left[0]:
                raise Stopped
            left[0] -= 1
            publish(*args)

        with monkeypatch.context() as patch:
            patch.setattr(versions, "publish", stop)
            with pytest.raises(Stopped):
                job()
    return run


def rows(df):
    return rows_of(spark_rows(df))


@pytest.mark.parametrize("after", [0, 1])
def test_stopped_merge(spark, odd, tmp_path, stopping, after):
    results, path = spark.read.parquet(f"{odd}/wq_results.parquet"), str(tmp_path / "t")
    early, late = results.where("loaded_at < '2022-01-01'"), results.where("loaded_at >= '2022-01-01'")
    merge = lambda df: merge_into(spark, path, df, ["result_id"], LATEST, n_buckets=4, most_batches=1)
    read = lambda: rows(read_merged(spark, path, results.schema, LATEST))
    merge(early)
    before = read()
    # Stopped before the batch is added, or after that and before its buckets are made one.
    stopping(lambda: merge(late), after)
    whole = rows(results.withColumn("bucket", F.lit(0)).transform(LATEST).select(*results.columns))
    assert read() == (whole if after else before)
    merge(late)
    assert read() == whole
    assert len(versions.unused_folders(spark, path)) >= 4


def test_stopped_refresh_and_forced_rebuild(spark, tmp_path, stopping):
    day = lambda year, month=1: datetime(year, month, 1, tzinfo=timezone.utc)
    stations = spark.createDataFrame([("a", 1.0, 1.0), ("b", 11.0, 1.0), ("c", 21.0, 1.0), ("d", None, 1.0)], "site_id string, lon double, lat double")
    old = [("a", "pH", "1", day(2020)), ("a", None, "1", day(2023)), ("b", "pH", "1", day(2023)), ("b", "pH", "1", day(2023, 2)), ("c", "pH", None, day(2020)), ("d", "pH", "1", day(2020))]
    new = [*old[:2], ("b", "pH", "1", day(2023)), ("b", "pH", "2", day(2023, 2)), ("c", "DO", "1", day(2024))]
    frame = lambda data: spark.createDataFrame(data, "site_id string, characteristic string, value string, loaded_at timestamp")
    path = str(tmp_path / "inventory")
    refresh.write_unit_output(refresh.unit_inventory(refresh.place_in_cells(frame(old), stations), frame(old).columns, F.max("loaded_at")), path)
    rebuild = lambda: refresh.rebuild_inventory(spark, path, frame(new), stations, day(2025), day(2022))
    stored = lambda: {(r.grid_id, r.characteristic): r.n_records for r in refresh.read_unit_output(spark, path, refresh.unit_inventory(
        refresh.place_in_cells(frame(old), stations), frame(old).columns, F.max("loaded_at")).schema).collect()}
    before = stored()
    assert len(before) == 4
    stopping(rebuild)
    assert stored() == before
    cell = {r.site_id: r.grid_id for r in refresh._site_cells(stations).collect()}
    got = {(r.grid_id, r.characteristic): (r.status, r.n_records, r.built_at.year) for r in rebuild().collect()}
    assert got == {(cell["a"], "pH"): ("forced", 1, 2025), (cell["a"], None): ("kept", 1, 2023), (cell["b"], "pH"): ("changed", 2, 2025), (cell["c"], "DO"): ("added", 1, 2025)}
    assert {r.status for r in rebuild().collect()} == {"kept"}


def test_stopped_resumption_of_a_download(spark, base, tmp_path, stopping):
    out = str(tmp_path / "download")
    plan = download.write_plan(spark, batching.plan_batches(inventory.site_counts(download.inventory_frame(spark, base))), f"{out}/plan")
    whole = download.extract_frame(spark, base, plan)
    download.write_batches(spark, whole.where("loaded_at < '2021-01-01'"), f"{out}/records")
    stored = lambda: rows(versions.read_table(spark, f"{out}/records", whole.schema))
    before = stored()
    stopping(lambda: download.resume_extract(spark, base, out, plan))
    assert stored() == before
    assert rows(download.resume_extract(spark, base, out, plan).drop("resumed")) == rows(whole) == stored()
    assert download.resume_extract(spark, base, out, plan).where("resumed").isEmpty()


def test_stopped_change_of_a_cleaner(spark, base, tmp_path, stopping):
    out, results, crosswalk = str(tmp_path), inputs.results(spark, base), inputs.crosswalk(spark, base)
    before = rows(run_harmonize(spark, results, crosswalk, out, ["nitrate", "pH"], {}).table)
    update = lambda: update_parameter(spark, results, crosswalk, out, "nitrate", units.NITRATE_RULES)
    stopping(update)
    schema = run_harmonize(spark, results.limit(0), crosswalk, str(tmp_path / "none"), ["nitrate", "pH"], {}).table.schema
    assert rows(versions.read_table(spark, f"{out}/harmonized", schema)) == before
    assert rows(update()) != before


def test_a_table_started_anew_keeps_nothing(spark, tmp_path):
    path, frame = str(tmp_path / "t"), lambda *keys: spark.createDataFrame([(k, k) for k in keys], "v string, k string")
    versions.write_table(frame("01", "a b", "x=y/z", None), path, ["k"])
    versions.write_table(frame("01", "new"), path, ["k"])
    assert sorted(r.k for r in versions.read_table(spark, path, frame("").schema).collect()) == ["01", "new"]
    assert sorted(r.v for r in spark.read.parquet(f"{path}/data").collect()) == ["01", "new"]
    versions.replace_partitions(frame("new").withColumn("v", F.lit("2")), path, ["k"], also=["k=01"])
    assert [tuple(r) for r in versions.read_table(spark, path, frame("").schema).collect()] == [("2", "new")]
    versions.write_table(frame("01").where("false"), path, ["k"])
    assert versions.read_table(spark, path, frame("").schema).isEmpty()
