"""Requests read from files, updated requests, compared runs, and exports with broken lines."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from aquaspark.plans import download, inputs, updates
from aquaspark.plans.request import Request
from aquaspark.sources import tables, versions
from tests.oracle import rows_of, spark_rows

rows = lambda df: rows_of(spark_rows(df))


def test_configuration_files_hold_awkward_names(spark, base, tmp_path):
    # Made-up names with what JSON, XML and CSV have to escape.
    names = ["pH", " pH ", "a & b", "\"q\" 'r'", "<x>", "Température", "a,b;c", "  two  blanks  ", "ümlaut–dash"]
    escape = lambda n: n.replace("&", "&amp;").replace("<", "&lt;").replace('"', "&quot;")
    (tmp_path / "names.xml").write_text("<Codes>" + "".join(f'<Code value="{escape(n)}" status="ok"/>' for n in names) + '<Code status="old"/></Codes>', encoding="utf-8")
    groups = spark.createDataFrame([(n[:1] or "-", n) for n in [*names, "pH"]], "parameter string, char_name string")
    groups.groupBy("parameter").agg(F.collect_list("char_name").alias("n")).agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("parameter", "n"))))).coalesce(1).write.text(str(tmp_path / "groups"))
    (tmp_path / "areas.csv").write_text("aoi_id,ring,seq,lon,lat\na & b,0,1,-82.123456789012345,35\n")
    read = inputs.tables_from_files(spark, base, str(tmp_path / "groups"), str(tmp_path / "names.xml"), str(tmp_path / "areas.csv"))
    assert sorted(r[0] for r in read.char_vocab.collect()) == sorted(names)
    assert sorted(map(tuple, read.param_crosswalk.collect())) == sorted(map(tuple, groups.collect()))
    assert [tuple(r) for r in read.aoi_vertices.collect()] == [("a & b", 0, 1, -82.123456789012345, 35.0)]


@pytest.fixture(scope="module")
def now(spark, base):
    """The tables, with a third of the stations elsewhere in the earlier list."""
    return inputs.request_tables(spark, base)


def earlier_stations(stations):
    moved = F.crc32("site_id") % 3 == 0
    return stations.withColumn("lon", F.when(moved, F.lit(100.0)).otherwise(F.col("lon")))


def test_an_update_takes_few_pairs_from_the_results_without_shuffling_them(spark, now, tmp_path, monkeypatch):
    frames, extract_frame = [], download.extract_frame
    monkeypatch.setattr(download, "extract_frame", lambda *given: frames.append(extract_frame(*given)) or frames[-1])
    updates.update_request(spark, now, Request(), str(tmp_path / "request"))
    plan = frames[0]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_an_updated_request_equals_a_new_run(spark, now, tmp_path):
    out = str(tmp_path / "request")
    download.run_request(spark, replace(now, wq_stations=earlier_stations(now.wq_stations)), Request(aoi_id=("aoi_piedmont", "aoi_sound")), out)
    request = Request(groups=("temperature", "nitrate"), aoi_id=("aoi_piedmont", "aoi_lakes"))
    updated = updates.update_request(spark, now, request, out)
    anew = download.run_request(spark, now, request, str(tmp_path / "anew"))
    assert rows(updated.drop("reused")) == rows(anew.harmonized)
    assert {r.reused for r in updated.select("reused").distinct().collect()} == {True, False}

    records = versions.read_table(spark, f"{out}/records", anew.records.schema)
    assert rows(records.drop("download_grp")) == rows(anew.records.drop("download_grp"))
    batches = records.select("site_id", "characteristic", "download_grp").distinct()
    assert batches.count() == anew.inventory.count() == batches.select("site_id", "characteristic").distinct().count()
    plan = spark.read.parquet(f"{out}/plan")
    assert rows(plan.select(*batches.columns)) == rows(batches)
    assert updates.compare_runs(spark, out, str(tmp_path / "anew")).isEmpty()

    lists = [versions.current(spark, f"{out}/{t}") for t in ("records", "harmonized")]
    again = updates.update_request(spark, now, request, out)
    assert rows(again.drop("reused")) == rows(anew.harmonized) and again.where("not reused").isEmpty()
    assert lists == [versions.current(spark, f"{out}/{t}") for t in ("records", "harmonized")]

    with pytest.raises(download.EmptyInventory):
        updates.update_request(spark, now, replace(request, media=("Mud",)), out)
    assert lists == [versions.current(spark, f"{out}/{t}") for t in ("records", "harmonized")]


def test_a_second_request_in_the_same_place_leaves_nothing_of_the_first(spark, now, tmp_path):
    out = str(tmp_path / "request")
    download.run_request(spark, now, Request(aoi_id="aoi_piedmont"), out)
    second = download.run_request(spark, now, Request(groups=("nitrate", "phosphorus"), start_date="", media=("Water", "water", "Sediment"), aoi_id="aoi_lakes"), out)
    assert {r.parameter for r in second.harmonized.select("parameter").distinct().collect()} == {"nitrate", "phosphorus"}
    stored = spark.read.parquet(f"{out}/harmonized/data")
    assert stored.count() == second.harmonized.count() > 0


def test_runs_without_logs_count_as_empty(spark, now, tmp_path):
    run = download.run_request(spark, now, Request(), str(tmp_path / "now"))
    changes = updates.compare_runs(spark, str(tmp_path / "none"), run.out_dir).collect()
    assert {r.log for r in changes} == {"inventory", "download", "harmonize"}
    assert sum(r.n_records_now for r in changes if r.log == "harmonize") == run.harmonized.count()
    assert all(r.n_records_before == 0 and (r.n_sites_before is None) == (r.log == "harmonize") for r in changes)


def test_broken_lines_of_an_export(spark, tmp_path):
    # Made-up records and deliberately broken lines.
    columns = tables.results_schema().names
    record = lambda **own: ",".join(own.get(c, "2024-01-02 03:04:05.000006Z" if c == "loaded_at" else "x") for c in columns)
    lines = [",".join(columns), record(comment_text='" a,""b""\n\r\n c "', value='""', unit=""), "7,interrupted", record(), record(), "8" + "," * (len(columns) - 1) + "n/a",
             record(loaded_at="n/a"), record() + ",more", record(value=" NA ", unit="null")]
    path = tmp_path / "export.csv"
    path.write_bytes(("\n".join(lines) + "\n").encode())
    got = tables.land_export(spark, str(path), str(tmp_path / "landed")).collect()
    assert sorted(r.broken_line for r in got if r.broken_line) == sorted([lines[2], *lines[5:8]])
    assert all(v is None for r in got if r.broken_line for v in r[:-1])
    sound = [r for r in got if r.broken_line is None]
    assert len(sound) == 4 and all(r.loaded_at.microsecond == 6 for r in sound)
    assert sorted((r.comment_text, r.value, r.unit) for r in sound if (r.value, r.unit) != ("x", "x")) == sorted([(' a,"b"\n\r\n c ', "", None), ("x", " NA ", "null")])
