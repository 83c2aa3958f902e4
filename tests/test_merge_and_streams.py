"""Keyed merges, streaming jobs with stop and restart, and incremental refresh."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aquaspark.operators import refresh
from aquaspark.plans import analysis
from aquaspark.sources.merge import latest_by, read_merged
from aquaspark.streaming import results as sr
from aquaspark.plans.oracle import reference_sql
from tests.oracle import duckdb_rows, rows_of, spark_rows


def split_results(base, folder, parts):
    """Write the results table as ``parts`` files, later loads first, to stream them."""
    table = pq.read_table(f"{base}/wq_results.parquet")
    order = table.column("loaded_at").to_pylist()
    idx = sorted(range(len(order)), key=lambda i: order[i], reverse=True)
    table = table.take(idx)
    os.makedirs(folder, exist_ok=True)
    n = len(idx)
    for k in range(parts):
        pq.write_table(table.slice(k * n // parts, (k + 1) * n // parts - k * n // parts), f"{folder}/part-{k:03d}.parquet")


def same(df, sql, base):
    assert rows_of(spark_rows(df)) == rows_of(duckdb_rows(sql, base))


def _stream(spark, folder, schema):
    return sr.read_results_stream(spark, folder, schema, "*.parquet", max_files_per_trigger=1)


def test_stream_ingest_survives_stop_and_restart(spark, base, tmp_path):
    src = str(tmp_path / "src")
    split_results(base, src, 6)
    schema = spark.read.parquet(f"{base}/wq_results.parquet").schema
    target, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = sr.ingest_results(_stream(spark, src, schema), target, ck, available_now=False, processing_time="0 seconds")
    # stop after the first committed batch, then resume from the checkpoint
    while q.lastProgress is None:
        q.awaitTermination(0.2)
    q.stop()
    sr.ingest_results(_stream(spark, src, schema), target, ck).awaitTermination()
    same(spark.read.schema(schema).parquet(target), "SELECT * FROM wq_results", base)


def test_stream_upsert_and_arrival_counts_restart(spark, base, tmp_path):
    src = str(tmp_path / "src")
    split_results(base, src, 5)
    schema = spark.read.parquet(f"{base}/wq_results.parquet").schema
    # first half of the deliveries, stop, then the rest
    half = str(tmp_path / "half")
    os.makedirs(half)
    for name in sorted(os.listdir(src))[:2]:
        shutil.copy(f"{src}/{name}", half)
    up_t, up_ck = str(tmp_path / "up"), str(tmp_path / "up_ck")
    ac_t, ac_ck = str(tmp_path / "ac"), str(tmp_path / "ac_ck")
    sr.upsert_latest(_stream(spark, half, schema), up_t, up_ck, n_buckets=8).awaitTermination()
    sr.arrival_counts(_stream(spark, half, schema), ac_t, ac_ck, n_buckets=8).awaitTermination()
    for name in sorted(os.listdir(src))[2:]:
        shutil.copy(f"{src}/{name}", half)
    sr.upsert_latest(_stream(spark, half, schema), up_t, up_ck, n_buckets=8).awaitTermination()
    sr.arrival_counts(_stream(spark, half, schema), ac_t, ac_ck, n_buckets=8).awaitTermination()
    same(read_merged(spark, up_t, schema, latest_by(["result_id"], "loaded_at")), reference_sql()["stream_upsert_latest"], base)
    same(read_merged(spark, ac_t, sr.ARRIVAL_SCHEMA, sr.latest_counts), reference_sql()["stream_arrival_counts"], base)


def test_refresh_equals_full_rebuild(spark, base, tmp_path):
    results = spark.read.parquet(f"{base}/wq_results.parquet")
    stations = spark.read.parquet(f"{base}/wq_stations.parquet")
    old = results.where("loaded_at < '2023-06-01'").where(~F.col("characteristic").startswith("pH"))
    # the new snapshot also drops a unit's rows, so that one unit is removed
    new = results.where(~F.col("characteristic").startswith("Phos"))
    changes = refresh.changed_units(old, new, stations).checkpoint()
    statuses = {r["status"] for r in changes.collect()}
    assert {"added", "removed", "changed", "same"} <= statuses
    out = str(tmp_path / "units")
    refresh.write_unit_output(refresh.unit_summary(refresh.place_in_cells(old, stations)), out)
    refresh.refresh_output(spark, out, changes, refresh.place_in_cells(new, stations), refresh.unit_summary)
    rebuilt = refresh.unit_summary(refresh.place_in_cells(new, stations))
    refreshed = refresh.read_unit_output(spark, out, rebuilt.schema)
    assert rows_of(spark_rows(refreshed)) == rows_of(spark_rows(rebuilt.select(*refreshed.columns)))


def test_refresh_job_statuses_against_exact_multisets(spark, base):
    got = {(r["grid_id"], r["characteristic"]): (r["status"], r["n_old"], r["n_new"]) for r in analysis.refresh_changed_units(spark, base).collect()}
    sql = reference_sql()["refresh_changed_units"]
    want = {(r.grid_id, r.characteristic): (r.status, r.n_old, r.n_new) for r in duckdb_rows(sql, base).itertuples()}
    assert got == want
