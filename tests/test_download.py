"""Inventory, batching, extraction and reconciliation against plain Python and DuckDB."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from aquaspark.operators import batching, extract, inventory
from aquaspark.plans import download, jobs
from aquaspark.plans.oracle import reference_sql
from aquaspark.plans.request import DEFAULT_REQUEST
from tests.oracle import duckdb_rows

SITE_COUNT_SCHEMA = "site_id string, lon double, lat double, datum string, grid_id string, characteristic string, results_count bigint"


def greedy(rows, max_sites, max_results):
    """Reference packing of one cell and characteristic, rows already in packing order."""
    bins, current, total, size = [], 0, 0, 0
    for c in rows:
        if size == 0 or size + 1 > max_sites or total + c > max_results:
            current, total, size = current + 1, 0, 0
        total += c
        size += 1
        bins.append(current)
    return bins


def test_cap_bins_matches_greedy():
    counts = [300, 120, 100, 90, 50, 50, 10, 5, 5, 1]
    assert list(batching.cap_bins(counts, 3, 200)) == greedy(counts, 3, 200)
    assert list(batching.cap_bins([500, 10], 500, 250)) == [1, 2]


def test_plan_batches_on_made_up_counts(spark):
    # Made-up site counts: two cells, one oversized site, two malformed ids.
    rows = [
        ("A-1", 1.0, 1.0, "WGS84", "100", "Temp", 300),
        ("A-2", 1.0, 1.0, "WGS84", "100", "Temp", 120),
        ("A-3", 1.0, 1.0, "WGS84", "100", "Temp", 100),
        ("A-4", 1.0, 1.0, "WGS84", "100", "Temp", 60),
        ("A-5", 1.0, 1.0, "WGS84", "100", "Cond", 40),
        ("B-1", 2.0, 2.0, "WGS84", "200", "Temp", 10),
        ("/bad", 2.0, 2.0, "WGS84", "200", "Temp", 5),
        ("bad ", 1.0, 1.0, "WGS84", "100", "Cond", 7),
    ]
    sc = spark.createDataFrame(rows, SITE_COUNT_SCHEMA)
    plan = {r["site_id"]: r for r in batching.plan_batches(sc, max_sites=2, max_results=200).collect()}
    assert len(plan) == len(rows)
    # cell 100: Cond bin 1 -> 1; Temp bins: [300] [120] [100 60] -> 2, 3, 4
    assert plan["A-5"]["download_grp"] == "100_1"
    assert plan["A-1"]["download_grp"] == "100_2"
    assert plan["A-2"]["download_grp"] == "100_3"
    assert plan["A-3"]["download_grp"] == plan["A-4"]["download_grp"] == "100_4"
    assert plan["B-1"]["download_grp"] == "200_1"
    # bad ids in (grid_id, characteristic, site_id) order after the largest good number (4)
    assert plan["bad "]["download_grp"] == "100_5" and plan["/bad"]["download_grp"] == "200_6"
    assert not plan["bad "]["pull_by_id"] and plan["A-1"]["pull_by_id"]


def test_plan_on_sample_tables_holds_caps_and_matches_greedy(spark, base):
    sc = download.site_counts(spark, base).toPandas()
    plan = download.plan_download_batches(spark, base).toPandas()
    assert len(plan) == len(sc)
    assert not plan.duplicated(["site_id", "characteristic"]).any()
    bad = set(r[0] for r in download.bad_site_ids(spark, base).collect())
    good = plan[~plan.site_id.isin(bad)]
    assert good.pull_by_id.all()
    for (cell, char), g in good.groupby(["grid_id", "characteristic"]):
        g = g.sort_values(["results_count", "site_id"], ascending=[False, True])
        expected = greedy(list(g.results_count), 500, 250_000)
        labels = list(g.download_grp)
        # same partition into batches
        assert [labels.index(x) for x in labels] == [expected.index(x) for x in expected]
    width = plan.download_grp.str.split("_").str[1].str.len()
    assert width.nunique() == 1


def test_inventory_sites_equals_counts_of_stations_inside(spark, base):
    inv = {(r["site_id"], r["characteristic"]): r["result_count"] for r in download.inventory_sites(spark, base).collect()}
    inside = {r["site_id"] for r in jobs.sites_in_aoi(spark, base).collect()}
    stream = {r["site_id"] for r in spark.read.parquet(f"{base}/wq_stations.parquet").where("site_type = 'Stream' and lon is not null and lat is not null").collect()}
    valid = set(download.valid_request_names(spark, base))
    counts = duckdb_rows(reference_sql()["inventory_counts"], base)
    expected = {
        (r.site_id, r.characteristic): r.result_count for r in counts.itertuples()
        if r.site_id in inside and r.site_id in stream and r.characteristic in valid
    }
    assert inv == expected and inv


def test_extract_reconcile_and_stations(spark, base, tmp_path):
    run = download.run_request(spark, base, out_dir=str(tmp_path / "request"))
    rec = {r["characteristic"]: r for r in run.reconciliation.collect()}
    assert rec and all(r["status"] == "match" for r in rec.values())
    # every extracted row belongs to a planned pair and matches the request's dates and media
    con = duckdb.connect()
    con.execute(f"CREATE VIEW r AS SELECT * FROM read_parquet('{base}/wq_results.parquet')")
    plan = run.plan.select("site_id", "characteristic", "download_grp").toPandas()
    con.register("plan", plan)
    n_expected = con.execute(
        "SELECT count(*) FROM r JOIN plan USING (site_id, characteristic) WHERE media IN ('Water','water') "
        "AND start_date >= '2000-01-01' AND start_date <= '2020-12-31' AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL"
    ).fetchone()[0]
    assert run.records.count() == n_expected
    stations = run.stations.toPandas()
    planned = set(plan.site_id)
    assert set(stations.site_id) <= planned
    assert (stations.site_no == stations.site_id).all() and (stations.huc_cd.fillna("~") == stations.huc8.fillna("~")).all()
    firsts = plan.groupby("site_id").download_grp.min().reset_index().sort_values(["download_grp", "site_id"])
    firsts["pos"] = range(1, len(firsts) + 1)
    want = {s: math.ceil(p / 500) for s, p in zip(firsts.site_id, firsts.pos)}
    assert all(want[s] == g for s, g in zip(stations.site_id, stations.site_group))
    # the analysis table is the harmonized extract
    assert run.harmonized.count() == run.records.drop("download_grp").distinct().count()
    assert {r[0] for r in run.harmonized.select("site_id").distinct().collect()} <= planned


def test_reconcile_reports_missing_and_unexpected(spark):
    expected = spark.createDataFrame([("a", 2, 10), ("b", 1, 5)], "characteristic string, n_sites bigint, n_records bigint")
    actual = spark.createDataFrame([("a", 2, 10), ("c", 1, 1)], "characteristic string, n_sites bigint, n_records bigint")
    got = {r["characteristic"]: r["status"] for r in extract.reconcile(expected, actual).collect()}
    assert got == {"a": "match", "b": "short", "c": "surplus"}


def test_end_to_end_fails_on_empty_inventory(spark, base, tmp_path):
    from dataclasses import replace

    empty_request = replace(DEFAULT_REQUEST, start_date="1900-01-01", end_date="1900-12-31")
    with pytest.raises(ValueError, match="inventory is empty"):
        download.run_request(spark, base, empty_request, out_dir=str(tmp_path / "empty"))
    assert not (tmp_path / "empty" / "plan").exists()


def test_site_groups_are_full_except_the_last(spark, base):
    groups = download.site_groups(spark, base).toPandas().sort_values("site_id")
    ids = sorted(groups.site_id, key=lambda s: s.encode("utf-8"))
    want = {s: (i // 500) + 1 for i, s in enumerate(ids)}
    assert all(want[s] == g for s, g in zip(groups.site_id, groups.site_group))


def test_work_units_include_empty_pairs(spark, base):
    units = download.work_units(spark, base).toPandas()
    cells = {r[0] for r in jobs.cells_in_aoi(spark, base).select("grid_id").collect()}
    names = set(download.valid_request_names(spark, base))
    assert set(units.grid_id) == cells and set(units.characteristic) == names
    assert len(units) == len(cells) * len(names)
    assert (units.result_count >= 0).all()


def test_plan_diagnostics_counts(spark):
    sc = spark.createDataFrame(
        [("ok", 1.0, 1.0, "W", "1", "T", 300000), ("ok2", 1.0, 1.0, "W", "1", "T", 5), ("/xy", 1.0, 1.0, "W", "1", "T", 7)],
        SITE_COUNT_SCHEMA,
    )
    r = batching.plan_diagnostics(sc).collect()[0]
    assert tuple(r) == (1, 300000, 1, 7)


def test_inventory_summary_nulls_when_a_count_is_null(spark):
    inv = spark.createDataFrame([("a", "T", 3), ("b", "T", None), ("c", "C", 2)], "site_id string, characteristic string, result_count bigint")
    got = {r["characteristic"]: tuple(r)[1:] for r in inventory.inventory_summary(inv).collect()}
    assert got == {"T": (2, None), "C": (1, 2)}


def test_box_route_equals_id_route_for_malformed_ids(spark):
    # Made-up stations and results: two malformed ids near each other, one good id far away.
    stations = spark.createDataFrame(
        [("/a1", 10.0, 45.0, "WGS84"), ("b2 ", 10.001, 45.001, "WGS84"), ("C-3", 12.0, 40.0, "WGS84")],
        "site_id string, lon double, lat double, datum string",
    )
    results = spark.createDataFrame(
        [("r1", "/a1", "T"), ("r2", "b2 ", "T"), ("r3", "b2 ", "C"), ("r4", "C-3", "T"), ("r5", "/a1", "T")],
        "result_id string, site_id string, characteristic string",
    )
    plan = spark.createDataFrame(
        [("/a1", "T", "1_2", False), ("b2 ", "T", "1_3", False), ("C-3", "T", "9_1", True)],
        "site_id string, characteristic string, download_grp string, pull_by_id boolean",
    )
    by_box = {tuple(r) for r in extract.extract_by_box(results, stations, plan).collect()}
    by_id = {tuple(r) for r in extract.extract_batches(results, plan.where(~F.col("pull_by_id"))).collect()}
    assert by_box == by_id == {("r1", "/a1", "T", "1_2"), ("r5", "/a1", "T", "1_2"), ("r2", "b2 ", "T", "1_3")}


def test_extraction_from_buckets_shuffles_no_results(spark, base, tmp_path):
    from aquaspark.sources.site_buckets import open_site_buckets, write_site_buckets

    results = spark.read.parquet(f"{base}/wq_results.parquet")
    plan = results.where("crc32(site_id) % 3 = 0 or site_id = 'RIVNET-CM000001'").select("site_id", "characteristic", F.lit("1_1").alias("download_grp")).distinct()
    write_site_buckets(results, str(tmp_path), 64)
    buckets = open_site_buckets(spark, str(tmp_path), 64)
    assert buckets.large.where("site_id = 'RIVNET-CM000001'").count() == buckets.large.count() > 0
    got = extract.extract_from_buckets(buckets, plan)
    want = extract.extract_batches(results, plan)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        joined = extract.extract_from_buckets(buckets, spark.createDataFrame(plan.toPandas()))
        text = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    merge = text[text.index("SortMergeJoin"):text.index("BroadcastHashJoin")]
    # Only the plan's side is exchanged: what stands between the join and the scan of the buckets is no exchange.
    assert "Exchange" not in merge[:merge.index("Bucketed: true")]


@pytest.mark.parametrize("max_sites, block", [(7, 20), (3, 3), (50, 64)])
def test_large_groups_are_packed_in_blocks(spark, max_sites, block):
    import numpy as np

    rng = np.random.default_rng(max_sites)
    sizes = {("1", "pH"): 1000, ("2", None): 501, ("3", "pH"): block, (None, "pH"): block + 1}
    rows = [(f"s{k % 400}", float(k // 400), None if k % 3 else 1.0, "NAD83", g, c, int(rng.choice([0, 1, 5, 40, 99, 130])))
            for (g, c), n in sizes.items() for k in range(n)]
    counts = spark.createDataFrame(rows, "site_id string, lon double, lat double, datum string, grid_id string, characteristic string, results_count long").repartition(5)
    whole = batching.pack_bins(counts, max_sites, 100)
    cut = batching.pack_bins(counts, max_sites, 100, block_sites=block)
    assert cut.count() == whole.count() == len(rows) and cut.exceptAll(whole).isEmpty()
    assert whole.agg(F.max("bin")).first()[0] > 1000 // max_sites
