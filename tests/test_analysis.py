"""Jobs without reference SQL, checked against brute force, held-out data or exact round trips."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquaspark.operators import clusters, duplicates, harmonize as hz, stats, units
from aquaspark.plans import analysis, jobs
from aquaspark.plans.inputs import GROUPS
from aquaspark.sources.storage import read_summary_csv, write_summary_csv
from aquaspark.sources.tables import read_raw_results, read_table

R = 6371010.0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_colocated_clusters_match_union_find(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    st = read_table(spark, base, "wq_stations")
    got = {r["site_id"]: (r["cluster_id"], r["cluster_size"], r["n_orgs"]) for r in clusters.colocated_clusters(st).collect()}
    pts = jobs.harmonize_datum(spark, base).where("lon is not null and lat is not null").toPandas()
    orgs = dict(st.select("site_id", "org_id").collect())
    lon, lat = np.radians(pts.lon.to_numpy()), np.radians(pts.lat.to_numpy())
    xyz = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    ang = np.arccos(np.clip(xyz @ xyz.T, -1, 1))
    parent = list(range(len(pts)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, j in zip(*np.nonzero(ang * R <= 10.0)):
        parent[find(i)] = find(j)
    groups = {}
    for i, s in enumerate(pts.site_id):
        groups.setdefault(find(i), []).append(s)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            cid = min(members, key=lambda s: s.encode("utf-8"))
            n_orgs = len({orgs[m] for m in members if orgs[m] is not None})
            for m in members:
                want[m] = (cid, len(members), n_orgs)
    assert got == want


def test_colocated_clusters_link_chains(spark):
    # Made-up stations 8 m apart along a parallel: a chain of three, plus one far away.
    step = 8.0 / R / math.cos(math.radians(45.0))
    rows = [("s1", "o1", 10.0, 45.0, "WGS84"), ("s2", "o2", 10.0 + math.degrees(step), 45.0, "WGS84"),
            ("s3", None, 10.0 + 2 * math.degrees(step), 45.0, "WGS84"), ("s4", "o1", 11.0, 45.0, "WGS84")]
    df = spark.createDataFrame(rows, "site_id string, org_id string, lon double, lat double, datum string")
    got = {r["site_id"]: tuple(r)[1:] for r in clusters.colocated_clusters(df).collect()}
    assert got == {"s1": ("s1", 3, 2), "s2": ("s1", 3, 2), "s3": ("s1", 3, 2)}


def test_approx_distinct_sites_within_bounds(spark, base):
    got = {r["characteristic"]: (r["n_sites_approx"], r["n_records"]) for r in analysis.approx_distinct_sites(spark, base).collect()}
    exact = {
        r["characteristic"]: (r["n"], r["m"])
        for r in read_table(spark, base, "wq_results").groupBy("characteristic")
        .agg(F.count_distinct("site_id").alias("n"), F.count(F.lit(1)).alias("m")).collect()
    }
    assert set(got) == set(exact)
    for k, (n, m) in exact.items():
        approx, records = got[k]
        assert records == m
        assert approx == n if n < 100 else abs(approx - n) <= 0.05 * n


def test_approx_value_quantiles_rank_bounds(spark, base):
    got = analysis.approx_value_quantiles(spark, base).collect()
    usable = stats.usable(jobs.harmonized(spark, base)).select("parameter", "unit", "value").toPandas()
    assert got
    for r in got:
        g = usable[(usable.parameter == r["parameter"]) & ((usable.unit == r["unit"]) if r["unit"] is not None else usable.unit.isna())]
        vals = np.sort(g.value.to_numpy())
        n = len(vals)
        assert r["n_values"] == n
        for q, v in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            lo = np.searchsorted(vals, v, "left") + 1
            hi = np.searchsorted(vals, v, "right")
            assert hi >= lo, "returned value occurs in the group"
            # the value at rank r covers the ranks (r - 1, r]
            assert hi >= q * n - 0.01 * n and lo - 1 <= q * n + 0.01 * n


def test_unit_inference_held_out_accuracy(spark, base):
    from aquaspark.operators import unit_inference as ui

    temps = hz.map_parameters(hz.format_columns(read_table(spark, base, "wq_results")), read_table(spark, base, "param_crosswalk"), ["temperature"])
    temps = temps.where((F.col("parameter") == "temperature") & F.col("value").isNotNull())
    rows = temps.join(read_table(spark, base, "wq_stations").select("site_id", "state_code"), "site_id", "left").withColumn(
        "cls", ui.known_unit_class(F.col("unit"))
    ).where(F.col("cls").isNotNull())
    held = F.pmod(F.xxhash64("result_id"), F.lit(5)) == 0
    model = ui.fit(rows.where(~held))
    pred = ui.predict(rows.where(held), model).toPandas()
    truth = pred.cls.map({"C": ui.CELSIUS, "F": ui.FAHRENHEIT})
    accuracy = float((pred.predicted_unit == truth).mean())
    assert len(pred) > 100 and accuracy >= 0.85, accuracy


def levenshtein_substring(term, text, k):
    """Smallest edit distance between ``term`` and any substring of ``text`` (free start and end)."""
    prev = [0] * (len(text) + 1)
    for i, tc in enumerate(term, 1):
        cur = [i] + [0] * len(text)
        for j, c in enumerate(text, 1):
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (tc != c))
        prev = cur
    return min(prev) <= k


def test_similar_characteristics_brute_force(spark, base):
    got = {(r["parameter"], r["char_name"]): r["already_selected"] for r in jobs.similar_characteristics(spark, base).collect()}
    names = [r[0] for r in read_table(spark, base, "char_vocab").where("char_name is not null").select("char_name").distinct().collect()]
    cw = {(r[0], r[1]) for r in read_table(spark, base, "param_crosswalk").collect()}
    want = {}
    for p in GROUPS:
        k = math.ceil(len(p) / 10)
        for n in names:
            if levenshtein_substring(p.lower(), n.lower(), k):
                want[(p, n)] = (p, n) in cw
    assert got == want
    assert ("conductivity", "Productivity, primary") in want or not any("Productivity" in n for n in names)
    assert all(n != "Conductance, specific" for (_, n) in want)


def test_csv_summary_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up summary rows with blanks, commas, quotes and line breaks.
    rows = [(" lead", 'a,"b"', "x\ny", 3), ("trail ", None, "", 1), ("NA", "z", "u", 2)]
    df = spark.createDataFrame(rows, "parameter string, characteristic string, unit string, n_records bigint")
    path = write_summary_csv(df, str(tmp_path / "s"), ["parameter"])
    assert len([f for f in (tmp_path / "s").iterdir() if f.name.endswith(".csv")]) == 1
    back = {tuple(r) for r in read_summary_csv(spark, path, "parameter string, characteristic string, unit string, n_records bigint").collect()}
    assert back == {(" lead", 'a,"b"', "x\ny", 3), ("trail ", None, "", 1), (None, "z", "u", 2)}


def test_ingest_refuses_exports_lacking_required_columns(spark, base, tmp_path):
    path = str(tmp_path / "partial")
    read_table(spark, base, "wq_results").drop("limit_value").limit(5).write.parquet(path)
    with pytest.raises(ValueError, match="limit_value"):
        read_raw_results(spark, path)


def test_quarantine_splits_every_row_once(spark, base):
    quarantined = jobs.quarantine_invalid_rows(spark, base)
    n_all = read_table(spark, base, "wq_results").count()
    clean = read_table(spark, base, "wq_results").where(
        F.col("site_id").isNotNull() & F.col("characteristic").isNotNull() & F.col("start_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
        & F.try_to_date("start_date", "yyyy-MM-dd").isNotNull()
    ).count()
    assert quarantined.count() + clean == n_all


def test_unit_rules_are_idempotent(spark, odd):
    mapped = hz.map_parameters(hz.format_columns(read_table(spark, odd, "wq_results")), read_table(spark, odd, "param_crosswalk"), GROUPS)
    once = units.apply_cleaners(mapped)
    twice = units.apply_cleaners(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_keep_first_duplicate_orders_nulls_last(spark):
    # Made-up rows: one key, three versions; the null comment sorts last.
    schema = "org_id string, site_id string, start_date string, start_time string, characteristic string, comment_text string"
    df = spark.createDataFrame([("o", "s", "d", None, "c", None), ("o", "s", "d", None, "c", "b"), ("o", "s", "d", None, "c", "a")], schema)
    got = duplicates.keep_first_duplicate(df).collect()
    assert [r["comment_text"] for r in got] == ["a"]


def test_format_columns_refuses_dropping_read_columns(spark, base):
    with pytest.raises(ValueError):
        hz.format_columns(read_table(spark, base, "wq_results"), drop=["unit"])
    kept = hz.format_columns(read_table(spark, base, "wq_results"), drop=["no_such_column", "activity_id"])
    assert "activity_id" not in kept.columns


def test_harmonize_records_writes_by_parameter(spark, base):
    table = jobs.harmonize_records(spark, base)
    assert table.count() > 0
    assert table.columns[-2:] == ["parameter", "flag_missing_result"]


def test_flag_missing_matches_phrases_in_any_case(spark):
    # Made-up comments.
    schema = "value double, limit_value double, detection_condition string, comment_text string"
    df = spark.createDataFrame(
        [(1.0, None, None, "Sample NOT ANALYZED"), (1.0, None, "Not Reported", None), (None, None, None, None),
         (1.0, None, None, "fine"), (None, 0.5, None, None)], schema)
    assert [r["flag_missing_result"] for r in hz.flag_missing_results(df).collect()] == [True, True, True, False, False]


def test_exact_median_matches_numpy_on_skewed_groups(spark):
    # Made-up values: one heavy group with repeats, an even-sized group, a null key, one value.
    rng = np.random.default_rng(7)
    rows = [("heavy", float(v)) for v in rng.integers(0, 50, 5000)]
    rows += [("even", 1.0), ("even", 4.0), ("even", 2.0), ("even", 10.0)]
    rows += [(None, 3.0), (None, 5.0), (None, 4.0), ("single", 9.5), ("single", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r["median_value"] for r in stats.exact_median(df, ["g"], "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        want[g] = float(np.median(vals))
    assert got == pytest.approx(want)


def test_site_sampling_gaps_match_pandas(spark, base):
    got = {tuple(r) for r in analysis.site_sampling_gaps(spark, base).collect()}
    # rows need only a parameter and a valid date here, not a usable value
    h = jobs.harmonized(spark, base).withColumn("d", F.try_to_date("start_date", "yyyy-MM-dd")).where(
        F.col("parameter").isNotNull() & F.col("d").isNotNull() & F.col("start_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
    ).select("site_id", "parameter", "d").distinct().toPandas()
    want = set()
    for (site, param), g in h.groupby(["site_id", "parameter"], dropna=False):
        days = sorted(g.d)
        for a, b in zip(days, days[1:]):
            if (b - a).days > 365:
                want.add((None if site != site else site, param, a, b, (b - a).days))
    assert got == want and want
