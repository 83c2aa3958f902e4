"""Properties (generated inputs) and physical-plan checks."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aquaspark.operators import batching, duplicates
from aquaspark.operators import harmonize as hz
from aquaspark.plans import download
from aquaspark.plans.inputs import GROUPS
from aquaspark.sources.tables import read_table
from tests.oracle import rows_of, spark_rows


@given(
    counts=st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=60),
    max_sites=st.integers(min_value=1, max_value=8),
    max_results=st.integers(min_value=1, max_value=500),
)
def test_cap_bins_hold_caps_and_close_only_when_needed(counts, max_sites, max_results):
    counts = sorted(counts, reverse=True)
    bins = list(batching.cap_bins(counts, max_sites, max_results))
    assert bins[0] == 1 and all(b - a in (0, 1) for a, b in zip(bins, bins[1:]))
    for b in set(bins):
        members = [c for c, x in zip(counts, bins) if x == b]
        assert len(members) <= max_sites
        assert sum(members) <= max_results or len(members) == 1
    # a bin closes only when the next entry would break a cap
    for i in range(1, len(counts)):
        if bins[i] != bins[i - 1]:
            members = [c for c, x in zip(counts, bins) if x == bins[i - 1]]
            assert len(members) + 1 > max_sites or sum(members) + counts[i] > max_results


site_rows = st.lists(
    st.tuples(
        st.sampled_from(["A-1", "A-2", "B-7", "C-3", "D-9", "/x1", "E-5", "F-6"]),
        st.sampled_from(["10", "20"]),
        st.sampled_from(["Temp", "Cond"]),
        st.integers(min_value=0, max_value=300),
    ),
    min_size=1, max_size=12, unique_by=lambda t: (t[0], t[2]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=site_rows)
def test_plan_places_every_row_once_within_caps(spark, rows):
    data = [(s, 1.0, 1.0, "WGS84", g, c, n) for s, g, c, n in rows]
    sc = spark.createDataFrame(
        data, "site_id string, lon double, lat double, datum string, grid_id string, characteristic string, results_count bigint"
    )
    plan = batching.plan_batches(sc, max_sites=3, max_results=250).toPandas()
    assert len(plan) == len(rows)
    assert not plan.duplicated(["site_id", "characteristic"]).any()
    good = plan[plan.pull_by_id]
    for _, g in good.groupby("download_grp"):
        assert g.grid_id.nunique() == 1 and g.characteristic.nunique() == 1
        assert len(g) <= 3 and (g.results_count.sum() <= 250 or len(g) == 1)
    assert set(plan[~plan.pull_by_id].site_id) <= {"/x1"}


def test_deduplication_and_first_row_are_idempotent(spark, odd):
    raw = read_table(spark, odd, "wq_results")
    once = duplicates.keep_first_duplicate(raw)
    assert rows_of(spark_rows(duplicates.keep_first_duplicate(once))) == rows_of(spark_rows(once))
    formatted = hz.format_columns(raw)
    d1 = hz.exact_dedup(formatted)
    assert d1.count() == hz.exact_dedup(d1).count()


def test_harmonization_does_not_depend_on_partitioning(spark, base):
    raw = read_table(spark, base, "wq_results")
    cw = read_table(spark, base, "param_crosswalk")
    a = hz.harmonize(raw, cw, GROUPS)
    b = hz.harmonize(raw.repartition(7, "org_id").sortWithinPartitions(F.desc("loaded_at")), cw, GROUPS)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_harmonization_runs_without_python_and_broadcasts_the_crosswalk(spark, base):
    h = hz.harmonize(read_table(spark, base, "wq_results"), read_table(spark, base, "param_crosswalk"), GROUPS)
    plan = _plan(h)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    h.write.format("noop").mode("overwrite").save()
    final = h._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final or "BroadcastExchange" in final


def test_harmonization_looks_for_blank_markers_once(spark, base):
    h = hz.harmonize(read_table(spark, base, "wq_results"), read_table(spark, base, "param_crosswalk"), GROUPS)
    plan = h._jdf.queryExecution().optimizedPlan().toString()
    # Once where rows are read that may be copies, and once where the others are.
    assert plan.count("CASE WHEN org_id#") == 2


def test_results_are_counted_before_they_meet_the_stations(spark, base):
    plan = download.inventory_counts(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    # The plan is a tree printed from the top: what comes later runs earlier.
    assert plan.index("LeftSemi") < plan.index("Aggregate [site_id")
