"""Work on repeated rows leaves the others where they are."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from aquaspark.operators import common
from aquaspark.operators.duplicates import exact_dedup
from aquaspark.operators.harmonize import flag_missing_results, format_columns, harmonize, map_parameters
from aquaspark.plans import jobs
from aquaspark.sources.merge import latest_by
from aquaspark.sources.storage import unsorted_writes


def rows(df):
    return Counter(str(tuple(row)) for row in df.collect())


@pytest.fixture(scope="module")
def results(spark, base):
    """Results with exact copies, copies that only differ in how a blank is written, negative zeros, and rows without id."""
    read = spark.read.parquet(f"{base}/wq_results.parquet").limit(2000).cache()
    blank = read.where("unit is null").limit(50).withColumn("unit", F.lit("NA"))
    zero = read.limit(60).withColumns({"result_id": F.concat("result_id", F.lit("-z")), "value": F.lit("-0.0")})
    nameless = read.limit(40).withColumn("result_id", F.lit(None).cast("string"))
    return read.union(read.limit(30)).union(blank).union(zero).union(nameless).union(nameless).cache()


@pytest.mark.parametrize("bits", [common.FILTER_BITS, 64])
def test_only_repeated_keys_are_set_apart(spark, monkeypatch, bits):
    monkeypatch.setattr(common, "FILTER_BITS", bits)
    df = spark.createDataFrame([(f"k{i}", None, i) for i in range(3000)] + [("k7", None, -1), (None, None, 1), (None, None, 2)], "a string, b string, n int")
    repeated, single = common.split_repeated(df, ["a", "b"])
    assert rows(repeated) + rows(single) == rows(df)
    assert {("k7", None, 7), ("k7", None, -1), (None, None, 1), (None, None, 2)} <= {tuple(row) for row in repeated.collect()}
    # With room in the filter, no other row moves.
    assert bits == 64 or repeated.count() == 4


def test_copies_are_removed_without_moving_single_rows(spark, results):
    assert rows(exact_dedup(results)) == rows(results.distinct())
    repeated, single = common.split_repeated(results, ["result_id", "loaded_at"])
    assert single.count() > 1500 and repeated.count() < 600


def test_deduplicated_rows_are_stored_as_a_compressed_table(spark, base):
    files = jobs.exact_dedup(spark, base).inputFiles()
    assert files and all(f.endswith(".parquet") for f in files)


def test_harmonized_rows_equal_those_with_copies_removed_last(spark, base, results):
    crosswalk = spark.read.parquet(f"{base}/param_crosswalk.parquet")
    last = flag_missing_results(map_parameters(format_columns(results), crosswalk, ["temperature"])).distinct()
    got = harmonize(results, crosswalk, ["temperature"], {})
    assert got.schema == last.schema and rows(got) == rows(last)


def test_latest_versions_equal_those_of_a_sort(spark, results):
    staged = results.withColumn("bucket", F.lit(1))
    got = {r["result_id"]: r["loaded_at"] for r in latest_by(["result_id"], "loaded_at")(staged).collect()}
    want = {r[0]: r[1] for r in results.groupBy("result_id").agg(F.max("loaded_at")).collect()}
    assert got == want and latest_by(["result_id"], "loaded_at")(staged).count() == len(want)


def test_writers_setting_is_restored(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with pytest.raises(KeyError), unsorted_writes(spark, 3):
        assert spark.conf.get(name) == "3"
        raise KeyError
    assert spark.conf.get(name) == before
