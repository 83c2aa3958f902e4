"""Finished requests later on: bringing one up to date when what it asks for has changed, and comparing two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.functions.text import is_bad_id
from aquaspark.operators import batching, extract, inventory
from aquaspark.operators.common import null_safe_join
from aquaspark.operators.harmonize import harmonize
from aquaspark.plans import download, inputs
from aquaspark.plans.harmonize_phase import RECORD_SUMMARY_SCHEMA, record_summary
from aquaspark.plans.request import Request
from aquaspark.session import new_output_dir
from aquaspark.sources import versions
from aquaspark.sources.storage import exists, read_summary_csv, write_summary_csv, write_table

PAIR = ["site_id", "characteristic"]


def _stored_pairs(pairs: DataFrame) -> DataFrame:
    """A table of pairs written and read back. Its size is known then, so while it is small, results that meet it aren't shuffled."""
    path = write_table(pairs, new_output_dir(pairs.sparkSession, "update_pairs"))
    return pairs.sparkSession.read.schema(pairs.schema).parquet(path)


def _replace_pairs(stored: DataFrame, path: str, part: str, gone: DataFrame, new: DataFrame) -> None:
    """Take the pairs ``gone`` out of a stored table and put in the rows ``new``, both at once.

    Only partitions that lose a pair are written again; the others at most get new files.
    """
    losing = [r[0] for r in stored.join(gone, PAIR, "left_semi").select(part).distinct().collect()]
    left = stored.where(F.col(part).isin(losing)).join(gone, PAIR, "left_anti")
    names = {versions.partition_name(stored.sparkSession, part, value) for value in losing}
    versions.change_rows(left.select(*stored.columns), new.select(*stored.columns), path, [part], names)


def update_request(spark: SparkSession, source: inputs.Source, request: Request, out_dir: str) -> DataFrame:
    """Bring the output of an earlier request in ``out_dir`` in line with ``request``, and return its harmonized table.

    Areas, parameter groups and the station list may differ from the earlier request. Only records of pairs of site and
    characteristic that aren't stored yet, or not in the number that the results hold now, are extracted; pairs that no
    longer belong are taken out. ``reused`` marks rows of pairs that stayed. Dates, media and the minimum of records have
    to be those of the earlier request. A stop leaves each table as it was or as it should be, and the next update does the
    rest. Fails without changing anything if the new request finds no site.
    """
    found = _stored_pairs(download.inventory_frame(spark, source, request))
    if found.isEmpty():
        raise download.EmptyInventory("the inventory is empty: no site of the request holds matching records")
    wanted = found.select(*PAIR, F.col("result_count").alias("n"))

    # What is stored counts, not what an earlier plan says, so this also mends an update that stopped halfway.
    schema = inputs.results(spark, source).withColumn("download_grp", F.lit("")).schema
    records_path, table_path = f"{out_dir}/records", f"{out_dir}/harmonized"
    records = versions.read_table(spark, records_path, schema)
    stored = _stored_pairs(records.groupBy(*PAIR, "download_grp").agg(F.count(F.lit(1)).alias("n")))
    good = _stored_pairs(stored.join(wanted, [*PAIR, "n"]).select(*PAIR, "download_grp"))
    gone = stored.join(good, PAIR, "left_anti").select(*PAIR)

    # New batches are labelled by the update that made them, so no label is used twice.
    counts = inventory.site_counts(found)
    update = versions.current(spark, records_path).number + 1
    missing = counts.join(good, PAIR, "left_anti")
    plan = _stored_pairs(batching.plan_batches(missing).withColumn("download_grp", F.concat("download_grp", F.lit(f"_u{update}"))))
    new = extract.cluster_by_batch(download.extract_frame(spark, source, plan, request))
    _replace_pairs(records, records_path, "download_grp", gone, new)
    records = versions.read_table(spark, records_path, schema)
    kept = counts.join(good, PAIR).withColumn("pull_by_id", ~is_bad_id("site_id"))
    download.write_plan(spark, kept.select(*plan.columns).unionByName(plan), f"{out_dir}/plan")

    # The rows of a pair depend on its own records only, exact duplicates included.
    crosswalk, groups = inputs.crosswalk(spark, source), list(request.groups)
    anew = lambda rows: harmonize(rows.drop("download_grp"), crosswalk, groups)
    table_schema = anew(records.limit(0)).schema
    table = versions.read_table(spark, table_path, table_schema)
    there = _stored_pairs(table.select(*PAIR).distinct())
    stays = good.select(*PAIR).join(there, PAIR, "left_semi")
    rows = anew(records.join(stays, PAIR, "left_anti"))
    _replace_pairs(table, table_path, "parameter", there.join(stays, PAIR, "left_anti"), rows)
    table = versions.read_table(spark, table_path, table_schema)

    expected, actual = inventory.inventory_summary(found), extract.extract_summary(records)
    write_summary_csv(expected, f"{out_dir}/inventory_summary", ["characteristic"])
    write_summary_csv(actual, f"{out_dir}/extract_summary", ["characteristic"])
    reconciled = extract.reconcile(expected, actual)
    write_summary_csv(reconciled, f"{out_dir}/reconciliation", ["characteristic"])
    extract.warn_mismatches(reconciled)
    write_summary_csv(record_summary(table), f"{out_dir}/record_summary", ["parameter", "characteristic", "unit"])
    marked = good.select(*PAIR, F.lit(True).alias("reused"))
    return table.join(marked, PAIR, "left").select(*table.columns, F.coalesce("reused", F.lit(False)).alias("reused"))


LOGS = {
    "inventory": ("inventory_summary", download.INVENTORY_SUMMARY_SCHEMA), "download": ("extract_summary", download.INVENTORY_SUMMARY_SCHEMA),
    "harmonize": ("record_summary", RECORD_SUMMARY_SCHEMA),
}
ENTRY = ["log", "characteristic", "parameter", "unit"]


def saved_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The entries of a run's three logs. A run that found no site has none."""
    logs = spark.createDataFrame([], "log string, characteristic string, parameter string, unit string, n_sites bigint, n_records bigint")
    for name, (folder, schema) in LOGS.items():
        if exists(spark, f"{out_dir}/{folder}"):
            log = read_summary_csv(spark, f"{out_dir}/{folder}", schema).withColumn("log", F.lit(name))
            logs = logs.unionByName(log, allowMissingColumns=True)
    return logs


def compare_runs(spark: SparkSession, before: str, now: str) -> DataFrame:
    """Log entries whose numbers differ between the runs saved in two folders. An entry that a run lacks counts 0."""
    sides = [saved_logs(spark, out).withColumnsRenamed({"n_sites": f"n_sites_{side}", "n_records": f"n_records_{side}"}) for out, side in ((before, "before"), (now, "now"))]
    both = null_safe_join(*sides, ENTRY, "full")
    number = lambda name: F.coalesce(name, F.lit(0).cast("bigint"))
    # Harmonized records aren't counted by site.
    sites = lambda name: F.when(F.col("log") != "harmonize", number(name))
    numbers = both.select(*ENTRY, *[sites(c).alias(c) for c in ("n_sites_before", "n_sites_now")], *[number(c).alias(c) for c in ("n_records_before", "n_records_now")])
    return numbers.where(~F.col("n_sites_before").eqNullSafe(F.col("n_sites_now")) | (F.col("n_records_before") != F.col("n_records_now")))
