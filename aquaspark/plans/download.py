"""Inventory and download phases as jobs over a folder of tables, and the whole request chained.

Jobs that the pipeline persists (inventory, batch plan, per-batch records, stations, logs) write
under a new folder below the session's shared ``spark.checkpoint.dir`` and return what they
wrote, read back with an explicit schema, so later steps start from the written table rather
than from a long lineage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.operators import batching, extract, inventory, spatial, vocabulary
from aquaspark.plans import inputs
from aquaspark.plans.harmonize_phase import run_harmonize
from aquaspark.plans.request import DEFAULT_REQUEST, Request
from aquaspark.session import ensure_checkpoint_dir, new_output_dir
from aquaspark.sources import versions
from aquaspark.sources.site_buckets import write_site_buckets
from aquaspark.sources.storage import read_summary_csv, write_summary, write_summary_csv

log = logging.getLogger(__name__)

#: Two river basins and the states whose stations count; no area.
WATERSHED_REQUEST = replace(
    DEFAULT_REQUEST, aoi_id=None, huc8_prefixes=("03", "1118"), state_codes=("21", "28", "31", "32", "36", "37", "51")
)

INVENTORY_SUMMARY_SCHEMA = "characteristic string, n_sites bigint, n_records bigint"


def request_names(spark: SparkSession, base: inputs.Source, request: Request = DEFAULT_REQUEST) -> list[str]:
    """Crosswalk names of the request's groups (no vocabulary check)."""
    return vocabulary.group_names(inputs.crosswalk(spark, base), list(request.groups))


def valid_request_names(spark: SparkSession, base: inputs.Source, request: Request = DEFAULT_REQUEST) -> list[str]:
    """Crosswalk names of the request's groups that the vocabulary accepts."""
    return vocabulary.valid_names(inputs.crosswalk(spark, base), inputs.vocab(spark, base), list(request.groups))


def _write_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_plan(spark: SparkSession, plan: DataFrame, path: str) -> DataFrame:
    """Write a batch plan in label order (a sort of site-level rows, at the sink only)."""
    ordered = plan.orderBy(F.col("download_grp"), F.col("characteristic"), F.col("site_id"))
    return _write_read(spark, ordered, path)


# ---------------------------------------------------------------- jobs


def request_filter(spark: SparkSession, base: str) -> DataFrame:
    """Raw results matching the default request."""
    return inventory.request_filter(
        inputs.results(spark, base), inputs.stations(spark, base), request_names(spark, base), DEFAULT_REQUEST
    )


def request_filter_by_watershed(spark: SparkSession, base: str) -> DataFrame:
    """Raw results of stations in given watersheds and states, with or without coordinates."""
    names = request_names(spark, base, WATERSHED_REQUEST)
    return inventory.request_filter(inputs.results(spark, base), inputs.stations(spark, base), names, WATERSHED_REQUEST)


def inventory_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per site and characteristic, records matching the default request over the whole table."""
    return inventory.inventory_counts(
        inputs.results(spark, base), inputs.stations(spark, base), request_names(spark, base), DEFAULT_REQUEST
    )


def inventory_frame(spark: SparkSession, base: inputs.Source, request: Request = DEFAULT_REQUEST) -> DataFrame:
    return inventory.inventory_sites(
        inputs.results(spark, base), inputs.stations(spark, base), inputs.vertices(spark, base),
        valid_request_names(spark, base, request), request,
    )


def inventory_sites(spark: SparkSession, base: str) -> DataFrame:
    """The request's inventory inside its area, written as a table."""
    ensure_checkpoint_dir(spark)
    return _write_read(spark, inventory_frame(spark, base), new_output_dir(spark, "inventory_sites"))


def inventory_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per characteristic inventory rows and records, saved as the inventory log."""
    out = new_output_dir(spark, "inventory_summary")
    return write_summary(inventory.inventory_summary(inventory_frame(spark, base)), out, ["characteristic"])


def site_counts(spark: SparkSession, base: str) -> DataFrame:
    return inventory.site_counts(inventory_frame(spark, base))


def plan_download_batches(spark: SparkSession, base: str) -> DataFrame:
    """The batch plan of the default request, written as a table."""
    ensure_checkpoint_dir(spark)
    plan = batching.plan_batches(inventory.site_counts(inventory_frame(spark, base)))
    return write_plan(spark, plan, new_output_dir(spark, "plan_download_batches"))


def plan_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    return batching.plan_diagnostics(inventory.site_counts(inventory_frame(spark, base)))


def bad_site_ids(spark: SparkSession, base: str) -> DataFrame:
    return batching.bad_site_ids(inputs.stations(spark, base))


def site_groups(spark: SparkSession, base: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return batching.station_site_groups(inputs.stations(spark, base))


def work_units(spark: SparkSession, base: str) -> DataFrame:
    """Every cell of the area x valid request name, with its record count."""
    request = DEFAULT_REQUEST
    cells = spatial.cells_in_aoi(spark, inputs.vertices(spark, base), request.aoi_id, request.buffer_m)
    return inventory.work_units(
        cells, valid_request_names(spark, base), inputs.results(spark, base), inputs.stations(spark, base),
        request_names(spark, base), request,
    )


# ---------------------------------------------------------------- extraction


def write_batches(spark: SparkSession, extracted: DataFrame, path: str) -> DataFrame:
    """Write extracted rows in one folder per batch label and read them back (labels as text).

    Rows are first clustered by batch (oversized batches split by adaptive execution), so each
    batch is written as a few files. Batches of an earlier download in the same place are gone afterwards."""
    versions.write_table(extract.cluster_by_batch(extracted), path, ["download_grp"])
    return versions.read_table(spark, path, extracted.schema)


def extract_frame(spark: SparkSession, base: inputs.Source, plan: DataFrame, request: Request = DEFAULT_REQUEST) -> DataFrame:
    results = inputs.results(spark, base)
    row_filter = request.result_predicate(request_names(spark, base, request))
    return extract.extract_batches(results, plan, row_filter)


@dataclass
class ExtractRun:
    plan: DataFrame
    records: DataFrame
    empty: DataFrame
    paths: dict[str, str] = field(default_factory=dict)


def run_extract(
    spark: SparkSession, base: inputs.Source, out_dir: str, plan: DataFrame | None = None, request: Request = DEFAULT_REQUEST
) -> ExtractRun:
    """Plan (unless given), extract and write the batches, and list the batches that came back
    empty; an empty batch does not stop the others."""
    ensure_checkpoint_dir(spark)
    if plan is None:
        plan = write_plan(
            spark, batching.plan_batches(inventory.site_counts(inventory_frame(spark, base, request))), f"{out_dir}/plan"
        )
    records = write_batches(spark, extract_frame(spark, base, plan, request), f"{out_dir}/records")
    status = _write_read(spark, extract.batch_completeness(plan, records), f"{out_dir}/batch_status")
    empty = _write_read(
        spark, status.where("status = 'empty'").drop("n_records_actual", "status"), f"{out_dir}/empty_batches"
    )
    n_empty = empty.count()
    if n_empty:
        log.warning("%d planned batches returned no records; see %s/empty_batches", n_empty, out_dir)
    return ExtractRun(plan, records, empty, {"plan": f"{out_dir}/plan", "records": f"{out_dir}/records"})


def extract_batch_records(spark: SparkSession, base: str) -> DataFrame:
    """Each planned batch's raw records, written in one folder per batch label."""
    ensure_checkpoint_dir(spark)
    return run_extract(spark, base, new_output_dir(spark, "extract_batch_records")).records


def extract_from_site_buckets(spark: SparkSession, base: str) -> DataFrame:
    """The planned batches' records, from results that are first stored in buckets by site and characteristic.

    Storing them pays off once several requests are extracted from the same results.
    """
    ensure_checkpoint_dir(spark)
    out = new_output_dir(spark, "extract_from_site_buckets")
    plan = write_plan(spark, batching.plan_batches(inventory.site_counts(inventory_frame(spark, base))), f"{out}/plan")
    buckets = write_site_buckets(inputs.results(spark, base), f"{out}/results")
    wanted = DEFAULT_REQUEST.result_predicate(request_names(spark, base))
    return write_batches(spark, extract.extract_from_buckets(buckets, plan, wanted), f"{out}/records")


def extract_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per characteristic distinct sites and rows of the extracted batches, saved as a log."""
    ensure_checkpoint_dir(spark)
    out = new_output_dir(spark, "extract_summary")
    summary = extract.extract_summary(run_extract(spark, base, out).records)
    write_summary_csv(summary, f"{out}/summary", ["characteristic"])
    return summary


def fetch_station_info(spark: SparkSession, base: str) -> DataFrame:
    """Station rows of every planned site, in groups of 500, with legacy alias columns."""
    ensure_checkpoint_dir(spark)
    out = new_output_dir(spark, "fetch_station_info")
    plan = write_plan(
        spark, batching.plan_batches(inventory.site_counts(inventory_frame(spark, base))), f"{out}/plan"
    )
    info = extract.station_info(inputs.stations(spark, base), extract.planned_site_groups(plan))
    return _write_read(spark, info, f"{out}/stations")


def reconcile_extract(spark: SparkSession, base: str) -> DataFrame:
    """Expected (inventory) against extracted counts per characteristic, saved and warned on."""
    ensure_checkpoint_dir(spark)
    out = new_output_dir(spark, "reconcile_extract")
    inv = _write_read(spark, inventory_frame(spark, base), f"{out}/inventory")
    expected = inventory.inventory_summary(inv)
    run = run_extract(spark, base, out, write_plan(spark, batching.plan_batches(inventory.site_counts(inv)), f"{out}/plan"))
    actual = extract.extract_summary(run.records)
    write_summary_csv(actual, f"{out}/extract_summary", ["characteristic"])
    reconciled = extract.reconcile(expected, actual)
    write_summary_csv(reconciled, f"{out}/reconciliation", ["characteristic"])
    extract.warn_mismatches(reconciled)
    return reconciled


# ---------------------------------------------------------------- whole request


class EmptyInventory(ValueError):
    """No site belongs to the request."""


@dataclass
class RequestRun:
    out_dir: str
    inventory: DataFrame
    plan: DataFrame
    records: DataFrame
    stations: DataFrame
    reconciliation: DataFrame
    harmonized: DataFrame


def run_request(spark: SparkSession, base: inputs.Source, request: Request = DEFAULT_REQUEST, out_dir: str | None = None) -> RequestRun:
    """Inventory, download and harmonize one request, writing every table and log.

    Outputs under ``out_dir``: ``inventory``, ``inventory_summary`` (CSV), ``plan``,
    ``records`` (a folder for each batch), ``empty_batches``, ``stations``, ``extract_summary`` and
    ``reconciliation`` (CSV), ``harmonized`` (a folder for each parameter) and ``record_summary`` (CSV).
    Fails, before writing anything else, when the inventory is empty.
    """
    ensure_checkpoint_dir(spark)
    out = out_dir or new_output_dir(spark, "request")
    inv_frame = inventory_frame(spark, base, request).checkpoint()
    if inv_frame.isEmpty():
        raise EmptyInventory("the inventory is empty: no site of the request holds matching records")
    inv = _write_read(spark, inv_frame, f"{out}/inventory")
    expected = inventory.inventory_summary(inv)
    write_summary_csv(expected, f"{out}/inventory_summary", ["characteristic"])

    plan = write_plan(spark, batching.plan_batches(inventory.site_counts(inv)), f"{out}/plan")
    run = run_extract(spark, base, out, plan, request)
    stations = _write_read(
        spark, extract.station_info(inputs.stations(spark, base), extract.planned_site_groups(plan)), f"{out}/stations"
    )
    actual = extract.extract_summary(run.records)
    write_summary_csv(actual, f"{out}/extract_summary", ["characteristic"])
    reconciled = extract.reconcile(expected, actual)
    write_summary_csv(reconciled, f"{out}/reconciliation", ["characteristic"])
    extract.warn_mismatches(reconciled)

    raw = run.records.drop("download_grp")
    harmonized = run_harmonize(spark, raw, inputs.crosswalk(spark, base), out, list(request.groups))
    return RequestRun(out, inv, plan, run.records, stations, reconciled, harmonized.table)


def end_to_end_request(spark: SparkSession, base: str) -> DataFrame:
    """The analysis table of the default request, after every phase has written its outputs."""
    return run_request(spark, base).harmonized


def end_to_end_by_watershed(spark: SparkSession, base: str) -> DataFrame:
    """The analysis table of a request by watersheds and states, after every phase has written its outputs."""
    return run_request(spark, base, WATERSHED_REQUEST).harmonized


def read_inventory_summary(spark: SparkSession, path: str) -> DataFrame:
    return read_summary_csv(spark, path, INVENTORY_SUMMARY_SCHEMA)


def batch_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per planned batch of the default request: expected and extracted records and whether the
    batch came back complete, empty, short or with a surplus; incomplete batches are retried."""
    ensure_checkpoint_dir(spark)
    run = run_extract(spark, base, new_output_dir(spark, "batch_completeness"))
    return extract.batch_completeness(run.plan, run.records)


def resume_extract(
    spark: SparkSession, base: inputs.Source, out_dir: str, plan: DataFrame, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Finish the download in ``out_dir``: extract the batches anew whose stored rows are not as many as planned.

    Complete batches are not touched, and incomplete ones are replaced all at once, so a run that stops halfway
    loses none. Returns all stored rows; ``resumed`` marks those of batches extracted now.
    """
    schema = inputs.results(spark, base).withColumn("download_grp", F.lit("")).schema
    stored = versions.read_table(spark, f"{out_dir}/records", schema)
    redo = _write_read(spark, extract.retry_plan(plan, stored), f"{out_dir}/retry_plan")
    versions.replace_partitions(extract.cluster_by_batch(extract_frame(spark, base, redo, request)), f"{out_dir}/records", ["download_grp"])

    records = versions.read_table(spark, f"{out_dir}/records", schema)
    expected = inventory.inventory_summary(plan.withColumnRenamed("results_count", "result_count"))
    reconciled = extract.reconcile(expected, extract.extract_summary(records))
    write_summary_csv(reconciled, f"{out_dir}/reconciliation", ["characteristic"])
    labels = redo.select("download_grp").distinct().withColumn("resumed", F.lit(True))
    return records.join(labels, "download_grp", "left").select(*schema.names, F.coalesce("resumed", F.lit(False)).alias("resumed"))
