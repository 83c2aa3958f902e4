"""Harmonize phase: raw records to the analysis table, with its audit logs written."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.operators.harmonize import harmonize
from aquaspark.operators.units import Cleaner
from aquaspark.operators.vocabulary import group_names
from aquaspark.sources import versions
from aquaspark.sources.storage import read_summary_csv, unsorted_writes, write_summary_csv

log = logging.getLogger(__name__)

RECORD_SUMMARY_SCHEMA = "parameter string, characteristic string, unit string, n_records bigint"


def record_summary(harmonized: DataFrame, by: Sequence[str] = ("parameter", "characteristic", "unit")) -> DataFrame:
    """Harmonized rows per value of the columns ``by``; null is its own group.

    Columns that the table lacks are skipped and repeated names count once; with none left, one row counts all.
    """
    return harmonized.groupBy(*[c for c in dict.fromkeys(by) if c in harmonized.columns]).agg(F.count(F.lit(1)).alias("n_records"))


@dataclass
class HarmonizeRun:
    table: DataFrame
    table_path: str
    n_input: int
    n_output: int
    summary_path: str | None = None

    @property
    def n_removed_duplicates(self) -> int:
        return self.n_input - self.n_output


def run_harmonize(
    spark: SparkSession,
    results: DataFrame,
    crosswalk: DataFrame,
    out_dir: str,
    groups=("temperature", "conductivity"),
    cleaners=None,
    write_summary: bool = True,
) -> HarmonizeRun:
    """Harmonize ``results`` and write the table partitioned by parameter under ``out_dir``.

    Reports how many exact duplicates were removed (input rows minus written rows), and writes
    the record summary log. Reading the written table back cuts the lineage for later steps.
    """
    harmonized = harmonize(results, crosswalk, groups, cleaners)
    table_path = f"{out_dir}/harmonized"
    with unsorted_writes(spark):
        versions.write_table(harmonized, table_path, ["parameter"])
    table = versions.read_table(spark, table_path, harmonized.schema)
    n_input = results.count()
    # The record summary is one small pass over the written table; its total is the row count.
    summary = record_summary(table).cache()
    n_output = summary.agg(F.coalesce(F.sum("n_records"), F.lit(0))).first()[0]
    log.info("harmonization removed %d exact duplicate rows of %d", n_input - n_output, n_input)
    run = HarmonizeRun(table, table_path, n_input, n_output)
    spark.createDataFrame(
        [(n_input, n_output, n_input - n_output)], "n_input bigint, n_output bigint, n_removed bigint"
    ).coalesce(1).write.mode("overwrite").json(f"{out_dir}/dedup_count")
    if write_summary:
        run.summary_path = write_summary_csv(summary, f"{out_dir}/record_summary", ["parameter", "characteristic", "unit"])
    summary.unpersist()
    return run


def read_record_summary(spark: SparkSession, path: str) -> DataFrame:
    return read_summary_csv(spark, path, RECORD_SUMMARY_SCHEMA)


def update_parameter(
    spark: SparkSession, results: DataFrame, crosswalk: DataFrame, out_dir: str, parameter: str, cleaner: Cleaner
) -> DataFrame:
    """Apply a new or changed cleaner to one parameter of the table that :func:`run_harmonize` wrote.

    The parameter's rows are harmonized anew from the raw results, so running this twice converts
    nothing twice. Only their part of the table is rewritten; the record summary is brought up to date.
    """
    raw = results.where(F.col("characteristic").isin(group_names(crosswalk, [parameter])))
    rows = harmonize(raw, crosswalk, [parameter], {parameter: cleaner})
    versions.replace_partitions(rows.where(F.col("parameter") == parameter), f"{out_dir}/harmonized", ["parameter"])
    table = versions.read_table(spark, f"{out_dir}/harmonized", rows.schema)
    write_summary_csv(record_summary(table), f"{out_dir}/record_summary", ["parameter", "characteristic", "unit"])
    return table
