"""Streaming jobs over a folder of tables: the results file is read as a stream of deliveries.

Each job runs its query with an ``availableNow`` trigger (process what has arrived, then stop),
keeps its checkpoint under the session's shared folder, and returns the target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquaspark.plans import inputs
from aquaspark.session import ensure_checkpoint_dir, new_output_dir
from aquaspark.sources.merge import latest_by, read_merged
from aquaspark.streaming import results as sr

RESULTS_FILE = "wq_results.parquet"


def _stream(spark: SparkSession, base: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    schema = inputs.results(spark, base).schema
    table = f"{base}/{RESULTS_FILE}"
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    # A stream reads folders only: the table's own one, or for a single file the one around it.
    if files.getFileStatus(path).isDirectory():
        return sr.read_results_stream(spark, table, schema)
    return sr.read_results_stream(spark, base, schema, RESULTS_FILE)


def stream_results_ingest(spark: SparkSession, base: str) -> DataFrame:
    out = new_output_dir(spark, "stream_results_ingest")
    stream = _stream(spark, base)
    sr.ingest_results(stream, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{out}/table")


def stream_upsert_latest(spark: SparkSession, base: str) -> DataFrame:
    out = new_output_dir(spark, "stream_upsert_latest")
    stream = _stream(spark, base)
    sr.upsert_latest(stream, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return read_merged(spark, f"{out}/table", stream.schema, latest_by(["result_id"], "loaded_at"))


def stream_arrival_counts(spark: SparkSession, base: str) -> DataFrame:
    out = new_output_dir(spark, "stream_arrival_counts")
    sr.arrival_counts(_stream(spark, base), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return read_merged(spark, f"{out}/table", sr.ARRIVAL_SCHEMA, sr.latest_counts)


def stream_harmonize_records(spark: SparkSession, base: str, period: str | None = "year") -> DataFrame:
    """The table has one layout for all sizes: partitions by load ``period`` above the buckets, so
    that a micro-batch touches only the periods that it holds."""
    out = new_output_dir(spark, "stream_harmonize_records")
    stream = _stream(spark, base)
    crosswalk = inputs.crosswalk(spark, base)
    sr.harmonize_stream(
        stream, crosswalk, f"{out}/table", f"{out}/checkpoint", inputs.GROUPS, period=period
    ).awaitTermination()
    schema = sr.harmonized_schema(spark, stream.schema, crosswalk, inputs.GROUPS)
    return sr.read_harmonized(spark, f"{out}/table", schema, period=period)
