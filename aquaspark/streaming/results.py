"""Streaming versions of ingest, upsert, arrival counting and harmonization.

Deliveries arrive as Parquet files in a folder. Each job reads them with ``readStream``, keeps
its progress (and any aggregation state) in a checkpoint folder, and writes to a target whose
update is idempotent per micro-batch, so a stop and restart from the checkpoint neither loses
nor doubles rows. No watermark is set: contributors upload old samples at unknown lags, and a
watermark on sample or load time would drop valid records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aquaspark.functions.text import iso_date, utc_date
from aquaspark.operators import harmonize as hz
from aquaspark.operators.duplicates import unsigned_zeros
from aquaspark.operators.units import apply_cleaners
from aquaspark.sources.merge import DEFAULT_BUCKETS, distinct_rows, latest_by, merge_into, read_merged


def read_results_stream(
    spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Result deliveries as a stream: every Parquet file in ``folder`` whose name matches
    ``file_glob``, read with a fixed schema. A table stored as a folder of part files is itself
    such a ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_results(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every delivered row, unchanged, to a Parquet table exactly once.

    The file sink commits each micro-batch in its metadata log together with the source offsets
    in the checkpoint, so a restarted query skips committed batches and readers of the table see
    only committed files.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", target)
    return _start(writer, checkpoint, available_now, processing_time)


def upsert_latest(
    stream: DataFrame, target: str, checkpoint: str, key: str = "result_id", order: str = "loaded_at",
    n_buckets: int = DEFAULT_BUCKETS, available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep one row per ``key`` in ``target``: the one with the greatest ``order``.

    Each micro-batch is merged into the buckets it touches; an older version arriving later never
    replaces a newer one, and a replayed batch changes nothing.
    """
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, target, batch, [key], latest_by([key], order), n_buckets)

    return _start(stream.writeStream.foreachBatch(merge).outputMode("append"), checkpoint, available_now, processing_time)


def arrival_counts_frame(stream: DataFrame, late_days: int = 365) -> DataFrame:
    """Running rows per load day (UTC) and organization, and how many arrived more than
    ``late_days`` after sampling."""
    load_date = utc_date("loaded_at")
    sampled = iso_date("start_date")
    late = F.coalesce(F.datediff(load_date, sampled) > F.lit(late_days), F.lit(False))
    return stream.groupBy(load_date.alias("load_date"), F.col("org_id")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(late).alias("n_late")
    )


def latest_counts(df: DataFrame) -> DataFrame:
    """Reduction keeping the newest counts per key. They only grow, so these are the largest."""
    best = F.max(F.struct("n_records", "n_late"))
    return df.groupBy("load_date", "org_id", "bucket").agg(best.alias("__b")).select(
        "load_date", "org_id", "bucket", "__b.n_records", "__b.n_late"
    )


def arrival_counts(
    stream: DataFrame, target: str, checkpoint: str, n_buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain arrival counts in ``target``; the aggregation state lives in the checkpoint and
    each micro-batch's changed keys replace their rows in the table."""
    spark = stream.sparkSession
    counts = arrival_counts_frame(stream)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, target, batch, ["load_date", "org_id"], latest_counts, n_buckets)

    return _start(counts.writeStream.foreachBatch(merge).outputMode("update"), checkpoint, available_now, processing_time)


ARRIVAL_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("org_id", T.StringType()),
    T.StructField("n_records", T.LongType()), T.StructField("n_late", T.LongType()),
])


def harmonize_stream(
    stream: DataFrame, crosswalk: DataFrame, target: str, checkpoint: str,
    groups=("temperature", "conductivity"), n_buckets: int = DEFAULT_BUCKETS, period: str | None = None,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the deduplicated, formatted, mapped and flagged rows current in ``target``.

    Exact duplicates share their result_id and load time, so they meet in one partition and are
    removed across micro-batches. With a load ``period`` a
    micro-batch adds only to the buckets of the load periods it holds. Unit conversion is a projection applied on read (see :func:`read_harmonized`),
    so it always follows deduplication, as in the batch job.
    """
    spark = stream.sparkSession
    lookup = hz.parameter_lookup(crosswalk, list(groups))

    def finish(rows: DataFrame) -> DataFrame:
        return hz.flag_missing_results(hz.attach_parameters(unsigned_zeros(hz.format_columns(rows)), lookup))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Once blanks are null, rows are copies just if they are after formatting.
        merge_into(spark, target, hz.null_blanks(batch), ["result_id"], distinct_rows, n_buckets, period, finish=finish)

    return _start(stream.writeStream.foreachBatch(merge).outputMode("append"), checkpoint, available_now, processing_time)


def harmonized_schema(spark: SparkSession, results_schema: T.StructType, crosswalk: DataFrame, groups) -> T.StructType:
    empty = spark.createDataFrame([], results_schema)
    return hz.flag_missing_results(hz.map_parameters(hz.format_columns(empty), crosswalk, list(groups))).schema


def read_harmonized(
    spark: SparkSession, target: str, schema: T.StructType, cleaners=None, period: str | None = None
) -> DataFrame:
    """The analysis table kept by :func:`harmonize_stream`, with units converted."""
    return apply_cleaners(read_merged(spark, target, schema, distinct_rows, period), cleaners)
