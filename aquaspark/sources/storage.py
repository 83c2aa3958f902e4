"""Sinks: summary logs as CSV, and partitioned Parquet tables read back with a fixed schema."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options that keep text exactly: no trimming, quotes doubled, line breaks inside quotes.
_EXACT_CSV = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


@contextmanager
def unsorted_writes(spark: SparkSession, most: int = 16) -> Iterator[None]:
    """Within it, a task that writes rows of up to ``most`` partitions keeps a file open for each, instead of
    sorting its rows by partition first. Such a sort would hold, or spill, all that the task writes."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_summary_csv(df: DataFrame, path: str, order_by: Sequence[str | Column] | None = None) -> str:
    """Write a summary log as a single CSV file with a header, ``NA`` for null.

    Summaries are aggregates (one row per characteristic or unit), so a single output file is
    cheap; the sort happens before the files are merged into one.
    """
    out = df.orderBy(*order_by) if order_by else df
    (
        out.coalesce(1).write.mode("overwrite").options(**_EXACT_CSV)
        .option("nullValue", "NA").option("emptyValue", '""').csv(path)
    )
    return path


def read_summary_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a summary log written by :func:`write_summary_csv` with its declared schema."""
    return spark.read.options(**_EXACT_CSV).option("nullValue", "NA").schema(schema).csv(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite") -> str:
    """Write Parquet partitioned by ``partition_by`` without a shuffle.

    Every task writes one file per partition value it
    holds, so a heavy value is spread over all tasks instead of one. Overwriting replaces the whole
    table, whatever the session's overwrite mode, so no partition of an earlier run stays.
    """
    with unsorted_writes(df.sparkSession):
        df.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    return path


def write_partitioned_csv(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite") -> str:
    """Write CSV with a header, one folder per value of ``partition_by`` (for example one per
    download batch), keeping text exactly: no trimming, quotes doubled, no null marker."""
    (
        df.sortWithinPartitions(*partition_by).write.mode(mode).option("partitionOverwriteMode", "static").options(**_EXACT_CSV)
        .partitionBy(*partition_by).csv(path)
    )
    return path


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    """Read partitioned Parquet with an explicit schema, so digit-only partition values such as
    cell ids or watershed codes stay text, and restore the column order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def write_summary(df: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    """Compute a summary once: write it as the table ``<path>/table``, save that as the CSV log
    ``<path>/log``, and return the table."""
    write_table(df, f"{path}/table")
    summary = df.sparkSession.read.schema(df.schema).parquet(f"{path}/table")
    write_summary_csv(summary, f"{path}/log", order_by)
    return summary


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path
