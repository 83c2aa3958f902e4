"""Reading the input tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aquaspark.session import new_output_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Rows that go to Python at once. Spark's default of 10,000 suits numbers; as many texts take several copies of tens of megabytes.
BATCH_ROWS = 1000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within it, rows with texts go to Python and back in small batches, so that a task holds few texts at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _stored(df: DataFrame, path: str) -> DataFrame:
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back, so that later steps, and
    retries after a lost executor, start from the files."""
    return _stored(df, new_output_dir(df.sparkSession, job))


@contextmanager
def passing(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """As :func:`written`, for a large table that only serves to write the next: its files go at the end of the block."""
    spark, path = df.sparkSession, new_output_dir(df.sparkSession, job)
    yield _stored(df, path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
