"""Results stored in buckets by site and characteristic, so that extraction reads them without a shuffle.

A bucket is read by one task. Pairs of site and characteristic that hold more than a bucket's share of the rows, such as
those of a continuous monitor, therefore lie in a plain table beside it. There are fewer of them than buckets, so
what is looked up there is small enough to broadcast.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAIR = ["site_id", "characteristic"]
DEFAULT_BUCKETS = 256


@dataclass(frozen=True)
class SiteBuckets:
    """Two parts of a results table: one in buckets, and the rows of the pairs that are too large for one."""

    bucketed: DataFrame
    large: DataFrame


def _table_name(path: str) -> str:
    return f"site_buckets_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def write_site_buckets(results: DataFrame, path: str, n_buckets: int = DEFAULT_BUCKETS) -> SiteBuckets:
    """Store ``results`` below ``path`` and return them from there."""
    spark = results.sparkSession
    sizes = results.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"))
    share = results.count() / n_buckets
    large = sizes.where(F.col("n") > share).select(*PAIR, F.lit(True).alias("__large"))
    marked = results.join(F.broadcast(large), PAIR, "left").select(*results.columns, "__large")
    marked.where("__large").drop("__large").write.mode("overwrite").parquet(f"{path}/large")
    # Arranged by bucket before writing, so that each bucket gets few files.
    bucket = F.pmod(F.hash(*PAIR), F.lit(n_buckets))
    arranged = marked.where("__large is null").withColumn("__bucket", bucket).hint("rebalance", "__bucket").drop("__bucket", "__large")
    spark.sql(f"DROP TABLE IF EXISTS {_table_name(path)}")
    arranged.write.mode("overwrite").option("path", f"{path}/bucketed").bucketBy(n_buckets, *PAIR).sortBy(*PAIR).saveAsTable(_table_name(path))
    return open_site_buckets(spark, path, n_buckets)


def open_site_buckets(spark: SparkSession, path: str, n_buckets: int = DEFAULT_BUCKETS) -> SiteBuckets:
    """The table that :func:`write_site_buckets` stored, in any session."""
    large = spark.read.parquet(f"{path}/large")
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in large.schema)
        keys = ", ".join(PAIR)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {n_buckets} BUCKETS LOCATION '{path}/bucketed'")
    return SiteBuckets(spark.table(name), large)
