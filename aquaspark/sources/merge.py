"""Keyed merges into Parquet tables without a table format.

A merged table is stored partitioned by ``bucket = pmod(xxhash64(key), n_buckets)``, optionally
below the period in which the rows were loaded. A merge adds the reduced batch as new files, so it costs what the batch
costs, whichever buckets its keys fall into. Readers reduce what a partition's batches hold
together; a partition that has gathered many is rewritten as one. Every reduction used here (latest
version per key, distinct rows, replacement of a key's row) is idempotent and independent of arrival order, so
replaying a batch after a failure, or merging the same deliveries again, leaves the table unchanged. Each change shows
at once or not at all (see :mod:`aquaspark.sources.versions`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaspark.functions.text import utc_date
from aquaspark.operators.common import split_repeated
from aquaspark.operators.duplicates import exact_dedup
from aquaspark.sources import versions

BUCKET = "bucket"
DEFAULT_BUCKETS = 64
#: A partition is rewritten once it consists of more batches than this.
MOST_BATCHES = 8


def bucket_of(keys: Sequence[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(int(n_buckets))).cast("int")


# Optional coarse partition written above the bucket: the UTC period in which a row was loaded.
# Rows that can only meet rows of the same load time (exact copies) stay within one period, so a
# merge of recent deliveries touches only their periods.
LOAD_PERIOD = "load_period"
PERIODS = ("year", "month", "day", "hour")


def load_period(period: str) -> Column:
    """The UTC load period of a row as text, whatever the session time zone."""
    seconds = F.unix_seconds(F.col("loaded_at"))
    if period == "hour":
        return F.floor(seconds / F.lit(3600)).cast("string")
    if period == "day":
        return utc_date("loaded_at").cast("string")
    if period == "month":
        return F.date_format(utc_date("loaded_at"), "yyyy-MM")
    if period == "year":
        return F.year(utc_date("loaded_at")).cast("string")
    raise ValueError(f"load period must be one of {PERIODS}")


Reduction = Callable[[DataFrame], DataFrame]


def _stored(schema: T.StructType, period: str | None) -> tuple[T.StructType, list[str]]:
    """The stored schema, with the partition columns last, and their names."""
    parts = [T.StructField(LOAD_PERIOD, T.StringType())] if period else []
    parts.append(T.StructField(BUCKET, T.IntegerType()))
    return T.StructType(list(schema.fields) + parts), [f.name for f in parts]


def read_merged(spark: SparkSession, path: str, schema: T.StructType, reduce: Reduction, period: str | None = None) -> DataFrame:
    """A merged table in its data schema. ``reduce`` is the one that its batches were merged with; it
    runs only over partitions that hold more than one batch."""
    stored, _ = _stored(schema, period)
    table = versions.current(spark, path)
    several = table.where(lambda own: len(own) > 1)
    alone = versions.read_table(spark, path, stored, table.where(lambda own: len(own) == 1)).select(*schema.names)
    if not several.folders:
        return alone
    return alone.unionByName(reduce(versions.read_table(spark, path, stored, several)).select(*schema.names))


def merge_into(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    reduce: Reduction,
    n_buckets: int = DEFAULT_BUCKETS,
    period: str | None = None,
    most_batches: int = MOST_BATCHES,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Merge ``updates`` into the table at ``path``; ``reduce`` turns rows with the partition columns into the
    rows that stand for them.

    ``period`` adds the load period above the bucket; use it only when rows that the reduction
    combines always share their ``loaded_at`` (as exact copies do). A table keeps the layout it
    was created with. ``finish`` adds columns to the reduced rows where they are written, so that these aren't
    shuffled; it keeps the number of rows and the partition columns.
    """
    finish = finish or (lambda rows: rows)
    stored, parts = _stored(finish(updates).schema, period)
    staged = updates.withColumn(BUCKET, bucket_of(keys, n_buckets))
    if period:
        staged = staged.withColumn(LOAD_PERIOD, load_period(period))
    versions.add_rows(finish(_rebalanced(reduce(staged), parts)).select(*stored.names), path, parts)
    crowded = versions.current(spark, path).where(lambda own: len(own) > most_batches)
    if crowded.folders:
        whole = reduce(versions.read_table(spark, path, stored, crowded)).select(*stored.names)
        versions.replace_partitions(_rebalanced(whole, parts), path, parts)


def _rebalanced(df: DataFrame, parts: list[str]) -> DataFrame:
    """Rows arranged by ``parts`` for writing: the reduction has already run
    (with map-side combining, so a hot key never reaches one task whole), and adaptive execution
    now gathers each partition into few tasks, splitting only oversized ones, so every partition
    is written as a few files rather than one file per writing task."""
    return df.hint("rebalance", *parts)


def latest_by(keys: Sequence[str], order: str) -> Reduction:
    """Reduction keeping, per key, the row with the greatest ``order`` (ties: greatest row)."""

    def reduce(df: DataFrame) -> DataFrame:
        rest = [c for c in df.columns if c not in keys and c != BUCKET]
        best = F.max(F.struct(F.col(order).alias("__o"), F.struct(*rest).alias("__row")))
        repeated, single = split_repeated(df, list(keys))
        latest = repeated.groupBy(*keys, BUCKET).agg(best.alias("__b")).select(*keys, BUCKET, "__b.__row.*")
        return single.unionByName(latest)

    return reduce


def distinct_rows(df: DataFrame) -> DataFrame:
    """Reduction keeping one copy of every distinct row (partition columns included, which are
    functions of the row)."""
    return exact_dedup(df)
