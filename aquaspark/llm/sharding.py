"""Spreading records over weighted shards by rendezvous hashing.

Every shard draws a score from the record's key and its own number; the highest score wins. A shard
that is added wins only the records on which it scores highest, and no other record moves. A shard
of twice the weight gets about twice the records. All of it is column expressions: the only shuffles
are those that number a shard's records, and they carry no texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Records numbered together by one task, about.
ROWS_A_RANGE = 200_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of a record with this key. A null key counts as one more value."""
    if not weights or any(w <= 0 for w in weights):
        raise ValueError("every shard needs a weight above 0")
    shares = F.array(*[F.lit(float(w)) for w in weights])

    def score(weight: Column, shard: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-weight / F.ln(draw)).alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(shares, score))["shard"]


def with_slots(records: DataFrame, key: str, shard: str = "shard", slot: str = "slot",
               rows_a_range: int = ROWS_A_RANGE) -> DataFrame:
    """Number each shard's records from 0 without gaps.

    A shard's records are split by key hash into ranges of about ``rows_a_range``; each range is
    numbered by one task and starts where the ranges before it end. Records of one key share a range.
    """
    ranges = max(1, records.count() // (rows_a_range * 8))
    ranged = records.withColumn("__range", F.pmod(F.xxhash64(F.lit("range"), F.col(key)), F.lit(ranges)))
    before = Window.partitionBy(shard).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(shard, "__range").agg(F.count(F.lit(1)).alias("__n")).select(
        F.col(shard).alias("__shard"), F.col("__range").alias("__start_range"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    others = [c for c in records.columns if c not in (key, shard)]
    place = F.row_number().over(Window.partitionBy(shard, "__range").orderBy(key, *others))
    return (
        ranged.withColumn("__place", place)
        .join(starts, (F.col(shard) == F.col("__shard")) & (F.col("__range") == F.col("__start_range")))
        .select(*records.columns, (F.col("__start") + F.col("__place") - 1).cast("long").alias(slot))
    )


def write_shards(records: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write the records as Parquet with one folder for each shard."""
    records.withColumn("shard", shard_of(F.col(key), weights)).write.partitionBy("shard").parquet(path)


def shard_documents(documents: DataFrame, n_shards: int = 24) -> DataFrame:
    """Each document's shard and place among ``n_shards`` equal ones, and its shard if there were one more.

    A null text counts as empty; ``size`` is its UTF-8 bytes plus 8. Documents that share an id share a shard.
    An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * n_shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (n_shards + 1)).alias("grown_shard"),
    )
    return with_slots(placed, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
