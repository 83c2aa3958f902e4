"""Small helpers shared by operators: checkpoints, null-safe joins, global positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquaspark.session import ensure_checkpoint_dir

def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint under the session's shared folder, so later
    steps (and retries after a lost executor) start from the written data."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_values(df: DataFrame, column: str) -> list:
    """Distinct values of a column of a configuration table, whose size is fixed."""
    return [r[0] for r in df.select(column).distinct().collect()]


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null; the keys appear once, taken from the left."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("full", "outer", "full_outer", "fullouter", "right", "right_outer"):
        fixed = [F.coalesce(left[k], renamed[f"__r_{k}"]).alias(k) for k in keys]
        rest = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
        return joined.select(*fixed, *[F.col(c) for c in rest])
    return joined.drop(*[f"__r_{k}" for k in keys])


#: Size of the filter that :func:`split_repeated` broadcasts: at most one row for every 64 bits, however large the table is.
FILTER_BITS = 1 << 25


def split_repeated(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``keys`` may occur more than once (null equal to null), and the rows whose keys surely don't.

    Most tables repeat few of their keys, so work on repeated ones needn't move the other rows. Only hashes of the keys are
    shuffled to count them. Those that repeat set bits of a filter, and each row looks up its bit where it is. Keys that share
    a hash or a bit with a repeated one count as repeated, so a full filter costs time but no row. ``df`` is read three times.
    """
    hashed = F.xxhash64(*keys)
    bit = F.pmod("__hash", F.lit(FILTER_BITS))
    repeated = df.select(hashed.alias("__hash")).groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    words = repeated.select(bit.alias("__bit")).groupBy(F.shiftright("__bit", 6).alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(__bit % 64 as int))")).alias("__bits"))
    place = F.pmod(hashed, F.lit(FILTER_BITS))
    looked_up = df.withColumn("__place", place).join(F.broadcast(words), F.shiftright("__place", 6) == F.col("__word"), "left")
    hit = F.coalesce(F.getbit("__bits", (F.col("__place") % 64).cast("int")), F.lit(0)) == 1
    return looked_up.where(hit).select(*df.columns), looked_up.where(~hit).select(*df.columns)


def nulls_last_key(columns: list[str]) -> Column:
    """A struct that orders rows by ``columns`` ascending with nulls last under min()."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total ``order`` without moving them all into one partition.

    Rows are range-partitioned on the order, numbered within each partition, and shifted by
    the row counts of the partitions before them (a table with one row per partition). The
    numbered rows are checkpointed first so both passes see the same partitioning.
    """
    ranged = df.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id())
    local = cut_lineage(ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order))
    ))
    sizes = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__pid", "__offset")
    return (
        local.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("long"))
        .drop("__pid", "__local", "__offset")
    )
