"""Duplicate handling: remove exact copies, flag repeated keys, keep one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaspark.operators.common import nulls_last_key, null_safe_join, split_repeated

# Columns that identify one measurement when checking for duplicates.
DUPLICATE_KEY = ["org_id", "site_id", "start_date", "start_time", "characteristic"]


# Columns that tell most results apart; copies of a row share them.
VERSION_KEY = ["result_id", "loaded_at"]


def unsigned_zeros(df: DataFrame) -> DataFrame:
    """Turn -0.0 into 0.0, its equal. Rows that were compared as a whole come out so, and all others should match them."""
    doubles = {name for name, kind in df.dtypes if kind == "double"}
    return df.select(*[(F.col(c) + F.lit(0.0)).alias(c) if c in doubles else F.col(c) for c in df.columns])


def exact_dedup(df: DataFrame) -> DataFrame:
    """Rows equal in every column (null equal to null) collapse to one.

    Only rows that share the id and load time of another one are compared as a whole, so the others aren't shuffled.
    """
    if not set(VERSION_KEY) <= set(df.columns):
        return df.distinct()
    repeated, single = split_repeated(df, VERSION_KEY)
    return unsigned_zeros(single).unionByName(repeated.distinct())


def flag_duplicates(
    df: DataFrame, key: list[str] | None = None, flag: str = "flag_duplicated_row", counted: DataFrame | None = None
) -> DataFrame:
    """Flag every row whose key occurs more than once (null equal to null); remove none.

    ``counted`` has the same keys as ``df`` and takes less work; by default keys are counted in ``df`` itself.

    Keys are counted with a partial aggregation and only repeated keys are joined back, so a
    key that holds many rows is reduced before the shuffle and split by adaptive skew handling
    in the join.
    """
    key = key or DUPLICATE_KEY
    repeated = (
        (df if counted is None else counted).groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1).select(*key, F.lit(True).alias(flag))
    )
    joined = null_safe_join(df, repeated, key, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).select(*df.columns, flag)


def keep_first_duplicate(df: DataFrame, key: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """One row per key: the first by ``order`` (default every column in table order), ascending,
    text in byte order, nulls last. The same row is kept on every run.

    Implemented as a ``min`` over a sort struct, so a key with many rows is reduced map-side.
    """
    key = key or DUPLICATE_KEY
    order = order or df.columns
    best = F.min(F.struct(nulls_last_key(order).alias("k"), F.struct(*df.columns).alias("row")))
    return df.groupBy(*key).agg(best.alias("__best")).select("__best.row.*")
