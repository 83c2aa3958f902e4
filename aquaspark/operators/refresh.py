"""Incremental refresh: find the cell x characteristic units whose records changed between two
snapshots, and recompute only those units of a per-unit output.

A unit's content is the multiset of its rows. Each row is hashed twice with 64-bit xxHash over its
columns in two orders, together with a mask of which columns are null (the hash alone skips
nulls, so ``(null, 'a')`` and ``('a', null)`` would collide), and a unit is summarized by its row
count and the sums of both hashes as exact decimals. Equal multisets always give equal
summaries; different ones collide only with negligible probability. Only per-site and
per-unit summaries are shuffled, never the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaspark.operators import spatial
from aquaspark.operators.common import cut_lineage, null_safe_join
from aquaspark.sources import versions

UNIT_KEY = ["grid_id", "characteristic"]


def place_in_cells(results: DataFrame, stations: DataFrame) -> DataFrame:
    """Results with the grid cell of their station's stored coordinates; rows whose station is
    missing or has no cell are dropped."""
    return results.join(_site_cells(stations), "site_id").select(*results.columns, "grid_id")


def row_hashes(row_columns: list[str]):
    """Two 64-bit hashes of a row (as exact decimals), sensitive to which columns are null."""
    cols = [F.col(c) for c in row_columns]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    h1 = F.xxhash64(*cols, mask).cast("decimal(38,0)")
    h2 = F.xxhash64(mask, *reversed(cols)).cast("decimal(38,0)")
    return h1, h2


def _site_cells(stations: DataFrame) -> DataFrame:
    return stations.select("site_id", spatial.cell_id("lon", "lat").alias("grid_id")).where(
        F.col("grid_id").isNotNull()
    )


def unit_fingerprints(rows: DataFrame, stations: DataFrame, row_columns: list[str]) -> DataFrame:
    """Per unit: rows and two decimal sums of row hashes.

    The sums are additive, so rows are first reduced per (site_id, characteristic) with map-side
    combining and only that small table meets the stations to find each site's cell.
    """
    h1, h2 = row_hashes(row_columns)
    per_site = rows.groupBy("site_id", "characteristic").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )
    return per_site.join(_site_cells(stations), "site_id").groupBy(*UNIT_KEY).agg(
        F.sum("n").alias("n"), F.sum("h1").alias("h1"), F.sum("h2").alias("h2")
    )


def changed_units(old: DataFrame, new: DataFrame, stations: DataFrame) -> DataFrame:
    """Units present in either snapshot with status added, removed, changed or same, and the
    row counts of both sides (0 when absent)."""
    columns = old.columns
    fo = unit_fingerprints(old, stations, columns).select(
        *UNIT_KEY, F.col("n").alias("n_old"), F.col("h1").alias("o1"), F.col("h2").alias("o2")
    )
    fn = unit_fingerprints(new, stations, columns).select(
        *UNIT_KEY, F.col("n").alias("n_new"), F.col("h1").alias("n1"), F.col("h2").alias("n2")
    )
    joined = null_safe_join(fo, fn, UNIT_KEY, "full")
    status = (
        F.when(F.col("n_old").isNull(), F.lit("added"))
        .when(F.col("n_new").isNull(), F.lit("removed"))
        .when(
            (F.col("n_old") == F.col("n_new")) & (F.col("o1") == F.col("n1")) & (F.col("o2") == F.col("n2")),
            F.lit("same"),
        )
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        *UNIT_KEY, status.alias("status"),
        F.coalesce("n_old", F.lit(0)).cast("long").alias("n_old"),
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
    )


def changed_units_since(results: DataFrame, stations: DataFrame, in_old: Column) -> DataFrame:
    """As :func:`changed_units` when the old snapshot is the rows of ``results`` matching
    ``in_old`` (for example everything loaded before a cutoff): both snapshots are summarized in
    one pass over the rows, reduced per site and characteristic before meeting the stations."""
    h1, h2 = row_hashes(results.columns)
    old = F.coalesce(in_old, F.lit(False))
    per_site = results.withColumns({"__old": old, "__h1": h1, "__h2": h2}).groupBy("site_id", "characteristic").agg(
        F.count_if(F.col("__old")).alias("n_old"), F.count(F.lit(1)).alias("n_new"),
        F.sum(F.when(F.col("__old"), F.col("__h1"))).alias("o1"), F.sum(F.when(F.col("__old"), F.col("__h2"))).alias("o2"),
        F.sum("__h1").alias("n1"), F.sum("__h2").alias("n2"),
    )
    sums = per_site.join(_site_cells(stations), "site_id").groupBy(*UNIT_KEY).agg(
        *[F.sum(c).alias(c) for c in ["n_old", "n_new", "o1", "o2", "n1", "n2"]]
    )
    status = (
        F.when(F.col("n_old") == 0, F.lit("added"))
        .when((F.col("o1") == F.col("n1")) & (F.col("o2") == F.col("n2")) & (F.col("n_old") == F.col("n_new")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return sums.select(*UNIT_KEY, status.alias("status"), F.col("n_old").cast("long"), F.col("n_new").cast("long"))


def refresh_output(
    spark: SparkSession,
    output_path: str,
    changes: DataFrame,
    new_placed: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
) -> None:
    """Bring a per-unit output (see :func:`write_unit_output`) in line with the new snapshot:
    recompute the units of ``changes`` from their new rows, and drop the rows of removed ones. Units
    whose status is ``same`` or ``kept`` stay as they are.

    ``compute`` maps placed rows to output rows that keep ``grid_id`` and ``characteristic``.
    Partitions are hash buckets of the unit key, so only buckets with such a unit are read and
    written. They are replaced all at once; a stop before that leaves the output as it was.
    """
    dirty = changes.where(~F.col("status").isin("same", "kept")).select(*UNIT_KEY, "status")
    dirty_buckets = {f"{UNIT_PART}={r[0]}" for r in dirty.select(unit_bucket()).distinct().collect()}
    if not dirty_buckets:
        return
    fresh_rows = null_safe_join(new_placed, dirty.where(F.col("status") != "removed").select(*UNIT_KEY), UNIT_KEY, "left_semi")
    fresh = compute(fresh_rows)
    stored = versions.current(spark, output_path)
    touched = versions.TableList(stored.number, {name: own for name, own in stored.folders.items() if name in dirty_buckets})
    # Units of the touched buckets that did not change keep their rows.
    kept = null_safe_join(versions.read_table(spark, output_path, fresh.schema, touched), dirty.select(*UNIT_KEY), UNIT_KEY, "left_anti")
    replacement = kept.unionByName(fresh).withColumn(UNIT_PART, unit_bucket()).repartition(UNIT_PART)
    versions.replace_partitions(replacement, output_path, [UNIT_PART], also=dirty_buckets)


# The per-unit output holds one row per unit, so a few dozen buckets keep rewrites small
# without scattering it over many tiny files.
UNIT_BUCKETS = 64
UNIT_PART = "unit_hash"


def unit_bucket(n: int = UNIT_BUCKETS):
    return F.pmod(F.xxhash64(*[F.col(c) for c in UNIT_KEY]), F.lit(n)).cast("int")


def write_unit_output(output: DataFrame, path: str) -> None:
    """Write a per-unit output anew, partitioned by its unit bucket."""
    versions.write_table(output.withColumn(UNIT_PART, unit_bucket()).repartition(UNIT_PART), path, [UNIT_PART])


def read_unit_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return versions.read_table(spark, path, schema)


def unit_summary(placed: DataFrame) -> DataFrame:
    """Example per-unit output: rows, distinct sites and the latest load time of each unit."""
    return placed.groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("site_id").alias("n_sites"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def unit_inventory(placed: DataFrame, row_columns: list[str], built_at: Column) -> DataFrame:
    """Per-unit output that can tell later whether its unit has changed: number of records, the two sums
    of row hashes, and when it was built."""
    h1, h2 = row_hashes(row_columns)
    return placed.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("n_records"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"), built_at.alias("built_at"))


def rebuild_inventory(
    spark: SparkSession, path: str, results: DataFrame, stations: DataFrame, run_time: datetime, forced_before: datetime | None = None
) -> DataFrame:
    """Update the unit inventory at ``path`` from all ``results``, and return it with what was done.

    Units are ``added``, ``changed``, or ``forced`` because they were built before ``forced_before``; these are
    built anew, at ``run_time``. The others are ``kept``. Units without records any more are dropped.
    """
    columns = results.columns
    placed = place_in_cells(results, stations)
    build = lambda rows: unit_inventory(rows, columns, F.lit(run_time).cast("timestamp"))
    schema = build(placed).schema
    stored = read_unit_output(spark, path, schema).select(*UNIT_KEY, F.col("n_records").alias("n_old"), F.col("h1").alias("o1"), F.col("h2").alias("o2"), "built_at")
    both = null_safe_join(stored, unit_fingerprints(results, stations, columns), UNIT_KEY, "full")
    same = (F.col("n_old") == F.col("n")) & (F.col("o1") == F.col("h1")) & (F.col("o2") == F.col("h2"))
    status = (
        F.when(F.col("n_old").isNull(), F.lit("added")).when(F.col("n").isNull(), F.lit("removed")).when(~same, F.lit("changed"))
        .when(F.col("built_at") < F.lit(forced_before).cast("timestamp"), F.lit("forced")).otherwise(F.lit("kept"))
    )
    changes = cut_lineage(both.select(*UNIT_KEY, status.alias("status")))
    refresh_output(spark, path, changes, placed, build)
    return null_safe_join(read_unit_output(spark, path, schema), changes, UNIT_KEY).select(*UNIT_KEY, "status", "n_records", "built_at")
