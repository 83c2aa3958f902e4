"""Download batches: pack the sites of each grid cell and characteristic into bounded batches.

The input is the site-count table (one row per site location and characteristic), so every
step here works on site-level rows, never on the records themselves.

Packing is a greedy pass: sites are taken from the largest record count down, and a batch closes
when the next site would pass either the site cap or the record cap; a site above the record cap
sits alone. Because the running total resets at each new batch the pass is sequential within one
cell and characteristic, so it runs per group with ``applyInPandas`` (one group holds the sites of
one cell for one characteristic) and in parallel across groups.

A very large group is cut into blocks. Where a block's first batch starts depends on the blocks before it, but as a batch holds
few sites there are few places where it can start. Each block first tells, for every such place, where the
next block's first batch then starts; with these short tables in a row, each block's own place is known and all are packed at once.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaspark.functions.text import WELL_FORMED_ID, is_bad_id
from aquaspark.operators.common import cut_lineage, null_safe_join, with_global_position
from aquaspark.operators.inventory import SITE_COUNT_KEY

MAX_SITES = 500
MAX_RESULTS = 250_000

# The packing function runs in Python workers, which need not have this package installed:
# ship this module's code with the task instead of a reference to it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bad_site_ids(stations: DataFrame, pattern: str = WELL_FORMED_ID) -> DataFrame:
    """Distinct malformed site ids: ids that differ from their first match of ``pattern``."""
    ids = stations.select("site_id").where(F.col("site_id").isNotNull()).distinct()
    return ids.where(is_bad_id("site_id", pattern))


def cap_bins(counts: np.ndarray, max_sites: int, max_results: int) -> np.ndarray:
    """Bin numbers (from 1) for counts already in packing order.

    A bin closes when adding the next count would exceed ``max_results`` records or
    ``max_sites`` entries; an entry above ``max_results`` therefore sits alone.
    """
    bins = np.empty(len(counts), dtype=np.int64)
    current, total, size = 0, 0, 0
    for i, c in enumerate(counts):
        c = int(c)
        if size == 0 or size + 1 > max_sites or total + c > max_results:
            current += 1
            total, size = 0, 0
        total += c
        size += 1
        bins[i] = current
    return bins


GROUP = ["grid_id", "characteristic"]
#: Sites of a group packed by one task at most.
BLOCK_SITES = 100_000
PACKING_ORDER = {"results_count": False, "site_id": True, "lon": True, "lat": True, "datum": True}


def _with_bin(df: DataFrame) -> T.StructType:
    return T.StructType([*df.schema.fields, T.StructField("bin", T.LongType())])


def in_packing_order(pdf: pd.DataFrame) -> pd.DataFrame:
    # Python compares text by code point, which is the byte order of its UTF-8 encoding.
    return pdf.sort_values(list(PACKING_ORDER), ascending=list(PACKING_ORDER.values()), na_position="last", kind="mergesort")


def pack_bins(
    good: DataFrame, max_sites: int = MAX_SITES, max_results: int = MAX_RESULTS, block_sites: int = BLOCK_SITES
) -> DataFrame:
    """Add ``bin`` to good-id site counts, per (grid_id, characteristic), in packing order:
    results_count descending, then site_id, lon, lat and datum ascending (nulls last)."""
    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        ordered = in_packing_order(pdf)
        return ordered.assign(bin=cap_bins(ordered["results_count"].to_numpy(), max_sites, max_results))

    large = good.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > block_sites).select(*GROUP)
    if large.isEmpty():
        return good.groupBy(*GROUP).applyInPandas(pack, _with_bin(good))
    small = null_safe_join(good, large, GROUP, "left_anti").groupBy(*GROUP).applyInPandas(pack, _with_bin(good))
    return small.unionByName(_pack_blocks(null_safe_join(good, large, GROUP, "left_semi"), max_sites, max_results, max(block_sites, max_sites)))


def next_starts(counts: np.ndarray, max_sites: int, max_results: int) -> np.ndarray:
    """For a batch that starts at each place, where the one after it starts."""
    until = np.concatenate([[0], np.cumsum(counts.astype(np.int64))])
    start = np.arange(len(counts))
    fits = np.searchsorted(until, until[:-1] + max_results, side="right") - 1
    return np.maximum(start + 1, np.minimum(start + max_sites, fits))


def _pack_blocks(good: DataFrame, max_sites: int, max_results: int, block_sites: int) -> DataFrame:
    """As :func:`pack_bins`, with each group cut into blocks of ``block_sites``."""
    order = [F.col(c).asc_nulls_last() for c in GROUP] + [F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last() for c, up in PACKING_ORDER.items()]
    placed = with_global_position(good, order, "__at")
    firsts = placed.groupBy(*GROUP).agg(F.min("__at").alias("__first"))
    at = F.col("__at") - F.col("__first")
    blocks = cut_lineage(null_safe_join(placed, firsts, GROUP).withColumns({"__block": F.floor(at / block_sites), "__at": at % block_sites}).drop("__first"))

    def ways(pdf: pd.DataFrame) -> pd.DataFrame:
        """Per place where the block's first batch can start: where the next block's does, and the batches between."""
        ordered = pdf.sort_values(["__block", "__at"])
        block, own = ordered["__block"].iloc[0], int((ordered["__block"] == ordered["__block"].iloc[0]).sum())
        following = next_starts(ordered["results_count"].to_numpy(), max_sites, max_results)
        after, batches = list(range(len(following) + 1)), [0] * (len(following) + 1)
        for i in range(own - 1, -1, -1):
            after[i], batches[i] = after[following[i]], batches[following[i]] + 1
        starts = range(min(max_sites, own))
        return pd.DataFrame({**{c: [ordered[c].iloc[0]] * len(starts) for c in GROUP}, "block": block, "start": starts,
                             "next_start": [after[i] - own for i in starts], "batches": [batches[i] for i in starts]})

    # A batch may reach into the next block, so each block also sees that one's first sites.
    ahead = blocks.where((F.col("__at") < max_sites) & (F.col("__block") > 0)).withColumn("__of", F.col("__block") - 1)
    seen = blocks.withColumn("__of", F.col("__block")).unionByName(ahead)
    types = {f.name: f.dataType.simpleString() for f in good.schema}
    keys = ", ".join(f"{c} {types[c]}" for c in GROUP)
    tables = seen.groupBy(*GROUP, "__of").applyInPandas(ways, f"{keys}, block long, start long, next_start long, batches long")

    def follow(pdf: pd.DataFrame) -> pd.DataFrame:
        """Where each block's first batch does start, and the batches before it."""
        known = {(b, s): (n, k) for b, s, n, k in pdf[["block", "start", "next_start", "batches"]].itertuples(index=False)}
        start, before, out = 0, 0, []
        for block in sorted(pdf["block"].unique()):
            out.append((*[pdf[c].iloc[0] for c in GROUP], block, start, before))
            start, batches = known.get((block, start), (0, 0))
            before += batches
        return pd.DataFrame(out, columns=[*GROUP, "__block", "__start", "__before"])

    starts = tables.groupBy(*GROUP).applyInPandas(follow, f"{keys}, __block long, __start long, __before long")

    columns = good.columns

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        ordered = pdf.sort_values("__at")
        start, before = int(ordered["__start"].iloc[0]), int(ordered["__before"].iloc[0])
        # Sites before the first start still belong to the last batch of the block before.
        rest = before + cap_bins(ordered["results_count"].to_numpy()[start:], max_sites, max_results)
        return ordered.assign(bin=np.concatenate([np.full(min(start, len(ordered)), before), rest]))[[*columns, "bin"]]

    return null_safe_join(blocks, starts, [*GROUP, "__block"]).groupBy(*GROUP, "__block").applyInPandas(pack, _with_bin(good))


# Stands in for the cell of sites without one while a plan is made.
NO_CELL = "none"


def plan_batches(
    site_counts: DataFrame, max_sites: int = MAX_SITES, max_results: int = MAX_RESULTS,
    pattern: str = WELL_FORMED_ID,
) -> DataFrame:
    """Batch plan: every site-count row with ``download_grp`` and ``pull_by_id``.

    Within a cell, batches are numbered by dense rank of (characteristic, bin). Bad-id rows,
    in (grid_id, characteristic, site_id) order, take the numbers after the largest good number
    over all cells (0 when there is none). The label is ``<grid_id>_<number>``, the number
    zero-padded to the digit count of the largest number in the plan. Sites without a cell are
    planned together, under labels that start with ``none``.
    """
    celled = site_counts.withColumn("grid_id", F.coalesce("grid_id", F.lit(NO_CELL)))
    flagged = cut_lineage(celled.withColumn("__bad", is_bad_id("site_id", pattern)))
    good = flagged.where(~F.col("__bad")).drop("__bad")
    bad = flagged.where(F.col("__bad")).drop("__bad")

    binned = pack_bins(good, max_sites, max_results)
    bins = binned.select("grid_id", "characteristic", "bin").distinct()
    numbered_bins = bins.withColumn(
        "task_num",
        F.dense_rank().over(Window.partitionBy("grid_id").orderBy("characteristic", "bin")).cast("long"),
    )
    good_plan = cut_lineage(binned.join(numbered_bins, ["grid_id", "characteristic", "bin"]).drop("bin"))
    max_good = good_plan.agg(F.max("task_num")).first()[0] or 0

    ranked_bad = with_global_position(
        bad, [F.col("grid_id").asc_nulls_last(), F.col("characteristic").asc_nulls_last(), F.col("site_id")],
        "__pos",
    )
    bad_plan = ranked_bad.withColumn("task_num", F.col("__pos") + F.lit(int(max_good))).drop("__pos")

    plan = cut_lineage(good_plan.withColumn("pull_by_id", F.lit(True)).unionByName(
        bad_plan.withColumn("pull_by_id", F.lit(False))
    ))
    largest = plan.agg(F.max("task_num")).first()[0] or 0
    width = len(str(int(largest)))
    label = F.concat(F.col("grid_id"), F.lit("_"), F.lpad(F.col("task_num").cast("string"), width, "0"))
    return plan.withColumn("download_grp", label).withColumn("grid_id", F.nullif("grid_id", F.lit(NO_CELL))).select(
        *SITE_COUNT_KEY, "results_count", "download_grp", "pull_by_id"
    )


def plan_diagnostics(site_counts: DataFrame, max_results: int = MAX_RESULTS, pattern: str = WELL_FORMED_ID) -> DataFrame:
    """One row: good-id rows above the record cap and their records; bad-id rows and records."""
    bad = is_bad_id("site_id", pattern)
    over = ~bad & (F.col("results_count") > F.lit(int(max_results)))
    return site_counts.agg(
        F.count_if(over).alias("n_sites_over_cap"),
        F.coalesce(F.sum(F.when(over, F.col("results_count"))), F.lit(0)).cast("long").alias("n_records_over_cap"),
        F.count_if(bad).alias("n_rows_bad_ids"),
        F.coalesce(F.sum(F.when(bad, F.col("results_count"))), F.lit(0)).cast("long").alias("n_records_bad_ids"),
    )


def site_groups(site_ids: DataFrame, max_sites: int = MAX_SITES, order: list | None = None) -> DataFrame:
    """``site_group = ceil(position / max_sites)`` over ids in ``order`` (default: site_id).

    Positions come from a range-partitioned numbering, not from one global window, so the ids
    are never gathered into one task.
    """
    order = order or [F.col("site_id")]
    positioned = with_global_position(site_ids, order, "__pos")
    group = F.ceil(F.col("__pos") / F.lit(int(max_sites))).cast("long")
    return positioned.withColumn("site_group", group).drop("__pos")


def station_site_groups(stations: DataFrame, max_sites: int = MAX_SITES) -> DataFrame:
    """Distinct non-null station ids in byte order, split into groups of ``max_sites``."""
    ids = stations.select("site_id").where(F.col("site_id").isNotNull()).distinct()
    return site_groups(ids, max_sites).select("site_id", "site_group")
