"""Extraction: select each planned batch's records, collect station metadata, reconcile counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaspark.operators.batching import site_groups
from aquaspark.operators.common import null_safe_join
from aquaspark.operators.spatial import cell_id, harmonize_datum
from aquaspark.schema import STATION_ALIASES, STATION_COLUMNS
from aquaspark.sources.site_buckets import PAIR, SiteBuckets

log = logging.getLogger(__name__)


def extract_batches(results: DataFrame, plan: DataFrame, row_filter=None) -> DataFrame:
    """Rows whose exact (site_id, characteristic) pair is planned, with that pair's label.

    ``row_filter`` (a Column) is applied to the results first so it reaches the scan. The plan is
    one row per site and characteristic; adaptive execution broadcasts it when it is small and
    splits skewed sites when it is not.
    """
    pairs = plan.select("site_id", "characteristic", "download_grp").distinct()
    src = results if row_filter is None else results.where(row_filter)
    return src.join(pairs, ["site_id", "characteristic"]).select(*results.columns, "download_grp")


def extract_from_buckets(buckets: SiteBuckets, plan: DataFrame, row_filter=None) -> DataFrame:
    """As :func:`extract_batches`, from results stored in buckets: only the plan is shuffled, never the results."""
    pairs = plan.select(*PAIR, "download_grp").distinct()
    large = pairs.join(buckets.large.select(*PAIR).distinct(), PAIR, "left_semi")
    wanted = lambda rows: rows if row_filter is None else rows.where(row_filter)
    columns = [*buckets.large.columns, "download_grp"]
    few = wanted(buckets.large).join(F.broadcast(large), PAIR).select(*columns)
    return wanted(buckets.bucketed).join(pairs.hint("merge"), PAIR).select(*columns).unionByName(few)


def batch_completeness(plan: DataFrame, extracted: DataFrame) -> DataFrame:
    """Per planned batch: expected and extracted records and a status, 'empty' when nothing came
    back, 'short' or 'surplus' when counts differ, else 'complete'. Batches that are not
    complete form the next plan; one failed batch does not hold up the others."""
    expected = plan.groupBy("download_grp").agg(
        F.count(F.lit(1)).alias("n_units"), F.sum("results_count").cast("long").alias("n_records_expected")
    )
    got = extracted.groupBy("download_grp").agg(F.count(F.lit(1)).alias("n_records_actual"))
    joined = expected.join(got, "download_grp", "left").withColumn(
        "n_records_actual", F.coalesce("n_records_actual", F.lit(0)).cast("long")
    )
    status = (
        F.when(F.col("n_records_actual") == 0, F.lit("empty"))
        .when(F.col("n_records_actual") < F.col("n_records_expected"), F.lit("short"))
        .when(F.col("n_records_actual") > F.col("n_records_expected"), F.lit("surplus"))
        .otherwise(F.lit("complete"))
    )
    return joined.withColumn("status", status)


def cluster_by_batch(extracted: DataFrame) -> DataFrame:
    """Arrange extracted rows so that each batch is written by few tasks: a rebalance on the
    label, which adaptive execution splits where a batch is oversized (a lone site above the
    record cap) and merges where batches are small. Written partitioned by label, every batch
    then lands in a few files instead of one file per writing task."""
    return extracted.hint("rebalance", "download_grp")


def empty_batches(plan: DataFrame, extracted: DataFrame) -> DataFrame:
    """Planned batches that yielded no rows, with how many records the plan expected."""
    return batch_completeness(plan, extracted).where(F.col("status") == "empty").drop("n_records_actual", "status")


def retry_plan(plan: DataFrame, extracted: DataFrame) -> DataFrame:
    """Plan rows of the batches that did not come back complete."""
    redo = batch_completeness(plan, extracted).where(F.col("status") != "complete").select("download_grp")
    return plan.join(redo, "download_grp", "left_semi")


def extract_summary(extracted: DataFrame) -> DataFrame:
    """Per characteristic: distinct sites (a null id counts as one value) and rows."""
    return extracted.groupBy("characteristic").agg(
        F.count_distinct(F.struct("site_id")).alias("n_sites"), F.count(F.lit(1)).alias("n_records")
    )


def reconcile(expected: DataFrame, actual: DataFrame, how: str = "full") -> DataFrame:
    """Expected minus extracted sites and records per characteristic, with a status.

    ``how="full"`` lists characteristics of either side (a missing side counts 0); ``"left"``
    starts from the extracted side only, so a characteristic missing from the extract is not listed.
    """
    e = expected.select(
        "characteristic", F.col("n_sites").alias("n_sites_expected"), F.col("n_records").alias("n_records_expected")
    )
    a = actual.select(
        "characteristic", F.col("n_sites").alias("n_sites_actual"), F.col("n_records").alias("n_records_actual")
    )
    joined = null_safe_join(a, e, ["characteristic"], "left") if how == "left" else null_safe_join(e, a, ["characteristic"], "full")
    filled = joined.select(
        "characteristic",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ["n_sites_expected", "n_records_expected", "n_sites_actual", "n_records_actual"]],
    )
    sites_diff = F.col("n_sites_expected") - F.col("n_sites_actual")
    records_diff = F.col("n_records_expected") - F.col("n_records_actual")
    out = filled.withColumns({"sites_diff": sites_diff, "records_diff": records_diff})
    status = (
        F.when((F.col("sites_diff") == 0) & (F.col("records_diff") == 0), F.lit("match"))
        .when(F.col("records_diff") > 0, F.lit("short"))
        .when(F.col("records_diff") < 0, F.lit("surplus"))
        .otherwise(F.lit("sites_differ"))
    )
    return out.withColumn("status", status)


def warn_mismatches(reconciled: DataFrame) -> int:
    """Log a warning per status other than 'match' and return how many rows differ."""
    counts = reconciled.where(F.col("status") != "match").groupBy("status").count().collect()
    for row in counts:
        log.warning("reconciliation: %d characteristics %s", row["count"], row["status"])
    return sum(r["count"] for r in counts)


def planned_site_groups(plan: DataFrame, max_sites: int = 500) -> DataFrame:
    """Distinct planned site ids ordered by their smallest label, then id, in groups of
    ``max_sites``."""
    firsts = plan.groupBy("site_id").agg(F.min("download_grp").alias("__first"))
    grouped = site_groups(firsts, max_sites, [F.col("__first"), F.col("site_id")])
    return grouped.select("site_id", "site_group")


def station_info(stations: DataFrame, groups: DataFrame) -> DataFrame:
    """Station rows of the grouped ids, every station column unchanged, led by the legacy
    alias columns and followed by ``site_group``. Ids with no station row are absent."""
    joined = stations.join(groups, "site_id")
    aliases = [F.col(src).alias(alias) for alias, src in STATION_ALIASES]
    return joined.select(*aliases, *[c for c in STATION_COLUMNS], "site_group")


def extract_by_box(
    results: DataFrame, stations: DataFrame, plan: DataFrame, pad_deg: float = 0.005, row_filter=None
) -> DataFrame:
    """The box route for batches that cannot be requested by id (``pull_by_id`` false).

    Each such batch is widened to the padded WGS84 box of its planned sites; stations whose
    harmonized point lies in a batch's box are selected with a broadcast range join (one box per
    batch, a plan-sized table), their records taken, and then only the planned (site_id,
    characteristic) pairs are kept, as an id request would. Rows carry their batch label.

    Boxes meet stations through an equi-join on the 2-degree cells each box overlaps, then the
    exact box test, so no side needs to be small enough to broadcast.
    """
    by_box = plan.where(~F.col("pull_by_id"))
    located = harmonize_datum(stations.select("site_id", "lon", "lat", "datum")).where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull()
    )
    boxes = by_box.select("site_id", "download_grp").join(located, "site_id").groupBy("download_grp").agg(
        (F.min("lon") - F.lit(pad_deg)).alias("xmin"), (F.min("lat") - F.lit(pad_deg)).alias("ymin"),
        (F.max("lon") + F.lit(pad_deg)).alias("xmax"), (F.max("lat") + F.lit(pad_deg)).alias("ymax"),
    )
    def cells(lo: str, hi: str, offset: float, last: int):
        first = F.floor((F.col(lo) + F.lit(offset)) / F.lit(2.0)).cast("int")
        end = F.least(F.floor((F.col(hi) + F.lit(offset)) / F.lit(2.0)).cast("int"), F.lit(last))
        return F.sequence(F.greatest(first, F.lit(0)), F.greatest(end, F.lit(0)))

    keyed_boxes = boxes.withColumn("__i", F.explode(cells("xmin", "xmax", 180.0, 179))).withColumn(
        "__j", F.explode(cells("ymin", "ymax", 90.0, 89))
    ).withColumn("__cell", (F.col("__j") * 180 + F.col("__i") + 1).cast("long").cast("string"))
    keyed_stations = located.withColumn("__cell", cell_id("lon", "lat"))
    in_box = keyed_stations.join(keyed_boxes, "__cell").where(
        F.col("lon").between(F.col("xmin"), F.col("xmax")) & F.col("lat").between(F.col("ymin"), F.col("ymax"))
    ).select("site_id").distinct()
    src = results if row_filter is None else results.where(row_filter)
    candidates = src.join(in_box, "site_id", "left_semi")
    pairs = by_box.select("site_id", "characteristic", "download_grp").distinct()
    return candidates.join(pairs, ["site_id", "characteristic"]).select(*results.columns, "download_grp")
