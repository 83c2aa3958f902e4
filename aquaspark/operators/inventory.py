"""Inventory: which sites of a request hold records, how many, and in which grid cell.

Results are filtered with plain column predicates (they reach the Parquet scan), reduced to one
row per site and characteristic by a partial aggregation, and only then meet the station table,
so the fact table is never shuffled row by row and a heavily sampled site costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaspark.operators import spatial
from aquaspark.plans.request import Request


def stream_stations(stations: DataFrame, request: Request) -> DataFrame:
    """Stations of the requested site type (exact text) that pass the request's optional station
    filters (ids, box, watershed prefixes, states)."""
    return stations.where(request.station_predicate())


def request_filter(results: DataFrame, stations: DataFrame, names: list[str], request: Request) -> DataFrame:
    """Raw results matching the request: media, date range, characteristic names and a station of
    the requested site type. Rows are returned unchanged; repeats are kept.

    The station side is reduced to its ids before the semi join; adaptive execution broadcasts it
    when its measured size is small and otherwise shuffles both sides on site_id.
    """
    ids = stream_stations(stations, request).select("site_id").where(F.col("site_id").isNotNull())
    return results.where(request.result_predicate(names)).join(ids, "site_id", "left_semi").select(*results.columns)


def count_matches(matched: DataFrame, min_results: int = 1) -> DataFrame:
    """Rows per (site_id, characteristic), keeping pairs with at least ``min_results`` rows."""
    return (
        matched.groupBy("site_id", "characteristic")
        .agg(F.count(F.lit(1)).alias("result_count"))
        .where(F.col("result_count") >= F.lit(int(min_results)))
    )


def inventory_counts(
    results: DataFrame, stations: DataFrame, names: list[str], request: Request
) -> DataFrame:
    """Matching records per site and characteristic over the whole table, with the station's
    stored coordinates and datum and the grid cell of those coordinates."""
    ids = stream_stations(stations, request).select("site_id")
    counts = count_matches(results.where(request.result_predicate(names)), request.min_results).join(ids, "site_id", "left_semi")
    located = stations.select(
        "site_id", "lon", "lat", "datum", spatial.cell_id("lon", "lat").alias("grid_id")
    )
    return counts.join(located, "site_id", "left").select(
        "site_id", "characteristic", "lon", "lat", "datum", "grid_id", "result_count"
    )


def inventory_sites(
    results: DataFrame, stations: DataFrame, vertices: DataFrame, names: list[str], request: Request
) -> DataFrame:
    """Inventory of the request's area: per site and characteristic, matching records, the cell
    of the stored coordinates, and the WGS84 coordinates of the site.

    Sites count when they have the requested type and both coordinates, and when their
    datum-harmonized point lies inside one of the request's areas on the sphere. A request without an area takes all
    sites that pass its station filters, whatever their coordinates; some then have no cell.
    """
    if request.aoi_id is None:
        everywhere = stream_stations(stations, request).select("site_id", "lon", "lat", "datum", spatial.cell_id("lon", "lat").alias("grid_id"))
        counts = count_matches(results.where(request.result_predicate(names)), request.min_results)
        return counts.join(spatial.harmonize_datum(everywhere), "site_id").select(
            "site_id", "lon", "lat", "datum", "grid_id", "characteristic", "result_count"
        )
    candidates = (
        stream_stations(stations, request)
        .where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .select("site_id", "lon", "lat", "datum", spatial.cell_id("lon", "lat").alias("grid_id"))
    )
    areas = [request.aoi_id] if isinstance(request.aoi_id, str) else list(request.aoi_id)
    inside = spatial.sites_near_aoi(
        candidates, vertices.where(F.col("aoi_id").isin(areas)), None, request.buffer_m, keep_distance=False, require_input=False
    ).drop("aoi_id")
    if len(areas) > 1:
        inside = inside.distinct()
    counts = count_matches(results.where(request.result_predicate(names)), request.min_results)
    return counts.join(inside, "site_id").select(
        "site_id", "lon", "lat", "datum", "grid_id", "characteristic", "result_count"
    )


def all_counted(c: str) -> Column:
    """Sum of ``c``, or null when any value of the group is null."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).cast("long")


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Per characteristic: inventory rows (not distinct sites) and records."""
    return inventory.groupBy("characteristic").agg(
        F.count(F.lit(1)).alias("n_sites"), all_counted("result_count").alias("n_records")
    )


SITE_COUNT_KEY = ["site_id", "lon", "lat", "datum", "grid_id", "characteristic"]


def site_counts(inventory: DataFrame) -> DataFrame:
    """Records per site location, cell and characteristic; nulls skipped, 0 when all are null."""
    return inventory.groupBy(*SITE_COUNT_KEY).agg(
        F.coalesce(F.sum("result_count"), F.lit(0)).cast("long").alias("results_count")
    )


def work_units(
    cells: DataFrame, names: list[str], results: DataFrame, stations: DataFrame,
    all_names: list[str], request: Request,
) -> DataFrame:
    """Every cell x characteristic pair of a request with its record count, 0 for empty pairs.

    The pairs are generated by exploding the (configuration-sized) name list on each cell, and
    counts come from the request's rows placed in their station's cell, with no area clipping.
    """
    name_array = F.array(*[F.lit(n) for n in sorted(names)]) if names else F.array().cast("array<string>")
    units = cells.select("grid_id").distinct().withColumn("characteristic", F.explode(name_array))
    matched = results.where(request.result_predicate(all_names))
    located = stream_stations(stations, request).select(
        "site_id", spatial.cell_id("lon", "lat").alias("grid_id")
    ).where(F.col("grid_id").isNotNull())
    per_site = matched.groupBy("site_id", "characteristic").agg(F.count(F.lit(1)).alias("n"))
    per_cell = per_site.join(located, "site_id").groupBy("grid_id", "characteristic").agg(
        F.sum("n").cast("long").alias("result_count")
    )
    return units.join(per_cell, ["grid_id", "characteristic"], "left").select(
        "grid_id", "characteristic", F.coalesce("result_count", F.lit(0)).cast("long").alias("result_count")
    )
