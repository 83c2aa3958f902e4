"""Analysis jobs over the harmonized table, station audits, revision merges and refreshes."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.operators import clusters, refresh, spatial, stats, unit_inference
from aquaspark.operators.harmonize import harmonize
from aquaspark.operators.vocabulary import group_names
from aquaspark.plans import inputs
from aquaspark.session import ensure_checkpoint_dir, new_output_dir
from aquaspark.sources import tables
from aquaspark.sources.merge import latest_by, merge_into, read_merged

log = logging.getLogger(__name__)


def site_parameter_coverage(spark: SparkSession, base: str) -> DataFrame:
    return stats.site_parameter_coverage(inputs.harmonized(spark, base))


def annual_site_stats(spark: SparkSession, base: str) -> DataFrame:
    return stats.annual_site_stats(inputs.harmonized(spark, base))


def daily_site_means(spark: SparkSession, base: str) -> DataFrame:
    return stats.daily_site_means(inputs.harmonized(spark, base))


def monthly_cell_medians(spark: SparkSession, base: str) -> DataFrame:
    return stats.monthly_cell_medians(inputs.harmonized(spark, base), inputs.stations(spark, base))


def latest_value_per_site(spark: SparkSession, base: str) -> DataFrame:
    return stats.latest_value_per_site(inputs.harmonized(spark, base))


def huc8_record_density(spark: SparkSession, base: str) -> DataFrame:
    return stats.huc8_record_density(inputs.harmonized(spark, base), inputs.stations(spark, base))


def paired_temperature_conductivity(spark: SparkSession, base: str) -> DataFrame:
    return stats.paired_temperature_conductivity(inputs.harmonized(spark, base))


def approx_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return stats.approx_value_quantiles(inputs.harmonized(spark, base))


def approx_distinct_sites(spark: SparkSession, base: str) -> DataFrame:
    return stats.approx_distinct_sites(inputs.results(spark, base))


def colocated_site_clusters(spark: SparkSession, base: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return clusters.colocated_clusters(inputs.stations(spark, base))


def aoi_site_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per area of interest: stations inside, stream stations, organizations and raw records.

    Every area is tested at once: stations meet areas on the grid cells of each area's
    bounding cap. Records are counted per site before they meet the (small) inside list.
    """
    st = inputs.stations(spark, base).select("site_id", "org_id", "site_type", "lon", "lat", "datum")
    vertices = inputs.vertices(spark, base)
    inside = spatial.sites_near_aoi(st, vertices, None, 0.0, keep_distance=False, require_input=False)
    per_site = inputs.results(spark, base).groupBy("site_id").agg(F.count(F.lit(1)).alias("n"))
    with_records = inside.join(per_site, "site_id", "left")
    per_aoi = with_records.groupBy("aoi_id").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.count_if(F.col("site_type") == "Stream").alias("n_stream"),
        F.count_distinct("org_id").alias("n_orgs"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_records"),
    )
    areas = vertices.select("aoi_id").distinct()
    return areas.join(per_aoi, "aoi_id", "left").select(
        "aoi_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["n_stations", "n_stream", "n_orgs", "n_records"]]
    )


def infer_missing_temperature_unit(spark: SparkSession, base: str) -> DataFrame:
    """Temperature values without a unit, with the predicted unit and its probability.

    Learned from the temperature values whose unit names Celsius or Fahrenheit; the features are
    the value and the reporting organization and state (from the station).
    """
    temps = inputs.mapped(spark, base, ["temperature"]).where(
        (F.col("parameter") == "temperature") & F.col("value").isNotNull()
    )
    states = inputs.stations(spark, base).select("site_id", "state_code")
    rows = temps.join(states, "site_id", "left").withColumn("cls", unit_inference.known_unit_class(F.col("unit")))
    model = unit_inference.fit(rows.where(F.col("cls").isNotNull()))
    unknown = rows.where(F.col("unit").isNull())
    predicted = unit_inference.predict(unknown, model)
    return predicted.select(
        "result_id", "org_id", "site_id", "state_code", "characteristic", "start_date", "value",
        "p_fahrenheit", "predicted_unit",
    )


def upsert_result_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Merge all deliveries into a table keyed by result_id that keeps the latest version."""
    ensure_checkpoint_dir(spark)
    results = inputs.results(spark, base)
    target = new_output_dir(spark, "upsert_result_revisions")
    latest = latest_by(["result_id"], "loaded_at")
    merge_into(spark, target, results, ["result_id"], latest)
    return read_merged(spark, target, results.schema, latest)


# Snapshot boundary of the refresh job: rows loaded before it form the old snapshot.
REFRESH_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)


def refresh_changed_units(spark: SparkSession, base: str) -> DataFrame:
    """Units changed between the snapshot before 2024 and the full table, after refreshing a
    per-unit summary built from the old snapshot so that it equals a rebuild from the new one.

    The new snapshot contains the old one, so no unit is removed here; :func:`refresh.changed_units`
    handles two independent snapshots, removals included."""
    ensure_checkpoint_dir(spark)
    results = inputs.all_results(spark, base)
    stations = inputs.stations(spark, base)
    in_old = F.col("loaded_at") < F.lit(REFRESH_CUTOFF)
    old = results.where(in_old)
    changes = refresh.changed_units_since(results, stations, in_old).checkpoint()
    out = new_output_dir(spark, "refresh_changed_units")
    refresh.write_unit_output(refresh.unit_summary(refresh.place_in_cells(old, stations)), f"{out}/unit_summary")
    refresh.refresh_output(
        spark, f"{out}/unit_summary", changes, refresh.place_in_cells(results, stations), refresh.unit_summary
    )
    return changes



def site_sampling_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Interruptions of more than a year between sampling days, per site and parameter."""
    return stats.site_sampling_gaps(inputs.harmonized(spark, base))


def site_trends(spark: SparkSession, base: str) -> DataFrame:
    return stats.site_trends(inputs.harmonized(spark, base))


def _nitrate_and_discharge(spark: SparkSession, base: str) -> DataFrame:
    """The harmonized table with only the characteristics that load estimates need, so that no other row is worked on."""
    results, crosswalk = inputs.all_results(spark, base), inputs.crosswalk(spark, base)
    names = [*group_names(crosswalk, ["nitrate"]), stats.STREAM_DISCHARGE]
    return harmonize(results.where(F.col("characteristic").isin(names)), crosswalk, ["nitrate"])


def nitrate_with_discharge(spark: SparkSession, base: str) -> DataFrame:
    return stats.nitrate_with_discharge(_nitrate_and_discharge(spark, base))


def nearest_discharge_site(spark: SparkSession, base: str) -> DataFrame:
    """The nearest site with discharge for each nitrate site that has none, as load estimates need."""
    return stats.nearest_discharge_site(_nitrate_and_discharge(spark, base), inputs.stations(spark, base))


def nondetect_site_medians(spark: SparkSession, base: str) -> DataFrame:
    """Median nutrient concentrations per site, with results below the detection limit counted as such."""
    return stats.nondetect_medians(harmonize(inputs.all_results(spark, base), inputs.crosswalk(spark, base), ["nitrate", "phosphorus", "ammonia"]))


def station_relocations(spark: SparkSession, base: str) -> DataFrame:
    """Stations that moved, or changed datum, since the earlier station list."""
    return spatial.relocations(tables.read_table(spark, base, "wq_stations_prior"), inputs.stations(spark, base))
