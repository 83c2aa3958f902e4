"""Ready-made jobs over a folder of tables.

Each job takes a session and the folder that holds ``wq_results.parquet``, ``wq_stations.parquet``,
``fetch_log.parquet``, ``char_vocab.parquet``, ``param_crosswalk.parquet`` and
``aoi_vertices.parquet``, and returns a DataFrame. Jobs that write outputs do so under a new
folder below the session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.functions.text import instant
from aquaspark.operators import duplicates, harmonize as hz, profiles, spatial, units, vocabulary
from aquaspark.plans.harmonize_phase import read_record_summary, record_summary, run_harmonize
from aquaspark.plans.inputs import GROUPS, GROUPS_WITH_NITRATE, harmonized
from aquaspark.plans.inputs import crosswalk as _crosswalk
from aquaspark.plans.inputs import fetch_log as _fetch_log
from aquaspark.plans.inputs import mapped as _mapped
from aquaspark.plans.inputs import all_results as _results
from aquaspark.plans.inputs import stations as _stations
from aquaspark.plans.inputs import vertices as _vertices
from aquaspark.plans.inputs import vocab as _vocab
from aquaspark.plans.request import DEFAULT_REQUEST
from aquaspark.schema import RESULT_COLUMNS
from aquaspark.session import ensure_checkpoint_dir, new_output_dir
from aquaspark.sources import tables
from aquaspark.sources.storage import read_partitioned, write_partitioned, write_summary, write_summary_csv, write_table


# ---------------------------------------------------------------- ingest and formatting


def ingest_raw_results(spark: SparkSession, base: str) -> DataFrame:
    """Land the raw export as an all-string results table and write it."""
    raw = tables.read_raw_results(spark, tables.table_path(base, "wq_results"))
    out = new_output_dir(spark, "ingest_raw_results")
    raw.write.mode("overwrite").parquet(out)
    return spark.read.schema(raw.schema).parquet(out)


def format_columns(spark: SparkSession, base: str) -> DataFrame:
    return hz.format_columns(_results(spark, base))


def blank_markers_to_null(spark: SparkSession, base: str) -> DataFrame:
    return hz.null_blanks(_results(spark, base))


def map_parameters(spark: SparkSession, base: str) -> DataFrame:
    return hz.map_parameters(_results(spark, base), _crosswalk(spark, base), GROUPS)


def flag_missing_results(spark: SparkSession, base: str) -> DataFrame:
    return hz.flag_missing_results(hz.format_columns(_results(spark, base)))


def exact_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Exact deduplication of formatted, mapped rows; writes the number of rows removed as a table.

    The deduplicated rows are stored once, so the report (input rows minus rows left)
    and the returned table come from the same computation.
    """
    out = new_output_dir(spark, "exact_dedup")
    results = _results(spark, base)
    mapped = hz.map_parameters(hz.format_columns(results), _crosswalk(spark, base), GROUPS)
    write_table(hz.exact_dedup(mapped), f"{out}/table")
    deduped = spark.read.schema(mapped.schema).parquet(f"{out}/table")
    n_in, n_out = results.count(), deduped.count()
    counts = spark.createDataFrame([(n_in, n_out, n_in - n_out)], "n_input bigint, n_output bigint, n_removed bigint")
    write_table(counts, f"{out}/dedup_count")
    return deduped


def dedup_report(spark: SparkSession, base: str) -> DataFrame:
    return hz.dedup_report(_mapped(spark, base, GROUPS))


def unparsed_values(spark: SparkSession, base: str) -> DataFrame:
    return profiles.unparsed_values(hz.format_columns(_results(spark, base)))


def unit_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiles.unit_profile(hz.format_columns(_results(spark, base)))


# ---------------------------------------------------------------- units


def temperature_units(spark: SparkSession, base: str) -> DataFrame:
    return units.clean_temperature(_mapped(spark, base, GROUPS))


def conductivity_units(spark: SparkSession, base: str) -> DataFrame:
    return units.clean_conductivity(_mapped(spark, base, GROUPS))


def conductivity_units_literal(spark: SparkSession, base: str) -> DataFrame:
    return units.clean_conductivity(_mapped(spark, base, GROUPS), literal=True)


def nitrate_units(spark: SparkSession, base: str) -> DataFrame:
    return units.clean_nitrate(_mapped(spark, base, GROUPS_WITH_NITRATE))


def unit_cleaner_dispatch(spark: SparkSession, base: str) -> DataFrame:
    return units.apply_cleaners(_mapped(spark, base, GROUPS_WITH_NITRATE), units.DEFAULT_CLEANERS)


def normalize_conductivity_spellings(df: DataFrame) -> DataFrame:
    """Example user cleaner: read conductivity units case-insensitively and without blanks or
    temperature-basis suffixes, so 'ms/cm', 'MS/CM' and 'uS/cm @ 25C' are converted too."""
    unit = F.coalesce(F.col("unit"), F.col("limit_unit"))
    key = F.regexp_replace(F.lower(unit), r"\s+|@.*$", "")
    has_value = F.col("value").isNotNull()
    return df.withColumns({
        "value": F.when(has_value & (key == "ms/cm"), F.col("value") * F.lit(1000.0)).otherwise(F.col("value")),
        "unit": F.when(has_value & key.isin("ms/cm", "us/cm", "umho/cm"), F.lit("uS/cm"))
        .when(has_value, unit).otherwise(F.col("unit")),
    })


def custom_cleaner(spark: SparkSession, base: str) -> DataFrame:
    """Harmonization with a user-registered conductivity cleaner restacked with the rest."""
    cleaners = {**units.DEFAULT_CLEANERS, "conductivity": normalize_conductivity_spellings}
    return hz.harmonize(_results(spark, base), _crosswalk(spark, base), GROUPS, cleaners)


# ---------------------------------------------------------------- harmonization


def harmonize_records(spark: SparkSession, base: str) -> DataFrame:
    """Harmonize all results, write the table by parameter, report removed duplicates."""
    ensure_checkpoint_dir(spark)
    run = run_harmonize(spark, _results(spark, base), _crosswalk(spark, base), new_output_dir(spark, "harmonize_records"), GROUPS)
    return run.table


def harmonized_record_summary(spark: SparkSession, base: str) -> DataFrame:
    """Record summary of the harmonized table, saved as a CSV log."""
    out = new_output_dir(spark, "harmonized_record_summary")
    return write_summary(record_summary(harmonized(spark, base)), out, ["parameter", "characteristic", "unit"])


def record_summary_by_columns(spark: SparkSession, base: str) -> DataFrame:
    """Harmonized records per organization, medium, parameter and missing flag (and depth, if a table has it), saved as a CSV log."""
    by = ["org_id", "media", "parameter", "flag_missing_result", "sample_depth"]
    summary = record_summary(harmonized(spark, base), by)
    return write_summary(summary, new_output_dir(spark, "record_summary_by_columns"), summary.columns[:-1])


def _by_parameter(spark: SparkSession, table: DataFrame, job: str) -> DataFrame:
    """``table`` written with one part per parameter and read back."""
    path = write_partitioned(table, new_output_dir(spark, job), ["parameter"])
    return read_partitioned(spark, path, table.schema, table.columns)


def harmonized_partition_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """The harmonized table as read back from its parts: digit-only text is still text."""
    return _by_parameter(spark, harmonized(spark, base), "harmonized_partition_roundtrip")


def harmonize_keep_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """All results harmonized, none removed; repeated measurements are flagged for analysts to judge."""
    table = hz.harmonize(_results(spark, base), _crosswalk(spark, base), GROUPS, keep_duplicates=True)
    return _by_parameter(spark, table, "harmonize_keep_duplicates")


def csv_summary_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the record summary as one CSV file and read it back with its declared schema."""
    path = write_summary_csv(
        record_summary(harmonized(spark, base)), new_output_dir(spark, "csv_summary_roundtrip"),
        ["parameter", "characteristic", "unit"],
    )
    return read_record_summary(spark, path)


# ---------------------------------------------------------------- duplicates


def flag_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return duplicates.flag_duplicates(hz.format_columns(_results(spark, base)))


def keep_first_duplicate(spark: SparkSession, base: str) -> DataFrame:
    return duplicates.keep_first_duplicate(_results(spark, base), order=RESULT_COLUMNS)


# ---------------------------------------------------------------- audits


def unmapped_characteristics(spark: SparkSession, base: str) -> DataFrame:
    return profiles.unmapped_characteristics(_results(spark, base), _crosswalk(spark, base), _vocab(spark, base))


def org_contribution(spark: SparkSession, base: str) -> DataFrame:
    return profiles.org_contribution(_results(spark, base))


def orphan_result_sites(spark: SparkSession, base: str) -> DataFrame:
    return profiles.orphan_result_sites(_results(spark, base), _stations(spark, base))


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiles.late_arrival_profile(_results(spark, base))


def station_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return profiles.station_quality_report(_stations(spark, base))


def quarantine_invalid_rows(spark: SparkSession, base: str) -> DataFrame:
    """Write fit rows unchanged to ``<out>/clean`` and the others with their reason to the separate
    table ``<out>/quarantine``; return the latter, which may be empty."""
    results = _results(spark, base)
    tagged = profiles.quarantine_reason(results)
    out = new_output_dir(spark, "quarantine_invalid_rows")
    write_table(tagged.where("reason is null").select(*results.columns), f"{out}/clean")
    quarantined = tagged.where("reason is not null").select(*results.columns, "reason")
    write_table(quarantined, f"{out}/quarantine")
    return spark.read.schema(quarantined.schema).parquet(f"{out}/quarantine")


def result_revision_history(spark: SparkSession, base: str) -> DataFrame:
    return profiles.result_revision_history(_results(spark, base))


def fetch_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    return profiles.fetch_outcome_summary(_fetch_log(spark, base))


def incomplete_fetch_units(spark: SparkSession, base: str) -> DataFrame:
    return profiles.incomplete_fetch_units(_fetch_log(spark, base))


def load_characteristic_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return tables.load_vocabulary(_vocab(spark, base))


# ---------------------------------------------------------------- vocabulary


def select_characteristics(spark: SparkSession, base: str) -> DataFrame:
    """Names of the requested groups with their vocabulary check; warns about invalid names."""
    selected = vocabulary.select_characteristics(_crosswalk(spark, base), _vocab(spark, base), GROUPS)
    vocabulary.warn_invalid(selected)
    return selected


def validate_characteristics(spark: SparkSession, base: str) -> DataFrame:
    checked = vocabulary.validate_characteristics(_crosswalk(spark, base), _vocab(spark, base))
    vocabulary.warn_invalid(checked, "crosswalk names")
    return checked


def similar_characteristics(spark: SparkSession, base: str) -> DataFrame:
    return vocabulary.similar_characteristics(_crosswalk(spark, base), _vocab(spark, base), GROUPS)


def ambiguous_crosswalk_names(spark: SparkSession, base: str) -> DataFrame:
    return vocabulary.ambiguous_crosswalk_names(_crosswalk(spark, base))


# ---------------------------------------------------------------- spatial


def aoi_polygons(spark: SparkSession, base: str) -> DataFrame:
    return spatial.aoi_polygons(_vertices(spark, base))


def harmonize_datum(spark: SparkSession, base: str) -> DataFrame:
    return spatial.harmonize_datum(_stations(spark, base)).select("site_id", "lon", "lat", "datum")


def site_bbox(spark: SparkSession, base: str) -> DataFrame:
    return spatial.site_bbox(_stations(spark, base))


def assign_cells(spark: SparkSession, base: str) -> DataFrame:
    return spatial.assign_cells(_stations(spark, base))


def global_grid(spark: SparkSession, base: str, dx: float = 2.0, dy: float = 2.0) -> DataFrame:
    """All grid cells of the globe with their bounds and number of stations, empty cells included."""
    n = spatial.assign_cells(_stations(spark, base), dx, dy).groupBy("grid_id").agg(F.count(F.lit(1)).alias("n_stations"))
    return spatial.global_grid(spark, dx, dy).join(n, "grid_id", "left").fillna(0, ["n_stations"])


def cells_in_aoi(spark: SparkSession, base: str) -> DataFrame:
    return spatial.cells_in_aoi(spark, _vertices(spark, base), DEFAULT_REQUEST.aoi_id, 0.0)


def sites_in_aoi(spark: SparkSession, base: str) -> DataFrame:
    stations = _stations(spark, base).select("site_id", "lon", "lat", "datum")
    return spatial.sites_in_aoi(stations, _vertices(spark, base), DEFAULT_REQUEST.aoi_id)


def sites_near_aoi(spark: SparkSession, base: str) -> DataFrame:
    stations = _stations(spark, base).select("site_id", "lon", "lat", "datum")
    return spatial.sites_near_aoi(stations, _vertices(spark, base), DEFAULT_REQUEST.aoi_id, 5000.0)


def sample_times_utc(spark: SparkSession, base: str) -> DataFrame:
    """Raw results with the instant at which each sample was taken, as far as it is known."""
    return _results(spark, base).withColumn("sampled_at", instant("start_date", "start_time", "start_tz"))
