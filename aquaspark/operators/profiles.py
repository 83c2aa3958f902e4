"""Audits of raw and formatted results, stations and the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquaspark.functions.text import is_bad_id, iso_date, utc_date
from aquaspark.schema import RESULT_COLUMNS

# Datum names that harmonize_datum knows how to express in WGS84.
KNOWN_DATUMS = ["NAD83", "WGS84", "NAD27", "UNKWN", "OTHER"]


def unit_profile(formatted: DataFrame) -> DataFrame:
    """Per (characteristic, unit): rows, parsed values and their range."""
    return formatted.groupBy("characteristic", "unit").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("value").alias("n_numeric"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def unparsed_values(formatted: DataFrame) -> DataFrame:
    """Value texts present but not parsed, with counts, for review."""
    return (
        formatted.where(F.col("value").isNull() & F.col("value_original").isNotNull())
        .groupBy("characteristic", "value_original").agg(F.count(F.lit(1)).alias("n_records"))
    )


def unmapped_characteristics(results: DataFrame, crosswalk: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Characteristics no crosswalk group maps, with counts and whether the vocabulary knows them."""
    per_name = results.groupBy("characteristic").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("site_id").alias("n_sites")
    )
    mapped = crosswalk.select(F.col("char_name").alias("characteristic")).distinct()
    unmapped = per_name.join(mapped, "characteristic", "left_anti")
    known = vocabulary.select(F.col("char_name").alias("characteristic"), F.lit(True).alias("in_vocabulary"))
    return (
        unmapped.join(known.where(F.col("characteristic").isNotNull()).distinct(), "characteristic", "left")
        .withColumn("in_vocabulary", F.coalesce("in_vocabulary", F.lit(False)))
    )


def org_contribution(results: DataFrame) -> DataFrame:
    """Each organization's rows, sites, characteristics and share of all rows."""
    per_org = results.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("site_id").alias("n_sites"),
        F.count_distinct("characteristic").alias("n_characteristics"),
    )
    # The table's row count is one number (read from Parquet footers for a plain scan).
    total = results.count()
    return per_org.withColumn("share", F.col("n_records") / F.lit(float(total) if total else None))


def orphan_result_sites(results: DataFrame, stations: DataFrame) -> DataFrame:
    """Site ids used by results with no station row; rows are counted before the join."""
    per_site = results.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_site.join(stations.select("site_id").where(F.col("site_id").isNotNull()), "site_id", "left_anti")


def late_arrival_profile(results: DataFrame, late_days: int = 365) -> DataFrame:
    """Days from sampling to arrival per organization and sample year.

    Lags are whole days in a range bounded by the calendar, so rows are first reduced to counts
    per (organization, year, lag) with partial aggregation; the exact lower median, the late
    count and the maximum come from those counts. No group's rows are ever held together.
    """
    dated = results.select(
        "org_id", iso_date("start_date").alias("d"), utc_date("loaded_at").alias("load_date")
    ).where(F.col("d").isNotNull())
    per_lag = dated.groupBy(
        "org_id", F.year("d").alias("sample_year"), F.datediff("load_date", "d").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("org_id", "sample_year")
    running = per_lag.withColumns({
        "__cum": F.sum("n").over(group.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "__total": F.sum("n").over(group),
    })
    # Lower median: the smallest lag with at least half of the group's rows at or below it.
    return running.groupBy("org_id", "sample_year").agg(
        F.sum("n").alias("n_records"),
        F.coalesce(F.sum(F.when(F.col("lag_days") > F.lit(late_days), F.col("n"))), F.lit(0)).cast("long").alias("n_late"),
        F.min(F.when(F.col("__cum") * 2 >= F.col("__total"), F.col("lag_days"))).cast("int").alias("median_lag_days"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    ).select("org_id", F.col("sample_year").cast("int"), F.col("n_records").cast("long"), "n_late", "median_lag_days", "max_lag_days")


def station_quality_report(stations: DataFrame) -> DataFrame:
    """Per organization: stations with missing, zero or unconverted coordinates, bad ids."""
    return stations.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.count_if(F.col("lon").isNull() | F.col("lat").isNull()).alias("n_no_coords"),
        F.count_if((F.col("lon") == 0) & (F.col("lat") == 0)).alias("n_zero_coords"),
        F.count_if(~F.coalesce(F.col("datum").isin(KNOWN_DATUMS), F.lit(False))).alias("n_other_datum"),
        F.count_if(is_bad_id("site_id")).alias("n_bad_ids"),
    )


QUARANTINE_REASONS = ["no_site", "no_characteristic", "bad_date"]


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or null for rows fit for processing."""
    reason = (
        F.when(F.col("site_id").isNull(), F.lit("no_site"))
        .when(F.col("characteristic").isNull(), F.lit("no_characteristic"))
        .when(iso_date("start_date").isNull(), F.lit("bad_date"))
    )
    return df.withColumn("reason", reason)


def result_revision_history(results: DataFrame) -> DataFrame:
    """Results delivered more than once: versions, rows, time span and whether the value changed."""
    return (
        results.groupBy("result_id").agg(
            F.count_distinct("loaded_at").alias("n_versions"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            (F.count_distinct(F.struct("value")) > 1).alias("value_changed"),
        )
        .where(F.col("n_versions") >= 2)
    )


def latest_per_result(results: DataFrame) -> DataFrame:
    """One row per result_id: the one with the latest ``loaded_at`` (ties: greatest row)."""
    cols = [c for c in RESULT_COLUMNS if c in results.columns] + [c for c in results.columns if c not in RESULT_COLUMNS]
    best = F.max(F.struct(F.col("loaded_at").alias("__t"), F.struct(*cols).alias("row")))
    return results.groupBy("result_id").agg(best.alias("__best")).select("__best.row.*")


def fetch_outcome_summary(fetch_log: DataFrame) -> DataFrame:
    """Per fetch run: attempts by outcome, rows received and units touched."""
    status = F.lower("status")
    is_ok = F.coalesce(status == "ok", F.lit(False))
    known = F.coalesce(status.isin("ok", "empty", "timeout", "error"), F.lit(False))
    return fetch_log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_ok).alias("n_ok"),
        F.count_if(F.coalesce(status == "empty", F.lit(False))).alias("n_empty"),
        F.count_if(F.coalesce(status == "timeout", F.lit(False))).alias("n_timeout"),
        F.count_if(F.coalesce(status == "error", F.lit(False))).alias("n_error"),
        F.count_if(~known).alias("n_other"),
        F.coalesce(F.sum(F.when(is_ok, F.col("n_rows"))), F.lit(0)).cast("long").alias("rows_received"),
        F.count_distinct(F.struct("site_id", "characteristic")).alias("units"),
    )


def incomplete_fetch_units(fetch_log: DataFrame) -> DataFrame:
    """Units whose latest attempt in a run did not succeed: the next retry plan."""
    latest = F.max(F.struct("requested_at", "attempt_id", "status", "error_text"))
    units = fetch_log.groupBy("run_id", "site_id", "characteristic").agg(
        latest.alias("__last"), F.count(F.lit(1)).alias("attempts")
    )
    return units.where(~F.coalesce(F.lower("__last.status") == "ok", F.lit(False))).select(
        "run_id", "site_id", "characteristic",
        F.col("__last.status").alias("last_status"),
        F.col("__last.error_text").alias("last_error"),
        F.col("__last.requested_at").alias("last_requested_at"),
        "attempts",
    )
