"""Analysis summaries of the harmonized table: per site, cell, watershed and parameter.

All of them are hash aggregations with map-side partial aggregation, so a continuous monitor that
holds a large share of the rows is reduced inside each task before anything is shuffled. Where a
station attribute is needed, the harmonized rows are first reduced per site and only then joined
to the station table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquaspark.functions.text import iso_date
from aquaspark.operators import spatial
from aquaspark.operators.common import cut_lineage, null_safe_join
from aquaspark.operators.nearest import nearest_points, site_positions


def usable(harmonized: DataFrame) -> DataFrame:
    """Rows fit for statistics: a parameter and a value, not flagged missing, a valid
    ``yyyy-MM-dd`` sample date (added as ``sample_date``)."""
    return harmonized.withColumn("sample_date", iso_date("start_date")).where(
        F.col("parameter").isNotNull() & F.col("value").isNotNull()
        & ~F.col("flag_missing_result") & F.col("sample_date").isNotNull()
    )


def site_parameter_coverage(harmonized: DataFrame) -> DataFrame:
    """Per (site_id, parameter): first and last sample date, rows, missing rows, years covered."""
    dated = harmonized.withColumn("sample_date", iso_date("start_date")).where(
        F.col("parameter").isNotNull() & F.col("sample_date").isNotNull()
    )
    return dated.groupBy("site_id", "parameter").agg(
        F.min("sample_date").alias("first_date"),
        F.max("sample_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("flag_missing_result")).alias("n_missing"),
        F.count_distinct(F.year("sample_date")).alias("n_years"),
    )


def _value_stats() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


def annual_site_stats(harmonized: DataFrame) -> DataFrame:
    """Yearly count, mean, minimum and maximum per site, parameter and unit."""
    return usable(harmonized).groupBy(
        "site_id", "parameter", "unit", F.year("sample_date").alias("year")
    ).agg(*_value_stats())


def daily_site_means(harmonized: DataFrame) -> DataFrame:
    """Daily count, mean, minimum and maximum per site, parameter and unit."""
    return usable(harmonized).groupBy(
        "site_id", "parameter", "unit", F.col("sample_date").alias("start_date")
    ).agg(*_value_stats())


def exact_median(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (mean of the two middle values when the
    count is even), without holding any group's values in one task. A row counts ``weight`` times.

    Rows are reduced to counts per (group, value), range-partitioned on (group, value), and
    ranked within each partition; each partition's per-group totals give the offsets of the
    partitions after it. A value's rank range is then known, and the middle ranks are picked.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum(weight or F.lit(1)).alias("__n"))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value)]
    ranged = counts.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id())
    local = cut_lineage(ranged.withColumn(
        "__cum", F.sum("__n").over(
            Window.partitionBy("__pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    ))
    per_part = local.groupBy("__pid", *keys).agg(F.sum("__n").alias("__ps"))
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "__pid", *keys,
        F.coalesce(F.sum("__ps").over(before), F.lit(0)).alias("__off"),
        F.sum("__ps").over(Window.partitionBy(*keys)).alias("__total"),
    )
    placed = null_safe_join(local, offsets, ["__pid", *keys])
    last = F.col("__off") + F.col("__cum")
    first = last - F.col("__n") + F.lit(1)
    lower_rank = F.floor((F.col("__total") + F.lit(1)) / F.lit(2))
    upper_rank = F.floor(F.col("__total") / F.lit(2)) + F.lit(1)
    return placed.groupBy(*keys).agg(
        F.max(F.when((first <= lower_rank) & (lower_rank <= last), F.col(value))).alias("__lo"),
        F.max(F.when((first <= upper_rank) & (upper_rank <= last), F.col(value))).alias("__hi"),
    ).select(*keys, ((F.col("__lo") + F.col("__hi")) / F.lit(2.0)).alias("median_value"))


def monthly_cell_medians(harmonized: DataFrame, stations: DataFrame) -> DataFrame:
    """Monthly exact median per grid cell, parameter and unit, with the number of sites.

    Rows are placed in the cell of their station's stored coordinates; rows without a station
    or a cell are left out. Rows are first reduced to counts per site, month and value; counts,
    sites and the median (:func:`exact_median`) all come from those.
    """
    cells = stations.select("site_id", spatial.cell_id("lon", "lat").alias("grid_id")).where(
        F.col("grid_id").isNotNull()
    )
    reduced = usable(harmonized).groupBy("site_id", "parameter", "unit", F.trunc("sample_date", "month").alias("month"), "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    rows = cut_lineage(reduced.join(cells, "site_id"))
    keys = ["grid_id", "parameter", "unit", "month"]
    sizes = rows.groupBy(*keys).agg(
        F.sum("n").alias("n_values"), F.count_distinct("site_id").alias("n_sites")
    )
    medians = exact_median(rows, keys, "value", "n")
    return null_safe_join(sizes, medians, keys).select(*keys, "n_values", "median_value", "n_sites")


def _descending_text_key(c: Column) -> Column:
    """A text key whose larger values are the *smaller* texts in byte order, nulls smallest:
    the hex of the UTF-8 bytes with every digit complemented, closed by a character above
    every hex digit so that a prefix outranks its extensions."""
    flipped = F.translate(F.hex(F.encode(c, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.when(c.isNotNull(), F.concat(flipped, F.lit("Z")))


def latest_value_per_site(harmonized: DataFrame) -> DataFrame:
    """Most recent usable value per site and parameter.

    Order: greatest sample date, then greatest start_time text (null lowest), then greatest
    loaded_at, then greatest value, then the unit first in byte order (null last). Taken as a
    ``max`` over one ordering struct, so each task keeps one candidate per key.
    """
    u = usable(harmonized)
    key = F.struct(
        F.col("sample_date").alias("d"),
        F.col("start_time").alias("t"),
        F.col("loaded_at").alias("l"),
        F.col("value").alias("v"),
        _descending_text_key(F.col("unit")).alias("u"),
        F.struct(
            F.col("sample_date").alias("start_date"), "start_time", "value", "unit", "loaded_at"
        ).alias("row"),
    )
    best = u.groupBy("site_id", "parameter").agg(F.max(key).alias("__best"))
    return best.select(
        "site_id", "parameter", "__best.row.start_date", "__best.row.start_time", "__best.row.value",
        "__best.row.unit", "__best.row.loaded_at",
    )


def huc8_record_density(harmonized: DataFrame, stations: DataFrame) -> DataFrame:
    """Records, sites and usable records per watershed code and parameter.

    The harmonized rows are first reduced to one row per (site_id, parameter); only that small
    table meets the stations, so distinct sites become a plain count.
    """
    per_site = harmonized.where(F.col("parameter").isNotNull()).groupBy("site_id", "parameter").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNotNull() & ~F.col("flag_missing_result")).alias("u"),
    )
    placed = per_site.join(stations.select("site_id", "huc8"), "site_id")
    return placed.groupBy("huc8", "parameter").agg(
        F.sum("n").cast("long").alias("n_records"),
        F.count(F.lit(1)).alias("n_sites"),
        F.sum("u").cast("long").alias("n_usable"),
    )


def paired_temperature_conductivity(harmonized: DataFrame) -> DataFrame:
    """Mean Celsius temperature and microsiemens conductivity measured at the same site, date and
    time, for visits that have both. One aggregation, no self join."""
    ok = harmonized.where(
        ~F.col("flag_missing_result") & F.col("value").isNotNull()
        & F.col("start_date").isNotNull() & F.col("start_time").isNotNull()
    )
    is_t = (F.col("parameter") == "temperature") & (F.col("unit") == "deg C")
    is_c = (F.col("parameter") == "conductivity") & (F.col("unit") == "uS/cm")
    kinds = ok.where(is_t | is_c)
    paired = kinds.groupBy("site_id", "start_date", "start_time").agg(
        F.avg(F.when(is_t, F.col("value"))).alias("temperature_c"),
        F.avg(F.when(is_c, F.col("value"))).alias("conductivity_us_cm"),
        F.count_if(is_t).alias("n_temperature"),
        F.count_if(is_c).alias("n_conductivity"),
    )
    return paired.where((F.col("n_temperature") > 0) & (F.col("n_conductivity") > 0))


def approx_value_quantiles(harmonized: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per parameter and unit (rank error at most
    n / accuracy), with the exact number of values."""
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return usable(harmonized).groupBy("parameter", "unit").agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("__q")
    ).select(
        "parameter", "unit", "n_values",
        F.col("__q")[0].alias("p05"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p95"),
    )


def approx_distinct_sites(results: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Approximate distinct sites per characteristic, from one sketch in one pass over the table."""
    sketch = F.hll_sketch_agg("site_id", log2_registers)
    return results.groupBy("characteristic").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("n_sites_approx"),
        F.count(F.lit(1)).alias("n_records"),
    )


def site_sampling_gaps(harmonized: DataFrame, min_gap_days: int = 365) -> DataFrame:
    """Gaps between consecutive sampling days longer than ``min_gap_days``, per site and
    parameter: where monitoring was interrupted.

    Rows are first reduced to distinct (site, parameter, day) with map-side combining, so the
    ordered window that finds each day's predecessor sees at most one row per calendar day, even
    for a continuous monitor.
    """
    days = (
        harmonized.withColumn("sample_date", iso_date("start_date"))
        .where(F.col("parameter").isNotNull() & F.col("sample_date").isNotNull())
        .select("site_id", "parameter", "sample_date").distinct()
    )
    previous = F.lag("sample_date").over(Window.partitionBy("site_id", "parameter").orderBy("sample_date"))
    with_prev = days.withColumn("gap_start", previous)
    return with_prev.where(F.col("gap_start").isNotNull()).select(
        "site_id", "parameter", "gap_start", F.col("sample_date").alias("gap_end"),
        F.datediff("sample_date", "gap_start").alias("gap_days"),
    ).where(F.col("gap_days") > F.lit(int(min_gap_days)))


def site_trends(harmonized: DataFrame) -> DataFrame:
    """Robust trend per site, parameter and unit: the median slope over all pairs of yearly medians
    (Theil-Sen), and how many pairs rise minus how many fall (Kendall's S).

    Yearly medians are exact and spread over tasks; a series then holds one value per year.
    """
    series = ["site_id", "parameter", "unit"]
    rows = usable(harmonized).select(*series, F.year("sample_date").alias("year"), "value")
    yearly = exact_median(rows, [*series, "year"], "value")
    years = F.array_sort(F.collect_list(F.struct("year", F.col("median_value").alias("v"))))

    def change(a: Column, b: Column) -> Column:
        d = b["v"] - a["v"]
        return F.struct(F.when(F.abs(d) <= 1e-9, 0.0).otherwise(d).alias("d"), (b["year"] - a["year"]).alias("span"))

    pairs = F.flatten(F.transform("ys", lambda a: F.transform(F.filter("ys", lambda b: b["year"] > a["year"]), lambda b: change(a, b))))
    slopes = F.array_sort(F.transform("pairs", lambda p: p["d"] / p["span"]))
    n = F.size("slopes")
    return yearly.groupBy(*series).agg(years.alias("ys")).where(F.size("ys") > 1).withColumn("pairs", pairs).withColumn("slopes", slopes).select(
        *series, F.col("ys")[0]["year"].alias("first_year"), F.element_at("ys", -1)["year"].alias("last_year"),
        F.size("ys").cast("long").alias("n_years"),
        ((F.get("slopes", F.floor((n - 1) / 2).cast("int")) + F.get("slopes", F.floor(n / 2).cast("int"))) / 2).alias("slope_per_year"),
        (F.size(F.filter("slopes", lambda s: s > 0)) - F.size(F.filter("slopes", lambda s: s < 0))).cast("long").alias("kendall_s"),
    )


#: The characteristic that discharge is reported under.
STREAM_DISCHARGE = "Stream discharge"


def discharge_rows(harmonized: DataFrame) -> DataFrame:
    """Dated measurements of stream discharge in cubic feet per second, with their ``day``."""
    return harmonized.where(
        (F.col("characteristic") == STREAM_DISCHARGE) & (F.col("unit") == "ft3/s") & F.col("value").isNotNull() & ~F.col("flag_missing_result")
    ).withColumn("day", iso_date("start_date")).where("day is not null")


def _stored_records(harmonized: DataFrame, *more: str) -> DataFrame:
    """The nitrate and discharge records, in the columns that :func:`usable` and :func:`discharge_rows` read and ``more``.

    They are read several times, so they are stored, which harmonizes them once.
    """
    kinds = (F.col("parameter") == "nitrate") | (F.col("characteristic") == STREAM_DISCHARGE)
    return cut_lineage(harmonized.where(kinds).select(
        "site_id", "start_date", "characteristic", "value", "unit", "parameter", "flag_missing_result", *more))


def nearest_discharge_site(harmonized: DataFrame, stations: DataFrame) -> DataFrame:
    """For each site with usable nitrate results but no discharge of its own, the nearest site that measures discharge.

    Sites without a usable position are left out on both sides. Records are reduced to one row per site first.
    """
    nitrate, records = F.col("parameter") == "nitrate", _stored_records(harmonized)
    sites = usable(records).where(nitrate).select("site_id", F.lit(False).alias("flow")).unionByName(
        discharge_rows(records).select("site_id", F.lit(True).alias("flow"))).groupBy("site_id").agg(F.max("flow").alias("flow"))
    placed = cut_lineage(site_positions(stations).join(sites, "site_id"))
    return nearest_points(placed.where("not flow"), placed.where("flow"))


def nitrate_with_discharge(harmonized: DataFrame) -> DataFrame:
    """Each usable nitrate result with the discharge of its site's nearest day of measurement; of two
    equally near days the earlier.

    The search for the nearest day runs over days, not records, so a busy site stays small.
    """
    records = _stored_records(harmonized, "result_id", "loaded_at")
    nitrate = usable(records).where(F.col("parameter") == "nitrate").select(
        "result_id", "site_id", F.col("sample_date").alias("start_date"), "characteristic", "value", "unit", "loaded_at"
    )
    flows = discharge_rows(records).groupBy("site_id", "day").agg(F.avg("value").alias("cfs")).where("site_id is not null")
    wanted = nitrate.select("site_id", F.col("start_date").alias("day")).where("site_id is not null").distinct()
    days = wanted.join(flows, ["site_id", "day"], "full").withColumn("flow", F.when(F.col("cfs").isNotNull(), F.struct("day", "cfs")))
    # Both ways the nearest one is the last seen so far, so each window runs through a site's days once.
    seen = lambda day: F.last("flow", ignorenulls=True).over(Window.partitionBy("site_id").orderBy(day).rowsBetween(Window.unboundedPreceding, 0))
    before, after = seen(F.col("day")), seen(F.col("day").desc())
    earlier = F.datediff("day", "before.day") <= F.datediff("after.day", "day")
    nearest = days.withColumns({"before": before, "after": after}).select(
        "site_id", F.col("day").alias("start_date"),
        F.when(F.col("after").isNull() | earlier, F.col("before")).otherwise(F.col("after")).alias("near"),
    )
    return nitrate.join(nearest, ["site_id", "start_date"], "left").select(
        *nitrate.columns, F.col("near.day").alias("discharge_date"), F.col("near.cfs").alias("discharge_cfs"),
        F.datediff("near.day", "start_date").alias("gap_days"),
    )


def nondetect_medians(harmonized: DataFrame) -> DataFrame:
    """Median concentration in mg/L per site and parameter, where results below their detection limit count as such.

    This is the Kaplan-Meier estimate for values known only to be below a limit: of the measured values up to v and the limits up to v,
    the share that equals v tells how likely a value is below v, given that it isn't above. The median is null if more than half
    of the values may lie below all measured ones. Records are first reduced to counts per value.
    """
    def milligrams(value: str, unit: str) -> Column:
        said = F.lower(unit)
        factor = F.when(said.contains("ug/l"), F.lit(0.001)).when(said.contains("mg/l"), F.lit(1.0))
        return F.round(F.col(value) * factor, 9)

    detected = F.col("value").isNotNull()
    above = F.coalesce(F.lower("detection_condition").contains("above"), F.lit(False))
    rows = harmonized.where(F.col("parameter").isNotNull() & ~F.col("flag_missing_result") & (detected | (F.col("limit_value").isNotNull() & ~above)))
    level = F.when(detected, milligrams("value", "unit")).otherwise(milligrams("limit_value", "limit_unit"))
    series = ["site_id", "parameter"]
    counts = rows.select(*series, level.alias("v"), detected.alias("detected")).where("v is not null").groupBy(*series, "v").agg(
        F.count_if("detected").alias("d"), F.count(F.lit(1)).alias("n"))
    up = Window.partitionBy(*series).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*series).orderBy(F.desc("v"))
    stays = counts.withColumn("below", 1 - F.col("d") / F.sum("n").over(up))
    shares = stays.withColumns({
        "up_to": F.coalesce(F.product("below").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)),
        "under": F.product("below").over(down.rowsBetween(Window.unboundedPreceding, 0)),
    })
    half = 0.5 - 1e-9
    median = F.min(F.when((F.col("d") > 0) & (F.col("up_to") >= half), F.col("v")))
    return shares.groupBy(*series).agg(
        F.sum("d").alias("n_detected"), (F.sum("n") - F.sum("d")).alias("n_nondetect"), F.when(F.min("under") < half, median).alias("median_mg_l"))
