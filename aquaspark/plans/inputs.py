"""Table inputs of the ready-made jobs and the default request.

Every job takes the folder that holds the tables as ``<name>.parquet``: ``wq_results``,
``wq_stations``, ``fetch_log``, ``char_vocab``, ``param_crosswalk`` and ``aoi_vertices``. Jobs that run a
request also take :class:`RequestTables`, for tables from elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aquaspark.operators import harmonize as hz
from aquaspark.plans.request import DEFAULT_REQUEST
from aquaspark.sources import tables

GROUPS = list(DEFAULT_REQUEST.groups)
GROUPS_WITH_NITRATE = GROUPS + ["nitrate"]


@dataclass(frozen=True)
class RequestTables:
    """The tables that a request needs, wherever they come from."""

    wq_results: DataFrame
    wq_stations: DataFrame
    param_crosswalk: DataFrame
    char_vocab: DataFrame
    aoi_vertices: DataFrame


#: A folder of tables, or the tables themselves.
Source = str | RequestTables


def _table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    return getattr(source, name) if isinstance(source, RequestTables) else tables.read_table(spark, source, name)


def results(spark: SparkSession, base: Source) -> DataFrame:
    """The results table as scanned; for jobs that filter first, so the scan prunes early."""
    return _table(spark, base, "wq_results")


def all_results(spark: SparkSession, base: str) -> DataFrame:
    """The results table for jobs that parse every row: spread over all cores when the scan
    yields fewer splits than that (see :func:`tables.spread_scan`)."""
    return tables.spread_scan(results(spark, base))


def stations(spark: SparkSession, base: Source) -> DataFrame:
    return _table(spark, base, "wq_stations")


def crosswalk(spark: SparkSession, base: Source) -> DataFrame:
    return _table(spark, base, "param_crosswalk")


def vocab(spark: SparkSession, base: Source) -> DataFrame:
    return _table(spark, base, "char_vocab")


def fetch_log(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "fetch_log")


def vertices(spark: SparkSession, base: Source) -> DataFrame:
    return _table(spark, base, "aoi_vertices")


def mapped(spark: SparkSession, base: str, groups: list[str]) -> DataFrame:
    """Formatted results with their parameter."""
    return hz.map_parameters(hz.format_columns(all_results(spark, base)), crosswalk(spark, base), groups)


def harmonized(spark: SparkSession, base: str) -> DataFrame:
    """The lazy harmonized table of all results (default groups)."""
    return hz.harmonize(all_results(spark, base), crosswalk(spark, base), GROUPS)


def request_tables(spark: SparkSession, base: str) -> RequestTables:
    """The request's tables of a folder, to replace some of them."""
    return RequestTables(results(spark, base), stations(spark, base), crosswalk(spark, base), vocab(spark, base), vertices(spark, base))


def tables_from_files(
    spark: SparkSession, base: str, mapping: str, names: str, outlines: str, name_tag: str = "Code", name_attribute: str = "value"
) -> RequestTables:
    """Results and stations of a folder, with the request's own configuration read from the user's files.

    ``mapping`` is a JSON object of parameters with their lists of characteristic names, ``names`` an XML list of the
    valid names, and ``outlines`` a CSV of area vertices.
    """
    return RequestTables(
        results(spark, base), stations(spark, base), tables.read_crosswalk(spark, mapping),
        tables.read_vocabulary_xml(spark, names, name_tag, name_attribute), tables.read_aoi_vertices(spark, outlines),
    )
