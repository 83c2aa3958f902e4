"""Table sources.

Raw exports arrive with every column as text so that deliveries with conflicting inferred types
stack; only ``loaded_at`` is a timestamp. Configuration (crosswalk, vocabulary, areas) is read
as small tables.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaspark.schema import REQUIRED_RESULT_COLUMNS, RESULT_COLUMNS, require_columns

log = logging.getLogger(__name__)

#: How exports write ``loaded_at``, in UTC.
EXPORT_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def spread_scan(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer input partitions than the cluster has cores.

    A small file with one row group is read by one task, which then does all the per-row work
    (parsing, flags, partial aggregation) alone. Large inputs already have at least as many
    splits as cores and are returned unchanged, so this adds a shuffle only where it is cheap.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def results_schema(extra: Sequence[str] = ()) -> T.StructType:
    fields = [
        T.StructField(c, T.TimestampType() if c == "loaded_at" else T.StringType())
        for c in list(RESULT_COLUMNS) + [c for c in extra if c not in RESULT_COLUMNS]
    ]
    return T.StructType(fields)


def as_strings(df: DataFrame, keep: Sequence[str] = ("loaded_at",)) -> DataFrame:
    """Cast every column except ``keep`` to string, so batches with conflicting types stack."""
    return df.select(*[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in df.columns])


def read_raw_results(
    spark: SparkSession, path: str, fmt: str = "parquet", required: Sequence[str] = REQUIRED_RESULT_COLUMNS
) -> DataFrame:
    """Land a raw results export as an all-string table; refuse exports lacking required columns.

    Values are not trimmed, re-cased or parsed. Columns beyond the standard ones pass through.
    CSV exports keep their exact text: no white-space trimming and no null marker.
    """
    if fmt == "csv":
        raw = (
            spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("inferSchema", False).csv(path)
        )
    else:
        raw = spark.read.format(fmt).load(path)
    require_columns(raw, list(required), "results export")
    typed = as_strings(raw)
    if "loaded_at" in typed.columns:
        typed = typed.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    return typed


#: What stands for null while a CSV export is read, so that null and empty text stay apart.
_NULL_MARK = "\x00null\x00"
BROKEN_LINE = "broken_line"


def read_export_with_broken_lines(spark: SparkSession, path: str, columns: Sequence[str] = RESULT_COLUMNS) -> DataFrame:
    """A CSV export of results, whose columns stand in the order of ``columns``, with a row for each line that isn't a record.

    Such a line has too few or too many fields, or a ``loaded_at`` that is no time. ``broken_line`` then has its text, and the
    other columns are null. Records keep their text exactly, line breaks inside quotes included; because of these a
    file can't be split, and one task reads it whole, so ``path`` best names a folder of many files if an export is large.
    """
    schema = T.StructType([results_schema()[c] for c in columns] + [T.StructField(BROKEN_LINE, T.StringType())])
    exact = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1}
    raw = (
        spark.read.schema(schema).options(**exact).option("nullValue", _NULL_MARK).option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", BROKEN_LINE).option("timestampFormat", EXPORT_TIME).csv(path)
    )
    sound = F.col(BROKEN_LINE).isNull()
    return raw.select(*[F.when(sound, F.col(c)).alias(c) for c in columns], BROKEN_LINE)


def land_export(spark: SparkSession, path: str, out_dir: str, columns: Sequence[str] = RESULT_COLUMNS) -> DataFrame:
    """Write an export's records to ``<out_dir>/part=results`` and its broken lines to ``<out_dir>/part=quarantine``; return both.

    The export is read once. The number of broken lines is logged.
    """
    landed = read_export_with_broken_lines(spark, path, columns)
    broken = F.col(BROKEN_LINE).isNotNull()
    landed.withColumn("part", F.when(broken, "quarantine").otherwise("results")).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(out_dir)
    stored = spark.read.schema(landed.schema.add("part", "string")).parquet(out_dir)
    n_broken = stored.where("part = 'quarantine'").count()
    if n_broken:
        log.warning("%d broken lines of %s are in %s/part=quarantine", n_broken, path, out_dir)
    return stored.drop("part")


def stack_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches by name as strings, filling columns a batch lacks with null."""
    out = None
    for b in batches:
        b = as_strings(b)
        out = b if out is None else out.unionByName(b, allowMissingColumns=True)
    if out is None:
        raise ValueError("no batches to stack")
    return out


def load_vocabulary(vocab: DataFrame, column: str = "char_name") -> DataFrame:
    """Distinct non-null characteristic names, exactly as stored."""
    return vocab.select(F.col(column).alias("char_name")).where(F.col("char_name").isNotNull()).distinct()


def read_vocabulary_xml(spark: SparkSession, path: str, row_tag: str, attribute: str = "value") -> DataFrame:
    """Vocabulary from an XML listing whose rows carry the name in an attribute. Names keep their blanks."""
    raw = (
        spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
        .schema(T.StructType([T.StructField(f"_{attribute}", T.StringType())])).load(path)
    )
    return load_vocabulary(raw.withColumnRenamed(f"_{attribute}", "char_name"))


def crosswalk_from_mapping(spark: SparkSession, mapping: Mapping[str, Sequence[str]]) -> DataFrame:
    """Flatten ``parameter -> [names]`` (for example a parsed YAML file) to rows, keeping repeats."""
    rows = [(p, n) for p, names in mapping.items() for n in names]
    return spark.createDataFrame(rows, "parameter string, char_name string")


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Crosswalk from a JSON object of ``parameter: [names]``, keeping repeats."""
    text = spark.read.text(path, wholetext=True)
    groups = text.select(F.explode(F.from_json("value", "map<string, array<string>>")).alias("parameter", "names"))
    return groups.select("parameter", F.explode("names").alias("char_name"))


def read_aoi_vertices(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Area vertices from CSV or JSON with columns aoi_id, ring, seq, lon, lat."""
    schema = "aoi_id string, ring int, seq int, lon double, lat double"
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(path)
