"""Partitioned Parquet tables whose stored rows survive a stop at any point of a change.

A change never touches stored files. It puts its rows into new folders, and then one small file, the table's list, names
the folders that each partition consists of from now on. The list gets its final name only once it is complete, so
readers, and a run after a stop, find the table either as it was or as it should be.

    <path>/data/version=<id>/<partition>/...   written once
    <path>/_lists/<number>.json                the highest number counts

Folders that the newest list doesn't name are left where they are, since a reader may still use them;
:func:`unused_folders` names them for a clean-up at a quiet time. Only :func:`write_table`, which starts a table anew,
clears what was there before. A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "version"


@dataclass(frozen=True)
class TableList:
    """The folders (relative to ``data``) of each partition, named as its folder is: ``year=2020/bucket=3``."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)

    def where(self, wanted: Callable[[list[str]], bool]) -> TableList:
        """Only the partitions whose folders are ``wanted``."""
        return TableList(self.number, {name: own for name, own in self.folders.items() if wanted(own)})


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def current(spark: SparkSession, path: str) -> TableList:
    """The newest list of the table; number 0 if nothing has been written yet."""
    pattern, files = _path(spark, f"{path}/_lists/*.json")
    found = files.globStatus(pattern) or []
    if not len(found):
        return TableList()
    newest = max((status.getPath() for status in found), key=lambda p: int(p.getName().removesuffix(".json")))
    stream = files.open(newest)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return TableList(int(newest.getName().removesuffix(".json")), json.loads(text))


def publish(spark: SparkSession, path: str, table: TableList) -> None:
    """Make ``table`` the newest list. Until the rename it has a name that no reader looks for."""
    name = f"{table.number:012d}.json"
    draft, files = _path(spark, f"{path}/_lists/{name}.{uuid.uuid4().hex}")
    final, _ = _path(spark, f"{path}/_lists/{name}")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(table.folders).encode()))
    finally:
        stream.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"{path} was changed by another writer")


def _folders(spark: SparkSession, path: str, version: str, parts: Sequence[str]) -> dict[str, list[str]]:
    """The folders of one version, by partition."""
    pattern, files = _path(spark, f"{path}/data/{version}/{'/'.join('*=*' for _ in parts)}")
    names = ["/".join(str(status.getPath()).split("/")[-len(parts):]) for status in files.globStatus(pattern) or []]
    return {name: [f"{version}/{name}"] for name in names}


def write_folders(df: DataFrame, path: str, parts: Sequence[str]) -> dict[str, list[str]]:
    """Write rows into new folders that belong to no list yet, and return them by partition."""
    version = f"{VERSION}={uuid.uuid4().hex}"
    df.write.partitionBy(*parts).parquet(f"{path}/data/{version}")
    return _folders(df.sparkSession, path, version, parts)


def write_table(df: DataFrame, path: str, parts: Sequence[str]) -> None:
    """Start the table anew, with no row of an earlier one left in its place. ``df`` mustn't read from it."""
    spark, version = df.sparkSession, uuid.uuid4().hex
    anew = df.withColumn(VERSION, F.lit(version)).write.mode("overwrite").option("partitionOverwriteMode", "static")
    anew.partitionBy(VERSION, *parts).parquet(f"{path}/data")
    publish(spark, path, TableList(current(spark, path).number + 1, _folders(spark, path, f"{VERSION}={version}", parts)))


def _publish_next(spark: SparkSession, path: str, before: TableList, folders: dict[str, list[str]]) -> None:
    if folders != before.folders or not before.number:
        publish(spark, path, TableList(before.number + 1, folders))


def replace_partitions(df: DataFrame, path: str, parts: Sequence[str], also: Collection[str] = ()) -> None:
    """Replace the partitions that ``df`` has rows for. Those in ``also`` go even if it has none for them."""
    before = current(df.sparkSession, path)
    kept = {name: folders for name, folders in before.folders.items() if name not in also}
    _publish_next(df.sparkSession, path, before, kept | write_folders(df, path, parts))


def add_rows(df: DataFrame, path: str, parts: Sequence[str]) -> None:
    """Add rows to the partitions they belong to, leaving the stored ones as they are."""
    before = current(df.sparkSession, path)
    new = write_folders(df, path, parts)
    _publish_next(df.sparkSession, path, before, {name: before.folders.get(name, []) + new.get(name, []) for name in {**before.folders, **new}})


def change_rows(left: DataFrame, new: DataFrame, path: str, parts: Sequence[str], losing: Collection[str]) -> None:
    """At once replace the partitions ``losing`` by the rows ``left`` of them, and add the rows ``new`` to any partition."""
    before = current(left.sparkSession, path)
    replaced, added = write_folders(left, path, parts), write_folders(new, path, parts)
    kept = {name: folders for name, folders in before.folders.items() if name not in losing} | replaced
    _publish_next(left.sparkSession, path, before, {name: kept.get(name, []) + added.get(name, []) for name in {**kept, **added}})


def partition_name(spark: SparkSession, column: str, value: str | None) -> str:
    """The name of a value's folder: Spark writes some characters, and null, in its own way there."""
    return spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(column, value)


def read_table(spark: SparkSession, path: str, schema: T.StructType, table: TableList | None = None) -> DataFrame:
    """The table's rows in the columns of ``schema``, partition columns included. ``table`` is a part of its list, if not all of it is wanted."""
    folders = [folder for own in (table or current(spark, path)).folders.values() for folder in own]
    if not folders:
        return spark.createDataFrame([], schema)
    # With the schema given, digit-only partition values such as cell ids stay text.
    reader = spark.read.schema(schema).option("basePath", f"{path}/data")
    return reader.parquet(*[f"{path}/data/{folder}" for folder in folders]).select(*schema.names)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Partition folders that no longer belong to the table, replaced or left behind by a stopped write."""
    table = current(spark, path)
    if not table.folders:
        return []
    depth = next(iter(table.folders)).count("/") + 2
    pattern, files = _path(spark, f"{path}/data/{'/'.join('*=*' for _ in range(depth))}")
    used = {f for own in table.folders.values() for f in own}
    stored = {"/".join(str(status.getPath()).split("/")[-depth:]) for status in files.globStatus(pattern) or []}
    return sorted(f"{path}/data/{f}" for f in stored - used)
