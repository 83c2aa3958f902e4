"""Exact URL lists as cascades of Bloom filters.

A rule such as ``example.net/en/`` fits a host, its subdomains and the paths that start with the
rule's. All keys that a corpus's URLs could match are known beforehand. So the first filter encodes the
listed keys, the second those other keys of the corpus that the first one wrongly passes, the third the
listed keys that the second wrongly passes, and so on until no key is left over. The last filter that a
key passes then tells exactly whether it is listed. The cascade has a few bytes for each listed key,
goes to every task, and needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaspark.llm.tables import written
from aquaspark.llm.text_bytes import mix

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Bloom:
    """A Bloom filter over 64-bit key hashes; ``level`` makes its bits differ from other levels'."""

    words: np.ndarray
    n_hashes: int
    level: int

    @classmethod
    def empty(cls, n_keys: int, wrong_share: float, level: int) -> Bloom:
        n_bits = max(64, math.ceil(-n_keys * math.log(wrong_share) / math.log(2) ** 2))
        return cls(np.zeros(-(-n_bits // 64), dtype=np.uint64), max(1, round(-math.log2(wrong_share))), level)

    def _bits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        first = mix(hashes.astype(np.uint64) + np.uint64(2 * self.level + 1))
        step = mix(first) | np.uint64(1)
        for k in range(self.n_hashes):
            bit = mix(first + np.uint64(k) * step) % np.uint64(64 * len(self.words))
            yield (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63))

    def add(self, hashes: np.ndarray) -> None:
        for word, bit in self._bits(hashes):
            np.bitwise_or.at(self.words, word, bit)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        out = np.ones(len(hashes), dtype=bool)
        for word, bit in self._bits(hashes):
            out &= self.words[word] & bit != 0
        return out


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Bloom, ...]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for every key of the universe it was built for."""
        passed, going = np.zeros(len(hashes), dtype=np.int64), np.ones(len(hashes), dtype=bool)
        for level in self.levels:
            going &= level.passes(hashes)
            passed += going
        return passed % 2 == 1


def _filled(keys: DataFrame, empty: Bloom) -> Bloom:
    """The filter with all of ``keys``; each task sets its own bits, and Spark joins them."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Bloom(np.zeros_like(empty.words), empty.n_hashes, empty.level)
        for batch in batches:
            own.add(batch["hash"].to_numpy())
        at = np.flatnonzero(own.words)
        yield pd.DataFrame({"at": at, "word": own.words[at].view(np.int64)})

    words = np.zeros_like(empty.words)
    for at, word in keys.mapInPandas(fill, "at long, word long").groupBy("at").agg(F.bit_or("word")).collect():
        words[at] = np.int64(word).view(np.uint64)
    return Bloom(words, empty.n_hashes, empty.level)


def _passing(keys: DataFrame, level: Bloom) -> DataFrame:
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[level.passes(batch["hash"].to_numpy())]

    return keys.mapInPandas(keep, "hash long")


def build_cascade(listed: DataFrame, universe: DataFrame, max_levels: int = 64) -> Cascade:
    """The cascade for ``listed`` that is exact over ``universe``; both hold key hashes as ``hash``.

    Only the first level looks at the whole universe. It passes about as many wrong keys as there are
    listed ones, so the later levels handle sets of the list's size.
    """
    listed = written(listed.distinct(), "url_filter")
    n_listed = listed.count()
    if not n_listed:
        return Cascade(())
    n_universe = universe.agg(F.approx_count_distinct("hash")).first()[0]
    first = _filled(listed, Bloom.empty(n_listed, min(0.5, n_listed / max(1, n_universe)), 0))
    encoded, other = listed, written(
        _passing(universe, first).distinct().join(listed, "hash", "left_anti"), "url_filter")
    levels = [first]
    while n_wrong := other.count():
        if len(levels) == max_levels:
            raise ValueError("two keys have the same hash")
        levels.append(_filled(other, Bloom.empty(n_wrong, 0.5, len(levels))))
        encoded, other = other, written(_passing(encoded, levels[-1]), "url_filter")
    return Cascade(tuple(levels))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path, without query and fragment; both are
    empty for a null URL and one without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def candidate_rules(host: Column, path: Column, path_lengths: Sequence[int], most_labels: int) -> Column:
    """All rules that would fit a URL, longest first: each domain suffix of up to ``most_labels`` labels with each
    path start of a listed length."""
    # The last labels are cut off first, so a host of very many is split no further.
    end = F.substring_index(host, ".", -most_labels)
    labels = F.split(end, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
                      lambda start: start.isNotNull())
    rules = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))
    longest_first = F.sort_array(F.transform(rules, lambda r: F.struct(F.length(r).alias("n"), r.alias("rule"))), asc=False)
    return F.transform(longest_first, lambda r: r["rule"])


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Each page's host, path, longest fitting rule and verdict.

    ``rules`` has ``rule`` (host and path, such as ``example.net/en/``) and ``verdict`` (``allow`` or
    ``block``). A URL without a fitting rule is on no list, so it is allowed with a null ``rule``; so is a null or
    malformed URL. Of a rule listed twice with both verdicts, ``block`` holds. Repeated pages give repeated rows, and an
    empty table an empty result.
    """
    spark: SparkSession = pages.sparkSession
    rules = rules.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    lengths = [r[0] for r in rules.select((F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("n"))
               .distinct().orderBy("n").collect()]
    most_labels = rules.select(F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\.")))).first()[0] or 1
    host, path = host_and_path(F.col("url"))
    asked = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "fits", candidate_rules(F.col("host"), F.col("path"), lengths, most_labels) if lengths else F.array().cast("array<string>"))
    hashed = rules.select(F.xxhash64("rule").alias("hash"), "verdict")
    listed = build_cascade(hashed.select("hash"), asked.select(F.explode("fits").alias("r")).select(F.xxhash64("r").alias("hash")))
    blocked = build_cascade(hashed.where("verdict = 'block'").select("hash"), hashed.select("hash"))
    filters = spark.sparkContext.broadcast((listed, blocked))

    @F.pandas_udf(T.IntegerType())
    def longest_listed(hashes: pd.Series) -> pd.Series:
        """Place of the first listed rule (from 1, below 0 if it blocks), or 0."""
        listed, blocked = filters.value
        sizes = hashes.map(len).to_numpy()
        out = np.zeros(len(sizes), dtype=np.int32)
        if sizes.sum():
            flat = np.concatenate(hashes.to_list()).astype(np.int64)
            row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hit = np.flatnonzero(listed.contains(flat))
            rows, first = np.unique(row[hit], return_index=True)
            hit = hit[first]
            out[rows] = (place[hit] + 1) * np.where(blocked.contains(flat[hit]), -1, 1)
        return pd.Series(out)

    found = asked.withColumn("place", longest_listed(F.transform("fits", lambda r: F.xxhash64(r))))
    return found.select(
        "page_id", "host", "path",
        F.when(F.col("place") != 0, F.get("fits", F.abs("place") - 1)).alias("rule"),
        F.when(F.col("place") < 0, "block").otherwise("allow").alias("verdict"),
    )
