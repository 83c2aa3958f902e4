"""Groups of near-duplicate texts: an exact Jaccard join of word shingles under several token orders.

Two sets can only reach the wanted similarity if, whatever the order of all shingles, they share one
among the first few of each set. The join draws up these prefixes under several orders, and only pairs
that meet under every order are compared in full.

Frequent shingles come last in every order, so that rare ones decide. Some texts consist of little but
frequent shingles, and their prefixes reach into those. Such texts meet there as *shapes*: texts with
the same frequent shingles and the same size have one shape, because they overlap alike with anything
that shares no rare shingle with them. Shapes are first held against one leader each, which joins up large
families of copies, and then only against shapes of other families, by what tells them apart from a shape that both
resemble. So no family is turned into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaspark.llm.set_differences import differences, pairs_by_differences
from aquaspark.llm.tables import small_batches, written
from aquaspark.llm.text_bytes import mix, shingle_sets
from aquaspark.operators.components import connected_components

#: Longest list of frequent shingles; it goes to every task (2 MB).
MOST_FREQUENT = 1 << 18
#: A shingle is frequent if one task finds it in so many different texts. By the birthday rule, one that no task
#: reports is hardly in more texts than a few times the root of the number of tasks.
FREQUENT_IN_TASK = 2
#: Shapes that every shape is first held against.
LEADERS = 6
#: Ids of texts to compare that may go to every task (two numbers each, 32 MB).
MOST_CHOSEN = 2_000_000
#: Texts whose prefix entries a task holds at once.
TEXTS_AT_ONCE = 2000
#: Shingles that a task sorts at once to find those that texts share (32 MB).
SHINGLES_AT_ONCE = 1 << 22
#: Prefix entries in a bucket, about.
BUCKET_ENTRIES = 1_000_000
_ORDERS = (np.uint64(0), np.uint64(0x5851F42D4C957F2D))


@dataclass(frozen=True)
class Prefixes:
    """How much of a set decides; ``percent`` is the least similarity."""

    percent: int
    frequent: np.ndarray

    def split(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Rare shingles, frequent ones, and how many the prefix holds."""
        n = len(shingles)
        at = np.searchsorted(self.frequent, shingles)
        known = self.frequent[np.minimum(at, len(self.frequent) - 1)] == shingles if len(self.frequent) else np.zeros(n, dtype=bool)
        return shingles[~known], shingles[known], n + (-n * self.percent) // 100 + 1


def _digest(shingles: np.ndarray, extra: int = 0) -> np.int64:
    """A hash of the whole set, as a signed value; no set has 0."""
    return (mix(np.bitwise_xor.reduce(mix(shingles), keepdims=True) + shingles.sum(keepdims=True) * np.uint64(3) + np.uint64(extra)) | np.uint64(1)).view(np.int64)[0]


class SharedCounts:
    """How many of a task's sets hold each shingle, for those that two sets of one block share; counting goes on for these.

    A block has a fixed size, whatever the number and length of the texts, and is sorted in place.
    """

    def __init__(self, size: int = SHINGLES_AT_ONCE) -> None:
        self.block, self.filled = np.empty(size, dtype=np.uint64), 0
        self.shared, self.n = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def add(self, shingles: np.ndarray) -> None:
        while len(shingles):
            if self.filled == len(self.block):
                self.count()
            part = shingles[:len(self.block) - self.filled]
            self.block[self.filled:self.filled + len(part)] = part
            self.filled += len(part)
            shingles = shingles[len(part):]

    def count(self) -> None:
        found = self.block[:self.filled]
        found.sort()
        self.n += np.searchsorted(found, self.shared, side="right") - np.searchsorted(found, self.shared)
        again, n = np.unique(found[1:][found[1:] == found[:-1]], return_counts=True)
        new = ~np.isin(again, self.shared, assume_unique=True)
        self.shared, self.n = np.concatenate([self.shared, again[new]]), np.concatenate([self.n, n[new] + 1])
        self.filled = 0


def frequent_shingles(documents: DataFrame, width: int = 5) -> np.ndarray:
    """Shingles that many different texts share, sorted. They only set the order, so none has to be in the list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = set(), SharedCounts()
        for batch in batches:
            for _, shingles in shingle_sets(batch["text"], width):
                if len(shingles) and (key := int(_digest(shingles))) not in seen:
                    seen.add(key)
                    counts.add(shingles)
        counts.count()
        many = counts.n >= FREQUENT_IN_TASK
        yield pa.RecordBatch.from_arrays([pa.array(counts.shared[many].view(np.int64)), pa.array(counts.n[many])], names=["shingle", "n"])

    rows = documents.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    with small_batches(documents.sparkSession):
        rows = rows.orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).select("shingle").toArrow()
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def _described(documents: DataFrame, prefixes, width: int) -> DataFrame:
    """Each document's set size and set hash; its shape and frequent shingles, if its prefix reaches those.

    ``rest`` is the number of shingles beyond the rare ones in the prefix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, shingles in shingle_sets(batch["text"], width):
                n = len(shingles)
                if not n:
                    rows.append((0, 0, None, None, None))
                    continue
                rare, frequent, first = prefixes.value.split(shingles)
                reaches = len(rare) < first and len(frequent) > 0
                rows.append((n, n - min(first, len(rare)), _digest(shingles), _digest(frequent, n) if reaches else None, frequent.tobytes() if reaches else None))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else ((),) * 5, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_shingles", "rest", "digest", "shape", "frequent"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, rest long, digest long, shape long, frequent binary")


def _prefix_entries(documents: DataFrame, prefixes, width: int, buckets: int) -> DataFrame:
    """The rare shingles of all prefixes, packed by order and range of hashes, with set hash and size on a log scale."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"].slice(k, TEXTS_AT_ONCE) for batch in batches for k in range(0, batch.num_rows, TEXTS_AT_ONCE)):
            shingle, node, size, order = [], [], [], []
            for _, shingles in shingle_sets(texts, width):
                if not len(shingles):
                    continue
                rare, _, first = prefixes.value.split(shingles)
                for k, seed in enumerate(_ORDERS):
                    ranked = mix(rare ^ seed) if k else rare
                    head = ranked if len(ranked) <= first else np.partition(ranked, first)[:first] if k else ranked[:first]
                    shingle.append(head)
                    node.append(np.full(len(head), _digest(shingles)))
                    size.append(np.full(len(head), 16 * np.log2(len(shingles)), dtype=np.uint16))
                    order.append(np.full(len(head), k, dtype=np.int64))
            if not shingle:
                continue
            shingle, node, size, order = map(np.concatenate, (shingle, node, size, order))
            # Prefixes hold low hashes; another mix deals them evenly.
            spread = mix(shingle)
            bucket = ((spread >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64) + order * buckets
            by = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[by], prepend=-1))
            parts = np.split(by, cuts[1:])
            yield pa.RecordBatch.from_arrays([
                pa.array(bucket[by[cuts]], pa.int32()),
                pa.array([spread[p].astype(np.uint32).tobytes() for p in parts]), pa.array([node[p].tobytes() for p in parts]), pa.array([size[p].tobytes() for p in parts]),
            ], names=["bucket", "shingles", "nodes", "sizes"])

    return documents.select("text").mapInArrow(run, "bucket int, shingles binary, nodes binary, sizes binary")


def _meeting(entries: DataFrame, described: DataFrame, buckets: int, percent: int) -> DataFrame:
    """Pairs of texts that share enough rare prefix shingles under every order.

    Beyond the shorter reach of two prefixes, at most the rest of one text can be common to both. So the common
    ones within the prefixes must make up what is missing to the similarity.
    """
    apart = 16 * np.log2(100 / percent) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, list] = {}
        for batch in batches:
            for bucket, *parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own.setdefault(bucket, []).append(parts)
        for bucket, parts in own.items():
            shingle, node, size = (np.frombuffer(b"".join(c), dtype=t) for c, t in zip(zip(*parts, strict=True), (np.uint32, np.int64, np.uint16), strict=True))
            by = np.lexsort((node, size, shingle))
            shingle, node, size = shingle[by], node[by], size[by].astype(np.int32)
            new = np.ones(len(node), dtype=bool)
            new[1:] = (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])
            shingle, node, size = shingle[new], node[new], size[new]
            pairs, left, step = [], np.arange(len(node)), 1
            while len(left := left[left + step < len(node)]):
                left = left[(shingle[left] == shingle[left + step]) & (size[left + step] - size[left] <= apart)]
                pairs.append(np.stack([np.minimum(node[left], node[left + step]), np.maximum(node[left], node[left + step])]))
                step += 1
            if pairs:
                (a, b), n = np.unique(np.concatenate(pairs, axis=1), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), bucket // buckets), pa.int32()), pa.array(n)], names=["a", "b", "place", "n"])

    met = entries.repartitionById(buckets * len(_ORDERS), "bucket").mapInArrow(run, "a long, b long, place int, n long")
    counts = met.groupBy("a", "b").agg(*[F.sum(F.when(F.col("place") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(len(_ORDERS))])
    fewest = F.least(*[f"n{k}" for k in range(len(_ORDERS))])
    sizes = described.where("digest is not null").select("digest", "n_shingles", "rest").dropDuplicates(["digest"])
    one, other = (sizes.select(F.col("digest").alias(c), F.col("n_shingles").alias(f"size_{c}"), F.col("rest").alias(f"rest_{c}")) for c in "ab")
    return counts.where(fewest > 0).join(one, "a").join(other, "b").where(
        (100 + percent) * (fewest + F.greatest("rest_a", "rest_b")) >= percent * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that reach the similarity; ``sets`` has ``node``, its whole size ``n`` and the shingles ``own``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, one, other in zip(*(batch[c].to_pylist() for c in ("n", "m", "one", "other")), strict=True):
                both = len(np.intersect1d(np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64), assume_unique=True))
                keep.append(100 * both >= percent * (n + m - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("node").alias("a"), "n", F.col("own").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("own").alias("other"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(compare, "a long, b long")


def _text_links(pairs: DataFrame, described: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between texts that meet in rare shingles, from one document of each distinct text."""
    nodes = pairs.select(F.col("a").alias("digest")).union(pairs.select("b")).distinct()
    chosen = described.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).join(nodes, "digest").select("doc_id", "digest")
    # While there are few, the texts stay where they are; beyond that, both sides are shuffled.
    chosen = written(chosen, "chosen_texts")
    if chosen.count() <= MOST_CHOSEN:
        chosen = F.broadcast(chosen)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, rows = batch["digest"].to_pylist(), []
            for row, shingles in shingle_sets(batch["text"], width):
                # Documents can share an id; only the chosen one has this hash.
                if len(shingles) and wanted[row] == _digest(shingles):
                    rows.append((wanted[row], len(shingles), shingles.tobytes()))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], names=["node", "n", "own"])

    texts = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "digest")
    return _similar(pairs, texts.mapInArrow(sets, "node long, n long, own binary").dropDuplicates(["node"]), percent)


def _shape_links(described: DataFrame, percent: int) -> DataFrame:
    """Links that join up all shapes that are similar enough by their frequent shingles alone.

    Works on the shapes' own shingles; no text is read again.
    """
    shapes = written(described.where("shape is not null").select(F.col("shape").alias("node"), F.col("n_shingles").alias("n"), F.col("frequent").alias("own"))
                     .dropDuplicates(["node"]), "shapes")

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for node, n, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shingles = np.frombuffer(own, np.uint64)
                # Links need percent * n common ones, all of them frequent.
                most = max(0, len(shingles) + (-n * percent) // 100 + 1)
                for k, seed in enumerate(_ORDERS):
                    head = np.sort(mix(shingles ^ seed))[:most].view(np.int64)
                    for c, v in zip(columns, (np.full(len(head), node), np.full(len(head), n), np.full(len(head), 1 << k), head, np.full(len(head), n - len(shingles))), strict=True):
                        c.append(v)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=["node", "n", "orders", "shingle", "own_words"])

    entries = written(shapes.mapInArrow(prefix, "node long, n long, orders long, shingle long, own_words long"), "shape_prefixes")
    # A shingle's leaders are shapes that have it: half of them those with the fewest shingles of their own, as the
    # text that a family was copied from has, and half by hash. Each shape meets the leaders of most of its shingles.
    ranks = range(LEADERS)
    leaders = entries.where("orders = 1").groupBy("shingle").agg(*[F.min(F.struct(F.col("own_words") if k % 2 else F.lit(0), F.xxhash64("node", F.lit(k)), "node"))["node"].alias(f"l{k}") for k in ranks])
    led = entries.where("orders = 1").select("node", "shingle").join(leaders, "shingle").groupBy("node").agg(*[F.mode(f"l{k}").alias(f"l{k}") for k in ranks])
    met = led.select(F.col("node").alias("a"), F.explode(F.array_distinct(F.array(*[f"l{k}" for k in ranks]))).alias("b")).where("a != b")
    first = written(_similar(met, shapes, percent), "links")
    families = connected_components(first)
    grouped = entries.join(families, "node", "left").withColumn("family", F.coalesce("component", "node")).drop("component")
    mixed = grouped.groupBy("orders", "shingle").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low != high").select("orders", "shingle")
    left = written(grouped.join(mixed, ["orders", "shingle"]), "shape_prefixes")

    # Each list of shapes has a reference, again one with few shingles of its own. Shapes close to it are told apart by their differences from it.
    references = left.groupBy("orders", "shingle").agg(F.min(F.struct("own_words", F.xxhash64("node"), "node"))["node"].alias("ref"))
    listed = written(left.join(references, ["orders", "shingle"]), "shape_prefixes")
    known = written(differences(listed.select("node", "ref").distinct(), shapes, percent), "differences")
    near = known.where("differ is not null").join(listed.select("node", "family").distinct(), "node")
    certain, among_near = pairs_by_differences(near, percent)

    # Two shapes that are both far from it are compared if they meet under every order.
    apart = listed.join(known.where("not close").select("node", "ref"), ["node", "ref"])
    one, other = (apart.select("orders", "shingle", *[F.col(c).alias(f"{c}{k}") for c in ("node", "n", "own_words", "family")]) for k in (1, 2))
    # Only frequent shingles can be common, so both shapes need enough of them.
    enough = (100 + percent) * F.least(F.col("n1") - F.col("own_words1"), F.col("n2") - F.col("own_words2")) >= percent * (F.col("n1") + F.col("n2"))
    pairs = one.join(other, ["orders", "shingle"]).where(
        (F.col("node1") < F.col("node2")) & (F.col("family1") != F.col("family2"))
        & (100 * F.least("n1", "n2") >= percent * F.greatest("n1", "n2")) & enough)
    pairs = pairs.groupBy(F.col("node1").alias("a"), F.col("node2").alias("b")).agg(F.bit_or("orders").alias("orders")).where(
        F.col("orders") == (1 << len(_ORDERS)) - 1).select("a", "b")
    return first.unionByName(certain).unionByName(_similar(pairs.unionByName(among_near).distinct(), shapes, percent))


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document; linked ones share the smallest ``doc_id`` they reach.

    Two documents link if 100 * intersection >= ``percent`` * union of their distinct ``width``-word shingles. Equal texts
    link; texts without words and null texts link with nothing. Repeated ids keep their rows. No link is left out.
    """
    context = documents.sparkSession.sparkContext
    prefixes = context.broadcast(Prefixes(percent, frequent_shingles(documents, width)))
    described = written(_described(documents, prefixes, width), "shingles")
    entries = described.agg(F.coalesce(F.sum(F.col("n_shingles") * (100 - percent) / 100 + 1), F.lit(0))).first()[0]
    buckets = max(4, round(entries / BUCKET_ENTRIES))
    pairs = written(_meeting(_prefix_entries(documents, prefixes, width, buckets), described, buckets, percent), "pairs")
    of_shapes = written(_shape_links(described, percent), "links")

    # Texts of one shape link with each other if their frequent shingles suffice, and with whatever the shape links with.
    n_frequent = F.octet_length("frequent") / 8
    alike = described.where("shape is not null").groupBy("shape").agg(
        F.count_distinct("digest").alias("n"), F.max(100 * n_frequent >= percent * (2 * F.col("n_shingles") - n_frequent)).alias("alike")).where("n > 1 and alike").select("shape")
    linked = alike.union(of_shapes.select("a")).union(of_shapes.select("b")).distinct()
    members = described.where("shape is not null").select(F.col("digest").alias("a"), F.col("shape").alias("b")).distinct().join(
        linked.withColumnRenamed("shape", "b"), "b").select("a", "b")
    links = written(_text_links(pairs, described, documents, width, percent).unionByName(of_shapes).unionByName(members), "links")
    groups = connected_components(links).select(F.col("node").alias("digest"), "component")

    grouped = described.join(groups, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    first = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
