"""Similar pairs among many sets that are all close to one reference set, found by where they differ from it.

Near copies of one text share almost all their elements, so any index of elements brings all of them together.
What a copy lacks of the reference, or has beyond it, tells them apart. With c the reference, R(x) what x lacks of it, and
D(x) all in which they differ, two sets a and b have |c| - |R(a)| - |R(b)| + |D(a) & D(b)| elements in common. So the
wanted similarity becomes a least overlap of D(a) and D(b), which is a sum of one number, the set's *reach*, for each of them:

- If the sum is not above 0, the pair is similar whatever D holds, and both are similar to the set with the least reach.
  Links to that one set then stand for all such pairs.
- Otherwise D(a) and D(b) must share an element among their first few, rarest first, under every order of the elements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaspark.llm.tables import written

#: Orders of equally rare elements.
ORDERS = 2


def differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, ref, close, n_differ, reach, differ`` for the pairs ``node, ref`` of ``sets`` (``node``, whole size ``n``, elements ``own``).

    Elements outside ``own`` count for the size and are common to no two sets. With d the distance that similar sets may have, a set is ``close`` within
    2 d of its reference. Sets beyond 3 d have no ``differ``: by the triangle inequality, none of them is similar to a close one.
    """
    far = 100 - percent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close, reach, differ = [], [], []
            for node, ref, n, m, one, other in zip(*(batch[c].to_pylist() for c in ("node", "ref", "n", "m", "one", "other")), strict=True):
                own, base = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                apart = np.setxor1d(own, base, assume_unique=True)
                common = (len(own) + len(base) - len(apart)) // 2
                union = n + m - common
                distance = 0 if node == ref else 100 * (union - common)
                close.append(distance <= 2 * far * union)
                reach.append(2 * percent * n + (100 + percent) * (len(base) - 2 * common))
                differ.append(apart.view(np.int64) if distance <= 3 * far * union else None)
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["ref"], pa.array(close, pa.bool_()), pa.array(reach, pa.int64()), pa.array(differ, pa.list_(pa.int64()))],
                names=["node", "ref", "close", "reach", "differ"])

    one = sets.select("node", "n", F.col("own").alias("one"))
    other = sets.select(F.col("node").alias("ref"), F.col("n").alias("m"), F.col("own").alias("other"))
    return pairs.select("node", "ref").join(one, "node").join(other, "ref").mapInArrow(run, "node long, ref long, close boolean, reach long, differ array<long>")


def pairs_by_differences(near: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Certain links and pairs still to compare, both ``a, b``, from rows of :func:`differences` with a ``family``.

    Members of one family count as linked already. Together they join up all sets of a reference that are similar.
    """
    step = 2 * (100 + percent)
    least = near.groupBy("ref").agg(F.min(F.struct("reach", "node")).alias("least"), F.max("reach").alias("most"))
    held = near.join(least, "ref").withColumn("low", F.col("least.reach"))
    certain = held.where((F.col("reach") + F.col("low") <= 0) & (F.col("node") != F.col("least.node"))).select(F.col("node").alias("a"), F.col("least.node").alias("b"))

    # Of every pair left, the set of greater reach is an outlier: not certain to be similar to the set with the least reach.
    # It looks for partners of any reach, so it needs few common elements; the other one only has partners that reach as far as
    # itself and as an outlier, so it needs more.
    outlier = F.col("reach") + F.col("low") > 0
    seeks = F.when(outlier, F.size("differ") - F.ceil((F.col("reach") + F.col("low")) / step) + 1).otherwise(0)
    offers = F.size("differ") + 1 - F.when(outlier, F.ceil(2 * F.col("reach") / step)).otherwise(F.floor((F.col("reach") - F.col("low")) / step) + 1)
    open_sets = held.where(F.col("most") + F.col("low") > 0).select("ref", "node", "family", "reach", "differ", seeks.alias("seeks"), offers.alias("offers"))
    elements = open_sets.select("ref", "node", F.explode("differ").alias("element"))
    counts = elements.groupBy("ref", "element").agg(F.count(F.lit(1)).alias("times"))
    # An element that only one set has brings no pair together, but it takes a place among the first.
    ranked = elements.join(counts, ["ref", "element"]).groupBy("ref", "node").agg(F.collect_list(F.struct("times", "element")).alias("differ"))

    def under(order: int):
        rows = F.array_sort(F.transform("differ", lambda e: F.struct(e["times"].alias("times"), F.xxhash64(e["element"], F.lit(order)).alias("place"), e["element"].alias("element"))))
        return F.filter(F.transform(rows, lambda e, rank: F.struct(F.lit(1 << order).alias("orders"), e["element"].alias("element"), e["times"].alias("times"), rank.alias("rank"))),
                        lambda e: (e["times"] > 1) & (e["rank"] < F.greatest("seeks", "offers")))

    heads = written(open_sets.drop("differ").join(ranked, ["ref", "node"]).withColumn("head", F.explode(F.concat(*[under(k) for k in range(ORDERS)]))).select(
        "ref", "node", "family", "reach", "head.orders", "head.element", (F.col("head.rank") < F.col("seeks")).alias("seeks"), (F.col("head.rank") < F.col("offers")).alias("offers")), "differences")
    one, other = (heads.where(role).select("ref", "orders", "element", *[F.col(c).alias(f"{c}{k}") for c in ("node", "family", "reach")]) for k, role in ((1, "seeks"), (2, "offers")))
    met = one.join(other, ["ref", "orders", "element"]).where("family1 != family2 and (reach1 > reach2 or (reach1 = reach2 and node1 > node2))")
    pairs = met.groupBy("ref", F.col("node1").alias("a"), F.col("node2").alias("b")).agg(F.bit_or("orders").alias("orders"))
    return certain, pairs.where(F.col("orders") == (1 << ORDERS) - 1).select("a", "b").distinct()
