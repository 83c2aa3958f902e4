"""Near copies of one set, compared by their differences from it, against all pairs."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquaspark.llm.set_differences import differences, pairs_by_differences


def _components(nodes, links):
    """Smallest reachable node of every node."""
    head = {n: n for n in nodes}

    def find(n):
        while head[n] != n:
            n = head[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        head[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_joins_up_the_same_sets_as_all_pairs(spark, percent):
    rng = np.random.default_rng(percent)
    base = np.arange(60, dtype=np.uint64)
    sets = {0: (base, 0)}
    for node in range(1, 90):
        # Edits replace runs of elements, partly by new ones that other sets share; some elements are the set's own.
        own, private = set(base.tolist()), int(rng.integers(0, 4))
        for _ in range(rng.integers(0, 6)):
            at = int(rng.integers(0, 56))
            own -= set(range(at, at + 5))
            own |= {1000 + int(rng.integers(0, 8)) * 5 + k for k in range(rng.integers(0, 6))}
        sets[node] = (np.array(sorted(own), dtype=np.uint64), private)
    sets[90] = (np.arange(5000, 5040, dtype=np.uint64), 0)  # has nothing in common with the reference

    def similar(a, b):
        both = len(np.intersect1d(sets[a][0], sets[b][0]))
        return 100 * both >= percent * (sum(len(sets[k][0]) + sets[k][1] for k in (a, b)) - both)

    table = spark.createDataFrame([(k, len(own) + private, bytearray(own.tobytes())) for k, (own, private) in sets.items()], "node long, n long, own binary")
    near = differences(table.select("node", F.lit(0).cast("long").alias("ref")), table, percent).where("differ is not null").withColumn("family", F.col("node"))
    certain, compared = ([(r.a, r.b) for r in part.collect()] for part in pairs_by_differences(near, percent))
    assert all(similar(a, b) for a, b in certain)

    close = {r.node for r in near.where("close").collect()}
    wanted = [(a, b) for a, b in itertools.combinations(sets, 2) if similar(a, b) and (a in close or b in close)]
    found = _components(sets, certain + [p for p in compared if similar(*p)])
    assert all(found[a] == found[b] for a, b in wanted)


def test_no_sets(spark):
    table = spark.createDataFrame([], "node long, n long, own binary")
    near = differences(table.select("node", F.col("node").alias("ref")), table, 80).withColumn("family", F.col("node"))
    assert [part.count() for part in pairs_by_differences(near, 80)] == [0, 0]
