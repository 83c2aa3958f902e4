"""Exact search for the vectors of highest inner product, with bounds from segment statistics.

A vector is cut into segments, of which only means and deviations are kept. By the Cauchy-Schwarz
inequality, a segment of n components adds at most n * (mean * mean' + deviation * deviation') to the
inner product; equally, that bounds the distance from below. Queries are first held against coarse
segments, then finer ones, and only pairs that could still enter a query's best are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that go to the tasks together.
BLOCK_QUERIES = 2048
_ROWS = 4096


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, each times the root of the segment's length, so that the plain
    inner product of two such rows bounds that of the vectors."""
    cuts = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    n = np.diff(cuts)
    means = np.add.reduceat(vectors, cuts[:-1], axis=1) / n
    spread = np.add.reduceat((vectors - np.repeat(means, n, axis=1)) ** 2, cuts[:-1], axis=1)
    return np.hstack([means * np.sqrt(n), np.sqrt(spread)])


class _Best:
    """The best ``k`` rows so far of every query in a block, all of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, levels: Sequence[int]):
        self.ids, self.vectors, self.k, self.levels = ids, vectors, k, levels
        self.coarse = [segment_statistics(vectors, n) for n in levels]
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        stats = [segment_statistics(vectors, n) for n in self.levels]
        slack = 1e-9 * np.linalg.norm(self.vectors, axis=1) * np.linalg.norm(vectors, axis=1).max() + 1e-6
        bounds = self.coarse[0] @ stats[0].T
        for q in range(len(self.ids)):
            least = self.scores[q, -1] - slack[q]
            left = np.flatnonzero((bounds[q] >= least) & (ids != self.ids[q]))
            for own, other in zip(self.coarse[1:], stats[1:], strict=True):
                left = left[other[left] @ own[q] >= least]
            if len(left):
                scores = np.concatenate([self.scores[q], vectors[left] @ self.vectors[q]])
                found = np.concatenate([self.found[q], ids[left]])
                order = np.lexsort((found, -scores))[:self.k]
                self.scores[q], self.found[q] = scores[order], found[order]


def _whole_vectors(vectors: DataFrame, vector_id: str, column: str, scale: float) -> DataFrame:
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector_id).isNotNull() & F.col(column).isNotNull()).where(~odd).select(
        F.col(vector_id).cast("long").alias("id"),
        F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))


def top_k(vectors: DataFrame, is_query, k: int = 10, scale: float = 1024.0, vector_id: str = "vec_id",
          column: str = "embedding", levels: Sequence[int] = (4, 16), block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` other rows of highest integer inner product for every row that fits ``is_query``.

    Components become floor(scale * x). Ties go to the smaller id. Null ids and vectors that are null or hold
    null or non-finite components take no part. Only vectors of equal length are compared; of queries that
    share an id, the smallest vector counts. Scores are exact below 2^53. Queries go to the tasks in blocks; every block
    passes over the vectors once, and each task returns at most ``k`` rows a query.
    """
    spark = vectors.sparkSession
    whole = _whole_vectors(vectors, vector_id, column, scale)
    queries = _whole_vectors(vectors.where(is_query), vector_id, column, scale).groupBy("id").agg(F.min("v").alias("v"))
    n_blocks = max(1, -(-queries.count() // block_queries))

    def search(block) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = {n: _Best(ids, rows, k, levels) for n, (ids, rows) in block.value.items()}
            for batch in batches:
                sizes, ids = batch["v"].map(len).to_numpy(), batch["id"].to_numpy()
                for n, own in best.items():
                    at = np.flatnonzero(sizes == n)
                    for part in np.split(at, range(_ROWS, len(at), _ROWS)) if len(at) else ():
                        own.offer(ids[part], np.stack(batch["v"].to_numpy()[part]))
            for own in best.values():
                q, place = np.nonzero(own.scores > -np.inf)
                yield pd.DataFrame({"query_id": own.ids[q], "vec_id": own.found[q, place], "score": own.scores[q, place].astype(np.int64)})

        return whole.mapInPandas(run, "query_id long, vec_id long, score long")

    found = None
    for b in range(n_blocks):
        by_length: dict[int, list] = {}
        for row in queries.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == b).collect():
            if row.v:
                by_length.setdefault(len(row.v), []).append(row)
        block = {n: (np.array([r.id for r in rows]), np.array([r.v for r in rows])) for n, rows in by_length.items()}
        part = search(spark.sparkContext.broadcast(block))
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
