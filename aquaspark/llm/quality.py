"""Quality scores of texts from a regularised quadratic discriminant over their statistics.

Each class of labelled texts is a normal distribution over transformed shares of signs, lines and
repeated words. Junk of several kinds makes a wide distribution and good text a narrow one, which a
quadratic boundary can tell apart and a linear one cannot. Covariances are shrunk towards the pooled
variances, so that a class with few texts still has an invertible one.

Rows pass as Arrow batches only: a Python worker that has loaded pandas keeps that memory for all later tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaspark.llm.text_bytes import text_blocks, word_hashes
from aquaspark.llm.tables import written

#: Signs whose share of a text's bytes is a feature.
_SIGNS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " ", "\n", ".,;:", "!?", "|", "#$%&*+=<>/\\_~^@", "()[]{}\"'-")
_LEAST_SHARE = 1e-4


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; null and empty texts have those of no signs."""
    classes = np.zeros((256, len(_SIGNS) + 1))
    for k, signs in enumerate(_SIGNS):
        classes[[ord(c) for c in signs], k] = 1
    classes[128:, -1] = 1
    rows = []
    for _, offsets, data in text_blocks(texts):
        words, begins = word_hashes(offsets, data)
        for a, b, first, last in zip(offsets[:-1], offsets[1:], begins[:-1], begins[1:], strict=True):
            shares = np.bincount(data[a:b], minlength=256) @ classes / max(1, b - a)
            n = last - first
            distinct = len(np.unique(words[first:last])) if n else 0
            rows.append([*np.log(shares + _LEAST_SHARE), np.log1p(b - a), np.log((b - a + 1) / (n + 1)), np.log((n + 1) / (distinct + 1))])
    return np.array(rows).reshape(-1, len(_SIGNS) + 4)


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors of the covariances, and log weights; class 1 is good text."""

    means: np.ndarray
    whitening: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, n: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = 0.1) -> Discriminant:
        """From each class's count, feature sums and sums of feature products."""
        if n.min() < 2:
            raise ValueError("both classes need at least two labelled texts")
        means = sums / n[:, None]
        spread = products / n[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.diag(np.tensordot(n / n.sum(), spread, 1).diagonal() + 1e-4)
        lower = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * pooled)
        return cls(means, np.linalg.inv(lower), np.log(n / n.sum()) - np.log(lower.diagonal(axis1=1, axis2=2)).sum(axis=1))

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of class 1: the difference of Mahalanobis log-densities through the logistic function."""
        density = [w - 0.5 * (((statistics - m) @ inverse.T) ** 2).sum(axis=1) for m, inverse, w in zip(self.means, self.whitening, self.weights, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def _matrix(statistics: pa.ListArray) -> np.ndarray:
    """One row for each text again."""
    return statistics.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(_SIGNS) + 4)


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_statistics(batch["text"])
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], names=["doc_id", "statistics"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, statistics array<double>")


def fit_discriminant(statistics: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> Discriminant | None:
    """Fit on every labelled text; each task returns one row of sums for each entry, whatever the input's size.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Rows with null or another value are left out. A document
    labelled twice counts twice. With fewer than two labelled texts of either class there is nothing to learn, and the result is None.
    """
    size = len(_SIGNS) + 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            rows = np.hstack([np.ones((batch.num_rows, 1)), _matrix(batch["statistics"])])
            for quality in (0, 1):
                own = rows[batch["quality"].to_numpy(zero_copy_only=False) == quality]
                total[quality] += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["entry", "value"])

    labelled = statistics.join(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")), "doc_id")
    found = labelled.select("statistics", "quality").mapInArrow(run, "entry int, value double").groupBy("entry").agg(F.sum("value")).collect()
    total = np.zeros(2 * (size + 1) ** 2)
    for entry, value in found:
        total[entry] = value
    total = total.reshape(2, size + 1, size + 1)
    return Discriminant.fit(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:], shrinkage) if total[:, 0, 0].min() >= 2 else None


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, told by id, whose labels are for testing only."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame, accept: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; ``predicted`` is 1 from a score of ``accept``.

    Learns from the labels of documents that are not held out. Only texts are scored: no other column counts. Null
    texts score like empty ones, and repeated documents each get their row. Without enough labels to learn from, every score is
    0.5. An empty table gives an empty result.
    """
    statistics = written(document_statistics(documents), "text_statistics")
    model = documents.sparkSession.sparkContext.broadcast(fit_discriminant(statistics, labels.where(~held_out(F.col("doc_id")))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5) if model.value is None else model.value.scores(_matrix(batch["statistics"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return statistics.mapInArrow(run, f"doc_id {kind}, score double").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= accept).cast("int"))


def good_documents(documents: DataFrame, labels: DataFrame, accept: float = 0.7) -> DataFrame:
    """The documents that score ``accept`` or more, in all their columns; scored where they are read, without a shuffle.

    Without enough labels to learn from, nothing is rejected.
    """
    statistics = written(document_statistics(documents), "text_statistics")
    learnt = fit_discriminant(statistics, labels.where(~held_out(F.col("doc_id"))))
    if learnt is None:
        return documents
    model = documents.sparkSession.sparkContext.broadcast(learnt)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.value.scores(text_statistics(batch["text"])) >= accept))

    return documents.mapInArrow(run, documents.schema)
