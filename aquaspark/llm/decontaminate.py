"""Finding documents that contain benchmark items, word for word or reworded.

Benchmark passages become TF-IDF vectors, and a randomised singular value decomposition, summed over
Spark's tasks, gives the latent space that they span. A space has a direction for each of its passages, so it holds all
of them in full. Every stretch of a document is projected into it, and those close to a passage by cosine are candidates.
Items much longer than a stretch are searched for by several passages, but judged whole. A candidate is a leak if the item's words stand there in
order: nearly all of them, or most of them with the item's answer, its last sentence, whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from aquaspark.llm.text_bytes import text_blocks, word_hashes

#: Items that are weighted together, in one pass over the documents.
BLOCK_ITEMS = 2048
#: Passages that share a latent space, about; those of one item stay together.
SPACE_PASSAGES = 256
#: Words in a stretch; one starts at every half.
STRETCH = 20
#: Most words in a passage of an item.
PASSAGE = 2 * STRETCH
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def common_words(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``one``."""
    where: dict[int, int] = {}
    for k, word in enumerate(one.tolist()):
        where[word] = where.get(word, 0) | 1 << k
    full = row = (1 << len(one)) - 1
    for word in other.tolist():
        if hit := where.get(word):
            both = row & hit
            row = (row + both | row - both) & full
    return len(one) - row.bit_count()


@dataclass(frozen=True)
class Items:
    """The benchmark items of one latent space: word sequences, answers, and what the search needs of the space."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray
    other_weight: float
    latent_words: np.ndarray
    latent_passages: np.ndarray
    item_of_passage: np.ndarray

    def candidates(self, words: np.ndarray, cosine: float) -> Iterator[tuple[int, int]]:
        """``(first word, item)`` of the stretches near a passage of an item."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        half = STRETCH // 2
        starts = np.arange(0, max(1, len(words) - half), half)
        square = np.where(known, self.weights[at], self.other_weight) ** 2
        total, inside = (np.concatenate(([0], np.cumsum(x))) for x in (square, square * known))
        ends = np.minimum(starts + STRETCH, len(words))
        norm = total[ends] - total[starts]
        # A stretch cannot be nearer to any passage than its known words' share of its length.
        near = np.flatnonzero(inside[ends] - inside[starts] >= cosine**2 * norm)
        at = np.where(known, at, len(self.vocabulary))
        for part in np.split(near, range(2048, len(near), 2048)):
            place = starts[part][:, None] + np.arange(STRETCH)
            ids = np.where(place < len(words), at[np.minimum(place, len(words) - 1)], len(self.vocabulary))
            score = self.latent_words[ids].sum(axis=1) @ self.latent_passages.T
            for row, passage in zip(*np.nonzero(score >= cosine * np.sqrt(norm[part])[:, None]), strict=True):
                yield int(starts[part[row]]), int(self.item_of_passage[passage])

    def leaks(self, words: np.ndarray, cosine: float, share: float, share_with_answer: float) -> dict[int, float]:
        """The items that stand in a text, with the share of their words found in order."""
        found: dict[int, float] = {}
        for start, item in self.candidates(words, cosine):
            own, answer = self.words[item], self.answers[item]
            region = words[max(0, start - len(own)):start + STRETCH + len(own)]
            value = common_words(own, region) / len(own)
            if value >= share or (value >= share_with_answer and len(answer) and answer.tobytes() in region.tobytes()):
                found[item] = max(value, found.get(item, 0))
        return found


def _word_arrays(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, offsets, data in text_blocks(pc.utf8_lower(texts)):
        words, begins = word_hashes(offsets, data, _LETTERS)
        yield from np.split(words, begins[1:-1])


def _document_counts(documents: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of documents, and how many of them hold each word of the vocabulary."""
    held = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(held.value) + 1, dtype=np.int64)
        for batch in batches:
            for _, offsets, data in text_blocks(pc.utf8_lower(batch["text"])):
                words, begins = word_hashes(offsets, data, _LETTERS)
                at = np.minimum(np.searchsorted(held.value, words), len(held.value) - 1)
                known = held.value[at] == words
                text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[known]
                pairs = np.unique(text * len(held.value) + at[known])
                counts[:-1] += np.bincount(pairs % len(held.value), minlength=len(held.value))
                counts[-1] += len(begins) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["word", "n"])

    out = np.zeros(len(vocabulary) + 1, dtype=np.int64)
    for word, n in documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        out[word] = n
    return int(out[-1]), out[:-1]


def latent_basis(passages: DataFrame, size: int, rank: int, rounds: int = 2, seed: int = 7) -> np.ndarray:
    """Right singular vectors (``size`` x ``rank``) of the matrix whose rows are ``passages`` (``words``, ``weights``).

    A random start is multiplied by the matrix and its transpose in every round; each task adds up its own rows.
    """
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(rank, size))))[0]
    for _ in range(rounds):
        held = passages.sparkSession.sparkContext.broadcast(basis)

        def product(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(held.value)
            for batch in batches:
                for words, weights in zip(batch["words"], batch["weights"], strict=True):
                    words, weights = words.values.to_numpy(), weights.values.to_numpy()
                    total[words] += np.outer(weights, weights @ held.value[words])
            own = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array([row.tobytes() for row in total[own]], pa.binary())], names=["word", "row"])

        total = np.zeros_like(basis)
        for word, row in passages.select("words", "weights").mapInArrow(product, "word long, row binary").collect():
            total[word] += np.frombuffer(row)
        basis = np.linalg.qr(total)[0]
    return basis


def _passages(words: np.ndarray) -> list[np.ndarray]:
    """An item's words in as few passages of like length as hold them."""
    return np.array_split(words, -(-len(words) // PASSAGE))


def _latent_items(documents: DataFrame, ids: list, words: list[np.ndarray], answers: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray, other_weight: float) -> Items:
    """The search data of items that share a latent space, with their part of the vocabulary."""
    own = np.unique(np.concatenate(words))
    weights = weights[np.searchsorted(vocabulary, own)]
    rows, item_of_passage = [], []
    for k, item in enumerate(words):
        for passage in _passages(item):
            at, times = np.unique(np.searchsorted(own, passage), return_counts=True)
            value = times * weights[at]
            rows.append((at, value / np.linalg.norm(value)))
            item_of_passage.append(k)
    # As an Arrow table: plain rows would pass through Python workers of another kind, which stay and take memory.
    passages = documents.sparkSession.createDataFrame(pa.table({"words": [a for a, _ in rows], "weights": [v for _, v in rows]}))
    basis = latent_basis(passages, len(own), len(rows))
    latent = np.array([v @ basis[a] for a, v in rows])
    by_word = np.vstack([basis * weights[:, None], np.zeros(basis.shape[1])]).astype(np.float32)
    return Items(ids, words, answers, own, weights, other_weight, by_word, latent.astype(np.float32), np.array(item_of_passage))


def _prepared(documents: DataFrame, items: list) -> Iterator[Items]:
    """The search data for one block of items, weighted by all documents."""
    words = list(_word_arrays(pa.array([r.text for r in items], pa.string())))
    answers = list(_word_arrays(pa.array([r.text.rstrip(" .!?\n").replace("\n", " ").rpartition(". ")[2] for r in items], pa.string())))
    kept = [k for k, w in enumerate(words) if len(w)]
    if not kept:
        return
    vocabulary = np.unique(np.concatenate(words))
    n, counts = _document_counts(documents, vocabulary)
    # Squared, so that the few rare words of a stretch decide and the many common ones hardly count.
    weights = (np.log((n + 1) / (counts + 1)) + 0.1) ** 2
    space = np.cumsum([len(_passages(words[k])) for k in kept]) // SPACE_PASSAGES
    for own in np.split(np.array(kept), np.flatnonzero(np.diff(space)) + 1):
        yield _latent_items(documents, [items[k].item_id for k in own], [words[k] for k in own], [answers[k] for k in own],
                            vocabulary, weights, float(np.median(weights)))


def prepare_items(documents: DataFrame, benchmark: DataFrame) -> list:
    """Broadcast search data of all items, by latent space. Items without words match nothing."""
    items = benchmark.where("text is not null").select("item_id", "text")
    n_blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    blocks = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == b).collect() for b in range(n_blocks))
    return [documents.sparkSession.sparkContext.broadcast(space) for block in blocks for space in _prepared(documents, block)]


def find_leaks(documents: DataFrame, benchmark: DataFrame, cosine: float = 0.4, share: float = 0.8, share_with_answer: float = 0.7) -> DataFrame:
    """``doc_id, item_id, similarity`` for every benchmark item that a document holds.

    ``similarity`` is the share of the item's words that stand in the document in order and close together. Case and
    punctuation don't count. Null and empty texts hold nothing; repeated documents and items each give their rows.
    """
    blocks = prepare_items(documents, benchmark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, items, values = [], [], []
            for row, words in enumerate(_word_arrays(batch["text"])):
                for block in blocks if len(words) else ():
                    for item, value in block.value.leaks(words, cosine, share, share_with_answer).items():
                        rows.append(row)
                        items.append(block.value.ids[item])
                        values.append(value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(items, item_type), pa.array(values, pa.float64())],
                                             names=["doc_id", "item_id", "similarity"])

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    kinds = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id {}, item_id {}, similarity double".format(*kinds))


def without_leaks(documents: DataFrame, benchmark: DataFrame, cosine: float = 0.4, share: float = 0.8, share_with_answer: float = 0.7) -> DataFrame:
    """The documents that hold no benchmark item, in one pass and without a shuffle."""
    blocks = prepare_items(documents, benchmark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [not any(b.value.leaks(words, cosine, share, share_with_answer) for b in blocks if len(words)) for words in _word_arrays(batch["text"])]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
