"""Packing tokenized documents into as few training sequences as possible.

A grouping genetic algorithm works on whole sequences: a child takes well-filled sequences from one
parent, keeps those of the other that share no piece with them, and puts the displaced pieces, largest
first, where they fit best. Pieces are dealt at random into blocks of bounded size. Several islands
breed packings of each block, and after every epoch each island sends its best one to the next.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaspark.llm.tables import written

#: Word spellings whose ids a worker remembers; then it starts anew.
MOST_WORDS = 1_000_000
#: Pieces in a block, about.
BLOCK_PIECES = 20_000
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
#: What a tokenizer has to do with a text before merging, for its words to be encoded one by one.
_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}


class WordIds(dict):
    """Ids, as little-endian 32-bit values, of the blank-separated parts of a text.

    Plain words go straight to the merge rules; anything else is encoded in full. So is every text if the tokenizer
    prepares texts by other rules than these.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        rules = json.loads(self.tokenizer.to_str())
        self.apart = all(rules[part] == own for part, own in _RULES.items()) and not any(" " in t["content"] for t in rules["added_tokens"])
        # Byte-level alphabets write printable Latin-1 signs as themselves and number the others from 256.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.signs = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) > MOST_WORDS:
            self.clear()
        if "Σ" in word or "İ" in word:  # Python and the tokenizer lower-case these differently
            ids = self._encoded(word)
        elif word.isalpha() and unicodedata.is_normalized("NFC", word):
            lower = word.lower()
            if lower != word:
                ids = self[lower]
            else:
                tokens = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.signs))
                ids = np.array([t.id for t in tokens], dtype="<u4").tobytes()
        elif word[-1:] in (".", ",") and word[:-1].isalpha() and unicodedata.is_normalized("NFC", word):
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self._encoded(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.apart or any(s in text for s in _SEPARATORS):  # white space to str.split, signs to the tokenizer
            return self._encoded(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def token_pieces(documents: DataFrame, tokenizer_file: str, most: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's tokens and an end id, cut into pieces of at most ``most`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``. A null text counts as empty: its only token is the end.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, step = word_ids(tokenizer_file), np.array([end_id], dtype="<u4").tobytes(), 4 * most
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = words.encode(text or "") + end
                for at in range(0, len(ids), step):
                    part = ids[at:at + step]
                    rows.append(row)
                    found.append((at // step, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)] if found else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows)), *columns], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, items: np.ndarray, room: list[int], packed: np.ndarray, most: int) -> None:
    """Put ``items``, largest first, into the open sequence they fill best, or a new one.

    ``room`` has the free tokens of every sequence and grows; ``packed`` gets each item's sequence.
    """
    with_room: dict[int, list[int]] = {}
    for s, r in enumerate(room):
        if r:
            with_room.setdefault(r, []).append(s)
    sizes = 0
    for r in with_room:
        sizes |= 1 << r
    for item in items[np.argsort(-lengths[items], kind="stable")].tolist():
        n = int(lengths[item])
        fitting = sizes >> n
        if fitting:
            r = n + (fitting & -fitting).bit_length() - 1
            s = with_room[r].pop()
            if not with_room[r]:
                sizes ^= 1 << r
        else:
            r, s = most, len(room)
            room.append(most)
        packed[item] = s
        room[s] = r = r - n
        if r:
            if not with_room.setdefault(r, []):
                sizes |= 1 << r
            with_room[r].append(s)


def fitness(lengths: np.ndarray, packed: np.ndarray, most: int) -> float:
    """Fewer sequences first, then fuller ones: minus their number plus the mean square of their fill."""
    fill = np.bincount(packed, lengths) / most
    return float(np.mean(fill**2) - len(fill))


def crossed(lengths: np.ndarray, one: np.ndarray, other: np.ndarray, most: int, rng: np.random.Generator) -> np.ndarray:
    """A child of two packings: some of the best-filled sequences of ``other`` go whole into ``one``."""
    fill = np.bincount(other, lengths)
    best = np.argsort(-fill, kind="stable")[:max(1, int(len(fill) * rng.uniform(0.2, 0.8)))]
    injected = np.isin(other, best[rng.random(len(best)) < 0.7])
    broken = np.zeros(one.max() + 1, dtype=bool)
    broken[one[injected]] = True
    broken[np.argsort(np.bincount(one, lengths), kind="stable")[:rng.integers(1, 4)]] = True
    kept = ~injected & ~broken[one]
    child = np.full(len(one), -1, dtype=np.int64)
    _, child[injected] = np.unique(other[injected], return_inverse=True)
    taken = child.max() + 1
    if kept.any():
        child[kept] = np.unique(one[kept], return_inverse=True)[1] + taken
    placed = child >= 0
    room = (most - np.bincount(child[placed], lengths[placed])).astype(int).tolist() if placed.any() else []
    best_fit(lengths, np.flatnonzero(~placed), room, child, most)
    return child


def evolved(lengths: np.ndarray, population: list[np.ndarray], most: int, generations: int, size: int, seed: int) -> list[np.ndarray]:
    """The packings after some generations, best first. The best one never gets worse."""
    rng = np.random.default_rng(seed)
    while len(population) < size:
        start, room = np.full(len(lengths), -1, dtype=np.int64), []
        # One packing is plain best fit; for the others some pieces come first, in any order.
        early = rng.permutation(len(lengths))[:len(lengths) // 8 if population else 0]
        for part in np.array_split(early, 4) if len(early) else ():
            best_fit(lengths, part, room, start, most)
        best_fit(lengths, np.flatnonzero(start < 0), room, start, most)
        population = [*population, start]
    ranked = sorted(((fitness(lengths, p, most), i, p) for i, p in enumerate(population)), key=lambda x: (-x[0], x[1]))
    least = -(-int(lengths.sum()) // most)
    for g in range(generations):
        if ranked[0][2].max() + 1 == least:
            break
        a, b = rng.choice(len(ranked), 2, replace=False)
        child = crossed(lengths, ranked[a][2], ranked[b][2], most, rng)
        ranked = sorted([*ranked, (fitness(lengths, child, most), size + g, child)], key=lambda x: (-x[0], x[1]))[:size]
    return [p for _, _, p in ranked]


def pack_pieces(pieces: DataFrame, most: int = 4096, block_pieces: int = BLOCK_PIECES, islands: int = 2, epochs: int = 2,
                generations: int = 8, population: int = 4) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``most``.

    Every piece is packed once, pieces that repeat too. An empty table gives an empty one.
    """
    pieces = written(pieces, "pieces")
    n_blocks = max(1, round(pieces.count() / block_pieces))
    names = pieces.columns
    dealt = F.pmod(F.xxhash64(*names), F.lit(n_blocks))
    blocks = written(pieces.groupBy(dealt.alias("block")).agg(F.sort_array(F.collect_list(F.struct(*names))).alias("pieces")), "blocks")
    state = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), F.col("pieces.length").alias("lengths"),
                          F.array().cast("array<binary>").alias("packings"))

    def epoch(k: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            word_ids.cache_clear()  # All texts are tokenized, and workers stay for later steps.
            for batch in batches:
                for block, island, lengths, packings in zip(*(batch[c] for c in ("block", "island", "lengths", "packings")), strict=True):
                    block, island, lengths = block.as_py(), island.as_py(), lengths.values.to_numpy().astype(np.int64)
                    known = [np.frombuffer(p, dtype=np.int32).astype(np.int64) for p in packings.as_py()]
                    best = evolved(lengths, known, most, generations, population, seed=(k * islands + island) * n_blocks + block)
                    columns = [pa.array([block], pa.int64()), pa.array([island], pa.int32()), pa.array([fitness(lengths, best[0], most)]),
                               pa.array([[p.astype(np.int32).tobytes() for p in best]], pa.list_(pa.binary()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["block", "island", "fitness", "packings"])

        return run

    for k in range(epochs):
        spread = state.repartition(min(2 * n_blocks * islands, 4096), "block", "island")
        bred = written(spread.mapInArrow(epoch(k), "block long, island int, fitness double, packings array<binary>"), "islands")
        if k + 1 < epochs:
            guests = bred.select("block", F.pmod(F.col("island") + 1, F.lit(islands)).cast("int").alias("island"), F.get("packings", F.lit(0)).alias("guest"))
            # An island keeps its best packings and takes the guest for its worst.
            state = (blocks.select("block", F.col("pieces.length").alias("lengths")).join(bred, "block").join(guests, ["block", "island"])
                     .select("block", "island", "lengths", F.concat(F.slice("packings", 1, population - 1), F.array("guest")).alias("packings")))

    best = bred.groupBy("block").agg(F.max_by(F.get("packings", F.lit(0)), "fitness").alias("packing"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lengths, packing in zip(*(batch[c] for c in ("block", "lengths", "packing")), strict=True):
                block, lengths, packed = block.as_py(), lengths.values.to_numpy().astype(np.int64), np.frombuffer(packing.as_py(), dtype=np.int32)
                order = np.argsort(packed, kind="stable")
                ends = np.cumsum(lengths[order])
                firsts = np.flatnonzero(np.diff(packed[order], prepend=-1))
                offset = np.empty_like(lengths)
                offset[order] = ends - lengths[order] - np.repeat((ends - lengths[order])[firsts], np.diff(firsts, append=len(order)))
                columns = [pa.array([block], pa.int64()), pa.array([packed.astype(np.int64) + (block << 32)]), pa.array([offset])]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "sequence", "offset"])

    places = blocks.select("block", F.col("pieces.length").alias("lengths")).join(best, "block").mapInArrow(
        placed, "block long, sequence array<long>, offset array<long>")
    return blocks.join(places, "block").select(F.explode(F.arrays_zip("pieces", "sequence", "offset")).alias("p")).select(
        *[F.col(f"p.pieces.{c}").alias(c) for c in names], F.col("p.sequence").alias("sequence_id"), F.col("p.offset").alias("offset"))


def pack_documents(documents: DataFrame, tokenizer_file: str, most: int = 4096) -> DataFrame:
    """Every document's pieces with their sequence and place in it; see ``token_pieces`` and ``pack_pieces``."""
    return pack_pieces(token_pieces(documents, tokenizer_file, most), most)
