"""Removing long strings that occur more than once anywhere in a collection of texts.

Equal strings are found from a Burrows-Wheeler transform of many short rows and the common prefixes
of its neighbours, built column by column: every round puts one more symbol of every row before the
suffixes sorted so far. Whole texts as rows would need as many rounds as the longest has bytes. So texts
are first cut where their own bytes say, at *anchors*:

1. Every window of the wanted length has an anchor, the 64-byte string in it with the lowest hash (in short windows, a third
   of their length). Equal windows have equal anchors at the same place. Only anchors that occur twice go on.
2. Windows that start close together share a long core. A row is the core as one symbol, with the few
   bytes to its left and right. Rows that share a core lie in one task.
3. There, a window is repeated if its suffix has a long enough prefix in common with a neighbour's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaspark.llm.tables import passing, written
from aquaspark.llm.text_bytes import BLOCK_BYTES, text_blocks, window_hashes

_ANCHOR = 64
#: Windows in a row. A row has one core and up to STEP - 1 bytes on each side.
STEP = 32
#: Anchors that occur more often are not gathered by core: their windows are counted by hash.
MOST_ROWS = 10_000
_PLACE_BITS = np.uint64(23)
_NONE = 256


def anchored_windows(offsets: np.ndarray, data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(anchor, first, last, hash)`` by run of windows that have one anchor; places are within ``data``.

    Long data is handled in overlapping parts. A run may be cut there; each window is in one run.
    """
    for begin in range(0, max(1, len(data) - length + 1), BLOCK_BYTES * 2):
        part = data[begin:begin + BLOCK_BYTES * 2 + length - 1]
        size = min(_ANCHOR, length // 3)
        hashes = window_hashes(part, size)
        n = len(part) - length + 1
        if n <= 0:
            continue
        places = np.arange(len(hashes), dtype=np.uint64)
        lowest, span, width = (hashes >> _PLACE_BITS << _PLACE_BITS) | places, 1, length - size + 1
        while span * 2 <= width:
            lowest, span = np.minimum(lowest[:-span], lowest[span:]), span * 2
        lowest = np.minimum(lowest[:n], lowest[width - span:width - span + n])
        anchor = (lowest & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        start = np.arange(begin, begin + n)
        text = np.searchsorted(offsets, start, side="right")
        whole = start + length <= offsets[np.minimum(text, len(offsets) - 1)]
        new = np.ones(n, dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new & whole)
        stops = np.flatnonzero(np.append(new[1:] | (whole[:-1] & ~whole[1:]), True) & whole)
        yield anchor[first] + begin, first + begin, stops + begin, hashes[anchor[first]].view(np.int64)


def repeated_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """For rows of symbols, whether each string of ``width`` symbols also stands in another row at the same place.

    Column by column from the right, ``order`` sorts the rows' suffixes, ``common`` has the length of the
    prefix that each shares with the one before, and the symbols before them are the next part of the transform.
    """
    n, columns = symbols.shape
    order, common = np.arange(n), np.zeros(n, dtype=np.int32)
    out = np.zeros((n, columns - width + 1), dtype=bool)
    for column in range(columns - 1, -1, -1):
        before = symbols[order, column]
        by = np.argsort(before, kind="stable")
        cuts = np.flatnonzero(np.diff(before[by], prepend=-1))
        longer = np.zeros(n, dtype=np.int32)
        for a, b in zip(cuts, np.append(cuts[1:], n), strict=True):
            if b - a > 1:
                own = by[a:b]
                longer[a + 1:b] = np.minimum.reduceat(common[:own[-1] + 1], own[:-1] + 1) + 1
        order, common = order[by], longer
        if column <= columns - width:
            enough = common >= width
            enough[:-1] |= enough[1:]
            out[order, column] = enough
    return out


def _rows(found: DataFrame, length: int) -> DataFrame:
    """The rows of texts with repeated anchors: core, bytes beside it, and the windows that belong to the anchor."""
    core_bytes = length - STEP + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, many, keys = batch["anchors"], batch["many"], batch["key"].to_numpy()
            for row, offsets, data in text_blocks(batch["text"]):
                own = range(row, row + len(offsets) - 1)
                known = np.concatenate([np.asarray(anchors[r].as_py(), dtype=np.int64) + offsets[r - row] for r in own])
                often = np.concatenate([np.asarray(many[r].as_py(), dtype=bool) for r in own])
                by = np.argsort(known)
                known, often = known[by], often[by]
                cores, raw = window_hashes(data, core_bytes).view(np.int64), data.tobytes()
                columns: list[list] = [[] for _ in range(8)]
                for anchor, first, last, _ in anchored_windows(offsets, data, length):
                    at = np.minimum(np.searchsorted(known, anchor), len(known) - 1)
                    for a, f, z, hot in zip(*(x[known[at] == anchor].tolist() for x in (anchor, first, last, often[at])), strict=True):
                        text = int(np.searchsorted(offsets, f, side="right")) - 1
                        low, high = int(offsets[text]), int(offsets[text + 1])
                        for step in range((a - z) // STEP, (a - f) // STEP + 1):
                            start = a - step * STEP - STEP + 1
                            core = start + STEP - 1
                            # Two anchors of one text can have a row at the same place; the step tells them apart.
                            values = (keys[row + text], start - low, max(f, start) - start, min(z, core) - start, int(cores[core]) ^ step, hot,
                                      raw[max(low, start):core], raw[start + length:min(high, core + length)])
                            for c, v in zip(columns, values, strict=True):
                                c.append(v)
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    schema = "key long, start long, first int, last int, core long, many boolean, left binary, right binary"
    names = [c.split()[0] for c in schema.split(", ")]
    return found.select("key", "text", "anchors", "many").mapInArrow(run, schema)


def _symbols(left: list[bytes], right: list[bytes], core: np.ndarray) -> np.ndarray:
    """Left bytes, core and right bytes as columns; places outside the text have a symbol of their own."""
    side = STEP - 1
    out = np.full((len(core), 2 * STEP - 1), _NONE, dtype=np.int32)
    for k, (a, b) in enumerate(zip(left, right, strict=True)):
        out[k, side - len(a):side] = np.frombuffer(a, dtype=np.uint8)
        out[k, STEP:STEP + len(b)] = np.frombuffer(b, dtype=np.uint8)
    out[:, side] = np.unique(core, return_inverse=True)[1]
    return out


def _spans_by_core(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        core = table["core"].to_numpy()
        _, kind, n = np.unique(core, return_inverse=True, return_counts=True)
        table = table.filter(pa.array(n[kind] > 1))
        if not len(table):
            return
        repeated = repeated_windows(_symbols(table["left"].to_pylist(), table["right"].to_pylist(), table["core"].to_numpy()), STEP)
        place = np.arange(STEP)
        repeated &= (place >= table["first"].to_numpy()[:, None]) & (place <= table["last"].to_numpy()[:, None])
        edges = np.diff(repeated.astype(np.int8), axis=1, prepend=0, append=0)
        (row, first), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        start = table["start"].to_numpy()[row]
        yield pa.RecordBatch.from_arrays([pa.array(table["key"].to_numpy()[row]), pa.array(start + first), pa.array(start + end)], names=["key", "first", "end"])

    return rows.where("not many").drop("many").repartition("core").mapInArrow(run, "key long, first long, end long")


def _spans_by_window(rows: DataFrame) -> DataFrame:
    """For anchors that occur very often: count equal rows, then the single windows of the rows that differ.

    Both counts start within the tasks, so no string, however frequent, is gathered anywhere.
    """
    wide = rows.where("many").withColumn("row", F.xxhash64("core", "left", "right", "first", "last"))
    again = wide.groupBy("row").agg(F.count(F.lit(1)).alias("n"))
    wide = wide.join(again, "row")
    # A window at place p has the left bytes from p on and p of the right ones.
    places = F.explode(F.sequence("first", "last"))
    single = wide.select("key", "start", "core", "left", "right", places.alias("p"), "n").withColumn("window", F.xxhash64(
        "core", "p", F.expr(f"substring(left, greatest(1, length(left) - {STEP - 1} + p + 1), {STEP})"), F.expr("substring(right, 1, p)")))
    counts = single.groupBy("window").agg(F.count(F.lit(1)).alias("m")).where("m > 1").select("window")
    partly = single.where("n = 1").join(counts, "window").select("key", (F.col("start") + F.col("p")).alias("first"))
    return wide.where("n > 1").select("key", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + 1).alias("end")).unionByName(
        partly.withColumn("end", F.col("first") + 1))


def text_key() -> Column:
    """A hash of a document's id and text, by which its spans find it again."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def repeated_anchors(anchors: DataFrame) -> DataFrame:
    """``key, anchor, many`` of anchors that occur twice or more; ``many`` tells those with over ``MOST_ROWS`` occurrences.

    There are few such frequent ones, so every task gets their list and their occurrences stay where they are. Only the others meet by shuffle.
    """
    counts = anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    often = F.broadcast(counts.where(F.col("n") > MOST_ROWS).select("gram"))
    others = anchors.join(often, "gram", "left_anti").join(counts.where((F.col("n") > 1) & (F.col("n") <= MOST_ROWS)), "gram")
    return anchors.join(often, "gram", "left_semi").select("key", "anchor", F.lit(True).alias("many")).unionByName(
        others.select("key", "anchor", F.lit(False).alias("many")))


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """Every document with ``spans``: where windows start (from, to) that also stand elsewhere, in any order.

    Texts without repeated windows have null ``spans`` and, to save room, null ``text``, but their SHA-256 as ``whole_sha256``.
    """
    keyed = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), text_key().alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for row, offsets, data in text_blocks(batch["text"]):
                for anchor, _, _, gram in anchored_windows(offsets, data, length):
                    text = np.searchsorted(offsets, anchor, side="right") - 1
                    yield pa.RecordBatch.from_arrays([pa.array(keys[row + text]), pa.array(anchor - offsets[text]), pa.array(gram)], names=["key", "anchor", "gram"])

    # Anchors of all texts take much room and are of no use later.
    with passing(keyed.select("key", "text").mapInArrow(run, "key long, anchor long, gram long"), "anchors") as anchors:
        found = written(repeated_anchors(anchors), "repeated_anchors")
    found = found.groupBy("key").agg(F.collect_set(F.struct("anchor", "many")).alias("found"))
    split = written(keyed.join(found, "key", "left").select(
        "doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.when(F.col("found").isNull(), F.sha2(F.col("text").cast("binary"), 256)).alias("whole_sha256"),
        F.when(F.col("found").isNotNull(), F.col("text")).alias("text"), F.col("found.anchor").alias("anchors"), F.col("found.many").alias("many")), "anchored")
    rows = written(_rows(split.where("anchors is not null"), length), "rows")
    spans = _spans_by_core(rows).unionByName(_spans_by_window(rows)).groupBy("key").agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    touched = split.where("anchors is not null").drop("anchors", "many").join(spans, "key", "left")
    return touched.unionByName(split.where("anchors is null").drop("anchors", "many").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType)))


def without_spans(text: str, spans: list[dict], length: int) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed, and how many runs they form."""
    raw, kept, at, end, runs = text.encode(), [], 0, -1, 0
    for span in sorted(spans, key=lambda s: s["first"]):
        if span["first"] > end:
            runs += 1
            kept.append(raw[at:span["first"]])
        at = end = max(end, span["end"] - 1 + length)
    kept.append(raw[at:])
    left = b"".join(kept)
    return left, len(raw) - len(left), runs


def count_words(raw: bytes, first: int, end: int) -> int:
    """Words that lie whole between two places of a UTF-8 text. Signs of which only some bytes do are left out."""
    while first < end and raw[first] & 0xC0 == 0x80:
        first += 1
    while first < end < len(raw) and raw[end] & 0xC0 == 0x80:
        end -= 1
    text = raw[first:end].decode()
    before, after = raw[max(0, first - 4):first].decode("utf-8", "ignore")[-1:], raw[end:end + 4].decode("utf-8", "ignore")[:1]
    return len(text.split()) - (before.isalnum() and text[:1].isalnum()) - (after.isalnum() and text[-1:].isalnum())


def long_passages(text: str, spans: list[dict], window: int, length: int, words: int) -> list[dict]:
    """The spans of passages that have ``length`` bytes or ``words`` words. Windows that start side by side form a passage."""
    joined: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first"]):
        if joined and span["first"] <= joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], span["end"])
        else:
            joined.append({"first": span["first"], "end": span["end"]})
    raw = text.encode()
    return [s for s in joined if s["end"] - 1 + window - s["first"] >= length or count_words(raw, s["first"], s["end"] - 1 + window) >= words]


def remove_repeats(documents: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, ``key`` (see ``text_key``), and ``kept``: what is left of each
    changed text, without signs of which only some bytes are left (null for unchanged texts).

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else in the collection, in the same
    text too. Null texts count as empty. Of repeated rows, every one loses its text if it is long enough.
    With ``words``, passages of so many words go as well, however short these are.
    """
    # So many words have a byte each, and one between them, at least.
    window = min(length, 2 * words - 1) if words else length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for text, spans, whole in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), batch["whole_sha256"].to_pylist(), strict=True):
                if words and spans:
                    spans = long_passages(text, spans, window, length, words)
                left, removed, runs = without_spans(text or "", spans or [], window)
                for c, v in zip(columns, (removed, runs, whole or hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore") if removed else None), strict=True):
                    c.append(v)
            types = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], batch["n_bytes"], *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                                             names=["doc_id", "key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return repeated_spans(documents, window).select("doc_id", "key", "n_bytes", "text", "spans", "whole_sha256").mapInArrow(
        run, f"doc_id {kind}, key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")


def without_repeats(documents: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """The documents, in all their columns, with repeated strings cut out of ``text``."""
    changed = remove_repeats(documents, length, words).where("kept is not null").select(F.col("key").alias("__key"), F.col("kept").alias("__kept")).dropDuplicates(["__key"])
    return documents.join(changed, text_key() == F.col("__key"), "left").withColumn("text", F.coalesce("__kept", "text")).select(*documents.columns)
