"""Hashes of words, shingles and byte windows, computed for many texts at once.

A batch's texts lie in one Arrow buffer of UTF-8 bytes. The functions here work on that buffer with
numpy, in blocks of whole texts, so no Python object is made for each word. Hashes are 64 bits wide:
polynomials over a table of random values for each byte, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled together; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0 to ``n`` and their inverses modulo 2^64."""
    up, down = np.full(n + 1, _BASE), np.full(n + 1, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, byte offsets, bytes)`` for runs of whole texts. Null counts as empty."""
    raw = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = raw.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(raw):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        own = offsets[first:last + 1]
        yield first, own - own[0], data[own[0]:own[-1]]
        first = last


def word_hashes(offsets: np.ndarray, data: np.ndarray, signs: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and where each text's words begin (one entry more than texts).

    A word is a run of bytes that ``signs`` allows: by default all but the space and the control
    characters 9 to 13. A-Z count as a-z.
    """
    inside = signs[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = False, False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = _powers(1 << (max(len(data), BLOCK_BYTES) - 1).bit_length())
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_FOLDED[data] * up[:len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return hashes, np.searchsorted(start, offsets)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` of every text.

    A text with fewer than ``width`` words has its whole word sequence as one shingle; one without
    words has none.
    """
    for first, offsets, data in text_blocks(texts):
        words, begins = word_hashes(offsets, data)
        n = max(0, len(words) - width + 1)
        rolled = np.zeros(n, dtype=np.uint64)
        for k in range(width):
            rolled = rolled * _STEP + words[k:k + n]
        rolled = mix(rolled)
        for k in range(len(begins) - 1):
            a, b = begins[k], begins[k + 1]
            if b - a >= width:
                own = np.sort(rolled[a:b - width + 1])
                yield first + k, own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                own = np.uint64([b - a])
                for word in words[a:b]:
                    own = own * _STEP + word
                yield first + k, mix(own ^ _BASE)
            else:
                yield first + k, np.zeros(0, dtype=np.uint64)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width``-byte string of ``data``, by where it starts."""
    n = max(0, len(data) - width + 1)
    up, down = _powers(1 << (max(len(data), BLOCK_BYTES) - 1).bit_length())
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=total[1:])
    return mix((total[len(total) - n:] - total[:n]) * down[:n])
