"""Splitting and hashing the words of whole Arrow batches of text with numpy.

Texts are handled as UTF-8 bytes. Every separator used here is ASCII, so a
byte-wise split gives the same words as a split by code points.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=None)
def byte_codes(kind: str) -> np.ndarray:
    """A random 64-bit code for each byte, and 0 for the bytes that separate words.

    ``space`` splits at white space, ``space_lower`` does so and folds A-Z,
    ``alnum_lower`` keeps only ASCII letters and digits and all non-ASCII letters,
    and ``shape`` splits at white space and tells only the class of each byte.
    """
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    upper, lower, digits = slice(65, 91), slice(97, 123), slice(48, 58)
    if kind == "shape":
        for group in (upper, lower, digits, slice(128, 256)):
            codes[group] = codes[group.start]
    elif kind != "space":
        codes[upper] = codes[lower]
    if kind == "alnum_lower":
        kept = np.zeros(256, bool)
        for group in (upper, lower, digits, slice(128, 256)):
            kept[group] = True
        codes[~kept] = 0
    else:
        codes[[32, *range(9, 14)]] = 0
    return codes


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0 to ``size`` modulo 2**64, and their inverses."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size + 1, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def pieces(
    texts: pa.Array, limit: int = PIECE_BYTES, rows: int = 1 << 20
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of up to ``rows`` whole texts of about ``limit`` bytes: first row, bytes, row bounds.

    A null text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        stop = min(stop, row + rows)
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


class Words(NamedTuple):
    """Words in order: hash, and the row and byte range of each; ``first`` bounds each row's words."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


class Hasher:
    """Hashes any byte ranges of one piece of text from running sums."""

    def __init__(self, codes: np.ndarray) -> None:
        self.power, self.inverse = _powers(1 << max(20, int(len(codes)).bit_length()))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.power[: len(codes)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def split_words(data: np.ndarray, bounds: np.ndarray, kind: str) -> tuple[Words, Hasher]:
    """The words of a piece from ``pieces``, and a hasher for other ranges of it."""
    codes = byte_codes(kind)[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = codes != 0
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    hasher = Hasher(codes)
    return Words(hasher(start, end), start, end, np.searchsorted(start, bounds)), hasher


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, whatever rows they lie in."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + hashes[k : k + count]
    return mix(total)
