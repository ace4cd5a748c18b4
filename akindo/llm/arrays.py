"""Words, rolling fingerprints and sliding minima over whole Arrow batches of text.

The functions work on the UTF-8 bytes of many texts at once, so that an Arrow
batch costs a few array passes and no Python step per word. Fingerprints are
64-bit polynomial sums with a final mix; they depend only on the content and
are the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes worked on at a time: about 100 bytes of memory are needed for each.
BLOCK_BYTES = 1 << 20
# For steps that gain nothing from larger blocks: all cores of an executor work at once, next to Spark's own memory.
SMALL_BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 5


def byte_table(separators: str | None) -> np.ndarray:
    """True for each byte that separates words: the given ones, or all ASCII but letters and digits."""
    table = np.zeros(256, dtype=bool)
    if separators is None:
        table[[b for b in range(128) if not chr(b).isalnum()]] = True
    else:
        table[[ord(c) for c in separators]] = True
    return table


WHITE_SPACE = byte_table(" \t\n\v\f\r")
PUNCTUATION = byte_table(None)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]


@lru_cache(maxsize=2)
def _powers_of(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(1 << 16, 1 << int(n).bit_length())
    return _powers_of(_BASE, size)[:n], _powers_of(pow(_BASE, -1, 1 << 64), size)[:n]


class Words(NamedTuple):
    """Words of many texts in order: byte bounds, index of the text, fingerprint."""

    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray
    mark: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column, and the n + 1 bounds of its values; null counts as empty."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = pc.fill_null(column, "").cast(pa.large_string())
    else:
        column = pc.fill_null(column, b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The column in runs of whole values of about ``limit`` bytes: rows, bytes, bounds."""
    data, bounds = text_bytes(column)
    low, n = 0, len(bounds) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + limit, side="right")) - 1)
        yield slice(low, high), data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
        low = high


def marks(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """The fingerprints of the byte strings [start, end)."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[data] * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = WHITE_SPACE, fold: bool = False) -> Words:
    """Cut texts into words; with ``fold``, A-Z count as a-z in the fingerprints."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    owner = np.searchsorted(bounds, start, side="right") - 1
    return Words(start, end, owner, marks(data, start, end, fold))


def byte_units(data: np.ndarray) -> np.ndarray:
    """A fingerprint of each single byte."""
    return _EXACT[data]


def rolling(units: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of every run of ``length`` units."""
    n = len(units) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = _powers(len(units))
    total = np.zeros(len(units) + 1, dtype=np.uint64)
    np.cumsum(units * up, out=total[1:])
    return mix((total[length:] - total[:-length]) * down[:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, in three passes whatever the width."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edges = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
