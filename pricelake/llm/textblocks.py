"""Text columns as numpy arrays: bounded blocks of whole documents inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole rows of about ``block_bytes``.

    Yields ``(first row, end row, UTF-8 bytes, row offsets)``; null counts as empty.
    A row longer than a block is a block of its own.
    """
    n = len(column)
    if not n:
        return
    filled = pc.fill_null(column, "").cast(pa.large_string())
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[filled.offset:filled.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right")) - 1
        end = min(n, max(start + 1, end))
        yield start, end, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and the row offsets counted in code points."""
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    if len(codes) == len(data):
        return codes, offsets
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return codes, before[offsets]


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Lower-case code point of every letter up to U+FFFF, 32 (a space) for anything else."""
    table = np.full(0x10000, 32, np.uint32)
    for code in range(0x10000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each row's range; zero for empty rows."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of maximal runs of word bytes that do not cross rows.

    ``is_word`` tells for each byte value whether it belongs to words. Returns the
    hashes, the word starts and ends in ``data`` and the row offsets counted in words.
    """
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = is_word[data]
    starts_here = inside[1:-1] & ~inside[:-2]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts_here[first] = inside[1:-1][first]
    starts = np.flatnonzero(starts_here)
    ends_here = inside[1:-1] & ~inside[2:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends_here[last] = inside[1:-1][last]
    ends = np.flatnonzero(ends_here) + 1
    hashes = range_hashes(data, starts, ends)
    return hashes, starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, for positions below ``n``."""
    base = 0x5851F42D4C957F2D
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        row = np.ones(n, np.uint64)
        row[1:] = np.uint64(b)
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any range follows (see ``range_hashes``)."""
    size = 1 << max(16, int(len(data) + 1).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * _powers(size)[0][:len(data)], out=total[1:])
    return total


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, prefix: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``; equal bytes give equal hashes wherever they stand."""
    prefix = prefix_hashes(data) if prefix is None else prefix
    size = 1 << max(16, int(len(data) + 1).bit_length())
    value = (prefix[ends] - prefix[starts]) * _powers(size)[1][starts]
    return mix(value + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def drawn(rows: DataFrame, key: str, size: int, count: int, seed: int) -> DataFrame:
    """About ``size`` of ``count`` rows, drawn by a hash of ``key``; all of them if there are fewer."""
    return rows.where(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) < F.lit(1e6 * size / max(count, 1)))


def window_hashes(prefix: np.ndarray, width: int) -> np.ndarray:
    """``range_hashes`` of the ``width`` bytes at every position, from running sums alone."""
    value = prefix[width:] - prefix[:-width]
    value *= _powers(1 << max(16, len(prefix).bit_length()))[1][:len(value)]
    value += np.uint64(width * 0xD6E8FEB86659FD93 & (1 << 64) - 1)
    return mix(value)
