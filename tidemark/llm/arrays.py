"""Whole-column text handling on Arrow buffers.

Texts of an Arrow batch lie one behind the other in one byte buffer. The
helpers here find words in that buffer with a few NumPy passes, so that no
Python object is made for a word. White space is space and the control
characters 9 to 13; everything else belongs to a word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

# Odd multipliers, one per byte position, for hashes of short byte strings.
_MULTIPLIERS = np.random.RandomState(7).randint(1, 2**62, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def release_memory() -> None:
    """Return free memory of this process to the system, Arrow's as well as
    that of Python and NumPy, which would keep what the largest block took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``max_bytes`` of text each, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(ends):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield row, stop
        row = stop


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the ``n + 1`` offsets between them; a null
    is an empty text."""
    return bytes_of(pc.fill_null(texts, "").cast(pa.large_string()).cast(pa.large_binary()))


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for large byte strings without nulls."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8) if len(values) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each
    text (with the total at the end). Words never cross texts."""
    word = ~SPACE[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    opens[inner] |= word[inner]
    closes[inner - 1] |= word[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte strings lying back to back in ``data``."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    )


def words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words themselves, as byte strings."""
    return strings(data[~SPACE[data]], np.concatenate([[0], np.cumsum(ends - starts)]))


def hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each byte string, the same in every process."""
    if not len(values):
        return np.zeros(0, np.uint64)
    data, ends = bytes_of(values)
    out, row = np.empty(len(values), np.uint64), 0
    while row < len(values):  # 128 kB at a time: each byte takes eight in several arrays
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + (1 << 17), "right")) - 1)
        bounds = ends[row : stop + 1] - ends[row]
        raw = data[ends[row] : ends[stop]].astype(np.uint64) + np.uint64(1)
        place = np.arange(len(raw)) - np.repeat(bounds[:-1], np.diff(bounds))
        raw *= _MULTIPLIERS[place & 63] + (place >> 6).astype(np.uint64) * np.uint64(2)
        total = np.concatenate([[np.uint64(0)], np.cumsum(raw, dtype=np.uint64)])
        out[row:stop] = total[bounds[1:]] - total[bounds[:-1]]
        row = stop
    return scramble(out)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))
