"""Words and word windows of many texts at once, as numpy arrays.

A text column arrives from Spark as one byte buffer with row offsets.  The functions
here find and hash all words of that buffer together, so no Python object is made per
word.  A word is a run of bytes other than the space and ``\\t \\n \\v \\f \\r``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
# Texts are handled in slices of about this many bytes; a longer text forms its own slice.
SLICE_BYTES = 1 << 20

# Bytes with A-Z lower-cased and ASCII signs turned into spaces, for comparing wording only.
PLAIN = np.frombuffer(bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128))
                      + bytes(range(128, 256)), dtype=np.uint8)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
_BASE = 0x9E3779B97F4A7C17  # odd, and one less than it is not divisible by 4
_BYTE_VALUES = np.random.default_rng(20250301).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, up to exponent ``n``."""
    known = _powers.get(base)
    if known is None or len(known[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            factors = np.full(size, b, dtype=np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        known = tuple(tables)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _range_sums(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[lo:hi]`` for each pair, from one running sum."""
    up, down = _power_tables(base, len(values))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[hi] - total[lo]) * down[lo])


@dataclass
class Words:
    """Words of consecutive rows: byte spans in ``data``, and each row's first word (one more entry ends the last)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word."""
        return _range_sums(_BYTE_VALUES[self.data], self.starts, self.ends, _BASE)

    def counts(self) -> np.ndarray:
        """Number of words per row."""
        return np.diff(self.first)


def find_words(column: pa.Array, table: np.ndarray | None = None) -> Words:
    """Words of a string or binary column; NULL has none.  ``table``, if given, first replaces each byte."""
    big = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if big else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    n = int(offsets[-1] - offsets[0])
    data = np.frombuffer(data_buffer, dtype=np.uint8, count=n, offset=int(offsets[0])) if n else np.zeros(0, np.uint8)
    data = data if table is None else table[data]
    offsets = offsets - offsets[0]
    inside = _IS_WORD[data]
    edge = np.zeros(n + 1, dtype=bool)  # where a row begins, a word cannot go on
    edge[offsets] = True
    before = np.empty(n, dtype=bool)
    if n:
        before[0] = False
        before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:n]))
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, first: np.ndarray, size: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``size`` words within one row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row_end = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(n) + size <= row_end[:n])
    return _range_sums(hashes, at, at + size, base), at


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``size`` bytes each."""
    if not batch.num_rows:
        return
    text = batch.column(batch.schema.get_field_index(column))
    big = pa.types.is_large_string(text.type) or pa.types.is_large_binary(text.type)
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64 if big else np.int32)[text.offset:text.offset + len(text) + 1]
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, int(offsets[start]) + size, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop
