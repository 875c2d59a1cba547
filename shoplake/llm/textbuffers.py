"""Whole texts as flat numpy byte buffers, read straight from Arrow columns.

Python stages of this subpackage get Arrow record batches from Spark.  A text column is
one UTF-8 buffer plus offsets, so hashing, splitting and counting run as a few vectorised
passes over a slice of rows and never loop over characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

#: Bytes of text that one vectorised pass takes; a single longer text is taken alone.
SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def with_fields(schema: StructType, fields: str) -> StructType:
    """A new schema: the given one and further fields, written as in SQL."""
    return StructType([*schema.fields, *StructType.fromDDL(fields).fields])


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into row slices of about `limit` bytes of text, in order.

    After the last one, memory that Arrow holds in reserve is returned: the worker lives on.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        offsets = buffers(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null text counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if raw is None or len(offsets) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: equal stays equal, anything else looks random."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _byte_codes(seed: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D) + np.uint64(seed))


class PrefixHash:
    """Hashes of any ranges of a buffer of bytes, or of 64-bit codes, in constant time each.

    hash(a, b) = sum of code[item i] * base^(b - i) over a <= i < b, modulo 2^64, from one
    prefix sum with the inverse base.
    """

    def __init__(self, data: np.ndarray, seed: int = 0):
        n = len(data)
        self._powers = np.ones(n + 1, np.uint64)
        np.multiply.accumulate(np.full(n, _BASE, np.uint64), out=self._powers[1:])
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        down = np.ones(n + 1, np.uint64)
        np.multiply.accumulate(np.full(n, inverse, np.uint64), out=down[1:])
        self._sums = np.zeros(n + 1, np.uint64)
        codes = _byte_codes(seed)[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(seed + 1))
        np.cumsum(codes * down[:n], out=self._sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._powers[stop])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` neighbours, in three passes for any width."""
    n = len(values)
    if n < width:
        return values[:0]
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])
