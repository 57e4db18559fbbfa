"""Whole columns of text as flat numpy arrays, and rolling hashes over them.

Functions here run inside tasks, on one Arrow batch at a time. A batch is cut into chunks of
bounded size at document boundaries, so memory follows the longest document, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
CHUNK_BYTES = 1 << 20


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Send texts to Python in batches of at most ``rows`` documents."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key, "10000")) > rows:
        spark.conf.set(key, str(rows))


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, bounds)`` for runs of texts; text ``i`` is ``bytes[bounds[i]:bounds[i+1]]``.

    NULL is read as empty text. A text longer than ``limit`` forms a chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + limit, "right")) - 1)
        yield low, raw[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low]
        low = high


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash, from which :func:`span_hash` reads the hash of any span."""
    up, _ = _power(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash of each span ``low:high``; equal spans hash alike wherever they stand."""
    _, down = _power(len(prefix))
    return mix((prefix[high] - prefix[low]) * down[low])


def gram_hash(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` values."""
    count = max(0, len(prefix) - size)
    _, down = _power(len(prefix))
    return mix((prefix[size:] - prefix[:count]) * down[:count])


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space) and, per text, its range of words."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = solid
    before[bounds] = False
    starts = np.flatnonzero(solid & ~before[:-1])
    inner = after[1:].copy()
    edges = bounds[1:][bounds[1:] > 0] - 1
    inner[edges] = False
    ends = np.flatnonzero(solid & ~inner) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit number for each word; equal words have equal numbers."""
    return span_hash(prefix_hash(BYTE_VALUES[data]), starts, ends)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    size, count = 1, len(values) - width + 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:count], values[width - size:width - size + count])
