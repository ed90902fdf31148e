"""Whole-text work on Arrow batches as flat numpy arrays, a few megabytes at a time.

Texts are handled as one byte buffer with document offsets, so cost per byte is a
handful of vector operations and memory follows ``MAX_BYTES`` (or one text, if a
single text is longer).
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is handled alone.
MAX_BYTES = 1 << 21
#: Odd multiplier of the polynomial hash modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[str, np.ndarray] = {}


def return_memory() -> None:
    """Give the room that freed arrays took back to the system.

    Python workers live on from one job to the next, and would keep it beside the
    next job's own.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)      # glibc has it
    if trim is not None:
        trim(0)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = MAX_BYTES
                ) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive slices of at most ``max_bytes`` of text each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64()))
    total = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        limit = (total[start - 1] if start else 0) + max_bytes
        end = max(start + 1, int(np.searchsorted(total, limit, side="right")))
        yield batch.slice(start, end - start)
        start = end
    return_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the documents' offsets; null is empty."""
    flat = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset: flat.offset + len(flat) + 1]
    if not len(flat) or flat.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(flat) + 1, np.int64)
    data = np.frombuffer(flat.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; runs stop where documents meet."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, MAX_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= MAX_BYTES + 1:
            _powers[name] = table
    return table[:n]


class SpanHasher:
    """Hashes of any byte spans of a buffer, from one prefix sum."""

    def __init__(self, data: np.ndarray):
        weights = _power_table("up", BASE, len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * weights, out=self.sums[1:])
        self.back = _power_table("down", INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and shift)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def sums_by_document(values: np.ndarray, positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (at ascending byte ``positions``) within each document."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    cuts = np.searchsorted(positions, offsets)
    return total[cuts[1:]] - total[cuts[:-1]]
