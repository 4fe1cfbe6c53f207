"""Word and character work on whole Arrow text columns, vectorised with numpy.

Texts are handled as one run of UTF-8 bytes with row offsets, so a task does
no Python work per word.  Batches are cut into slices of bounded size first;
a single text longer than the bound is a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_FACTOR = 0x9E3779B97F4A7C15 | 1


def give_back_memory() -> None:
    """Return freed memory to the system; Spark reuses Python workers, which would keep it between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose texts in ``column`` hold about ``limit`` bytes."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // limit
    edges = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and the offset of each row and of the end; nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true flags that do not cross rows: starts, ends, and words before each row."""
    padded = np.concatenate([[False], inside, [False]])
    row_start = np.zeros(len(inside) + 2, bool)
    row_start[offsets + 1] = True
    starts = np.flatnonzero(padded[1:-1] & (~padded[:-2] | row_start[1:-1]))
    ends = np.flatnonzero(padded[1:-1] & (~padded[2:] | row_start[2:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ascending span's bytes; ``codes`` gives every byte value its 64-bit code.

    Every pair of a byte and its place in the span has a pseudo-random number
    of its own, and a span's hash is their sum.  Regular texts, whose bytes
    cancel out in a polynomial of their places, are therefore told apart.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = starts[0]
    data = data[first:ends[-1]]
    place = np.arange(len(data)) - np.repeat(starts - first, np.diff(starts, append=ends[-1]))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(codes[data] + place.view(np.uint64) * np.uint64(_FACTOR)), out=sums[1:])
    return mix(sums[ends - first] - sums[starts - first] + (ends - starts).astype(np.uint64))


def byte_codes(fold_case: bool) -> np.ndarray:
    """A code for every byte value; with ``fold_case``, A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[s:s + n]`` of every pair (s, n), joined."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]
