"""Word shingles of whole Arrow text columns as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tessera.llm.text_arrays import byte_codes, mix, span_hashes, spans, text_bytes

SHINGLE = 5


def shingle_hashes(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of all texts, and the number of hashes before each text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words is one shingle; a text without words has none.
    """
    data, offsets = text_bytes(column)
    starts, ends, before = spans((data != 32) & ((data < 9) | (data > 13)), offsets)
    words = span_hashes(data, starts, ends, byte_codes(fold_case=True))
    counts = np.diff(before)
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    edges = np.concatenate([[0], np.cumsum(lengths)])
    first = np.repeat(before[:-1] - edges[:-1], lengths) + np.arange(edges[-1])
    last = np.repeat(before[1:], lengths)
    hashes = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        hashes = mix(hashes + np.where(first + k < last, padded[first + k], np.uint64(k)))
    return hashes, edges
