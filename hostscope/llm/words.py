"""Words of whole batches of texts, found and hashed in the texts' UTF-8 bytes.

A word is a run of characters other than the space and the control characters
from tab to carriage return.  Those never occur inside a longer UTF-8
character, so whole batches are split without decoding a single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hostscope.llm.shingles import span_hashes

GAP = np.zeros(256, dtype=bool)
GAP[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Bytes of text whose words are worked out together; a longer text is taken alone.
BATCH_BYTES = 2_000_000


def slices(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Consecutive ranges of ``texts`` of about ``size`` bytes each."""
    ends = np.cumsum(np.array([0 if n is None else n for n in pa.compute.binary_length(texts).to_pylist()], dtype=np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield slice(start, stop)
        start = stop


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the position of the text it is in.  Null texts have no words.

    With ``lower``, the letters A to Z count as their small forms.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    word = ~GAP[raw]
    first = np.ones(len(raw) + 1, dtype=bool)
    first[1:-1] = ~word[:-1]
    first[offsets] = True
    starts = np.flatnonzero(word & first[:-1])
    last = np.ones(len(raw), dtype=bool)
    last[:-1] = ~word[1:] | first[1:-1]
    ends = np.flatnonzero(word & last) + 1
    return span_hashes(LOWER[raw] if lower else raw, starts, ends), np.searchsorted(offsets, starts, "right") - 1
