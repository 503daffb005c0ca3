"""Hashes of word sequences and MinHash signatures, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_SPACE, _END = 32, 10
_powers = np.ones(1, dtype=np.uint64)
_inverse = np.ones(1, dtype=np.uint64)


def _grow(size: int) -> None:
    """Extend the tables of powers of the base and of its inverse modulo 2**64."""
    global _powers, _inverse
    if len(_powers) < size:
        size = max(size, 1 << 20)
        _powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, _BASE, dtype=np.uint64))])
        back = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _inverse = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, back, dtype=np.uint64))])


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _SHIFT)) * _MIX
    return (h ^ (h >> _SHIFT)) * _MIX


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every span of bytes; equal spans have equal hashes wherever they stand."""
    _grow(len(raw) + 1)
    total = np.concatenate([[np.uint64(0)], np.cumsum((raw + np.uint64(1)) * _powers[:len(raw)])])
    return mix((total[ends] - total[starts]) * _inverse[starts])


def run_hashes(word: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one text, given each word's hash and text.

    A text with fewer words has one hash for all of them.
    """
    n = len(word)
    first = np.concatenate([[True], text[1:] != text[:-1]]) if n else np.zeros(0, dtype=bool)
    run = np.zeros(n, dtype=np.uint64)
    same = np.zeros(n, dtype=bool)
    for k in range(size):
        same = np.zeros(n, dtype=bool)
        same[:max(n - k, 0)] = text[k:] == text[:max(n - k, 0)]
        part = np.zeros(n, dtype=np.uint64)
        part[:max(n - k, 0)] = word[k:]
        run = run * _BASE + np.where(same, part, np.uint64(0))
    keep = same | first & ~same
    return mix(run[keep]), text[keep]


def shingle_hashes(texts: list[str], size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the position of each hash's text.

    Words are what white space separates.  A text with fewer words has one
    hash for all of them, an empty text none.
    """
    raw = np.frombuffer("\n".join(" ".join(t.split()) for t in texts).encode("utf-8", "replace") + b"\n", dtype=np.uint8)
    gap = (raw == _SPACE) | (raw == _END)
    ends = np.flatnonzero(gap & np.concatenate([[False], ~gap[:-1]]))
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    return run_hashes(span_hashes(raw, starts, ends), np.cumsum(raw == _END)[starts], size)


def minhashes(hashes: np.ndarray, text: np.ndarray, count: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``count`` MinHash values of every text with shingles, and the texts' positions."""
    if not len(hashes):
        return np.zeros((0, count), dtype=np.uint32), text
    starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    x = (hashes >> _SHIFT).astype(np.uint32)
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, count, dtype=np.uint32)
    out = np.empty((len(starts), count), dtype=np.uint32)
    for k in range(count):
        out[:, k] = np.minimum.reduceat((x ^ shifts[k]) * factors[k], starts)
    return out, text[starts]
