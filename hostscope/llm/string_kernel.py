"""A gap-tolerant string kernel over single words, as an explicit feature map.

A word is described by its ordered letter triples and quadruples, including
those with letters skipped in between; every skipped letter halves the
weight.  Two spellings of a word therefore stay similar when letters are
inserted.  A mark before the first letter lets the features tell a word's
beginning from its middle.  Every feature is one index into a flat table, so
any linear function of kernel values collapses into one weight per index.
"""

from __future__ import annotations

import numpy as np

TABLE = 1 << 20
START = 63
# Letters per scored window; longer words are read in overlapping windows.
WIDTH = 24
GAP_WEIGHT = 0.5
# Offsets of the letters after the first, shortest span first.
SUBSEQUENCES = [(1, 2), (1, 2, 3), (1, 3), (2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4)]


def letters(token: str) -> str:
    """The token in lower case without anything that is not a letter."""
    low = token.lower()
    return low if low.isalpha() else "".join(c for c in low if c.isalpha())


def windows(word: str) -> list[str]:
    """The word itself, or windows overlapping by half that cover a long one."""
    if len(word) <= WIDTH:
        return [word]
    step = WIDTH // 2
    return [word[i:i + WIDTH] for i in range(0, len(word) - step, step)]


def encode(words: list[str]) -> np.ndarray:
    """One row of letter codes per word, after a start mark; 0 is padding."""
    flat = np.array(words, dtype=f"<U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH).astype(np.int64)
    ascii_letter = (flat >= 97) & (flat <= 122)
    codes = np.where(ascii_letter, flat - 96, np.where(flat == 0, 0, 27 + flat % 36))
    return np.concatenate([np.full((len(words), 1), START), codes], axis=1)


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature indices and weights of every word, scaled to unit length.

    A subsequence that occurs several times counts once, with the weight of
    its tightest occurrence; the repeats and the padding weigh 0.
    """
    c = encode(words)
    c = c[:, :max(5, int((c > 0).sum(axis=1).max(initial=0)))]
    width = c.shape[1]
    index, weight = [], []
    for offsets in SUBSEQUENCES:
        n = width - offsets[-1]
        value = c[:, :n]
        for o in offsets:
            value = value * 64 + c[:, o:o + n]
        if len(offsets) == 3:
            value = value + 64 ** 4
        index.append((value * 0x9E3779B1 >> 8) % TABLE)
        weight.append(np.where(c[:, offsets[-1]:] > 0, GAP_WEIGHT ** (offsets[-1] - len(offsets)), 0.0))
    i, w = np.concatenate(index, axis=1), np.concatenate(weight, axis=1)
    i = np.where(w > 0, i, TABLE)
    order = np.argsort(i, axis=1, kind="stable")
    i, w = np.take_along_axis(i, order, axis=1), np.take_along_axis(w, order, axis=1)
    w[:, 1:][i[:, 1:] == i[:, :-1]] = 0.0
    i[i == TABLE] = 0
    norm = np.sqrt((w * w).sum(axis=1, keepdims=True))
    return i, w / np.maximum(norm, 1e-12)


def dense(word: str) -> np.ndarray:
    """The whole feature vector of one word."""
    i, w = features([word])
    return np.bincount(i[0], weights=w[0], minlength=TABLE)


def scores(words: list[str], table: np.ndarray) -> np.ndarray:
    """Inner product of every word's features with a table of weights per feature."""
    out = np.empty(len(words))
    by_length = np.argsort(np.fromiter(map(len, words), dtype=np.int64, count=len(words)), kind="stable")
    for s in range(0, len(words), 4096):
        some = by_length[s:s + 4096]
        i, w = features([words[k] for k in some])
        out[some] = (table[i] * w).sum(axis=1)
    return out


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of every word with every landmark."""
    i, w = features(words)
    out = np.empty((len(words), len(landmarks)))
    table = np.zeros(TABLE)
    for j, x in enumerate(landmarks):
        li, lw = features([x])
        np.add.at(table, li[0], lw[0])
        out[:, j] = (table[i] * w).sum(axis=1)
        table[li[0]] = 0.0
    return out
